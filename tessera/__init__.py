"""tessera: a Spark-native data-quality engine.

From a declared data model and a table of business rules, tessera derives
versioned test cases (completeness, key uniqueness, referential integrity,
column documentation and custom SQL predicates), evaluates them as DataFrame
jobs that share table scans, judges each measure against its bounds and keeps
a result history that is safe to re-run.

Packages:

- ``tessera.sources``: reading audited tables, the live column catalog and raw
  scan reports.
- ``tessera.functions``: reusable Column expressions (name normalisation,
  metric classification, case identity, outcome and timestamp decoding).
- ``tessera.operators``: DataFrame-in, DataFrame-out operators (checks, case
  generation, case selection, report normalisation, history analytics,
  profiling, reference graphs).
- ``tessera.sinks``: append-only registries and the versioned result history.
- ``tessera.plans``: the staged batch pipeline (generate, evaluate, ingest).
- ``tessera.streaming``: Structured Streaming variants of the pipeline.
- ``tessera.jobs``: ready-made jobs of ``(spark, data_dir)`` over a folder of
  Parquet tables.
"""

__version__ = "0.1.0"
