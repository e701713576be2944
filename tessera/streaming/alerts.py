"""Alerts when a case turns from passing to failing, from results read as a stream.

Results may arrive late and out of order, so a new result can change which
run precedes another.  Every micro-batch appends its rows to a run log (kept
in the shared checkpoint area), then recomputes the transitions of the cases
it touched from their logged runs, with the bucketed window of
:func:`tessera.operators.history.failure_transitions` (a case with very many
runs is still spread over many tasks).  The current alerts of a case are
those of the latest batch that recomputed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.history import failure_transitions
from tessera.streaming.common import key_bucket, read_epochs, write_epoch

RUN_SCHEMA = "case_id string, executed_at timestamp_ntz, value double, status string"
ALERT_SCHEMA = "case_id string, executed_at timestamp_ntz, previous_at timestamp_ntz"
CASES_SCHEMA = "case_id string, bucket int"
TOUCHED_SCHEMA = "case_id string, bucket int"


def _process(batch: DataFrame, epoch_id: int, work: str) -> None:
    spark = batch.sparkSession
    rows = batch.select("case_id", "executed_at", "value", "status").withColumn("bucket", key_bucket("case_id"))
    write_epoch(rows, f"{work}/runs", epoch_id, partition_by="bucket")
    touched = batch.select("case_id").distinct().withColumn("bucket", key_bucket("case_id"))
    write_epoch(touched, f"{work}/touched", epoch_id)
    # The run log is partitioned by key bucket: joining it with the (small)
    # set of touched cases on (case_id, bucket) lets dynamic partition
    # pruning read only the buckets this batch touched.
    runs = read_epochs(spark, f"{work}/runs", RUN_SCHEMA, bucketed=True).where(F.col("epoch") <= epoch_id)
    touched_now = read_epochs(spark, f"{work}/touched", TOUCHED_SCHEMA).where(F.col("epoch") == epoch_id)
    affected = runs.join(touched_now.drop("epoch"), ["case_id", "bucket"], "left_semi").drop("epoch", "bucket")
    write_epoch(failure_transitions(affected), f"{work}/alerts", epoch_id)


def start_failure_alerts(results_stream: DataFrame, checkpoint: str, work: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the alert stream; progress in ``checkpoint``, run log and alerts in ``work``."""
    writer = (results_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: _process(df, epoch, work)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_failure_alerts(spark: SparkSession, work: str) -> DataFrame:
    """Current alerts: per case, those of the latest batch that recomputed it."""
    touched = read_epochs(spark, f"{work}/touched", CASES_SCHEMA)
    alerts = read_epochs(spark, f"{work}/alerts", ALERT_SCHEMA)
    if touched is None or alerts is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    latest = touched.groupBy("case_id").agg(F.max("epoch").alias("epoch"))
    return alerts.join(latest, ["case_id", "epoch"], "inner").select("case_id", "executed_at", "previous_at")
