"""From raw documents to a tokenised training corpus.

Each stage is a function of ``(spark, docs, data_dir)``.  It works on all that
the stage before it kept; its result is written and read again, so a lost
executor never reaches back beyond one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_dedup, mixing, quality, simhash
from tessera.llm.tables import free_name, held_out, save

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It learns from ``labels``, but for the fifth that is held out for tests.
    """
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter(~held_out(F.col("doc_id")))
    voters = quality.fit_voters(docs, labels.select("doc_id", F.col("quality").alias("label")))
    score = free_name(docs, "score")
    return quality.score_quality(docs, voters, score=score).filter(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents whose fingerprints differ in at most three bits."""
    return simhash.deduplicate(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of training, each as often as its source's weight asks for."""
    return mixing.training_order(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids instead of texts, by the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
