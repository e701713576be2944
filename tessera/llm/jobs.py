"""Ready-made corpus jobs: functions of ``(spark, data_dir)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_dedup, fingerprints, language_model, languages, mixing, quality, simhash, token_sequences, toxicity, url_rules
from tessera.llm.tables import held_out, save, words_in
from tessera.session import new_run_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in the order of training.

    Sources weigh 5, 2 and 1 in turn and may repeat up to three times.
    """
    docs = _read(spark, data_dir, "documents")
    sized = save(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")), "document-sizes")
    mixed = mixing.mix(sized, mixing.cycled_schedules(sized))
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))  # what isn't taken comes last
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
            .orderBy(first, "doc_id"))


URL_RULES = """SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts but for white space, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(_read(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as files of equal-length token sequences, and read each document back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names; token 2 closes each document.
    """
    docs = _read(spark, data_dir, "documents")
    index = token_sequences.write_tokens(docs, tokenizer or _tokenizer("word_bpe_49k.json"), 2, new_run_dir(spark, "token-files"))
    return token_sequences.read_tokens(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, tokenizer or _tokenizer("byte_bpe_50k.json"), decode=True)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike fingerprints find each document, an edited version of it, and the next document."""
    found = fingerprints.edited_versions(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = _read(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return labels.select("doc_id", F.col(label).alias("label"))


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out for testing."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, data_dir, "toxic"))
    return _judged(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out for testing."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    voters = quality.fit_voters(docs, _training_labels(spark, data_dir, "quality"))
    return _judged(quality.score_quality(docs, voters), 0.3)


def wording_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's wording is in the whole corpus."""
    return language_model.score_texts(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the two thirds of them that aren't held out for testing."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    tested = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.fit_languages(docs, F.coalesce(~tested, F.lit(False)))
    found = languages.identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", F.coalesce(tested, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
