"""The language of a text, by the nearest of several centroids per language.

A text's terms are the byte pairs and triples of its small letters, weighted by
how rare they are among the texts learned from, as a vector of length one.  The
learned texts of each language fall into a few clusters, so that prose, lists
and headlines need not share one centre.  A text gets the language of the
centroid with the greatest cosine.  It is rejected if it lies farther from that
centroid than nearly all texts which were learned there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import portions
from tessera.llm.tables import save

#: Texts learned from for each language (about), their clusters, and hashed terms.
MAX_LEARNED, CLUSTERS, TERMS = 400, 4, 1 << 13
#: Share of a centroid's own texts that its radius leaves out.
OUTSIDE = 0.01
#: What a text without letters is in.
UNDETERMINED = "und"


def _folding() -> np.ndarray:
    """Each byte as it counts: small letters and bytes beyond ASCII as they are, capitals as small, all else as a blank."""
    kept = np.arange(256, dtype=np.uint32)
    for b in range(128):
        kept[b] = ord(chr(b).lower()) if chr(b).isalpha() else 32
    return kept


FOLDED = _folding()


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter of any script."""
    return any(unicodedata.category(c)[0] == "L" for c in text or "")


def term_counts(text: str) -> np.ndarray:
    """How often each hashed pair and triple of bytes occurs; those of blanks alone don't count."""
    letters = FOLDED[np.frombuffer(text.lower().encode(), np.uint8)]
    letters = np.concatenate([[32], letters, [32]]).astype(np.uint32)
    shown = np.ones(len(letters), bool)
    shown[1:] = (letters[1:] != 32) | (letters[:-1] != 32)  # a gap of any kind counts as one blank
    letters = letters[shown]
    pairs = letters[:-1] << 8 | letters[1:]
    terms = np.concatenate([pairs, pairs[:-1] << 8 | letters[2:]]) + np.uint32(1)
    return np.bincount(terms * np.uint32(2654435761) >> np.uint32(32 - TERMS.bit_length() + 1), minlength=TERMS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to ``clusters`` groups of alike vectors, and the least cosine that counts as near to each.

    The first centre is the mean; each further one starts at the vector
    farthest from those before it.
    """
    centres = _unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(1)
        centres = _unit(np.array([vectors[nearest == i].sum(0) for i in np.unique(nearest)]))
    alike = vectors @ centres.T
    nearest = alike.argmax(1)
    own = [alike[nearest == i, i] for i in range(len(centres))]
    return centres, np.array([np.quantile(x, OUTSIDE, method="lower") - 1e-4 if len(x) else 1.0 for x in own])  # less rounding


@dataclass
class LanguageModel:
    """Term weights, and the centroids with their languages and radii."""

    weights: np.ndarray
    centres: np.ndarray
    near: np.ndarray
    languages: list[str]

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The nearest language, the cosine to its centroid, and whether the text is too far from it."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        alike = self.centres @ _unit(np.log1p(term_counts(text)) * self.weights)
        best = int(alike.argmax())
        return self.languages[best], float(np.clip(alike[best], 0, 1)), bool(alike[best] < self.near[best])


def learned_sample(docs: DataFrame, learn: Column, most: int) -> DataFrame:
    """``text, lang`` of about ``most`` rows for each language, chosen by a hash of the id; of all rows if there are fewer."""
    rows = docs.filter(learn & F.col("lang").isNotNull())
    counts = save(rows.groupBy("lang").count(), "language-counts")  # a row for each language
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("count") < most * (1 << 30)
    return rows.select("doc_id", "text", "lang").join(counts, "lang").filter(chosen).select("text", "lang")


def fit_languages(docs: DataFrame, learn: Column, most: int = MAX_LEARNED, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from the rows of ``docs`` (``doc_id, text, lang``) that ``learn`` holds for.

    About ``most`` texts of each language are used.  Rows without a language
    and texts without letters are passed over.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            texts = [x.as_py() for x in batch.column("text")]
            rows = [(lang, term_counts(text).tobytes()) for lang, text in zip(langs, texts, strict=True) if has_letter(text)]
            yield pa.record_batch([pa.array([x for x, _ in rows], pa.string()), pa.array([x for _, x in rows], pa.binary())], names=["lang", "counts"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for row in batch.column("counts"):
                total += np.frombuffer(row.as_py(), np.float32) > 0
                texts += 1
        yield pa.record_batch([pa.array([total.tobytes()]), pa.array([texts])], names=["total", "texts"])

    sample = save(learned_sample(docs, learn, most).mapInArrow(count, "lang string, counts binary"), "language-samples")
    parts = sample.mapInArrow(frequencies, "total binary, texts long").collect()
    seen = sum((np.frombuffer(r.total, np.int64) for r in parts), np.zeros(TERMS, np.int64))
    weights = (np.log((1 + sum(r.texts for r in parts)) / (1 + seen)) + 1).astype(np.float32)

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(sorted(rows["counts"])), np.float32).reshape(-1, TERMS)
        centres, near = clustered(_unit(np.log1p(counts) * weights), clusters)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [x.astype(np.float32).tobytes() for x in centres], "near": near})

    found = sorted(sample.groupBy("lang").applyInPandas(centroids, "lang string, centre binary, near double").collect())
    centres = np.frombuffer(b"".join(r.centre for r in found), np.float32).reshape(-1, TERMS)
    return LanguageModel(weights, centres, np.array([r.near for r in found]), [r.lang for r in found])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (any columns and ``text``) with ``lang_pred, score, rejected`` instead of the text.

    ``score`` is the cosine to the nearest centroid.  ``rejected`` tells that a
    text lies outside that centroid's radius, so that its language is probably
    none of the learned ones; ``lang_pred`` names the nearest all the same.
    Null texts and those without a letter are ``und``, with score 0, and
    rejected; so are all texts if nothing was learned.  A column of ``docs``
    named like a new one is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids for each language
    new = ("lang_pred", "score", "rejected")
    rest = [c for c in docs.columns if c.lower() not in ("text", *new)]
    kept = [f"`{c}`" for c in rest]
    schema = docs.select(*kept, F.lit("").alias(new[0]), F.lit(0.0).alias(new[1]), F.lit(False).alias(new[2])).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(text) for texts in portions(batch.column("text")) for text in texts]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([*(batch.column(c) for c in rest), *columns], names=[*rest, *new])

    return docs.select(*kept, "text").mapInArrow(of, schema)
