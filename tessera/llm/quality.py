"""Text quality by the votes of the nearest labelled documents.

A text's terms are pairs of neighbouring character kinds and how often words
repeat: they tell prose from tables, shouting, symbols and filler in any
language.  Labelled texts span a latent space (the leading singular vectors of
their weighted term counts).  Each document is compared with every labelled
one there, in blocks, and the most alike vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import portions

#: Labelled documents that are learned from at most, dimensions, and neighbours that vote.
MAX_LABELLED, DIMENSIONS, NEIGHBOURS = 6000, 48, 15
#: Votes weigh their cosine to this power.
SHARPNESS = 8


def _kinds() -> np.ndarray:
    """A kind for each byte: small letters, capitals, digits, other characters' bytes, and each ASCII sign by itself."""
    kinds, signs = np.zeros(256, np.int64), 4
    for b in range(256):
        c = chr(b)
        if b >= 128:
            kinds[b] = 3
        elif c.isalnum():
            kinds[b] = 0 if c.islower() else 1 if c.isupper() else 2
        else:
            kinds[b], signs = signs, signs + (b >= 32)
    return kinds


KINDS = _kinds()
WIDTH = int(KINDS.max()) + 1
TERMS = WIDTH * WIDTH + 2


def term_counts(texts: list[str]) -> np.ndarray:
    """A row of term frequencies (per thousand) for each text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts, strict=True):
        kinds = KINDS[np.frombuffer(text.encode(), np.uint8)]
        if len(kinds) > 1:
            row[:-2] = np.bincount(kinds[:-1] * WIDTH + kinds[1:], minlength=WIDTH * WIDTH)
            words = text.split()
            row[-2] = 6 * sum(map(str.__eq__, words, words[1:]))
            row[-1] = len(words) - len(set(words))
            row *= 1000 / len(kinds)
    return out


@dataclass
class Voters:
    """The latent space, and the labelled documents in it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        terms = _unit(np.log1p(counts) * weights)
        _, vectors = np.linalg.eigh(terms.T @ terms)
        axes = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
        return cls(weights, axes, _unit(terms @ axes), labels.astype(np.float32))

    def score(self, texts: list[str]) -> np.ndarray:
        """The share of votes for label 1; the labels' mean where nothing is alike or known."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = []
        for at in range(0, len(texts), 500):
            counts = term_counts(texts[at:at + 500])
            alike = _unit(_unit(np.log1p(counts) * self.weights) @ self.axes) @ self.vectors.T
            n = min(NEIGHBOURS, alike.shape[1])
            best = np.argpartition(-alike, n - 1, axis=1)[:, :n]
            votes = np.maximum(np.take_along_axis(alike, best, 1), 0) ** SHARPNESS
            total = votes.sum(1)
            out.append(np.where(total > 0, (votes * self.labels[best]).sum(1) / np.where(total > 0, total, 1), self.labels.mean()))
        return np.clip(np.concatenate(out), 0, 1).astype(float)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, label`` of up to ``most`` rows of ``labels`` (``doc_id, label``) that have a label: those with the least hash of the id."""
    some = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", F.col("label").cast("double").alias("label"))


def fit_voters(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Voters:
    """Learn from ``labels`` (``doc_id, label``), at most ``most`` of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [x.tobytes() for texts in portions(batch.column("text")) for x in term_counts(texts)]
            yield pa.record_batch([pa.array(counts, pa.binary()), batch.column("label")], names=["counts", "label"])

    rows = labelled_sample(docs, labels, most).mapInArrow(count, "counts binary, label double").orderBy("counts", "label").collect()
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.float32).reshape(-1, TERMS)
    return Voters.fit(counts, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, voters: Voters, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; null texts count as empty.  A column of that name is replaced."""
    model = docs.sparkSession.sparkContext.broadcast(voters)  # a few megabytes, by the limit on labelled documents
    rest = [c for c in docs.columns if c != score]
    schema = docs.select(*(f"`{c}`" for c in rest), F.lit(0.0).alias(score)).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(texts) for texts in portions(batch.column(text))]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], names=[*rest, score])

    return docs.select(*(f"`{c}`" for c in rest)).mapInArrow(of, schema)
