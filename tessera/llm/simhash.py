"""Near-duplicate documents by SimHash, with a search that misses no pair.

A fingerprint's bit tells whether most of a text's shingles have it set in
their hash.  To find fingerprints that differ in few bits, each is masked in
several ways and grouped by what the mask leaves.  For a radius r, bit i gets a
vector of r + 1 binary coordinates that isn't zero, and there is a mask for
each such vector v: it keeps the bits whose vector has an odd product with v.
Any r differing bits span at most r dimensions, so some v is orthogonal to all
of them, and under its mask the two fingerprints are the same.

Only distinct fingerprints are compared.  Groups with very many of them are
masked further: the bits still open fall into r + 1 parts, one of which has no
differing bit, so keeping one part at a time again loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import numbered, save

#: Distinct fingerprints that are compared with each other before a group is masked further.
LARGE_GROUP = 20_000
#: With so few open bits a group holds at most 4096 values and is compared as it is.
FEW_BITS = 12


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts, stops = [0, *ends[:len(words) - size].tolist()], (ends[size - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], "<u8")
    # In blocks, as each hash takes 64 bytes when its bits are counted.
    counts = sum(np.unpackbits(hashes[i:i + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64) for i in range(0, len(hashes), 65_536))
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` (any columns and ``text``) with ``fingerprint`` (long) instead of the text; null counts as empty."""
    rest = [c for c in docs.columns if c != "text"]
    schema = docs.select(*rest, F.lit(0).cast("long").alias("fingerprint")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column("text")], "<u8").view("<i8")
            yield pa.record_batch([*(batch.column(c) for c in rest), pa.array(found)], names=[*rest, "fingerprint"])

    return docs.mapInArrow(of, schema)


def covering_masks(radius: int) -> list[int]:
    """Masks of which one is blind to any ``radius`` bits."""
    n = (1 << radius + 1) - 1
    return [sum(1 << i for i in range(64) if ((i % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with one of ``radius`` + 1 parts of its open bits each."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[part::radius + 1]) for part in range(radius + 1)]


def open_bits(mask: int) -> int:
    """How many bits a mask leaves open; ``mask`` may be signed."""
    return 64 - (mask & (1 << 64) - 1).bit_count()


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bucket_links(values: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``radius`` of each other: a tree for each component."""
    found, open_values = [], values
    while len(open_values) > 1:
        front, open_values = [open_values[0]], open_values[1:]
        while front and len(open_values):
            value = front.pop()
            near = np.bitwise_count(open_values ^ value) <= radius
            if near.any():
                reached, open_values = open_values[near], open_values[~near]
                found.append((np.full(len(reached), value), reached))
                front.extend(reached)
    return found


def near_links(values: DataFrame, radius: int = 3, large: int = LARGE_GROUP) -> DataFrame:
    """``a, b``: links that connect all distinct ``fingerprint`` values within ``radius`` bits.

    They join the same values as all such pairs do, but their number grows
    with the values, not with the pairs.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; what a batch ends in is carried on."""
        held, bucket, too_large = np.array([], np.int64), None, False

        def done() -> list:
            return [] if too_large else [(a, b, np.zeros(len(a), np.int64)) for a, b in _bucket_links(held, radius)]

        for batch in batches:
            mask, key, value = (batch.column(c).to_numpy() for c in ("mask", "key", "fingerprint"))
            edges = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            out = []
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(mask)], strict=True):
                if a == b:
                    continue
                if bucket != (mask[a], key[a]):
                    if len(held) > 1:
                        out += done()
                    held, bucket, too_large = value[a:b], (mask[a], key[a]), False
                else:
                    held = np.concatenate([held, value[a:b]])
                if len(held) > large and open_bits(int(bucket[0])) > FEW_BITS or too_large:
                    # Passed on with its mask, to be masked further.
                    too_large = True
                    out.append((held, held, np.full(len(held), bucket[0])))
                    held = held[:0]
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["a", "b", "split"])
        if len(held) > 1 and (out := done()):
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["a", "b", "split"])

    masked = values.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in covering_masks(radius)))).alias("mask"))
    links = []
    while True:
        buckets = masked.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
        found = save(buckets.repartition("mask", "key").sortWithinPartitions("mask", "key")
                     .mapInArrow(compare, "a long, b long, split long"), "near-fingerprints")
        links.append(found.filter("split = 0").select("a", "b"))
        rest = found.filter("split <> 0")
        # At most as many masks as earlier rounds made: a few hundred.
        masks = [m for m, in rest.select("split").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, links)
        finer = F.create_map(*(x for m in masks for x in (F.lit(m), F.array(*(F.lit(_signed(f)) for f in finer_masks(m & (1 << 64) - 1, radius))))))
        masked = rest.select(F.col("a").alias("fingerprint"), F.explode(finer[F.col("split")]).alias("mask"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, row: str | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, fingerprint, component_id, kept`` (and ``row``, if given).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links, and that
    document is ``kept`` (one of them, if rows repeat).  Null ids count as
    larger than all others.  Null and empty texts have fingerprint 0 and are
    linked like any other.
    """
    source = docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), "doc_id", "text")
    rows = save(fingerprints(source, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    values = save(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    roots = components(near_links(values.select("fingerprint"), radius))
    rooted = save(values.join(roots, values["fingerprint"] == roots["node"], "left")
                  .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"), "fingerprint-roots")
    best = save(rooted.groupBy("root").agg(F.min("first").alias("best")), "components")
    found = save(rooted.join(best, "root").select("fingerprint", "best"), "fingerprint-components")
    out = rows.join(found, "fingerprint").select(
        "row", "doc_id", "fingerprint", F.col("best.doc_id").alias("component_id"), (F.col("row") == F.col("best.row")).alias("kept"))
    return out.withColumnRenamed("row", row) if row else out.drop("row")


def deduplicate(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``."""
    rows, row = numbered(docs, "documents")
    kept = near_duplicates(rows, shingle, radius, row).filter("kept").select(row)
    return rows.join(kept, row, "left_semi").drop(row)
