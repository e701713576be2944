"""Document fingerprints that tell how much two versions of a text share.

A text is cut into short passages wherever its last three bytes have a certain
hash.  So an inserted or deleted word changes the passages around it and no
others.  Each passage's digest is added to a few cells of a table (count, sum
of digests, sum of their checks).  Subtracting the tables of two versions leaves
the digests that only one of them has.  A cell with a single digest reveals
it; taking it out of its other cells reveals more, until none is left.  If
some can't be told apart, the tables are made twice as large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mean length of a passage in bytes.
PASSAGE = 8
#: Cells that each digest is in, and cells in each of as many parts of a fingerprint and of a first comparison.
COPIES, CELLS, FIRST_CELLS = 3, 8, 64
#: Characters handled at a time, and pairs compared together, so that their tables fit the processor's cache.
PORTION, TOGETHER = 2_000_000, 200
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Digests spread anew over 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def digests(text: str) -> np.ndarray:
    """A 64-bit digest of each passage; a repeated one has another each time."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint64)
    if not len(raw):
        return raw
    last = raw.copy()
    last[1:] |= raw[:-1] << np.uint64(8)
    last[2:] |= raw[:-2] << np.uint64(16)
    last = _mixed((last + np.uint64(1)) * STEP)
    starts = np.flatnonzero(np.append(True, last[:-1] % np.uint64(PASSAGE) == 0))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    found = np.add.reduceat(_mixed(last + place.astype(np.uint64) * STEP), starts)
    if len(found) < 2:
        return found
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    nth = np.arange(len(ranked)) - np.repeat(new, np.diff(np.append(new, len(ranked))))
    return ranked + nth.astype(np.uint64) * STEP


def _cells(values: np.ndarray, size: np.ndarray | int, start: np.ndarray | int) -> np.ndarray:
    """The cells of each digest: one in each of ``COPIES`` parts of a table of ``size`` cells a part."""
    spread = _mixed(values)
    parts = [(spread >> np.uint64(16 * k)) % np.asarray(size, np.uint64) for k in range(COPIES)]
    return np.stack([np.asarray(start) + k * np.asarray(size) + p.astype(np.int64) for k, p in enumerate(parts)])


def _add(table: np.ndarray, values: np.ndarray, signs: np.ndarray, cells: np.ndarray) -> None:
    """Add digests (or, with a sign of -1, subtract them); sums wrap around."""
    signs = signs.astype(np.int64).view(np.uint64)
    for part in cells:
        for row, amount in zip(table, (signs, values * signs, _mixed(values + STEP) * signs), strict=True):
            np.add.at(row, part, amount)


def sketches(texts: list[np.ndarray]) -> list[str]:
    """Fingerprints: each text's table of cells (counts, sums, checks) in hexadecimal digits."""
    values, width = np.concatenate(texts), CELLS * COPIES
    table = np.zeros((3, len(texts) * width), np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    _add(table, values, np.ones(len(values)), _cells(values, CELLS, owner * width))
    return [table[:, i:i + width].astype("<u8").tobytes().hex() for i in range(0, len(texts) * width, width)]


def _peel(table: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Take all digests that can be told apart out of some tables laid end to end.

    Returns each one's table, digest and sign, and which tables are empty now.
    """
    width, found, look = cells * COPIES, [], np.arange(table.shape[1])
    while len(look):
        signs = table[0, look].view(np.int64)
        single = np.abs(signs) == 1
        at, signs = look[single], signs[single]
        values = table[1, at] * signs.view(np.uint64)
        real = _mixed(values + STEP) * signs.view(np.uint64) == table[2, at]
        at, signs, values = at[real], signs[real], values[real]
        owner = at // width
        # A digest alone in several of its cells is taken out once.
        _, once = np.unique(_mixed(values) + owner.astype(np.uint64) * STEP, return_index=True)
        owner, values, signs = owner[once], values[once], signs[once]
        places = _cells(values, cells, owner * width)
        _add(table, values, -signs, places)
        found.append((owner, values, signs))
        look = places.ravel()
    return *(np.concatenate(x) for x in zip(*found, strict=True)), ~table.any(0).reshape(-1, width).any(1)


def stored_differences(one: str, other: str) -> tuple[set[int], set[int]] | None:
    """The digests that only one of two fingerprints has, and only the other; None if they are too many to be told apart."""
    tables = [np.frombuffer(bytes.fromhex(x), "<u8").reshape(3, -1) for x in (one, other)]
    _, values, signs, empty = _peel(tables[0] - tables[1], CELLS)
    return (set(values[signs > 0].tolist()), set(values[signs < 0].tolist())) if empty.all() else None


def _first_cells(pairs: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """Cells a part that will probably do for each pair, by what it doesn't share of one in 16 digests."""
    some = [x[x < np.uint64(1 << 60)] for pair in pairs for x in pair]
    values, lengths = np.concatenate(some), [len(x) for x in some]
    owner = np.repeat(np.arange(len(some)) // 2, lengths)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    twice = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1])
    apart = np.bincount(owner, minlength=len(pairs)) - 2 * np.bincount(owner[1:][twice], minlength=len(pairs))
    return least << np.ceil(np.log2(np.maximum(16 * apart / (2 * least), 1))).astype(np.int64)


def differences(pairs: list[tuple[np.ndarray, np.ndarray]], cells: int = FIRST_CELLS) -> np.ndarray:
    """How many digests each pair doesn't share, recovered from the difference of their tables.

    Pairs with tables of one size are peeled together; those that fail start
    again with larger tables.
    """
    found, open_pairs = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
    sizes = _first_cells(pairs, cells) if pairs else found
    while len(open_pairs):
        cells = int(sizes[open_pairs].min())
        now = open_pairs[sizes[open_pairs] == cells]
        sides = [x for i in now for x in pairs[i]]
        lengths = np.array([len(x) for x in sides])
        values = np.concatenate(sides)
        owner = np.repeat(np.arange(len(sides)) // 2, lengths)
        signs = np.repeat(1 - 2 * (np.arange(len(sides)) % 2), lengths)
        table = np.zeros((3, len(now) * cells * COPIES), np.uint64)
        _add(table, values, signs, _cells(values, cells, owner * cells * COPIES))
        owner, _, _, done = _peel(table, cells)
        found[now[done]] = np.bincount(owner, minlength=len(now))[done]
        sizes[now] *= 2
        open_pairs = np.setdiff1d(open_pairs, now[done])
    return found


def likeness(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Shared digests over all digests of each pair; 1 if neither text has any."""
    some = [differences(pairs[i:i + TOGETHER]) for i in range(0, len(pairs), TOGETHER)]
    apart, both = np.concatenate([np.zeros(0, np.int64), *some]), np.array([len(a) + len(b) for a, b in pairs])
    return np.where(both == 0, 1.0, (both - apart) / np.maximum(both + apart, 1))


def _compared(rows: list[tuple], following: list[str]) -> pd.DataFrame:
    """Fingerprints of some rows, compared with the texts after them."""
    texts = [text for _, text in rows]
    edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, following, strict=True)]
    own, other, after = ([digests(t) for t in x] for x in (texts, edited, following))
    return pd.DataFrame({
        "doc_id": pd.Series([i for i, _ in rows], dtype=object), "n_chars": [len(t) for t in texts], "edited": edited,
        "fingerprint": sketches(own), "edited_fingerprint": sketches(other),
        "near_edited": likeness([*zip(own, other, strict=True)]), "near_next": likeness([*zip(own, after, strict=True)])})


def edited_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints each text of ``docs`` (``doc_id, text``) and an edited version of it.

    In the edited version the last third of the characters gives way to as
    many from the start of the next document, by descending id; the first
    follows the last.  Returns ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``, where the last two are the
    likeness to the edited and to the next text.  Null texts count as empty,
    null ids as the smallest.  Of rows with one id, any may come first.

    Ids are cut into ranges; each range also gets the document that follows
    its last one, so texts are shuffled once and ranges don't wait for others.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    limits = ids.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    # One number for each range.
    bounds = F.array(*map(F.lit, sorted(set(limits or [])))).cast("array<bigint>")
    range_of = F.size(F.filter(bounds, lambda b: b <= F.col("id")))
    tops = ids.groupBy(range_of.alias("part")).agg(F.max("id").alias("top")).orderBy("part").collect()
    follows = {top: tops[(k + 1) % len(tops)].part for k, (_, top) in enumerate(tops)}
    extra = F.create_map(*(F.lit(x) for pair in follows.items() for x in pair))[F.col("id")] if follows else F.lit(None)
    placed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
              .select("doc_id", "text", "id", F.explode(F.array_compact(F.array(
                  F.struct(range_of.alias("part"), F.lit(False).alias("next")),
                  F.when(extra.isNotNull(), F.struct(extra.alias("part"), F.lit(True).alias("next")))))).alias("to"))
              .select("doc_id", "text", "id", "to.part", "to.next"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, following, held, size = [], [], None, 0
        for batch in batches:
            for doc_id, text, part, is_next in zip(*(batch[c] for c in ("doc_id", "text", "part", "next")), strict=True):
                if held and held[2] == part:
                    rows.append(held[:2])
                    following.append(text)
                    size += len(text)
                held = None if is_next else (None if pd.isna(doc_id) else int(doc_id), text, part)
                if size > PORTION:
                    yield _compared(rows, following)
                    rows, following, size = [], [], 0
        if rows:
            yield _compared(rows, following)

    return (placed.repartition("part").sortWithinPartitions("part", "next", F.desc("id")).mapInPandas(
        compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
