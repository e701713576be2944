"""Exact and near deduplication against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, simhash
from tessera.llm.components import components


def by_text(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    return groups


def check_exact(docs, found):
    groups = by_text(docs)
    best = {k: min(g, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0)).doc_id for k, g in groups.items()}
    expected = sorted(((r.doc_id, best[k], len(g)) for k, g in groups.items() for r in g), key=str)
    rows = found.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in rows), key=str) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_exact_duplicates(odd_docs, no_docs):
    check_exact(odd_docs, exact_dedup.exact_duplicates(odd_docs))
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_colliding_hashes_are_told_apart_by_their_bytes(odd_docs):
    weak = lambda text: F.unhex(F.substring(F.md5(text), 1, 1).substr(1, 1).isin(*"0123456").cast("int").cast("string"))
    check_exact(odd_docs, exact_dedup.exact_duplicates(odd_docs, digest=weak))


def test_deduplicate_keeps_rows_and_columns(odd_docs):
    kept = exact_dedup.deduplicate(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(by_text(odd_docs))


def test_fingerprint_counts_bits_of_all_shingles():
    text = "The cat\tsat on THE mat the cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42)


def test_masks_are_blind_to_any_few_bits():
    rng = np.random.default_rng(1)
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            bits = sum(1 << int(b) for b in set(rng.integers(0, 64, radius)))
            assert any(not m & bits for m in masks)
            m = next(m for m in masks if not m & bits)
            assert any(not f & bits for f in simhash.finer_masks(m, radius))


def roots(values, edges):
    parent = {v: v for v in values}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {v: top(v) for v in values}


def test_links_join_what_all_close_pairs_join(spark):
    rng = np.random.default_rng(2)
    values = set()
    for base in rng.integers(0, 1 << 62, 12):
        for _ in range(40):
            values.add(int(base) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(0, 6)))))
    values = sorted(values)
    close = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    expected = roots(values, close)
    for large in (10_000, 8):  # the second forces groups to be masked further
        links = simhash.near_links(frame, 3, large)
        assert roots(values, [tuple(r) for r in links.collect()]) == expected
    found = dict(map(tuple, components(links).collect()))
    assert {v: found.get(v, v) for v in values} == expected


def test_near_duplicates(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    of = {r.doc_id: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert of[0].component_id == of[1].component_id == of[2].component_id == 0 and of[0].fingerprint == 0
    assert of[3].component_id == of[4].component_id == of[5].component_id == 3
    assert sum(r.kept for r in rows) == len({(r.component_id, r.component_id is None) for r in rows})
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.deduplicate(odd_docs).columns == odd_docs.columns
