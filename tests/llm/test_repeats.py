"""Runs against a search of all starts and periods, in one portion and in many."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import repeats


def all_runs(words, least):
    """Every period and every stretch in which words that far apart are equal."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        for at in range(n - period + 1):
            if at == n - period or words[at] != words[at + period]:
                if at + period - start >= max(least, 2 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 3, 8):
        for n in (0, 1, 2, 11, 12, 13, 60, 300):
            yield rng.integers(0, letters, n)
    for period in (1, 2, 3, 5, 6, 7, 13, 14, 15, 31, 64, 100):  # repeats between other words
        block = np.arange(period)
        for times in (2, 2.5, 7):
            yield np.concatenate([rng.integers(0, 200, rng.integers(20)), np.resize(block, int(period * times)), rng.integers(0, 200, 9)])
    odd_bits = np.array([i.bit_count() % 2 for i in range(512)])  # defeats linear hashes
    yield odd_bits
    yield np.tile(odd_bits, 2)


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_a_full_search(least):
    for words in texts():
        expected = all_runs(words.tolist(), least)
        for portion in (1, 7, 100_000):
            finder = repeats.RunFinder(least)
            for at in range(0, len(words), portion):
                finder.append(words[at:at + portion])
            assert finder.runs() == expected


def test_catchers_forget_what_no_one_waits_for():
    finder = repeats.RunFinder()
    for at in range(0, 100_000, 1000):
        finder.append(np.arange(at, at + 1000))
    assert sum(len(level.hashes) for level in finder.levels) < 4 * 100_000


def test_runs_of_documents(odd_docs, no_docs):
    rows = repeats.find_runs(odd_docs.withColumnRenamed("score", "Runs")).collect()
    assert len(rows) == odd_docs.count() and rows[0].asDict().keys() == {"doc_id", "source", "row_number", "runs", "collapsed"}
    found = {r.doc_id: r for r in rows}
    assert [tuple(x) for x in found[8].runs] == [(0, 30_000, 1)] and found[8].collapsed == "word"
    assert found[4].runs == [] and found[4].collapsed == "One two three four five"
    assert found[0].collapsed == found[1].collapsed == found[2].collapsed == ""
    assert repeats.find_runs(no_docs).count() == 0
    docs = odd_docs.sparkSession.createDataFrame([(1, "x " + "a b c " * 4 + "y")], "doc_id long, text string")  # made up
    row = repeats.find_runs(docs).first()
    assert [tuple(x) for x in row.runs] == [(1, 12, 3)] and row.collapsed == "x a b c y"
