"""Periodic runs of words, found while words are appended.

A run repeats itself every ``period`` words.  Its first period holds a whole
block of 2**k words that starts at a multiple of 2**k, for the largest k with
2**(k+1) - 1 <= period.  Each such block, once complete, is a catcher: it waits
for its own words to come again at one of the 2**(k+1) distances that fit its
size.  A new word completes one suffix of each size, which at most two catchers
wait for.  So a word costs two comparisons a size, and the catchers that still
wait take space in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run.
LEAST_WORDS = 12
RUNS = "array<struct<start:long,length:long,period:long>>"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring halves, which must not be linear: regular texts would collide."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ b >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


@dataclass
class Catchers:
    """The catchers of one block size: hashes of all suffixes of that size which one may still need."""

    size: int
    first: int = 0
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def extend(self, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add the next suffixes; where a block's words came again, and how far after it."""
        begin = self.first + len(self.hashes)
        at = np.arange(begin, begin + len(new))
        nearest = (at - (2 * self.size - 1)) // self.size * self.size
        self.hashes = np.concatenate([self.hashes, new])
        ends, periods = [], []
        for back in (0, self.size):
            skip = max(0, 2 * self.size - 1 + back - begin)  # no block lies so far back
            same = np.flatnonzero(self.hashes[nearest[skip:] - back - self.first] == new[skip:]) + skip
            ends.append(at[same])
            periods.append((at - nearest)[same] + back)
        return np.concatenate(ends), np.concatenate(periods)

    def forget(self) -> None:
        """Drop what no catcher needs: all but the last five block lengths."""
        spare = len(self.hashes) - 5 * self.size
        if spare > 0:
            self.hashes, self.first = self.hashes[spare:], self.first + spare


class RunFinder:
    """Finds all runs of a sequence of numbers that arrives in portions of any length."""

    def __init__(self, least: int = LEAST_WORDS):
        self.least, self.words, self.levels = least, np.zeros(0, np.uint64), []
        self.done: dict[tuple[int, int], int] = {}  # (start, end): smallest period
        self.open: dict[int, int] = {}  # period: start, of stretches that reach the end

    def append(self, new: np.ndarray) -> None:
        """Add words and catch the squares that they complete."""
        before, self.words = len(self.words), np.concatenate([self.words, new.astype(np.uint64)])
        for period, start in sorted(self.open.items()):
            del self.open[period]
            self._keep(period, start, self._reach(before - period, period))
        k = 0
        while k < len(self.levels) or 2 * (2 ** (k + 1) - 1) <= len(self.words):  # the least period must fit twice
            if k == len(self.levels):
                self.levels.append(Catchers(2 ** k))
            suffixes = self._suffixes(k)
            if k:
                self.levels[k - 1].forget()  # the largest size keeps all: the next one begins with them
            self._catch(self.levels[k], *self.levels[k].extend(suffixes))
            k += 1

    def _suffixes(self, k: int) -> np.ndarray:
        """Hashes of the suffixes of size 2**k that are new to its catchers, from those of half the size."""
        known = self.levels[k].first + len(self.levels[k].hashes)
        if k == 0:
            return self.words[known:]
        below, half = self.levels[k - 1], 2 ** (k - 1)
        hashes = below.hashes[known - below.first:]
        return _mixed(hashes[:len(hashes) - half], hashes[half:])

    def _catch(self, level: Catchers, at: np.ndarray, period: np.ndarray) -> None:
        """Extend caught squares to runs, but for those inside a run of a shorter period that divides theirs."""
        if not len(at):
            return
        known = [*((s, e, p) for (s, e), p in self.done.items()), *((s, len(self.words), p) for p, s in self.open.items())]
        for start, end, shorter in known:
            if end - start >= 4 * level.size - 2 and len(at):
                inside = (at - period >= start) & (at + level.size <= end) & (period % shorter == 0)
                at, period = at[~inside], period[~inside]
        reached: dict[int, int] = {}
        for second, p in sorted(zip(at.tolist(), period.tolist(), strict=True)):
            if second + level.size <= reached.get(p, 0):
                continue
            first = second - p
            end = self._reach(first, p)
            reached[p] = end
            if end - second >= level.size:  # equal words, not just equal hashes
                self._keep(p, self._back(first, p), end)

    def _keep(self, period: int, start: int, end: int) -> None:
        if end == len(self.words):
            self.open[period] = min(start, self.open.get(period, start))
        elif end - start >= max(self.least, 2 * period):
            self.done[start, end] = min(period, self.done.get((start, end), period))

    def _reach(self, at: int, period: int) -> int:
        """The end of the stretch from ``at`` on in which each word equals the one a period later."""
        step, last = 16, len(self.words) - period
        while at < last:
            stop = min(at + step, last)
            differ = np.flatnonzero(self.words[at:stop] != self.words[at + period:stop + period])
            if len(differ):
                return at + int(differ[0]) + period
            at, step = stop, 2 * step
        return len(self.words)

    def _back(self, at: int, period: int) -> int:
        """The start of the stretch before ``at`` in which each word equals the one a period later."""
        step = 16
        while at > 0:
            start = max(at - step, 0)
            differ = np.flatnonzero(self.words[start:at] != self.words[start + period:at + period])
            if len(differ):
                return start + int(differ[-1]) + 1
            at, step = start, 2 * step
        return 0

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of each run so far, in order."""
        found = dict(self.done)
        for period, start in self.open.items():
            end = len(self.words)
            if end - start >= max(self.least, 2 * period):
                found[start, end] = min(period, found.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in found.items())


def numbered_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """A text's words (runs of anything but ASCII white space) and a number for each, the same for equal words."""
    words = (text or "").encode().split()
    numbers = dict(zip(words, range(len(words)), strict=True))
    return words, np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, each run cut down to its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k] if runs else words).decode()


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (any columns and ``text``) with ``runs`` and ``collapsed`` instead of the text.

    ``runs`` lists the maximal stretches of at least ``least`` words, and of
    two periods, that repeat their first ``period`` words; ``start`` counts
    words from 0.  ``collapsed`` is the text with each run cut down to its first
    period and single blanks between words.  Null, empty and blank texts have
    no runs and an empty ``collapsed``.  Each row is treated by itself, so
    repeated rows and null ids stay as they are.  A column of ``docs`` named
    like a new one is left out.
    """
    rest = [c for c in docs.columns if c.lower() not in ("text", "runs", "collapsed")]
    kept = [f"`{c}`" for c in rest]
    schema = docs.select(*kept, F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch.column("text"):
                words, numbers = numbered_words(value.as_py())
                finder = RunFinder(least)
                finder.append(numbers)
                found = finder.runs()
                texts.append(collapse(words, found))
                runs.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in found])
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.record_batch([*(batch.column(c) for c in rest), pa.array(runs, kind), pa.array(texts, pa.string())],
                                  names=[*rest, "runs", "collapsed"])

    return docs.select(*kept, "text").mapInArrow(of, schema)
