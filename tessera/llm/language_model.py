"""How usual a text's wording is, by a two-word language model of the whole corpus.

The model is a count for each word and for each pair of words that follow one
another.  A word's score after another is their pair's share of the first
word's count.  Pairs of the scored text itself aren't evidence of usual
wording and don't count; for one that no other text has, the score backs off
to 0.4 times the word's share of all words.  Frequent words have a number, which every
task knows with its count.  All others go by a hash; their counts, like those
of pairs, are looked up by joins, so no task holds the table.  The most common
pairs are scored where a text is read, so neither they nor their many rows are
ever joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import portions
from tessera.llm.tables import save

#: Words whose counts all tasks know, and weight of a step back.
VOCABULARY, BACK_OFF = 200_000, 0.4
#: Bits of a frequent word's number; number 0 is the start of a text.  Hashes begin at ``HASHED``.
BITS, HASHED = 20, 1 << 62
#: A pair is common if more than one in so many words ends one; there can't be more such pairs than that.  So is a word.
COMMON = 4_000_000


def _words(text: str) -> list[str]:
    return text.lower().split()


class Numbers(dict):
    """Numbers of the frequent words; any other word's is its hash."""

    def __missing__(self, word: str) -> int:
        return xxhash.xxh64_intdigest(word.encode()) >> 2 | HASHED


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A key for each pair of numbers: both side by side, or a hash where one of them is a hash."""
    mixed = before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashed = ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(2)).astype(np.int64) | HASHED
    return np.where((before | words) < HASHED, before << BITS | words, hashed)


def _tally(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys of each owner, and how often each occurs."""
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
    at = np.flatnonzero(first)
    return owner[at], keys[at], np.diff(np.append(at, len(keys)))


def count_words(docs: DataFrame, most: int = VOCABULARY) -> tuple[Numbers, np.ndarray, DataFrame, int]:
    """Numbers of up to ``most`` frequent words, the count of each number, ``word, n`` of all others, and the number of all words.

    Words of one frequency are all frequent or all not.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for texts in portions(batch.column("text")):
                for text in texts:
                    seen.update(_words(text))
            yield pa.record_batch([pa.array([*seen], pa.string()), pa.array([*seen.values()], pa.int64())], names=["word", "n"])

    counts = save(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    room, least = most, 1 << 62
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if words > room:
            break
        room, least = room - words, n
    top = counts.filter(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    numbers = Numbers((w, i + 1) for i, w in enumerate(top["word"]))
    return numbers, np.array([docs.count(), *top["n"]], np.int64), counts.filter(F.col("n") < least), total


def score_texts(docs: DataFrame, vocabulary: int = VOCABULARY, common: int = COMMON) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, n_words, score``, the mean log score of its words.

    Null and empty texts have no words and a null score.
    """
    numbers, counts, others, total = count_words(docs, vocabulary)
    model = docs.sparkSession.sparkContext.broadcast((numbers, counts))  # bounded by the vocabulary
    total = max(total, 1)

    def chained(texts: list[str]) -> tuple[np.ndarray, ...]:
        """Each text's number of words, the number of each word, and that of the word before."""
        split = [_words(t) for t in texts]
        sizes = np.array([len(x) for x in split])
        words = np.fromiter((n for x in split for n in map(model.value[0].__getitem__, x)), np.int64, sizes.sum())
        before = np.concatenate([[0], words[:-1]])
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
        return sizes, words, before

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in portions(batch.column("text")):
                _, words, before = chained(texts)
                hashed = (before | words) >= HASHED
                pairs, n = np.unique((before << BITS | words)[~hashed], return_counts=True)
                yield pa.record_batch([
                    pa.array(np.concatenate([pairs >> BITS, before[hashed]])), pa.array(np.concatenate([pairs & (1 << BITS) - 1, words[hashed]])),
                    pa.array(np.concatenate([n, np.ones(hashed.sum(), np.int64)]))], names=["before", "word", "n"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [Numbers.__missing__(None, w) for w in batch.column("word").to_pylist()]
            yield pa.record_batch([pa.array(hashes, pa.int64()), batch.column("n")], names=["word", "n"])

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a known pair adds to the score of its second word alone."""
        for batch in batches:
            before, word, n, n_before, n_word = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            of = model.value[1]
            n_before = np.where(before < HASHED, of[np.where(before < HASHED, before, 0)], n_before)
            n_word = np.where(word < HASHED, of[np.where(word < HASHED, word, 0)], n_word)
            gained = np.log(n / n_before) - np.log(BACK_OFF * n_word / total)
            yield pa.record_batch([pa.array(_pair_keys(before, word)), batch.column("n"), pa.array(gained.astype(np.float32))], names=["pair", "n", "gain"])

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each pair and hashed word of a text that isn't common, and one, with a pair of its own, for all else it scores.

        Hashed words count as seen once there; what is known of them adds to it.
        """
        alone = np.log(BACK_OFF * np.maximum(model.value[1], 1) / total)
        common_pairs, gains, seen = frequent.value
        for batch in batches:
            at, rows = 0, batch.column("row").to_numpy()
            for texts in portions(batch.column("text")):
                sizes, words, before = chained(texts)
                own, k = rows[at:at + len(texts)], len(texts)
                text_of, rare = np.repeat(np.arange(k), sizes), words >= HASHED
                hashed = rare | (before >= HASHED)
                keys, n = np.unique((text_of << 2 * BITS | before << BITS | words)[~hashed], return_counts=True)
                others = _tally(np.concatenate([text_of[hashed], text_of[rare]]), np.concatenate([_pair_keys(before[hashed], words[hashed]), words[rare]]))
                owner, pairs, n = (np.concatenate(x) for x in zip((keys >> 2 * BITS, keys & (1 << 2 * BITS) - 1, n), others))
                ids = batch.column("doc_id").slice(at, k)
                base = np.bincount(text_of, np.where(rare, np.log(BACK_OFF / total), alone[np.where(rare, 0, words)]), k)
                if len(common_pairs):
                    at_most = np.minimum(np.searchsorted(common_pairs, pairs), len(common_pairs) - 1)
                    hit = common_pairs[at_most] == pairs
                    here, everywhere = n[hit], seen[at_most[hit]]
                    left = np.where(everywhere > here, 1 - here / everywhere, 1)
                    base += np.bincount(owner[hit], np.where(everywhere > here, gains[at_most[hit]] + np.log(left), 0) * here, k)
                    owner, pairs, n = owner[~hit], pairs[~hit], n[~hit]
                base = base / np.maximum(sizes, 1)
                none = pa.nulls(len(pairs), pa.float64())
                yield pa.record_batch([
                    pa.array(np.concatenate([own[owner], own])), pa.array(np.concatenate([pairs, -1 - own])),
                    pa.array(np.concatenate([n, sizes]).astype(np.int32)),
                    pa.concat_arrays([none, pa.array(base)]),
                    pa.concat_arrays([pa.nulls(len(pairs), ids.type), ids])], names=["row", "pair", "n", "base", "doc_id"])
                at += k

    text = docs.select("text")
    counted = save(text.mapInArrow(count, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))
                   .filter("n > 1"), "pair-counts")  # one that occurs once is in no other text
    others = save(others.filter("n > 1").mapInArrow(number, "word long, n long"), "other-words")
    # Frequent words have their counts already; they join by a key that no word has, spread by the other word's hash.
    hashed = (F.col("before") >= HASHED) | (F.col("word") >= HASHED)
    looked_up = counted.filter(hashed)
    for side, other in (("before", "word"), ("word", "before")):
        key = F.when(F.col(side) >= HASHED, F.col(side)).otherwise(-1 - F.col(other))
        sizes = others.select(F.col("word").alias("key"), F.col("n").alias(f"n_{side}")).hint("shuffle_hash")
        looked_up = looked_up.withColumn("key", key).join(sizes, "key", "left").drop("key")
    pairs = counted.filter(~hashed).select("*", F.lit(None).cast("long").alias("n_before"), F.lit(None).cast("long").alias("n_word")).unionByName(looked_up)
    known = pairs.select("before", "word", "n", "n_before", "n_word").mapInArrow(gain, "pair long, n long, gain float")
    # What a text has itself is taken from the count of a pair, not from that of a word.
    known = save(known.withColumn("seen", F.col("n").cast("double"))
                 .union(others.select("word", "n", F.log("n").cast("float"), F.lit(float("inf")))), "word-pairs")
    is_common = F.col("n") > total / common
    top = known.filter(is_common).select("pair", "gain", "seen").toPandas().sort_values("pair")
    frequent = docs.sparkSession.sparkContext.broadcast((top["pair"].to_numpy(np.int64), top["gain"].to_numpy(np.float64), top["seen"].to_numpy(np.float64)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    exploded = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        explode, f"row long, pair long, n int, base double, doc_id {kind}")
    # Known pairs and words are unique, so even a very common one adds a single row to the hashed side.
    found = exploded.join(known.filter(~is_common).select("pair", "gain", "seen").hint("shuffle_hash"), "pair", "left").filter("gain is not null or base is not null")
    gained = F.when(F.col("seen") > F.col("n"), (F.col("gain") + F.log1p(-F.col("n") / F.col("seen"))) * F.col("n"))
    sums = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"),
                                    F.max(F.when(F.col("base").isNotNull(), F.col("n"))).cast("long").alias("n_words"),
                                    F.max("base").alias("base"), F.coalesce(F.sum(gained), F.lit(0.0)).alias("gained"))
    return sums.select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("base") + F.col("gained") / F.col("n_words")).alias("score"))
