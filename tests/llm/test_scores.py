"""Classifiers by their held-out accuracy; language model and fingerprints against plain loops."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tessera.llm import fingerprints, jobs, language_model, quality, toxicity


def accuracy(spark, scored, data_dir, label):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", label).dropna()
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    return np.mean([r.predicted == r[label] for r in rows])


def test_held_out_accuracy(spark, sf001):
    assert accuracy(spark, jobs.quality_scores(spark, sf001), sf001, "quality") > 0.9
    assert accuracy(spark, jobs.toxicity_scores(spark, sf001), sf001, "toxic") > 0.9


@pytest.fixture(scope="module")
def model():
    return toxicity.ToxicityModel({"idio": 2.0, "moro": 2.0})  # stems made up for the test


def test_grammar_weighs_clauses(model):
    score = lambda text: sum(s for _, s in model.clauses(text))
    assert score("You are an idiot.") > score("What an idiot.") > score("Not an idiot.") > 0
    assert score("You are an idiot.") > score("They said you are an idiot.") > 0
    assert score("I will kill you") < score("You idiot, I will kill you idiots")
    assert score("A patriotic audio file") == score("") == 0
    assert model.score("You idiot, you moron") > model.score("A fine day")


def test_threats_need_a_victim(model):
    # Sentences made up for the test.
    for threat in ("I will kill you", "We are killing them", "Ich werde dich umbringen"):
        assert model.score(threat) > model.score("You beat the deadline") and model.score(threat) > model.score(f"I never said: {threat}".replace(":", ""))
    assert model.score("I will not kill you") < model.score("I will kill you")


def test_grammar_equals_its_transducers_run_one_by_one():
    rng = np.random.default_rng(2)
    for _ in range(300):
        state, alone = toxicity.START, list(toxicity.START)
        for sign in rng.choice(["insult", *toxicity.SIGNS], 12):
            state, weight = toxicity.GRAMMAR[state, sign]
            factors = []
            for i, machine in enumerate((toxicity.AIMED, toxicity.NEGATED, toxicity.REPORTED)):
                alone[i], factor = machine.get((alone[i], sign), (alone[i], 1.0))
                factors.append(factor)
            assert state == tuple(alone) and weight == pytest.approx(np.prod(factors))


def test_short_insults_are_learned_as_whole_words(spark):
    # Texts and labels made up for the test.
    rows = [(f"you {w} number {i}", float(w == "git")) for i in range(8) for w in ("git", "gitter")]
    stems = toxicity.learn_stems(spark.createDataFrame(rows, "text string, label double"))
    assert [*stems] == ["git"]
    learned = toxicity.ToxicityModel(stems)
    assert learned.evidence("What a git!") > 0 == learned.evidence("A gitter and a digit")


def test_odd_documents_get_scores(odd_docs, no_docs, model):
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) label").dropna()
    voters = quality.fit_voters(odd_docs, labels)
    for docs in (odd_docs, no_docs):
        for scored in (quality.score_quality(docs, voters), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))):
            rows = scored.collect()
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    untrained = quality.fit_voters(no_docs, labels)
    assert quality.score_quality(odd_docs, untrained).filter("score <> 0.5").count() == 0


def looped_scores(texts):
    """Word by word, with a count for every word and pair; a text's own pairs don't count for it."""
    split = [(t or "").lower().split() for t in texts]
    one, two = Counter(w for x in split for w in x), Counter(p for x in split for p in zip([None, *x], x))
    total = one.total()
    one[None] = len(texts)

    def score(words):
        pairs = [*zip([None, *words], words)]
        others = two - Counter(pairs)
        return np.mean([np.log(others[p] / one[p[0]] if others[p] else 0.4 * one[p[1]] / total) for p in pairs])

    return [score(x) if x else None for x in split]


def test_language_model(odd_docs, no_docs):
    docs = odd_docs.dropna(subset="doc_id").dropDuplicates(["doc_id"])
    rows = docs.collect()
    expected = dict(zip([r.doc_id for r in rows], looped_scores([r.text for r in rows])))
    for common in (1, 100, language_model.COMMON):  # none, some and all known pairs are scored where texts are read
        found = {r.doc_id: r.score for r in language_model.score_texts(docs, common=common).collect()}
        assert found == pytest.approx(expected, abs=1e-5)
    assert language_model.score_texts(odd_docs).count() == odd_docs.count()
    assert language_model.score_texts(no_docs).count() == 0


def test_rare_words_keep_their_own_counts(spark):
    # Made-up texts: pairs of two frequent, two rare, and one word of each kind, some of them repeated.
    texts = ["the cat sat on the mat", "the cat sat", "zig zag the end", "zig zag the", "the zog", "only here", "on zig on zig", "the the the"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    expected = dict(enumerate(looped_scores(texts)))
    for vocabulary in (0, 3):
        for common in (1, language_model.COMMON):
            found = {r.doc_id: r.score for r in language_model.score_texts(docs, vocabulary, common).collect()}
            assert found == pytest.approx(expected, abs=1e-5)


def test_fingerprints_recover_all_differences():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["a", "b", "c", "dd", "e\n"], n)) for n in (0, 1, 5, 50, 500, 5000)]
    parts = [fingerprints.digests(t) for t in texts]
    pairs = [(a, b) for a in parts for b in parts]
    assert fingerprints.differences(pairs, cells=4).tolist() == [len(set(a.tolist()) ^ set(b.tolist())) for a, b in pairs]
    assert len(set(fingerprints.sketches(parts))) == len(texts)
    assert fingerprints.sketches(parts) == fingerprints.sketches([fingerprints.digests(t) for t in texts])


def test_edited_versions(odd_docs, no_docs):
    docs = odd_docs.dropna(subset="doc_id").dropDuplicates(["doc_id"])
    ordered = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    expected = {i: t[:len(t) - len(t) // 3] + n[:len(t) // 3] for (i, t), (_, n) in zip(ordered, ordered[1:] + ordered[:1])}
    rows = fingerprints.edited_versions(docs).collect()
    assert {r.doc_id: r.edited for r in rows} == expected and len(rows) == len(ordered)
    assert fingerprints.edited_versions(odd_docs).count() == odd_docs.count()
    assert fingerprints.edited_versions(no_docs).count() == 0


def test_versions_of_any_length_are_compared_alike():
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice([*"abcdefgh"], 6)) for _ in range(1000)]  # made up
    alike = lambda a, b: fingerprints.likeness([(fingerprints.digests(a), fingerprints.digests(b))])[0]
    text = " ".join(words)
    assert alike(text, f"inserted {text}") > 0.9 and alike(text, text) == alike("", "") == 1
    kept = [np.mean([alike(" ".join(words[i:i + n]), " ".join(words[i:i + n - n // 3])) for i in range(0, 900, 20)]) for n in (18, 24, 27, 30, 33, 36, 60)]
    assert min(kept) > 0.5 and np.abs(np.diff(kept)).max() < 0.1  # no jump at any length


def test_stored_fingerprints_reveal_their_differences():
    texts = [" ".join(f"word{i * i}" for i in range(400))]  # made up
    texts.append(texts[0].replace("word10000 ", "word1 "))
    parts = [fingerprints.digests(t) for t in texts]
    one, other = (set(x.tolist()) for x in parts)
    assert fingerprints.stored_differences(*fingerprints.sketches(parts)) == (one - other, other - one) != (set(), set())
    assert fingerprints.stored_differences(*fingerprints.sketches([parts[0], parts[0][:0]])) is None
