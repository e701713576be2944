"""Source mixing and URL rules against plain loops."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import mixing, url_rules


def filled(sizes, weights):
    """Targets by sharing the excess again until no source is above three times its size."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        load = sum(weights[s] for s in sizes if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weights[s] / load if load else 0 for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    names = [None, "b", "a", "Z", "é", "tiny", "none"]
    docs = [(i, names[min(5, int(rng.exponential(1.5)))], int(rng.integers(0, 400))) for i in range(3000)] + [(5000, "none", 0), (5001, "none", None)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long")
    rows = mixing.mix(frame, mixing.cycled_schedules(frame)).collect()
    sizes = {s: sum(n or 0 for _, x, n in docs if x == s) for s in names}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), [5, 2, 1] * 3))
    expected = filled(sizes, weights)
    assert len(rows) == len(docs)
    for s in names:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(expected[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - expected[s]) <= 1
    assert all(r.taken <= 3 * r.size and all(0 <= p <= 1 for p in r.positions) for r in rows)
    again = mixing.mix(frame.repartition(5), mixing.cycled_schedules(frame)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_heavy_sources_come_early(spark):
    frame = spark.createDataFrame([(i, "abc"[i % 3], 10) for i in range(3000)], "doc_id long, source string, size long")
    rows = mixing.mix(frame, mixing.cycled_schedules(frame)).collect()
    middle = {s: np.mean([p for r in rows if r.source == s for p in r.positions]) for s in "abc"}
    assert middle["a"] < middle["b"] < middle["c"]


def test_training_order_keeps_columns(odd_docs, no_docs):
    assert mixing.training_order(odd_docs).columns == odd_docs.columns
    assert mixing.training_order(no_docs).count() == 0


URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/en/x?y", "http://example.net/en", "http://example.net/de/", "http://net/",
        "http://net", "https://a.b.example.com/de/#x", "ftp://example.com/fr/de/", "http://notexample.com/de/", "http://x.org/fr/1", "x://y.org?/fr/",
        "http://deep.x.y.example.net/en/q", "http://example.network/en/", "http://a.internet/", "http://É.org/fr/", "a://b.org/fr/://c.net/"]
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("y.example.net", "", "block"), ("x.y.example.net", "/zz", "allow"), (None, "/", "block")]


def judged(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if r[0] and f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return (host, path, best[0] + best[1], best[2]) if best else (host, path, None, "allow")


def test_urls_meet_their_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "taken") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: judged(u) for i, u in enumerate(URLS)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("verdict <> 'allow' or rule is not null").count() == 0


def test_pipeline_runs_whole(spark, odd, tokenizers):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.run(spark, odd).filter("size(token_ids) > 0").count() > 500
