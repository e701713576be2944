"""Languages by held-out accuracy, odd texts and texts in none of the learned languages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import jobs, languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").dropna()
    rows = jobs.document_languages(spark, sf001).join(docs, "doc_id").collect()
    tested = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and 250 < len(tested) < 420
    assert np.mean([r.lang_pred == r.lang for r in tested]) > 0.98
    assert np.mean([r.rejected for r in tested]) < 0.1 and all(0 <= r.score <= 1 for r in rows)


def test_strange_texts_are_rejected(spark):
    # Sentences made up for the test.
    english = ["the cat sat on the mat", "a dog ran to the house", "she gave the man a hat", "that is the way to the house"]
    german = ["der hund und die katze", "das ist ein haus und ein hof", "die frau gab dem mann einen hut", "wir sind nicht zu hause"]
    rows = [(i, f"{a} and {b}", "en") for i, (a, b) in enumerate((a, b) for a in english for b in english)]
    rows += [(100 + i, f"{a} und {b}", "de") for i, (a, b) in enumerate((a, b) for a in german for b in german)]
    docs = spark.createDataFrame([*rows, (None, "the", None), (200, "1234", "en")], "doc_id long, text string, lang string")
    model = languages.fit_languages(docs, F.lit(True))
    assert {*model.languages} == {"en", "de"} and len(model.languages) > 2  # several centroids for each
    assert [model.identify(t)[0] for t in ("The man ran to the cat.", "Das ist die Katze und der Hund")] == ["en", "de"]
    assert not model.identify(rows[5][1])[2] and model.identify("zyxw qqqq vvvv jjjj")[2]
    assert model.identify("12, 34!") == model.identify(None) == (languages.UNDETERMINED, 0.0, True)


def test_odd_documents(odd_docs, no_docs):
    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx").when(F.col("doc_id") > 4, "yy"))
    model = languages.fit_languages(docs, F.lit(True))
    found = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2}
    assert languages.identify_languages(docs, model).count() == docs.count()
    empty = languages.fit_languages(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in languages.identify_languages(docs, empty).collect()} == {"und"}
    assert languages.identify_languages(no_docs, model).count() == 0
