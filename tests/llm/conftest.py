"""Documents made up for the tests, with nulls, ties, repeats and clashing column names."""

from __future__ import annotations

import os

import pytest

TEXTS = [None, "", "   ", "one two three four five", "One  two three\nfour five", "one two three four five", "a",
         "x" * 70_000, "word " * 30_000, "Ünïcödé “quotes” <|endoftext|> İ, ß. 漢字", "tab\tand\r\nlines\n\n\nend ", "a  b   c \n d"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "s" if i % 3 else None, i * 1.5, i) for i, t in enumerate(TEXTS)]
    rows += [(3, "one two three four five", "s", 0.0, 1), (None, "no id", None, None, None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, row_number int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
