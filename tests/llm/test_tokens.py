"""Encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import bpe, token_sequences
from tessera.llm.encoding import WordEncoder
from tessera.session import new_run_dir

PARTS = st.sampled_from(["the", "a", "Zz", " ", "  ", "\n", "\t", ",", ".", "'s", "12", "é", "Σ", "İ", "J̌", "漢字", "\xa0", "\x1c", "<|endoftext|>", "_"])


@pytest.fixture(scope="module")
def both(tokenizers):
    made = {}
    for name, kind in (("byte_bpe_50k.json", bpe.ChunkEncoder), ("word_bpe_49k.json", WordEncoder)):
        with open(f"{tokenizers}/{name}", encoding="utf-8") as f:
            definition = f.read()
        made[name[:4]] = Tokenizer.from_str(definition), kind(definition)
    return made


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=60).map("".join), min_size=1, max_size=20))
def test_reuse_changes_no_token(both, texts):
    texts.append("".join(texts) * 20)
    library, chunks = both["byte"]
    found = chunks.encode(texts)
    assert [x.tolist() for x in found] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [chunks.decode(x) for x in found] == texts
    library, words = both["word"]
    assert [np.frombuffer(x, words.dtype).tolist() for x in words.encode(texts)] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_encoded_documents_keep_other_columns(odd_docs, no_docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    rows = bpe.encode_documents(odd_docs, path, decode=True).collect()
    assert sorted(((r.doc_id, r.decoded) for r in rows), key=str) == sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=str)
    assert bpe.encode_documents(no_docs, path).columns == ["doc_id", "source", "score", "row_number", "token_ids"]


def test_token_files_give_back_every_document(spark, odd_docs, no_docs, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    index = token_sequences.write_tokens(odd_docs, path, 2, new_run_dir(spark, "tokens"), length=16)
    rows = sorted(token_sequences.read_tokens(index).collect(), key=lambda r: r.start)
    texts = {}
    for r in odd_docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        texts.setdefault(r.doc_id, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    assert len(rows) == odd_docs.count()
    assert all((r.n_tokens, r.ids_crc32) in texts[r.doc_id] for r in rows)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    source = token_sequences.TokenFile(index.first().file)
    assert source.file.get_batch(0).column("ids").type.list_size == source.file.get_batch(0).column("mask").type.list_size == 16
    assert token_sequences.write_tokens(no_docs, path, 2, new_run_dir(spark, "tokens")).count() == 0


def test_caches_stay_small_for_texts_without_blanks(tokenizers):
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9F00, 3000))) for _ in range(60)]  # made up
    for encoder, name in ((bpe.ChunkEncoder, "byte_bpe_50k.json"), (WordEncoder, "word_bpe_49k.json")):
        definition = Path(tokenizers, name).read_text(encoding="utf-8")
        made, plain = encoder(definition), Tokenizer.from_str(definition)
        plain.no_truncation()
        for i in range(0, 60, 20):
            ids = [np.frombuffer(x, made.dtype) if isinstance(x, bytes) else x for x in made.encode(texts[i:i + 20])]
            assert [x.tolist() for x in ids] == [plain.encode(t, add_special_tokens=False).ids for t in texts[i:i + 20]]
        caches = [made.runs] if encoder is WordEncoder else [made.words, made.joins]
        assert sum(len(k) + len(v) for c in caches for k, v in c.known.items()) < 100_000
