"""Byte-level BPE encoding and decoding that reuses shared passages.

A rolling hash over a few bytes cuts texts where their content says so, so
that a passage is cut alike in every document that holds it.  A Python worker
encodes a chunk once for as long as its cache keeps it; other workers encode it
again, as sharing chunks through a table would shuffle all text and its ids.
A chunk's rims are left out of this: a cut may fall inside a token.
Tokens never reach over a blank that follows other than white space, so the
text between the last such blank before a cut and the first one after it is
encoded anew; there both sides agree exactly with an encoding of the whole.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.encoding import Pieces, portions, shared_encoder

#: Bytes that the rolling hash sees, mean bytes of a chunk, and bytes of chunks that are kept.
WINDOW, MEAN_CHUNK, KEPT_BYTES = 8, 512, 32_000_000
SAFE = re.compile(r"(?<=\S) ")


def cut_places(data: np.ndarray) -> np.ndarray:
    """Where chunks of ``data`` (UTF-8 bytes) begin: the hash of the bytes before is a multiple of the mean."""
    if len(data) <= WINDOW:
        return np.array([], np.int64)
    n, rolled = len(data) - WINDOW, None
    for k in range(WINDOW):
        # A table per place in the window: each byte times a power of an odd number, spread over 32 bits.
        table = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B1) ** np.uint64(k + 1) >> np.uint64(9)).astype(np.uint32)
        part = table[data[k:k + n]]
        rolled = part if rolled is None else rolled + part
    return np.flatnonzero((rolled % MEAN_CHUNK == 0) & ((data[WINDOW:] & 0xC0) != 0x80)) + WINDOW


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes that each id stands for.

    The vocabulary writes printable Latin-1 characters as themselves and the
    other byte values, in order, as the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {i: x.content.encode() for i, x in tokenizer.get_added_tokens_decoder().items()}
    size = max([*tokenizer.get_vocab().values(), -1]) + 1
    return [added[i] if i in added else bytes(value[c] for c in tokenizer.id_to_token(i) or "") for i in range(size)]


class ChunkEncoder:
    """Encodes and decodes as the tokenizer itself would."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bytes_of = token_bytes(self.tokenizer)
        self.words = Pieces(self.tokenizer, "<u4", np.array([x.startswith(b" ") for x in self.bytes_of]))
        self.joins = Pieces(self.tokenizer, "<u4")
        self.chunks: dict[bytes, tuple] = {}
        self.kept = 0

    def _rims(self, chunk: bytes) -> tuple:
        """Text up to the first safe blank, the words between, and text from the last one; (text,) without any."""
        text = chunk.decode()
        first = SAFE.search(text)
        if not first:
            return (text,)
        last = text.rfind(" ")
        while text[last - 1].isspace():
            last = text.rfind(" ", 0, last)
        return text[:first.start()], text[first.start():last], text[last:]

    def _learn(self, chunks: set[bytes]) -> None:
        if self.kept > KEPT_BYTES:
            self.chunks.clear()
            self.kept = 0
        new = {x: self._rims(x) for x in chunks.difference(self.chunks)}
        words, odd = {}, {}
        for x, rims in new.items():
            if len(rims) == 3 and rims[1]:
                split = rims[1][1:].split(" ")
                # A blank after white space belongs to that run, so such words can't be encoded one by one.
                if all(split) and not any(map(str.isspace, "".join([w[-1] for w in split]))):
                    words[x] = split
                else:
                    odd[x] = [rims[1]]
        inner = dict(zip([*words, *odd], self.words.join([*words.values()]) + self.joins.join([*odd.values()]), strict=True))
        for x, rims in new.items():
            self.chunks[x] = (rims[0], inner.get(x, b""), rims[2]) if len(rims) == 3 else rims
            self.kept += len(x)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        raw = [x.encode() for x in texts]
        ends = np.cumsum([len(x) for x in raw])
        data = b"".join(raw)
        cuts = np.unique(np.concatenate([cut_places(np.frombuffer(data, np.uint8)), ends, [0]])).tolist()
        chunks = [data[a:b] for a, b in itertools.pairwise(cuts)]
        self._learn(set(chunks))
        per_text = np.searchsorted(cuts, ends).tolist()
        out, at = [], 0
        for to in per_text:
            parts, open_text = [], ""
            for chunk in chunks[at:to]:
                rims = self.chunks[chunk]
                if len(rims) == 1:
                    open_text += rims[0]
                else:
                    parts += (open_text + rims[0], rims[1])
                    open_text = rims[2]
            out.append([*parts, open_text])
            at = to
        joins = iter(self.joins.join([[p] for parts in out for p in parts[::2]]))
        return [np.frombuffer(b"".join(next(joins) if i % 2 == 0 else p for i, p in enumerate(parts)), "<u4") for parts in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` instead of its text and, if ``decode``, the ids' text as ``decoded``.

    ``tokenizer`` is the path of a byte-level definition, read here and sent
    to the tasks.  Special tokens are recognised where a text has them; none
    are added.  Null and empty texts have no ids.  Other columns with the
    made names are replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    rest = [c for c in docs.columns if c not in (text, "token_ids", "decoded")]
    made = [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.StringType())] * decode

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ChunkEncoder, definition.value)
        for batch in batches:
            at = 0
            for texts in portions(batch.column(text)):
                ids = encoder.encode(texts)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                columns = [batch.column(c).slice(at, len(texts)) for c in rest]
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32))))
                if decode:
                    columns.append(pa.array([encoder.decode(x) for x in ids], pa.string()))
                yield pa.record_batch(columns, names=[*rest, *(f.name for f in made)])
                at += len(texts)

    return docs.select(*(f"`{c}`" for c in [*rest, text])).mapInArrow(encode, T.StructType([*(docs.schema[c] for c in rest), *made]))
