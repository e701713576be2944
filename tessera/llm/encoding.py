"""Exact tokenising with reuse: what was encoded once isn't encoded again.

Encoders live as long as a Python worker, so tasks profit from those before
them.  Their caches hold short pieces only, as long ones hardly recur, and are
emptied when they reach a set number of them.  So their size is bounded in
bytes whatever the texts are.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Cached pieces of one encoder, characters of the longest, and characters that are tokenised at a time.
MAX_PIECES, LONGEST_PIECE, PORTION_CHARS = 1_500_000, 48, 2_000_000
_ENCODERS: dict = {}


def shared_encoder(make: Callable, definition: str):
    """This worker's encoder for a tokenizer's JSON text."""
    key = (make, hash(definition))
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[key] = make(definition)
    return _ENCODERS[key]


def portions(column: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """The texts of an Arrow column, nulls as empty, in lists of a few million characters."""
    held, size = [], 0
    for value in column:
        text = value.as_py() or ""
        held.append(text)
        size += len(text)
        if size >= PORTION_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


class Pieces:
    """Token ids of short texts, as bytes of little-endian integers.

    ``marked`` tells for each id whether its token begins a word (or ends one,
    if ``ends``).  Words are then encoded many at a time, with blanks between
    them, and their ids told apart by those marks.  Without it each text is
    encoded by itself.
    """

    def __init__(self, tokenizer, dtype: str, marked: np.ndarray | None = None, ends: bool = False):
        self.tokenizer, self.dtype, self.marked, self.ends = tokenizer, np.dtype(dtype), marked, ends
        self.known: dict[str, bytes] = {}
        self.passing: list[str] = []  # long pieces, known until the texts at hand are done

    def encode_apart(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, after a blank."""
        ids = np.array(self.tokenizer.encode_batch_fast([f" {' '.join(words)}"], add_special_tokens=False)[0].ids, self.dtype)
        places = np.flatnonzero(self.marked[ids])
        if len(places) != len(words):  # some word has no mark or several
            return self.encode_apart([f" {x}" for x in words])
        edges = [0, *((places + 1) if self.ends else np.append(places[1:], len(ids))).tolist()]
        flat, size = ids.tobytes(), self.dtype.itemsize
        return [flat[a * size:b * size] for a, b in itertools.pairwise(edges)]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that aren't known yet."""
        new, encode = iter(pieces), self.encode_apart if self.marked is None else self.encode_words
        while some := list(itertools.islice(new, 500)):
            self.remember(zip(some, encode(some), strict=True))

    def remember(self, found: Iterable[tuple[str, bytes]]) -> None:
        """Add the ids of some pieces."""
        found = dict(found)
        self.known.update(found)
        self.passing += [piece for piece in found if len(piece) > LONGEST_PIECE]

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each list of pieces, end to end."""
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        found = [list(map(self.known.get, pieces)) for pieces in texts]
        gaps = [[i for i, ids in enumerate(x) if ids is None] if None in x else () for x in found]
        self.learn({pieces[i] for pieces, places in zip(texts, gaps, strict=True) for i in places})
        for pieces, x, places in zip(texts, found, gaps, strict=True):
            for i in places:
                x[i] = self.known[pieces[i]]
        for piece in self.passing:
            self.known.pop(piece, None)
        self.passing.clear()
        return [b"".join(x) for x in found]


class Runs(Pieces):
    """Runs between blanks, for tokenizers that lower-case and mark where a word ends."""

    def learn(self, pieces: Iterable[str]) -> None:
        """Words are encoded in lower case and without a closing comma or full stop, which are tokens of their own."""
        plain, odd = {}, []
        for piece in pieces:
            word, end = (piece[:-1], piece[-1]) if piece[-1:] in (",", ".") else (piece, "")
            lower = word.lower()
            if lower.isalpha() and max(word) < "\u0250":  # Latin letters, in lower case too
                plain[piece] = lower, end
            else:
                odd.append(piece)
        ends = dict(zip(("", ",", "."), self.encode_apart(["", ",", "."]), strict=True))
        super().learn({word for word, _ in plain.values()}.difference(self.known))
        self.remember((piece, self.known[word] + ends[end]) for piece, (word, end) in plain.items())
        for some in range(0, len(odd), 20_000):
            self.remember(zip(odd[some:some + 20_000], self.encode_apart(odd[some:some + 20_000]), strict=True))


class WordEncoder:
    """For tokenizers that ignore case and white space, write ``</w>`` where a word ends, and part words from signs."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        size = max(tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        ends = np.array([(tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.runs = Runs(tokenizer, self.dtype.str, ends, ends=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.runs.join([(x.lower() if x.isascii() else x).replace("\n", " ").split(" ") for x in texts])
