"""Repairs against a search of all edits, whole and in pieces.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from tessera.llm import turns


def searched(rows):
    """The cheapest, then ASCII-least edits of ``(initial, fault)`` rows, by trying all in that order."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit
        if (at, out[-1:]) in seen or not re.fullmatch("(s?(ua)*u?)?", out):
            continue
        seen.add((at, out[-1:]))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, out + role))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if fault < 2:
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + 3 * fault, audit + "R", at + 1, out + role))
                heapq.heappush(heap, (cost + 3 * fault, audit + "K", at + 1, out + initial))


def test_repairs_equal_a_full_search():
    rng = random.Random(4)
    cases = [list(x) for n in range(4) for x in itertools.product([(i, f) for i in "sua " for f in (0, 1, 3)], repeat=n)]
    cases += [[(rng.choice("suuuaaa "), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(rng.randrange(4, 30))] for _ in range(500)]
    for rows in cases:
        cost, letters = turns.repair(tuple(i + str(f) for i, f in rows))
        assert (cost, "".join(letters)) == searched(rows)


def reported(rows):
    """The summary of one conversation's ``(turn, role, text)`` rows, in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append(3 if not said else 2 if (role, text) in seen else 0 if said[-1] in ".!?" else 1)
        seen.add((role, text))
    cost, audit = searched([(r[:1] if r[:1] in ("s", "u", "a") else " ", f) for (_, r, _), f in zip(rows, faults)])
    kept, at, names = [], 0, {"u": "user", "a": "assistant"}
    for letter in audit:
        following = "a" if kept and kept[-1][0] == "u" else "u"
        if letter in "RI":
            kept.append(f"{names[following]}:{rows[at][2] if letter == 'R' else ''}")
        elif letter == "K":
            kept.append(f"{rows[at][1]}:{rows[at][2]}")
        at += letter != "I"
    numbers = {t for t, _, _ in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(3), faults.count(2), faults.count(1), illegal, cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("piece", [1, 3, 5000])
def test_conversations_in_pieces(spark, monkeypatch, piece):
    monkeypatch.setattr(turns, "PIECE_TURNS", piece)
    rng = random.Random(piece)
    texts = ["Yes.", "No", "Why?", "", " \n", "Go on.", "Well, well!", "One\ntwo", "Ünïcödé."]
    conversations = {i: [(t if i % 5 else None if t < 2 else t + t // 3, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(texts))
                         for t in range(rng.randrange(1, 12))] for i in [None, *range(40)] if i is not None}
    conversations[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    rows = [(i, *r, "x") for i, c in conversations.items() for r in c]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    md5 = lambda t: hashlib.md5(t.encode()).hexdigest()
    expected = {i: reported(sorted(c, key=lambda r: (r[0] is not None, r[0], r[1], md5(r[2])))) for i, c in conversations.items()}
    found = turns.summarise(turns.repair_conversations(docs)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    row = turns.summarise(turns.repair_conversations(docs)).first()
    assert (row.gaps, row.blank, row.duplicate, row.illegal, row.audit) == (0, 1, 1, 2, "DKDI")
    assert turns.summarise(turns.repair_conversations(docs.limit(0))).count() == 0
