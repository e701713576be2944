"""Repairs conversations to an optional system turn, then user and assistant in turn.

Faulty turns are deleted, given another role or kept, and missing ones inserted,
at the least cost.  What a conversation has come to is one of four states:
nothing yet, or a last turn by the system, the user or the assistant.  A vector
of four costs computed from the front meets one computed from the back in the
middle; the best state there parts the problem into two halves, solved alike.
So only the vectors are held, never a table of all turns.

Of several cheapest repairs the one whose letters come first in ASCII order is
taken: each cost from the front carries the place of its letters among those
of the other states.  Letters that end with the same turn never begin one
another, so these places settle every tie.

Long conversations are cut into pieces.  A piece acts like a single turn: what
it costs from each state to each other is all that the rest must know.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.tables import save

#: Turns, and characters, after which a piece of a conversation ends.
PIECE_TURNS, PIECE_CHARS = 5000, 4_000_000
#: Costs of the edits; a kept turn costs nothing, and one that was cut short costs more unless it is deleted.
RENAME, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: What closes a conversation, with its cost, by the state it ends in.
CLOSING = {NOTHING: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
SPACE = " \t\n\v\f\r"

Step = dict[int, dict[int, tuple]]


def _turn_step(initial: str, fault: int) -> Step:
    """The cheapest letters, and their cost, that lead over one turn from each state to each other."""
    step: Step = {}
    for start in FOLLOWING:
        found = step[start] = {}
        state, inserted = start, 0
        while inserted < 3:  # a third insertion would lead back
            edits = [(DELETE, "D", state)]
            if fault in (SOUND, TRUNCATED):
                worse = CUT_SHORT * (fault == TRUNCATED)
                edits.append((RENAME + worse, "R", FOLLOWING[state]))
                if initial == "s" and state == NOTHING:
                    edits.append((worse, "K", SYSTEM))
                if initial == ROLES[FOLLOWING[state]][0]:
                    edits.append((worse, "K", FOLLOWING[state]))
            for cost, letter, end in edits:
                found[end] = min(found.get(end, (99, "")), (INSERT * inserted + cost, "I" * inserted + letter))
            state, inserted = FOLLOWING[state], inserted + 1
    return step


#: A step for each kind of turn: its role's initial (any other: blank) and its fault.
STEPS = {initial + str(fault): _turn_step(initial, fault) for initial in "sua " for fault in (SOUND, TRUNCATED, DUPLICATE, BLANK)}


def forward(steps: Iterable[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state after the steps: the least cost, and the place of its letters among all states'."""
    states = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (cost, place) in states.items():
            for end, (more, letters) in step[state].items():
                way = cost + more, place, letters
                if end not in best or way < best[end]:
                    best[end] = way
        ordered = sorted(best, key=lambda end: best[end][1:])
        states = {end: (best[end][0], place) for place, end in enumerate(ordered)}
    return states


def backward(steps: list[Step], end: int) -> dict[int, int]:
    """For each state before the steps: the least cost that leads to ``end``."""
    costs = {end: 0}
    for step in reversed(steps):
        costs = {state: min(ways) for state, ends in step.items() if (ways := [more + costs[e] for e, (more, _) in ends.items() if e in costs])}
    return costs


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step of the best way from ``start`` to ``end``."""
    if len(steps) < 2:
        return [end] * len(steps)
    half = len(steps) // 2
    front, back = forward(steps[:half], start), backward(steps[half:], end)
    middle = min(front.keys() & back.keys(), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return crossings(steps[:half], start, middle) + crossings(steps[half:], middle, end)


def last_state(steps: Iterable[Step], start: int) -> int:
    """The state in which the best repair leaves the last turn, before what closes the conversation."""
    ends = forward(steps, start)
    return min(ends, key=lambda s: (ends[s][0] + CLOSING[s][0], ends[s][1]))


def repair(kinds: tuple[str, ...], start: int = NOTHING, end: int | None = None) -> tuple[int, list[str]]:
    """Cost and letters of the best repair, by turn; without ``end`` the conversation ends here and may get one more entry."""
    steps = [STEPS[kind] for kind in kinds]
    final = last_state(steps, start) if end is None else end
    states = [start, *crossings(steps, start, final)]
    ways = [step[a][b] for step, a, b in zip(steps, states, states[1:], strict=False)]
    if end is None:
        ways.append(CLOSING[final])
    return sum(cost for cost, _ in ways), [letters for _, letters in ways]


@lru_cache(100_000)
def short_repair(kinds: tuple[str, ...], start: int, end: int | None) -> tuple[int, list[str]]:
    """``repair``, remembered: short conversations are much alike in kinds."""
    return repair(kinds, start, end)


def fault_of(role: str, text: str, seen: bool) -> int:
    """The first fault that a turn has; ``seen`` tells that its role and text came before."""
    said = text.rstrip(SPACE)
    return BLANK if not said else DUPLICATE if seen else SOUND if said[-1] in ".!?" else TRUNCATED


def kinds_of(turns: list[dict], repeated: Iterable[int] = ()) -> tuple[str, ...]:
    """The kind of each turn; ``repeated`` are places of turns known from earlier pieces."""
    seen, known, kinds = set(), set(repeated), []
    for i, t in enumerate(turns):
        said = t["role"], t["text"]
        initial = t["role"][:1]
        kinds.append((initial if initial in ("s", "u", "a") else " ") + str(fault_of(*said, said in seen or i in known)))
        seen.add(said)
    return tuple(kinds)


def edited(turns: list[dict], letters: list[str], state: int) -> list[dict]:
    """The turns that remain, with their roles and those inserted."""
    out = []
    for turn, edits in itertools.zip_longest(turns, letters):
        for edit in edits or "":
            if edit == "K":
                out.append({"role": turn["role"], "text": turn["text"]})
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[turn["role"][0]]
            elif edit != "D":
                state = FOLLOWING[state]
                out.append({"role": ROLES[state], "text": turn["text"] if edit == "R" else ""})
    return out


TURN = "struct<turn:long,role:string,text:string>"


def _typed(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with further columns."""
    return df.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in types.items())).schema


def _pieces(conversations: DataFrame) -> DataFrame:
    """``conv_id, piece, turns``: sorted turns of one conversation; ``piece`` ascends along it."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    order = ["conv_id", "turn", "role", "said"]  # a digest keeps whole texts out of the limits between partitions
    ordered = (rows.withColumn("said", F.md5("text")).repartitionByRange(*order).sortWithinPartitions(*order)
               .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("piece")))
    schema = _typed(conversations.select("conv_id"), piece="long", turns=f"array<{TURN}>")
    turn_type = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, held, size = [], None, 0

        def batch_of(rows: list) -> pa.RecordBatch:
            ids, pieces, turns = zip(*rows, strict=True)
            return pa.record_batch([pa.array(ids, batch.schema.field("conv_id").type), pa.array(pieces, pa.int64()), pa.array(turns, turn_type)], names=["conv_id", "piece", "turns"])

        for batch in batches:
            for row in batch.to_pylist():
                conv_id, piece = row.pop("conv_id"), row.pop("piece")
                if held is None or held[0] != conv_id or len(held[2]) == PIECE_TURNS or size > PIECE_CHARS:
                    if held:
                        done.append(held)
                    held, size = (conv_id, piece, []), 0
                held[2].append(row)
                size += len(row["text"])
            if done:
                yield batch_of(done)
                done = []
        if held:
            yield batch_of([held])

    return save(ordered.mapInArrow(cut, schema), "conversation-pieces")


def _joints(pieces: DataFrame) -> DataFrame:
    """What the pieces of conversations with several must know of each other.

    ``piece, start, end, repeated, before``: the states it leads between (no
    ``end`` for the last one), the places of turns that were said in earlier
    pieces, and the turn before it.
    """
    several = save(pieces.groupBy("conv_id").count().filter("count > 1").select(F.col("conv_id").alias("id")), "long-conversations")
    parts = pieces.join(several, F.col("conv_id").eqNullSafe(F.col("id")), "left_semi")
    said = save(parts.select("conv_id", "piece", F.posexplode("turns").alias("place", "t")).select(
        "piece", "place", F.sha2(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), "t.role", "t.text"), 256).alias("said")), "turns-said")
    firsts = save(said.groupBy("said").agg(F.min("piece").alias("first")), "turns-first-said")  # written, so that a busy turn's join can be split
    repeated = said.join(firsts, "said").filter("piece > first").groupBy("piece").agg(F.collect_list("place").alias("repeated"))

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = []
            for row in batch.select(["turns", "repeated"]).to_pylist():
                steps = [STEPS[k] for k in kinds_of(row["turns"], row["repeated"] or ())]
                ways.append([x for start in FOLLOWING for end, way in forward(steps, start).items() for x in (start, end, *way)])
            kept = [c for c in batch.schema.names if c != "turns"]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(ways, pa.list_(pa.int64()))], names=[*kept, "ways"])

    def states(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        steps = []
        for ways in rows["ways"]:
            step: Step = {}
            for start, end, *way in np.reshape(ways, (-1, 4)).tolist():
                step.setdefault(start, {})[end] = tuple(way)
            steps.append(step)
        ends = crossings(steps, NOTHING, last_state(steps, NOTHING))
        return pd.DataFrame({"piece": rows["piece"], "start": [NOTHING, *ends[:-1]], "end": pd.array([*ends[:-1], None], "Int64"),
                             "repeated": rows["repeated"], "last_turn": rows["last_turn"].shift().astype("Int64"), "last_role": rows["last_role"].shift()})

    last = F.element_at("turns", -1)
    known = parts.join(repeated, "piece", "left").select("conv_id", "piece", "repeated", last["turn"].alias("last_turn"), last["role"].alias("last_role"), "turns")
    schema = _typed(known.drop("turns"), ways="array<long>")
    # A group has one short row for each piece of a conversation.
    return save(known.mapInArrow(costs, schema).groupBy("conv_id").applyInPandas(
        states, "piece long, start int, end int, repeated array<int>, last_turn long, last_role string"), "conversation-joints")


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns after repair, with what was wrong and what was done.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are left
    out.  Turns are taken in order, null ones first; those with the same number
    by role and a digest of the text.  A null role or text counts as a blank,
    a null ``conv_id`` as a conversation of its own.

    Returns a row for each piece of a conversation (nearly all have one):
    ``conv_id, piece``, counts of faulty turns (``blank, duplicate,
    truncated``), of neighbours whose roles may not follow each other
    (``illegal``), ``cost``, the lowest and highest turn number and how many
    there are (``low, high, numbers``), ``audit`` (a letter for each edit: Keep,
    Rename the role, Delete, Insert), ``turns`` (``role, text``), and ``whole``
    if the conversation has no other piece.
    """
    pieces = _pieces(conversations)
    joined = pieces.join(_joints(pieces), "piece", "left")
    schema = _typed(pieces.select("conv_id", "piece"), **dict.fromkeys(("low", "high", "numbers", *COUNTS), "long"),
                    audit="string", turns="array<struct<role:string,text:string>>", whole="boolean")
    kinds = [pa.int64()] * (3 + len(COUNTS)) + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.bool_()]

    def mended(row: dict) -> tuple:
        turns, whole = row["turns"], row["start"] is None
        found = kinds_of(turns, row["repeated"] or ())
        start = NOTHING if whole else row["start"]
        cost, letters = (short_repair if len(found) < 50 else repair)(found, start, row["end"])
        faults = [int(k[1]) for k in found]
        roles = "".join(([] if whole or row["last_role"] is None else [row["last_role"][:1] or " "]) + [t["role"][:1] or " " for t in turns])
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
        numbers = {t["turn"] for t in turns} - {None}
        fresh = len(numbers - {row["last_turn"]})
        return (min(numbers, default=None), max(numbers, default=None), fresh, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
                illegal, cost, "".join(letters), edited(turns, letters, start), whole)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*map(mended, batch.select([c for c in batch.schema.names if c != "conv_id"]).to_pylist()), strict=True) if len(batch) else [[]] * len(kinds)
            yield pa.record_batch([batch.column("conv_id"), batch.column("piece"), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))], names=schema.names)

    return joined.mapInArrow(mend, schema)


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its counts, the numbers missing between its turns, its audit and a digest.

    The digest is the SHA-256 of all repaired turns, ``role:text``, with line
    feeds between them.  It needs them in order, so the texts of a conversation
    in several pieces stream through one task; no other texts are shuffled.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t.role, t.text)), "\n")
    kept = F.size("turns") > 0
    rows = repaired.select("conv_id", "piece", "low", "high", "numbers", *COUNTS, "audit", F.when(kept, lines).alias("lines"), "whole").select(
        "*", F.when(F.col("whole"), F.sha2(F.coalesce("lines", F.lit("")), 256)).alias("digest")).withColumn("lines", F.when(~F.col("whole"), F.col("lines")))
    schema = _typed(rows.select("conv_id"), **dict.fromkeys(("gaps", *COUNTS), "long"), audit="string", repaired_sha256="string")

    def row_of(parts: Iterable[dict]) -> list:
        low, high, numbers, totals, audit, digest, any_lines = None, None, 0, [0] * len(COUNTS), [], hashlib.sha256(), False
        for part in parts:
            if part["low"] is not None:
                low, high = part["low"] if low is None else low, part["high"]
            numbers += part["numbers"]
            totals = [a + part[c] for a, c in zip(totals, COUNTS, strict=True)]
            audit.append(part["audit"])
            if part["lines"] is not None:
                digest.update((b"\n" if any_lines else b"") + part["lines"].encode())
                any_lines = True
        gaps = 0 if low is None else high - low + 1 - numbers
        return [part["conv_id"], gaps, *totals, "".join(audit), part["digest"] or digest.hexdigest()]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        conv_type = first.schema.field("conv_id").type
        rows = (row for batch in itertools.chain([first], batches) for row in batch.to_pylist())
        merged = (row_of(parts) for _, parts in itertools.groupby(rows, key=lambda r: r["conv_id"]))
        while some := list(itertools.islice(merged, 5000)):
            columns = list(zip(*some, strict=True))
            yield pa.record_batch([pa.array(columns[0], conv_type), *(pa.array(x) for x in columns[1:])], names=schema.names)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(merge, schema)
