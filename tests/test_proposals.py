"""Proposed dependencies, comments and requested cases against brute force over small tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.jobs import cases
from tessera.operators import comments, dependencies, requests
from tessera.sources.tables import TableSet, read_table
from tests.oracle import assert_same, duck


def plain_dependencies(rows: list[tuple], columns: list[str], size: int, least_percent: int) -> set:
    """Every set of columns against every other column, pair by pair of rows."""
    holds, found = set(), set()
    for n in range(1, size + 1):
        for x in combinations(range(len(columns)), n):
            for a in set(range(len(columns))) - set(x):
                part = [r for r in rows if None not in [r[i] for i in (*x, a)]]
                agree = [(r, s) for r, s in combinations(part, 2) if all(r[i] == s[i] for i in x)]
                if any(r[a] != s[a] for r, s in agree):
                    continue
                holds.add((x, a))
                support = len({id(r) for pair in agree for r in pair})
                if support and support * 100 >= least_percent * len(rows) and not any((y, a) in holds for k in range(1, n) for y in combinations(x, k)):
                    found.add((",".join(columns[i] for i in x), columns[a], support))
    return found


@pytest.mark.parametrize("seed,n,percent", [(1, 60, 1), (2, 40, 10), (3, 25, 40), (4, 2, 1), (5, 0, 1)])
def test_dependencies(spark, seed, n, percent):
    dice = random.Random(seed)
    rows = set()
    for _ in range(n):
        a, b, c = dice.randrange(6), dice.randrange(5), dice.randrange(4)
        row = (a, a % 2, a + b, f"{b}", c, a * 100 + b * 10 + c, None)
        rows.add(tuple(None if dice.random() < 0.1 else v for v in row))
    rows, columns = list(rows), list("abcdefg")
    table = spark.createDataFrame(rows, "a int, b int, c long, d string, e int, f int, g int")
    found = dependencies.minimal_dependencies(table, 3, percent)
    assert {tuple(r) for r in found.collect()} == plain_dependencies(rows, columns, 3, percent)


def test_dependencies_of_a_few_sets_at_a_time(spark, monkeypatch):
    """Sets are looked at in turn where all of their keys would be too many for the disks."""
    monkeypatch.setattr(dependencies, "KEYS_AT_ONCE", 250)
    looked, survey = [], dependencies._survey
    monkeypatch.setattr(dependencies, "_survey", lambda rows, columns, sets: looked.append(len(sets)) or survey(rows, columns, sets))
    dice = random.Random(6)
    rows = list({(a := dice.randrange(6), b := dice.randrange(5), a + b, dice.choice([None, 1, 2])) for _ in range(70)})
    found = dependencies.minimal_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int"), 3)
    assert {tuple(r) for r in found.collect()} == plain_dependencies(rows, list("abcd"), 3, 1)
    assert len(looked) > 3 and max(looked) <= 250 // len(rows)


def test_dependencies_of_many_columns(spark):
    """More columns than fit into one word of prints, the last one following from the first."""
    names = [f"c{i:02}" for i in range(20)]
    table = spark.createDataFrame([(i // 2, *((i * k) % 7 for k in range(1, 19)), i // 2 % 5) for i in range(40)], names)
    found = {(r.determinants, r.dependent): r.n_support for r in dependencies.minimal_dependencies(table, 1).collect()}
    assert found[("c00", "c19")] == 40 and ("c19", "c00") not in found and ("c00", "c01") not in found


def test_comments(spark):
    tables = TableSet(spark, frames={
        ("S", "A"): spark.createDataFrame([(1, "x", True), (2, "y", None), (2, None, None), (None, "1", None)], "n int, t string, f boolean"),
        ("S", "B"): spark.sql("select * from values (1.0D, 2.00, 'x', date'2026-01-01'), (7.5D, 1.00, 'z', null) as t(d, m, t, day)"),
        ("S", "C"): spark.sql("select * from values (timestamp'2026-01-01 00:00:00', 'q') as t(at, t)")})
    catalog = spark.createDataFrame([
        ("S", "A", "N", None), ("s", "a", "t", ""), ("S", "A", "F", None), ("S", "C", "AT", None), ("S", "C", "T", " "), ("S", "A", "GONE", None),
        ("S", "B", "D", "a double"), ("S", "B", "M", "an amount"), ("S", "B", "T", "a text"), ("S", "B", "DAY", "a day"), ("OTHER", "A", "N", "no")],
        "schema_name string, table_name string, column_name string, comment string")
    found = {tuple(r) for r in comments.suggest_comments(tables, catalog, "S", ["a", "b", "c", "missing"]).collect()}
    assert found == {("a", "n", "b.m", "an amount", 1.0), ("a", "t", "b.t", "a text", 1 / 3), ("a", "f", None, None, None), ("c", "at", "b.day", "a day", 1.0)}


def test_comments_from_a_part_of_the_values(spark):
    tables = TableSet(spark, frames={("S", "A"): spark.range(60000).toDF("n"), ("S", "B"): spark.range(0, 120000, 3).toDF("third"),
                                     ("S", "C"): spark.range(18000).toDF("less")})
    catalog = spark.createDataFrame([("S", "A", "N", None), ("S", "B", "THIRD", "third"), ("S", "C", "LESS", "less")],
                                    "schema_name string, table_name string, column_name string, comment string")
    row, = comments.suggest_comments(tables, catalog, "S", ["a", "b", "c"], sampled=5000).collect()
    assert row.comment == "third" and abs(row.overlap - 1 / 3) < 0.05


def plain_distance(a: str, b: str) -> int:
    """Edits between two texts, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("letters,longest,most", [("abé", 7, 2), ("ab.", 8, 2), ("ab.", 8, 1), ("a.", 7, 3)])
def test_nearest_names(spark, letters, longest, most):
    dice = random.Random(7)
    word = lambda: "".join(dice.choice(letters) for _ in range(dice.randrange(longest)))
    names, known = {word() for _ in range(150)} | {"a" * 5000}, {word() for _ in range(40)}
    frame = lambda words: spark.createDataFrame([(w,) for w in words] * 2 + [(None,)], "name string")
    found = {r["name"]: (r.distance, r.n_nearest, r.nearest) for r in requests.nearest_names(frame(names), frame(known), most).collect()}
    expected = {}
    for name in names:
        near = sorted((d, k) for k in known if abs(len(k) - len(name)) <= most and (d := plain_distance(name, k)) <= most)
        if near:
            expected[name] = (near[0][0], sum(d == near[0][0] for d, _ in near), near[0][1])
    assert found == expected


def test_shortened_names_are_not_broadcast(spark):
    """A few names have very many shortened forms, which no task or driver must hold in whole."""
    names = spark.range(50).select(F.concat(F.lit("SCHEMA.TABLE_"), "id", F.lit(".COLUMN")).alias("name"))
    plan = requests._alike(names, names, 2)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
