"""Operators against brute-force Python on small random rows with nulls and ties."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitwall.operators import asof_expand, best_row_per_group, global_row_number, ordered_list, sorted_map, top_k, top_k_per_group


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        out.append((
            rnd.randint(1, 5),
            rnd.choice([None, 1, 2, 3]),
            rnd.choice([None, 0.5, 1.0, 2.5]),
            rnd.choice([None, "a", "b", "Ä"]),
            i,
        ))
    return out


SCHEMA = "k int, a int, b double, s string, id int"


def _first(rows, key):
    """Smallest row per group under `key`, computed in Python."""
    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return best


def _nulls_last(v, descending=False):
    if v is None:
        return (1, 0)
    return (0, -v if descending else v)


def test_best_row_mixed_numeric_directions(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, SCHEMA)
    got = best_row_per_group(df, ["k"], [("a", "asc"), ("b", "desc"), ("id", "asc")]).collect()
    want = _first(rows, lambda r: (_nulls_last(r[1]), _nulls_last(r[2], True), r[4]))
    assert {r.k: r.id for r in got} == {k: r[4] for k, r in want.items()}


def test_best_row_string_ascending(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, SCHEMA)
    got = best_row_per_group(df, ["k"], [("b", "desc"), ("s", "asc"), ("id", "desc")]).collect()
    want = _first(
        rows,
        lambda r: (_nulls_last(r[2], True), (1, "") if r[3] is None else (0, r[3]), -r[4]),
    )
    assert {r.k: r.id for r in got} == {k: r[4] for k, r in want.items()}


def test_best_row_is_stable_under_repartition(spark):
    df = spark.createDataFrame(_rows(3), SCHEMA)
    order = [("a", "desc"), ("id", "asc")]
    one = sorted(best_row_per_group(df, ["k"], order).collect())
    many = sorted(best_row_per_group(df.repartition(7, "id"), ["k"], order).collect())
    assert one == many


def test_top_k_per_group_and_global(spark):
    rows = _rows(4)
    df = spark.createDataFrame(rows, SCHEMA)
    got = top_k_per_group(df, ["k"], [F.desc_nulls_last("b"), F.asc("id")], 3).collect()
    for k in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == k), key=lambda r: (_nulls_last(r[2], True), r[4]))
        assert [r.id for r in sorted((g for g in got if g.k == k), key=lambda g: g.rank)] == [r[4] for r in group[:3]]
    top = top_k(df, [F.desc_nulls_last("b"), F.asc("id")], 5).collect()
    want = sorted(rows, key=lambda r: (_nulls_last(r[2], True), r[4]))[:5]
    assert [(r.rank, r.id) for r in sorted(top, key=lambda r: r.rank)] == [(i + 1, r[4]) for i, r in enumerate(want)]


def test_global_row_number_is_dense_and_ordered(spark):
    rows = _rows(5, 500)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = global_row_number(df, [F.desc_nulls_last("b"), F.asc("id")]).collect()
    want = sorted(rows, key=lambda r: (_nulls_last(r[2], True), r[4]))
    assert sorted((r.rank, r.id) for r in got) == [(i + 1, r[4]) for i, r in enumerate(want)]


def test_asof_expand_matches_brute_force(spark):
    rnd = random.Random(6)
    rows, seen = [], set()
    for _ in range(80):
        key = (rnd.randint(1, 3), rnd.randint(1, 4), rnd.randint(1, 12))
        if key not in seen:
            seen.add(key)
            rows.append((*key, rnd.choice([None, 1, 2])))
    calendar = sorted({(y, r) for y in (1, 2, 3) for r in rnd.sample(range(1, 13), 8)})
    df = spark.createDataFrame(rows, "y int, e int, t int, v int")
    cal = spark.createDataFrame(calendar, "y int, point int")
    got = asof_expand(df, cal, ["y"], ["e"], "t", "point", "src").collect()
    want = set()
    for y, point in calendar:
        for e in {r[1] for r in rows if r[0] == y}:
            before = [r for r in rows if r[0] == y and r[1] == e and r[2] <= point]
            if before:
                last = max(before, key=lambda r: r[2])
                want.add((y, point, e, last[2], last[3]))
    assert {(r.y, r.point, r.e, r.src, r.v) for r in got} == want


def test_nesting_sorts_keys_and_values(spark):
    df = spark.createDataFrame([(1, "b", 2.0), (1, "a", 1.0), (1, "c", 3.0)], "g int, k string, v double")
    row = df.groupBy("g").agg(
        sorted_map(F.col("k"), F.col("v")).alias("m"),
        ordered_list([F.col("v")], F.col("k")).alias("l"),
    ).first()
    assert list(row.m.items()) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]
    assert row.l == ["a", "b", "c"]
