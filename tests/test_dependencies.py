"""Dependency and key discovery against brute-force distinct counts and hand-made relations."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tablewright.operators import dependencies as dep
from tablewright.plans import wine
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (wine.determined_columns, wine.DETERMINED_COLUMNS_SQL),
    (wine.discover_fds, wine.DISCOVER_FDS_SQL),
    (wine.check_superkey, wine.CHECK_SUPERKEY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_brute_force_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def armstrong_rows(columns, closed_sets):
    """A relation whose dependencies are exactly those of the given closed column sets."""
    rows = [tuple(0 for _ in columns)]
    for n, closed in enumerate(closed_sets, start=1):
        rows.append(tuple(0 if c in closed else n for c in columns))
    return rows


def closure(attrs, fds):
    out = set(attrs)
    changed = True
    while changed:
        changed = False
        for lhs, rhs in fds:
            if set(lhs) <= out and not set(rhs) <= out:
                out |= set(rhs)
                changed = True
    return out


def relation_for(spark, columns, fds):
    closed = {frozenset(closure(s, fds)) for k in range(len(columns)) for s in combinations(columns, k)}
    closed.discard(frozenset(columns))
    rows = armstrong_rows(columns, sorted(closed, key=sorted))
    schema = ", ".join(f"{c} long" for c in columns)
    return spark.createDataFrame(rows, schema)


CASES = [
    (["name", "category", "color", "department", "price"],
     [(["name"], ["color"]), (["category"], ["department"]), (["color", "category"], ["price"])],
     [["name", "category"]], 7),
    (["A", "B", "C", "D"], [(["A", "B"], ["C"]), (["A", "D"], ["B"]), (["B"], ["D"])], [["A", "B"], ["A", "D"]], 5),
    (["cru", "type", "client", "remise"], [(["cru"], ["type"]), (["type", "client"], ["remise"])],
     [["cru", "client"]], 3),
    (["n_veh", "type", "couleur", "marque", "puissance"],
     [(["n_veh"], ["type", "couleur"]), (["type"], ["marque", "puissance"])], [["n_veh"]], 15),
]


@pytest.mark.parametrize("columns,fds,keys,n_proper_superkeys", CASES)
def test_keys_recovered_from_rows(spark, columns, fds, keys, n_proper_superkeys):
    df = relation_for(spark, columns, fds)
    found = sorted(r["cols"] for r in dep.discover_keys(spark, df, max_size=len(columns)).collect())
    assert found == sorted(keys)
    supers = dep.discover_superkeys(spark, df, max_size=len(columns)).collect()
    assert len(supers) == n_proper_superkeys


def test_closure_and_fds_follow_the_rules(spark):
    columns, fds = ["A", "B", "C", "D"], [(["A", "B"], ["C"]), (["A", "D"], ["B"]), (["B"], ["D"])]
    df = relation_for(spark, columns, fds)
    got = {r["column"] for r in dep.determined_columns(df, ["B"]).collect()}
    assert got == {"D"}
    found = {(tuple(r["lhs"]), r["rhs"]) for r in dep.discover_fds(df, 3).collect()}
    expected = {(s, c) for k in (1, 2, 3) for s in combinations(columns, k) for c in columns
                if c not in s and c in closure(s, fds)}
    assert found == expected


def test_no_key_within_cap_is_empty(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1)], "a long, b long, c long")
    assert dep.discover_keys(spark, df, max_size=2).count() == 0


def test_null_is_a_value(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), (1, "y")], "k long, v string")
    assert {r["column"] for r in dep.determined_columns(df, ["k"]).collect()} == {"v"}
    rows = dep.check_superkey(spark, df, ["k"]).first()
    assert rows["is_superkey"] and rows["is_key"]


def test_fds_need_no_copy_of_the_rows_per_subset(spark, monkeypatch):
    columns, fds = ["A", "B", "C", "D"], [(["A", "B"], ["C"]), (["A", "D"], ["B"]), (["B"], ["D"])]
    df = relation_for(spark, columns, fds)
    copies = []
    grouping_sets = type(df).groupingSets
    monkeypatch.setattr(type(df), "groupingSets", lambda self, *a: copies.append(a) or grouping_sets(self, *a))
    assert {r.rhs for r in dep.discover_fds(df, 1).collect() if r.lhs == ["B"]} == {"D"}
    assert not copies


@pytest.mark.parametrize("few_groups, dealt_rows", [(0, 500_000), (0, 60), (20_000, 500_000)])
def test_near_dependencies_dealt_and_grouped(spark, monkeypatch, few_groups, dealt_rows):
    """Made-up rows with NULL, NaN, both zeros and one value that half the rows share."""
    monkeypatch.setattr(dep, "FEW_GROUPS", few_groups)
    monkeypatch.setattr(dep, "DEALT_ROWS", dealt_rows)
    r = random.Random(4)
    rows = [(r.choice([None, *range(90)]), "x" if r.random() < 0.5 else r.choice(["X", "x ", "y", None]),
             r.choice([None, 0.0, -0.0, float("nan"), 1.5])) for _ in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c double").repartition(5)
    expected = {}
    for i, j in permutations(range(3), 2):
        counts = defaultdict(Counter)
        for row in rows:
            if row[i] is not None and row[j] is not None:
                left, right = ("nan" if v != v else v for v in (row[i], row[j]))
                counts[left][right] += 1
        n = sum(sum(c.values()) for c in counts.values())
        expected["abc"[i], "abc"[j]] = (n, len(counts), n - sum(max(c.values()) for c in counts.values()))
    found = dep.near_dependencies(df, "made up").collect()
    assert {(f.lhs, f.rhs): (f.n_rows, f.n_values, f.n_exceptions) for f in found} == expected
