"""Dependencies of any width, derived table designs and table changes. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.operators import dependencies, normalize
from tablewright.plans import wine_design
from tests.oracle import assert_same_rows


def fixes(rows, left, right) -> bool:
    seen = {}
    return all(seen.setdefault(tuple(r[i] for i in left), r[right]) == r[right] for r in rows)


def brute_minimal(rows, n) -> set:
    """All minimal dependencies among ``n`` columns: a set fixes a column that adds no new combination of values."""
    numbers = [np.unique([repr(r[i]) for r in rows], return_inverse=True)[1] for i in range(n)]
    groups = {(): np.zeros(len(rows), np.int64)}
    for size in range(1, n + 1):
        for left in combinations(range(n), size):
            both = groups[left[:-1]] * len(rows) + numbers[left[-1]]
            groups[left] = np.unique(both, return_inverse=True)[1]
    count = {left: int(group.max()) for left, group in groups.items()}
    found = set()
    for right in range(n):
        for left in sorted(count, key=len):
            if right not in left and count[left] == count[tuple(sorted((*left, right)))] \
                    and not any(r == right and set(s) <= set(left) for s, r in found):
                found.add((left, right))
    return found


def made_up(seed: int, n_rows: int) -> list[tuple]:
    """Six columns: the sixth follows from four others together, the fifth from the first."""
    r = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        a, b, c, d = (r.choice([None, 0, 1, 2]) for _ in range(4))
        rows.append((a, b, c, d, None if a == 2 else (a or 0) // 2, (a or 0) + 3 * (b or 0) + 7 * (c or 0) + 11 * (d or 0)
                     if None not in (a, b, c, d) else hash((a, b, c, d)) % 5))
    return rows


@pytest.mark.parametrize("seed, n_rows", [(1, 400), (2, 12), (3, 3), (4, 1)])
def test_minimal_dependencies_equal_brute_force(spark, seed, n_rows):
    rows = made_up(seed, n_rows)
    df = spark.createDataFrame(rows + rows[:2], "a int, b int, c int, d int, e int, f int")
    found = dependencies.minimal_dependencies(df)
    assert {(tuple(sorted("abcdef".index(c) for c in left)), "abcdef".index(right))
            for right, sets in found.items() for left in sets} == brute_minimal(rows, 6)


def test_minimal_dependencies_of_sales(spark, data_root):
    found = [(set(r.lhs), r.rhs) for r in wine_design.minimal_dependencies(spark, os.path.join(data_root, "odd")).collect()]
    assert max(len(left) for left, _ in found) > 3
    assert not any(a < b for a, r in found for b, s in found if r == s)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_root, "odd", "wine_sales.parquet")).collect()]
    names = spark.read.parquet(os.path.join(data_root, "odd", "wine_sales.parquet")).columns
    assert {(tuple(sorted(map(names.index, left))), names.index(right)) for left, right in found} == brute_minimal(rows, 12)


def assert_third_normal_form(rows, names, design):
    for table in design:
        cols = sorted(map(names.index, table.cols))
        part = {tuple(r[i] for i in cols) for r in rows}
        key = sorted(cols.index(names.index(c)) for c in table.key)
        width = len(cols)

        def is_key(left):
            return all(fixes(part, left, c) for c in range(width))

        assert is_key(key) and not any(is_key([c for c in key if c != left_out]) for left_out in key)
        keys = [s for size in range(width + 1) for s in combinations(range(width), size) if is_key(s)]
        prime = {c for s in keys if not any(set(k) < set(s) for k in keys) for c in s}
        for left, right in brute_minimal(sorted(part, key=repr), width):
            assert is_key(left) or right in prime, (names, table, left, right)
        assert not any(table.cols <= other.cols for other in design if other is not table)


@pytest.mark.parametrize("seed, n_rows", [(1, 400), (2, 12), (3, 3), (5, 30)])
def test_designed_tables_are_normal_and_lose_nothing(spark, seed, n_rows):
    rows = [(*r, "same") for r in made_up(seed, n_rows)]
    names = list("abcdefg")
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int, g string").distinct()
    design = normalize.design_tables(names, dependencies.minimal_dependencies(df))
    assert_third_normal_form(rows, names, design)
    joined = normalize.join_on_shared_columns([df.select(*[c for c in names if c in t.cols]).distinct() for t in design])
    assert sorted(map(repr, joined.select(*names).collect())) == sorted(map(repr, df.collect()))


def test_dependencies_are_tested_together(spark, monkeypatch):
    """Many column sets are tested on all rows in a few passes, and frequent values are grouped instead of dealt."""
    rows = made_up(6, 3000)
    df = spark.createDataFrame([(*r, i, i // 2) for i, r in enumerate(rows)],
                               "a int, b int, c int, d int, e int, f int, g int, h int")
    expected = brute_minimal([(*r, i, i // 2) for i, r in enumerate(rows)], 8)
    passes = []
    agreements = dependencies._agreements
    monkeypatch.setattr(dependencies, "_agreements", lambda *a: passes.append(len(a[1])) or agreements(*a))
    for dealt_rows in (500_000, 100):
        monkeypatch.setattr(dependencies, "DEALT_ROWS", dealt_rows)
        found = dependencies.minimal_dependencies(df)
        assert {(tuple(sorted("abcdefgh".index(c) for c in left)), "abcdefgh".index(right))
                for right, sets in found.items() for left in sets} == expected
    assert len(passes) < 20


def test_join_of_designed_tables_never_outgrows_the_rows(spark, monkeypatch):
    """One producer has most rows, so that joining on the producer alone would pair them all."""
    r = random.Random(8)
    rows = {(r.randrange(400), r.randrange(40), 0 if r.random() < 0.8 else r.randrange(1, 30)) for _ in range(3000)}
    names = ["nv", "qte", "np", "cru", "region", "nom"]
    df = spark.createDataFrame([(a, b, c, a // 3, (a // 3 + c) % 7, c // 2) for a, b, c in rows],
                               ", ".join(f"{n} int" for n in names))
    minimal = {"nv": set(), "qte": set(), "np": set(), "cru": {frozenset({"nv"})}, "nom": {frozenset({"np"})},
               "region": {frozenset({"cru", "np"}), frozenset({"nv", "np"})}}
    tables = [df.select(*cols).distinct() for cols in (
        ["cru", "np", "region", "nom"], ["np", "nom", "nv"], ["nv", "cru"], ["nv", "qte", "np"])]
    sizes, join = [], type(df).join

    def counted(*args):
        joined = join(*args)
        sizes.append(joined.count())
        return joined

    monkeypatch.setattr(type(df), "join", counted)
    joined = normalize.join_on_shared_columns(tables, minimal)
    assert sorted(map(tuple, joined.select(*names).collect())) == sorted(map(tuple, df.collect()))
    assert len(sizes) >= 3 and max(sizes) <= len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_production_design(spark, data_root, folder, tmp_path):
    report = wine_design.design_production_tables(spark, os.path.join(data_root, folder), str(tmp_path)).collect()
    assert all((r.n_lost, r.n_invented) == (0, 0) for r in report)
    harvests = spark.read.parquet(os.path.join(data_root, folder, "wine_harvests.parquet"))
    design = [normalize.DesignedTable(frozenset(r.column for r in report if i in r.in_tables),
                                      frozenset(r.column for r in report if i in r.in_keys))
              for i in range(1, max(max(r.in_tables) for r in report) + 1)]
    assert_third_normal_form({tuple(r) for r in harvests.collect()}, harvests.columns, design)
    for number, table in enumerate(design, 1):
        assert set(spark.read.parquet(f"{tmp_path}/table_{number}").columns) == table.cols


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_wine_table_changes(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(wine_design.wine_table_changes(spark, data_dir), data_dir, wine_design.WINE_TABLE_CHANGES_SQL)


def test_changes_turn_the_old_table_into_the_new_one(spark):
    nan = float("nan")
    old = [(1, "a", nan), (1, "b", 2.0), (2, None, 1.0), (3, "x", 0.5)]
    new = [(1, "a", nan), (1, "b", None), (2, None, 1.0), (4, "y", 0.5), (4, "y", 0.5)]
    old_df, new_df = (spark.createDataFrame(rows, "k int, s string, x double") for rows in (old, new))
    changes = {(r.k, r.s, r.x, r.in_new) for r in normalize.compare_rows(old_df, new_df).collect()}
    assert changes == {(1, "b", 2.0, False), (1, "b", None, True), (3, "x", 0.5, False), (4, "y", 0.5, True)}
    assert {r.k: r.changed_columns for r in normalize.changed_values(old_df, new_df, "k").collect()} == {1: ["x"], 2: []}
