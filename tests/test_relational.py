"""Quantified questions, NULL-aware anti joins, ordering and reshaping on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.operators import relational as rel
from tablewright.operators.normalize import TableSpec, extract_dimension, normalize


@pytest.fixture()
def shop(spark):
    customers = spark.createDataFrame([(i,) for i in range(1, 6)], "nb long")
    purchases = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 10), (3, 10), (3, 12), (4, 12)],
                                      "nb long, nv long")
    targets = spark.createDataFrame([(10,), (11,)], "nv long")
    return customers, purchases, targets


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_any_none_only_all(spark, shop):
    customers, purchases, targets = shop
    assert ids(rel.related_to_any(customers, purchases, targets, "nb", "nv")) == [1, 2, 3]
    assert ids(rel.related_to_none(customers, purchases, targets, "nb", "nv")) == [4, 5]
    assert ids(rel.related_to_only(customers, purchases, targets, "nb", "nv")) == [1, 2]
    assert ids(rel.related_to_all(customers, purchases, targets, "nb", "nv")) == [1]
    empty = targets.where("false")
    assert ids(rel.related_to_all(customers, purchases, empty, "nb", "nv")) == []


def test_none_with_a_null_buyer(spark, shop):
    customers, purchases, targets = shop
    with_null = purchases.unionByName(spark.createDataFrame([(None, 10)], "nb long, nv long"))
    assert ids(rel.related_to_none(customers, with_null, targets, "nb", "nv")) == [4, 5]
    assert ids(rel.related_to_none(customers, with_null, targets, "nb", "nv", null_aware=True)) == []


def test_anti_join_follows_not_in(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(2,)], "k long")
    assert ids(rel.anti_join(left, right, "k")) == [1]
    assert ids(rel.anti_join(left, spark.createDataFrame([(2,), (None,)], "k long"), "k")) == []
    assert sorted(r[0] for r in rel.anti_join(left, right.where("false"), "k").collect()
                  if r[0] is not None) == [1, 2]
    assert len(rel.anti_join(left, right, "k", null_aware=False).collect()) == 2
    plan = rel.anti_join(left, right, "k")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "LeftAnti" in plan


def test_null_safe_filter_keeps_nulls_on_negation(spark):
    df = spark.createDataFrame([("gros",), ("moyen",), (None,)], "type string")
    assert len(rel.filter_null_safe(df, "type", "gros", negate=True).collect()) == 2


def test_positions_are_dense_and_ordered(spark):
    words = spark.createDataFrame([(w,) for w in ["mb", "b", "ma", "a", "c", "mz"]], "word string")
    got = rel.priority_sort(words, F.col("word").startswith("m"), [F.col("word")]).orderBy("position").collect()
    assert [r["word"] for r in got] == ["ma", "mb", "mz", "a", "b", "c"]
    assert [r["position"] for r in got] == [1, 2, 3, 4, 5, 6]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "word string, count long")
    got = [(r["rank"], r["word"]) for r in rel.top_k(df, "count", 3, tie="word").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_last_per_key_and_unpivot(spark):
    df = spark.createDataFrame([(1, 5, "old"), (1, 9, "new"), (2, 1, "only")], "k long, v long, t string")
    assert sorted((r["k"], r["t"]) for r in rel.last_per_key(df, "k", "v").collect()) == [(1, "new"), (2, "only")]
    wide = spark.createDataFrame([("01", 1, 2)], "d string, h_0_19 long, f_75_plus long")
    long = {(r["sex"], r["age_band"]): r["n"] for r in
            rel.unpivot_groups(wide, ["d"], ["h_0_19", "f_75_plus"], ["sex", "age_band"], "n").collect()}
    assert long == {("h", "0_19"): 1, ("f", "75_plus"): 2}


def test_normalize_keeps_repeated_facts(spark, tmp_path):
    # Made-up wide rows: a producer without wine, two identical sales, a wine without a buyer.
    wide = spark.createDataFrame(
        [(1, "A", 7, 3), (1, "A", 7, 3), (2, "B", None, None), (None, None, 8, None)],
        "nv long, cru string, nb long, qte long")
    tables = normalize(wide, [TableSpec("wine", ["nv"], ["nv", "cru"]),
                              TableSpec("sale", ["nv", "nb"], ["nv", "nb", "qte"], distinct=False)], str(tmp_path))
    assert tables["wine"].count() == 2 and tables["sale"].count() == 2
    assert extract_dimension(wide, "nb", []).count() == 2
