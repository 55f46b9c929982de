"""Trees and forests grown over many groups. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import forests


@pytest.fixture(scope="module")
def coded(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, (1500, 4))
    label = np.where(rng.random(1500) < 0.1, 3, 1 + (x[:, 0] > 15) * (x[:, 1] > 20)) + 4 * (x[:, 2] > 35)
    df = spark.createDataFrame([(i, int(y), *map(int, r)) for i, (y, r) in enumerate(zip(label, x))],
                               "k long, y int, a int, b int, c int, d int").repartition(3)
    bounds = forests.quantile_bounds(df, ["a", "b", "c", "d"], 32)
    return forests.coded_rows(df, ["a", "b", "c", "d"], bounds, "k", "y"), bounds


def classes(forest, rows, *settings):
    return {r.id: r.classes for r in forest.classes(rows, *settings).collect()}


@pytest.mark.parametrize("trees", [1, 5])
def test_a_tree_grown_in_many_groups_is_the_tree_grown_in_one(coded, monkeypatch, trees):
    rows, bounds = coded
    whole = forests.fit_forest(rows, bounds, trees, 12, "entropy")
    monkeypatch.setattr(forests, "GROUP_ROWS", 100 // trees)
    monkeypatch.setattr(forests, "MOST_GROUPS", 1000)
    parts = forests.fit_forest(rows, bounds, trees, 12, "entropy")
    assert len(whole.top.tree) == trees and len(parts.top.tree) > 10 * trees
    assert classes(whole, rows) == classes(parts, rows)


def test_first_trees_cut_at_a_depth_are_the_smaller_forest(coded):
    rows, bounds = coded
    large = classes(forests.fit_forest(rows, bounds, 6, 9), rows, [2, 6], [3, 9])
    for i, (trees, depth) in enumerate([(2, 3), (2, 9), (6, 3), (6, 9)]):
        small = classes(forests.fit_forest(rows, bounds, trees, depth), rows)
        assert {k: c[i] for k, c in large.items()} == {k: c[0] for k, c in small.items()}


def test_deep_tree_learns_every_distinct_row_and_survives_storage(spark, coded, tmp_path):
    rows, bounds = coded
    one_label = rows.groupBy("codes").agg(F.min("row").alias("row"))
    distinct = rows.join(one_label, ["codes", "row"])
    tree = forests.fit_forest(distinct, bounds, 1, 30, "entropy")
    assert tree.accuracies(distinct) == [1.0]
    tree.save(str(tmp_path))
    assert classes(forests.Forest.load(spark, str(tmp_path)), rows) == classes(tree, rows)
