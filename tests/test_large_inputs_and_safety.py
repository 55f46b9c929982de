"""Behaviour that must not change with size, and stored tables that survive a failed write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import space_split_drop_trailing
from tablewright.operators import features, relational, tables
from tablewright.plans import campaigns, cover, wine


def test_vocabulary_keeps_every_term(spark):
    # One term per document, more than the vectorizer's default vocabulary of 262,144.
    n = 270_000
    docs = spark.range(n).select(F.array(F.concat(F.lit("t"), "id")).alias("filtered"))
    assert len(features.count_vectorizer(min_tf=1.0).fit(docs).vocabulary) == n


def test_pipeline_encoder_is_as_wide_as_the_table_form(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "kind string")
    indexed = features.index_categories(rows, ["kind"])
    vector = features.one_hot_encoder(["kind_indexed"], ["v"]).fit(indexed).transform(indexed).first()["v"]
    assert vector.size == len(features.one_hot(rows, ["kind"]).first()["kind_onehot"])


def test_trailing_spaces_only(spark):
    got = spark.createDataFrame([("a \r",), ("a  ",)], "v string").select(space_split_drop_trailing(F.col("v"))).collect()
    assert [r[0] for r in got] == [["a", "\r"], ["a"]]


def test_failed_update_leaves_the_old_rows(spark, tmp_path):
    spark.range(10).select("id", F.lit("old").alias("kind")).write.option("path", str(tmp_path / "t")) \
        .saveAsTable("half_written_t")
    broken = F.when(F.col("id") == 7, F.raise_error(F.lit("stop")).cast("string")).otherwise(F.lit("new"))
    with pytest.raises(Exception, match="stop"):
        tables.update_where(spark, "half_written_t", spark.range(10), "id", {"kind": broken}, str(tmp_path / "new"))
    assert spark.table("half_written_t").where("kind = 'old'").count() == 10
    tables.drop_relation(spark, "half_written_t")


def test_sales_are_folded_before_the_purchase_views_join(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (wine.buyers_with_purchase, wine.buyers_without_purchase):
            plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            right = plan[plan.index("Join"):].rsplit("Exchange hashpartitioning(nb", 1)[1]
            assert "HashAggregate" in right
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_single_given_vineyard_is_used(spark, sf001):
    rare = spark.read.parquet(f"{sf001}/wine_harvests.parquet").where("cru IS NOT NULL AND np IS NOT NULL") \
        .groupBy("cru").count().orderBy("count", "cru").first()["cru"]
    assert rare in {r["cru"] for r in wine.regions_producing_either(spark, sf001, vineyard_b=rare).collect()}


def test_metrics_by_entity(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), ("a", "y", 3), ("b", "y", None)],
                                 "company string, metric string, value int")
    wide = relational.metrics_by_entity(rows, "metric", "company", "value", ["a", "b"]).orderBy("metric").collect()
    assert [tuple(r) for r in wide] == [("x", 1, 2), ("y", 3, None)]
    maps = relational.metrics_by_entity(rows, "metric", "company", "value").orderBy("metric").collect()
    assert [tuple(r) for r in maps] == [("x", {"a": 1, "b": 2}), ("y", {"a": 3})]


def test_holdout_tuning_reports_its_grid(spark, sf001):
    got = campaigns.tune_holdout(spark, sf001, reg_params=[1e-4, 1e-2], min_dfs=[55.0]).collect()
    assert [(r["reg_param"], r["min_df"]) for r in got] == [(1e-4, 55.0), (1e-2, 55.0)]
    assert [r["f1"] for r in got if r["best"]] == [max(r["f1"] for r in got)] and got[0]["f1"] > 0.5


def test_success_model_saves_its_metrics(spark, sf001, tmp_path):
    got = campaigns.campaign_success_model(spark, sf001, str(tmp_path), reg_params=[1e-2], min_dfs=[55.0])
    metrics = spark.read.parquet(f"{tmp_path}/metrics")
    assert metrics.where("metric = 'confusion'").agg(F.sum("value")).first()[0] == got.count()
    assert metrics.where("metric = 'weighted_f1'").first()["value"] >= 0.5


def test_cross_validation_reports_its_grid_and_validation_accuracy(spark, sf001, tmp_path):
    got = cover.cover_type_cross_validation(spark, sf001, (5, 10), (4,), str(tmp_path)).collect()
    assert [(r["num_trees"], r["max_depth"]) for r in got] == [(5, 4), (10, 4)] and sum(r["best"] for r in got) == 1
    best = spark.read.parquet(f"{tmp_path}/metrics").collect()
    assert len(best) == 1 and best[0]["validation_accuracy"] > 0.5
