"""Model quality on held-out rows, exact reload, submission format and metric definitions."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators import features, models
from tablewright.plans import campaigns, cover
from tablewright.streaming import jobs


def accuracy(df) -> float:
    return models.evaluate_accuracy(df, "Cover_Type", "prediction").first()["accuracy"]


def majority_share(df) -> float:
    counts = [r["count"] for r in df.groupBy("Cover_Type").count().collect()]
    return max(counts) / sum(counts)


def test_decision_tree_beats_bar(spark, sf001):
    predictions = cover.train_decision_tree(spark, sf001)
    assert accuracy(predictions) >= 0.65


def test_logistic_multiclass_beats_majority(spark, sf001):
    predictions = cover.train_logistic_multiclass(spark, sf001)
    assert accuracy(predictions) > majority_share(predictions) + 0.05


def test_small_forest_beats_majority(spark, sf001):
    predictions = cover.train_random_forest(spark, sf001, trees=10, depth=10)
    assert accuracy(predictions) > majority_share(predictions) + 0.05


def test_split_is_stable_and_near_quarter(spark, sf001):
    a = {r["Id"]: r["part"] for r in cover.random_split(spark, sf001).collect()}
    b = {r["Id"]: r["part"] for r in cover.random_split(spark, sf001).repartition(7).collect()}
    assert a == b
    share = sum(1 for p in a.values() if p == "validation") / len(a)
    assert abs(share - 0.25) < 0.05


def test_reloaded_tree_predicts_the_same(spark, sf001):
    rows = cover.save_and_reload_model(spark, sf001)
    assert rows.count() > 0
    assert rows.where(F.col("before") != F.col("after")).count() == 0


def test_submission_is_one_csv_with_header(spark, sf001, tmp_path):
    df = cover.cover_type_submission(spark, sf001, str(tmp_path))
    files = glob.glob(os.path.join(str(tmp_path), "submission", "part-*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == "Id,Cover_Type"
    labels = {r[0] for r in spark.read.parquet(f"{sf001}/cover_plots.parquet")
              .where("Cover_Type IS NOT NULL").select("Cover_Type").distinct().collect()}
    assert {r["Cover_Type"] for r in df.collect()} <= labels


def test_binary_logistic_fits_training_campaigns(spark, sf001):
    scored = campaigns.train_logistic_binary(spark, sf001)
    labels = campaigns._prepared(spark, sf001).select("project_id", "final_status")
    joined = scored.join(labels, "project_id")
    assert joined.where((F.col("prediction") == 1) != (F.col("probability") > 0.3)).count() == 0
    assert models.evaluate_f1(joined, "final_status", "prediction").first()["f1"] >= 0.60


def test_f1_matches_mllib(spark):
    # Made-up labels and predictions, including a class that is only predicted.
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 2.0), (3.0, 1.0), (3.0, 4.0)],
                               "label double, prediction double")
    ours = models.evaluate_f1(df, "label", "prediction").first()["f1"]
    theirs = models.f1_evaluator("label").evaluate(df)
    assert ours == pytest.approx(theirs)
    acc = models.evaluate_accuracy(df, "label", "prediction").first()["accuracy"]
    assert acc == pytest.approx(models.accuracy_evaluator("label").evaluate(df))


def test_fit_helpers_learn_a_planted_rule(spark):
    from pyspark.ml.feature import VectorAssembler
    # Made-up separable rows: the label is 1 exactly when x > 5.
    rows = [(float(x), float(x % 3), 1.0 if x > 5 else 0.0) for x in range(12)] * 5
    df = VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, z double, label double"))
    for fit in (lambda d: models.train_decision_tree(d, "label", depth=3),
                lambda d: models.train_random_forest(d, "label", trees=5, depth=3),
                lambda d: models.train_logistic_multiclass(d, "label")):
        assert accuracy_of(fit(df).transform(df)) == 1.0


def accuracy_of(df) -> float:
    return models.evaluate_accuracy(df, "label", "prediction").first()["accuracy"]


def test_feature_sets_are_judged_on_the_same_plots(spark, data_root):
    from tablewright.plans import cover

    data_dir = f"{data_root}/sf0.01"
    rows = {r["feature_set"]: r for r in cover.cover_feature_ablation(spark, data_dir).collect()}
    n = cover.labelled_split(spark, data_dir)[1].count()
    assert {k: r["n_features"] for k, r in rows.items()} == {"original": 54, "distances": 57, "pressure": 55, "all": 58}
    for r in rows.values():
        assert r["accuracy"] >= 0.65
        assert abs(r["accuracy"] - rows["original"]["accuracy"] - (r["n_gained"] - r["n_lost"]) / n) < 1e-9


def test_shared_term_columns(spark, sf001, tmp_path):
    terms = campaigns.campaign_term_columns(spark, sf001, str(tmp_path), reg_params=[1e-2], min_dfs=[75.0]).collect()
    holders, places = Counter(), Counter(r.column_no for r in terms)
    for row in campaigns.remove_stop_words(spark, sf001).collect():
        holders.update(set(row.filtered))
    assert {r.term: r.n_campaigns for r in terms} == holders
    assert all(r.n_sharing == places[r.column_no] - 1 and 0 <= r.column_no < 1 << 18 for r in terms)
    assert sum(r.n_sharing > 0 for r in terms) <= max(5, len(terms) // 20)
    few = spark.createDataFrame([([terms[0].term],)], "filtered array<string>")
    assert features.term_columns_table(few).first().column_no == terms[0].column_no
    f1 = {r.columns: r.weighted_f1 for r in spark.read.parquet(f"{tmp_path}/metrics").collect()}
    assert abs(f1["shared"] - f1["one_per_term"]) < 0.05


def test_new_campaigns_are_scored_alone_as_together(spark, sf001, tmp_path):
    raw = campaigns.raw_campaigns(spark, sf001)
    campaigns.train_on_past_campaigns(raw, f"{tmp_path}/model", reg_params=[1e-2], min_dfs=[75.0])
    new = campaigns.created_since(raw)
    # Made-up changes: unknown words and country, and the opposite outcome.
    strange = new.limit(1).withColumns({"project_id": F.lit("strange"), "name": F.lit("zzqx zzqx"), "country": F.lit("??")})
    new.withColumn("final_status", 1 - F.col("final_status")).limit(20).write.parquet(f"{tmp_path}/in/arrival=0")

    def score() -> list:
        jobs.campaign_scores_stream(spark, f"{tmp_path}/in", raw.schema, f"{tmp_path}/model", f"{tmp_path}/out")
        return jobs.campaign_scores(spark, f"{tmp_path}/out").collect()

    first = {r.project_id: r.probability for r in score()}
    new.unionByName(strange).write.parquet(f"{tmp_path}/in/arrival=1")
    found = score()
    assert len(found) == len(first) + campaigns.usable_campaigns(new).count() + campaigns.usable_campaigns(strange).count()
    assert all(r.prediction == (r.probability > 0.3) for r in found)
    for r in found:
        assert r.probability == pytest.approx(first.get(r.project_id, r.probability))
