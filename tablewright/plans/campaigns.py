"""Crowdfunding campaigns: typed preparation, text features and the success classifier.

Raw exports hold every figure as text. Figures are parsed with
``try``-semantics so one bad cell becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablewright.functions.numbers import decimal_number, truncated_integer
from tablewright.operators import features as feat
from tablewright.operators import models, profile
from tablewright.session import work_dir
from tablewright.sources.io import scan_csv, table_path

# The raw export: every column text except the label.
CAMPAIGN_SCHEMA = StructType(
    [StructField(c, StringType()) for c in
     ["project_id", "name", "desc", "goal", "keywords", "disable_communication", "country", "currency",
      "deadline", "state_changed_at", "created_at", "launched_at", "backers_count"]]
    + [StructField("final_status", IntegerType())])

FIGURES_64 = ["deadline", "state_changed_at", "created_at", "launched_at"]
FIGURES_32 = ["goal", "backers_count"]
DESCRIBED = ["goal", "deadline", "state_changed_at", "created_at", "launched_at", "backers_count", "final_status"]
NUMERIC_FEATURES = ["days_campaign", "hours_prepa", "goal"]
CATEGORIES = ["country2", "currency2"]
REG_PARAMS = [1e-8, 1e-6, 1e-4, 1e-2]
MIN_DFS = [55.0, 75.0, 95.0]
MIN_DF_FULL_SCALE = 10_000


def raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export read with its explicit schema (no inference pass)."""
    return spark.read.schema(CAMPAIGN_SCHEMA).parquet(table_path(data_dir, "campaigns"))


def cast_columns(raw: DataFrame) -> DataFrame:
    """Text figures as integers: 32-bit goal and backers, 64-bit epoch seconds."""
    return raw.select(
        "project_id",
        truncated_integer(F.col("goal"), 32).alias("goal"),
        *[truncated_integer(F.col(c), 64).alias(c) for c in FIGURES_64],
        truncated_integer(F.col("backers_count"), 32).alias("backers_count"),
        "final_status")


def prepare_campaigns(raw: DataFrame) -> DataFrame:
    """The columns the classifier reads: text, two categories, two durations, goal, label."""
    deadline = truncated_integer(F.col("deadline"), 64)
    launched = truncated_integer(F.col("launched_at"), 64)
    created = truncated_integer(F.col("created_at"), 64)
    return raw.select(
        "project_id",
        F.concat_ws(" ", "name", "desc", "keywords").alias("text"),
        F.when(F.col("country") == "False", None).otherwise(F.col("country")).alias("country2"),
        F.col("currency").alias("currency2"),
        ((deadline - launched).cast("double") / 86400.0).alias("days_campaign"),
        ((launched - created).cast("double") / 3600.0).alias("hours_prepa"),
        truncated_integer(F.col("goal"), 32).cast("double").alias("goal"),
        "final_status")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_campaigns(raw_campaigns(spark, data_dir))


def cast_campaign_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw campaigns with their text figures cast to integers; bad text is NULL."""
    return cast_columns(raw_campaigns(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each figure, in one scan."""
    raw = raw_campaigns(spark, data_dir)
    values = raw.select(*[truncated_integer(F.col(c).cast("string"), 32).alias(c) for c in DESCRIBED])
    return profile.describe_columns(values, DESCRIBED)


def campaign_preprocess(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared campaigns (unused raw columns dropped) and return the stored table."""
    out = f"{out_dir or work_dir(spark, 'campaigns_prepared')}/prepared_campaigns"
    _prepared(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at runs of non-word ASCII characters."""
    return feat.tokenize(_prepared(spark, data_dir)).select("project_id", "tokens")


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.remove_stop_words(feat.tokenize(_prepared(spark, data_dir)))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without the default English stop words."""
    return _filtered(spark, data_dir).select("project_id", "filtered")


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """(project_id, term, count) for terms seen at least twice in their campaign."""
    return feat.term_counts_table(_filtered(spark, data_dir), "project_id", "filtered", min_tf=2)


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each kept (campaign, term) pair."""
    filtered = _filtered(spark, data_dir)
    counts = feat.term_counts_table(filtered, "project_id", "filtered", min_tf=2)
    return feat.tf_idf_table(counts, filtered, "project_id")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and currency codes, most frequent first; NULL gets the last code."""
    return feat.index_categories(_prepared(spark, data_dir), CATEGORIES) \
        .select("project_id", "country2_indexed", "currency2_indexed") \
        .withColumnsRenamed({"country2_indexed": "country_indexed", "currency2_indexed": "currency_indexed"})


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays for country and currency, the last category dropped."""
    return feat.one_hot(_prepared(spark, data_dir), CATEGORIES) \
        .select("project_id", F.col("country2_onehot").alias("country_onehot"),
                F.col("currency2_onehot").alias("currency_onehot"))


def approx_goal_quantiles(spark: SparkSession, data_dir: str,
                          probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Approximate goal quantiles (rank error well under 1% of the rows), one mergeable sketch."""
    goals = raw_campaigns(spark, data_dir).select(decimal_number(F.col("goal")).alias("goal"))
    q = goals.agg(F.percentile_approx("goal", list(probabilities), 1000).alias("q"))
    return q.select(F.posexplode("q").alias("i", "goal")).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"), "goal")


# ---------------------------------------------------------------- classifier

def usable_campaigns(raw: DataFrame) -> DataFrame:
    """Prepared campaigns with all three figures that the classifier needs."""
    prepared = prepare_campaigns(raw)
    return prepared.where(F.col("days_campaign").isNotNull() & F.col("hours_prepa").isNotNull()
                          & F.col("goal").isNotNull())


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_campaigns(raw_campaigns(spark, data_dir))


def _scaled_min_df(n_rows: int, min_df: float) -> float:
    """The document-frequency grid is set for 10,000 campaigns; scale it down for fewer."""
    return max(1.0, float(round(min_df * min(1.0, n_rows / MIN_DF_FULL_SCALE))))


def train_logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ten-stage pipeline on all usable campaigns; return p(class 1) and the class."""
    out = work_dir(spark, "campaign_logistic")
    rows = _training_rows(spark, data_dir).persist()
    model = models.text_pipeline("text", CATEGORIES, NUMERIC_FEATURES, "final_status").fit(rows)
    model.transform(rows).select(
        "project_id", vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction")).write.mode("overwrite").parquet(out)
    rows.unpersist()
    return spark.read.parquet(out)


def _grid(pipeline_stages, n_rows: int, reg_params: Sequence[float], min_dfs: Sequence[float]):
    cv, lr = next(s for s in pipeline_stages if isinstance(s, CountVectorizer)), pipeline_stages[-1]
    return ParamGridBuilder().addGrid(lr.regParam, list(reg_params)) \
        .addGrid(cv.minDF, [_scaled_min_df(n_rows, m) for m in min_dfs]).build()


def tune_holdout(spark: SparkSession, data_dir: str, seed: int = 18, reg_params: Sequence[float] = tuple(REG_PARAMS),
                 min_dfs: Sequence[float] = tuple(MIN_DFS)) -> DataFrame:
    """Weighted F1 of every (regularization, min document frequency) pair on one 70/30 split."""
    rows = _training_rows(spark, data_dir).persist()
    n_rows = rows.count()
    pipeline = models.text_pipeline("text", CATEGORIES, NUMERIC_FEATURES, "final_status")
    grid = _grid(pipeline.getStages(), n_rows, reg_params, min_dfs)
    tuned = models.tune_holdout(pipeline, grid, rows, models.f1_evaluator("final_status"), 0.7, seed)
    rows.unpersist()
    scores = list(tuned.validationMetrics)
    best = max(range(len(scores)), key=lambda i: scores[i])
    pairs = [(reg, md) for reg in reg_params for md in min_dfs]
    return spark.createDataFrame(
        [(float(reg), float(md), float(scores[i]), i == best) for i, (reg, md) in enumerate(pairs)],
        "reg_param double, min_df double, f1 double, best boolean")


def tuned_classifier(rows: DataFrame, seed: int = 18, reg_params: Sequence[float] = tuple(REG_PARAMS),
                     min_dfs: Sequence[float] = tuple(MIN_DFS)):
    """The success classifier with the settings that do best on 30% of ``rows``, refitted on all of them."""
    rows = rows.persist()
    pipeline = models.text_pipeline("text", CATEGORIES, NUMERIC_FEATURES, "final_status")
    tuned = models.tune_holdout(pipeline, _grid(pipeline.getStages(), rows.count(), reg_params, min_dfs), rows,
                                models.f1_evaluator("final_status"), 0.7, seed)
    rows.unpersist()
    return tuned.bestModel


def campaign_success_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 18,
                           reg_params: Sequence[float] = tuple(REG_PARAMS),
                           min_dfs: Sequence[float] = tuple(MIN_DFS)) -> DataFrame:
    """Tune on 90% of campaigns (70/30 hold-out), refit, score the held-out 10%, save the model.

    Writes the fitted pipeline, a metrics table (weighted F1 and confusion
    counts on the test rows) and checks that the reloaded model predicts the
    same classes before returning the test predictions.
    """
    out = out_dir or work_dir(spark, "campaign_success_model")
    rows = _training_rows(spark, data_dir)
    train, test = rows.randomSplit([0.9, 0.1], seed)
    best = tuned_classifier(train, seed, reg_params, min_dfs)
    models.save_model(best, f"{out}/model")
    test_rows = test.select("project_id", "text", *CATEGORIES, *NUMERIC_FEATURES, "final_status")
    scored = models.predict(best, test_rows, "project_id", keep=["final_status"])
    scored.write.mode("overwrite").parquet(f"{out}/test_predictions")
    stored = spark.read.parquet(f"{out}/test_predictions")
    reloaded = models.predict(models.load_pipeline(f"{out}/model"), test_rows, "project_id", "reloaded")
    agree = stored.join(reloaded, "project_id").where(F.col("prediction") != F.col("reloaded")).count()
    if agree:
        raise RuntimeError(f"reloaded model disagrees on {agree} test campaigns")
    f1 = models.evaluate_f1(stored, "final_status", "prediction").select(
        F.lit("weighted_f1").alias("metric"), F.lit(None).cast("int").alias("final_status"),
        F.lit(None).cast("int").alias("prediction"), F.col("f1").alias("value"))
    confusion = models.confusion_matrix(stored, "final_status", "prediction", "n").select(
        F.lit("confusion").alias("metric"), "final_status", "prediction", F.col("n").cast("double").alias("value"))
    f1.unionByName(confusion).write.mode("overwrite").parquet(f"{out}/metrics")
    return stored.select("project_id", "final_status", "prediction")


def campaign_term_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 18,
                          reg_params: Sequence[float] = tuple(REG_PARAMS),
                          min_dfs: Sequence[float] = tuple(MIN_DFS)) -> DataFrame:
    """The feature column of every campaign term when their number is fixed, and how many terms share it.

    Writes to ``<out_dir>/metrics`` what sharing costs: the weighted F1 of the
    success classifier on the same test campaigns with one column per term and,
    with the settings tuned for that, with shared columns.
    """
    out = out_dir or work_dir(spark, "campaign_term_columns")
    train, test = _training_rows(spark, data_dir).randomSplit([0.9, 0.1], seed)
    one_per_term = tuned_classifier(train, seed, reg_params, min_dfs)
    min_df = next(s for s in one_per_term.stages if isinstance(s, CountVectorizerModel)).getMinDF()
    shared = models.text_pipeline("text", CATEGORIES, NUMERIC_FEATURES, "final_status", min_df,
                                  one_per_term.stages[-1].getRegParam(), shared_columns=True).fit(train)
    scores = [(name, models.evaluate_f1(model.transform(test), "final_status", "prediction").first()["f1"])
              for name, model in (("one_per_term", one_per_term), ("shared", shared))]
    spark.createDataFrame(scores, "columns string, weighted_f1 double").write.mode("overwrite").parquet(f"{out}/metrics")
    return feat.term_columns_table(_filtered(spark, data_dir)).withColumnRenamed("n_documents", "n_campaigns")


# Campaigns created from 1 January 2014 (UTC) on are new; the classifier that scores them learns from earlier ones.
NEW_SINCE = 1388534400


def created_since(raw: DataFrame, since: int = NEW_SINCE) -> DataFrame:
    """Raw campaigns created at that time (epoch seconds) or later."""
    return raw.where(truncated_integer(F.col("created_at"), 64) >= since)


def train_on_past_campaigns(raw: DataFrame, model_dir: str, since: int = NEW_SINCE, **tuning) -> None:
    """Tune and fit the success classifier on the campaigns created before ``since`` and save it."""
    past = raw.where(truncated_integer(F.col("created_at"), 64) < since)
    models.save_model(tuned_classifier(usable_campaigns(past), **tuning), model_dir)


def score_campaigns(model, raw: DataFrame) -> DataFrame:
    """Probability of success of each usable campaign, and 1 where it exceeds 0.3.

    Terms and categories that the model has not seen count for nothing.
    """
    probability = vector_to_array("probability")[1]
    return model.transform(usable_campaigns(raw)).select(
        "project_id", "final_status", probability.alias("probability"), (probability > 0.3).cast("int").alias("prediction"))


def load_campaign_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the campaign export from CSV files into a typed, stored table.

    Empty cells become NULL and figures are cast as in :func:`cast_columns`.
    Writes the table to ``<out_dir>/campaigns`` and its row count and column
    types to ``<out_dir>/report``.
    """
    out = out_dir or work_dir(spark, "campaign_load")
    raw = scan_csv(spark, csv_dir, CAMPAIGN_SCHEMA, free_text=True)
    figures = {c: truncated_integer(F.col(c), bits) for bits, cols in ((32, FIGURES_32), (64, FIGURES_64)) for c in cols}
    raw.select(*[figures.get(f.name, F.nullif(F.col(f.name), F.lit("")) if f.dataType == StringType() else F.col(f.name))
                 .alias(f.name) for f in CAMPAIGN_SCHEMA]).write.mode("overwrite").parquet(f"{out}/campaigns")
    loaded = spark.read.parquet(f"{out}/campaigns")
    profile.profile_tables(spark, {"campaigns": loaded}).write.mode("overwrite").parquet(f"{out}/report")
    return loaded


# Reference SQL (DuckDB) for the deterministic campaign tables.
_INT_OF = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
           "THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS {t}) END")

CAST_CAMPAIGN_COLUMNS_SQL = "SELECT project_id, " + ", ".join(
    [_INT_OF.format(c="goal", t="INTEGER") + " AS goal"]
    + [_INT_OF.format(c=c, t="BIGINT") + f" AS {c}" for c in FIGURES_64]
    + [_INT_OF.format(c="backers_count", t="INTEGER") + " AS backers_count"]) + ", final_status FROM campaigns"

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT "
    + _INT_OF.format(c=f"CAST({c} AS VARCHAR)", t="INTEGER") + " AS v FROM campaigns)"
    for c in DESCRIBED)

CAMPAIGN_PREPROCESS_SQL = (
    "SELECT project_id, concat_ws(' ', name, \"desc\", keywords) AS text, "
    "CASE WHEN country = 'False' THEN NULL ELSE country END AS country2, currency AS currency2, "
    "CAST(" + _INT_OF.format(c="deadline", t="BIGINT") + " - " + _INT_OF.format(c="launched_at", t="BIGINT")
    + " AS DOUBLE) / 86400.0 AS days_campaign, "
    "CAST(" + _INT_OF.format(c="launched_at", t="BIGINT") + " - " + _INT_OF.format(c="created_at", t="BIGINT")
    + " AS DOUBLE) / 3600.0 AS hours_prepa, "
    "CAST(" + _INT_OF.format(c="goal", t="INTEGER") + " AS DOUBLE) AS goal, final_status FROM campaigns")
