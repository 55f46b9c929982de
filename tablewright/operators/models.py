"""Training, tuning, scoring and evaluation with MLlib.

Training data is persisted before iterative fits and released afterwards.
Metrics are computed from grouped (label, prediction) counts, a table bounded
by the number of classes squared, so nothing row-sized reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators import features as feat


# ---------------------------------------------------------------- estimators

def logistic_binary(label: str, features: str = "features", reg_param: float = 0.0) -> LogisticRegression:
    """L2 (ridge) logistic regression with intercept and standardization; class 1 is
    predicted when its probability exceeds 0.3 (thresholds 0.7 and 0.3)."""
    return LogisticRegression(featuresCol=features, labelCol=label, elasticNetParam=0.0, regParam=reg_param,
                              fitIntercept=True, standardization=True, thresholds=[0.7, 0.3],
                              tol=1e-6, maxIter=300)


def logistic_multiclass(label: str, features: str = "features") -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, family="auto")


def random_forest(label: str, trees: int = 20, depth: int = 5, features: str = "features",
                  seed: int = 7) -> RandomForestClassifier:
    """Random forest; node ids are cached (and checkpointed) so deep trees do not re-walk every row."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, seed=seed,
                                  cacheNodeIds=True, checkpointInterval=10)


def decision_tree(label: str, depth: int = 30, bins: int = 50, impurity: str = "entropy",
                  min_gain: float = 0.0, features: str = "features", seed: int = 7) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=depth, maxBins=bins,
                                  impurity=impurity, minInfoGain=min_gain, seed=seed)


def train_logistic_binary(df: DataFrame, label: str, features: str = "features", reg_param: float = 0.0):
    """Fit the binary logistic model (thresholds 0.7 / 0.3) on persisted rows."""
    return _fit(logistic_binary(label, features, reg_param), df)


def train_logistic_multiclass(df: DataFrame, label: str, features: str = "features"):
    return _fit(logistic_multiclass(label, features), df)


def train_random_forest(df: DataFrame, label: str, trees: int = 20, depth: int = 5, features: str = "features"):
    return _fit(random_forest(label, trees, depth, features), df)


def train_decision_tree(df: DataFrame, label: str, depth: int = 30, bins: int = 50, impurity: str = "entropy",
                        min_gain: float = 0.0, features: str = "features"):
    return _fit(decision_tree(label, depth, bins, impurity, min_gain, features), df)


def _fit(estimator: Estimator, df: DataFrame):
    rows = df.persist()
    try:
        return estimator.fit(rows)
    finally:
        rows.unpersist()


def text_pipeline(text: str, categorical: Sequence[str], numeric: Sequence[str], label: str,
                  min_df: float = 1.0, reg_param: float = 0.0, shared_columns: bool = False) -> Pipeline:
    """Ten stages from raw columns to the binary classifier.

    tokens -> stop words removed -> term counts (min TF 2) -> IDF -> category
    indexes -> one-hot -> assembled vector -> logistic regression.

    With ``shared_columns``, terms are counted in a fixed number of columns
    that their hashes choose, which bounds what the driver holds.
    """
    indexed = [c + "_indexed" for c in categorical]
    onehot = [c + "_onehot" for c in categorical]
    stages = [
        feat.tokenizer(text, "tokens"),
        feat.stop_words_remover("tokens", "filtered"),
        *([feat.term_column_numbers("filtered", "term_columns")] if shared_columns else []),
        feat.count_vectorizer("term_columns" if shared_columns else "filtered", "tf", min_tf=2.0, min_df=min_df),
        IDF(inputCol="tf", outputCol="tfidf"),
        feat.category_indexer(categorical, indexed),
        feat.one_hot_encoder(indexed, onehot),
        feat.assembler(["tfidf", *numeric, *onehot], "features"),
        logistic_binary(label, "features", reg_param),
    ]
    return Pipeline(stages=stages)


# ---------------------------------------------------------------- tuning

def f1_evaluator(label: str, prediction: str = "prediction") -> MulticlassClassificationEvaluator:
    """Class-size-weighted F1 (not the F1 of the positive class)."""
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="f1")


def accuracy_evaluator(label: str, prediction: str = "prediction") -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="accuracy")


def tune_holdout(estimator: Estimator, grid: list, df: DataFrame, evaluator, ratio: float = 0.7,
                 seed: int = 18, parallelism: int = 2):
    """Fit every grid point on ``ratio`` of the rows and score it on the rest."""
    tvs = TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=ratio, seed=seed, parallelism=parallelism)
    return tvs.fit(df)


def tune_cross_validation(estimator: Estimator, grid: list, df: DataFrame, evaluator, folds: int = 3,
                          seed: int = 18, parallelism: int = 2):
    """k-fold cross-validation over a parameter grid; the best point is refitted on all rows."""
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=seed, parallelism=parallelism)
    return cv.fit(df)


def validation_metrics(estimator: Estimator, grid: list, train: DataFrame, validation: DataFrame, evaluator,
                       parallelism: int = 4) -> list[float]:
    """Each grid point's metric on ``validation``, fitted on ``train``; ``parallelism`` fits run side by side."""
    fits = estimator.fitMultiple(train, grid)

    def next_metric(_: int) -> tuple[int, float]:
        at, model = next(fits)
        return at, float(evaluator.evaluate(model.transform(validation)))

    with ThreadPool(parallelism) as pool:
        return [metric for _, metric in sorted(pool.map(next_metric, range(len(grid)), 1))]


def fold_metrics(estimator: Estimator, grid: list, df: DataFrame, evaluator, fold_col: str, folds: int,
                 parallelism: int = 4) -> list[float]:
    """Each grid point's mean metric over the folds that ``fold_col`` (from 0) names; the same folds for every point."""
    by_fold = [validation_metrics(estimator, grid, df.where(F.col(fold_col) != fold), df.where(F.col(fold_col) == fold),
                                  evaluator, parallelism) for fold in range(folds)]
    return [sum(metrics) / folds for metrics in zip(*by_fold)]


def forest_grid(forest: RandomForestClassifier, trees: Sequence[int], depths: Sequence[int]) -> list:
    return ParamGridBuilder().addGrid(forest.numTrees, list(trees)).addGrid(forest.maxDepth, list(depths)).build()


# ---------------------------------------------------------------- scoring and metrics

def predict(model, df: DataFrame, id_col: str, out: str = "prediction", keep: Sequence[str] = ()) -> DataFrame:
    """Batch scoring to the id, kept columns and an integer class."""
    return model.transform(df).select(id_col, *keep, F.col("prediction").cast("int").alias(out))


def confusion_matrix(df: DataFrame, label: str, prediction: str, name: str = "count") -> DataFrame:
    """Count of each (label, prediction) pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias(name))


def evaluate_accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n labelled rows and the share predicted right (NULL when n is 0)."""
    return df.where(F.col(label).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.count_if(F.col(label) == F.col(prediction)).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("accuracy"))


def evaluate_f1(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: class-size-weighted F1 over classes seen in labels or predictions.

    Built from the (label, prediction) count table, so only class-sized data is
    shuffled; precision or recall that is undefined counts as 0.
    """
    pairs = confusion_matrix(df.where(F.col(label).isNotNull()), label, prediction, "__n")
    as_label = pairs.groupBy(F.col(label).cast("double").alias("c")).agg(
        F.sum("__n").alias("__labelled"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("__n")).otherwise(0)).alias("__tp"))
    as_pred = pairs.groupBy(F.col(prediction).cast("double").alias("c")).agg(F.sum("__n").alias("__predicted"))
    per_class = as_label.join(as_pred, "c", "full").fillna(0, ["__labelled", "__tp", "__predicted"])
    precision = F.coalesce(F.try_divide(F.col("__tp").cast("double"), F.col("__predicted").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("__tp").cast("double"), F.col("__labelled").cast("double")), F.lit(0.0))
    f1_c = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per_class.agg(F.try_divide(F.sum(f1_c * F.col("__labelled")),
                                      F.sum("__labelled").cast("double")).alias("f1"))


def compare_models(models: dict, validation: DataFrame, label: str) -> DataFrame:
    """One row per model: its accuracy on the same validation rows."""
    parts = [evaluate_accuracy(m.transform(validation), label, "prediction")
             .select(F.lit(name).alias("model"), "accuracy") for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_model(model, path: str) -> None:
    """Persist a fitted model or pipeline, replacing earlier output."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
