"""Forest cover-type classification: features, reproducible split, models and submission.

The labelled plots are split 75/25 by an md5 of the plot Id, so every run and
every partitioning gives the same training and validation sets. Trees and forests
grow on stored rows whose measures are coded as bin numbers.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.operators import features as feat
from tablewright.operators import forests, models, profile
from tablewright.session import checkpoint_root, work_dir
from tablewright.sources.io import read_table, sink_csv

LABEL = "Cover_Type"
TERRAIN = ["Elevation", "Aspect", "Slope", "Horizontal_Distance_To_Hydrology", "Vertical_Distance_To_Hydrology",
           "Horizontal_Distance_To_Roadways", "Hillshade_9am", "Hillshade_Noon", "Hillshade_3pm",
           "Horizontal_Distance_To_Fire_Points"]
FEATURES = TERRAIN + [f"Wilderness_Area{i}" for i in range(1, 5)] + [f"Soil_Type{i}" for i in range(1, 41)]
DISTANCES = ["Distance_to_water", "Distance_to_firepoint", "Distance_to_roadway"]
FEATURE_SETS = {"original": [], "distances": DISTANCES, "pressure": ["pressure"], "all": [*DISTANCES, "pressure"]}
SPLIT_SEED = 42
CV_TREES = [5, 10, 30, 50, 70]
CV_DEPTHS = [5, 10, 15]
FOREST_BINS = 32
TREE = {"trees": 1, "depth": 30, "impurity": "entropy"}
TREE_BINS = 50


def plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_plots")


def with_features(df: DataFrame) -> DataFrame:
    """Adds the 54-measure feature vector."""
    return feat.assemble_features(df.select("Id", LABEL, *FEATURES), FEATURES)


def split_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", feat.hash_split("Id", 0.25, SPLIT_SEED))


def labelled_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and validation plots (75/25 by Id) with features."""
    labelled = split_part(with_features(plots(spark, data_dir).where(F.col(LABEL).isNotNull())))
    return (labelled.where(F.col("part") == "train").drop("part"),
            labelled.where(F.col("part") == "validation").drop("part"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and its 54 measures as one array of doubles."""
    return with_features(plots(spark, data_dir)).select("Id", vector_to_array("features").alias("features"))


def _with_distances(df: DataFrame) -> DataFrame:
    return feat.distance_features(
        df, "Horizontal_Distance_To_Hydrology", "Vertical_Distance_To_Hydrology", "Slope",
        {"Distance_to_firepoint": "Horizontal_Distance_To_Fire_Points",
         "Distance_to_roadway": "Horizontal_Distance_To_Roadways"})


def distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line water distance and slope-corrected fire-point and roadway distances."""
    return _with_distances(plots(spark, data_dir)).select("Id", *DISTANCES)


def pressure_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air pressure at each plot's elevation."""
    return plots(spark, data_dir).select("Id", feat.pressure(F.col("Elevation")).alias("pressure"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terrain measures scaled with training-plot means and sample deviations."""
    df = plots(spark, data_dir)
    return feat.standardize(df.select("Id", *TERRAIN), TERRAIN, df.where(F.col(LABEL).isNotNull()))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'validation' for each labelled plot, from its Id alone."""
    return split_part(plots(spark, data_dir).where(F.col(LABEL).isNotNull()).select("Id")).select("Id", "part")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each cover type among labelled plots."""
    labelled = plots(spark, data_dir).where(F.col(LABEL).isNotNull()).select(LABEL)
    total = labelled.select(F.count(F.lit(1))).scalar()
    return labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_rows")) \
        .withColumn("share", F.col("n_rows") / total)


def terrain_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pair of terrain measures moves together: along a line, and in any steady way (by rank)."""
    return profile.correlations(plots(spark, data_dir), TERRAIN)


def _fit_and_predict(spark: SparkSession, data_dir: str, estimator, name: str) -> DataFrame:
    checkpoint_root(spark)  # tree learners checkpoint their node-id cache there
    train, validation = labelled_split(spark, data_dir)
    train = train.persist()
    model = estimator.fit(train)
    out = work_dir(spark, name)
    models.predict(model, validation, "Id", keep=[LABEL]).write.mode("overwrite").parquet(out)
    train.unpersist()
    return spark.read.parquet(out)


def train_logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default multinomial logistic model; predictions for the validation plots."""
    return _fit_and_predict(spark, data_dir, models.logistic_multiclass(LABEL), "cover_logistic")


def _coded_split(df: DataFrame, bins: int, measures: list[str] = FEATURES) -> tuple[DataFrame, DataFrame, list]:
    """Coded training and validation plots, and the bounds of their bins."""
    parts = split_part(df.where(F.col(LABEL).isNotNull()))
    bounds = forests.quantile_bounds(parts.where("part = 'train'"), measures, bins)
    rows = forests.coded_rows(parts, measures, bounds, "Id", LABEL, ["part"])
    return rows.where("part = 'train'"), rows.where("part = 'validation'"), bounds


def _grow_and_predict(spark: SparkSession, data_dir: str, bins: int, **settings) -> DataFrame:
    train, validation, bounds = _coded_split(plots(spark, data_dir), bins)
    return stored(forests.fit_forest(train, bounds, **settings).classes(validation).select(
        F.col("id").alias("Id"), F.col("label").alias(LABEL), F.col("classes")[0].alias("prediction")), "cover_forest")


def train_random_forest(spark: SparkSession, data_dir: str, trees: int = 40, depth: int = 20) -> DataFrame:
    """Random forest (default 40 trees, depth 20); predictions for the validation plots."""
    return _grow_and_predict(spark, data_dir, FOREST_BINS, trees=trees, depth=depth)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree, depth 30, 50 bins, entropy; predictions for the validation plots."""
    return _grow_and_predict(spark, data_dir, TREE_BINS, **TREE)


def cover_type_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of four classifiers trained on the same plots."""
    checkpoint_root(spark)
    train, validation = labelled_split(spark, data_dir)
    train = train.persist()
    logistic = models.logistic_multiclass(LABEL).fit(train)
    rows = [("logistic", models.compare_models({"logistic": logistic}, validation, LABEL).first()["accuracy"])]
    train.unpersist()
    for bins, fits in ((FOREST_BINS, {"forest_default": {"trees": 20, "depth": 5},
                                      "forest_40x20": {"trees": 40, "depth": 20}}), (TREE_BINS, {"tree_30": TREE})):
        train, validation, bounds = _coded_split(plots(spark, data_dir), bins)
        rows += [(name, forests.fit_forest(train, bounds, **settings).accuracies(validation)[0])
                 for name, settings in fits.items()]
    return spark.createDataFrame(rows, "model string, accuracy double")


def _fold_accuracies(train: DataFrame, bounds: list, trees: tuple[int, ...], depths: tuple[int, ...]) -> list[float]:
    """Mean accuracy over three folds for each (trees, depth) pair.

    A plot's fold follows from its Id. Each fold grows the largest forest; its
    first trees, cut at each depth, are the smaller forests.
    """
    fold = F.pmod(F.xxhash64("id", F.lit(SPLIT_SEED)), F.lit(3))
    by_fold = [forests.fit_forest(train.where(fold != k), bounds, max(trees), max(depths))
               .accuracies(train.where(fold == k), trees, depths) for k in range(3)]
    return [sum(accuracies) / 3 for accuracies in zip(*by_fold)]


def cover_type_cross_validation(spark: SparkSession, data_dir: str,
                                trees: tuple[int, ...] = tuple(CV_TREES),
                                depths: tuple[int, ...] = tuple(CV_DEPTHS), out_dir: str | None = None) -> DataFrame:
    """Three-fold cross-validated accuracy of each (trees, depth) pair; best refitted and validated.

    Writes the best forest's settings and its accuracy on the validation plots to ``<out_dir>/metrics``.
    """
    train, validation, bounds = _coded_split(plots(spark, data_dir), FOREST_BINS)
    metrics = _fold_accuracies(train, bounds, trees, depths)
    pairs = [(n, depth) for n in trees for depth in depths]
    best = max(range(len(pairs)), key=metrics.__getitem__)
    validation_accuracy = forests.fit_forest(train, bounds, *pairs[best]).accuracies(validation)[0]
    out = out_dir or work_dir(spark, "cover_cross_validation")
    spark.createDataFrame([(*pairs[best], validation_accuracy)],
                          "num_trees int, max_depth int, validation_accuracy double") \
        .write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.createDataFrame([(*pair, metrics[i], i == best) for i, pair in enumerate(pairs)],
                                 "num_trees int, max_depth int, avg_accuracy double, best boolean")


def forest_sensitivity_report(spark: SparkSession, data_dir: str, trees: tuple[int, ...] = tuple(CV_TREES),
                              depths: tuple[int, ...] = (*CV_DEPTHS, 20)) -> DataFrame:
    """Cross-validated and validation accuracy of a forest for every number and depth of trees.

    ``chosen`` marks the pair that cross-validation picks. Each training plot's
    fold follows from its Id, so all pairs are compared on the same folds.
    """
    train, validation, bounds = _coded_split(plots(spark, data_dir), FOREST_BINS)
    folds = _fold_accuracies(train, bounds, trees, depths)
    final = forests.fit_forest(train, bounds, max(trees), max(depths)).accuracies(validation, trees, depths)
    pairs = [(n, depth) for n in trees for depth in depths]
    best = max(range(len(pairs)), key=folds.__getitem__)
    return spark.createDataFrame(
        [(*pair, folds[i], final[i], i == best) for i, pair in enumerate(pairs)],
        "num_trees int, max_depth int, cv_accuracy double, validation_accuracy double, chosen boolean")


def cover_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of the tree with and without the distance and pressure features.

    ``n_gained`` and ``n_lost`` count validation plots that only the new or
    only the original tree predicts right.
    """
    measures = FEATURES + FEATURE_SETS["all"]
    train, validation, bounds = _coded_split(
        feat.pressure_feature(_with_distances(plots(spark, data_dir))), TREE_BINS, measures)
    judged = None
    for name, extra in FEATURE_SETS.items():
        usable = [measures.index(c) for c in FEATURES + extra]
        right = forests.fit_forest(train, bounds, **TREE, measures=usable).classes(validation).select(
            "row", (F.col("classes")[0] == F.col("label")).alias(f"right_{name}"))
        judged = right if judged is None else judged.join(right, "row")
    before = F.col("right_original")
    rows = F.explode(F.array(*[F.struct(
        F.lit(name).alias("feature_set"), F.lit(len(FEATURES) + len(extra)).alias("n_features"),
        F.col(f"right_{name}").cast("int").alias("right"),
        (F.col(f"right_{name}") & ~before).cast("int").alias("gained"),
        (before & ~F.col(f"right_{name}")).cast("int").alias("lost")) for name, extra in FEATURE_SETS.items()]))
    return stored(judged.select(rows.alias("r")).select("r.*").groupBy("feature_set", "n_features").agg(
        F.avg("right").alias("accuracy"), F.sum("gained").alias("n_gained"), F.sum("lost").alias("n_lost")),
        "cover_feature_ablation")


def _final_tree(spark: SparkSession, data_dir: str) -> forests.Forest:
    labelled = plots(spark, data_dir).where(F.col(LABEL).isNotNull())
    bounds = forests.quantile_bounds(labelled, FEATURES, TREE_BINS)
    return forests.fit_forest(forests.coded_rows(labelled, FEATURES, bounds, "Id", LABEL), bounds, **TREE)


def _predict_unlabelled(spark: SparkSession, data_dir: str, tree: forests.Forest, out: str) -> DataFrame:
    unlabelled = plots(spark, data_dir).where(F.col(LABEL).isNull())
    return tree.classes(forests.coded_rows(unlabelled, FEATURES, tree.settings.bounds, "Id", LABEL)) \
        .select(F.col("id").alias("Id"), F.col("classes")[0].alias(out))


def cover_type_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final tree on all labelled plots; one CSV file of Id, Cover_Type for every unlabelled plot.

    The CSV is one part file because the submission format asks for it; the
    prediction itself runs in parallel and only the final write is single-task.
    """
    out = f"{out_dir or work_dir(spark, 'cover_submission')}/submission"
    sink_csv(_predict_unlabelled(spark, data_dir, _final_tree(spark, data_dir), LABEL), out, single_file=True)
    return spark.read.option("header", True).schema("Id bigint, Cover_Type int").csv(out)


def save_and_reload_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the final tree before saving and after loading it back, per unlabelled plot."""
    out = out_dir or work_dir(spark, "cover_model")
    tree = _final_tree(spark, data_dir)
    tree.save(f"{out}/tree")
    _predict_unlabelled(spark, data_dir, tree, "before").write.mode("overwrite").parquet(f"{out}/before")
    loaded = forests.Forest.load(spark, f"{out}/tree")
    return spark.read.parquet(f"{out}/before").join(_predict_unlabelled(spark, data_dir, loaded, "after"), "Id")


# Reference SQL (DuckDB) for the deterministic cover tables.
_SPLIT_SQL = ("CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(Id AS VARCHAR)), 1, 8)) AS UBIGINT) "
              "/ 4294967296.0 < 0.25 THEN 'validation' ELSE 'train' END")
RANDOM_SPLIT_SQL = f"SELECT Id, {_SPLIT_SQL} AS part FROM cover_plots WHERE Cover_Type IS NOT NULL"
ASSEMBLE_FEATURES_SQL = "SELECT Id, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + \
    "] AS features FROM cover_plots"
DISTANCE_FEATURES_SQL = """
SELECT Id, sqrt(Horizontal_Distance_To_Hydrology::DOUBLE ^ 2 + Vertical_Distance_To_Hydrology::DOUBLE ^ 2)
         AS Distance_to_water,
       Horizontal_Distance_To_Fire_Points / cos(radians(Slope)) AS Distance_to_firepoint,
       Horizontal_Distance_To_Roadways / cos(radians(Slope)) AS Distance_to_roadway
FROM cover_plots
"""
PRESSURE_FEATURE_SQL = "SELECT Id, 101325 * pow(1 - 2.25577e-5 * Elevation, 5.25588) AS pressure FROM cover_plots"
STANDARDIZE_FEATURES_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(TERRAIN)) + \
    " FROM cover_plots WHERE Cover_Type IS NOT NULL) SELECT Id, " + ", ".join(
    f"CASE WHEN s{i} = 0 OR s{i} IS NULL THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - m{i}) / s{i} END AS {c}" for i, c in enumerate(TERRAIN)) + " FROM cover_plots, s"
CLASS_DISTRIBUTION_SQL = """
SELECT Cover_Type, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM cover_plots WHERE Cover_Type IS NOT NULL GROUP BY Cover_Type
"""
TERRAIN_RANK_CORRELATION_SQL = "WITH r AS (SELECT *, " + ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2 AS r{i}" for i, c in enumerate(TERRAIN)) + \
    " FROM cover_plots) " + " UNION ALL ".join(
    f"SELECT '{a}' AS measure_1, '{b}' AS measure_2, corr({a}, {b}) AS linear, corr(r{i}, r{j}) AS ranked FROM r"
    for i, a in enumerate(TERRAIN) for j, b in enumerate(TERRAIN) if i < j)
