"""Campaign and forest-cover features against reference SQL and their stated laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators import features as feat
from tablewright.plans import campaigns, cover
from tests.oracle import assert_same_rows, duck

ORACLE_CASES = [
    (campaigns.cast_campaign_columns, campaigns.CAST_CAMPAIGN_COLUMNS_SQL),
    (campaigns.describe_columns, campaigns.DESCRIBE_COLUMNS_SQL),
    (campaigns.campaign_preprocess, campaigns.CAMPAIGN_PREPROCESS_SQL),
    (cover.random_split, cover.RANDOM_SPLIT_SQL),
    (cover.assemble_features, cover.ASSEMBLE_FEATURES_SQL),
    (cover.distance_features, cover.DISTANCE_FEATURES_SQL),
    (cover.pressure_feature, cover.PRESSURE_FEATURE_SQL),
    (cover.standardize_features, cover.STANDARDIZE_FEATURES_SQL),
    (cover.class_distribution, cover.CLASS_DISTRIBUTION_SQL),
    (cover.terrain_rank_correlation, cover.TERRAIN_RANK_CORRELATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, digits=6)


def test_bad_figures_become_null(spark):
    # Made-up figures covering fractions, blanks, letters and overflow.
    df = spark.createDataFrame([("12.5",), ("",), ("n/a",), ("99999999999",), (" -7.9 ",), (None,)], "v string")
    from tablewright.functions.numbers import truncated_integer
    got = [r[0] for r in df.select(truncated_integer(F.col("v"), 32)).collect()]
    assert got == [12, None, None, None, -7, None]


def test_tokens_split_at_accents_and_drop_stop_words(spark):
    df = spark.createDataFrame([("p1", "The Café is OPEN_now"), ("p2", None)], "project_id string, text string")
    tok = feat.remove_stop_words(feat.tokenize(df)).orderBy("project_id").collect()
    assert tok[0]["tokens"] == ["the", "caf", "is", "open_now"]
    assert tok[0]["filtered"] == ["caf", "open_now"]
    assert tok[1]["tokens"] == []


def test_term_tables_match_their_definition(spark, sf001):
    con = duck(sf001)
    counts = {(r[0], r[1]): r[2] for r in campaigns.count_vectorize(spark, sf001).collect()}
    filtered = {r["project_id"]: r["filtered"] for r in campaigns.remove_stop_words(spark, sf001).collect()}
    n_docs = con.execute("SELECT count(*) FROM campaigns").fetchall()[0][0]
    assert len(filtered) == n_docs
    expected = {}
    for pid, toks in filtered.items():
        for t in set(toks):
            if toks.count(t) >= 2:
                expected[(pid, t)] = float(toks.count(t))
    assert counts == expected
    df_t = {}
    for (_, t) in expected:
        df_t[t] = df_t.get(t, 0) + 1
    weights = {(r[0], r[1]): r[2] for r in campaigns.tf_idf(spark, sf001).collect()}
    for key, w in weights.items():
        assert math.isclose(w, expected[key] * math.log((n_docs + 1) / (df_t[key[1]] + 1)), rel_tol=1e-9)


def test_indexes_and_one_hot(spark, sf001):
    con = duck(sf001)
    freq = con.execute("""SELECT country2, count(*) FROM (SELECT CASE WHEN country = 'False' THEN NULL
                          ELSE country END AS country2 FROM campaigns) WHERE country2 IS NOT NULL
                          GROUP BY 1 ORDER BY 2 DESC, 1""").fetchall()
    order = {v: float(i) for i, (v, _) in enumerate(freq)}
    prepared = {r["project_id"]: r["country2"] for r in campaigns._prepared(spark, sf001).collect()}
    idx = {r["project_id"]: r["country_indexed"] for r in campaigns.index_categories(spark, sf001).collect()}
    for pid, country in prepared.items():
        assert idx[pid] == order.get(country, float(len(order)))
    hot = {r["project_id"]: r["country_onehot"] for r in campaigns.one_hot(spark, sf001).collect()}
    for pid, vec in hot.items():
        assert len(vec) == len(order)
        k = int(idx[pid])
        assert vec == [1.0 if i == k else 0.0 for i in range(len(order))]


def test_goal_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    goals = sorted(v for (v,) in con.execute(
        "SELECT TRY_CAST(trim(goal) AS DOUBLE) FROM campaigns "
        "WHERE regexp_full_match(trim(goal), '[+-]?[0-9]+(\\.[0-9]+)?')").fetchall())
    n = len(goals)
    for row in campaigns.approx_goal_quantiles(spark, sf001).collect():
        lo = sum(1 for g in goals if g < row["goal"])
        hi = sum(1 for g in goals if g <= row["goal"])
        assert lo <= (row["p"] + 0.01) * n and hi >= (row["p"] - 0.01) * n


def test_term_tables_equal_mllib_vectors_by_term(spark, sf001):
    filtered = campaigns._filtered(spark, sf001).select("project_id", "filtered")
    vectorized = feat.tf_idf(feat.count_vectorize(filtered, "filtered", "tf", min_tf=2.0, min_df=1.0), "tf", "tfidf")
    model_vocab = feat.count_vectorizer("filtered", "tf", 2.0, 1.0).fit(filtered).vocabulary
    from_vectors_tf, from_vectors_w = {}, {}
    for r in vectorized.collect():
        for i, v in zip(r["tf"].indices, r["tf"].values):
            from_vectors_tf[(r["project_id"], model_vocab[i])] = v
        for i, v in zip(r["tfidf"].indices, r["tfidf"].values):
            if v != 0.0:
                from_vectors_w[(r["project_id"], model_vocab[i])] = v
    table_tf = {(r[0], r[1]): r[2] for r in campaigns.count_vectorize(spark, sf001).collect()}
    assert table_tf == from_vectors_tf
    table_w = {(r[0], r[1]): r[2] for r in campaigns.tf_idf(spark, sf001).collect() if r[2] != 0.0}
    assert set(table_w) == set(from_vectors_w)
    for key, w in table_w.items():
        assert math.isclose(w, from_vectors_w[key], rel_tol=1e-9)
