"""Wine-trade jobs against reference SQL, on the scale tables and on the dirty copy."""

from __future__ import annotations

import os

import pytest

from tablewright.plans import wine
from tests.oracle import assert_same_rows, rows_of_spark

ORACLE_CASES = [
    (wine.buyers_any_target, wine.BUYERS_ANY_TARGET_SQL),
    (wine.wine_stock_balance, wine.WINE_STOCK_BALANCE_SQL),
    (wine.near_dependencies, wine.NEAR_DEPENDENCIES_SQL),
    (wine.buyers_no_target, wine.BUYERS_NO_TARGET_SQL),
    (wine.buyers_only_target, wine.BUYERS_ONLY_TARGET_SQL),
    (wine.buyers_every_target, wine.BUYERS_EVERY_TARGET_SQL),
    (wine.bottles_per_buyer, wine.BOTTLES_PER_BUYER_SQL),
    (wine.big_buyers_outside_gros, wine.BIG_BUYERS_OUTSIDE_GROS_SQL),
    (wine.vineyard_vintage_totals, wine.VINEYARD_VINTAGE_TOTALS_SQL),
    (wine.regions_with_two_vineyards, wine.REGIONS_WITH_TWO_VINEYARDS_SQL),
    (wine.regions_producing_either, wine.REGIONS_PRODUCING_EITHER_SQL),
    (wine.producers_without_harvest, wine.PRODUCERS_WITHOUT_HARVEST_SQL),
    (wine.vineyards_with_many_producers, wine.VINEYARDS_WITH_MANY_PRODUCERS_SQL),
    (wine.vintage_wines_of_buyer, wine.VINTAGE_WINES_OF_BUYER_SQL),
    (wine.wine_dependency_report, wine.WINE_DEPENDENCY_REPORT_SQL),
    (wine.good_buyers_view, wine.GOOD_BUYERS_VIEW_SQL),
    (wine.buyers_without_purchase, wine.BUYERS_WITHOUT_PURCHASE_SQL),
    (wine.buyers_with_purchase, wine.BUYERS_WITH_PURCHASE_SQL),
    (wine.place_vineyard_quantity_1983, wine.PLACE_VINEYARD_QUANTITY_1983_SQL),
    (wine.promote_big_buyers, wine.PROMOTE_BIG_BUYERS_SQL),
    (wine.view_snapshot_drift, wine.VIEW_SNAPSHOT_DRIFT_SQL),
    (wine.normalize_wine_sales, wine.NORMALIZE_WINE_SALES_SQL),
    (wine.normalize_wine_production, wine.NORMALIZE_WINE_PRODUCTION_SQL),
    (wine.sales_per_region_year, wine.SALES_PER_REGION_YEAR_SQL),
    (wine.top_buyers_per_region, wine.TOP_BUYERS_PER_REGION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_any_and_none_split_the_buyers(spark, sf001):
    any_nb = {r[0] for r in rows_of_spark(wine.buyers_any_target(spark, sf001))}
    none_nb = {r[0] for r in rows_of_spark(wine.buyers_no_target(spark, sf001))}
    all_nb = {r[0] for r in rows_of_spark(
        wine.buyers(spark.read.parquet(f"{sf001}/wine_sales.parquet")).select("nb"))}
    assert not any_nb & none_nb
    assert any_nb | none_nb == all_nb


def test_promotion_is_idempotent(spark, sf001):
    cat = wine.WineCatalog.from_exports(spark, sf001)
    first = rows_of_spark(wine.promote(cat))
    second = rows_of_spark(wine.promote(cat))
    assert first == second


def test_snapshot_ignores_later_promotion(spark, sf001):
    rows = {r["relation"]: (r["n_gros"], r["n_rows"]) for r in wine.view_snapshot_drift(spark, sf001).collect()}
    assert rows["idle_snapshot"][1] == rows["idle_view"][1] + 1
    assert rows["good_view"][0] >= rows["good_snapshot"][0]


def test_approximate_buyers_within_tolerance(spark, sf001):
    from tests.oracle import duck
    exact = dict(duck(sf001).execute(wine.APPROX_BUYERS_PER_REGION_EXACT_SQL).fetchall())
    got = {r["region"]: r["buyers"] for r in wine.approx_buyers_per_region(spark, sf001).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n
