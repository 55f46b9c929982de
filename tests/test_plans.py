"""Physical-plan checks: no pair-producing joins, Python only in the HTML scan, pushdown and pruning."""

from __future__ import annotations

import pytest

from tablewright.plans import  social, web, wine
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_html_scan_is_the_only_python_stage(spark, sf001):
    from tablewright.operators.html import html_elements
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet").select("page_id", "html")
    assert "MapInPandas" in physical_plan(html_elements(pages, {"h": "h2"}))


def test_page_bodies_are_read_once(spark, sf001):
    plan = physical_plan(web.company_figures_harvest(spark, sf001))
    assert not any(node in plan for node in PAIR_JOINS + PYTHON_NODES)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert scans and not any("html" in line for line in scans)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = physical_plan(wine.vineyard_vintage_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(qte), IsNotNull(nv), GreaterThan(qte,0)]" in plan
    assert "ReadSchema: struct<nv:bigint,qte:bigint>" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf001):
    plan = physical_plan(social.ranked_feed(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 4


def test_feed_reads_texts_only_inside_the_window(spark, sf001):
    plan = physical_plan(social.friends_feed(spark, sf001))
    assert "max_by" not in plan
