"""Schema and size profile of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profile
from tablewright.sources.io import read_table

RAW_TABLES = ["wine_sales", "wine_harvests", "members", "addresses", "friendships", "posts", "campaigns",
              "listing_pages", "cover_plots", "text_lines", "fee_sheets", "dept_population"]


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of each raw table, with the table's row count."""
    return profile.profile_tables(spark, {name: read_table(spark, data_dir, name) for name in RAW_TABLES})
