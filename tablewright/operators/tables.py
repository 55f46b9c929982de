"""Stored tables, live views, snapshots and staged changes in the session catalog.

Views are defined from SQL text so they re-resolve their base tables every
time they are read and therefore follow later changes. Snapshots are stored
tables written once. Parquet tables have no UPDATE, so a change is written to a new
folder to which the table then switches; the previous contents
stay readable until the new rows are complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` registered as ``name``, replacing it."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def create_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Register a live view from SQL text."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}")
    return spark.table(name)


def snapshot(spark: SparkSession, source: str, name: str, path: str) -> DataFrame:
    """Create-table-as-select: a stored copy unaffected by later changes to ``source``."""
    return save_table(spark.table(source), name, path)


def drop_relation(spark: SparkSession, name: str) -> None:
    """Drop a view or a table of that name if present."""
    if spark.catalog.tableExists(name):
        table = [t for t in spark.catalog.listTables() if t.name == name]
        if table and table[0].tableType == "TEMPORARY":
            spark.sql(f"DROP VIEW IF EXISTS {name}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_table_contents(spark: SparkSession, name: str, new_rows: DataFrame, new_path: str) -> DataFrame:
    """Give a stored table new rows, which may be computed from it.

    The rows are written to a new folder, and only once that write has finished
    does the table point to it; a failure midway leaves the old rows readable.
    Assumes one writer at a time. The old folder stays for readers that still use it.
    """
    types = spark.table(name).schema
    new_rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in types]).write.parquet(new_path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def update_where(spark: SparkSession, name: str, keys: DataFrame, key: str,
                 assignments: dict[str, Column], staging_root: str) -> DataFrame:
    """Apply ``assignments`` to the rows of table ``name`` whose ``key`` is in ``keys``.

    The chosen keys are joined in as a flag (one row per key, so no row is
    multiplied), then every assigned column is rewritten with ``when``.
    """
    current = spark.table(name)
    flags = keys.select(key).distinct().withColumn("__hit", F.lit(True))
    flagged = current.join(flags, key, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    changed = flagged.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in current.columns])
    return replace_table_contents(spark, name, changed, f"{staging_root}/{name}-{uuid.uuid4().hex[:8]}")


def insert_rows(spark: SparkSession, name: str, rows: Sequence[Sequence], columns: Sequence[str] | None = None) -> None:
    """Append literal rows to a stored table, optionally naming the given columns."""
    target = spark.table(name)
    cols = list(columns) if columns else target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    given = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"`{c}` {types[c].simpleString()}" for c in cols))
    aligned = given.select(*[F.col(c) if c in cols else F.lit(None).cast(types[c]).alias(c)
                             for c in target.columns])
    aligned.write.insertInto(name)
    spark.catalog.refreshTable(name)


def compare_snapshot(relations: dict[str, DataFrame], condition: Column, name: str = "n_match") -> DataFrame:
    """Per relation: rows meeting ``condition`` and all rows, as one tagged table."""
    parts = [df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias(name),
                    F.count(F.lit(1)).alias("n_rows")).select(F.lit(rel).alias("relation"), name, "n_rows")
             for rel, df in relations.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
