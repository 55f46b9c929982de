"""Wine exports: dependencies of any width, a table design derived from them, and changes between two wine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import dependencies, normalize
from tablewright.session import checkpoint_root, work_dir
from tablewright.sources.io import read_table


def minimal_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal dependency of the wide sales export: the columns of ``lhs`` together fix ``rhs``."""
    checkpoint_root(spark)
    sales = read_table(spark, data_dir, "wine_sales")
    found = dependencies.minimal_dependencies(sales)
    rows = [([c for c in sales.columns if c in left], right) for right in sales.columns for left in found[right]]
    return spark.createDataFrame(rows, "lhs array<string>, rhs string")


def design_production_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the production export into third-normal-form tables that its own rows allow, and prove the split.

    Writes ``table_1`` and so on under ``out_dir``. One row per column: the
    tables that hold it and those whose key does, and how many rows the join of
    all written tables lacks or invents.
    """
    checkpoint_root(spark)
    out = out_dir or work_dir(spark, "wine_design")
    rows = read_table(spark, data_dir, "wine_harvests").distinct()
    minimal = dependencies.minimal_dependencies(rows)
    design = normalize.design_tables(rows.columns, minimal)
    written = []
    for number, table in enumerate(design, 1):
        path = f"{out}/table_{number}"
        rows.select(*[c for c in rows.columns if c in table.cols]).distinct().write.mode("overwrite").parquet(path)
        written.append(spark.read.parquet(path))
    joined = normalize.join_on_shared_columns(written, minimal).select(*rows.columns)
    lost, invented = normalize.compare_rows(rows, joined).agg(
        F.count_if(~F.col("in_new")), F.count_if("in_new")).first()
    report = [(c, [i for i, t in enumerate(design, 1) if c in t.cols], [i for i, t in enumerate(design, 1) if c in t.key],
               lost, invented) for c in rows.columns]
    return spark.createDataFrame(
        report, "column string, in_tables array<int>, in_keys array<int>, n_lost long, n_invented long")


def wine_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What replacing the wines of the production export by those of the sales export deletes and inserts.

    ``changed_columns`` names the columns whose values differ for a wine that
    both tables know; it is NULL for wines that only one of them knows.
    """
    old, new = (read_table(spark, data_dir, name).where("nv IS NOT NULL").select("nv", "cru", "mill", "degre").distinct()
                for name in ("wine_harvests", "wine_sales"))
    changes = normalize.compare_rows(old, new)
    return changes.join(normalize.changed_values(old, new, "nv"), "nv", "left").select(
        "nv", "cru", "mill", "degre", F.when(F.col("in_new"), "insert").otherwise("delete").alias("action"),
        "changed_columns")


# Reference SQL (DuckDB).
WINE_TABLE_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT nv, cru, mill, degre FROM wine_harvests WHERE nv IS NOT NULL),
n AS (SELECT DISTINCT nv, cru, mill, degre FROM wine_sales WHERE nv IS NOT NULL),
d AS (SELECT *, 'delete' AS action FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
      UNION ALL SELECT *, 'insert' FROM (SELECT * FROM n EXCEPT SELECT * FROM o)),
sets AS (SELECT nv, side, list_sort(list(DISTINCT coalesce('v' || cru, ''))) AS crus,
                list_sort(list(DISTINCT coalesce('v' || mill, ''))) AS mills,
                list_sort(list(DISTINCT coalesce('v' || degre, ''))) AS degres
         FROM (SELECT *, 'o' AS side FROM o UNION ALL SELECT *, 'n' FROM n) GROUP BY nv, side)
SELECT d.nv, d.cru, d.mill, d.degre, d.action, CASE WHEN a.nv IS NOT NULL AND b.nv IS NOT NULL THEN
  list_filter([CASE WHEN a.crus <> b.crus THEN 'cru' END, CASE WHEN a.mills <> b.mills THEN 'mill' END,
               CASE WHEN a.degres <> b.degres THEN 'degre' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM d LEFT JOIN sets a ON a.nv = d.nv AND a.side = 'o' LEFT JOIN sets b ON b.nv = d.nv AND b.side = 'n'
"""
