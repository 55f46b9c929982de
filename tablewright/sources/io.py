"""Readers and writers for the table formats the jobs use."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared Parquet table."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_value: str | None = None, free_text: bool = False) -> DataFrame:
    """CSV with a header row. A given schema skips the extra inference pass.

    ``free_text`` is for cells that hold line breaks, quotes (doubled inside
    quoted cells) or backslashes; such files are read whole, one task each.
    """
    reader = spark.read.option("header", True)
    if free_text:
        reader = reader.options(multiLine=True, escape='"', lineSep="\n")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files, in a column named ``value``."""
    return spark.read.text(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view; names ignore case."""
    return spark.table(name)


def create_table(spark: SparkSession, name: str, schema: StructType | str,
                 rows: Iterable[Sequence], path: str | None = None) -> DataFrame:
    """Typed table from literal rows, saved in the catalog."""
    df = spark.createDataFrame(list(rows), schema)
    writer = df.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)


def scan_sheets(spark: SparkSession, paths: dict[str, str], na_values: Sequence[str] = ("nc",),
                tag: str = "sheet", first_col: str | None = None) -> DataFrame:
    """Stack per-sheet CSV exports into one frame tagged with the sheet name.

    Sheets may have different columns; they are aligned by name and missing
    columns become NULL. Every marker in ``na_values`` becomes NULL. When the
    first column is named differently on each sheet, ``first_col`` gives it one
    name before stacking.
    """
    frames = []
    for sheet, path in paths.items():
        df = spark.read.option("header", True).csv(path)
        df = df.select(*[F.when(F.col(c).isin(*na_values), None).otherwise(F.col(c)).alias(c)
                         for c in df.columns])
        frames.append(df.withColumn(tag, F.lit(sheet)))
    return union_tagged(frames, first_col=first_col)


def scan_sheet(spark: SparkSession, paths: Sequence[str], position: int, title_lines: int = 0,
               header_lines: int = 1) -> DataFrame:
    """One sheet of a workbook exported as CSV files, chosen by position, with all cells as text.

    Several header lines are joined to names such as ``group_column``; a group
    stands only above its first column. Later lines that repeat a title or
    header line are left out. Cells hold no line breaks.
    """
    lines = spark.read.text(paths[position])
    top = [r["value"] for r in lines.head(title_lines + header_lines)]
    header = list(csv.reader(top[title_lines:]))
    width = max(map(len, header))
    *groups, last = [row + [""] * (width - len(row)) for row in header]
    for row in groups:
        for i in range(1, width):
            row[i] = row[i] or row[i - 1]
    names = ["_".join(filter(None, cells)) for cells in zip(*groups, last)]
    schema = ", ".join(f"`{name}` string" for name in names)
    return lines.where(~F.col("value").isin(top)) \
        .select(F.from_csv("value", schema, {"escape": '"'}).alias("cells")).select("cells.*")


def union_tagged(frames: Sequence[DataFrame], first_col: str | None = None) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are NULL.

    With ``first_col``, each frame's first column is renamed to it first.
    """
    if first_col is not None:
        frames = [df.withColumnRenamed(df.columns[0], first_col) for df in frames]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV folder with a header row; one part file when asked.

    A single file means one task writes everything: use it only for results
    whose size is known to be small. ``repartition(1)`` (not ``coalesce``)
    keeps the work that produces the rows parallel; only the write is single.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet folder."""
    df.write.mode("overwrite").parquet(path)
