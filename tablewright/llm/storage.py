"""Intermediate tables in the session's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Later steps start from these files, so a lost executor costs no earlier
    work, and row numbers given before the write stay fixed.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
