"""Exactly-once file outputs for ``foreachBatch`` sinks.

Structured Streaming replays the last unfinished micro-batch after a restart
with the same batch id. Writing every batch to its own ``batch_id=N`` folder,
replacing that folder, makes the replay overwrite the first attempt instead of
adding to it; readers see the union of all batch folders as one table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch under ``root``."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All batch folders under ``root`` as one table (with ``batch_id``), optionally only earlier batches."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing has been written yet.
        return spark.createDataFrame([], full)
    return df.where(F.col(BATCH_COL) < before) if before is not None else df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from its latest batch."""
    cols = [c for c in df.columns if c not in keys and c != BATCH_COL]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in cols])
