"""Labelled documents for training, kept apart from held-out ones by a checksum of their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text falls into the held-out part. Rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_ids(labels: DataFrame, label: str, parts: int, part: int, limit: int,
                 where: Column | None = None) -> DataFrame:
    """At most ``limit`` ids with their label, chosen by hash, none of them held out.

    An id with several labels counts as labelled 1 if any of them is.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id", parts, part))
    one = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    one = one if where is None else one.where(where)
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
