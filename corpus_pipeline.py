"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept; :func:`run` writes each result as Parquet in the session's
shared working folder and reads it back for the next one. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import exact_duplicates, near_duplicates, packing, quality, secret_scan
from tablewright.llm.storage import stored
from tablewright.sources.io import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.train_quality(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked at a similarity of 0.8 or more."""
    return near_duplicates.drop_near_duplicates(docs, threshold=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents: one row per piece with its token ids and its place in a sequence."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [("quality", keep_good_quality), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("secrets", mask_secrets), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
