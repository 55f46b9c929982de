"""Exact deduplication of texts.

Texts are grouped by a 128-bit content hash together with the text itself, so
the aggregation compares bytes inside each hash group and two different texts
with one hash stay apart. Copies collapse before the shuffle: a text that a
third of all rows hold costs one row per input partition.

NULL texts count as empty. Of equal texts the row with the largest id stays
(``keep="largest"``) or the one with the smallest. Rows without an id stay
only where no copy has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keeper(id_col: str, keep: str):
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    return F.max(id_col) if keep == "largest" else F.min(id_col)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """One row per document: its id, the id that stays, copies in its group, whether it stays, and the text's SHA-256.

    Rows that repeat both id and text all carry ``kept``; use
    :func:`drop_duplicate_texts` to keep one physical row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    groups = (texts.groupBy(F.md5("text").alias("content_hash"), "text")
              .agg(_keeper("doc_id", keep).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2("text", 256).alias("text_sha256"), "content_hash", "keep_id", "group_size"))
    rows = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.md5("text").alias("content_hash"))
    return (rows.join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         keep: str = "largest") -> DataFrame:
    """The documents with one row per distinct text, all columns and their order unchanged."""
    pick = F.max_by if keep == "largest" else F.min_by
    _keeper(id_col, keep)
    # A NULL order value is passed over, so rows without an id get one below (above) every real id.
    order = F.struct(F.col(id_col).isNotNull() if keep == "largest" else F.col(id_col).isNull(), F.col(id_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), order.alias("order"),
                        text.alias("key_text"))
            .groupBy(F.md5("key_text").alias("content_hash"), "key_text")
            .agg(pick("row", "order").alias("row")).select("row.*"))
