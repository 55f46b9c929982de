"""Nested JSON responses flattened into one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The fields of an API response that the flattening reads.
RESPONSE_SCHEMA = (
    "nhits long, records array<struct<recordid: string, "
    "fields: struct<event_type: string, value: double, props: string>, record_timestamp: string>>")


def flatten_records(df: DataFrame, body: str, keep: Sequence[str] = (), schema: StructType | str = RESPONSE_SCHEMA,
                    fields: Sequence[str] = ("event_type", "value", "props")) -> DataFrame:
    """Parse each response body and emit one row per record with its fields and parsed timestamp.

    Bodies are parsed by ``from_json`` inside the JVM; a missing field is NULL
    and a body that is not valid JSON yields no records.
    """
    parsed = df.select(*keep, F.from_json(F.col(body), schema).alias("__r"))
    records = parsed.select(*keep, F.explode_outer("__r.records").alias("__rec")).where(F.col("__rec").isNotNull())
    return records.select(
        F.col("__rec.recordid").alias("recordid"), *keep,
        *[F.col(f"__rec.fields.{f}").alias(f) for f in fields],
        F.col("__rec.record_timestamp").try_cast("timestamp").alias("record_ts"))


def flatten_unknown_records(df: DataFrame, body: str, record_id: str = "recordid",
                            fields: str = "fields") -> DataFrame:
    """One row per record and field, whatever the fields are called and hold: recordid, field, value_type and value.

    A record is a JSON object with an id and an object of fields. ``value_type``
    is string, number, boolean, null, object or array, and may differ between
    records; ``value`` is the text of the value, or JSON for objects and arrays.
    A text that is not valid JSON yields no rows.
    """
    parsed = df.select(F.try_parse_json(body).alias("record")).select(
        F.try_variant_get("record", f"$.{record_id}", "string").alias("recordid"),
        F.try_variant_get("record", f"$.{fields}", "variant").alias("fields"))
    cells = parsed.lateralJoin(df.sparkSession.tvf.variant_explode(F.col("fields").outer()))
    kind = F.schema_of_variant("value")
    value_type = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null") \
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return cells.select("recordid", F.col("key").alias("field"), value_type.alias("value_type"), F.when(
        nested, F.to_json("value")).otherwise(F.try_variant_get("value", "$", "string")).alias("value"))


def field_report(flattened: DataFrame) -> DataFrame:
    """Each field and type that occurs, with its number of records."""
    return flattened.groupBy("field", "value_type").agg(F.count_distinct("recordid").alias("n_records"))
