"""Table profile against DuckDB's own description of the same Parquet files."""

from __future__ import annotations

import pytest
from tablewright.plans import profiling
from tests.oracle import duck

# DuckDB type names and the Spark simple type strings they are read as.
SPARK_TYPE = {"BIGINT": "bigint", "VARCHAR": "string", "INTEGER": "int", "DOUBLE": "double", "DATE": "date",
              "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "FLOAT": "float"}


def test_profile_matches_parquet_metadata(spark, sf001):
    con = duck(sf001)
    expected = set()
    for table in profiling.RAW_TABLES:
        n_rows = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for position, (name, dtype, *_rest) in enumerate(con.execute(f"DESCRIBE {table}").fetchall(), start=1):
            expected.add((table, position, name, SPARK_TYPE[dtype], True, n_rows))
    got = {tuple(r) for r in profiling.profile_tables(spark, sf001).collect()}
    assert got == expected
