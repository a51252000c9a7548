"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATRIX_KEYS = ["Date", "emp_id"]
MATRIX_FEATURES = ["logins", "failed_logins", "vpn_logins", "after_hours_logins",
                   "distinct_hosts", "password_resets", "session_minutes", "mb_uploaded"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def numeric_features(df: DataFrame, keys) -> list:
    """Every non-key column, in table order; a non-numeric one is an error."""
    out = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        if f.dataType.typeName() not in ("byte", "short", "integer", "long", "float", "double", "decimal"):
            raise TypeError(f"feature column {f.name!r} has type {f.dataType.simpleString()}, not a number")
        out.append(f.name)
    return out
