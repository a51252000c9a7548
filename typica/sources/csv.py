"""CSV exports: the activity matrix in, scores and profiles out.

Reading infers column types from the text, then keeps the key columns as
the caller asks (a date-like key stays text).  Inference reads the data
once; give ``schema`` to skip it on large exports.  Writers overwrite the
target folder and always write a header, even for an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from typica.operators.profile import PROFILE_COLUMNS
from typica.sources.tables import numeric_features


def read_activity_csv(spark: SparkSession, path: str, key_types: dict | None = None,
                      schema: StructType | str | None = None, sampling_ratio: float = 1.0) -> DataFrame:
    """Read a header CSV with inferred types; key columns get ``key_types``.

    Fails if a non-key column is not numeric.  An export without rows has
    no text to infer from; its features are then doubles.
    """
    key_types = {"Date": "string"} if key_types is None else key_types
    if schema is None:
        reader = spark.read.option("header", True)
        inferred = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path).schema
        texts = [f.name for f in inferred.fields if f.name not in key_types and f.dataType == StringType()]
        untyped = texts if texts and reader.option("inferSchema", False).csv(path).isEmpty() else []
        fields = [StructField(f.name, DoubleType() if f.name in untyped else f.dataType, True) if f.name not in key_types
                  else StructField(f.name, _type(spark, key_types[f.name]), True) for f in inferred.fields]
        schema = StructType(fields)
    df = spark.read.option("header", True).schema(schema).csv(path)
    df = df.select(*[F.col(c).cast(key_types[c]).alias(c) if c in key_types else F.col(c) for c in df.columns])
    numeric_features(df, list(key_types))
    return df


def _type(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], f"x {ddl}").schema["x"].dataType


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, overwriting; an empty frame still writes its header and text keeps its spaces."""
    df.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_scores_csv(scores: DataFrame, path: str, keys, m: int, col: str = "scores") -> None:
    """Flatten the score array into ``PC1..PCm`` next to the keys."""
    flat = scores.select(*keys, *[F.col(col)[i].alias(f"PC{i + 1}") for i in range(m)])
    write_csv(flat, path)


def read_scores_csv(spark: SparkSession, path: str, key_schema: str, m: int) -> DataFrame:
    schema = key_schema + "".join(f", PC{i + 1} double" for i in range(m))
    return spark.read.option("header", True).schema(schema).csv(path)


def write_profile_csv(profile: DataFrame, path: str) -> None:
    """Profile as CSV; the centre becomes a JSON array at full precision."""
    write_csv(profile.select(*[F.to_json("center").alias("center") if c == "center" else F.col(c)
                               for c in PROFILE_COLUMNS]), path)


PROFILE_CSV_SCHEMA = ("cluster int, min_dist double, max_dist double, mean_dist double, "
                      "density bigint, center string, threshold double")


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(PROFILE_CSV_SCHEMA).csv(path)
