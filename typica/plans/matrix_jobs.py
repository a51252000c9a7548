"""Jobs on the daily activity matrix: features, quartiles, fences, repair, validation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.functions.vectors import array_of
from typica.operators.outliers import fit_fences, fit_group_fences, group_outliers
from typica.operators.quantiles import (
    approx_quartiles as approx_quartiles_op, exact_quartiles, long_array_values, long_values,
    quartiles_frame)
from typica.session import run_dir, scratch
from typica.sources.tables import MATRIX_FEATURES, MATRIX_KEYS, numeric_features, read_table

log = logging.getLogger(__name__)


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_matrix")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys unchanged, every other column as a double feature; non-numeric features fail."""
    df = activity(spark, tables_dir)
    feats = numeric_features(df, MATRIX_KEYS)
    return df.select(*MATRIX_KEYS, *[F.col(f).cast("double").alias(f) for f in feats])


def midpoint_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = activity(spark, tables_dir)
    stats = exact_quartiles(long_values(df, MATRIX_FEATURES), features=MATRIX_FEATURES)
    return quartiles_frame(spark, stats)


def _fences(spark: SparkSession, tables_dir: str):
    return fit_fences(activity(spark, tables_dir), MATRIX_FEATURES)


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fences(spark, tables_dir).frame(spark).select(
        "feature", "q1", "median", "q3", "iqr", "lower", "upper")


def outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fences(spark, tables_dir).flags(activity(spark, tables_dir), MATRIX_KEYS)


def outlier_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fences(spark, tables_dir).repair(activity(spark, tables_dir), MATRIX_KEYS)


def missing_value_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fences(spark, tables_dir).repair_and_fill(activity(spark, tables_dir), MATRIX_KEYS)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = missing_value_fill(spark, tables_dir)
    return filled.select(*MATRIX_KEYS, array_of(MATRIX_FEATURES).alias("features"))


def personal_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that are unusual for the employee personally: outside the fences of that employee's own history."""
    df = activity(spark, tables_dir)
    with scratch(spark, "personal-quartiles") as tmp:
        fences = fit_group_fences(df, "emp_id", MATRIX_FEATURES, run_dir(spark, "personal_fences"), tmp)
    return group_outliers(df, fences, "emp_id", MATRIX_KEYS, MATRIX_FEATURES)


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles within 1% of n in rank from one bounded sketch per feature."""
    df = activity(spark, tables_dir)
    out = approx_quartiles_op(long_values(df, MATRIX_FEATURES), accuracy=10_000)
    empty = spark.createDataFrame([(f,) for f in MATRIX_FEATURES], "feature string")
    return (empty.join(out, "feature", "left")
            .select("feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "median", "q3"))


DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def real_day(date: str = "Date"):
    """Whether a text is a day of the calendar written YYYY-MM-DD; false for null."""
    parsed = F.try_to_date(F.col(date), "yyyy-MM-dd")
    real = F.col(date).rlike(DATE_TEXT) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == F.col(date))
    return F.coalesce(real, F.lit(False))


def quarantine_reason(features=MATRIX_FEATURES):
    reason = F.when(~real_day(), F.lit("bad_date"))
    for f in features:
        reason = reason.when(F.col(f).isNull(), F.lit(f"null:{f}"))
    return reason


def validate_matrix(df: DataFrame, out_dir: str, features=MATRIX_FEATURES) -> tuple[DataFrame, dict]:
    """Split rows into accepted and set-aside tables, written once in one pass.

    Rows are written partitioned by status, so the input is read once;
    the two tables are then read back from the written folder.
    """
    spark = df.sparkSession
    tagged = df.withColumn("reason", quarantine_reason(features)) \
        .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("set_aside"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = spark.read.schema(tagged.schema).parquet(out_dir)
    counts = {r["status"]: int(r["n"]) for r in written.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("matrix validation: %d accepted, %d set aside", counts.get("accepted", 0), counts.get("set_aside", 0))
    spark.createDataFrame([(k, v) for k, v in sorted(counts.items())], "status string, n bigint") \
        .write.mode("overwrite").parquet(f"{out_dir}_counts")
    set_aside = written.where(F.col("status") == "set_aside")
    return set_aside, counts


def matrix_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = activity(spark, tables_dir)
    set_aside, _ = validate_matrix(df, run_dir(spark, "matrix_quarantine"))
    return set_aside.select("Date", "emp_id", "reason")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First n rows in key order; a top-n sort, not a full sort."""
    df = activity(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


EMBEDDING_WIDTH = 64


def usable_embeddings(df: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    emb = F.col("embedding")
    ok = (emb.isNotNull() & (F.size(emb) == width)
          & F.forall(emb, lambda x: x.isNotNull() & ~F.isnan(x)))
    return df.where(ok).select("vec_id", emb.cast("array<double>").alias("embedding"))


def embedding_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = usable_embeddings(read_table(spark, tables_dir, "embeddings"))
    dims = list(range(EMBEDDING_WIDTH))
    stats = exact_quartiles(long_array_values(df, "embedding"), features=dims)
    return quartiles_frame(spark, stats, feature_type="int", feature_name="dim")
