"""Score streamed employee-day counts against a profile fitted on earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.config import SQUARED
from typica.plans.profile_jobs import fit_detector
from typica.plans.profiling import ProfileModel
from typica.sources.events import LOGIN_TYPES

USER_DAY_KEYS = ["emp_id", "day"]


def fit_user_day_detector(train: DataFrame, path: str, k: int | None = 4) -> ProfileModel:
    """Fit the employee-day profile on training rows and save it to ``path``."""
    return fit_detector(train, USER_DAY_KEYS, LOGIN_TYPES, path, SQUARED, k=k)


def score_counts(spark: SparkSession, model_path: str, counts: DataFrame, first_day: str,
                 out_path: str) -> DataFrame:
    """Score the employee-days from ``first_day`` on, write them as a table, read it back."""
    model = ProfileModel.load(spark, model_path)
    scored = model.score(counts.where(F.col("day") >= F.lit(first_day).cast("date")))
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
