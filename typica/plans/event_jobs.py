"""Jobs on the raw login stream: cleaning and activity matrices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.operators.quantiles import exact_quartiles, quartiles_frame
from typica.session import run_dir, write_table
from typica.sources.events import (
    EVENT_COLUMNS, classified_events, counted_events, day_hour_counts, day_user_counts,
    restated_user_day_counts, user_counts, user_day_counts)
from typica.sources.tables import read_table

log = logging.getLogger(__name__)

#: Daily counts are published once this much time has passed; events that land later are missing from them.
PUBLISHED_AFTER_SECONDS = 72 * 3600


def login_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_events")


def clean_events(events: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and the set-aside rows in one pass over the events.

    Re-running over the same input writes the same rows.
    """
    spark = events.sparkSession
    status = F.when(F.col("reason").isNull(), "clean").otherwise("set_aside")
    classified = classified_events(events).withColumn("status", status)
    classified.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = spark.read.schema(classified.schema).parquet(out_dir)
    clean = written.where(F.col("status") == "clean").select(*EVENT_COLUMNS)
    set_aside = written.where(F.col("status") == "set_aside").select(*EVENT_COLUMNS, "reason")
    return clean, set_aside


def login_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = clean_events(login_events(spark, tables_dir), run_dir(spark, "login_events_clean"))
    return clean


def user_day_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_day_counts(counted_events(login_events(spark, tables_dir)))


def restate_counts(events: DataFrame, out_dir: str, late_after_seconds: int = PUBLISHED_AFTER_SECONDS) -> DataFrame:
    """Write the restated counts of all employee-days and return the days whose published counts were short.

    An event belongs to the published counts if its earliest copy landed in time, whichever feed brought it.
    """
    restated = write_table(restated_user_day_counts(counted_events(events), late_after_seconds), out_dir)
    return restated.where(F.col("late") > 0)


def late_event_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published employee-day counts corrected by events that landed too late, from the login stream and the backlog together."""
    events = login_events(spark, tables_dir).unionByName(read_table(spark, tables_dir, "login_backlog"))
    return restate_counts(events, run_dir(spark, "restated_counts"))


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact midpoint quartiles of how long login events take to land, in microseconds, redelivered copies included."""
    delay = F.expr("unix_micros(ingest_ts) - unix_micros(event_ts)").cast("double")
    long = login_events(spark, tables_dir).select(F.lit("delay").alias("feature"), delay.alias("value"))
    return quartiles_frame(spark, exact_quartiles(long, features=["delay"])).drop("feature")


def user_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_counts(counted_events(login_events(spark, tables_dir)))


def day_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_hour_counts(counted_events(login_events(spark, tables_dir)))


def day_user_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_user_counts(counted_events(login_events(spark, tables_dir)))
