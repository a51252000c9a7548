"""Streaming employee-day event counts with exactly-once output.

The stream reads login event files in arrival order.  Each event counts
once, from its first-arriving copy, and only if that copy landed at most
72 hours after the event happened.

Every micro-batch goes through ``foreachBatch`` as ordinary DataFrame work:

1. the batch's copies collapse to the earliest ``ingest_ts`` per
   ``event_id`` (one aggregation, combined map-side);
2. events already seen by earlier batches are removed with an anti join
   against the seen-ids table, which lives in the checkpoint folder and is
   partitioned by event day and batch; only the folders of the batch's own
   event days are listed and read, so days long past cost nothing;
3. the batch writes its new first copies (which are also its share of the
   seen ids), its partial counts and its late events into its own
   ``batch_id`` partitions with overwrite.

A batch replayed after a failure or a restart reads only earlier batches'
ids and replaces its own partitions, so it adds nothing twice.  The final
table is the sum of the batches' partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typica.session import exists
from typica.sources.events import LOGIN_TYPES, earliest_copies, normalised_type, utc_day

LATE_AFTER_SECONDS = 72 * 3600
FIRST_COLUMNS = ["event_id", "ingest_ts", "emp_id", "event_type", "event_ts"]


def is_late(late_after_seconds: int = LATE_AFTER_SECONDS):
    lag = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    return lag > F.lit(late_after_seconds * 1_000_000)


def batch_counts(firsts: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Counts per employee and UTC day of the on-time, countable first copies."""
    t = normalised_type()
    ok = ~is_late(late_after_seconds) & F.col("emp_id").isNotNull() & t.isin(LOGIN_TYPES)
    rows = firsts.where(ok).select("emp_id", utc_day("event_ts").alias("day"), t.alias("event_type"))
    return rows.groupBy("emp_id", "day").agg(
        *[F.sum(F.when(F.col("event_type") == x, 1).otherwise(0)).cast("bigint").alias(x) for x in LOGIN_TYPES])


SEEN_SCHEMA = ("event_id bigint, ingest_ts timestamp, emp_id bigint, event_type string, event_ts timestamp, "
               "event_day date, batch_id bigint")


def seen_on(spark: SparkSession, seen_dir: str, days: list) -> DataFrame:
    """First copies kept for the given event days; no other day's folder is opened."""
    folders = [f"{seen_dir}/event_day={day}" for day in days]
    folders = [f for f in folders if exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], SEEN_SCHEMA)
    return spark.read.schema(SEEN_SCHEMA).option("basePath", seen_dir).parquet(*folders)


def new_first_copies(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Earliest copy per event of this batch, minus events seen in earlier batches; no event lacks its time."""
    firsts = (earliest_copies(batch.select(*FIRST_COLUMNS), FIRST_COLUMNS)
              .where(F.col("event_ts").isNotNull()).withColumn("event_day", utc_day("event_ts")))
    # Merged, as seen ids grow with the stream and every batch would send them through the driver.  By event id alone,
    # as the first copies already lie spread and sorted by it.
    return firsts.join(seen.select("event_id").hint("merge"), "event_id", "left_anti")


def _writer(out_dir: str, seen_dir: str, late_after_seconds: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        days = [r[0] for r in batch.where(F.col("event_ts").isNotNull()).select(utc_day("event_ts")).distinct().collect()]
        earlier = seen_on(spark, seen_dir, days).where(F.col("batch_id") < batch_id)
        # The batch's new first copies, by event day, are also its share of the seen ids.
        (new_first_copies(batch, earlier).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_day", "batch_id").parquet(seen_dir))
        firsts = seen_on(spark, seen_dir, days).where(F.col("batch_id") == batch_id).drop("batch_id")
        batch_counts(firsts, late_after_seconds).write.mode("overwrite").parquet(f"{out_dir}/counts/{part}")
        firsts.where(is_late(late_after_seconds)).drop("event_day") \
            .write.mode("overwrite").parquet(f"{out_dir}/late/{part}")
    return write


def start_user_day_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          schema, files_per_batch: int = 1, available_now: bool = True,
                          late_after_seconds: int = LATE_AFTER_SECONDS) -> StreamingQuery:
    """Start the counting stream over the Parquet files of ``source_dir``.

    Seen event ids are kept below the checkpoint folder, next to the
    stream's offsets and commits.
    """
    # A batch is handed over with every column of the stream, so those not counted are left in the files.
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir).select(*FIRST_COLUMNS))
    seen_dir = f"{checkpoint_dir.rstrip('/')}/seen_event_ids"
    writer = (events.writeStream.foreachBatch(_writer(out_dir, seen_dir, late_after_seconds))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def read_user_day_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts so far: every batch's partial counts summed per employee-day; none before the first batch."""
    schema = "emp_id bigint, day date, " + ", ".join(f"{t} bigint" for t in LOGIN_TYPES) + ", batch_id bigint"
    parts = _written(spark, f"{out_dir}/counts", schema)
    return parts.groupBy("emp_id", "day").agg(*[F.sum(t).cast("bigint").alias(t) for t in LOGIN_TYPES])


LATE_SCHEMA = ("event_id bigint, ingest_ts timestamp, emp_id bigint, event_type string, "
               "event_ts timestamp, batch_id bigint")


def read_late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """First copies that arrived too late to count, with their lag in hours."""
    late = _written(spark, f"{out_dir}/late", LATE_SCHEMA)
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(3_600_000_000)
    return late.select("event_id", "emp_id", "event_type", "event_ts", "ingest_ts", lag.alias("lag_hours"))


def run_to_end(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, schema,
               files_per_batch: int = 1) -> DataFrame:
    """Process everything available, wait for the stream to finish, return the counts."""
    query = start_user_day_counts(spark, source_dir, out_dir, checkpoint_dir, schema, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_user_day_counts(spark, out_dir)
