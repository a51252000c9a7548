"""Login events: de-duplication, cleaning and activity matrices.

Collectors redeliver events, so copies share an ``event_id``; the copy
with the earliest ``ingest_ts`` is the event.  De-duplication is one
aggregation on ``event_id`` taking ``min(struct(ingest_ts, ...))``, which
combines partially on the map side and never gathers a group into one
task.  Only the columns a job needs travel through that shuffle.

Counted events have an employee and one of five known types after
trimming and lower-casing.  Days and hours are taken in UTC from the
microseconds since the epoch, independent of the session time zone.
Counting per employee and day is a plain ``groupBy``: a service account
with a tenth of all rows is pre-aggregated on every map task before the
shuffle, so it never weighs on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five login event types that count as activity.
LOGIN_TYPES = ["login", "login_failed", "logout", "mfa_challenge", "password_reset"]
# The five event types of the shared events table.
EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]
EVENT_COLUMNS = ["event_id", "emp_id", "user_name", "event_ts", "ingest_ts", "event_type", "channel",
                 "host", "src_ip", "user_agent", "session_id", "detail"]
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def normalised_type(col: str = "event_type") -> Column:
    return F.lower(F.trim(F.col(col)))


def _whole(col: str, unit: int) -> Column:
    """Whole units since 1970, rounded down before it as well."""
    return F.expr(f"(unix_micros({col}) - pmod(unix_micros({col}), {unit})) div {unit}")


def utc_day(col: str) -> Column:
    return F.date_from_unix_date(_whole(col, MICROS_PER_DAY).cast("int"))


def utc_hour(col: str) -> Column:
    return F.pmod(_whole(col, MICROS_PER_HOUR), F.lit(24)).cast("int")


def earliest_copies(events: DataFrame, columns) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``ingest_ts``."""
    rest = [c for c in columns if c not in ("event_id", "ingest_ts")]
    first = F.min(F.struct("ingest_ts", *rest)).alias("e")
    out = events.groupBy("event_id").agg(first)
    return out.select("event_id", *[F.col(f"e.{c}").alias(c) for c in columns if c != "event_id"])


def set_aside_reason() -> Column:
    t = normalised_type()
    return (F.when(F.col("emp_id").isNull(), F.lit("null_emp_id"))
            .when(F.col("event_type").isNull(), F.lit("null_type"))
            .when(~t.isin(LOGIN_TYPES), F.lit("unknown_type")))


def classified_events(events: DataFrame) -> DataFrame:
    """Every event once, all columns, type normalised, with a set-aside reason (null = kept)."""
    deduped = earliest_copies(events, EVENT_COLUMNS)
    return deduped.select(*[normalised_type().alias("event_type") if c == "event_type" else F.col(c)
                            for c in EVENT_COLUMNS], set_aside_reason().alias("reason"))


def counted_events(events: DataFrame) -> DataFrame:
    """``event_id, emp_id, event_type, event_ts, ingest_ts`` of every counted event."""
    deduped = earliest_copies(events.select("event_id", "ingest_ts", "emp_id", "event_type", "event_ts"),
                              ["event_id", "ingest_ts", "emp_id", "event_type", "event_ts"])
    t = normalised_type()
    return (deduped.where(F.col("emp_id").isNotNull() & t.isin(LOGIN_TYPES))
            .select("event_id", "emp_id", t.alias("event_type"), "event_ts", "ingest_ts"))


def _type_counts(types) -> list:
    return [F.sum(F.when(F.col("event_type") == t, 1).otherwise(0)).cast("bigint").alias(t) for t in types]


def user_day_counts(counted: DataFrame) -> DataFrame:
    """``emp_id, day`` and one count per login type."""
    return (counted.withColumn("day", utc_day("event_ts"))
            .groupBy("emp_id", "day").agg(*_type_counts(LOGIN_TYPES)))


def restated_user_day_counts(counted: DataFrame, late_after_seconds: int) -> DataFrame:
    """``emp_id, day``, how many events were ``published`` in time and how many came ``late``, and the counts by type over both."""
    late = F.expr(f"unix_micros(ingest_ts) - unix_micros(event_ts) > {late_after_seconds * 1_000_000}")
    return (counted.withColumns({"day": utc_day("event_ts"), "late": late})
            .groupBy("emp_id", "day").agg(F.count_if(~F.col("late")).alias("published"), F.count_if("late").alias("late"), *_type_counts(LOGIN_TYPES)))


def user_counts(counted: DataFrame) -> DataFrame:
    return counted.groupBy("emp_id").agg(*_type_counts(LOGIN_TYPES))


def day_hour_counts(counted: DataFrame) -> DataFrame:
    """One row per day with ``h00..h23`` event counts."""
    hours = [f"h{h:02d}" for h in range(24)]
    per = counted.select(utc_day("event_ts").alias("day"), utc_hour("event_ts").alias("hour"))
    return per.groupBy("day").agg(*[F.sum(F.when(F.col("hour") == h, 1).otherwise(0)).cast("bigint").alias(hours[h])
                                    for h in range(24)])


def day_user_counts(counted: DataFrame) -> DataFrame:
    """Wide rows: ``day, emp_ids`` (every counted employee, ascending) and aligned ``counts``.

    The employee list is one row that Spark hands to every task.  Each day gets a zero for every
    employee beside its counts, so the work is in proportion to the matrix.
    """
    per = (counted.select(utc_day("event_ts").alias("day"), "emp_id")
           .groupBy("day", "emp_id").agg(F.count(F.lit(1)).alias("n")))
    everyone = per.agg(F.sort_array(F.collect_set("emp_id")).alias("emp_ids")).scalar()
    zeros = per.select("day").distinct().select("day", F.explode(everyone).alias("emp_id"), F.lit(0).cast("bigint").alias("n"))
    full = per.union(zeros).groupBy("day", "emp_id").agg(F.sum("n").alias("n"))
    wide = full.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("emp_id", "n"))).alias("row"))
    return wide.select("day", F.col("row.emp_id").alias("emp_ids"), F.col("row.n").alias("counts"))


def shared_event_user_days(events: DataFrame) -> DataFrame:
    """Counts per ``user_id`` and calendar day of the shared events table, every row counted."""
    t = F.lower(F.trim(F.col("event_type")))
    ok = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & t.isin(EVENT_TYPES)
    rows = events.where(ok).select("user_id", F.to_date("ts").alias("day"), t.alias("event_type"))
    return rows.groupBy("user_id", "day").agg(*[F.sum(F.when(F.col("event_type") == x, 1).otherwise(0))
                                                .cast("double").alias(x) for x in EVENT_TYPES])
