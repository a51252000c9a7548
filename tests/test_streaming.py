"""Streaming counts on hand-built event files: first copies, lateness, restarts, replays."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from typica.streaming.user_day_counts import new_first_copies, read_late_events, read_user_day_counts, run_to_end, seen_on

SCHEMA = ("event_id bigint, emp_id bigint, user_name string, event_ts timestamp, ingest_ts timestamp, "
          "event_type string, channel string, host string, src_ip string, user_agent string, "
          "session_id string, detail string")
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def ev(eid, emp, etype, event_h, ingest_h):
    return (eid, emp, "u", T0 + dt.timedelta(hours=event_h), T0 + dt.timedelta(hours=ingest_h),
            etype, None, None, "10.0.0.1", None, None, None)


# Made-up events; each list is one arriving file, in arrival order.
FILES = [
    [ev(1, 7, "login", 0, 0.1), ev(1, 7, "login", 0, 0.1), ev(2, 7, " LOGIN ", 1, 1.5),
     ev(2, 7, " LOGIN ", 1, 1.2), ev(3, None, "login", 1, 1.3), ev(4, 7, "bogus", 1, 1.4)],
    [ev(1, 7, "login", 0, 30), ev(5, 8, "logout", 2, 74), ev(6, 8, "logout", 3, 76)],
    [ev(6, 8, "logout", 3, 77), ev(7, 9, "mfa_challenge", 50, 51), ev(2, 7, "login", 1, 80)],
]


def stage(spark, folder, files, start):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for f in sorted(os.listdir(folder)):
            p = os.path.join(folder, f)
            if f.endswith(".parquet") and os.path.getmtime(p) > 1_800_000_000:
                os.utime(p, (start + 10 * i, start + 10 * i))


def counts(df):
    return {(r["emp_id"], str(r["day"])): (r["login"], r["logout"], r["mfa_challenge"]) for r in df.collect()}


EXPECTED = {(7, "2024-01-01"): (2, 0, 0), (8, "2024-01-01"): (0, 1, 0), (9, "2024-01-03"): (0, 0, 1)}


def test_counts_once_and_respects_lateness(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, out = f"{base}/src", f"{base}/out"
    stage(spark, src, FILES, 1_700_000_000)
    result = run_to_end(spark, src, out, f"{out}/_checkpoint", spark.createDataFrame([], SCHEMA).schema)
    assert counts(result) == EXPECTED
    late = {r["event_id"]: r["lag_hours"] for r in read_late_events(spark, out).collect()}
    assert set(late) == {6} and late[6] == 73.0


def test_restart_matches_one_run(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, out = f"{base}/src", f"{base}/out"
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, part in enumerate(FILES):
        stage(spark, src, [part], 1_700_000_000 + 100 * i)
        run_to_end(spark, src, out, f"{out}/_checkpoint", schema)
    assert counts(read_user_day_counts(spark, out)) == EXPECTED


def test_replayed_batch_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, out = f"{base}/src", f"{base}/out"
    schema = spark.createDataFrame([], SCHEMA).schema
    stage(spark, src, FILES, 1_700_000_000)
    run_to_end(spark, src, out, f"{out}/_checkpoint", schema)
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_to_end(spark, src, out, f"{out}/_checkpoint", schema)
    assert counts(read_user_day_counts(spark, out)) == EXPECTED
    assert read_user_day_counts(spark, out).where(F.col("login") > 2).count() == 0


def test_redeliveries_alone_change_nothing_and_other_days_stay_closed(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, out = f"{base}/src", f"{base}/out"
    schema = spark.createDataFrame([], SCHEMA).schema
    stage(spark, src, FILES, 1_700_000_000)
    run_to_end(spark, src, out, f"{out}/_checkpoint", schema)
    for start in (1_700_000_100, 1_700_000_200):
        stage(spark, src, [[ev(1, 7, "login", 0, 90), ev(5, 8, "logout", 2, 91)]], start)
        run_to_end(spark, src, out, f"{out}/_checkpoint", schema)
    assert counts(read_user_day_counts(spark, out)) == EXPECTED
    seen = seen_on(spark, f"{out}/_checkpoint/seen_event_ids", [dt.date(2024, 1, 3), dt.date(2030, 1, 1)])
    assert [r["event_id"] for r in seen.collect()] == [7]
    assert all("event_day=2024-01-03" in f for f in seen.inputFiles())


def test_seen_ids_are_not_sent_through_the_driver(spark, no_broadcast):
    test_counts_once_and_respects_lateness(spark)


def test_a_batch_is_shuffled_once_to_drop_copies_and_seen_events(spark):
    events = spark.createDataFrame([r for file in FILES for r in file], SCHEMA)
    seen = events.where("event_id = 1").selectExpr("event_id", "to_date(event_ts) AS event_day")
    firsts = new_first_copies(events, seen)
    assert sorted(r["event_id"] for r in firsts.collect()) == [2, 3, 4, 5, 6, 7]
    # One shuffle for the batch and one for the seen ids.
    assert new_first_copies(events, seen)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_columns_that_are_not_counted_stay_in_the_files(spark):
    """Here the made-up details were written as numbers, so reading them as text would fail."""
    base = tempfile.mkdtemp(prefix="stream-")
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = spark.createDataFrame([r for file in FILES[:1] for r in file], SCHEMA)
    rows.withColumn("detail", F.lit(1).cast("bigint")).coalesce(1).write.parquet(f"{base}/src")
    result = run_to_end(spark, f"{base}/src", f"{base}/out", f"{base}/out/_checkpoint", schema)
    assert counts(result) == {(7, "2024-01-01"): (2, 0, 0)}
