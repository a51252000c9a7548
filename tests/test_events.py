"""Login event cleaning and counting on hand-built rows, under a non-UTC session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from typica.sources.events import (
    classified_events, counted_events, day_hour_counts, user_counts, user_day_counts)

SCHEMA = ("event_id bigint, emp_id bigint, user_name string, event_ts timestamp, ingest_ts timestamp, "
          "event_type string, channel string, host string, src_ip string, user_agent string, "
          "session_id string, detail string")
UTC = dt.timezone.utc


def ev(eid, emp, etype, event, ingest):
    return (eid, emp, "made-up-user", event, ingest, etype, None, None, "10.0.0.1", None, None, None)


def rows():
    # Made-up events: copies of one event, odd spellings of types, unknown and missing values,
    # and times either side of midnight UTC.
    t = dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC)
    late = dt.datetime(2024, 1, 2, 0, 30, tzinfo=UTC)
    return [
        ev(1, 5, " LOGIN", t, t), ev(1, 5, " LOGIN", t, t + dt.timedelta(hours=1)),
        ev(2, 5, "Logout ", late, late), ev(3, None, "login", t, t), ev(4, 5, None, t, t),
        ev(5, 5, "reboot", t, t), ev(6, 6, "password_reset", late, late),
    ]


def test_cleaning_and_counting_use_utc_days(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(rows(), SCHEMA)
        reasons = {r["event_id"]: r["reason"] for r in classified_events(df).collect()}
        assert reasons == {1: None, 2: None, 3: "null_emp_id", 4: "null_type", 5: "unknown_type", 6: None}
        kept = {r["event_id"]: r["event_type"] for r in counted_events(df).collect()}
        assert kept == {1: "login", 2: "logout", 6: "password_reset"}
        days = {(r["emp_id"], str(r["day"])): (r["login"], r["logout"], r["password_reset"])
                for r in user_day_counts(counted_events(df)).collect()}
        assert days == {(5, "2024-01-01"): (1, 0, 0), (5, "2024-01-02"): (0, 1, 0), (6, "2024-01-02"): (0, 0, 1)}
        hours = {str(r["day"]): (r["h23"], r["h00"]) for r in day_hour_counts(counted_events(df)).collect()}
        assert hours == {"2024-01-01": (1, 0), "2024-01-02": (0, 2)}
        totals = {r["emp_id"]: r["login"] + r["logout"] + r["password_reset"]
                  for r in user_counts(counted_events(df)).collect()}
        assert totals == {5: 2, 6: 1}
        first = classified_events(df).where(F.col("event_id") == 1).first()
        assert first["ingest_ts"] == first["event_ts"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
