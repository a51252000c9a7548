"""Runs of unusual days and the places that were new during them, on rows made up for the tests."""

import datetime

from typica.plans.profile_jobs import unusual_runs, with_new_places


def day(n: int) -> datetime.date:
    return datetime.date(2024, 3, n)


def at(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 3, n, 12, tzinfo=datetime.timezone.utc)


def test_runs_end_at_normal_days_only(spark):
    rows = [(1, day(1), 5.0, True), (1, day(1), 9.0, False), (1, day(4), 7.0, True), (1, day(5), 1.0, False),
            (1, day(6), 8.0, True), (1, day(6), 8.0, True), (2, day(2), 1.0, False)]
    runs = unusual_runs(spark.createDataFrame(rows, "emp_id bigint, day date, dist double, unusual boolean"), "day")
    assert sorted(map(tuple, runs.collect())) == [(1, day(1), day(4), 2, 7.0), (1, day(6), day(6), 1, 8.0)]


def test_new_places_are_those_first_used_during_a_case(spark):
    cases = spark.createDataFrame([(1, day(2), day(4)), (1, day(6), day(6)), (3, day(2), day(2))], "emp_id bigint, first_day date, last_day date")
    events = [(1, at(1), "old", "10.0.0.1"), (1, at(2), "old", "10.0.0.2"), (1, at(3), "b", "10.0.0.2"), (1, at(3), "b", None),
              (1, at(4), "B", "10.0.0.1"), (1, at(5), "between", "10.0.0.5"), (1, at(6), "between", "10.0.0.6"), (2, at(2), "other", "10.0.0.9"),
              (None, at(2), "nobody", "10.0.0.9")]
    found = with_new_places(cases, spark.createDataFrame(events, "emp_id bigint, event_ts timestamp, host string, src_ip string"))
    assert {(r["emp_id"], r["first_day"]): (r["new_hosts"], r["new_addresses"]) for r in found.collect()} == {
        (1, day(2)): (["B", "b"], ["10.0.0.2"]), (1, day(6)): ([], ["10.0.0.6"]), (3, day(2)): ([], [])}


def test_without_unusual_days_there_are_no_cases(spark):
    none = spark.createDataFrame([(1, day(1), 5.0, False)], "emp_id bigint, day date, dist double, unusual boolean")
    assert unusual_runs(none, "day").count() == 0
