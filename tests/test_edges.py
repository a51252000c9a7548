"""Cases at the edges: padded text, days before 1970, redeliveries, long names, far-off points, saved settings."""

import pytest

from typica.config import SQUARED
from typica.operators import profile
from typica.operators.silhouette import squared_silhouettes
from typica.plans.profiling import ProfileModel, fit_profile
from typica.session import run_dir
from typica.sources.cells import cells_to_matrix
from typica.sources.csv import write_csv
from typica.sources.events import day_user_counts, utc_day, utc_hour
from typica.streaming.user_day_counts import run_to_end

EVENTS = "event_id long, emp_id long, event_ts timestamp, ingest_ts timestamp, event_type string"


def test_csv_text_keeps_its_spaces(spark):
    path = run_dir(spark, "spaces")
    write_csv(spark.createDataFrame([(" 2024-01-05 ",)], "Date string"), path)
    assert spark.read.option("header", True).csv(path).first()[0] == " 2024-01-05 "


def test_days_and_hours_before_1970(spark):
    row = spark.sql("select timestamp_micros(-1) as t").select(utc_day("t").alias("d"), utc_hour("t").alias("h")).first()
    assert str(row["d"]) == "1969-12-31" and row["h"] == 23


def test_every_day_counts_every_employee(spark):
    rows = spark.sql("select timestamp_seconds(d * 86400) as event_ts, e as emp_id from values (0, 7L), (0, 7L), (1, 3L) as t(d, e)")
    got = {str(r["day"]): (r["emp_ids"], r["counts"]) for r in day_user_counts(rows).collect()}
    assert got == {"1970-01-01": ([3, 7], [0, 2]), "1970-01-02": ([3, 7], [1, 0])}


def test_a_batch_of_redeliveries_changes_nothing(spark):
    source, out = run_dir(spark, "arrivals"), run_dir(spark, "counts")
    one = spark.sql("select 1L as event_id, 5L as emp_id, timestamp'2024-01-02 10:00:00' as event_ts, timestamp'2024-01-02 10:01:00' as ingest_ts, 'login' as event_type")
    one.write.mode("append").parquet(source)
    first = run_to_end(spark, source, out, f"{out}/checkpoint", one.schema).collect()
    one.write.mode("append").parquet(source)
    assert run_to_end(spark, source, out, f"{out}/checkpoint", one.schema).collect() == first and len(first) == 1


def test_long_qualifiers_that_differ_at_the_end(spark):
    names = ["q" * (1 << 20) + end for end in "ab"]
    cells = spark.createDataFrame([(b"r", f"c:{n}".encode(), b"1", 1) for n in names], "row_key binary, column binary, value binary, version long")
    assert len(cells_to_matrix(cells).columns) == 3


def test_squared_silhouette_far_from_the_origin(spark):
    def silhouette(offset):
        rows = [([offset + x, offset], 1, [c]) for x, c in [(0.0, 0), (1.0, 0), (10.0, 1), (12.0, 1)]]
        return squared_silhouettes(spark.createDataFrame(rows, "v array<double>, w long, lab array<int>"))[0][0]
    assert silhouette(1e8) == pytest.approx(silhouette(0.0), abs=1e-6)


def test_a_saved_model_keeps_its_settings(spark):
    rows = [(str(i), float(i % 5), float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, `a,b` double, c double")
    model = fit_profile(df, ["id"], ["a,b", "c"], SQUARED.with_(ks=(2, 3), on_missing="zero", alpha=2.0))
    path = run_dir(spark, "model")
    model.save(spark, path)
    loaded = ProfileModel.load(spark, path)
    assert loaded.settings == model.settings and loaded.features == ["a,b", "c"]


def test_no_members_give_a_typed_empty_profile(spark):
    none = spark.createDataFrame([], "cluster int, features array<double>")
    centers = profile.cluster_centers(none)
    got = profile.profile(none, centers)
    assert got.count() == 0 and dict(got.dtypes)["center"] == "array<double>"


def test_rows_are_not_shuffled_by_label(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("int(id % 2) as cluster", "array(double(id)) as features")
        centers = spark.createDataFrame([(0, [0.0]), (1, [1.0])], "cluster int, center array<double>")
        plan = profile.attach_center(rows, centers)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
