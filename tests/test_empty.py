"""Jobs on empty tables return typed, empty (or all-null) results instead of failing."""

import os
import tempfile

import pytest

from typica.plans import event_jobs, matrix_jobs
from typica.sources.csv import read_activity_csv, write_csv
from typica.streaming.user_day_counts import read_late_events, run_to_end


@pytest.fixture(scope="module")
def empty_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("login_matrix", "login_events", "login_backlog", "login_cells"):
        src = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        spark.createDataFrame([], src.schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [matrix_jobs.feature_matrix, matrix_jobs.outlier_repair, matrix_jobs.outlier_flags,
                                 matrix_jobs.preview_rows, matrix_jobs.matrix_quarantine,
                                 event_jobs.user_day_matrix, event_jobs.user_matrix, event_jobs.day_hour_matrix,
                                 event_jobs.day_user_matrix, event_jobs.login_events_clean,
                                 matrix_jobs.personal_outliers, event_jobs.late_event_restatement,
                                 ])
def test_empty_input_gives_empty_output(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_empty_quartiles_are_null(spark, empty_tables):
    rows = matrix_jobs.midpoint_quartiles(spark, empty_tables).collect()
    assert len(rows) == 8 and all(r["n"] == 0 and r["median"] is None for r in rows)
    fences = matrix_jobs.iqr_fences(spark, empty_tables).collect()
    assert all(r["lower"] is None for r in fences)
    approx = matrix_jobs.approx_quartiles(spark, empty_tables).collect()
    assert all(r["n"] == 0 and r["q1"] is None for r in approx)


def test_empty_export_has_its_columns(spark, empty_tables):
    matrix = spark.read.parquet(f"{empty_tables}/login_matrix.parquet")
    write_csv(matrix, f"{empty_tables}/export")
    read = read_activity_csv(spark, f"{empty_tables}/export", {"Date": "string", "emp_id": "bigint"})
    assert read.columns == matrix.columns and read.count() == 0


def test_stream_of_an_empty_table(spark, empty_tables):
    source, out = f"{empty_tables}/login_events.parquet", f"{empty_tables}/stream"
    counts = run_to_end(spark, source, out, f"{out}/_checkpoint", spark.read.parquet(source).schema)
    assert counts.count() == 0 and read_late_events(spark, out).count() == 0
