"""The command line runs jobs and the CSV profile end to end."""

import tempfile

from typica.__main__ import job_names, main


def test_job_list_covers_the_plans():
    names = job_names()
    for name in ("user_day_matrix", "midpoint_quartiles", "cell_table_profile", "k_sweep_squared"):
        assert name in names


def test_job_and_csv_commands(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["job", "user_matrix", sf001, f"{out}/user_matrix"]) == 0
    assert spark.read.parquet(f"{out}/user_matrix").count() > 0
    spark.read.parquet(f"{sf001}/login_matrix.parquet").write.option("header", True).csv(f"{out}/export")
    assert main(["csv", f"{out}/export", f"{out}/csv_job"]) == 0
    assert spark.read.option("header", True).csv(f"{out}/csv_job/profile").count() > 0
    assert "PC1" in spark.read.option("header", True).csv(f"{out}/csv_job/scores").columns
