"""Tables addressed by namespace and name: the counter matrix of row maps, and profiles added as cells."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import rows_of
from typica.plans.profile_jobs import run_cell_job, run_named_job
from typica.session import run_dir
from typica.sources.cells import cells_to_matrix, current_cells, decode_profile_cells
from typica.sources.named import maps_to_matrix, named_matrix, table_name


@pytest.fixture(scope="module")
def names(spark, sf001):
    namespace, folder = f"kept_{uuid.uuid4().hex[:8]}", run_dir(spark, "named")
    spark.sql(f"CREATE NAMESPACE `{namespace}` LOCATION '{folder}'")
    cells = spark.read.parquet(f"{sf001}/login_cells.parquet")
    maps = current_cells(cells).groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("cells"))
    for name, df in [("log_ins", maps), ("profiles", spark.read.parquet(f"{sf001}/profile_cells.parquet"))]:
        df.write.format("parquet").option("path", f"{folder}/{name}").saveAsTable(table_name(namespace, name))
    return namespace


def test_matrix_equals_that_of_the_cells(spark, sf001, names):
    want = cells_to_matrix(spark.read.parquet(f"{sf001}/login_cells.parquet"))
    got = named_matrix(spark, names, "log_ins")
    assert got.columns == want.columns and rows_of(got) == rows_of(want)


def test_odd_maps(spark):
    rows = [(b"a", {b"c:x": b" 7 ", b"m:y": b"1"}), (b"b", {b"c:x": b"n/a", b"c:z": b"2"}), (b"d", {b"m:y": b"1"}), (b"e", {}), (b"f", None)]
    table = spark.createDataFrame(rows, "row_key binary, cells map<binary,binary>")
    assert rows_of(maps_to_matrix(table)) == [("a", 7, None), ("b", None, 2)]
    assert maps_to_matrix(table.limit(0)).count() == 0


def test_a_missing_table_is_named(spark, names):
    with pytest.raises(ValueError, match="absent"):
        named_matrix(spark, names, "absent")
    with pytest.raises(ValueError, match="nowhere"):
        run_named_job(spark, (names, "log_ins"), ("nowhere", "profiles"))


def test_profile_is_that_of_the_cell_job_and_its_cells_are_upserted(spark, sf001, names):
    stored = spark.read.parquet(f"{sf001}/profile_cells.parquet")
    kept = {r["row_key"]: r for r in decode_profile_cells(stored).collect()}
    out = run_dir(spark, "cell-job")
    want, _, snapshot = run_cell_job(spark, spark.read.parquet(f"{sf001}/login_cells.parquet"), stored, out)
    got, _ = run_named_job(spark, (names, "log_ins"), (names, "profiles"))
    profile = rows_of(want)
    assert profile and rows_of(got) == profile
    written = spark.read.option("header", True).csv(f"{out}/profile_csv")
    assert sorted(int(r["density"]) for r in written.collect()) == sorted(r[4] for r in profile)
    for cells in (spark.table(table_name(names, "profiles")), spark.read.parquet(snapshot)):
        now = {r["row_key"]: r for r in decode_profile_cells(cells).collect()}
        for i, row in enumerate(profile):
            assert (now[str(i)]["cluster"], now[str(i)]["density"]) == (row[0], row[4]) and now[str(i)]["threshold"] == pytest.approx(row[6])
        assert all(now[key] == row for key, row in kept.items() if int(key) >= len(profile))
