"""Cell tables: current cells, strict decoding, pivoting, profile cells and upserts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from typica.sources import cells as C


def cell_frame(spark, rows):
    return spark.createDataFrame([tuple(bytearray(x.encode()) if isinstance(x, str) else x for x in r) for r in rows],
                                 C.CELL_SCHEMA)


def test_fixture_matrix_and_versions(spark):
    cells = cell_frame(spark, [("2024-01-01", "c:f1", "1", 1), ("2024-01-01", "c:f2", "5", 1),
                               ("2024-01-02", "c:f1", "9", 1), ("2024-01-02", "c:f1", "2", 2),
                               ("2024-01-02", "c:f1", "2", 2), ("2024-01-02", "m:note", "x", 3)])
    cur = C.current_cells(cells)
    assert cur.count() == 4
    matrix = {r["row_key"]: (r["f1"], r["f2"]) for r in C.cells_to_matrix(cells).collect()}
    assert matrix == {"2024-01-01": (1, 5), "2024-01-02": (2, None)}


# Deliberately broken counter values, made up for the test.
@pytest.mark.parametrize("value", ["1.5", "abc", "n/a", "-", "", "99999999999999999999"])
def test_invalid_counters_fail_strict_decoding(spark, value):
    cells = cell_frame(spark, [("r1", "c:f1", "3", 1), ("r2", "c:f1", value, 1)])
    with pytest.raises(PySparkException):
        C.decode_counters(C.current_cells(cells)).collect()


def test_padded_and_signed_counters_are_valid(spark):
    cells = cell_frame(spark, [("r1", "c:f1", " 7", 1), ("r2", "c:f1", "12 ", 1), ("r3", "c:f1", "+4", 1)])
    got = {r["row_key"]: r["value"] for r in C.decode_counters(C.current_cells(cells)).collect()}
    assert got == {"r1": 7, "r2": 12, "r3": 4}


def test_quarantine_reasons(spark):
    # Made-up cells: a decimal, an overflowing number, a good value and bytes that are not UTF-8.
    rows = [("r1", "c:a", "1.5", 1), ("r2", "c:a", "99999999999999999999", 1), ("r3", "c:a", "4", 1)]
    cells = cell_frame(spark, rows).unionByName(spark.createDataFrame(
        [(bytearray(b"r4"), bytearray(b"c:a"), bytearray(b"\xff\xfe"), 1)], C.CELL_SCHEMA))
    got = {r["row_key"]: r["reason"] for r in C.quarantined_counters(C.current_cells(cells)).collect()}
    assert got == {"r1": "not_integer", "r2": "out_of_range", "r4": "not_utf8"}


def profile(spark, rows):
    return spark.createDataFrame(rows, "cluster int, min_dist double, max_dist double, mean_dist double, "
                                       "density bigint, center array<double>, threshold double")


def test_profile_cells_round_trip_and_upsert(spark):
    prof = profile(spark, [(0, 1.0, 3.0, 1.4, 10, [0.0, 0.0], 5.1), (2, 0.0, 4.0, 1.0, 12, [100.0, 0.0], 5.5)])
    cells = C.profile_to_cells(prof)
    rows = cells.collect()
    assert len(rows) == 14
    assert {r["value"] for r in rows if r["row_key"] == "1" and r["column"] == "cluster_info:CLUSTER_ID"} == {"2"}
    stored = C.as_cell_table(cells.withColumn("version", F.lit(10)))
    decoded = {r["row_key"]: r for r in C.decode_profile_cells(stored).collect()}
    assert decoded["1"]["cluster"] == 2 and decoded["1"]["center"] == [100.0, 0.0]
    assert decoded["0"]["threshold"] == pytest.approx(5.1)
    new = C.profile_to_cells(profile(spark, [(7, 0.5, 2.0, 1.0, 11, [1.0, 1.0], 3.5)]))
    merged = C.upsert_cells(stored, new, 11)
    got = {(r["row_key"], r["column"]): r["value"] for r in merged.collect()}
    assert len(got) == 14
    assert got[("0", "cluster_info:CLUSTER_ID")] == "7" and got[("1", "cluster_info:CLUSTER_ID")] == "2"
    again = C.upsert_cells(C.as_cell_table(merged), new, 12)
    assert {(r["row_key"], r["column"]): r["value"] for r in again.collect()} == got


def test_numpy_style_centres_parse(spark):
    df = spark.createDataFrame([("[-4.78604239  7.02045285]",), ("[1.5, -2]",), ("[]",)], "t string")
    got = [r[0] for r in df.select(C.parse_center(F.col("t"))).collect()]
    assert got == [[-4.78604239, 7.02045285], [1.5, -2.0], []]


def test_profile_cells_keyed_by_cluster(spark):
    prof = profile(spark, [(0, 1.0, 3.0, 1.4, 10, [0.0, 0.0], 5.1), (2, 0.0, 4.0, 1.0, 12, [100.0, 0.0], 5.5)])
    keys = {r["row_key"] for r in C.profile_to_cells(prof, key_by="cluster").collect()}
    assert keys == {"0", "2"}


cell_coords = st.tuples(st.sampled_from(["0", "1", "2", "3"]), st.sampled_from(["cluster_info:A", "cluster_info:B"]))


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(cell_coords, st.text(alphabet="0123456789.", min_size=1, max_size=4), max_size=8),
       st.dictionaries(cell_coords, st.text(alphabet="0123456789.", min_size=1, max_size=4), min_size=1, max_size=8))
def test_upsert_is_a_keyed_merge_and_idempotent(spark, stored, new):
    stored_df = C.as_cell_table(spark.createDataFrame(
        [(k[0], k[1], v, 5) for k, v in stored.items()], "row_key string, column string, value string, version bigint"))
    new_df = spark.createDataFrame([(k[0], k[1], v) for k, v in new.items()], "row_key string, column string, value string")
    merged = C.upsert_cells(stored_df, new_df, 6)
    got = {(r["row_key"], r["column"]): r["value"] for r in merged.collect()}
    assert got == {**stored, **new}
    again = C.upsert_cells(C.as_cell_table(merged), new_df, 7)
    assert {(r["row_key"], r["column"]): r["value"] for r in again.collect()} == got
