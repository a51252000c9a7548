"""The streamed cell matrix equals the one built from all cells at once, however cells arrive."""

import pytest

from typica.session import run_dir
from typica.sources.cells import CELL_SCHEMA, cells_to_matrix
from typica.streaming import cell_matrix

NAMES = ["logins", "vpn_logins"]


def cell(row, column, value, version):
    return row.encode(), column.encode(), value.encode(), version


# Made-up cells; each list is one arriving file.
FILES = [
    [cell("1#a", "c:logins", "5", 10), cell("1#a", "c:vpn_logins", "2", 10), cell("2#a", "m:host", "x", 1)],
    [cell("1#a", "c:logins", "4", 9), cell("2#a", "c:logins", "7", 3), cell("1#a", "c:vpn_logins", "2", 10)],   # older, new, again
    [cell("1#a", "c:vpn_logins", "many", 11), cell("3#a", "c:other", "1", 1)],                                    # newest isn't a number
    [cell("2#a", "c:logins", "8", 4), cell("1#a", "c:logins", "6", 12)],
]


def rows(df):
    return sorted(tuple(r) for r in df.select("row_key", *NAMES).collect())


@pytest.mark.parametrize("whole_every", [20, 2])
def test_matrix_is_current_after_every_stop(spark, monkeypatch, whole_every):
    monkeypatch.setattr(cell_matrix, "WHOLE_EVERY", whole_every)
    base = run_dir(spark, "cell-stream-test")
    spark.createDataFrame([], CELL_SCHEMA).write.parquet(f"{base}/landing")
    for arrived, cells in enumerate(FILES, 1):
        spark.createDataFrame(cells, CELL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        cell_matrix.start_cell_matrix(spark, f"{base}/landing", f"{base}/rows", f"{base}/checkpoint", NAMES).awaitTermination()
        so_far = spark.createDataFrame([c for file in FILES[:arrived] for c in file], CELL_SCHEMA)
        assert rows(cell_matrix.read_cell_matrix(spark, f"{base}/rows", NAMES)) == rows(cells_to_matrix(so_far, names=NAMES))


def test_matrix_of_no_cells_is_empty(spark):
    base = run_dir(spark, "cell-stream-test")
    spark.createDataFrame([], CELL_SCHEMA).write.parquet(f"{base}/landing")
    cell_matrix.start_cell_matrix(spark, f"{base}/landing", f"{base}/rows", f"{base}/checkpoint", NAMES).awaitTermination()
    assert cell_matrix.read_cell_matrix(spark, f"{base}/rows", NAMES).columns == ["row_key", *NAMES]
    assert rows(cell_matrix.read_cell_matrix(spark, f"{base}/rows", NAMES)) == []
