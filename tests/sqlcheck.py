"""Compare a Spark result with expected SQL run on DuckDB over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb


def connect(tables_dir: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str):
    cols, want = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(want)
    assert got == want
