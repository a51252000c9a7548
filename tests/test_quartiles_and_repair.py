"""Midpoint quartiles, fences, repair and fill against hand-checked and brute-force values."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from typica.operators.outliers import fit_fences
from typica.operators.quantiles import exact_quartiles, long_values


def midpoint(values, p):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    if n == 0:
        return None
    h = (n - 1) * p
    return (xs[math.floor(h)] + xs[math.ceil(h)]) / 2


def frame(spark, columns):
    names = list(columns)
    rows = list(zip(*[columns[c] for c in names]))
    schema = ", ".join(f"{c} double" for c in names)
    return spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in rows], schema)


FIXTURE = {
    "a": [1, 2, 3, 4, 10, 17],
    "b": [5, 5, 5, 5, 5, 9],
    "c": [-50, 10, 11, 12, 13, 14],
    "d": [1, 2, 3, 4, 10, 13.75],
    "e": [1, 2, None, 4, 5, 100],
}


def test_fixture_quartiles(spark):
    df = frame(spark, FIXTURE)
    q = exact_quartiles(long_values(df, list(FIXTURE)), features=list(FIXTURE))
    assert (q["a"].q1, q["a"].median, q["a"].q3) == (2.5, 3.5, 7.0)
    assert (q["b"].q1, q["b"].median, q["b"].q3) == (5.0, 5.0, 5.0)
    assert (q["c"].q1, q["c"].median, q["c"].q3) == (10.5, 11.5, 12.5)
    assert (q["e"].n, q["e"].q1, q["e"].median, q["e"].q3) == (5, 2.0, 4.0, 5.0)


def test_fixture_repair_and_fill(spark):
    df = frame(spark, FIXTURE)
    fences = fit_fences(df, list(FIXTURE))
    s = fences.by_feature()
    assert (s["a"].lower, s["a"].upper) == (-4.25, 13.75)
    assert (s["c"].lower, s["c"].upper) == (7.5, 15.5)
    repaired = fences.repair(df, []).collect()
    assert [r["a"] for r in repaired] == [1, 2, 3, 4, 10, 3.5]
    assert [r["b"] for r in repaired] == [5.0] * 6
    assert [r["c"] for r in repaired][0] == 11.5
    assert [r["d"] for r in repaired] == [1, 2, 3, 4, 10, 13.75]
    assert [r["e"] for r in repaired] == [1, 2, None, 4, 5, 4]
    filled = fences.repair_and_fill(df, []).collect()
    assert [r["e"] for r in filled] == [1, 2, 4, 4, 5, 4]
    flags = fences.flags(df, []).collect()
    assert [r["flag_a"] for r in flags] == [False] * 5 + [True]
    assert [r["flag_e"] for r in flags][2] is False


def test_empty_feature_has_null_quartiles_and_fill_fails(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    fences = fit_fences(df, ["x", "y"])
    assert fences.by_feature()["y"].n == 0 and fences.by_feature()["y"].median is None
    with pytest.raises(ValueError):
        fences.fill(df, [])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-20, 20), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=1, max_size=60))
def test_quartiles_match_brute_force(spark, values):
    df = frame(spark, {"v": values})
    q = exact_quartiles(long_values(df, ["v"]), features=["v"])["v"]
    present = [float(v) for v in values if v is not None]
    assert q.n == len(present)
    for got, p in ((q.q1, 0.25), (q.median, 0.5), (q.q3, 0.75)):
        want = midpoint(present, p)
        assert (got is None and want is None) or got == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_tiny_accuracy_still_exact(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(size=3000).tolist()
    df = frame(spark, {"v": vals})
    q = exact_quartiles(long_values(df, ["v"]), accuracy=10, features=["v"])["v"]
    assert q.median == pytest.approx(midpoint(vals, 0.5))
    assert q.q3 == pytest.approx(midpoint(vals, 0.75))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=4, max_size=80))
def test_repair_keeps_rows_and_in_fence_values(spark, values):
    df = frame(spark, {"v": values})
    fences = fit_fences(df, ["v"])
    s = fences.by_feature()["v"]
    out = [r["v"] for r in fences.repair(df, []).collect()]
    assert len(out) == len(values)
    for before, after in zip(values, out):
        if s.lower <= before <= s.upper:
            assert after == before
        else:
            assert after == s.median


def test_ties_and_missed_brackets_stay_exact(spark, monkeypatch):
    from typica.operators import quantiles
    rng = np.random.default_rng(9)
    columns = {"spread": rng.exponential(size=4000), "tied": rng.choice([0.0, 0.0, 0.0, 1.0, 7.0], size=4000)}
    long = long_values(frame(spark, {c: v.tolist() for c, v in columns.items()}), list(columns))
    brackets, tried = quantiles._brackets, []

    def too_high(rows, accuracy, slack):
        tried.append(slack)
        counts, found = brackets(rows, accuracy, slack)
        if len(tried) == 1:
            found = {key: (hi + 1, hi + 2) for key, (lo, hi) in found.items()}
        return counts, found

    for broken in (False, True):
        if broken:
            monkeypatch.setattr(quantiles, "_brackets", too_high)
        stats = exact_quartiles(long, accuracy=100, features=list(columns))
        for c, values in columns.items():
            got = (stats[c].q1, stats[c].median, stats[c].q3)
            assert got == pytest.approx([midpoint(values.tolist(), p) for p in (0.25, 0.5, 0.75)], rel=1e-12)
    assert len(tried) == 2


def test_missing_value_policies(spark):
    from pyspark.errors import PySparkException
    df = frame(spark, {"e": FIXTURE["e"]})
    fences = fit_fences(df, ["e"])
    assert [r["e"] for r in fences.repair_and_fill(df, [], "zero").collect()] == [1, 2, 0, 4, 5, 4]
    with pytest.raises(PySparkException):
        fences.repair_and_fill(df, [], "error").collect()
