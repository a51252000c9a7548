"""Restarted k-means, fences per group, reasons for unusual days, type shifts and the monthly backtest."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import rows_of
from typica.operators.kmeans import kmeans_restarts, plusplus_seeds, weighted_points
from typica.operators.outliers import fit_group_fences, group_outliers
from typica.plans.profile_jobs import TRAINING_END, backtest, saved_detector, usual_clusters
from typica.session import run_dir
from typica.sources.tables import MATRIX_FEATURES, MATRIX_KEYS


@pytest.fixture(scope="module")
def activity(spark, sf01):
    return spark.read.parquet(f"{sf01}/login_matrix.parquet")


@pytest.fixture(scope="module")
def detector(activity):
    return saved_detector(activity)


def test_restarts_find_planted_clusters(spark):
    rng = np.random.default_rng(2)
    planted = np.array([[0.0, 0.0], [9.0, 0.0], [0.0, 9.0], [30.0, 30.0]])
    x = np.round(np.concatenate([c + rng.normal(size=(n, 2)) for c, n in zip(planted, (300, 40, 40, 4))]), 1)
    points = weighted_points(spark.createDataFrame([(row.tolist(),) for row in x], "v array<double>"), "v")
    fits = kmeans_restarts(points, 4, runs=10, seed=5)
    assert len({str(seeds) for seeds in plusplus_seeds(points, 4, 10, 5)}) == 10
    for fit in fits:
        centers = np.array(fit.centers)
        d2 = ((x[:, None] - centers[None]) ** 2).sum(2)
        assert fit.extra["cost"] == pytest.approx(d2.min(1).sum())
        moved = np.array([x[d2.argmin(1) == i].mean(0) for i in range(4)])
        assert ((x[:, None] - moved[None]) ** 2).sum(2).min(1).sum() >= 0.999 * fit.extra["cost"]
    best = np.array(min(fits, key=lambda f: f.extra["cost"]).centers)
    assert np.abs(best - planted[np.lexsort(planted.T[::-1])]).max() < 0.8


def test_restarts_need_enough_distinct_points(spark):
    points = weighted_points(spark.createDataFrame([([1.0],)] * 5 + [([2.0],)] * 5, "v array<double>"), "v")
    with pytest.raises(ValueError, match="k=3 needs at least 3 distinct points"):
        kmeans_restarts(points, 3)


def test_group_fences_equal_numpy(spark):
    # One key holds most rows; others have one value, ties, nulls and NaN only.
    rng = np.random.default_rng(4)
    rows = [(1, float(v)) for v in rng.normal(size=4000).round(2)] + [(2, 5.0)] + [(3, v) for v in (1.0, 1.0, 1.0, 2.0)]
    rows += [(4, None), (4, float("nan")), (None, 1.0), (None, 99.0)] + [(5, float(v)) for v in range(10)] + [(5, 1000.0)] * 2
    df = spark.createDataFrame(rows, "key int, x double").repartition(7)
    fences = fit_group_fences(df, "key", ["x"], run_dir(spark, "fences"), run_dir(spark, "fences-scratch"))
    want = []
    for key in (1, 2, 3, 5):
        x = np.array([v for k, v in rows if k == key])
        q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75], method="midpoint")
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want += [(key, "x", v, median, lower, upper) for v in x if v < lower or v > upper]
    got = group_outliers(df, fences, "key", ["key"], ["x"])
    assert rows_of(got) == rows_of(spark.createDataFrame([tuple(map(lambda v: v.item() if hasattr(v, "item") else v, r)) for r in want], got.schema))


def test_reasons_equal_trying_every_feature(activity, detector):
    later = activity.where(F.col("Date") >= TRAINING_END)
    flagged = detector.score(later).where("unusual")
    got = detector.reasons(later).collect()
    assert len(got) == flagged.count() > 0
    assert sorted(r["dist"] for r in got) == pytest.approx(sorted(r["dist"] for r in flagged.collect()))
    medians = {f: detector.fences.by_feature()[f].median for f in MATRIX_FEATURES}
    tried = {}
    for f in MATRIX_FEATURES:
        for r in detector.score(later.withColumn(f, F.lit(medians[f]))).collect():
            tried.setdefault((r["Date"], r["emp_id"]), []).append((r["dist"], f, r["dist"] <= r["threshold"]))
    for r in got:
        own = tried[r["Date"], r["emp_id"]]
        least = min(d for d, _, _ in own)
        assert r["dist_without"] == pytest.approx(least) and r["median"] == medians[r["feature"]]
        assert any(f == r["feature"] and d == pytest.approx(least) and normal == r["normal_without"] for d, f, normal in own)


def test_backtest_equals_single_fits(activity, detector):
    rows = {r[0]: r[1:] for r in backtest(activity.union(activity.limit(1).withColumn("Date", F.lit("2024-02-31"))), MATRIX_KEYS, MATRIX_FEATURES)}
    assert list(rows) == ["2024-02", "2024-03"]
    march = detector.score(activity.where(F.col("Date") >= TRAINING_END))
    assert rows["2024-03"][0] == activity.where(F.col("Date") < TRAINING_END).count()
    assert rows["2024-03"][2:] == (len(detector.profile_rows), march.count(), march.where("unusual").count())


def test_usual_clusters_and_ties(spark):
    rows = [(1, False, 2), (1, False, 1), (1, True, 1), (1, True, 3), (1, True, 3), (2, False, 1), (3, True, 1), (4, False, 5), (4, True, 5)]
    scored = spark.createDataFrame(rows, "emp_id long, after boolean, cluster int")
    assert rows_of(usual_clusters(scored, "emp_id", "after")) == [(1, 2, 1, 3, 3, True), (4, 1, 5, 1, 5, False)]
