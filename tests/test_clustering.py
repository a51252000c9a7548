"""Repeatable k-means, silhouettes and profiles on the fixture point sets."""

import numpy as np
import pytest

from typica.config import EUCLIDEAN, SQUARED
from typica.operators import kmeans
from typica.operators.kmeans import cluster_sizes, repeatable_kmeans, weighted_points
from typica.operators.profile import profile_from_clustering
from typica.operators.silhouette import (
    euclidean_silhouettes, labelled_points, sampled_euclidean_silhouette, squared_silhouettes)
from typica.plans.profiling import best_k, sweep

PROFILE_POINTS = ([(-1.0, 0.0)] * 4 + [(1.0, 0.0)] * 4 + [(0.0, 3.0), (0.0, -3.0)]
                  + [(0.0, 200.0)] * 3
                  + [(100.0, 0.0)] * 8 + [(100.0, 2.0), (100.0, -2.0), (104.0, 0.0), (96.0, 0.0)])


def profile_frame(spark):
    return spark.createDataFrame([(i, [a, b]) for i, (a, b) in enumerate(PROFILE_POINTS)], "id int, scores array<double>")


def brute_silhouette(points, labels, metric):
    x = np.asarray(points, dtype=float)
    lab = np.asarray(labels)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    if metric == "squared":
        d = d ** 2
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_fixture_silhouettes(spark):
    df = spark.createDataFrame([([0.0], 0), ([2.0], 0), ([10.0], 1), ([14.0], 1), ([30.0], 2)], "v array<double>, c int")
    pts = labelled_points(df, "v", "c")
    assert squared_silhouettes(pts)[0][0] == pytest.approx(0.729054, abs=1e-6)
    assert euclidean_silhouettes(pts, pts)[0][0] == pytest.approx(0.576239, abs=1e-6)


def test_silhouettes_match_brute_force_with_repeats(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(120, 3)) * 2).astype(float)
    x[:40] += 6
    labels = (x[:, 0] > 3).astype(int) + (x[:, 1] > 1).astype(int)
    df = spark.createDataFrame([(list(map(float, r)), int(c)) for r, c in zip(x, labels)], "v array<double>, c int")
    pts = labelled_points(df, "v", "c")
    assert squared_silhouettes(pts)[0][0] == pytest.approx(brute_silhouette(x, labels, "squared"), abs=1e-9)
    assert euclidean_silhouettes(pts, pts, block_points=16)[0][0] == pytest.approx(
        brute_silhouette(x, labels, "euclidean"), abs=1e-9)
    full, used = sampled_euclidean_silhouette(df, "v", "c", ["v", "c"], target_rows=1000)
    assert used == 120 and full == pytest.approx(brute_silhouette(x, labels, "euclidean"), abs=1e-9)
    est, used = sampled_euclidean_silhouette(df, "v", "c", ["v", "c"], target_rows=60)
    assert 0 < used < 120


@pytest.mark.parametrize("settings, metric_rows", [
    (SQUARED, [(0, 1.0, 9.0, 2.6, 10, [0.0, 0.0], 12.9), (2, 0.0, 16.0, 10 / 3, 12, [100.0, 0.0], 21.0)]),
    (EUCLIDEAN, [(0, 1.0, 3.0, 1.4, 10, [0.0, 0.0], 5.1), (2, 0.0, 4.0, 1.0, 12, [100.0, 0.0], 5.5)]),
])
def test_fixture_profile(spark, settings, metric_rows):
    pts = weighted_points(profile_frame(spark), "scores")
    rows, clusterings = sweep(pts, settings.ks, settings)
    k, _ = best_k(rows)
    assert k == 3
    prof = sorted(tuple(r) for r in profile_from_clustering(pts, clusterings[k], settings.metric, 10, 1.5).collect())
    assert len(prof) == len(metric_rows)
    for got, want in zip(prof, metric_rows):
        assert got[0] == want[0] and got[4] == want[4]
        assert list(got[1:4]) == pytest.approx(list(want[1:4]), abs=1e-9)
        assert got[5] == pytest.approx(want[5], abs=1e-9)
        assert got[6] == pytest.approx(want[6], abs=1e-9)
    empty = profile_from_clustering(pts, clusterings[k], settings.metric, 13, 1.5)
    assert empty.count() == 0 and empty.columns[-1] == "threshold"


def test_best_k_rule():
    assert best_k([(2, 0.4, 2), (3, 0.6, 3), (4, 0.6, 4)]) == (3, 0.6)
    with pytest.raises(ValueError):
        best_k([(2, 0.0, 2), (3, -0.1, 3)])
    assert best_k([(2, None, 1), (3, 0.1, 3)]) == (3, 0.1)


def test_repeatable_kmeans_ignores_partitioning(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 1.0, size=(60, 2)) for c in ((0, 0), (8, 1), (3, 9), (-6, 5))])
    rows = [(list(map(float, np.round(r, 3))),) for r in x]
    results = []
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, "scores array<double>").repartition(parts)
        pts = weighted_points(df, "scores")
        c = repeatable_kmeans(pts, [4], 20)[4]
        sizes = cluster_sizes(pts, {4: c})[4]
        results.append((c.centers, sizes))
    for other in results[1:]:
        for a, b in zip(results[0][0], other[0]):
            assert a == pytest.approx(b, abs=1e-9)
        assert results[0][1] == other[1]
    assert sum(results[0][1].values()) == len(rows)


def test_repeatable_kmeans_needs_enough_distinct_points(spark):
    df = spark.createDataFrame([([1.0],), ([1.0],), ([2.0],)], "scores array<double>")
    pts = weighted_points(df, "scores")
    with pytest.raises(ValueError):
        repeatable_kmeans(pts, [3], 20)
    assert repeatable_kmeans(pts, [2, 3], 20, strict=False) == {}


def test_more_centres_than_one_slice(spark):
    """Rows meet every one of many centres; ties go to the smaller id and a missing value has no nearest centre."""
    from typica.operators.profile import assign_nearest, center_distances
    centers = spark.range(12_000).selectExpr("cast(id as int) cluster", "array(cast(id as double), 0D) center")
    points = spark.createDataFrame([("a", [11_000.2, 3.0]), ("tie", [70.5, 0.0]), ("gap", [None, 1.0]), ("none", None)],
                                   "name string, features array<double>")
    got = {r["name"]: (r["cluster"], r["dist"]) for r in assign_nearest(points, centers).collect()}
    assert got["a"] == (11_000, pytest.approx(np.hypot(0.2, 3.0))) and got["tie"] == (70, 0.5)
    assert got["gap"] == got["none"] == (None, None)
    pairs = center_distances(points.where("name = 'tie'"), centers)
    assert pairs.count() == 12_000 and pairs.where("dist = 0.5").count() == 2


def test_clustering_jobs_leave_no_folders(spark, sf001):
    import os
    from typica.plans import cluster_jobs
    from typica.session import local_path, shared_dir
    folder = os.path.join(local_path(shared_dir(spark)), "typica")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    for job in (cluster_jobs.kmeans_fit, cluster_jobs.kmeans_plusplus_fit, cluster_jobs.kmeans_repeatable):
        rows = job(spark, sf001).collect()
        assert len(rows) == 4 and all(r["size"] > 0 for r in rows)
        assert [r["center"] for r in rows] == sorted(r["center"] for r in rows)
    assert set(os.listdir(folder)) == before


def test_sampled_silhouette_meets_every_pair_of_blocks_in_many_tasks(spark):
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(400, 2)) + np.repeat([[0.0], [3.0]], 200, axis=0), 3)
    labels = np.repeat([0, 1], 200)
    pts = labelled_points(spark.createDataFrame([(list(map(float, r)), int(c)) for r, c in zip(x, labels)], "v array<double>, c int"), "v", "c")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        anchors = pts.where("w > 0")      # the same points, but judged as a sample
        (value, clusters, used), = euclidean_silhouettes(anchors, pts, block_points=40)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (clusters, used) == (2, 400)
    assert value == pytest.approx(brute_silhouette(x, labels, "euclidean"), abs=1e-9)


def test_late_passes_read_only_points_that_can_still_change(spark, monkeypatch):
    """Overlapping made-up groups take many passes; the centres are those of passes over every point."""
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 1.0, (1500, 2)) for c in (0.0, 2.0, 4.5)])
    points = spark.createDataFrame([(i, v.tolist(), 1 + i % 3) for i, v in enumerate(x)], "pid long, v array<double>, w long").persist()
    read, summed = [], kmeans._summed

    def counting(df, kernel, m):
        read.append(df.count())
        return summed(df, kernel, m)

    monkeypatch.setattr(kmeans, "_summed", counting)
    seeds = {k: x[:k].tolist() for k in (3, 4)}
    found = kmeans.lloyd(points, seeds, 300, 2)
    w = 1 + np.arange(len(x)) % 3
    for k, centers in seeds.items():
        centers, label = np.array(centers), None
        for passes in range(1, 301):
            last, label = label, ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            if last is not None and (last == label).all():
                break
            centers = np.array([np.average(x[label == j], axis=0, weights=w[label == j]) for j in range(k)])
        assert found[k].converged and found[k].iterations == passes - 1 > 10
        np.testing.assert_allclose(found[k].centers, sorted(centers.tolist()), rtol=1e-9)
    assert read[:9] == [len(x)] * 9 and min(read) < len(x) / 4
    points.unpersist()
