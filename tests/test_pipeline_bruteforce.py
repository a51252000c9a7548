"""Whole jobs against the plain NumPy pipeline on the smallest sample tables."""

import os

import numpy as np
import pytest

from tests import bruteforce as bf
from typica.plans import cluster_jobs, event_jobs, pca_jobs, profile_jobs
from typica.sources.events import LOGIN_TYPES
from typica.sources.tables import MATRIX_FEATURES


def matrix(spark, tables):
    df = spark.read.parquet(os.path.join(tables, "login_matrix.parquet")).toPandas()
    return df[MATRIX_FEATURES].astype(float).to_numpy()


def assert_profiles(got, want):
    got = sorted(tuple(r) for r in got)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[4] == w[4]
        assert list(g[1:4]) == pytest.approx(list(w[1:4]), rel=1e-6, abs=1e-6)
        assert g[5] == pytest.approx(w[5], rel=1e-6, abs=1e-6)
        assert g[6] == pytest.approx(w[6], rel=1e-6, abs=1e-6)


def test_pca_variance_matches_numpy(spark, sf001):
    x = bf.repair_fill(matrix(spark, sf001))
    _, _, ratios, m = bf.pca(x)
    got = sorted(pca_jobs.pca_variance(spark, sf001).collect())
    assert [r["variance_ratio"] for r in got] == pytest.approx(list(ratios), abs=1e-9)
    kept = [r for r in pca_jobs.variance_cutoff(spark, sf001).collect() if r["kept"]]
    assert len(kept) == m


def test_repeatable_kmeans_matches_numpy(spark, sf001):
    x = bf.repair_fill(matrix(spark, sf001))
    mean, comps, _, _ = bf.pca(x)
    pts, w = np.unique((x - mean) @ comps.T, axis=0, return_counts=True)
    want = bf.repeatable_kmeans(pts, w.astype(float), 4, 20)
    got = sorted(cluster_jobs.kmeans_repeatable(spark, sf001).collect())
    for r, c in zip(got, want):
        assert r["center"] == pytest.approx(list(c), rel=1e-6, abs=1e-6)
    lab = bf.labels(pts, want)
    assert [r["size"] for r in got] == [int(w[lab == c].sum()) for c in range(4)]


def test_k_sweep_squared_matches_numpy(spark, sf001):
    x = bf.repair_fill(matrix(spark, sf001))
    mean, comps, _, _ = bf.pca(x)
    pts, w = np.unique((x - mean) @ comps.T, axis=0, return_counts=True)
    w = w.astype(float)
    got = {r["k"]: r["silhouette"] for r in cluster_jobs.k_sweep_squared(spark, sf001).collect()}
    for k in range(2, 10):
        c = bf.repeatable_kmeans(pts, w, k, 20)
        assert got[k] == pytest.approx(bf.silhouette(pts, w, bf.labels(pts, c), True), abs=1e-6)


def test_matrix_profile_matches_numpy(spark, sf001):
    want, _ = bf.profile(matrix(spark, sf001), range(2, 10), 20, squared=True)
    from typica.config import SQUARED
    from typica.plans.profiling import fit_profile
    df = spark.read.parquet(os.path.join(sf001, "login_matrix.parquet"))
    got = fit_profile(df, ["Date", "emp_id"], MATRIX_FEATURES, SQUARED).profile_rows
    assert_profiles(got, want)


def test_user_day_profile_matches_numpy(spark, sf001):
    counts = event_jobs.user_day_matrix(spark, sf001).toPandas()
    want, _ = bf.profile(counts[LOGIN_TYPES].astype(float).to_numpy(), None, 20, squared=True, fixed_k=4)
    assert_profiles(profile_jobs.user_day_profile(spark, sf001).collect(), want)


def test_user_profile_euclidean_matches_numpy(spark, sf01):
    counts = event_jobs.user_matrix(spark, sf01).toPandas()
    want, _ = bf.profile(counts[LOGIN_TYPES].astype(float).to_numpy(), range(2, 6), 300, squared=False)
    assert_profiles(profile_jobs.user_profile_euclidean(spark, sf01).collect(), want)


def test_approx_quartiles_within_one_percent_in_rank(spark, sf01):
    from typica.plans import matrix_jobs
    x = matrix(spark, sf01)
    for r in matrix_jobs.approx_quartiles(spark, sf01).collect():
        col = x[:, MATRIX_FEATURES.index(r["feature"])]
        col = col[~np.isnan(col)]
        assert r["n"] == len(col)
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert v in set(col.tolist())
            assert (col < v).sum() <= (p + 0.01) * len(col)
            assert (col <= v).sum() >= (p - 0.01) * len(col)


def test_day_hour_profile_matches_numpy(spark, sf001):
    df = event_jobs.day_hour_matrix(spark, sf001).toPandas()
    hours = [f"h{h:02d}" for h in range(24)]
    want, _ = bf.profile(df[hours].astype(float).to_numpy(), range(2, 10), 20, squared=True)
    assert_profiles(profile_jobs.day_hour_profile(spark, sf001).collect(), want)


def test_embedding_profile_matches_numpy(spark, sf001):
    emb = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).toPandas()
    ok = emb["embedding"].map(lambda e: e is not None and len(e) == 64 and not np.isnan(np.asarray(e, dtype=float)).any())
    x = np.stack(emb.loc[ok, "embedding"].map(lambda e: np.asarray(e, dtype=float)).to_numpy())
    want, _ = bf.profile(x, range(2, 10), 20, squared=True)
    assert_profiles(profile_jobs.embedding_profile(spark, sf001).collect(), want)
