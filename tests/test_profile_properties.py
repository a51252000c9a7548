"""Profile invariants on random point sets, and the two profile paths agreeing."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from typica.operators import profile as P
from typica.operators.kmeans import cluster_sizes, repeatable_kmeans, weighted_points

points = st.lists(st.tuples(st.integers(-5, 5), st.integers(-5, 5)), min_size=12, max_size=70)


@settings(max_examples=6, deadline=None)
@given(points, st.sampled_from(["squared", "euclidean"]), st.integers(2, 4))
def test_profile_invariants_and_paths_agree(spark, pts, metric, k):
    df = spark.createDataFrame([([float(a), float(b)],) for a, b in pts], "features array<double>")
    wp = weighted_points(df.select(F.col("features").alias("scores")), "scores")
    found = repeatable_kmeans(wp, [k], 20, strict=False)
    if k not in found:
        return
    c = found[k]
    fast = {r["cluster"]: r for r in P.profile_from_clustering(wp, c, metric, 3, 1.5).collect()}
    labelled = df.select("features", c.label("features").alias("cluster"))
    slow = {r["cluster"]: r for r in P.profile(labelled, c.centers_frame(spark), metric, 3, 1.5).collect()}
    assert set(fast) == set(slow)
    sizes = cluster_sizes(wp, {k: c})[k]
    assert sum(sizes.values()) == len(pts)
    for cid, r in fast.items():
        s = slow[cid]
        assert r["density"] == s["density"] == sizes[cid] >= 3
        for col in ("min_dist", "max_dist", "mean_dist", "threshold"):
            assert r[col] == pytest.approx(s[col], abs=1e-9)
        assert r["min_dist"] <= r["mean_dist"] + 1e-12 <= r["max_dist"] + 2e-12 <= r["threshold"] + 3e-12
    for cid, n in sizes.items():
        assert (cid in fast) == (n >= 3)


def test_nearest_assignment_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(200, 3)) * 3)
    centres = np.array([[0, 0, 0], [3, 3, 3], [-3, 0, 3], [0, 0, 0.5]])
    df = spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(x)], "id int, features array<double>")
    cen = spark.createDataFrame([(i * 10, list(map(float, c))) for i, c in enumerate(centres)],
                                "cluster int, center array<double>")
    got = {r["id"]: (r["cluster"], r["dist"]) for r in P.assign_nearest(df, cen).collect()}
    d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    for i in range(len(x)):
        j = int(np.argmin(d[i]))
        assert got[i][0] == j * 10 and got[i][1] == pytest.approx(d[i, j])
    pairs = P.center_distances(df, cen).collect()
    assert len(pairs) == len(x) * len(centres)
