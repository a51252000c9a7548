"""Linear-time estimates against exact NumPy results: silhouettes and components of sparse matrices."""

import numpy as np
import pytest

from tests.test_clustering import brute_silhouette
from typica.operators.silhouette import estimated_euclidean_silhouettes, labelled_points
from typica.operators.sparse_pca import fit_sparse_pca, sparse_scores
from typica.session import run_dir


def uneven_points(far_out: float):
    """A large cluster, a small one, a tiny one, and a few points far out."""
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(4000, 2)), rng.normal(size=(300, 2)) * 0.3 + 4, rng.normal(size=(12, 2)) + [9, -9]])
    labels = np.repeat([0, 1, 2], [4000, 300, 12])
    x[:3] *= far_out
    return x, labels


@pytest.mark.parametrize("far_out", [1.0, 1000.0])
def test_estimated_silhouette_is_near_the_exact_one(spark, far_out):
    x, labels = uneven_points(far_out)
    df = spark.createDataFrame([(list(map(float, r)), int(c)) for r, c in zip(x, labels)], "v array<double>, c int")
    points, exact = labelled_points(df, "v", "c"), brute_silhouette(x, labels, "euclidean")
    (value, clusters), = estimated_euclidean_silhouettes(points, witnesses=400, judged=1500)
    assert clusters == 3 and value == pytest.approx(exact, abs=0.02)
    (value, _), = estimated_euclidean_silhouettes(points, witnesses=10 ** 9, judged=10 ** 9)
    assert value == pytest.approx(exact, abs=1e-9)


def test_one_cluster_has_no_silhouette(spark):
    df = spark.createDataFrame([([float(i)], 0) for i in range(5)], "v array<double>, c int")
    assert estimated_euclidean_silhouettes(labelled_points(df, "v", "c")) == [(None, 1)]


def entries_of(spark, matrix):
    return spark.createDataFrame([(int(r), f"c{c}", float(matrix[r, c])) for r, c in zip(*matrix.nonzero())], "row int, col string, x double")


def test_components_of_a_sparse_matrix(spark):
    rng = np.random.default_rng(3)
    rows, kinds = 160, rng.integers(0, 4, 160)
    matrix = (rng.random((rows, 90)) < np.where(np.arange(90)[None, :] % 4 == kinds[:, None], 0.6, 0.05)).astype(float)
    matrix = matrix[matrix.any(axis=1)][:, matrix.any(axis=0)]
    u, s, _ = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)
    fit = fit_sparse_pca(entries_of(spark, matrix), run_dir(spark, "loadings"), components=3, width=20)
    assert fit.ratios == pytest.approx(s[:3] ** 2 / (s ** 2).sum(), rel=1e-6)
    scores = dict(sparse_scores(entries_of(spark, matrix), fit).collect())
    got = np.array([scores[r] for r in range(len(matrix))])
    assert np.abs(got) == pytest.approx(np.abs(u[:, :3] * s[:3]), abs=1e-3)


def test_small_and_flat_sparse_matrices(spark):
    small = fit_sparse_pca(entries_of(spark, np.array([[1, 0], [0, 1], [1, 1]])), run_dir(spark, "loadings"))
    assert small.ratios == pytest.approx([0.75, 0.25])
    with pytest.raises(ValueError, match="zero total variance"):
        fit_sparse_pca(entries_of(spark, np.ones((4, 3))), run_dir(spark, "loadings"))


def test_batches_without_a_witness_are_passed_over(spark):
    """Large inputs have many batches from which no point is drawn; here a batch is a single made-up point."""
    rows = [(i, [float(i % 2 * 50 + i % 7), float(i % 11)], 1, [i % 2]) for i in range(400)]
    points = spark.createDataFrame(rows, "pid long, v array<double>, w long, lab array<int>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        (value, clusters), = estimated_euclidean_silhouettes(points, witnesses=20)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert clusters == 2 and value > 0.8
