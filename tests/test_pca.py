"""PCA on the fixture points: centring, no scaling, the 0.65 cut-off and canonical signs."""

import numpy as np
import pytest

from typica.functions.vectors import array_of
from typica.operators.pca import fit_pca

POINTS = [(1, 13, 20, 30), (2, 7, 20, 30), (3, 10, 22, 30), (4, 10, 18, 30), (5, 10, 20, 31), (6, 10, 20, 29)]


def fixture_frame(spark):
    df = spark.createDataFrame([tuple(float(x) for x in p) for p in POINTS], "id double, x double, y double, z double")
    return df.select("id", array_of(["x", "y", "z"]).alias("features"))


def test_fixture_ratios_cutoff_and_scores(spark):
    df = fixture_frame(spark)
    pca = fit_pca(df, "features", 0.65)
    assert pca.ratios == pytest.approx([0.642857, 0.285714, 0.071429], abs=1e-6)
    assert pca.m == 2
    scores = {int(r["id"]): r["scores"] for r in pca.transform(df, "features").collect()}
    want = {1: (3, 0), 2: (-3, 0), 3: (0, 2), 4: (0, -2), 5: (0, 0), 6: (0, 0)}
    for i, (a, b) in want.items():
        assert scores[i] == pytest.approx([a, b], abs=1e-9)


def test_matches_numpy_eigen_decomposition(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4)) @ np.array([[3, 0, 0, 0], [1, 2, 0, 0], [0, 0, 1, 0], [0, 0, 0.2, 0.1]])
    df = spark.createDataFrame([(list(map(float, r)),) for r in x], "features array<double>")
    pca = fit_pca(df, "features", 0.65)
    cov = np.cov(x, rowvar=False, bias=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    assert pca.ratios == pytest.approx(list(vals[order] / vals.sum()), abs=1e-9)
    for j, comp in enumerate(pca.components):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert comp == pytest.approx(list(v), abs=1e-6)
        assert comp[int(np.argmax(np.abs(comp)))] > 0


def test_constant_input_fails(spark):
    df = spark.createDataFrame([([1.0, 2.0],)] * 5, "features array<double>")
    with pytest.raises(ValueError):
        fit_pca(df, "features")


def test_gram_form_matches_covariance_form(spark):
    from typica.operators.pca import wide_variance_ratios
    rng = np.random.default_rng(21)
    x = rng.poisson(3.0, size=(12, 40)).astype(float)
    x[:, :5] += rng.normal(size=(12, 1)) * 4
    df = spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(x)], "day int, x array<double>")
    gram = wide_variance_ratios(df, "day", "x")
    cov = fit_pca(df, "x", 0.65, max_components=12).ratios
    assert gram[:11] == pytest.approx(list(cov)[:11], abs=1e-9)
    assert sum(gram) == pytest.approx(1.0)


def test_scores_have_mean_zero_and_m_is_minimal(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 5)) * np.array([5.0, 3.0, 2.0, 1.0, 0.5])
    df = spark.createDataFrame([(list(map(float, r)),) for r in x], "features array<double>")
    pca = fit_pca(df, "features", 0.65)
    cum = np.cumsum(pca.ratios)
    assert cum[pca.m - 1] >= 0.65 and (pca.m == 1 or cum[pca.m - 2] < 0.65)
    scores = np.array([r["scores"] for r in pca.transform(df, "features").collect()])
    assert scores.shape[1] == pca.m
    assert np.abs(scores.mean(axis=0)).max() < 1e-9
