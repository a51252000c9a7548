"""A whole activity profile for every group of rows, such as each employee's own days.

Quartiles, repair and the collapsing of repeated vectors run over all
groups together, so a group with a third of all rows is split like any
other.  What is left of an ordinary group is a few hundred distinct
vectors: they meet in one task, where NumPy finds components, clusters and
profile.  A group with more than ``MAX_POINTS`` distinct vectors is never
gathered; it is fitted by the distributed steps that a whole table gets.
Both ways follow the same rules and give the same profile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.config import SQUARED, ProfileSettings
from typica.operators.kernels import nearest_labels, silhouette_kernel
from typica.operators.kmeans import weighted_points
from typica.operators.outliers import fit_group_fences, repair_groups
from typica.operators.pca import canonical_sign, fit_pca
from typica.operators.profile import PROFILE_COLUMNS, PROFILE_SCHEMA
from typica.plans.profiling import NoClustering, best_k, profile_points
from typica.session import run_dir, scratch, write_table
from typica.sources.tables import MATRIX_FEATURES, read_table

#: Distinct vectors of a group that one task may hold.
MAX_POINTS = 100_000


def component_scores(x: np.ndarray, w: np.ndarray, variance: float) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scores on the fewest components that reach the share of variance, in lexicographic order, and their weights."""
    centred = x - w @ x / w.sum()
    values, vectors = np.linalg.eigh((centred * w[:, None]).T @ centred)
    shares = np.clip(values[::-1], 0, None) / values.clip(0).sum()
    kept = np.concatenate([[0.0], np.cumsum(shares)[:-1]]) < variance
    scores, at = np.unique(centred @ canonical_sign(vectors[:, ::-1])[:, kept], axis=0, return_inverse=True)
    return scores, np.bincount(at.ravel(), weights=w)


def spread_seeds(x: np.ndarray, w: np.ndarray, k: int) -> np.ndarray:
    """The point nearest the mean, then always the one farthest from all seeds; the first of equal ones."""
    seeds = [int(((x - w @ x / w.sum()) ** 2).sum(axis=1).argmin())]
    near = ((x - x[seeds[0]]) ** 2).sum(axis=1)
    while len(seeds) < k:
        seeds.append(int(near.argmax()))
        near = np.minimum(near, ((x - x[seeds[-1]]) ** 2).sum(axis=1))
    return x[seeds]


def settled_centers(x: np.ndarray, w: np.ndarray, centers: np.ndarray, max_iter: int) -> np.ndarray:
    """Centres after Lloyd's iterations, in lexicographic order; an empty cluster keeps its centre."""
    before = None
    for _ in range(max_iter):
        label = nearest_labels(x, centers)[0]
        if before is not None and (label == before).all():
            break
        n = np.bincount(label, weights=w, minlength=len(centers))[:, None]
        sums = np.stack([np.bincount(label, weights=w * column, minlength=len(centers)) for column in x.T], axis=1)
        before, centers = label, np.where(n > 0, sums / np.maximum(n, 1), centers)
    return centers[np.lexsort(centers.T[::-1])]


def silhouettes(x: np.ndarray, w: np.ndarray, labels: list) -> list:
    """Mean silhouette under squared distance of every labelling; None for a single cluster."""
    stats = []
    for label in labels:
        ids, own = np.unique(label, return_inverse=True)
        n = np.bincount(own, weights=w)
        means = np.stack([np.bincount(own, weights=w * column) for column in x.T], axis=1) / n[:, None]
        stats.append((ids, n, means, np.bincount(own, weights=w * ((x - means[own]) ** 2).sum(axis=1))))
    points = pd.DataFrame({"v": list(x), "w": w, "lab": list(np.stack(labels, axis=1))})
    sums = next(silhouette_kernel(stats)([points]))
    return [s / n if n else None for s, n in zip(sums["ws"], sums["w"])]


def small_profile(x: np.ndarray, w: np.ndarray, settings: ProfileSettings) -> list:
    """Profile rows of weighted distinct vectors; none where nothing tells them apart."""
    order = np.lexsort(x.T[::-1])           # sums then don't depend on the order in which rows arrive
    if len(x) <= min(settings.ks):
        return []
    x, w = component_scores(x[order], w[order], settings.variance)
    ks = [k for k in sorted(settings.ks) if k < len(x)]
    if not ks:
        return []
    seeds = spread_seeds(x, w, ks[-1])
    fits = {k: settled_centers(x, w, seeds[:k], settings.max_iter) for k in ks}
    scores = silhouettes(x, w, [nearest_labels(x, fits[k])[0] for k in ks])
    try:
        centers = fits[best_k(list(zip(ks, scores)))[0]]
    except NoClustering:
        return []
    label, dist = nearest_labels(x, centers)
    rows = []
    for cluster, center in enumerate(centers):
        own, size = dist[label == cluster], w[label == cluster]
        if size.sum() >= settings.min_density:
            mean = own @ size / size.sum()
            found = {"cluster": cluster, "min_dist": own.min(), "max_dist": own.max(), "mean_dist": mean, "density": int(size.sum()),
                     "center": center.tolist(), "threshold": settings.alpha * mean + own.max()}
            rows.append(tuple(found[c] for c in PROFILE_COLUMNS))
    return rows


def profile_kernel(key: str, settings: ProfileSettings) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Profile of one group from its rows ``key, v, w``."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        rows = small_profile(np.stack(group["v"].to_numpy()), group["w"].to_numpy(dtype=np.float64), settings)
        found = pd.DataFrame(rows, columns=PROFILE_COLUMNS)
        found.insert(0, key, group[key].iloc[0])
        return found

    return run


def large_profile(vectors: DataFrame, settings: ProfileSettings, folder: str) -> list:
    """Profile rows of a single group of any size, from its repaired rows ``v``."""
    scores = fit_pca(vectors, "v", settings.variance).transform(vectors, "v")
    try:
        return profile_points(weighted_points(scores, "scores", folder), settings)[2]
    except NoClustering:
        return []


def fit_group_profiles(df: DataFrame, key: str, features: list, settings: ProfileSettings = SQUARED, max_points: int = MAX_POINTS) -> DataFrame:
    """Profile of the dense clusters of every group of ``key``, each fitted on the group's own rows: ``key`` and the profile's columns.

    Distances are squared.  Repeated rows count each time, and missing values become the group's
    median.  A feature that a group has no value of is left out for it.  Groups without variance,
    positive silhouette or dense cluster, and rows without a key, have no rows.
    """
    if settings.metric != "squared":
        raise ValueError("profiles of groups are measured by squared distance")
    spark, schema = df.sparkSession, f"`{key}` {df.schema[key].dataType.simpleString()}, {PROFILE_SCHEMA}"
    with scratch(spark, "group-fit") as tmp:
        fences = fit_group_fences(df, key, features, f"{tmp}/fences", f"{tmp}/quartiles", settings.iqr_factor)
        vectors = write_table(repair_groups(df, fences, key, features), f"{tmp}/vectors")
        points = write_table(vectors.groupBy(key, "v").agg(F.count(F.lit(1)).alias("w")), f"{tmp}/points")
        large = [r[0] for r in points.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_points).collect()]
        rows = [(group, *row) for at, group in enumerate(large)
                for row in large_profile(vectors.where(F.col(key) == group), settings, f"{tmp}/large-{at}")]
        small = points.where(~F.col(key).isin(large)) if large else points
        profiles = small.groupBy(key).applyInPandas(profile_kernel(key, settings), schema)
        return write_table(profiles.union(spark.createDataFrame(rows, schema)), run_dir(spark, "group_profiles"))


def employee_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's usual kinds of day, by that employee's own habits alone."""
    return fit_group_profiles(read_table(spark, tables_dir, "login_matrix"), "emp_id", MATRIX_FEATURES)
