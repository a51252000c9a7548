"""Clustering jobs: Spark ML fits, repeatable k-means, and the k sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typica.config import EUCLIDEAN, SQUARED
from typica.operators.kmeans import (
    cluster_sizes, kmeans_restarts as restarted_fits, repeatable_kmeans, sizes_frame, spark_kmeans, weighted_points)
from typica.plans.cell_jobs import COUNTERS, cell_matrix
from typica.plans.matrix_jobs import activity
from typica.plans.profiling import best_k as choose_k, materialise, prepare_scores, sweep
from typica.session import scratch
from typica.sources.tables import MATRIX_FEATURES, MATRIX_KEYS

DEFAULT_K = 4


def _scores(df: DataFrame, keys, features, settings, folder: str) -> DataFrame:
    return prepare_scores(materialise(df, keys, features, f"{folder}/input"), keys, features, settings)[2]


def matrix_scores(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """PCA scores of the repaired, filled activity matrix, whose copy is kept in ``folder``."""
    return _scores(activity(spark, tables_dir), MATRIX_KEYS, MATRIX_FEATURES, SQUARED, folder)


def cell_scores(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """PCA scores of the cell matrix (six counters, undecodable cells absent), whose copy is kept in ``folder``."""
    return _scores(cell_matrix(spark, tables_dir), ["row_key"], COUNTERS, EUCLIDEAN, folder)


def _centres_with_sizes(spark: SparkSession, points: DataFrame, clustering) -> DataFrame:
    return sizes_frame(spark, clustering, cluster_sizes(points, {clustering.k: clustering})[clustering.k])


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Spark ML k-means, parallel k-means++ seeding, seed 1, 20 iterations."""
    with scratch(spark, "kmeans") as tmp:
        scores = matrix_scores(spark, tables_dir, tmp)
        clustering = spark_kmeans(scores, "scores", k, seed=1, max_iter=20)
        return _centres_with_sizes(spark, weighted_points(scores, "scores", f"{tmp}/points"), clustering)


def kmeans_plusplus_fit(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, n_init: int = 10) -> DataFrame:
    """The best of ten Spark ML k-means fits on the cell matrix, with k-means|| seeding and up to 300 iterations."""
    with scratch(spark, "kmeans") as tmp:
        scores = cell_scores(spark, tables_dir, tmp)
        clustering = spark_kmeans(scores, "scores", k, seed=1, max_iter=300, n_init=n_init)
        return _centres_with_sizes(spark, weighted_points(scores, "scores", f"{tmp}/points"), clustering)


def kmeans_restarts(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, runs: int = 10) -> DataFrame:
    """Ten k-means fits of the cell matrix from random k-means++ seedings, with the cheapest one chosen."""
    with scratch(spark, "kmeans") as tmp:
        fits = restarted_fits(weighted_points(cell_scores(spark, tables_dir, tmp), "scores", f"{tmp}/points"), k, runs, EUCLIDEAN.max_iter)
    best = min(range(runs), key=lambda run: fits[run].extra["cost"])
    rows = [(run + 1, [list(c) for c in fit.centers], fit.extra["cost"], run == best) for run, fit in enumerate(fits)]
    return spark.createDataFrame(rows, "run int, centers array<array<double>>, cost double, chosen boolean")


def kmeans_repeatable(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    with scratch(spark, "kmeans") as tmp:
        points = weighted_points(matrix_scores(spark, tables_dir, tmp), "scores", f"{tmp}/points")
        return _centres_with_sizes(spark, points, repeatable_kmeans(points, [k], SQUARED.max_iter, strict=True)[k])


def _sweep(spark: SparkSession, tables_dir: str, scores, settings) -> DataFrame:
    with scratch(spark, "sweep") as tmp:
        points = weighted_points(scores(spark, tables_dir, tmp), "scores", f"{tmp}/points")
        return spark.createDataFrame(sweep(points, settings.ks, settings)[0], "k int, silhouette double, n_clusters int")


def k_sweep_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sweep(spark, tables_dir, matrix_scores, SQUARED)


def k_sweep_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sweep(spark, tables_dir, cell_scores, EUCLIDEAN)


def best_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = [tuple(r) for r in k_sweep_squared(spark, tables_dir).collect()]
    k, s = choose_k(rows)
    return spark.createDataFrame([(k, s)], "k int, silhouette double")
