"""PCA jobs: variance shares, cut-off, scores, components, and the wide matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.config import SQUARED
from typica.operators.pca import cutoff_frame, fit_pca, wide_variance_ratios
from typica.plans.matrix_jobs import assemble_features
from typica.operators.sparse_pca import fit_sparse_pca, sparse_scores
from typica.plans.event_jobs import day_user_matrix, login_events
from typica.session import run_dir, scratch, write_table
from typica.sources.tables import MATRIX_KEYS

VARIANCE_TARGET = SQUARED.variance
IQR_FACTOR = SQUARED.iqr_factor


def _fit(spark: SparkSession, tables_dir: str):
    vec = assemble_features(spark, tables_dir)
    return vec, fit_pca(vec, "features", VARIANCE_TARGET)


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[1].variance_frame(spark)


def variance_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[1].cutoff_frame(spark)


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    vec, pca = _fit(spark, tables_dir)
    return pca.transform(vec, "features", "scores", keep=MATRIX_KEYS)


def pca_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[1].components_frame(spark)


def wide_pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-by-employee matrix, repaired per employee over the days, then PCA variance shares.

    The shares come from the days' Gram matrix, which never forms an employee-by-employee matrix.
    """
    with scratch(spark, "day-user") as tmp:
        wide = write_table(day_user_matrix(spark, tables_dir).select(
            "day", F.transform("counts", lambda x: x.cast("double")).alias("x")), f"{tmp}/matrix")
        return cutoff_frame(spark, wide_variance_ratios(wide, "day", "x", IQR_FACTOR), VARIANCE_TARGET, min_ratio=1e-12)


def host_use(events: DataFrame) -> DataFrame:
    """Entries ``row, col, x`` of the employee-by-host matrix: 1 where the employee has any event on the host."""
    used = events.where("emp_id is not null and host is not null").select(F.col("emp_id").alias("row"), F.col("host").alias("col"))
    return used.distinct().withColumn("x", F.lit(1.0))


def host_use_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten main patterns in which employees use hosts; each employee's scores on them are written as a table."""
    out = run_dir(spark, "host_use")
    with scratch(spark, "host-use") as tmp:
        entries = write_table(host_use(login_events(spark, tables_dir)), f"{tmp}/entries")
        fit = fit_sparse_pca(entries, f"{out}/loadings")
        write_table(sparse_scores(entries, fit).withColumnRenamed("row", "emp_id"), f"{out}/scores")
    return spark.createDataFrame(list(enumerate(fit.ratios, start=1)), "component int, variance_ratio double")


def scores_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the component scores as header CSV (keys, PC1..PCm), then read them back."""
    from typica.sources.csv import read_scores_csv, write_scores_csv
    vec, pca = _fit(spark, tables_dir)
    scores = pca.transform(vec, "features", "scores", keep=MATRIX_KEYS)
    path = run_dir(spark, "scores_csv")
    write_scores_csv(scores, path, MATRIX_KEYS, pca.m)
    return read_scores_csv(spark, path, "Date string, emp_id bigint", pca.m)
