"""Cluster profiles: size, distance statistics, centre and threshold.

A profile has one row per dense cluster (at least ``min_density`` members):
``cluster, min_dist, max_dist, mean_dist, density, center, threshold`` with
``threshold = alpha * mean_dist + max_dist``.  Sparse clusters are dropped,
never reassigned.

Two entry points share the definitions:

* the table operators (``attach_center``, ``cluster_density``,
  ``distance_stats`` ...) take an assignments table and a centres table;
  centre tables hold one row per cluster, and the joins against them are
  left to the planner, which broadcasts them when their measured size is
  below the broadcast threshold;
* ``profile_from_clustering`` serves fitted k-means: the k centres are
  literals, so the nearest centre, the distance and the statistics come
  from one projection and one aggregation with no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from typica.functions.vectors import euclidean_distance, squared_distance
from typica.operators.kernels import assign_kernel, pairs_kernel

PROFILE_SCHEMA = ("cluster int, min_dist double, max_dist double, mean_dist double, "
                  "density bigint, center array<double>, threshold double")
BROADCAST_CLUSTERS = 10_000
PROFILE_COLUMNS = ["cluster", "min_dist", "max_dist", "mean_dist", "density", "center", "threshold"]


def cluster_centers(labelled: DataFrame, vec_col: str = "features", label: str = "cluster") -> DataFrame:
    """Mean vector and size of every cluster: ``cluster, center, size``.

    Vectors are summed element-wise in one aggregation (partial sums are
    combined map-side); the width comes from the first row.  An empty table
    has no clusters.
    """
    first = labelled.select(F.size(vec_col)).first()
    m = int(first[0]) if first else 0
    agg = labelled.groupBy(label).agg(
        F.count(F.lit(1)).alias("size"),
        *[F.sum(F.col(vec_col)[i]).alias(f"s{i}") for i in range(m)])
    center = F.array(*[F.col(f"s{i}") / F.col("size") for i in range(m)])
    return agg.select(F.col(label).cast("int").alias("cluster"), center.cast("array<double>").alias("center"),
                      F.col("size").cast("bigint").alias("size"))


def _small(clusters: DataFrame) -> DataFrame:
    """Broadcast a table of clusters once counted; most rows may share a label, so they shouldn't be shuffled by it."""
    few = clusters.limit(BROADCAST_CLUSTERS + 1).count() <= BROADCAST_CLUSTERS
    return F.broadcast(clusters) if few else clusters


def attach_center(labelled: DataFrame, centers: DataFrame, label: str = "cluster") -> DataFrame:
    """Left equi-join of every row to its own cluster's centre."""
    return labelled.join(_small(centers.select(F.col("cluster").alias(label), "center")), label, "left")


def with_distance(df: DataFrame, metric: str, vec_col: str = "features", center_col: str = "center",
                  out: str = "dist") -> DataFrame:
    d = squared_distance(vec_col, center_col) if metric == "squared" else euclidean_distance(vec_col, center_col)
    return df.withColumn(out, d)


def cluster_density(labelled: DataFrame, label: str = "cluster") -> DataFrame:
    return labelled.groupBy(F.col(label).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).cast("bigint").alias("density"))


def dense_clusters(labelled: DataFrame, min_density: int = 10, label: str = "cluster") -> DataFrame:
    """Clusters with at least ``min_density`` rows (a HAVING filter)."""
    return cluster_density(labelled, label).where(F.col("density") >= min_density)


def dense_members(labelled: DataFrame, min_density: int = 10, label: str = "cluster") -> DataFrame:
    """Rows of dense clusters, as a semi join against the dense cluster ids."""
    dense = dense_clusters(labelled, min_density, label).select(F.col("cluster").alias(label))
    return labelled.join(_small(dense), label, "left_semi")


def distance_stats(with_dist: DataFrame, min_density: int = 10, label: str = "cluster") -> DataFrame:
    """Min, max and mean distance per dense cluster, with its size, in one aggregation."""
    return (with_dist.groupBy(F.col(label).cast("int").alias("cluster"))
            .agg(F.min("dist").alias("min_dist"), F.max("dist").alias("max_dist"),
                 F.avg("dist").alias("mean_dist"), F.count(F.lit(1)).cast("bigint").alias("density"))
            .where(F.col("density") >= min_density))


def merge_stats(with_dist: DataFrame, min_density: int = 10, label: str = "cluster") -> DataFrame:
    """Max, min and mean tables per dense cluster, inner-joined on the cluster.

    The three tables are projections of one aggregation, so the planner
    reuses its exchange instead of aggregating the rows three times; the
    joins then run on one row per cluster.
    """
    stats = distance_stats(with_dist, min_density, label)
    mx = stats.select("cluster", "max_dist")
    mn = stats.select("cluster", "min_dist")
    av = stats.select("cluster", "mean_dist")
    return mx.join(mn, "cluster").join(av, "cluster").select("cluster", "max_dist", "min_dist", "mean_dist")


def with_threshold(stats: DataFrame, alpha: float = 1.5) -> DataFrame:
    return stats.withColumn("threshold", F.lit(float(alpha)) * F.col("mean_dist") + F.col("max_dist"))


def profile_enrich(stats: DataFrame, centers: DataFrame) -> DataFrame:
    """Statistics plus each dense cluster's centre."""
    return stats.join(centers.select("cluster", "center"), "cluster", "left")


def profile(labelled: DataFrame, centers: DataFrame, metric: str = "squared", min_density: int = 10,
            alpha: float = 1.5, vec_col: str = "features", label: str = "cluster") -> DataFrame:
    """Profile from an assignments table and a centres table."""
    dist = with_distance(attach_center(labelled, centers, label), metric, vec_col)
    stats = distance_stats(dist, min_density, label)
    return with_threshold(profile_enrich(stats, centers), alpha).select(*PROFILE_COLUMNS)


def profile_from_clustering(points: DataFrame, clustering, metric: str = "squared", min_density: int = 10,
                            alpha: float = 1.5) -> DataFrame:
    """Profile of a fitted clustering over weighted points ``(v, w)``.

    Weighted statistics equal the per-row ones: min and max over distinct
    vectors, the mean weighted by repeats, the density the total weight.
    """
    near = clustering.nearest("v")
    dist = F.sqrt(near.getField("d")) if metric == "euclidean" else near.getField("d")
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in clustering.centers])
    stats = (points.select("w", near.getField("c").alias("cluster"), dist.alias("dist"))
             .groupBy("cluster")
             .agg(F.min("dist").alias("min_dist"), F.max("dist").alias("max_dist"),
                  (F.sum(F.col("dist") * F.col("w")) / F.sum("w")).alias("mean_dist"),
                  F.sum("w").cast("bigint").alias("density"))
             .where(F.col("density") >= min_density))
    out = stats.withColumn("center", F.get(centers, F.col("cluster")))
    return with_threshold(out, alpha).select(*PROFILE_COLUMNS)


def empty_profile(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PROFILE_SCHEMA)


def _per_center(df: DataFrame, centers: DataFrame, vec_col: str, keep, kernel) -> DataFrame:
    """Run a kernel over the kept columns and the vector; it knows every cluster's id and centre."""
    keep = [c for c in df.columns if c != vec_col] if keep is None else list(keep)
    rows = centers.select("cluster", "center").orderBy("cluster").collect()
    kept = df.select(*keep)
    schema = StructType(kept.schema.fields + [StructField("cluster", IntegerType()), StructField("dist", DoubleType())])
    if not rows:
        return df.sparkSession.createDataFrame([], schema)
    run = kernel([r["cluster"] for r in rows], [r["center"] for r in rows])
    return df.select(*keep, F.col(vec_col).cast("array<double>")).mapInArrow(run, schema)


def assign_nearest(df: DataFrame, centers: DataFrame, vec_col: str = "features", keep=None) -> DataFrame:
    """Nearest centre (ties to the smaller id) and the Euclidean distance to it.

    Both are null for a vector with a missing value.  Without centres there are no rows.
    """
    return _per_center(df, centers, vec_col, keep, assign_kernel)


def center_distances(df: DataFrame, centers: DataFrame, vec_col: str = "features", keep=None) -> DataFrame:
    """One row per (row, centre) with the Euclidean distance, generated per batch of rows rather than by a join."""
    return _per_center(df, centers, vec_col, keep, pairs_kernel)
