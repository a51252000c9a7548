"""Mean silhouette (Rousseeuw 1987) under squared or plain Euclidean distance.

For each point, ``a`` is the mean distance to the other members of its
cluster, ``b`` the smallest mean distance to another cluster and
``s = (b - a) / max(a, b)``; a point alone in its cluster, or with
``a = b = 0``, scores 0.  The result is the mean of ``s`` over all points.

Points arrive collapsed to distinct vectors with weights ``w`` (see
``typica.operators.kmeans.weighted_points``); labels are expressions of
the vector, one per candidate clustering, so every candidate is scored in
the same passes.

* Squared distance has a closed form: the mean squared distance from x to
  cluster C is ``|x - mu_C|^2 + W_C / N_C`` with ``W_C`` the scatter of C.
  One aggregation gives ``N, S, Q`` per cluster, a second averages ``s``:
  linear in the points.
* Euclidean distance has no such form and needs every pair.  The pairs
  are never emitted as rows: points are hashed into blocks, each pair of
  blocks meets once in a ``cogroup`` task, and NumPy reduces the block's
  distance matrix to one array of per-cluster sums for each point of both.
* The sampled estimate keeps exact sums for a repeatable, hash-chosen
  sample of anchor rows and averages ``s`` over them only.
* The witness estimate takes linear time: every cluster is represented by
  points drawn in proportion to their influence on summed distances
  (Chechik, Cohen and Kaplan 2015), and ``s`` is averaged over a sample.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typica.operators.kernels import (
    euclidean_kernel, influence_kernel, pair_sums_kernel, silhouette_kernel, witness_kernel, witness_sums_kernel)
from typica.session import run_dir, scratch, write_table

BLOCK_POINTS = 2048


def cluster_moments(labelled: DataFrame, m: int) -> dict:
    """``{t: {cluster: (N, S, Q)}}`` per labelling t of ``lab``, weights applied."""
    rows = (labelled.select("v", "w", F.posexplode("lab").alias("t", "c"))
            .groupBy("t", "c")
            .agg(F.sum("w").alias("n"),
                 F.sum(F.col("w") * F.aggregate(F.col("v"), F.lit(0.0), lambda a, x: a + x * x)).alias("q"),
                 *[F.sum(F.col("v")[i] * F.col("w")).alias(f"s{i}") for i in range(m)])
            .collect())
    out: dict = {}
    for r in rows:
        out.setdefault(r["t"], {})[r["c"]] = (int(r["n"]), [float(r[f"s{i}"]) for i in range(m)], float(r["q"]))
    return out


def _width(labelled: DataFrame) -> tuple[int, int]:
    row = labelled.select(F.size("v").alias("m"), F.size("lab").alias("t")).first()
    return int(row["m"]), int(row["t"])


def squared_silhouettes(labelled: DataFrame) -> list:
    """``[(silhouette or None, non-empty clusters)]``, one per labelling in ``lab``."""
    m, n_lab = _width(labelled)
    # Moments are taken around the mean: far from the origin they would cancel.
    mean = labelled.agg(*[(F.sum(F.col("v")[i] * F.col("w")) / F.sum("w")).alias(f"m{i}") for i in range(m)]).first()
    labelled = labelled.withColumn("v", F.array(*[F.col("v")[i] - F.lit(mean[i]) for i in range(m)]))
    moments = cluster_moments(labelled, m)
    stats = []
    for t in range(n_lab):
        clusters = moments.get(t, {})
        ids = sorted(clusters)
        n = [clusters[c][0] for c in ids]
        mu = [[x / clusters[c][0] for x in clusters[c][1]] for c in ids]
        scatter = [max(clusters[c][2] - clusters[c][0] * sum(x * x for x in mu[i]), 0.0)
                   for i, c in enumerate(ids)]
        stats.append((ids, n, mu if mu else [[0.0] * m], scatter))
    rows = (labelled.select("v", "w", "lab")
            .mapInPandas(silhouette_kernel(stats), "t int, ws double, w double")
            .groupBy("t").agg(F.sum("ws").alias("ws"), F.sum("w").alias("w")).collect())
    sums = {r["t"]: (r["ws"], r["w"]) for r in rows}
    out = []
    for t in range(n_lab):
        k = len(moments.get(t, {}))
        ws, w = sums.get(t, (0.0, 0.0))
        out.append(((ws / w) if k >= 2 and w > 0 else None, k))
    return out


# Euclidean ------------------------------------------------------------------

def euclidean_silhouettes(anchors: DataFrame, refs: DataFrame, block_points: int = BLOCK_POINTS) -> list:
    """``[(silhouette or None, non-empty clusters, anchor weight)]`` per labelling.

    With ``anchors`` equal to ``refs`` this is the exact all-pairs value.
    Points are hashed into blocks of about ``block_points``; each pair of
    an anchor block and a block of the other points meets in one cogroup task.
    """
    m, n_lab = _width(refs)
    moments = cluster_moments(refs, m)
    counts = [[moments[t].get(c, (0,))[0] for c in range(max(moments[t]) + 1)] for t in range(n_lab)]
    same = anchors is refs
    a, r = (df.select("pid", "v", "w", "lab") for df in (anchors, refs))
    ba, br = (max(1, math.ceil(df.count() / block_points)) for df in (a, r))
    # Integers like the sequences below: equal keys of different types are dealt to different tasks.
    i, j = (F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int") for blocks in (ba, br))
    left = a.withColumn("i", i).withColumn("j", F.explode(F.sequence(F.col("i") if same else F.lit(0), F.lit(br - 1))))
    right = r.withColumn("j", j).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("j") if same else F.lit(ba - 1))))
    sizes = [len(n) for n in counts]
    sums = (left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
            .applyInPandas(pair_sums_kernel(sizes, same), "pid long, w long, lab array<int>, s array<double>")
            .groupBy("pid", "w", "lab").agg(*[F.sum(F.col("s")[c]).alias(f"s{c}") for c in range(sum(sizes))])
            .select("w", "lab", F.array(*[f"s{c}" for c in range(sum(sizes))]).alias("s")))
    rows = (sums.mapInPandas(euclidean_kernel(counts), "t int, ws double, w double")
            .groupBy("t").agg(F.sum("ws").alias("ws"), F.sum("w").alias("w")).collect())
    by_t = {row["t"]: (row["ws"], row["w"]) for row in rows}
    out = []
    for t in range(n_lab):
        ws, w = by_t.get(t, (0.0, 0.0))
        out.append((ws / w if len(moments[t]) >= 2 and w else None, len(moments[t]), int(w)))
    return out


WITNESSES = 4096
JUDGED_POINTS = 16384


def _calibrated(far: np.ndarray, f: np.ndarray, n: float, spread: float) -> np.ndarray:
    """Weights nearest to ``f`` with which the witnesses have the cluster's own size and summed distances to its mean."""
    basis = np.stack([np.ones(len(far)), far / max(far.max(), 1e-300)])
    missing = np.array([n, spread / max(far.max(), 1e-300)]) - basis @ f
    return f * (1 + np.linalg.lstsq((basis * f) @ basis.T, missing, rcond=1e-9)[0] @ basis)


def estimated_euclidean_silhouettes(labelled: DataFrame, witnesses: int = WITNESSES, judged: int = JUDGED_POINTS) -> list:
    """``[(silhouette or None, non-empty clusters)]`` per labelling, in linear time.

    Distances are measured from about ``judged`` points to about ``witnesses`` points of each cluster, so the
    driver and the tasks hold that many vectors per cluster, whatever the input's size.  With the defaults the
    standard error is at most 0.01, and mostly a tenth of that.  Samples that would hold every point give the exact value.
    """
    m, n_lab = _width(labelled)
    moments = cluster_moments(labelled, m)
    ids = [max(moments[t]) + 1 for t in range(n_lab)]
    centers = [np.array([np.divide(moments[t][c][1], moments[t][c][0]) if c in moments[t] else np.zeros(m) for c in range(k)])
               for t, k in enumerate(ids)]
    totals = [np.zeros((k, 2)) for k in ids]
    for r in (labelled.select("v", "w", "lab").mapInPandas(influence_kernel(centers), "t int, c int, n double, far double")
              .groupBy("t", "c").agg(F.sum("n").alias("n"), F.sum("far").alias("far")).collect()):
        totals[r["t"]][r["c"]] = r["n"], r["far"]

    def chance(seed: int):
        return F.pmod(F.xxhash64("v", F.lit(seed)), F.lit(SAMPLE_BUCKETS)) / SAMPLE_BUCKETS

    drawn = (labelled.select("v", "w", "lab", chance(1).alias("u"))
             .mapInPandas(witness_kernel(centers, totals, witnesses), "t int, c int, v array<double>, far double, f double").toPandas())
    groups, stands_for = dict(list(drawn.groupby(["t", "c"]))), []
    for t, k in enumerate(ids):
        for c in range(k):
            own = groups.get((t, c))
            stands_for.append((np.zeros((0, m)), np.zeros(0)) if own is None else
                              (np.stack(own["v"]), _calibrated(own["far"].to_numpy(), own["f"].to_numpy(), *totals[t][c])))
    share = F.least(F.lit(1.0), F.col("w") * F.lit(judged / totals[0][:, 0].sum()))
    points = labelled.where(chance(2) < share).select("v", (F.col("w") / share).alias("w"), "lab")
    rows = (points.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
            .mapInPandas(witness_sums_kernel(stands_for), "w double, lab array<int>, s array<double>")
            .mapInPandas(euclidean_kernel([n[:, 0] for n in totals]), "t int, ws double, w double")
            .groupBy("t").agg(F.sum("ws").alias("ws"), F.sum("w").alias("w")).collect())
    sums = {r["t"]: r["ws"] / r["w"] for r in rows if r["w"]}
    return [(sums.get(t) if len(moments[t]) >= 2 else None, len(moments[t])) for t in range(n_lab)]


def labelled_points(df: DataFrame, vec_col: str, label_col: str, path: str | None = None) -> DataFrame:
    """Rows collapsed to distinct ``(vector, label)``: ``pid, v, w, lab``, written once as a table."""
    pts = (df.select(F.col(vec_col).alias("v"), F.col(label_col).cast("int").alias("c"))
           .groupBy("v", "c").agg(F.count(F.lit(1)).alias("w"))
           .select(F.monotonically_increasing_id().alias("pid"), "v", "w", F.array("c").alias("lab")))
    return write_table(pts, path or run_dir(df.sparkSession, "labelled_points"))


def silhouette_of_labels(df: DataFrame, vec_col: str, label_col: str, metric: str) -> float:
    """Mean silhouette of a labelled table; fewer than two clusters is an error."""
    with scratch(df.sparkSession, "silhouette") as tmp:
        pts = labelled_points(df, vec_col, label_col, f"{tmp}/points")
        value, k = (squared_silhouettes(pts) if metric == "squared" else euclidean_silhouettes(pts, pts))[0][:2]
    if k < 2:
        raise ValueError(f"silhouette needs at least two clusters, found {k}")
    return value


SAMPLE_BUCKETS = 1 << 30


def sampled_euclidean_silhouette(df: DataFrame, vec_col: str, label_col: str, sample_cols,
                                 target_rows: int = 20_000) -> tuple[float, int]:
    """Euclidean silhouette averaged over a repeatable hash sample of anchor rows.

    Anchors are the rows whose hash of ``sample_cols`` falls below the
    sampling fraction, so the sample is the same on every run and
    partitioning; every anchor's ``a`` and ``b`` are exact sums over all
    points.  When the sample would hold every row the result is exact.
    """
    n = df.count()
    fraction = 1.0 if n <= target_rows else target_rows / n
    with scratch(df.sparkSession, "silhouette") as tmp:
        refs = anchors = labelled_points(df, vec_col, label_col, f"{tmp}/points")
        if fraction < 1.0:
            bucket = F.pmod(F.xxhash64(*[F.col(c) for c in sample_cols]), F.lit(SAMPLE_BUCKETS))
            sample = df.where(bucket < F.lit(int(fraction * SAMPLE_BUCKETS)))
            anchors = labelled_points(sample, vec_col, label_col, f"{tmp}/anchors")
        value, k, used = euclidean_silhouettes(anchors, refs)[0]
    if k < 2:
        raise ValueError(f"silhouette needs at least two clusters, found {k}")
    return value, used
