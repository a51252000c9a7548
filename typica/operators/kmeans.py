"""k-means: a repeatable DataFrame implementation and the Spark ML fits.

Repeatable k-means gives the same centres however the data is
partitioned:

* points are first collapsed to distinct vectors with a weight (count
  data repeats heavily), and that table is checkpointed to the shared
  folder, which also cuts the lineage for the many passes that follow;
* seeding is farthest-first (Gonzalez 1985): the point nearest the mean,
  then repeatedly the point farthest from its nearest chosen centre, ties
  to the lexicographically smallest vector.  Each step is one ``min``
  aggregation over a struct, so ties break identically on every run;
* Lloyd iterations run for every candidate k in the same pass: a NumPy
  kernel scores each Arrow batch against all current centres and emits
  partial sums per (k, cluster), and one ``groupBy`` adds them up, so a
  sweep over k = 2..9 reads the points once per iteration rather than
  once per k and iteration.  Points that can't change for the next passes
  are summed once and not read by them.  A k stops when no
  assignment changed; an empty cluster keeps its centre;
* final centres are numbered by lexicographic order.

Only the k centres travel to the driver after each pass.
"""

from __future__ import annotations

import math
import secrets
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.functions.vectors import nearest
from typica.operators.kernels import cost_kernel, draw_kernel, farthest_kernel, label_kernel, lloyd_kernel, lloyd_schema, unsettled_kernel
from typica.session import run_dir, write_table


@dataclass(frozen=True)
class Clustering:
    k: int
    centers: tuple                 # sorted lexicographically; index = cluster id
    iterations: int = 0
    converged: bool = True
    extra: dict = field(default_factory=dict, compare=False)

    def nearest(self, v) -> Column:
        return nearest(v, self.centers)

    def label(self, v) -> Column:
        return self.nearest(v).getField("c")

    def centers_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, [float(x) for x in c]) for i, c in enumerate(self.centers)]
        return spark.createDataFrame(rows, "cluster int, center array<double>")


def weighted_points(df: DataFrame, vec_col: str, path: str | None = None) -> DataFrame:
    """Distinct vectors with their row counts: ``(pid, v, w)``, written once as a table.

    ``pid`` is a stable id, fixed by the write.  Without ``path`` the table
    goes to a fresh folder below the shared folder.
    """
    spark = df.sparkSession
    pts = (df.select(F.col(vec_col).alias("v"))
           .groupBy("v").agg(F.count(F.lit(1)).alias("w"))
           .select(F.monotonically_increasing_id().alias("pid"), "v", "w"))
    return write_table(pts, path or run_dir(spark, "points"))


def point_summary(points: DataFrame) -> tuple[int, int, list]:
    """Number of distinct points, dimension, and the weighted mean."""
    first = points.select(F.size("v").alias("m")).first()
    if first is None:
        raise ValueError("no points to cluster")
    m = int(first["m"])
    row = points.agg(F.count(F.lit(1)).alias("D"), F.sum("w").alias("W"),
                     *[F.sum(F.col("v")[i] * F.col("w")).alias(f"s{i}") for i in range(m)]).first()
    mean = [row[f"s{i}"] / row["W"] for i in range(m)]
    return int(row["D"]), m, mean


def _next_seed(points: DataFrame, seeds: list, mean: list):
    """Best candidate over all partitions: smallest ``d``, then smallest vector."""
    best = (points.select("v").mapInPandas(farthest_kernel(seeds, None if seeds else mean),
                                           "d double, v array<double>")
            .agg(F.min(F.struct("d", "v")).alias("b")).first()["b"])
    return None if best is None else (best["d"], list(best["v"]))


def farthest_first_seeds(points: DataFrame, k_max: int, mean: list) -> list:
    """Up to ``k_max`` seeds; fewer only when there are fewer distinct points.

    Each step is one pass: a NumPy kernel proposes one candidate per
    partition and a ``min`` over those candidates picks the seed.
    """
    first = _next_seed(points, [], mean)
    if first is None:
        return []
    seeds = [first[1]]
    while len(seeds) < k_max:
        best = _next_seed(points, seeds, mean)
        if best is None or best[0] == 0:
            break
        seeds.append(best[1])
    return seeds


def _summed(points: DataFrame, kernel, m: int) -> dict:
    """What a Lloyd kernel sums over all points: ``{(number, cluster): [weight, changed weight, *coordinate sums]}``."""
    sums = ["n", "changed", *[f"s{i}" for i in range(m)]]
    rows = (points.select("v", "w").mapInArrow(kernel, lloyd_schema(m))
            .groupBy("k", "c").agg(*[F.sum(x).alias(x) for x in sums]).collect())
    return {(r["k"], r["c"]): [r[x] for x in sums] for r in rows}


def _moved(before: list, after: list) -> float:
    """How far the centre that moved farthest did."""
    return max(math.dist(a, b) for a, b in zip(before, after))


SETTLE_EVERY = 10


def lloyd(points: DataFrame, seeds_by_k: dict, max_iter: int, m: int) -> dict:
    """Lloyd iterations for several numbered sets of seeds at once, such as one per k; returns ``{number: Clustering}``.

    Each pass is one ``mapInArrow`` over the points, emitting per
    partition and (k, cluster) the weight, the changed weight and the
    weighted coordinate sums, and one ``groupBy`` that adds them up.

    Late passes move the centres little, and only points about as near to
    another centre as to their own can change.  Every ``SETTLE_EVERY``
    passes the others are summed once, and the passes that follow read
    only the points left.  As soon as a centre has moved farther than was
    allowed for, all points are read again, so the result is the same.
    """
    state = {k: {"c": [list(s) for s in seeds], "prev": None, "i": 1} for k, seeds in seeds_by_k.items()}
    done, passes = {}, 0
    left, settled, start, reach = points, {}, {}, {}
    try:
        while state:
            passes += 1
            again = passes % SETTLE_EVERY == 0
            if left is not points and (again or any(_moved(start[k], st["c"]) > reach[k] for k, st in state.items())):
                left.unpersist()
                left, settled = points, {}
            if again:
                start = {k: st["c"] for k, st in state.items()}
                reach = {k: 1.5 * SETTLE_EVERY * _moved(st["prev"], st["c"]) for k, st in state.items()}
                settled = _summed(points, lloyd_kernel([(k, c, None) for k, c in start.items()], m, reach), m)
                left = points.select("v", "w").mapInArrow(unsettled_kernel(start, reach, m), "v array<double>, w long").persist()
            stats = _summed(left, lloyd_kernel([(k, st["c"], st["prev"]) for k, st in state.items()], m), m)
            for k in list(state):
                st = state[k]
                changed = sum(stats[k, j][1] for j in range(len(st["c"])) if (k, j) in stats)
                converged = st["prev"] is not None and changed == 0
                if converged or st["i"] > max_iter:
                    centers = tuple(sorted(tuple(float(x) for x in c) for c in st["c"]))
                    done[k] = Clustering(len(centers), centers, iterations=st["i"] - 1, converged=converged)
                    del state[k]
                    continue
                new_c = []
                for j, old in enumerate(st["c"]):
                    parts = [part[k, j] for part in (settled, stats) if (k, j) in part]
                    n, _, *sums = [sum(x) for x in zip(*parts)] or [0, 0]
                    new_c.append([x / n for x in sums] if n > 0 else old)
                st["prev"], st["c"], st["i"] = st["c"], new_c, st["i"] + 1
    finally:
        if left is not points:
            left.unpersist()
    return done


def label_points(points: DataFrame, clusterings: list) -> DataFrame:
    """Points with ``lab``: the label under each clustering, in list order."""
    kernel = label_kernel([c.centers for c in clusterings])
    return points.select("pid", "v", "w").mapInPandas(
        kernel, "pid long, v array<double>, w long, lab array<int>")


def repeatable_kmeans(points: DataFrame, ks, max_iter: int = 20, strict: bool = True) -> dict:
    """Repeatable k-means for each k in ``ks`` over weighted points.

    With ``strict`` a k above the number of distinct points raises; without
    it, every k not below the number of distinct points is skipped.
    """
    ks = sorted(set(int(k) for k in ks))
    n_distinct, m, mean = point_summary(points)
    if strict:
        too_big = [k for k in ks if k > n_distinct]
        if too_big:
            raise ValueError(f"k={too_big[0]} needs at least {too_big[0]} distinct points, "
                             f"found {n_distinct}")
        usable = ks
    else:
        usable = [k for k in ks if k < n_distinct]
    if not usable:
        return {}
    seeds = farthest_first_seeds(points, max(usable), mean)
    return lloyd(points, {k: seeds[:k] for k in usable}, max_iter, m)


def plusplus_seeds(points: DataFrame, k: int, runs: int, seed: int) -> list:
    """``runs`` independent k-means++ seedings; each further seed of all runs takes one pass over the points."""
    seeds: list = [[] for _ in range(runs)]
    for step in range(k):
        drawn = (points.select("v", "w").mapInPandas(draw_kernel(seeds, seed + step), "run int, key double, v array<double>")
                 .groupBy("run").agg(F.min(F.struct("key", "v")).alias("b")).collect())
        if len(drawn) < runs:
            raise ValueError(f"k={k} needs at least {k} distinct points, found {step}")
        for row in drawn:
            seeds[row["run"]].append(list(row["b"]["v"]))
    return seeds


def kmeans_restarts(points: DataFrame, k: int, runs: int = 10, max_iter: int = 300, seed: int | None = None) -> list:
    """Ordinary k-means from ``runs`` random k-means++ seedings; ``extra["cost"]`` is each fit's cost over all points.

    All runs share every pass over the weighted points.  Without ``seed`` each call draws anew.
    Fewer than k distinct points are an error.
    """
    seed = secrets.randbits(62) if seed is None else seed
    seeds = plusplus_seeds(points, k, runs, seed)
    fits = lloyd(points, dict(enumerate(seeds)), max_iter, len(seeds[0][0]))
    fits = [fits[run] for run in range(runs)]
    costs = dict(points.select("v", "w").mapInPandas(cost_kernel([f.centers for f in fits]), "t int, cost double")
                 .groupBy("t").agg(F.sum("cost")).collect())
    return [replace(fit, extra={"cost": float(costs[run])}) for run, fit in enumerate(fits)]


def cluster_sizes(points: DataFrame, clusterings: dict) -> dict:
    """``{k: {cluster: weight}}`` under each clustering's final numbering."""
    keys = list(clusterings)
    labelled = label_points(points, [clusterings[k] for k in keys])
    rows = (labelled.select("w", F.posexplode("lab").alias("t", "c"))
            .groupBy("t", "c").agg(F.sum("w").alias("n")).collect())
    out: dict = {k: {} for k in keys}
    for r in rows:
        out[keys[r["t"]]][r["c"]] = int(r["n"])
    return out


def sizes_frame(spark: SparkSession, clustering: Clustering, sizes: dict) -> DataFrame:
    rows = [(i, [float(x) for x in c], int(sizes.get(i, 0))) for i, c in enumerate(clustering.centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint")


def spark_kmeans(df: DataFrame, vec_col: str, k: int, seed: int = 1, max_iter: int = 20,
                 n_init: int = 1, tol: float = 1e-4) -> Clustering:
    """Spark ML k-means with its parallel k-means++ (k-means||) seeding.

    With ``n_init > 1`` the fit is repeated with seeds ``seed, seed + 1, ...``
    and the lowest training cost wins, as restarts of k-means++ do.
    Centres are renumbered in lexicographic order.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = df.select(array_to_vector(F.col(vec_col)).alias("features")).persist()
    try:
        best = None
        for s in range(seed, seed + n_init):
            model = KMeans(k=k, seed=s, maxIter=max_iter, tol=tol, featuresCol="features",
                           initMode="k-means||").fit(data)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
        cost, model = best
        centers = tuple(sorted(tuple(float(x) for x in c) for c in model.clusterCenters()))
        return Clustering(k, centers, iterations=model.summary.numIter, converged=True,
                          extra={"training_cost": float(cost)})
    finally:
        data.unpersist()
