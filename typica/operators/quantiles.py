"""Exact midpoint quartiles and approximate quartiles per feature.

Midpoint rule: with the n non-missing values of a feature sorted as
``x[0..n-1]`` and ``h = (n - 1) p``, the quantile is
``(x[floor h] + x[ceil h]) / 2``.  Spark's ``percentile`` interpolates
linearly and ``percentile_approx`` is approximate, so neither is used for
the answer directly.

Exact selection takes two steps over the long ``(feature, value)`` table,
the same at every size:

1. one ``groupBy(feature)`` with ``percentile_approx`` brackets every
   wanted rank between two values ``lo <= x[r] <= hi``; the sketch's rank
   error is ``n / accuracy``, so each bracket holds only a small slice of
   the rows;
2. one aggregation counts the rows below each bracket and each distinct
   value inside it.  The distinct values are sorted by range over all
   tasks; the counts of the earlier ranges tell where each range starts,
   so a running count inside the one range that holds a rank names the
   exact ``x[r]``.  No task ever sees a whole bracket, however many
   distinct values it has.

A bracket that misses its rank (possible only if the sketch's guarantee
fails) is widened tenfold until it holds it, so the result is always exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typica.session import scratch, write_table

PROBS = (0.25, 0.5, 0.75)
DEFAULT_ACCURACY = 10_000
_SLACK = 3.0


@dataclass(frozen=True)
class Quartiles:
    feature: object
    n: int
    q1: float | None
    median: float | None
    q3: float | None


def long_values(df: DataFrame, features) -> DataFrame:
    """``(feature, value)`` for every non-missing value of the given columns.

    NaN counts as missing, so that comparisons behave as on nulls.
    """
    kv = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features]))
    out = df.select(kv.alias("kv")).select("kv.feature", "kv.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def long_array_values(df: DataFrame, col: str) -> DataFrame:
    """``(feature, value)`` with feature the 0-based position in an array column."""
    out = df.select(F.posexplode(col).alias("feature", "value"))
    out = out.select(F.col("feature").cast("int").alias("feature"),
                     F.col("value").cast("double").alias("value"))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _ranks(n: int, p: float) -> tuple[int, int]:
    h = (n - 1) * p
    return int(math.floor(h)), int(math.ceil(h))


def exact_quartiles(long: DataFrame, accuracy: int = DEFAULT_ACCURACY,
                    features=None) -> dict:
    """Exact midpoint Q1, median and Q3 per feature of a long table.

    Returns ``{feature: Quartiles}``.  Features listed in ``features`` but
    without any value get ``n = 0`` and null quartiles.
    """
    slack, counts, found = _SLACK / accuracy, {}, {}
    pending = long
    while True:
        seen, brackets = _brackets(pending, accuracy, slack)
        counts |= seen
        brackets = {key: ends for key, ends in brackets.items() if key not in found}
        if not brackets:
            break
        found |= _select_in_brackets(long, brackets, counts)
        missed = sorted({feature for feature, q in brackets if (feature, q) not in found})
        if not missed:
            break
        slack *= 10
        pending = long.where(F.col("feature").isin(missed))

    out = {}
    for feat in (features if features is not None else sorted(counts)):
        n = counts.get(feat, 0)
        if n == 0:
            out[feat] = Quartiles(feat, 0, None, None, None)
        else:
            out[feat] = Quartiles(feat, n, found[(feat, 0)], found[(feat, 1)], found[(feat, 2)])
    return out


def _brackets(long: DataFrame, accuracy: int, slack: float) -> tuple[dict, dict]:
    """Values per feature, and per (feature, q) two values between which the quartile lies."""
    probs = [min(1.0, max(0.0, p + side)) for p in PROBS for side in (-slack, slack)]
    rows = (long.groupBy("feature")
            .agg(F.count("value").alias("n"), F.percentile_approx("value", probs, accuracy).alias("ends"))
            .collect())
    return ({r["feature"]: int(r["n"]) for r in rows},
            {(r["feature"], q): tuple(r["ends"][2 * q:2 * q + 2]) for r in rows for q in range(len(PROBS))})


def _select_in_brackets(long: DataFrame, brackets: dict, counts: dict) -> dict:
    """The exact quartile of each (feature, q) whose bracket holds its ranks; others are left out."""
    spark = long.sparkSession
    rows = [(feat, q, lo, hi, *_ranks(counts[feat], PROBS[q])) for (feat, q), (lo, hi) in brackets.items()]
    table = spark.createDataFrame(
        rows, f"feature {long.schema['feature'].dataType.simpleString()}, q int, lo double, hi double, r0 bigint, r1 bigint")
    group = ["feature", "q"]
    counted = (long.join(F.broadcast(table), "feature").where(F.col("value") <= F.col("hi"))
               .groupBy(*group, F.when(F.col("value") >= F.col("lo"), F.col("value")).alias("v"))   # null: below the bracket
               .agg(F.count(F.lit(1)).alias("c")))
    with scratch(spark, "quartiles") as tmp:
        ranges = write_table(counted.repartitionByRange(*group, F.col("v").asc_nulls_first())
                             .withColumn("part", F.spark_partition_id()), f"{tmp}/ranges")
        earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        starts = (ranges.groupBy(*group, "part").agg(F.sum("c").alias("size"))
                  .withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
                  .join(table.select(*group, "r0", "r1"), group)
                  .where((F.col("start") <= F.col("r1")) & (F.col("start") + F.col("size") > F.col("r0"))))
        running = Window.partitionBy(*group, "part").orderBy(F.col("v").asc_nulls_first()) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        upto = F.col("start") + F.sum("c").over(running)
        picked = (ranges.join(starts, [*group, "part"]).withColumn("upto", upto).groupBy(*group)
                  .agg(F.max(F.col("v").isNull() & (F.col("upto") > F.col("r0"))).alias("below"),
                       F.min(F.when(F.col("upto") > F.col("r0"), F.col("v"))).alias("x0"),
                       F.min(F.when(F.col("upto") > F.col("r1"), F.col("v"))).alias("x1"))
                  .collect())
    return {(r["feature"], r["q"]): (r["x0"] + r["x1"]) / 2.0 for r in picked
            if not r["below"] and r["x0"] is not None and r["x1"] is not None}


def quartiles_frame(spark: SparkSession, stats: dict, feature_type: str = "string",
                    feature_name: str = "feature") -> DataFrame:
    rows = [(s.feature, s.n, s.q1, s.median, s.q3) for s in stats.values()]
    return spark.createDataFrame(
        rows, f"{feature_name} {feature_type}, n bigint, q1 double, median double, q3 double")


def approx_quartiles(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles within ``1 / accuracy`` of n in rank, one sketch per feature.

    ``percentile_approx`` returns values of the column and keeps a bounded
    summary per group, so the cost does not grow with distinct values.
    """
    return (long.groupBy("feature")
            .agg(F.count("value").alias("n"),
                 F.percentile_approx("value", list(PROBS), accuracy).alias("qs"))
            .select("feature", "n",
                    F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3")))
