"""IQR fences, outlier flags, median repair and median fill.

Statistics come from one pass over the unrepaired data (Tukey fences:
``q1 - 1.5 iqr`` and ``q3 + 1.5 iqr`` from midpoint quartiles).  A value
strictly outside its fences is replaced by the column median, never
clipped or dropped; a value on a fence stays.  With zero IQR every value
off the median is replaced.  The fitted statistics are d numbers per
kind, so they are inlined into the repair expressions as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.operators.grouped import grouped_quartiles, join_group
from typica.operators.quantiles import (
    DEFAULT_ACCURACY, exact_quartiles, long_values)
from typica.session import write_table


@dataclass(frozen=True)
class FeatureStats:
    feature: object
    n: int
    q1: float | None
    median: float | None
    q3: float | None
    iqr: float | None
    lower: float | None
    upper: float | None


STATS_SCHEMA = ("feature {ftype}, n bigint, q1 double, median double, q3 double, "
                "iqr double, lower double, upper double")


@dataclass(frozen=True)
class Fences:
    """Per-feature fences and medians fitted on a table."""

    features: tuple
    stats: tuple  # FeatureStats, aligned with features
    factor: float = 1.5

    def by_feature(self) -> dict:
        return dict(zip(self.features, self.stats))

    def frame(self, spark: SparkSession, feature_type: str = "string") -> DataFrame:
        rows = [(s.feature, s.n, s.q1, s.median, s.q3, s.iqr, s.lower, s.upper) for s in self.stats]
        return spark.createDataFrame(rows, STATS_SCHEMA.format(ftype=feature_type))

    def flag(self, feature: str) -> Column:
        s = self.by_feature()[feature]
        x = _clean(F.col(feature))
        if s.lower is None:
            return F.lit(False)
        return F.coalesce((x < F.lit(s.lower)) | (x > F.lit(s.upper)), F.lit(False))

    def repaired(self, feature: str) -> Column:
        s = self.by_feature()[feature]
        x = _clean(F.col(feature))
        if s.lower is None:
            return x
        out = (x < F.lit(s.lower)) | (x > F.lit(s.upper))
        return F.when(out, F.lit(s.median)).otherwise(x)

    def filled(self, feature: str, col: Column | None = None) -> Column:
        s = self.by_feature()[feature]
        x = _clean(F.col(feature)) if col is None else col
        if s.median is None:
            raise ValueError(f"feature {feature!r} has no value to take a median from")
        return F.coalesce(x, F.lit(s.median))

    def flags(self, df: DataFrame, keys) -> DataFrame:
        flags = [self.flag(f).alias(f"flag_{f}") for f in self.features]
        n = sum((F.col(f"flag_{f}").cast("int") for f in self.features), F.lit(0))
        return df.select(*keys, *flags).withColumn("n_flags", n.cast("int"))

    def repair(self, df: DataFrame, keys) -> DataFrame:
        return df.select(*keys, *[self.repaired(f).alias(f) for f in self.features])

    def _filled_as(self, feature: str, col: Column, on_missing: str) -> Column:
        if on_missing == "median":
            return self.filled(feature, col)
        if on_missing == "zero":
            return F.coalesce(col, F.lit(0.0))
        if on_missing == "error":
            bad = F.raise_error(F.lit(f"feature {feature!r} has a missing value")).cast("double")
            return F.when(col.isNull(), bad).otherwise(col)
        raise ValueError(f"on_missing must be 'median', 'zero' or 'error', not {on_missing!r}")

    def repair_and_fill(self, df: DataFrame, keys, on_missing: str = "median") -> DataFrame:
        """Repair outliers, then fill nulls with the median, with zero, or fail on any null."""
        return df.select(*keys, *[self._filled_as(f, self.repaired(f), on_missing).alias(f)
                                  for f in self.features])

    def fill_missing(self, df: DataFrame, keys, on_missing: str = "median") -> DataFrame:
        """Fill nulls without repairing outliers, as for rows being scored."""
        return df.select(*keys, *[self._filled_as(f, _clean(F.col(f)), on_missing).alias(f)
                                  for f in self.features])

    def fill(self, df: DataFrame, keys) -> DataFrame:
        return df.select(*keys, *[self.filled(f).alias(f) for f in self.features])


def _clean(x: Column) -> Column:
    x = x.cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def fences_from_quartiles(features, quartiles: dict, factor: float = 1.5) -> Fences:
    stats = []
    for f in features:
        q = quartiles[f]
        if q.n == 0:
            stats.append(FeatureStats(f, 0, None, None, None, None, None, None))
            continue
        iqr = q.q3 - q.q1
        stats.append(FeatureStats(f, q.n, q.q1, q.median, q.q3, iqr,
                                  q.q1 - factor * iqr, q.q3 + factor * iqr))
    return Fences(tuple(features), tuple(stats), factor)


def fit_fences(df: DataFrame, features, factor: float = 1.5,
               accuracy: int = DEFAULT_ACCURACY) -> Fences:
    """Midpoint quartiles, fences and medians of each feature column."""
    quartiles = exact_quartiles(long_values(df, features), accuracy, features=list(features))
    return fences_from_quartiles(features, quartiles, factor)


# fences of every group ------------------------------------------------------------

def fit_group_fences(df: DataFrame, key: str, features, path: str, scratch_dir: str, factor: float = 1.5) -> DataFrame:
    """Median and fences per feature within each group of ``key``, written to ``path``.

    One row per group with a value: the key, ``n`` (values of its fullest
    feature) and ``fences``, a struct with ``median, lower, upper`` per feature.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), _clean(F.col(f)).alias("value")) for f in features])
    long = df.select(key, F.inline(values)).where(F.col("value").isNotNull())
    margin = F.lit(float(factor)) * (F.col("q3") - F.col("q1"))
    fence = F.struct("median", (F.col("q1") - margin).alias("lower"), (F.col("q3") + margin).alias("upper"))
    each = [F.max(F.when(F.col("feature") == f, fence)).alias(f) for f in features]
    found = grouped_quartiles(long, [key, "feature"], scratch_dir).groupBy(key).agg(F.max("n").alias("n"), *each)
    return write_table(found.select(key, "n", F.struct(*features).alias("fences")), path)


def group_outliers(df: DataFrame, fences: DataFrame, key: str, keys, features) -> DataFrame:
    """One row per value strictly outside its own group's fences: ``keys, feature, value, median, lower, upper``.

    Rows with a null ``key`` belong to no group and are never flagged.
    """
    joined = join_group(df.select(*keys, F.struct(*[_clean(F.col(f)).alias(f) for f in features]).alias("values")), fences, key, "n")
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col("values")[f].alias("value"), F.col("fences")[f].alias("fence")) for f in features])
    outside = F.filter(values, lambda x: (x["value"] < x["fence"]["lower"]) | (x["value"] > x["fence"]["upper"]))
    return joined.select(*keys, F.inline(outside)).select(*keys, "feature", "value", "fence.*")


def repair_groups(df: DataFrame, fences: DataFrame, key: str, features) -> DataFrame:
    """Each row's ``key`` and complete vector ``v``, repaired and filled by its own group's fences and medians.

    A feature without any value in a group is 0 there.  Groups without any value at all have no rows.
    """
    def usable(f: str) -> Column:
        x, fence = F.col("values")[f], F.col("fences")[f]
        inside = F.when((x < fence["lower"]) | (x > fence["upper"]), fence["median"]).otherwise(x)
        return F.coalesce(inside, fence["median"], F.lit(0.0))

    joined = join_group(df.select(key, F.struct(*[_clean(F.col(f)).alias(f) for f in features]).alias("values")), fences, key, "n")
    return joined.select(key, F.array(*[usable(f) for f in features]).alias("v"))
