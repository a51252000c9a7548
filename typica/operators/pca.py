"""Centred, unscaled PCA with a variance cut-off.

The fit runs two distributed passes: ``Summarizer`` gives the column
means and row count, then Spark ML ``PCA`` computes the covariance of the
already centred vectors with a tree aggregation and decomposes the d x d
matrix on the driver (d up to a few thousand).  Scores are ``(x - mean)``
projected on the kept components, not whitened; ``PCAModel.transform``
does not centre, so projection is written as column arithmetic instead.

Component signs are made canonical: the largest-magnitude loading of each
component is positive (the first one on a tie).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.functions.vectors import project


def cutoff_rows(ratios, variance: float, min_ratio: float | None = None) -> list:
    """``(component, ratio, before, kept)``: kept while the share before it is below the target."""
    rows, before = [], 0.0
    for j, r in enumerate(ratios, start=1):
        if min_ratio is None or r > min_ratio:
            rows.append((j, float(r), float(before), bool(before < variance)))
        before += r
    return rows


CUTOFF_SCHEMA = "component int, variance_ratio double, before double, kept boolean"


def cutoff_frame(spark: SparkSession, ratios, variance: float, min_ratio: float | None = None) -> DataFrame:
    return spark.createDataFrame(cutoff_rows(ratios, variance, min_ratio), CUTOFF_SCHEMA)


@dataclass(frozen=True)
class PcaFit:
    mean: tuple            # d column means
    components: tuple      # fitted unit components, descending eigenvalue order
    ratios: tuple          # variance share of each fitted component
    variance: float        # cumulative target, e.g. 0.65
    n_rows: int
    kept_count: int | None = None   # fixed number of kept components, as for a loaded model

    @property
    def before(self) -> list:
        out, acc = [], 0.0
        for r in self.ratios:
            out.append(acc)
            acc += r
        return out

    @property
    def m(self) -> int:
        """Fewest components whose cumulative share reaches the target."""
        if self.kept_count is not None:
            return self.kept_count
        return sum(1 for b in self.before if b < self.variance)

    @property
    def kept(self) -> tuple:
        return self.components[: self.m]

    def transform(self, df: DataFrame, vec_col: str, out_col: str = "scores", keep=None) -> DataFrame:
        keep = [c for c in df.columns if c != vec_col] if keep is None else list(keep)
        return df.select(*keep, project(vec_col, self.mean, self.kept).alias(out_col))

    def scores_column(self, vec_col: str):
        return project(vec_col, self.mean, self.kept)

    def variance_frame(self, spark: SparkSession) -> DataFrame:
        rows, acc = [], 0.0
        for j, r in enumerate(self.ratios, start=1):
            acc += r
            rows.append((j, float(r), float(acc)))
        return spark.createDataFrame(rows, "component int, variance_ratio double, cumulative double")

    def cutoff_frame(self, spark: SparkSession, min_ratio: float | None = None) -> DataFrame:
        return cutoff_frame(spark, self.ratios, self.variance, min_ratio)

    def components_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(j, float(self.ratios[j - 1]), [float(x) for x in c], [float(x) for x in self.mean])
                for j, c in enumerate(self.kept, start=1)]
        return spark.createDataFrame(
            rows, "component int, variance_ratio double, loadings array<double>, center array<double>")


def canonical_sign(pc: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude element is positive."""
    pc = pc.copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def fit_pca(df: DataFrame, vec_col: str, variance: float = 0.65, max_components: int | None = None) -> PcaFit:
    """Fit PCA on an ``array<double>`` column; every row counts."""
    vec = df.select(array_to_vector(F.col(vec_col)).alias("x"))
    summary = vec.select(Summarizer.metrics("mean", "count").summary(F.col("x")).alias("s")).first()["s"]
    n = int(summary["count"])
    if n < 2:
        raise ValueError(f"PCA needs at least two rows, got {n}")
    mean = summary["mean"].toArray()
    d = len(mean)
    k = d if max_components is None else min(d, max_components)
    centred = df.select(array_to_vector(
        F.zip_with(F.col(vec_col), F.lit([float(x) for x in mean]), lambda x, m: x - m)).alias("x"))
    model = PCA(k=k, inputCol="x", outputCol="pca").fit(centred)
    pc = canonical_sign(model.pc.toArray())
    ratios = model.explainedVariance.toArray()
    if not np.all(np.isfinite(ratios)) or ratios.sum() <= 0:
        raise ValueError("the features have zero total variance; PCA is undefined")
    ratios = np.clip(ratios, 0.0, None)
    comps = tuple(tuple(float(x) for x in pc[:, j]) for j in range(pc.shape[1]))
    return PcaFit(tuple(float(x) for x in mean), comps, tuple(float(r) for r in ratios), variance, n)


def wide_variance_ratios(df: DataFrame, key_col: str, vec_col: str, iqr_factor: float | None = None) -> list:
    """Variance shares of a wide table with few rows, largest first.

    The d x d covariance and the n x n Gram matrix of the centred rows
    have the same non-zero eigenvalues, so only the small matrix is formed,
    whatever the width.  Values are transposed by a shuffle; each task
    repairs (with ``iqr_factor``) and centres its columns and adds up their share of the Gram matrix with
    NumPy, and the shares are summed row by row.  The driver decomposes the
    n x n matrix.
    """
    from typica.operators.kernels import gram_kernel, sum_rows

    keys = [r[0] for r in df.select(key_col).orderBy(key_col).collect()]
    n = len(keys)
    if n < 2:
        raise ValueError(f"PCA needs at least two rows, got {n}")
    index = df.sparkSession.createDataFrame([(k, i) for i, k in enumerate(keys)],
                                            f"{key_col} {df.schema[key_col].dataType.simpleString()}, r int")
    long = df.join(F.broadcast(index), key_col).select("r", F.posexplode(vec_col).alias("j", "x"))
    columns = (long.groupBy("j").agg(F.array_sort(F.collect_list(F.struct("r", "x"))).alias("rx"))
               .select(F.transform("rx", lambda e: e.getField("x").cast("double")).alias("x")))
    shares = columns.mapInPandas(gram_kernel(n, iqr_factor), "a int, g array<double>")
    g = np.zeros((n, n))
    for row in shares.groupBy("a").applyInPandas(sum_rows, "a int, g array<double>").collect():
        g[row["a"]] = row["g"]
    vals = np.clip(np.linalg.eigvalsh(g)[::-1], 0.0, None)
    total = vals.sum()
    if not np.isfinite(total) or total <= 0:
        raise ValueError("the features have zero total variance; PCA is undefined")
    return [float(v / total) for v in vals]
