"""Leading principal components of a sparse matrix that is both long and wide.

The matrix is a table of its entries ``(row, col, x)``, one per cell that isn't zero.  Neither a
column-by-column nor a row-by-row matrix is ever formed: a random block of ``width`` directions is
multiplied by the centred matrix and its transpose again and again (randomised subspace iteration,
Halko, Martinsson and Tropp 2011) until the leading variances stand still.

* Both products are a join of the entries with one short array per column or row, then a sum with
  map-side partial aggregation.  The entries stay sparse: centring subtracts one small array.
* After each round the block is a written table, one row per column of the matrix.  The driver
  only sees ``width`` x ``width`` numbers, with which the next round makes it orthonormal.
* The first directions are signs taken from a hash of the column, so a fit can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typica.operators.kernels import block_products_kernel, turned_kernel
from typica.session import scratch, write_table

#: Variances below this share of the largest one can't be told from rounding.
ROUNDING = 1e-6


@dataclass(frozen=True)
class SparseComponents:
    ratios: tuple          # share of the total variance of each leading component, largest first
    loadings: DataFrame    # ``col, q``: each column's loading on every component
    offset: tuple          # the column means' score on every component


def _summed(x: Column, block: str, width: int) -> list:
    return [F.sum(x * F.col(block)[i]).alias(f"s{i}") for i in range(width)]


def _products(entries: DataFrame, factors: DataFrame, on: str, by: str, width: int, minus=None) -> DataFrame:
    """``by, q``: for every ``by``, the sum of its entries times the array ``q`` of their ``on``, less ``minus``."""
    sums = entries.join(factors.select(on, "q"), on).groupBy(by).agg(*_summed(F.col("x"), "q", width))
    less = np.zeros(width) if minus is None else minus
    return sums.select(by, F.array(*[F.col(f"s{i}") - F.lit(float(less[i])) for i in range(width)]).alias("q"))


def sparse_scores(entries: DataFrame, fit: SparseComponents) -> DataFrame:
    """``row, scores``: every row of the matrix on the fitted components."""
    return _products(entries, fit.loadings, "col", "row", len(fit.ratios), fit.offset).withColumnRenamed("q", "scores")


def fit_sparse_pca(entries: DataFrame, out_dir: str, components: int = 10, width: int = 64,
                   tolerance: float = 1e-7, max_rounds: int = 200) -> SparseComponents:
    """Fit the leading components of the centred, unscaled matrix; its loadings are written to ``out_dir``.

    Every row and column of the matrix needs at least one entry, and no cell may have two.  Rounds end when no
    leading variance moved by more than ``tolerance`` of itself.  ``width`` directions are followed, more than are
    asked for: the more, the fewer rounds.  Components without variance are left out.  A matrix of equal rows, or
    without rows, is an error, and so is one whose variances still move after ``max_rounds``.
    """
    spark, width = entries.sparkSession, max(width, components)
    n = entries.select("row").distinct().count()
    with scratch(spark, "sparse-pca") as tmp:
        start = F.transform(F.sequence(F.lit(1), F.lit(width)),
                            lambda i: F.when(F.xxhash64("col", i) % 2 == 0, 1.0).otherwise(-1.0))
        columns = entries.groupBy("col").agg((F.sum("x") / F.lit(max(n, 1))).alias("mean"), F.sum(F.col("x") * F.col("x")).alias("squares"))
        columns = write_table(columns.withColumn("q", start), f"{tmp}/columns")
        total = columns.agg(F.sum(F.col("squares") - n * F.col("mean") * F.col("mean"))).first()[0]
        if not total or total <= 1e-12 * n:
            raise ValueError("the matrix has zero total variance; PCA is undefined")
        means, block = columns.select("col", "mean"), columns.select("col", "mean", "q")
        turn, before, (_, offset) = np.eye(width), None, _block_products(block, width)
        for at in range(max_rounds):
            width = turn.shape[1]
            rows = _products(entries, _turned(block, turn), "col", "row", width, offset @ turn)
            block = write_table(_products(entries, rows, "row", "col", width).join(means, "col"), f"{tmp}/block-{at}")
            gram, offset = _block_products(block, width)
            squares, turn = np.linalg.eigh(gram)
            squares, turn = squares[::-1], turn[:, ::-1]
            kept = squares > squares[0] * ROUNDING ** 2
            variances, turn = np.sqrt(squares[kept]), turn[:, kept] / np.sqrt(squares[kept])
            leading = variances[:components]
            if at > 1 and len(before) == len(leading) and np.all(np.abs(leading - before) <= tolerance * leading):
                break
            before = leading
        else:
            raise RuntimeError(f"leading variances still move after {max_rounds} rounds; follow more directions than {width}")
        turn = turn[:, :len(leading)]
        loadings = write_table(_turned(block, turn), out_dir)
    return SparseComponents(tuple(float(v / total) for v in leading), loadings, tuple(float(x) for x in offset @ turn))


def _turned(block: DataFrame, turn: np.ndarray) -> DataFrame:
    """``col, q`` with every array multiplied by the matrix ``turn``."""
    kept = block.select("col", "q")
    return kept.mapInPandas(turned_kernel(turn), kept.schema)


def _block_products(block: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's products with itself and with the column means."""
    parts = block.select("mean", "q").mapInPandas(block_products_kernel(width), "i int, g array<double>")
    sums = parts.groupBy("i").agg(*_summed(F.lit(1.0), "g", width)).collect()
    out = np.zeros((width + 1, width))
    for row in sums:
        out[row["i"]] = row[1:]
    return out[:width], out[width]
