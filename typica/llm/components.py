"""Connected components of a link table by alternating star contraction.

Each pass hangs every node's larger neighbours, then its smaller ones, on the smallest node it
knows.  Only aggregations with map-side partial minima and merge joins are used, so a node with very
many links is never held in memory and no links are brought to the driver.  Every pass is written
to the shared folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typica.session import run_dir, write_table


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: columns ``node`` and ``root``, the smallest node of its component.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, loops and nulls don't matter.
    Nodes without links are absent, so an empty table gives an empty result.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    now = write_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a != b").distinct(), f"{folder}/0")
    state, step = _state(now), 0
    while state[0]:
        both = now.union(now.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(nearest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest.hint("merge"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        step += 1
        now = write_table(small.union(nearest).distinct(), f"{folder}/{step}")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
