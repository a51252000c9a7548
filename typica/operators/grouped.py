"""Exact quartiles of very many groups at once, and joins of rows to their group.

Nothing about a group passes through the driver, and no group needs to
fit into one task: values are counted, sorted by range over all tasks
together, and each range's place in its group follows from the sizes of
the ranges before it.  A group that holds a third of all rows is thereby
split over many tasks like any other run of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typica.operators.quantiles import PROBS
from typica.session import write_table

#: A key held by more than one in this many rows is joined by broadcast; fewer keys than this can be.
FREQUENT = 1000


def grouped_quartiles(long: DataFrame, groups: list, folder: str) -> DataFrame:
    """Midpoint quartiles of ``value`` per group: the group's columns, ``n, q1, median, q3``.

    ``long`` has no null or NaN values; rows with a null in a group column
    are left out.  The sorted counts are kept in ``folder`` and must stay
    there until the result has been read.
    """
    counted = long.dropna(subset=groups).groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("c"))
    ranges = write_table(counted.repartitionByRange(*groups, "value").withColumn("part", F.spark_partition_id()), f"{folder}/ranges")
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranges.groupBy(*groups, "part").agg(F.sum("c").alias("size"))
             .withColumns({"n": F.sum("size").over(whole), "start": F.coalesce(F.sum("size").over(earlier), F.lit(0))}))
    ranks = [side((F.col("n") - 1) * p).cast("bigint") for p in PROBS for side in (F.floor, F.ceil)]
    wanted = F.exists(F.array(*ranks), lambda r: (r >= F.col("start")) & (r < F.col("start") + F.col("size")))
    running = Window.partitionBy(*groups, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.join(sizes.where(wanted), [*groups, "part"]).withColumn("upto", F.col("start") + F.sum("c").over(running))
    found = placed.groupBy(*groups).agg(
        F.max("n").alias("n"), *[F.min(F.when(F.col("upto") > rank, F.col("value"))).alias(f"x{i}") for i, rank in enumerate(ranks)])
    return found.select(*groups, "n", *[((F.col(f"x{2 * q}") + F.col(f"x{2 * q + 1}")) / 2).alias(name)
                                        for q, name in enumerate(("q1", "median", "q3"))])


def join_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join every row to its group's single row; ``size`` is the group's number of rows and is dropped.

    Groups with many rows are broadcast, so their rows stay where they are.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * FREQUENT > total).drop(size))
    others = groups.where(F.col(size) * FREQUENT <= total).drop(size)
    return rows.join(large, key).union(rows.join(large, key, "left_anti").join(others, key))
