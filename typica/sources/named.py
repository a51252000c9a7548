"""Tables addressed by namespace and name in the session's catalog.

A wide-column scan returns each row as its key and a map from column to
value, all as stored bytes.  Such a table already holds one row per key
and its current cells only, so its matrix is a projection: no cell is
shuffled.  Profile cells are appended to a named cell table under a newer
version, which is how a wide-column store takes new values: readers see
the newest cell of every coordinate, and nothing stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.functions.cells import counter_reason, counter_value, text
from typica.sources.cells import as_cell_table, next_version


def table_name(namespace: str, name: str) -> str:
    """Quoted name of a table; neither part is read as SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in (namespace, name))


def read_named(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The table of that name, in whatever format it is stored; a missing one is an error that names it."""
    full = table_name(namespace, name)
    if not spark.catalog.tableExists(full):
        raise ValueError(f"there is no table {name!r} in namespace {namespace!r}")
    return spark.table(full)


def map_qualifiers(rows: DataFrame, family: str = "c", cells: str = "cells") -> list:
    """Distinct qualifiers of a family over all rows, sorted: the columns of its matrix."""
    prefix = f"{family}:"
    columns = rows.select(F.explode(F.map_keys(cells)).alias("column")).select(text("column").alias("column")).distinct()
    found = columns.where(F.col("column").startswith(prefix)).collect()
    return sorted(r["column"][len(prefix):] for r in found)


def maps_to_matrix(rows: DataFrame, family: str = "c", names: list | None = None, key: str = "row_key",
                   cells: str = "cells") -> DataFrame:
    """One row per row key with a cell in ``family``, one bigint column per qualifier.

    An absent cell and a value that is no valid integer are null, as in
    ``typica.sources.cells.cells_to_matrix``.  A null map has no cells.
    """
    names = map_qualifiers(rows, family, cells) if names is None else names
    in_family = F.exists(F.map_keys(cells), lambda column: text(column).startswith(f"{family}:"))
    values = [F.try_element_at(F.col(cells), F.encode(F.lit(f"{family}:{name}"), "UTF-8")).alias(f"v{i}") for i, name in enumerate(names)]
    raw = rows.where(in_family).select(text(key).alias("row_key"), *values)
    return raw.select("row_key", *[F.when(counter_reason(f"v{i}").isNull(), counter_value(f"v{i}")).alias(name) for i, name in enumerate(names)])


def named_matrix(spark: SparkSession, namespace: str, name: str, family: str = "c") -> DataFrame:
    """Counter matrix of a named table whose rows map columns to values."""
    return maps_to_matrix(read_named(spark, namespace, name), family)


def append_cells(spark: SparkSession, namespace: str, name: str, cells: DataFrame) -> int:
    """Upsert text cells ``row_key, column, value`` into a named cell table; returns their version.

    They get a version newer than all stored ones, so they replace the
    same coordinates, and every other cell stays as it is.
    """
    stored = read_named(spark, namespace, name)
    version = next_version(stored)
    new = as_cell_table(cells.withColumn("version", F.lit(version))).select(*stored.columns)
    new.write.insertInto(table_name(namespace, name))
    return version
