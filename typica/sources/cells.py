"""Wide-column cell tables: scan, decode, pivot, and profile storage.

A cell table has ``row_key, column, value`` as bytes plus a ``version``
(write time in milliseconds).  The current cell of a coordinate is the one
with the greatest version; exact repeats count once.  Profiles are stored
as seven text cells per profile row in family ``cluster_info``, keyed by
the row's position.  Writes never replace the table being read: a merge
is written as a new snapshot folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typica.functions.cells import counter_reason, counter_value, parse_center, text

CELL_SCHEMA = "row_key binary, column binary, value binary, version bigint"
PROFILE_FAMILY = "cluster_info"
PROFILE_QUALIFIERS = ["CLUSTER_ID", "MAX_DIST", "MIN_DIST", "MEAN_DIST",
                      "CLUSTER_CENTER", "CLUSTER_DENSITY", "THRESHOLD"]


def current_cells(cells: DataFrame, by_row: bool = False) -> DataFrame:
    """Greatest version per ``(row_key, column)``: ``row_key, column, value, version``.

    With ``by_row`` the cells are first hash-partitioned by row key alone,
    so a following per-row pivot reuses the partitioning instead of
    shuffling again.
    """
    src = cells.repartition("row_key") if by_row else cells
    return (src.groupBy("row_key", "column")
            .agg(F.max(F.struct("version", "value")).alias("cur"))
            .select("row_key", "column", F.col("cur.value").alias("value"), F.col("cur.version").alias("version")))


def family_cells(current: DataFrame, family: str) -> DataFrame:
    prefix = f"{family}:"
    return current.where(F.substring(text("column"), 1, len(prefix)) == F.lit(prefix))


def checked_counters(current: DataFrame, family: str = "c") -> DataFrame:
    """Counter cells with text keys, the parsed value and a failure reason."""
    cells = family_cells(current, family)
    return cells.select(text("row_key").alias("row_key"), text("column").alias("column"),
                        F.col("value").alias("raw"), "version",
                        counter_value("value").alias("parsed"), counter_reason("value").alias("reason"))


def decode_counters(current: DataFrame, family: str = "c") -> DataFrame:
    """Counter cells as ``row_key, column, value bigint``; any invalid value fails the job."""
    checked = checked_counters(current, family)
    bad = F.raise_error(F.concat(F.lit("invalid counter cell at row "), F.col("row_key"),
                                 F.lit(", column "), F.col("column"), F.lit(": "),
                                 F.coalesce(text("raw"), F.lit("null")), F.lit(" ("), F.col("reason"), F.lit(")")))
    value = F.when(F.col("reason").isNull(), F.col("parsed")).otherwise(bad.cast("bigint"))
    return checked.select("row_key", "column", value.alias("value"))


def quarantined_counters(current: DataFrame, family: str = "c") -> DataFrame:
    return (checked_counters(current, family).where(F.col("reason").isNotNull())
            .select("row_key", "column", F.col("raw").alias("value"), "version", "reason"))


def qualifiers(cells: DataFrame, family: str) -> list:
    """Distinct qualifiers of a family, sorted: the columns of its matrix."""
    prefix = f"{family}:"
    rows = cells.select(F.substr(text("column"), F.lit(len(prefix) + 1)).alias("q")).distinct().collect()
    return sorted(r["q"] for r in rows)


def cells_to_matrix(cells: DataFrame, family: str = "c", names: list | None = None) -> DataFrame:
    """One row per row key with a current cell in ``family``; one bigint column per qualifier.

    An invalid value counts as absent (null).  Cells of other families are
    dropped before the single shuffle, by text row key; choosing the
    current version and pivoting both reuse that partitioning.
    """
    fam = family_cells(cells, family)
    if names is None:
        names = qualifiers(fam, family)
    prefix = len(family) + 2
    keyed = fam.select(text("row_key").alias("row_key"),
                       F.substr(text("column"), F.lit(prefix)).alias("q"), "value", "version")
    cur = (keyed.repartition("row_key").groupBy("row_key", "q")
           .agg(F.max(F.struct("version", "value")).alias("cur"))
           .select("row_key", "q", F.col("cur.value").alias("value")))
    good = F.when(counter_reason("value").isNull(), counter_value("value"))
    cur = cur.select("row_key", "q", good.alias("v"))
    if not names:
        return cur.select("row_key").distinct()
    return cur.groupBy("row_key").agg(*[F.max(F.when(F.col("q") == n, F.col("v"))).alias(n) for n in names])


def split_row_key(matrix: DataFrame) -> DataFrame:
    """``<emp_id>#<YYYY-MM-DD>`` keys to ``emp_id`` and ``Date``; other keys give nulls."""
    pattern = r"^([0-9]+)#([0-9]{4}-[0-9]{2}-[0-9]{2})$"
    ok = F.col("row_key").rlike(pattern)
    return (matrix.withColumn("emp_id", F.when(ok, F.expr(f"try_cast(regexp_extract(row_key, '{pattern}', 1) as bigint)")))
            .withColumn("Date", F.when(ok, F.regexp_extract("row_key", pattern, 2))))


# profile storage -------------------------------------------------------------

def decode_profile_cells(cells: DataFrame, family: str = PROFILE_FAMILY) -> DataFrame:
    """One typed row per stored row key; a missing qualifier gives null."""
    cur = family_cells(current_cells(cells, by_row=True), family)
    prefix = len(family) + 2
    cur = cur.select(text("row_key").alias("row_key"),
                     F.substr(text("column"), F.lit(prefix)).alias("q"),
                     text("value").alias("value"), "version")
    wide = cur.groupBy("row_key").pivot("q", PROFILE_QUALIFIERS).agg(F.max("value"))
    versions = cur.groupBy("row_key").agg(F.max("version").alias("version"))
    typed = wide.select(
        "row_key",
        _num("CLUSTER_ID", "int").alias("cluster"),
        _num("MAX_DIST", "double").alias("max_dist"),
        _num("MIN_DIST", "double").alias("min_dist"),
        _num("MEAN_DIST", "double").alias("mean_dist"),
        parse_center(F.col("CLUSTER_CENTER")).alias("center"),
        _num("CLUSTER_DENSITY", "bigint").alias("density"),
        _num("THRESHOLD", "double").alias("threshold"))
    return typed.join(versions, "row_key")


def _num(col: str, ddl: str):
    return F.expr(f"try_cast(trim({col}) as {ddl})")


def profile_to_cells(profile: DataFrame, family: str = PROFILE_FAMILY, key_by: str = "position") -> DataFrame:
    """Seven text cells per profile row.

    Rows are keyed by their position in cluster order (``key_by="position"``,
    so a later, smaller profile overwrites the first rows of an earlier one)
    or by the cluster id (``key_by="cluster"``).  A profile has one row per
    cluster, so numbering it with a window over the whole (k-row) table is
    cheap.
    """
    if key_by == "cluster":
        pos = F.col("cluster").cast("string")
    elif key_by == "position":
        pos = (F.row_number().over(Window.orderBy("cluster")) - 1).cast("string")
    else:
        raise ValueError(f"key_by must be 'position' or 'cluster', not {key_by!r}")
    values = profile.select(
        pos.alias("row_key"),
        F.col("cluster").cast("string").alias("CLUSTER_ID"),
        F.col("max_dist").cast("string").alias("MAX_DIST"),
        F.col("min_dist").cast("string").alias("MIN_DIST"),
        F.col("mean_dist").cast("string").alias("MEAN_DIST"),
        F.to_json("center").alias("CLUSTER_CENTER"),
        F.col("density").cast("string").alias("CLUSTER_DENSITY"),
        F.col("threshold").cast("string").alias("THRESHOLD"))
    cells = values.unpivot("row_key", PROFILE_QUALIFIERS, "q", "value")
    return cells.select("row_key", F.concat(F.lit(f"{family}:"), F.col("q")).alias("column"), "value")


def current_text_cells(cells: DataFrame) -> DataFrame:
    cur = current_cells(cells)
    return cur.select(text("row_key").alias("row_key"), text("column").alias("column"),
                      text("value").alias("value"), "version")


def upsert_cells(stored: DataFrame, new: DataFrame, version: int) -> DataFrame:
    """New cells replace the same coordinate; every other stored cell stays."""
    old = current_text_cells(stored)
    kept = old.join(new.select("row_key", "column"), ["row_key", "column"], "left_anti")
    fresh = new.select("row_key", "column", "value", F.lit(int(version)).cast("bigint").alias("version"))
    return kept.unionByName(fresh)


def next_version(stored: DataFrame) -> int:
    """A version newer than every stored one and not older than now."""
    latest = stored.agg(F.max("version")).first()[0]
    now = int(time.time() * 1000)
    return max(now, (latest or 0) + 1)


def as_cell_table(text_cells: DataFrame) -> DataFrame:
    return text_cells.select(F.encode("row_key", "UTF-8").alias("row_key"),
                             F.encode("column", "UTF-8").alias("column"),
                             F.encode("value", "UTF-8").alias("value"),
                             F.col("version").cast("bigint").alias("version"))


def write_snapshot(cells_text: DataFrame, path: str) -> None:
    """Write a cell table snapshot (bytes and version) to a new folder."""
    as_cell_table(cells_text).write.mode("errorifexists").parquet(path)


def read_snapshot_text(spark: SparkSession, path: str) -> DataFrame:
    return current_text_cells(spark.read.parquet(path)).select("row_key", "column", "value")
