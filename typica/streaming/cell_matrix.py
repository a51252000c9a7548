"""The activity matrix, kept current from a stream of cell writes.

Cells arrive in any order, some again and some after newer ones.  The
stream's state holds the newest cell of every counter of a row key, so an
old version never replaces a newer one however late it lands; it grows
with the row keys, not with the versions written.  Each micro-batch writes
only the rows that it changed, into a folder of its own, and a batch
repeated after a failure overwrites that folder.  Every ``WHOLE_EVERY``
batches the whole matrix is written, so reading it never opens more than
that many folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typica.functions.cells import counter_reason, counter_value, text
from typica.sources.cells import CELL_SCHEMA, family_cells

WHOLE_EVERY = 20


def newest_counters(cells: DataFrame, names: list, family: str = "c") -> DataFrame:
    """One row per row key with its newest counters; a newest value that isn't a valid integer is null."""
    written = family_cells(cells, family).select(
        text("row_key").alias("row_key"), text("column").alias("column"), F.struct("version", "value").alias("cell"))
    newest = written.groupBy("row_key").agg(
        *[F.max(F.when(F.col("column") == f"{family}:{n}", F.col("cell"))).alias(n) for n in names])
    value = lambda cell: F.when(counter_reason(cell).isNull(), counter_value(cell))
    return newest.select("row_key", *[value(f"`{n}`.value").alias(n) for n in names])


def _finished(spark: SparkSession, out_dir: str) -> list:
    """Numbers of the batches that were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/batch_id=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def _changes(spark: SparkSession, out_dir: str, names: list, before: int | None = None) -> DataFrame:
    """Rows written since the whole matrix last was, that time included, with their batch."""
    schema = "row_key string, " + "".join(f"`{n}` bigint, " for n in names) + "batch_id bigint"
    batches = [b for b in _finished(spark, out_dir) if before is None or b < before]
    whole = max((b for b in batches if b % WHOLE_EVERY == WHOLE_EVERY - 1), default=0)
    folders = [f"{out_dir}/batch_id={b}" for b in batches if b >= whole]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", out_dir).parquet(*folders)


def _latest(changes: DataFrame, names: list) -> DataFrame:
    rows = changes.groupBy("row_key").agg(F.max_by(F.struct(*names), "batch_id").alias("row"))
    return rows.select("row_key", "row.*")


def read_cell_matrix(spark: SparkSession, out_dir: str, names: list) -> DataFrame:
    """The matrix as of the last finished batch; no rows before the first."""
    return _latest(_changes(spark, out_dir, names), names)


def start_cell_matrix(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, names: list,
                      family: str = "c", files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start keeping the matrix of the counters ``names`` from the Parquet cell files that land in ``source_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
            earlier = _changes(batch.sparkSession, out_dir, names, before=batch_id)
            batch = _latest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))), names)
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    cells = spark.readStream.schema(CELL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (newest_counters(cells, names, family).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
