"""Where jobs keep what they write.

Tables written by a job (quarantines, sinks, snapshots, streaming
checkpoints) go below the shared folder named by ``spark.checkpoint.dir``,
which on a cluster is storage every executor can reach.  Only when the
setting is absent and Spark runs in local mode does the library pick a
fresh temporary folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage that every "
                "executor can reach before running typica jobs on a cluster")
        path = tempfile.mkdtemp(prefix="typica-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/typica/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local tools can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


@contextmanager
def scratch(spark: SparkSession, name: str):
    """A fresh folder below the shared folder, removed when the block ends.

    Only results already brought to the driver may outlive the block.
    """
    path = run_dir(spark, name)
    try:
        yield path
    finally:
        delete_own(spark, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written table.

    Later passes read the compact copy instead of recomputing the plan,
    and the lineage ends at the files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
