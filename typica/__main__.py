"""Command line: run a profiling job on a Spark session.

    python -m typica csv EXPORT_CSV OUT_DIR
        CSV export in; scores CSV and profile CSV written to OUT_DIR.
    python -m typica cells CELLS_PATH PROFILE_CELLS_PATH OUT_DIR
        cell table in; profile CSV and merged profile cells written to OUT_DIR.
    python -m typica tables NAMESPACE TABLE PROFILE_NAMESPACE PROFILE_TABLE
        the same between two catalog tables; the profile's cells are added to the second.
    python -m typica job NAME TABLES_DIR OUT_PATH
        any whole-table job of typica.plans written as Parquet to OUT_PATH.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit or
spark-defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from typica.config import EUCLIDEAN, SQUARED, ProfileSettings
from typica.plans import cell_jobs, cluster_jobs, event_jobs, matrix_jobs, pca_jobs, profile_jobs
from typica.sources.tables import MATRIX_KEYS

JOB_MODULES = (matrix_jobs, pca_jobs, cluster_jobs, cell_jobs, event_jobs, profile_jobs)


def job_names() -> dict:
    out = {}
    for mod in JOB_MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    out[name] = fn
    return out


def _add_settings(command: argparse.ArgumentParser, settings: ProfileSettings) -> None:
    command.add_argument("--k", nargs=2, type=int, default=(min(settings.ks), max(settings.ks)), metavar=("LEAST", "MOST"), help="numbers of clusters to try")
    command.add_argument("--min-size", type=int, default=settings.min_density, help="members that a cluster needs to be profiled")
    command.add_argument("--alpha", type=float, default=settings.alpha, help="threshold = alpha * mean distance + largest distance")


def _settings(args: argparse.Namespace, settings: ProfileSettings) -> ProfileSettings:
    return settings.with_(ks=tuple(range(args.k[0], args.k[1] + 1)), min_density=args.min_size, alpha=args.alpha)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m typica", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("csv", help="profile a CSV export")
    c.add_argument("export")
    c.add_argument("out_dir")
    c.add_argument("--keys", default=",".join(MATRIX_KEYS), help="comma-separated key columns, such as Date")
    _add_settings(c, SQUARED)
    k = sub.add_parser("cells", help="profile a cell table and merge the profile into stored cells")
    k.add_argument("cells")
    k.add_argument("profile_cells")
    k.add_argument("out_dir")
    _add_settings(k, EUCLIDEAN)
    t = sub.add_parser("tables", help="profile a named table of row maps and add the profile to a named cell table")
    for name in ("namespace", "table", "profile_namespace", "profile_table"):
        t.add_argument(name)
    _add_settings(t, EUCLIDEAN)
    j = sub.add_parser("job", help="run one whole-table job")
    j.add_argument("name", choices=sorted(job_names()))
    j.add_argument("tables_dir")
    j.add_argument("out_path")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"typica-{args.command}").getOrCreate()
    if args.command == "csv":
        profile, _ = profile_jobs.run_csv_job(spark, args.export, args.out_dir, args.keys.split(","), _settings(args, SQUARED))
        profile.show(truncate=False)
    elif args.command == "cells":
        profile, _, snapshot = profile_jobs.run_cell_job(
            spark, spark.read.parquet(args.cells), spark.read.parquet(args.profile_cells), args.out_dir,
            _settings(args, EUCLIDEAN))
        profile.show(truncate=False)
        print(f"merged profile cells: {snapshot}")
    elif args.command == "tables":
        profile, _ = profile_jobs.run_named_job(spark, (args.namespace, args.table), (args.profile_namespace, args.profile_table),
                                                _settings(args, EUCLIDEAN))
        profile.show(truncate=False)
    else:
        job_names()[args.name](spark, args.tables_dir).write.mode("overwrite").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
