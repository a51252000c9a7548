"""End-to-end profiling jobs and the detector built on them.

* ``run_csv_job``: the CSV export in, scores CSV and profile CSV out;
  squared distances, k = 2..9.
* ``run_cell_job``: the cell export in, profile CSV and upserted profile
  cells out; Euclidean distances, k = 2..5.
* profiles of employee-days, days, employees and embeddings with the same
  steps, and a detector fitted on a training window that flags later
  rows farther from their nearest dense centre than its threshold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typica.config import EUCLIDEAN, SQUARED, ProfileSettings
from typica.plans.cell_jobs import login_cells
from typica.plans.event_jobs import day_hour_matrix, login_events, user_day_matrix, user_matrix
from typica.plans.matrix_jobs import EMBEDDING_WIDTH, activity, real_day, usable_embeddings
from typica.plans.profiling import ProfileModel, fit_profile
from typica.session import run_dir, write_table
from typica.sources.cells import (
    cells_to_matrix as pivot_cells, next_version, profile_to_cells, split_row_key,
    upsert_cells, write_snapshot)
from typica.sources.csv import read_activity_csv, write_profile_csv, write_scores_csv
from typica.sources.named import append_cells, named_matrix, read_named
from typica.sources.events import LOGIN_TYPES, shared_event_user_days, utc_day, EVENT_TYPES
from typica.sources.tables import MATRIX_FEATURES, MATRIX_KEYS, numeric_features, read_table

TRAINING_END = "2024-03-01"
FIXED_K = 4


def run_csv_job(spark: SparkSession, csv_path: str, out_dir: str, keys=MATRIX_KEYS,
                settings: ProfileSettings = SQUARED) -> tuple[DataFrame, ProfileModel]:
    """Read the activity CSV, fit the squared-distance profile, write scores and profile CSVs."""
    key_types = {"Date": "string", "emp_id": "bigint"}
    df = read_activity_csv(spark, csv_path, {k: key_types.get(k, "string") for k in keys})
    features = numeric_features(df, keys)
    model = fit_profile(df, keys, features, settings)
    write_scores_csv(model.scores(df), f"{out_dir}/scores", keys, model.pca.m)
    profile = model.profile_frame(spark)
    write_profile_csv(profile, f"{out_dir}/profile")
    return profile, model


def run_cell_job(spark: SparkSession, cells: DataFrame, stored_profile: DataFrame, out_dir: str,
                 settings: ProfileSettings = EUCLIDEAN) -> tuple[DataFrame, ProfileModel, str]:
    """Cells in, Euclidean profile out, stored as cells merged into the profile table.

    Undecodable counter cells count as absent.  The merged profile cells
    are written as a new snapshot; the table being read is never touched.
    """
    matrix = pivot_cells(cells)
    features = [c for c in matrix.columns if c != "row_key"]
    model = fit_profile(matrix, ["row_key"], features, settings)
    profile = model.profile_frame(spark)
    write_profile_csv(profile, f"{out_dir}/profile_csv")
    new_cells = profile_to_cells(profile)
    merged = upsert_cells(stored_profile, new_cells, next_version(stored_profile))
    snapshot = f"{out_dir}/profile_cells"
    write_snapshot(merged, snapshot)
    return profile, model, snapshot


def run_named_job(spark: SparkSession, source: tuple[str, str], target: tuple[str, str],
                  settings: ProfileSettings = EUCLIDEAN) -> tuple[DataFrame, ProfileModel]:
    """The cell job between two catalog tables, each given as ``(namespace, name)``.

    ``source`` has one row per row key with a map from column to value;
    the profile's cells are upserted into the cell table ``target``.
    """
    read_named(spark, *target)          # a wrong name fails before the fit, not after it
    matrix = named_matrix(spark, *source)
    model = fit_profile(matrix, ["row_key"], [c for c in matrix.columns if c != "row_key"], settings)
    profile = model.profile_frame(spark)
    append_cells(spark, *target, profile_to_cells(profile))
    return profile, model


def cell_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile, _, _ = run_cell_job(spark, login_cells(spark, tables_dir),
                                 read_table(spark, tables_dir, "profile_cells"),
                                 run_dir(spark, "cell_table_profile"))
    return profile


def _profile(spark, df, keys, features, settings, k=None) -> DataFrame:
    return fit_profile(df, keys, features, settings, k=k).profile_frame(spark)


def user_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = user_day_matrix(spark, tables_dir)
    return _profile(spark, df, ["emp_id", "day"], LOGIN_TYPES, SQUARED, k=FIXED_K)


def day_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = day_hour_matrix(spark, tables_dir)
    hours = [f"h{h:02d}" for h in range(24)]
    return _profile(spark, df, ["day"], hours, SQUARED)


def user_profile_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, user_matrix(spark, tables_dir), ["emp_id"], LOGIN_TYPES, EUCLIDEAN)


def embedding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = usable_embeddings(read_table(spark, tables_dir, "embeddings"))
    dims = [f"e{i:02d}" for i in range(EMBEDDING_WIDTH)]
    wide = emb.select("vec_id", *[F.col("embedding")[i].alias(d) for i, d in enumerate(dims)])
    return _profile(spark, wide, ["vec_id"], dims, SQUARED)


def events_user_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = shared_event_user_days(read_table(spark, tables_dir, "events"))
    return _profile(spark, df, ["user_id", "day"], EVENT_TYPES, SQUARED, k=FIXED_K)


def euclidean_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean silhouettes of the daily export for k = 2..5, and which k was chosen; its profile is written as a table.

    The export has too many distinct rows to compare all pairs, so silhouettes are estimated.
    """
    model = fit_profile(activity(spark, tables_dir), MATRIX_KEYS, MATRIX_FEATURES, EUCLIDEAN.with_(estimate_silhouette=True))
    model.profile_frame(spark).write.parquet(f"{run_dir(spark, 'euclidean_activity')}/profile")
    rows = [(k, silhouette, clusters, k == model.chosen_k) for k, silhouette, clusters in model.sweep]
    return spark.createDataFrame(rows, "k int, silhouette double, n_clusters int, chosen boolean")


def profile_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = activity(spark, tables_dir)
    model = fit_profile(df, MATRIX_KEYS, MATRIX_FEATURES, SQUARED)
    return model.assignments(df)


# detector ----------------------------------------------------------------------

def fit_detector(df: DataFrame, keys, features, path: str, settings: ProfileSettings = SQUARED,
                 k: int | None = None) -> ProfileModel:
    """Fit on the training rows and save every statistic needed for scoring."""
    model = fit_profile(df, keys, features, settings, k=k)
    model.save(df.sparkSession, path)
    return model


def detector_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = activity(spark, tables_dir).where(F.col("Date") < TRAINING_END)
    model = fit_detector(train, MATRIX_KEYS, MATRIX_FEATURES, run_dir(spark, "detector"))
    return model.profile_frame(spark)


def saved_detector(df: DataFrame) -> ProfileModel:
    """The detector of the days before the training end, as read back from where it was saved."""
    path = run_dir(df.sparkSession, "detector")
    fit_detector(df.where(F.col("Date") < TRAINING_END), MATRIX_KEYS, MATRIX_FEATURES, path)
    return ProfileModel.load(df.sparkSession, path)


def detector_score_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = activity(spark, tables_dir)
    return saved_detector(df).score(df.where(F.col("Date") >= TRAINING_END))


def unusual_runs(scored: DataFrame, day: str) -> DataFrame:
    """Each employee's runs of unusual days without a normal day in between.

    A day is unusual if any of its rows is.  Rows are collapsed to days first, so an employee's
    window holds no more rows than there are days.
    """
    far = F.max(F.when(F.col("unusual"), F.col("dist"))).alias("dist")
    days = scored.groupBy("emp_id", F.col(day).alias("day")).agg(F.max("unusual").alias("unusual"), far)
    normal_before = F.count_if(~F.col("unusual")).over(Window.partitionBy("emp_id").orderBy("day"))
    return (days.withColumn("run", normal_before).where("unusual").groupBy("emp_id", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("unusual_days"),
                 F.max("dist").alias("worst_dist"))
            .drop("run"))


def with_new_places(cases: DataFrame, events: DataFrame) -> DataFrame:
    """Cases with the hosts and addresses that the employee used for the first time during each of them."""
    places = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("place")) for kind in ("host", "src_ip")]))
    first_use = (events.join(cases.select("emp_id").distinct(), "emp_id", "left_semi")
                 .select("emp_id", utc_day("event_ts").alias("day"), places.alias("p")).where("p.place is not null")
                 .groupBy("emp_id", "p").agg(F.min("day").alias("day")))
    during = (first_use.join(cases.select("emp_id", "first_day", "last_day"), "emp_id")
              .where("day between first_day and last_day").groupBy("emp_id", "first_day")
              .agg(*[F.array_sort(F.collect_list(F.when(F.col("p.kind") == kind, F.col("p.place")))).alias(name)
                     for kind, name in (("host", "new_hosts"), ("src_ip", "new_addresses"))]))
    none = F.array().cast("array<string>")
    return (cases.join(during, ["emp_id", "first_day"], "left")
            .withColumns({name: F.coalesce(name, none) for name in ("new_hosts", "new_addresses")}))


def alert_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases to investigate: runs of an employee's unusual days, with the hosts and addresses that were new to them."""
    scored = detector_score_days(spark, tables_dir).where(real_day("Date")).withColumn("day", F.to_date("Date"))
    cases = write_table(unusual_runs(scored, "day"), f"{run_dir(spark, 'alert_cases')}/runs")
    return with_new_places(cases, login_events(spark, tables_dir))


def unusual_day_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each flagged employee-day is unusual: the feature that, at its usual value, would leave it nearest to normal."""
    df = activity(spark, tables_dir)
    return saved_detector(df).reasons(df.where(F.col("Date") >= TRAINING_END))


def backtest(df: DataFrame, keys, features, settings: ProfileSettings = SQUARED, date: str = "Date", at_once: int = 4) -> list:
    """Fit on all days before each month, score the month, and count what would have been flagged.

    Returns ``(month, train_rows, k, dense_clusters, scored_rows, unusual_rows)`` for every month
    with an earlier one.  The months' fits don't depend on each other: ``at_once`` of them run at
    the same time, so that one month's small jobs fill the gaps of another's.
    """
    month = F.substring(date, 1, 7)
    days = df.where(real_day(date))
    sizes = sorted(tuple(r) for r in days.groupBy(month.alias("month")).agg(F.count(F.lit(1))).collect())

    def judge(at: int) -> tuple:
        name, rows = sizes[at]
        model = fit_profile(days.where(F.col(date) < name), keys, features, settings)
        unusual = model.score(days.where(month == name)).where("unusual").count()
        return name, sum(n for _, n in sizes[:at]), model.clustering.k, len(model.profile_rows), rows, unusual

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(judge, range(1, len(sizes))))


def detector_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the detector would have flagged each month, had it been fitted on everything before that month."""
    rows = backtest(activity(spark, tables_dir), MATRIX_KEYS, MATRIX_FEATURES)
    return spark.createDataFrame(rows, "month string, train_rows bigint, k int, dense_clusters int, scored_rows bigint, unusual_rows bigint")


def usual_clusters(scored: DataFrame, key: str, period: str) -> DataFrame:
    """Rows and most frequent cluster of each key before and after; ``period`` is true for rows after.

    A tie goes to the smaller cluster; keys with rows in one period only are left out.
    """
    counted = scored.groupBy(key, period, "cluster").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy(key, period).agg(F.sum("n").alias("rows"), F.min(F.struct(-F.col("n"), "cluster")).alias("most"))
    of = lambda after: F.max(F.when(F.col(period) == after, F.struct("rows", F.col("most.cluster").alias("cluster"))))
    both = usual.groupBy(key).agg(of(False).alias("before"), of(True).alias("after")).where("before is not null and after is not null")
    return both.select(key, F.col("before.rows").alias("rows_before"), F.col("before.cluster").alias("usual_before"),
                       F.col("after.rows").alias("rows_after"), F.col("after.cluster").alias("usual_after"),
                       (F.col("before.cluster") != F.col("after.cluster")).alias("changed"))


def employee_type_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose usual kind of day before the training end differs from that since."""
    df = activity(spark, tables_dir)
    scored = saved_detector(df).score(df).withColumn("after", F.col("Date") >= TRAINING_END)
    return usual_clusters(scored, "emp_id", "after")



def user_day_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days from the training end on, scored against the profile of the days before.

    The batch counterpart of the streaming scorer: counts come from the
    whole login table, the model from the employee-day profile (k = 4)
    fitted on earlier days, and each later day gets its nearest dense
    centre, squared distance, that cluster's threshold and the flag.
    """
    counts = user_day_matrix(spark, tables_dir)
    start = F.lit(TRAINING_END).cast("date")
    model = fit_detector(counts.where(F.col("day") < start), ["emp_id", "day"], LOGIN_TYPES,
                         run_dir(spark, "user_day_detector"), SQUARED, k=FIXED_K)
    return model.score(counts.where(F.col("day") >= start))


def cell_day_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-table rows from the training end on, scored against the Euclidean profile of earlier rows.

    The cell job's steps and settings (six counters, undecodable cells
    absent, k = 2..5 by Euclidean silhouette) are fitted on row keys dated
    before the training end and saved; later rows get nulls filled with the
    saved medians, no repair, the nearest dense centre, the Euclidean
    distance to it, that cluster's threshold and the flag.
    """
    matrix = split_row_key(pivot_cells(login_cells(spark, tables_dir)))
    features = [c for c in matrix.columns if c not in ("row_key", "emp_id", "Date")]
    keys = ["row_key", "emp_id", "Date"]
    path = run_dir(spark, "cell_detector")
    fit_detector(matrix.where(F.col("Date") < TRAINING_END), keys, features, path, EUCLIDEAN)
    model = ProfileModel.load(spark, path)
    return model.score(matrix.where(F.col("Date") >= TRAINING_END))
