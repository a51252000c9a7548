"""Physical plans: pushdown, pruning, no row-at-a-time Python, one shuffle where one is enough."""

from typica.plans import event_jobs, matrix_jobs
from typica.sources.cells import cells_to_matrix
from typica.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repair_is_one_codegen_projection_without_python(spark, sf001):
    p = plan(matrix_jobs.outlier_repair(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "Exchange" not in p


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = read_table(spark, sf001, "login_matrix").where("Date >= '2024-03-01'").select("Date", "logins")
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,2024-03-01)]" in p
    assert "ReadSchema: struct<Date:string,logins:int>" in p


def test_counting_reads_only_needed_columns(spark, sf001):
    p = plan(event_jobs.user_day_matrix(spark, sf001))
    assert "user_agent" not in p and "detail" not in p


def test_cell_pivot_shuffles_once(spark, sf001):
    cells = read_table(spark, sf001, "login_cells")
    df = cells_to_matrix(cells, names=["logins", "failed_logins"])
    p = df._jdf.queryExecution().executedPlan().toString()
    assert p.count("Exchange hashpartitioning") == 1


def test_dedupe_aggregates_partially_before_the_shuffle(spark, sf001):
    p = plan(event_jobs.user_matrix(spark, sf001))
    assert "partial_min" in p


def test_assignment_and_profile_need_no_join(spark):
    from typica.operators import profile as P
    from typica.operators.kmeans import Clustering
    df = spark.createDataFrame([([float(i % 7), float(i % 3)],) for i in range(100)], "v array<double>")
    centres = spark.createDataFrame([(0, [0.0, 0.0]), (1, [5.0, 2.0])], "cluster int, center array<double>")
    assigned = plan(P.assign_nearest(df.withColumnRenamed("v", "features"), centres))
    assert "Join" not in assigned and "Exchange" not in assigned
    points = df.groupBy("v").count().withColumnRenamed("count", "w")
    prof = plan(P.profile_from_clustering(points, Clustering(2, ((0.0, 0.0), (5.0, 2.0))), "squared", 1, 1.5))
    assert "Join" not in prof
    assert "BatchEvalPython" not in prof and "ArrowEvalPython" not in prof
