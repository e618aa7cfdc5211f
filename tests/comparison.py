"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import io
import math
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_rows(df.toArrow(), run_duckdb(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows in any order, with a rounding tolerance for doubles."""
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    columns = [
        name for name in actual.column_names if name not in double_columns
    ] + double_columns
    sort_keys = [(name, "ascending") for name in columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in columns:
        if actual[name].equals(expected[name]):
            continue
        tolerance = 1e-9 if name in double_columns else 0.0
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair, tolerance), (
                f"{name} differs: {actual.slice(index, 1).to_pylist()} "
                f"against {expected.slice(index, 1).to_pylist()}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows its Parquet scans output after data skipping."""
    df.collect()

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total shuffle write records across its stages."""
    return sum(stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, job))


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total input records across its stages."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    job()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - prior_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def _get_column_types(table: pa.Table) -> dict[str, pa.DataType]:
    return {field.name: field.type for field in table.schema}


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
