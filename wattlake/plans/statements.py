"""Run user-supplied SQL against the lake's catalog tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wattlake.functions.text import to_string_or_empty
from wattlake.operators.frames import literal_frame, map_columns
from wattlake.plans.catalog import list_tables
from wattlake.sources.lake import Lake
from wattlake.sources.results import save_and_reread, save_result

OUTCOME_SCHEMA = (
    "statement_no int, status string, column_count int, row_count bigint, error string, "
    "folder string"
)


def run_statement(
    spark: SparkSession,
    database: str,
    statement: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement and return its typed result.

    Unqualified table names resolve against `database`, and `args` binds `:name` parameters.
    Errors propagate to the caller.
    """
    with _use_database(spark, database) as session:
        return session.sql(statement, dict(args or {}))


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to string, keeping their names and replacing nulls with empty strings."""
    return map_columns(df, lambda field, column: to_string_or_empty(column))


def run_as_text(
    spark: SparkSession, lake: Lake, database: str, statement: str
) -> DataFrame:
    """Run a query once, save the full result to the lake, and return it with string columns."""
    return save_and_reread(
        cast_to_strings(run_statement(spark, database, statement)), lake, "sql"
    )


def run_batch(
    spark: SparkSession,
    lake: Lake,
    database: str,
    statements: Sequence[str],
    *,
    gzip: bool = True,
) -> DataFrame:
    """Run statements in order, save each result, and return one status row per statement.

    A failed statement is reported, saves nothing and does not abort the batch. Text output is
    many times larger than the source tables, so it is compressed unless `gzip` is False.
    """
    outcomes = []
    for statement_no, statement in enumerate(statements, start=1):
        try:
            result_df = run_statement(spark, database, statement)
            column_count, name = len(result_df.columns), f"statement_{statement_no}"
            output_dir, row_count = (
                save_result(result_df, lake, name, gzip=gzip)
                if column_count
                else (None, 0)
            )
            outcomes.append(
                (statement_no, "succeeded", column_count, row_count, None, output_dir)
            )
        except (PySparkException, Py4JJavaError) as error:
            cause = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else error
            )
            outcomes.append(
                (
                    statement_no,
                    "failed",
                    0,
                    0,
                    str(cause).strip().partition("\n")[0],
                    None,
                )
            )
    return literal_frame(spark, outcomes, OUTCOME_SCHEMA)


@contextmanager
def _use_database(spark: SparkSession, database: str) -> Iterator[SparkSession]:
    """Yield a session with `database` as its current database, restoring the original on exit."""
    temp_views = {
        row.tableName for row in spark.sql("SHOW TABLES").collect() if row.isTemporary
    }
    if temp_views.intersection(list_tables(spark, database)):
        # A temp view would shadow the table of the same name; a new session has no temp views.
        session_conf, spark = spark.conf.getAll, spark.newSession()
        for key in filter(spark.conf.isModifiable, session_conf):
            spark.conf.set(key, session_conf[key])
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield spark
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
