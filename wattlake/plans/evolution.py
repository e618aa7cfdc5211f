"""Track schema evolution across daily exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit, map_from_arrays

from wattlake.entities import ENTITIES
from wattlake.operators.frames import literal_frame, union_all
from wattlake.plans.catalog import register_tables
from wattlake.plans.staging import stage_day_by_day
from wattlake.session import run_concurrently
from wattlake.sources.lake import Lake
from wattlake.sources.raw_zone import RESERVED_NAMES

COLUMN_HISTORY_SCHEMA = (
    "table_name string, column_name string, data_type string, first_load_date date"
)
REPORT_SCHEMA = f"{COLUMN_HISTORY_SCHEMA}, table_rows bigint, filled_rows bigint"


def replay_days(
    spark: SparkSession, lake: Lake, database: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Stage and catalog the raw zone one day at a time, keeping the tables queryable throughout.

    Returns one row per column, with the load date on which it first appeared, the table's row
    count and the column's non-null count.
    """

    def replay_entity(entity: str) -> DataFrame:
        table_name = f"{database}.{entity}"
        column_history = {}
        for day in stage_day_by_day(spark, lake, entity):
            register_tables(
                spark, lake, database, entities=[entity], changed_dates=[day]
            )
            for name, data_type in spark.table(table_name).drop(*RESERVED_NAMES).dtypes:
                column_history.setdefault(name, (entity, name, data_type, day))
        if not column_history:
            return literal_frame(spark, [], REPORT_SCHEMA)
        history_df = literal_frame(
            spark, column_history.values(), COLUMN_HISTORY_SCHEMA
        )
        usage_df = _column_usage(spark.table(table_name), list(column_history))
        return history_df.join(usage_df, "column_name").select(
            *history_df.columns, *usage_df.columns[1:]
        )

    register_tables(spark, lake, database, entities=[])
    return union_all(run_concurrently(spark, replay_entity, entities))


def _column_usage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_counts = map_from_arrays(
        lit(list(columns)), array(*[count(name) for name in columns])
    )
    counts_df = df.agg(count("*").alias("table_rows"), non_null_counts.alias("filled"))
    exploded_df = counts_df.select(
        "table_rows", explode("filled").alias("column_name", "filled_rows")
    )
    return exploded_df.select("column_name", "table_rows", "filled_rows")
