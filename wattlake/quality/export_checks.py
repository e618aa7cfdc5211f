"""File-level export checks: malformed lines, header drift and line count reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    when,
)

from wattlake.entities import DOCUMENTED_COLUMNS, ENTITIES
from wattlake.functions import csv_text
from wattlake.plans.ingest import mark_replaced
from wattlake.sources.dated_table import DatePartitionedTable, distinct_dates
from wattlake.sources.export_lines import data_lines, entity_files, malformed_lines
from wattlake.sources.exports import is_top_level_csv, route_exports
from wattlake.sources.lake import Lake


def quarantine_lines(exports: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine lines that fail to parse against their header, with file, line and reason.

    Overwrites the quarantine partition of every checked date, even if no malformed lines remain.
    """
    malformed_df = malformed_lines(data_lines(exports)).select(
        "file_id", "line_no", "load_date", "reason", "line_text"
    )
    load_dates = distinct_dates(route_exports(exports))
    quarantine_table = DatePartitionedTable(
        exports.sparkSession, lake.quarantine("export_lines")
    )
    quarantine_table.replace(malformed_df, load_dates)
    return quarantine_table.read(load_dates, malformed_df.schema)


def header_drift(exports: DataFrame) -> DataFrame:
    """Compare the distinct headers per entity and load date with the documented columns."""
    grouped_headers = entity_files(exports).groupBy("entity", "load_date", "header")
    actual_cols = coalesce(csv_text.header_names(col("header")), array())
    expected_cols = coalesce(
        *[
            when(col("entity") == entity, lit(list(columns)))
            for entity, columns in DOCUMENTED_COLUMNS.items()
        ]
    )
    extra_cols = F.filter(
        actual_cols, lambda name: ~array_contains(expected_cols, name)
    )
    # array_intersect preserves the order of its first argument.
    is_reordered = array_intersect(actual_cols, expected_cols) != array_intersect(
        expected_cols, actual_cols
    )
    return grouped_headers.agg(count("*").alias("file_count")).withColumns(
        {
            "missing_columns": array_join(
                array_except(expected_cols, actual_cols), "|"
            ),
            "extra_columns": array_join(extra_cols, "|"),
            "is_reordered": is_reordered,
        }
    )


def line_reconciliation(exports: DataFrame) -> DataFrame:
    """Reconcile file and data line counts by load date and ingestion outcome."""
    outcome = (
        when(~is_top_level_csv(), "ignored")
        .when(col("raw_key").isNull(), "skipped")
        .when(~col("is_readable"), "failed")
        .when(col("is_replaced"), "replaced")
        .when(~col("entity").isin(*ENTITIES), "unstaged")
        .otherwise("staged")
    )
    lines = array_remove(csv_text.split_lines(col("content")), "")
    files_df = mark_replaced(route_exports(exports)).select(
        "load_date", outcome.alias("outcome"), coalesce(lines, array()).alias("lines")
    )
    header_field_count = when(
        col("outcome") == "staged", csv_text.count_fields(get("lines", 0))
    )
    lines_df = files_df.withColumn("width", header_field_count).select(
        "load_date",
        "outcome",
        "width",
        posexplode_outer("lines").alias("offset", "line"),
    )
    is_data_line = coalesce(col("offset") > 0, lit(False))
    matches_header = col("width") == csv_text.count_fields(col("line"))
    return lines_df.groupBy("load_date", "outcome").agg(
        count_if(~is_data_line).alias("file_count"),
        count_if(is_data_line).alias("data_lines"),
        count_if(is_data_line & matches_header).alias("staged_lines"),
    )
