"""Parse whole files stored in a `content` column into lines, records and fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    when,
)
from pyspark.sql.types import NumericType

from wattlake.entities import ENTITIES
from wattlake.functions import csv_text
from wattlake.functions.rules import Rules
from wattlake.sources.exports import route_exports


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's `lines`, its `header` line and the parsed column `names`.

    Files with no non-empty lines are dropped.
    """
    has_header = ~col("content").rlike(rf"\A{csv_text.BYTE_ORDER_MARK}?+(?:\r?\n)*+\z")
    return (
        files_df.filter(has_header)
        .withColumn("lines", csv_text.split_lines(col("content")))
        .withColumn("header", get(array_remove("lines", ""), 0))
        .withColumn("names", csv_text.header_names(col("header")))
    )


def entity_files(exports_df: DataFrame) -> DataFrame:
    """Return readable files named exactly after an entity, with the `with_header` columns."""
    routed_df = route_exports(exports_df)
    return with_header(
        routed_df.filter(col("entity").isin(*ENTITIES) & col("is_readable"))
    )


def lines_below_header(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty `line_text` after the header. `line_no` counts all lines from 1."""
    files_df = files_df.withColumn("header_no", array_position("lines", col("header")))
    lines_df = files_df.select(
        "*", posexplode_outer("lines").alias("offset", "line_text")
    )
    is_data = (col("line_no") > col("header_no")) & (col("line_text") != "")
    return lines_df.withColumn("line_no", col("offset") + 1).filter(is_data)


def data_lines(exports_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header of each entity file."""
    return lines_below_header(entity_files(exports_df)).select(
        "file_id", "line_no", "entity", "load_date", "names", "line_text"
    )


def valid_lines(lines_df: DataFrame) -> DataFrame:
    """Keep lines whose `line_text` matches the header's `names`, and split them into `fields`."""
    line = col("line_text")
    valid_df = lines_df.filter(csv_text.matches_header(line, col("names")))
    return valid_df.withColumn("fields", csv_text.split_fields(line))


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that do not match their header, with a `reason` column."""
    line, names = col("line_text"), col("names")
    malformed_df = lines_df.filter(~csv_text.matches_header(line, names))
    return malformed_df.withColumn("reason", csv_text.malformed_reason(line, names))


def values_by_name(columns: Sequence[str]) -> list[Column]:
    """Build expressions that extract `columns` from valid lines using each line's own header."""
    names, fields = col("names"), col("fields")
    return [
        csv_text.get_field_by_name(name, names, fields).alias(name) for name in columns
    ]


def export_records(exports_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse valid lines into raw records, keeping the file ID and line number for lineage."""
    return valid_lines(data_lines(exports_df)).select(
        "file_id", "line_no", "entity", "load_date", *values_by_name(columns)
    )


def standardized_fields(exports_df: DataFrame, rules: Rules) -> DataFrame:
    """Explode valid lines into one row per field and apply the column's rule, if any.

    Numeric rule results go in `float_value`; all other values go in `text_value`.
    """
    lines_df = valid_lines(data_lines(exports_df))
    fields_df = lines_df.select(
        "*", posexplode_outer("fields").alias("offset", "field")
    ).select(
        "file_id",
        "line_no",
        (col("offset") + 1).alias("position"),
        nullif(get("names", col("offset")), lit("")).alias("column_name"),
        csv_text.parse_field(col("field")).alias("value"),
    )
    text_value = col("value")
    numeric_value = lit(None)
    for name, rule in rules.items():
        matches_column = col("column_name") == name
        result = rule(col("value"))
        if isinstance(fields_df.select(result).schema[0].dataType, NumericType):
            numeric_value = when(matches_column, result).otherwise(numeric_value)
            result = lit(None)
        text_value = when(matches_column, result.cast("string")).otherwise(text_value)
    value_columns = {
        "text_value": text_value,
        "float_value": numeric_value.cast("float"),
    }
    return fields_df.withColumns(value_columns).drop("value")
