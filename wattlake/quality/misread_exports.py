"""Recover exports that staging skips or misparses by inferring the entity from the header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    map_from_arrays,
    size,
    struct,
    transform,
    translate,
    when,
)

from wattlake.entities import ALL_COLUMNS, DOCUMENTED_COLUMNS
from wattlake.functions import csv_text
from wattlake.operators.frames import with_pushdown_barrier
from wattlake.plans.ingest import mark_replaced
from wattlake.sources.dated_table import DatePartitionedTable, distinct_dates
from wattlake.sources.export_lines import lines_below_header, valid_lines, with_header
from wattlake.sources.exports import is_upload, route_exports
from wattlake.sources.lake import Lake

# Maps alternative column names found in exports to the documented names.
COLUMN_ALIASES = {"tipo_documento": "tipo_identificacion"}


def store_misread_records(exports: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the exports' review table partitions with `misread_records`; return the table."""
    review_table = DatePartitionedTable(
        exports.sparkSession, lake.quarantine("recovered_records")
    )
    recovered_df = misread_records(exports)
    review_table.replace(recovered_df, distinct_dates(route_exports(exports)))
    return review_table.read(schema=recovered_df.schema)


def misread_records(exports: DataFrame) -> DataFrame:
    """Return the well-formed raw records from landed files that staging does not fully parse.

    A file is assigned to an entity if its header contains the columns of exactly one entity,
    ignoring case and resolving aliases. It is recovered if the header uses different casing or
    an alias, the delimiter is a semicolon, or the file name does not match the entity.
    """
    landed_df = mark_replaced(route_exports(exports)).filter(
        is_upload() & ~col("is_replaced")
    )
    misread_df = _detect_entity(with_header(landed_df)).filter("is_misread")
    lines_df = lines_below_header(misread_df).withColumn(
        "line_text", _swap_separators("line_text")
    )

    def extract_field(column: str) -> Column:
        entities = [
            entity
            for entity, columns in DOCUMENTED_COLUMNS.items()
            if column in columns
        ]
        field = csv_text.get_field_by_name(column, col("names"), col("fields"))
        return when(col("entity").isin(entities), _swap_separators(field)).alias(column)

    output_cols = [
        "file_id",
        "line_no",
        "entity",
        "load_date",
        *map(extract_field, ALL_COLUMNS),
    ]
    return valid_lines(lines_df).select(output_cols)


def _detect_entity(files_df: DataFrame) -> DataFrame:
    """Add the normalized header `names`, the inferred `entity` and an `is_misread` flag."""
    header = col("header")
    aliases = map_from_arrays(
        lit(list(COLUMN_ALIASES)), lit(list(COLUMN_ALIASES.values()))
    )
    normalized_names = transform(
        "spelt", lambda name: coalesce(aliases[lower(name)], lower(name))
    )
    headers_df = (
        files_df.withColumn(
            "has_semicolons", header.contains(";") & ~header.contains(",")
        )
        .withColumn("spelt", csv_text.header_names(_swap_separators(header)))
        .withColumn("names", normalized_names)
    )

    def match_entity(entity: str) -> Column:
        expected_cols = lit(list(DOCUMENTED_COLUMNS[entity]))
        indices = transform(
            expected_cols, lambda name: array_position("names", name).cast("int") - 1
        )
        has_renamed_cols = (
            transform(indices, lambda index: get("spelt", index)) != expected_cols
        )
        is_misread = (
            col("has_semicolons") | has_renamed_cols | (col("entity") != entity)
        )
        candidate = struct(lit(entity).alias("entity"), is_misread.alias("is_misread"))
        return when(array_min(indices) >= 0, candidate)

    matches = array_compact(array(*map(match_entity, DOCUMENTED_COLUMNS)))
    unique_match = when(size("readings") == 1, col("readings")[0])
    return (
        with_pushdown_barrier(headers_df, "spelt", "names")
        .withColumn("readings", matches)
        .withColumns({name: unique_match[name] for name in ("entity", "is_misread")})
    )


def _swap_separators(text: Column | str) -> Column:
    """Swap commas and semicolons in semicolon-delimited files. A second swap restores the text."""
    text = col(text) if isinstance(text, str) else text
    return when(col("has_semicolons"), translate(text, ",;", ";,")).otherwise(text)
