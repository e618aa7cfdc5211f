"""Strict validation and field extraction for CSV lines whose header varies by row.

Spark's CSV reader requires one schema per scan and tolerates malformed quoting. Exports mix
schemas and their malformed lines must be detected, so these expressions operate on raw text.
Lines without quotes (nearly all of them) skip regex parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# The contents of a quoted field. Possessive quantifiers avoid a stack overflow on long lines.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
UNQUOTED_TEXT_PATTERN = r'[^",]*+'
FIELD_PATTERN = rf'(?>"{QUOTED_TEXT_PATTERN}"|{UNQUOTED_TEXT_PATTERN})'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
# One field of a valid line and its trailing comma. The capture group excludes the outer quotes.
FIELD_AND_COMMA_PATTERN = (
    rf'"?+((?<="){QUOTED_TEXT_PATTERN}|{UNQUOTED_TEXT_PATTERN})"?+,'
)


def split_lines(content: Column) -> Column:
    """Split file content into lines, stripping the BOM and line endings but keeping empty lines."""
    has_bom = content.startswith(BYTE_ORDER_MARK)
    text = when(has_bom, substr(content, lit(2))).otherwise(content)
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Return null for malformed quoting."""
    return when(line.contains('"'), _split_quoted_fields(line)).otherwise(
        split(line, ",")
    )


def count_fields(line: Column) -> Column:
    """Return the number of fields in a line, or null if its quoting is malformed."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), array_size(_split_quoted_fields(line))).otherwise(
        comma_count + 1
    )


def parse_field(field: Column) -> Column:
    """Unescape a split field. Empty fields, quoted or not, become null."""
    return nullif(_unescape_quotes(field), lit(""))


def header_names(header: Column) -> Column:
    """Return the column names in a header line, or null if its quoting is malformed."""
    return transform(split_fields(header), _unescape_quotes)


def get_field_by_name(
    name: Column | str, column_names: Column, fields: Column
) -> Column:
    """Return the value of the first column called `name`, or null if there is none."""
    return parse_field(
        get(fields, (array_position(column_names, name) - 1).cast("int"))
    )


def clear_field(line: Column, position: Column) -> Column:
    """Clear the field at 1-based `position` in a valid line, preserving other fields' quoting."""
    pattern = format_string(
        rf"\A((?:{FIELD_PATTERN},){{%d}}){FIELD_PATTERN}", position - 1
    )
    return regexp_replace(line, pattern, lit("$1"))


def matches_header(line: Column, column_names: Column) -> Column:
    """Return whether a line has valid quoting and exactly one field per header column."""
    return coalesce(count_fields(line) == array_size(column_names), lit(False))


def malformed_reason(line: Column, column_names: Column) -> Column:
    """Return the reason a line cannot be parsed against its header, or null if it is valid."""
    return (
        when(matches_header(line, column_names), None)
        .when(column_names.isNull(), "bad_header")
        .when(count_fields(line) < size(column_names), "too_few_fields")
        .when(count_fields(line) > size(column_names), "too_many_fields")
        .otherwise("bad_quotes")
    )


def _split_quoted_fields(line: Column) -> Column:
    fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_AND_COMMA_PATTERN), 1)
    return when(line.rlike(VALID_LINE_PATTERN), fields)


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))
