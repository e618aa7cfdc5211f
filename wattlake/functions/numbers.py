"""Parsing, validation and arithmetic for exported numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, translate, when

# Allowed characters and special values. The cast validates the syntax, but on its own it would
# also accept "inf" and Java literals such as "12f" or "0x1p3".
NUMBER_PATTERN = r"\A(?:[0-9.eE+\- ]++| *(?:NaN|[+-]?Infinity) *)\z"
CURRENCY_OR_UNIT_PATTERN = r"(?i)\A *\$|kwh *\z"
# Allow only one or two decimal places, as the comma in '1,500' could be a thousands separator.
DECIMAL_COMMA_PATTERN = r"\A *[+-]?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]{1,2} *\z"


def parse_float(text: Column) -> Column:
    """Parse a decimal string to the nearest 32-bit float, or null for input like '1,5' or '$4'."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("float"))


def parse_float_leniently(text: Column) -> Column:
    """Parse like `parse_float`, but also accept '$12', '12 kWh', '12,50' and '1.234,50'."""
    stripped = regexp_replace(text, CURRENCY_OR_UNIT_PATTERN, "")
    normalized = translate(stripped, ",.", ".")
    return parse_float(
        when(stripped.rlike(DECIMAL_COMMA_PATTERN), normalized).otherwise(stripped)
    )


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null if it is null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_positive(column_name: str) -> Column:
    """Return whether the column is finite and greater than zero."""
    return (col(column_name) > 0) & is_finite(column_name)


def line_total() -> Column:
    """Return quantity times unit price for a staged transaction, as a 32-bit float."""
    return col("cantidad_comprada") * col("precio")


def sum_where(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching `condition`, returning zero if none match."""
    return coalesce(F.sum(when(condition, col(column_name))), lit(0))
