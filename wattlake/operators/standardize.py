"""Rule-based column standardization for tables with any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField

from wattlake.functions.rules import STAGING_RULES, Rules
from wattlake.operators.frames import map_columns


def standardize(df: DataFrame, rules: Rules = STAGING_RULES) -> DataFrame:
    """Apply each rule to the string column whose name matches exactly, if there is one.

    Other columns, column order and rows are preserved. Already typed columns pass through
    unchanged, so standardizing a staged table is a no-op.
    """

    def apply_rule(field: StructField, value: Column) -> Column:
        has_rule = field.name in rules and isinstance(field.dataType, StringType)
        return rules[field.name](value) if has_rule else value

    return map_columns(df, apply_rule)
