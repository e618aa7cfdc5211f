"""Helpers for row keys, packing columns into a struct, and salted joins to group aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

ROW_STRUCT_COLUMN = "_row"
# One bucket per bit of a long, so a group's salts fit in a single bitmask.
NUM_SALT_BUCKETS = 64


def row_key(id_column: str, content_column: str) -> Column:
    """Return the row id or, if it is null, a content hash that sorts after all ids below 2**62."""
    surrogate_key = shiftrightunsigned(xxhash64(content_column), 2) + 2**62
    return coalesce(col(id_column).cast("long"), surrogate_key)


def pack_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Nest the input columns in `ROW_STRUCT_COLUMN` to avoid name collisions; add `new_columns`."""
    return rows.select(
        struct("*").alias(ROW_STRUCT_COLUMN), *_alias_columns(new_columns)
    )


def unpack_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the packed columns and add `new_columns`, replacing any with the same names."""
    retained_names = [
        name
        for name in rows.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *[col(ROW_STRUCT_COLUMN)[name].alias(name) for name in retained_names],
        *_alias_columns(new_columns),
    )


def with_group_summary(
    rows: DataFrame,
    key: str,
    *,
    spread_by: str,
    having: Column | bool = True,
    how: str = "inner",
    **aggregates: Column,
) -> DataFrame:
    """Join each row to the `aggregates` of its `key`, for groups that satisfy `having`.

    Unlike a window function, this does not shuffle a whole group into one partition. Rows are
    salted by `spread_by`, and the aggregation tracks which salts each group uses, so its
    aggregates are replicated only to those. Adaptive query execution can split the join further.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    salt_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), col("_salt")))
    groups = salted.groupBy(key).agg(
        salt_mask.alias("_used"),
        lit(having).alias("_wanted"),
        *_alias_columns(aggregates),
    )
    salts = F.filter(
        lit(list(range(NUM_SALT_BUCKETS))), lambda salt: getbit("_used", salt) == 1
    )
    replicated = groups.filter("_wanted").select(
        key, explode(salts).alias("_salt"), *aggregates
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
