"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of job metadata whose exact size is known to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_columns(
    df: DataFrame, transform: Callable[[StructField, Column], Column]
) -> DataFrame:
    """Apply `transform` to every column in a single projection, preserving names and order.

    Columns are resolved by position, so names may repeat, contain dots or differ only in case.
    """
    aliases = [f"_{position}" for position in range(len(df.columns))]
    return df.toDF(*aliases).select(
        [
            transform(field, col(alias)).alias(field.name)
            for field, alias in zip(df.schema, aliases)
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "entity"
) -> DataFrame:
    """Union named DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order_by`, breaking ties on the remaining columns.

    Nulls sort lowest. Uses an aggregation rather than a window, so hot keys are partially
    aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_per_key = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_best")
    )
    return max_per_key.select(*keys, "_best.*").select(*df.columns)


def with_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Block predicate pushdown on `cols` by passing them through a single-row generator.

    A pushed-down filter would re-parse the exported text for each of its comparisons,
    which more than doubles the cost of the scan.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, inline(array(F.struct(*cols))))
