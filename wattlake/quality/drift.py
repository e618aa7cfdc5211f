"""Detect distribution drift between each load and the preceding days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    log2,
    struct,
    unix_date,
    when,
)

from wattlake.entities import MEASURES
from wattlake.functions.numbers import is_positive
from wattlake.sources.scratch import materialize

CATEGORICAL_COLUMNS = ("tipo_transaccion", "tipo_energia")


def value_drift(transactions: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each load's code, quantity and price distributions with a trailing baseline.

    The baseline covers the previous `lookback_days` days. `distance` is the total variation
    distance between the two distributions: near 0 on a typical day, near 1 after a change of
    unit or code list. `grown_value` is the value whose share increased most. Loads with no
    baseline rows are excluded.
    """
    counts_df = materialize(
        transactions.groupBy(
            "load_date", *CATEGORICAL_COLUMNS, *map(_log2_bucket, MEASURES)
        )
        .count()
        .unpivot(
            ["load_date", "count"],
            [*CATEGORICAL_COLUMNS, *MEASURES],
            "column_name",
            "value",
        )
    )
    value_counts_df = _with_trailing_counts(
        counts_df, ["column_name", "value"], lookback_days
    )
    totals_df = _with_trailing_counts(
        counts_df, ["column_name"], lookback_days
    ).withColumnsRenamed({"rows": "row_count", "earlier_rows": "baseline_rows"})
    share_delta = col("rows") / col("row_count") - col("earlier_rows") / col(
        "baseline_rows"
    )
    # The totals are small enough to broadcast: four rows per calendar day.
    return (
        value_counts_df.join(
            broadcast(totals_df.filter("baseline_rows > 0")),
            ["load_date", "column_name"],
        )
        .groupBy("load_date", "column_name", "row_count", "baseline_rows")
        .agg(
            F.sum(greatest(share_delta, lit(0.0))).alias("distance"),
            F.max(struct(share_delta, "value"))["value"].alias("grown_value"),
        )
    )


def _log2_bucket(measure: str) -> Column:
    """Bucket a measure by its nearest power of two on a log scale, e.g. '2^9'."""
    exponent = F.round(log2(measure)).cast("int").cast("string")
    bucket = when(is_positive(measure), concat(lit("2^"), exponent))
    return bucket.otherwise("unusable").alias(measure)


def _with_trailing_counts(
    counts_df: DataFrame, keys: list[str], lookback_days: int
) -> DataFrame:
    trailing_window = (
        Window.partitionBy(keys)
        .orderBy(unix_date("load_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_df = counts_df.groupBy("load_date", *keys).agg(F.sum("count").alias("rows"))
    return daily_df.withColumn(
        "earlier_rows", coalesce(F.sum("rows").over(trailing_window), lit(0))
    )
