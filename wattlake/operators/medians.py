"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, when

from wattlake.operators.joins import Lookup

# Each bin spans about two percent, which is fewer than 400,000 distinct 32-bit floats.
BINS_PER_DOUBLING = 32


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Compute the `median` of a finite `value` per group, counting each row `weight` times.

    For an even count, the median is the mean of the two middle values. Spark's built-in median
    collects a group's distinct values in one task. This uses a histogram to find the bins that
    contain the middle ranks and sorts only their values. `df` is scanned twice.
    """
    binned = df.select(
        *keys,
        value.cast("double").alias("_value"),
        (lit(1) if weight is None else weight).alias("_weight"),
    ).withColumn("_bin", _log_bin(col("_value")))

    group_window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("_weight").over(group_window.orderBy("_bin"))
    half_weight = F.sum("_weight").over(group_window) / 2
    median_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns(
            {"_below": cumulative_weight - col("_weight"), "_half": half_weight}
        )
        .filter(col("_half").between(col("_below"), col("_below") + col("_weight")))
        .drop("_weight")
    )
    # Each group has one median bin, or two with no rows between them.
    value_window = group_window.orderBy("_value")
    ranked = (
        Lookup(median_bins, [*keys, "_bin"])
        .add_to(binned)
        .groupBy(*keys, "_below", "_half", "_value")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(
            "_through",
            F.min("_below").over(value_window) + F.sum("_weight").over(value_window),
        )
    )
    lower = F.min(when(col("_through") >= col("_half"), col("_value")))
    upper = F.min(when(col("_through") > col("_half"), col("_value")))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))


def _log_bin(value: Column) -> Column:
    """Return a non-decreasing log-scale bin index. The smallest positive double is 2**-1074."""
    magnitude = floor((log2(F.abs(value)) + 1075) * BINS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
