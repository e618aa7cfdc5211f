"""Active customer counts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from wattlake.functions.dates import load_week, trailing_days_window
from wattlake.operators.transactions import named_sales

# 2**14 registers give a standard error below 1% in at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14


def compute_retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first purchase week."""
    active_weeks = (
        named_sales(transactions)
        .select("nombre_entidad", load_week().alias("week"))
        .distinct()
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("nombre_entidad"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def estimate_active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct buyer counts.

    Each day is aggregated into one HyperLogLog sketch, so names are never shuffled and the
    windows only process one row per day.
    """
    # Hash the names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("nombre_entidad"), HLL_LG_CONFIG_K)
    daily_sketches = (
        named_sales(transactions).groupBy("load_date").agg(sketch.alias("sketch"))
    )
    merged_sketch = hll_union_agg("sketch")
    metric_sketches = {
        "customers_day": col("sketch"),
        "customers_7d": merged_sketch.over(
            trailing_days_window(Window.partitionBy(), 7)
        ),
        "customers_to_date": merged_sketch.over(Window.orderBy(unix_date("load_date"))),
    }
    estimates = [
        hll_sketch_estimate(expr).alias(name) for name, expr in metric_sketches.items()
    ]
    return daily_sketches.select("load_date", *estimates)
