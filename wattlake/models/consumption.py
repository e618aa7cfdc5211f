"""Anomaly detection against per-customer quantity baselines, to find meter and billing errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from wattlake.operators.joins import Lookup
from wattlake.operators.transactions import named_sales, filter_finite

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Weight of the population spread when smoothing each customer's, as a pseudo-count of sales.
PRIOR_SALES = 10
# Minimum number of sales needed to distinguish an error from the customer's baseline.
MIN_HISTORY_SALES = 3
DEFAULT_SPREAD, MIN_SPREAD = 0.25, 0.05


def score_sales(transactions: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Compute a robust z-score of log quantity for each named sale with a finite quantity.

    The `verdict` is 'high' or 'low' beyond the threshold and otherwise 'usual'. Zero quantities
    and refunds are 'not_positive', and sales to customers with too few sales are 'no_history'.
    """
    columns = ["load_date", "nombre_entidad", "tipo_energia", "cantidad_comprada"]
    sales = filter_finite(
        named_sales(transactions).select(columns), "cantidad_comprada"
    )
    quantity = col("cantidad_comprada")
    score = col("score")
    verdict = (
        when(quantity <= 0, "not_positive")
        .when(score.isNull(), "no_history")
        .when(score > threshold, "high")
        .when(score < -threshold, "low")
        .otherwise("usual")
    )
    baselines = Lookup(_compute_baselines(sales), ["nombre_entidad"])
    z_score = log(quantity / col("usual_quantity")) / _smoothed_spread(baselines.rows)
    return (
        baselines.add_to(sales, "left")
        .fillna({"history_sales": 0})
        .withColumn("score", when(col("history_sales") >= MIN_HISTORY_SALES, z_score))
        .select(
            *columns,
            "history_sales",
            "usual_quantity",
            "score",
            verdict.alias("verdict")
        )
    )


def _compute_baselines(sales: DataFrame) -> DataFrame:
    """Compute the count, median and log-scale spread of each customer's positive sale quantities.

    Quartiles keep outliers from inflating the spread, and the quantile sketch bounds memory
    usage for hot keys.
    """
    quartiles = percentile_approx("cantidad_comprada", [0.25, 0.5, 0.75], 1000)
    return (
        sales.filter(col("cantidad_comprada") > 0)
        .groupBy("nombre_entidad")
        .agg(
            count("*").alias("history_sales"),
            quartiles[1].cast("double").alias("usual_quantity"),
            (log(quartiles[2] / quartiles[0]) / NORMAL_IQR).alias("spread"),
        )
    )


def _smoothed_spread(baselines: DataFrame) -> Column:
    """Shrink each customer's spread toward the population median, more so for short histories."""
    sale_count = col("history_sales")
    (median_spread,) = (
        baselines.filter(sale_count >= PRIOR_SALES)
        .agg(percentile_approx("spread", 0.5))
        .first()
    )
    prior = DEFAULT_SPREAD if median_spread is None else median_spread
    variance = (sale_count * col("spread") ** 2 + PRIOR_SALES * prior**2) / (
        sale_count + PRIOR_SALES
    )
    return greatest(sqrt(variance), lit(MIN_SPREAD))
