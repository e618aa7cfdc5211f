"""Wholesale and retail unit prices: levels, dispersion, outliers and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    last,
    log,
    percentile_approx,
    stddev_samp,
)

from wattlake.functions.dates import load_month, trailing_days_window
from wattlake.operators.fixed_effects import fit_day_effects
from wattlake.operators.frames import union_all
from wattlake.operators.joins import Lookup
from wattlake.operators.medians import exact_median
from wattlake.operators.transactions import (
    is_purchase,
    is_sale,
    named_sales,
    filter_priced,
    filter_finite,
    filter_positive,
)
from wattlake.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def effective_wholesale_prices(transactions: DataFrame) -> DataFrame:
    """Return the volume-weighted purchase price per energy type and trading day, forward-filled."""
    sale_dates = transactions.filter(is_sale()).select("tipo_energia", "load_date")
    daily_price = F.sum("amount") / F.sum("cantidad_comprada")
    date_window = Window.partitionBy("tipo_energia").orderBy("load_date")
    return (
        union_all([filter_priced(transactions.filter(is_purchase())), sale_dates])
        .filter(col("tipo_energia").isNotNull())
        .groupBy("tipo_energia", "load_date")
        .agg(daily_price.alias("wholesale_price"))
        .withColumn(
            "wholesale_price",
            last("wholesale_price", ignorenulls=True).over(date_window),
        )
    )


def rolling_wholesale_price(transactions: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each energy type's daily purchase price with its rolling mean and volatility."""
    trailing_window = trailing_days_window(
        Window.partitionBy("tipo_energia"), window_days
    )
    return (
        filter_priced(transactions.filter(is_purchase()))
        .groupBy("tipo_energia", "load_date")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("cantidad_comprada").alias("quantity"),
        )
        .withColumn("day_price", col("amount") / col("quantity"))
        .select(
            "tipo_energia",
            "load_date",
            "day_price",
            count("*").over(trailing_window).cast("int").alias("window_days"),
            (
                F.sum("amount").over(trailing_window)
                / F.sum("quantity").over(trailing_window)
            ).alias("window_price"),
            stddev_samp("day_price").over(trailing_window).alias("volatility"),
        )
    )


def find_price_outliers(
    transactions: DataFrame, mad_threshold: float = 6.0
) -> DataFrame:
    """Return transactions priced more than `mad_threshold` MADs from their group's median.

    Transactions are grouped by load date, transaction type and energy type. Both the median and
    the median absolute deviation (MAD) are exact.
    """
    group_keys = ["load_date", "tipo_transaccion", "tipo_energia"]
    valid_df = filter_finite(
        transactions.select(*group_keys, "nombre_entidad", "precio"), "precio"
    )
    price_counts = materialize(valid_df.groupBy(*group_keys, "precio").count())
    medians = exact_median(price_counts, group_keys, col("precio"), col("count"))
    prices_with_median = Lookup(
        medians.withColumnRenamed("median", "median_price"), group_keys
    ).add_to(price_counts)
    abs_deviation = F.abs(col("precio") - col("median_price"))
    group_stats = (
        exact_median(
            prices_with_median,
            [*group_keys, "median_price"],
            abs_deviation,
            col("count"),
        )
        .withColumnRenamed("median", "median_deviation")
        .filter(col("median_deviation") > 0)
    )
    enriched_df = Lookup(group_stats, group_keys).add_to(valid_df)
    return enriched_df.filter(abs_deviation > mad_threshold * col("median_deviation"))


def estimate_price_quantiles(
    transactions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p05, p50 and p95 prices per month, transaction type and energy type.

    The relative rank error is at most 1/`accuracy`.
    """
    estimates = percentile_approx("precio", list(QUANTILES.values()), accuracy)
    return (
        filter_finite(transactions, "precio")
        .groupBy(load_month().alias("month"), "tipo_transaccion", "tipo_energia")
        .agg(
            count("*").alias("price_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def retail_price_index(transactions: DataFrame) -> DataFrame:
    """Compute a daily retail price index (first day = 100) with account fixed effects.

    An account is a (customer, energy type) pair, so changes in sales mix do not move the index.
    """
    sales = named_sales(transactions).filter(col("tipo_energia").isNotNull())
    log_prices = filter_positive(sales, "precio").withColumn("log_price", log("precio"))
    day_effects = fit_day_effects(
        log_prices, ["nombre_entidad", "tipo_energia"], "load_date", "log_price"
    )
    return day_effects.select(
        "load_date",
        col("row_count").alias("sale_count"),
        (100 * exp("effect")).alias("price_index"),
    )
