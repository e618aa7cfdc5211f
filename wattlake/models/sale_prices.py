"""Unit price imputation for sales with missing or invalid prices."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    last,
    lit,
    log,
    when,
)

from wattlake.functions.numbers import is_positive
from wattlake.operators.joins import Lookup
from wattlake.operators.transactions import named_sales
from wattlake.sources.dated_table import date_span
from wattlake.sources.scratch import materialize

MARKET_KEYS = ["tipo_energia", "load_date"]
# No real tariff deviates this much from the market price; it indicates a misplaced decimal point.
MAX_LOG_PREMIUM = math.log(4)


def impute_prices(transactions: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Predict a price for each (day, customer, source) that has invalid prices or is in the holdout.

    The prediction is the source's daily market level times the customer's average premium. The
    last `holdout_days` days are excluded from training so their `actual_price` can be used to
    evaluate the error.
    """
    valid_price = when(is_positive("precio"), col("precio"))
    # Pre-aggregate to one row per customer, source and day, regardless of the number of sales.
    daily_prices = materialize(
        named_sales(transactions)
        .filter(col("tipo_energia").isNotNull())
        .groupBy("load_date", "nombre_entidad", "tipo_energia")
        .agg(
            count_if(valid_price.isNull()).alias("missing_count"),
            avg(valid_price).alias("actual_price"),
            avg(log(valid_price)).alias("log_price"),
        )
    )
    cutoff = date_span(transactions)[1] - timedelta(holdout_days)
    levels, premiums = _learn(daily_prices, cutoff)
    scoring_data = daily_prices.filter(
        (col("load_date") > cutoff) | (col("missing_count") > 0)
    )
    predicted_price = exp(col("level") + coalesce("premium", lit(0)))
    return (
        levels.add_to(scoring_data)
        .join(premiums, "nombre_entidad", "left")
        .select(
            *daily_prices.drop("log_price").columns,
            predicted_price.alias("predicted_price")
        )
    )


def _learn(daily_prices: DataFrame, cutoff: date) -> tuple[Lookup, DataFrame]:
    """Fit the market `level` per source and day and the `premium` per customer, in log space."""
    is_training = col("load_date") <= cutoff
    mean_log_price = avg(when(is_training, col("log_price")))
    market_means = Lookup(
        daily_prices.groupBy(MARKET_KEYS).agg(mean_log_price.alias("mean")), MARKET_KEYS
    )
    log_premium = col("log_price") - col("mean")
    inliers = market_means.add_to(daily_prices.filter(is_training)).filter(
        F.abs(log_premium) < MAX_LOG_PREMIUM
    )
    premiums = materialize(
        inliers.groupBy("nombre_entidad").agg(avg(log_premium).alias("premium"))
    )
    observed_levels = (
        inliers.join(premiums, "nombre_entidad")
        .groupBy(MARKET_KEYS)
        .agg(avg(col("log_price") - col("premium")).alias("observed"))
    )

    # Forward-fill missing levels per source, then backward-fill, then fall back to the global mean.
    source_window = Window.partitionBy("tipo_energia")
    level = coalesce(
        last("observed", ignorenulls=True).over(source_window.orderBy("load_date")),
        last("observed", ignorenulls=True).over(
            source_window.orderBy(desc("load_date"))
        ),
        market_means.rows.agg(avg("mean")).scalar(),
    )
    levels = market_means.rows.join(observed_levels, MARKET_KEYS, "left").select(
        *MARKET_KEYS, level.alias("level")
    )
    return Lookup(levels, MARKET_KEYS), premiums
