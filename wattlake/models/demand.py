"""Daily demand forecasting per energy source."""

from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
)

from wattlake.operators.joins import Lookup
from wattlake.operators.transactions import is_purchase, is_sale, filter_finite
from wattlake.quality.repairs import source_aliases
from wattlake.sources.dated_table import date_span
from wattlake.sources.scratch import materialize

LEVEL_WINDOW_DAYS = 28
UNSPECIFIED_SOURCE = "unspecified"


def daily_demand(transactions: DataFrame) -> DataFrame:
    """Sum the quantity sold as `demand` for each non-null energy source and day with sales."""
    sales = transactions.filter(is_sale() & col("tipo_energia").isNotNull())
    return (
        filter_finite(sales, "cantidad_comprada")
        .groupBy("tipo_energia", "load_date")
        .agg(F.sum("cantidad_comprada").alias("demand"))
    )


def forecast(
    history: DataFrame, start_date: date, end_date: date, horizon: int
) -> DataFrame:
    """Forecast `horizon` days of demand from the history between `start_date` and `end_date`.

    The `forecast` is a source's recent level times a weekday factor shared by all sources.
    Both use medians to be robust to missing loads and loads that cover two days. The
    `baseline` is the source's daily mean.
    """
    weekday_factor = get(
        lit(_weekday_factors(history, start_date, end_date)), F.weekday("load_date")
    )
    daily_mean = F.sum("demand") / max((end_date - start_date).days + 1, 1)
    baselines = history.groupBy("tipo_energia").agg(daily_mean.alias("baseline"))
    recent_dates = _explode_date_range(
        min(max(start_date, end_date - timedelta(LEVEL_WINDOW_DAYS - 1)), end_date),
        end_date,
    )
    level = F.median(try_divide(coalesce("demand", lit(0)), weekday_factor))
    return (
        baselines.withColumn("load_date", recent_dates)
        .join(history, ["tipo_energia", "load_date"], "left")
        .groupBy("tipo_energia", "baseline")
        .agg(level.alias("level"))
        .withColumn(
            "load_date",
            _explode_date_range(end_date + timedelta(1), end_date + timedelta(horizon)),
        )
        .withColumn("forecast", greatest(col("level") * weekday_factor, lit(0.0)))
        .drop("level")
    )


def backtest(transactions: DataFrame, horizon: int = 7) -> DataFrame:
    """Hold out the last `horizon` days and return their forecast and `actual` demand."""
    start_date, end_date = date_span(transactions)
    cutoff = end_date - timedelta(horizon)
    demand = materialize(daily_demand(transactions))
    predictions = forecast(
        demand.filter(col("load_date") <= cutoff), start_date, cutoff, horizon
    )
    actual = coalesce("demand", lit(0.0))
    return predictions.join(demand, ["tipo_energia", "load_date"], "left").select(
        "tipo_energia", "load_date", actual.alias("actual"), "baseline", "forecast"
    )


def purchase_plan(transactions: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast each source's `expected_demand` for the `horizon` days after the last load.

    `extra_needed` is expected demand minus the quantity bought in the last `horizon` days; it is
    negative where purchases could be reduced. Misspelt codes and synonyms map to their canonical
    source, and rows without a code map to 'unspecified'.
    """
    start_date, end_date = date_span(transactions)
    canonical_source = coalesce("source", "tipo_energia").alias("source")
    aliases = Lookup(
        source_aliases(transactions).select("tipo_energia", canonical_source),
        ["tipo_energia"],
    )
    normalized = aliases.add_to(transactions, "left").withColumn(
        "tipo_energia", coalesce("source", lit(UNSPECIFIED_SOURCE))
    )
    expected_demand = (
        forecast(materialize(daily_demand(normalized)), start_date, end_date, horizon)
        .groupBy("tipo_energia")
        .agg(F.sum("forecast").alias("expected_demand"))
    )
    recent_purchases = normalized.filter(
        is_purchase() & (col("load_date") > end_date - timedelta(horizon))
    )
    purchase_totals = (
        filter_finite(recent_purchases, "cantidad_comprada")
        .groupBy("tipo_energia")
        .agg(F.sum("cantidad_comprada").alias("recently_bought"))
    )
    joined = expected_demand.join(purchase_totals, "tipo_energia", "full").fillna(0.0)
    return joined.select(
        "tipo_energia",
        lit(end_date + timedelta(1)).alias("first_date"),
        lit(end_date + timedelta(horizon)).alias("last_date"),
        "expected_demand",
        "recently_bought",
        (col("expected_demand") - col("recently_bought")).alias("extra_needed"),
    )


def _weekday_factors(
    history: DataFrame, start_date: date, end_date: date
) -> list[float]:
    """Return each weekday's median total demand, normalized to a mean of 1, Monday first."""
    daily_totals = dict(history.groupBy("load_date").sum("demand").collect())
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    weekday_medians = {
        weekday: max(
            median(
                daily_totals.get(day, 0.0) for day in days if day.weekday() == weekday
            ),
            0.0,
        )
        for weekday in {day.weekday() for day in days}
    }
    if not any(weekday_medians.values()):
        return [1.0] * 7
    overall_mean = fmean(weekday_medians.values())
    return [
        weekday_medians.get(weekday, overall_mean) / overall_mean
        for weekday in range(7)
    ]


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(sequence(lit(start_date), lit(end_date)))
