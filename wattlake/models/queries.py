"""Entry points that fit each model on the tables in a data directory and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.models import (
    consumption,
    demand,
    id_types,
    lapse,
    linkage,
    sale_prices,
    segments,
)
from wattlake.sources.tables import Tables


def forecast_daily_demand(
    spark: SparkSession, data_dir: str, horizon: int = 7
) -> DataFrame:
    """Backtest each source's daily demand forecast against actuals for the last `horizon` days."""
    return demand.backtest(Tables(spark, data_dir).transactions, horizon)


def plan_energy_purchases(
    spark: SparkSession, data_dir: str, horizon: int = 7
) -> DataFrame:
    """Forecast demand per source for the next `horizon` days and compare it with recent purchases."""
    return demand.purchase_plan(Tables(spark, data_dir).transactions, horizon)


def impute_sale_prices(
    spark: SparkSession, data_dir: str, holdout_days: int = 7
) -> DataFrame:
    """Impute missing or invalid sale prices, and predict holdout prices for evaluation."""
    return sale_prices.impute_prices(Tables(spark, data_dir).transactions, holdout_days)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments by purchase frequency, quantity and unit price."""
    return segments.segment(Tables(spark, data_dir).transactions)


def infer_id_type(
    spark: SparkSession, data_dir: str, holdout_days: int = 28
) -> DataFrame:
    """Predict an ID type for every customer name, training on names with a known type."""
    return id_types.infer_id_types(Tables(spark, data_dir).customers, holdout_days)


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, horizon: int = 14
) -> DataFrame:
    """Score each customer's risk of no purchases for `horizon` days, with the observed outcome."""
    tables = Tables(spark, data_dir)
    return lapse.score(tables.transactions, tables.customers, horizon)


def link_customer_records(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Link customer records of the same party without merging parties that only share a name."""
    return linkage.link_records(Tables(spark, data_dir).customers, threshold)


def unusual_consumption(
    spark: SparkSession, data_dir: str, threshold: float = 4.5
) -> DataFrame:
    """Score each sale's quantity against the customer's baseline."""
    return consumption.score_sales(Tables(spark, data_dir).transactions, threshold)
