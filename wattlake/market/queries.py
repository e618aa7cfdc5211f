"""Supplier, price and volume reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.market import bridge, prices, suppliers, volumes
from wattlake.market.mart import TradingMart
from wattlake.market.monthly_totals import MonthlyTotals
from wattlake.plans.maintenance import with_corrections
from wattlake.sources.scratch import create_scratch_lake
from wattlake.sources.tables import Tables


def purchases_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each purchase against the supplier roster effective on its load date."""
    tables = Tables(spark, data_dir)
    return suppliers.check_purchases(tables.transactions, tables.suppliers)


def supplier_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (supplier, energy source) pairs added or removed between consecutive rosters."""
    return suppliers.roster_changes(Tables(spark, data_dir).suppliers)


def supplier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's monthly volume share and relative price per energy source."""
    return suppliers.purchase_shares(Tables(spark, data_dir).transactions)


def daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare energy bought with energy sold, per source and day."""
    return volumes.energy_balance(Tables(spark, data_dir).transactions)


def frequent_counterparties(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the counterparties that account for a large share of transactions."""
    return volumes.find_heavy_hitters(
        Tables(spark, data_dir).transactions, share, error
    )


def restate_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly totals per counterparty, then merge the corrected loads into them."""
    tables = Tables(spark, data_dir)
    totals = MonthlyTotals(spark, create_scratch_lake(spark))
    totals.apply_loads(tables.transactions)
    totals.restate(tables.corrections)
    return totals.read()


def rolling_purchase_price(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute each source's daily wholesale price with its rolling mean and volatility."""
    return prices.rolling_wholesale_price(Tables(spark, data_dir).transactions, days)


def price_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 6.0
) -> DataFrame:
    """Flag price outliers among comparable transactions in the same load."""
    return prices.find_price_outliers(Tables(spark, data_dir).transactions, deviations)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quantiles per month, transaction type and energy source."""
    return prices.estimate_price_quantiles(Tables(spark, data_dir).transactions)


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a retail price index that controls for customer and energy source mix."""
    return prices.retail_price_index(Tables(spark, data_dir).transactions)


def weekly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly revenue changes into new customer, lost customer, volume and price effects."""
    return bridge.revenue_bridge(Tables(spark, data_dir).transactions)


def build_trading_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corrected loads as facts with party and energy dimensions, and read them back."""
    tables = Tables(spark, data_dir)
    mart = TradingMart(spark, create_scratch_lake(spark))
    transactions = with_corrections(tables.transactions, tables.corrections)
    mart.build(transactions, tables.customers, tables.suppliers)
    return mart.read()
