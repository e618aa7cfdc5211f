"""The three standard reports. Each reads all loads of its staged tables without deduplicating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.functions.numbers import line_total
from wattlake.operators.pairs import sale_customer_pairs
from wattlake.sources.lake import Lake
from wattlake.sources.results import save_and_reread


def customers_with_id_type(customers: DataFrame, id_type: str = "CC") -> DataFrame:
    """Return the customer records with the given ID type, including their load dates."""
    return customers.filter(col("tipo_identificacion") == id_type)


def totals_paid(transactions: DataFrame) -> DataFrame:
    """Compute quantity times price for each transaction. Sales and purchases have the same sign."""
    return transactions.select(
        "tipo_transaccion",
        "nombre_entidad",
        "cantidad_comprada",
        "precio",
        line_total().alias("total_pagado"),
    )


def sales_report(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join sales to customers by name to add the customer's ID and city.

    Unmatched sales are dropped, and duplicate customer names produce one row per match.
    """
    return sale_customer_pairs(transactions, customers).drop(
        "sale_load_date", "customer_load_date"
    )


# Maps each report's name in the results folder to its function and input tables.
STANDARD_REPORTS = {
    "customers_by_id_type": (customers_with_id_type, [CUSTOMERS]),
    "transaction_totals": (totals_paid, [TRANSACTIONS]),
    "sales_with_customers": (sales_report, [TRANSACTIONS, CUSTOMERS]),
}


def run_report(
    spark: SparkSession, lake: Lake, database: str, name: str, **options
) -> DataFrame:
    """Run a standard report once on the catalog tables, save it as CSV and return the saved rows."""
    report_fn, entities = STANDARD_REPORTS[name]
    report_df = report_fn(
        *[spark.table(f"{database}.{entity}") for entity in entities], **options
    )
    return save_and_reread(report_df, lake, name)
