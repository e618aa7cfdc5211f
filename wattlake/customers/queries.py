"""Entry points for running customer jobs and reports on a folder of tables."""

from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattlake.customers import activity, identity, matching, records, revenue
from wattlake.customers.sales_table import SalesTable
from wattlake.entities import CUSTOMERS
from wattlake.operators.frames import union_all
from wattlake.sources.dated_table import distinct_dates
from wattlake.sources.scratch import create_scratch_lake
from wattlake.sources.tables import Tables


def upsert_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer loads in monthly batches into a table with one current record per ID."""
    customers = Tables(spark, data_dir).customers
    table = records.current_customers(spark, create_scratch_lake(spark))
    for _, month_dates in groupby(
        distinct_dates(customers), key=lambda day: day.replace(day=1)
    ):
        records.merge_loads(
            table, customers.filter(col("load_date").isin(*month_dates))
        )
    return table.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer ID."""
    return records.publish_history(
        Tables(spark, data_dir).customers, create_scratch_lake(spark)
    )


def sales_with_customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the latest customer record as of its load date."""
    tables = Tables(spark, data_dir)
    return records.join_sales_as_of(tables.transactions, tables.customers)


def refresh_sales_report(
    spark: SparkSession, data_dir: str, refreshes: int = 3
) -> DataFrame:
    """Build the sales report table, loading the last `refreshes` days incrementally."""
    tables = Tables(spark, data_dir)
    report = SalesTable(spark, create_scratch_lake(spark))
    inputs = tables.transactions, tables.customers
    if load_dates := distinct_dates(union_all(inputs)):
        report.build(*inputs, through=load_dates[-1] - timedelta(refreshes))
        for days_back in reversed(range(refreshes)):
            report.refresh(*inputs, day=load_dates[-1] - timedelta(days_back))
    return report.read()


def recover_sales_by_folded_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest customers for unmatched sales, ignoring case, accents, spacing and punctuation."""
    tables = Tables(spark, data_dir)
    return matching.match_normalized_names(tables.transactions, tables.customers)


def suggest_customer_names(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest customer name for each mistyped name on a sale."""
    tables = Tables(spark, data_dir)
    return matching.fuzzy_match_names(
        tables.transactions, tables.customers, max_distance
    )


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that map to multiple names, ID types or raw spellings."""
    return identity.find_id_conflicts(Tables(spark, data_dir).raw(CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked transitively by renames and ID corrections."""
    return identity.cluster_ids_by_shared_name(Tables(spark, data_dir).customers)


def customer_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's sales by month, with the previous month for comparison."""
    tables = Tables(spark, data_dir)
    return revenue.build_monthly_statements(tables.transactions, tables.customers)


def customer_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gross margin on each customer at wholesale prices."""
    return revenue.compute_margins(Tables(spark, data_dir).transactions)


def sales_rollup_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by city and energy source, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return revenue.rollup_sales_by_city(tables.transactions, tables.customers)


def top_customers_by_energy(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top customers per energy source and month."""
    return revenue.get_top_customers(Tables(spark, data_dir).transactions, count)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue to measure revenue concentration."""
    return revenue.compute_revenue_concentration(Tables(spark, data_dir).transactions)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first purchase week."""
    return activity.compute_retention_cohorts(Tables(spark, data_dir).transactions)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers per day, per trailing week and to date."""
    return activity.estimate_active_customers(Tables(spark, data_dir).transactions)
