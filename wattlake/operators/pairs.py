"""Full and incremental joins of sales to customer records on exact name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wattlake.operators.joins import Lookup, skew_join
from wattlake.operators.skew import get_shuffle_parallelism, estimate_sort_partitions
from wattlake.operators.transactions import named_sales

JOIN_KEYS = ["nombre_entidad"]
PAIR_COLUMNS = [
    "nombre_entidad",
    "tipo_identificacion",
    "identificacion",
    "ciudad",
    "tipo_energia",
    "sale_load_date",
    "customer_load_date",
]
# If either side has fewer rows than this, skip repartitioning and let Spark broadcast it.
BROADCAST_ROWS = 100_000


def sale_customer_pairs(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each sale to every customer record with the same name, keeping both load dates."""
    sides = _select_sales(transactions), _select_customer_records(customers)
    return skew_join(*sides, JOIN_KEYS, tasks=_estimate_join_partitions(*sides)).select(
        PAIR_COLUMNS
    )


def incremental_pairs(
    transactions: DataFrame, customers: DataFrame, is_new: Column
) -> DataFrame:
    """Return the pairs where the sale, the customer record or both satisfy `is_new`.

    There are usually few new customer records, so historical sales are scanned but not shuffled.
    """
    pairs = sale_customer_pairs(transactions.filter(is_new), customers)
    new_records = Lookup(_select_customer_records(customers.filter(is_new)), JOIN_KEYS)
    if new_records.is_empty:
        return pairs
    return pairs.unionByName(
        new_records.add_to(_select_sales(transactions.filter(~is_new)))
    )


def _estimate_join_partitions(sales: DataFrame, records: DataFrame) -> int | None:
    """Return a partition count if the join needs more than the session provides, else None."""
    total_rows = 0
    for side in (records, sales):
        if (row_count := side.count()) < BROADCAST_ROWS:
            return None
        total_rows += row_count
    num_partitions = estimate_sort_partitions(total_rows)
    return (
        num_partitions
        if num_partitions > get_shuffle_parallelism(sales.sparkSession)
        else None
    )


def _select_sales(transactions: DataFrame) -> DataFrame:
    return named_sales(transactions).select(
        "nombre_entidad", "tipo_energia", col("load_date").alias("sale_load_date")
    )


def _select_customer_records(customers: DataFrame) -> DataFrame:
    return customers.filter(col("nombre").isNotNull()).select(
        col("nombre").alias("nombre_entidad"),
        "tipo_identificacion",
        "identificacion",
        "ciudad",
        col("load_date").alias("customer_load_date"),
    )
