"""Checks for joins on name: unmatched keys, fan-out and late-arriving records.

Each side is aggregated by name before the join to avoid skew from hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    nullif,
    when,
)

from wattlake.functions.numbers import is_finite, sum_where
from wattlake.operators.frames import union_with_label
from wattlake.operators.transactions import (
    is_purchase,
    is_sale,
    named_sales,
    with_amount,
)


def unknown_counterparties(
    transactions: DataFrame, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate by name the sales with no matching customer and purchases with no supplier."""
    totals_df = (
        with_amount(transactions.filter(is_sale() | is_purchase()))
        .groupBy("tipo_transaccion", "nombre_entidad")
        .agg(
            count("*").alias("row_count"),
            sum_where(is_finite("amount"), "amount").alias("total_amount"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    names_by_role = {
        "customer": customers.select(col("nombre").alias("nombre_entidad")),
        "supplier": suppliers.select(col("nombre_proveedor").alias("nombre_entidad")),
    }
    roles_df = (
        union_with_label(names_by_role, "role")
        .groupBy("nombre_entidad")
        .agg(
            *[
                bool_or(col("role") == role).alias(f"is_{role}")
                for role in names_by_role
            ]
        )
    )
    is_customer, is_supplier = (
        coalesce(f"is_{role}", lit(False)) for role in names_by_role
    )
    return (
        totals_df.join(roles_df, "nombre_entidad", "left")
        .filter(~when(is_sale(), is_customer).otherwise(is_supplier))
        .select(*totals_df.columns, (is_customer | is_supplier).alias("in_other_table"))
    )


def name_fanout(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Find duplicate customer names that fan out sales; ID and load counts indicate the cause."""
    duplicate_names_df = (
        customers.groupBy("nombre")
        .agg(
            count("*").alias("customer_rows"),
            count_distinct(nullif("identificacion", lit(""))).alias("id_count"),
            count_distinct("load_date").alias("load_count"),
        )
        .filter(col("customer_rows") > 1)
    )
    sale_counts_df = (
        _sales_by_name(transactions)
        .groupBy("nombre")
        .agg(count("*").alias("sale_rows"))
    )
    return duplicate_names_df.join(sale_counts_df, "nombre").select(
        "nombre",
        "customer_rows",
        "sale_rows",
        "id_count",
        "load_count",
        (col("sale_rows") * (col("customer_rows") - 1)).alias("surplus_rows"),
    )


def late_arriving_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers first loaded after their first sale, and count the sales loaded earlier."""
    first_seen_df = customers.groupBy("nombre").agg(
        F.min("load_date").alias("first_record_date")
    )
    daily_sales_df = _sales_by_name(transactions).groupBy("nombre", "load_date").count()
    return (
        daily_sales_df.join(first_seen_df, "nombre")
        .filter(col("load_date") < col("first_record_date"))
        .groupBy("nombre", "first_record_date")
        .agg(
            F.min("load_date").alias("first_sale_date"),
            F.sum("count").alias("early_sales"),
        )
        .withColumn("days_late", datediff("first_record_date", "first_sale_date"))
        .select(
            "nombre", "first_sale_date", "first_record_date", "days_late", "early_sales"
        )
    )


def _sales_by_name(transactions: DataFrame) -> DataFrame:
    return named_sales(transactions).withColumnRenamed("nombre_entidad", "nombre")
