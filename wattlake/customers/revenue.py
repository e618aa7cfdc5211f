"""Customer revenue reports. Sales are aggregated by name before joining to customer records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from wattlake.customers.records import get_latest_by_name
from wattlake.functions.dates import load_month
from wattlake.functions.numbers import sum_where
from wattlake.market.prices import effective_wholesale_prices
from wattlake.operators.joins import Lookup
from wattlake.operators.ranking import rank_with_running_total
from wattlake.operators.transactions import (
    filter_billed,
    is_sale,
    named_sales,
    filter_priced,
)

# Rollup level labels, indexed by grouping ID.
ROLLUP_LEVELS = ["city_energy", "city", "energy", "total"]


def build_monthly_statements(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by name, adding the latest ID and city and the prior month's total."""
    monthly_totals = (
        filter_billed(named_sales(transactions))
        .groupBy("nombre_entidad", load_month().alias("month"))
        .agg(
            count("*").alias("sale_count"),
            F.sum("cantidad_comprada").alias("quantity"),
            F.sum("amount").alias("total_amount"),
        )
    )
    month_window = Window.partitionBy("nombre_entidad").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    latest_customers = get_latest_by_name(customers, "identificacion", "ciudad")
    return monthly_totals.join(latest_customers, "nombre_entidad", "left").select(
        "nombre_entidad",
        "month",
        "identificacion",
        "ciudad",
        "sale_count",
        "quantity",
        "total_amount",
        when(is_consecutive, lag("total_amount").over(month_window)).alias(
            "previous_amount"
        ),
    )


def compute_margins(transactions: DataFrame) -> DataFrame:
    """Compute revenue minus energy cost per customer name, using each day's wholesale price.

    Sales of an energy type that had not yet been purchased are counted as uncosted and excluded
    from the sums.
    """
    price_lookup = Lookup(
        effective_wholesale_prices(transactions), ["tipo_energia", "load_date"]
    )
    sales = price_lookup.add_to(filter_priced(named_sales(transactions)), "left")
    is_costed = col("wholesale_price").isNotNull()
    return (
        sales.withColumn("cost", col("cantidad_comprada") * col("wholesale_price"))
        .groupBy("nombre_entidad")
        .agg(
            count_if(is_costed).alias("costed_sales"),
            count_if(~is_costed).alias("uncosted_sales"),
            sum_where(is_costed, "amount").alias("revenue"),
            sum_where(is_costed, "cost").alias("cost"),
        )
        .withColumn("margin", col("revenue") - col("cost"))
    )


def rollup_sales_by_city(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by latest customer city and energy type, with subtotals and a grand total."""
    customer_totals = (
        filter_billed(transactions.filter(is_sale()))
        .groupBy("nombre_entidad", "tipo_energia")
        .agg(count("*").alias("sales"), F.sum("amount").alias("amount"))
    )
    level = get(lit(ROLLUP_LEVELS), grouping_id().cast("int"))
    return (
        customer_totals.join(
            get_latest_by_name(customers, "ciudad"), "nombre_entidad", "left"
        )
        .cube("ciudad", "tipo_energia")
        .agg(
            level.alias("level"),
            F.sum("sales").alias("sale_count"),
            count_distinct("nombre_entidad").alias("customer_count"),
            F.sum("amount").alias("total_amount"),
        )
        .select(
            "level",
            "ciudad",
            "tipo_energia",
            "sale_count",
            "customer_count",
            "total_amount",
        )
    )


def get_top_customers(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customer names by revenue for each month and energy type.

    Spark limits each task's rows to the top `top_n` before the shuffle, so no task has to rank
    all rows of an energy type.
    """
    rank_window = Window.partitionBy("month", "tipo_energia").orderBy(
        desc("total_amount"), "nombre_entidad"
    )
    return (
        filter_billed(named_sales(transactions))
        .groupBy(load_month().alias("month"), "tipo_energia", "nombre_entidad")
        .agg(F.sum("amount").alias("total_amount"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("month", "tipo_energia", "position", "nombre_entidad", "total_amount")
    )


def compute_revenue_concentration(transactions: DataFrame) -> DataFrame:
    """Rank customer names with positive revenue, highest first, with share and cumulative share."""
    revenues = (
        filter_billed(named_sales(transactions))
        .groupBy("nombre_entidad")
        .agg(F.sum("amount").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    sort_order = [desc("revenue"), asc("nombre_entidad")]
    return rank_with_running_total(revenues, sort_order, "revenue").select(
        "nombre_entidad",
        "revenue",
        "position",
        (col("revenue") / col("grand_total")).alias("share"),
        (col("running_total") / col("grand_total")).alias("cumulative_share"),
    )
