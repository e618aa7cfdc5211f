"""Week-over-week revenue bridge (price-volume analysis)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from wattlake.functions.dates import load_week
from wattlake.functions.numbers import sum_where
from wattlake.operators.transactions import named_sales, filter_priced
from wattlake.sources.dated_table import date_span


def revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Decompose each energy type's weekly revenue change into four effects that sum to it exactly.

    `gained` comes from customers who did not buy the energy type in the previous week, and `lost`
    from customers who stopped buying it. For customers active in both weeks, `volume_effect` is
    the change in quantity at their previous price, and `price_effect` is the remainder.

    If the data starts or ends mid-week, only the days of the week covered by both weeks are
    compared. `days_covered` is the number of those days.
    """
    first_date, end_date = date_span(transactions)
    start_date = first_date + timedelta(7)
    week_start = col("week_start")
    days_covered = (
        datediff(
            least(week_start + 6, lit(end_date)), greatest(week_start, lit(start_date))
        )
        + 1
    )
    quantity = col("quantity")
    previous_quantity = col("previous_quantity")
    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    revenue_at_previous_price = when(
        quantity > 0, quantity * try_divide(previous_revenue, previous_quantity)
    )
    components = {
        "previous_revenue": previous_revenue,
        "gained": when(previous_quantity == 0, revenue),
        "lost": when(quantity == 0, -previous_revenue),
        "volume_effect": revenue_at_previous_price - previous_revenue,
        "price_effect": revenue - revenue_at_previous_price,
        "revenue": revenue,
    }
    totals = [
        coalesce(F.sum(expr), lit(0.0)).alias(name) for name, expr in components.items()
    ]
    weekly_groups = _align_with_previous_week(
        transactions, start_date, end_date
    ).groupBy("week_start", "tipo_energia")
    return weekly_groups.agg(*totals).withColumn("days_covered", days_covered)


def _align_with_previous_week(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate current and previous-week sales per customer and energy type over the date range.

    Each sale is counted toward both its own week and the next, which avoids a self-join.
    """
    is_current_week = col("days_ahead") == 0
    return (
        filter_priced(named_sales(transactions))
        .withColumn("days_ahead", explode(lit([0, 7])))
        .withColumn("week_start", date_add(load_week(), "days_ahead"))
        .filter(date_add("load_date", "days_ahead").between(start_date, end_date))
        .groupBy("week_start", "tipo_energia", "nombre_entidad")
        .agg(
            sum_where(is_current_week, "cantidad_comprada").alias("quantity"),
            sum_where(is_current_week, "amount").alias("revenue"),
            sum_where(~is_current_week, "cantidad_comprada").alias("previous_quantity"),
            sum_where(~is_current_week, "amount").alias("previous_revenue"),
        )
    )
