"""Supplier roster and purchase analysis. Each supplier load is a full snapshot of the roster."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, try_divide, when

from wattlake.functions.dates import load_month
from wattlake.functions.numbers import line_total
from wattlake.operators.frames import literal_frame
from wattlake.operators.joins import Lookup
from wattlake.operators.transactions import is_purchase, filter_priced
from wattlake.sources.dated_table import distinct_dates
from wattlake.sources.scratch import materialize


def check_purchases(transactions: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one row per purchase with its effective roster date and validation `status`.

    The status is 'listed', 'other_energy' if the roster has the supplier but not for this
    source, 'unlisted', or 'no_roster' before the first roster.
    """
    purchases = transactions.filter(is_purchase()).select(
        "load_date",
        "nombre_entidad",
        "tipo_energia",
        line_total().alias("total_pagado"),
    )
    dated_purchases = _with_roster_date(purchases, suppliers)
    roster = suppliers.withColumnsRenamed(
        {"load_date": "roster_date", "nombre_proveedor": "nombre_entidad"}
    )
    flagged_purchases = dated_purchases
    for flag_col, join_keys in {
        "has_name": ["roster_date", "nombre_entidad"],
        "has_source": ["roster_date", "nombre_entidad", "tipo_energia"],
    }.items():
        roster_entries = (
            roster.select(join_keys).dropna().distinct().withColumn(flag_col, lit(True))
        )
        flagged_purchases = Lookup(roster_entries, join_keys).add_to(
            flagged_purchases, "left"
        )
    status = (
        when(col("roster_date").isNull(), "no_roster")
        .when(col("has_source"), "listed")
        .when(col("has_name"), "other_energy")
        .otherwise("unlisted")
    )
    return flagged_purchases.select(*dated_purchases.columns, status.alias("status"))


def roster_changes(suppliers: DataFrame) -> DataFrame:
    """Return the (supplier, energy source) pairs added or removed between consecutive rosters."""
    # At most two rows per calendar day: each snapshot is compared with the previous and the next.
    comparisons = literal_frame(
        suppliers.sparkSession,
        [
            (roster_date, load_date, previous_date, change)
            for previous_date, load_date in pairwise(distinct_dates(suppliers))
            for roster_date, change in ((load_date, 1), (previous_date, -1))
        ],
        "roster_date date, load_date date, previous_load_date date, change int",
    )
    key_cols = ["nombre_proveedor", "tipo_energia"]
    return (
        suppliers.filter(col("nombre_proveedor").isNotNull())
        .withColumnRenamed("load_date", "roster_date")
        .join(broadcast(comparisons), "roster_date")
        .groupBy("load_date", *key_cols, "previous_load_date")
        .agg((F.min("change") + F.max("change")).alias("net"))
        .filter(col("net") != 0)
        .withColumn("change_type", when(col("net") > 0, "added").otherwise("removed"))
        .select("load_date", *key_cols, "change_type", "previous_load_date")
    )


def purchase_shares(transactions: DataFrame) -> DataFrame:
    """Compute each supplier's volume share and price-to-market ratio per month and energy source."""
    market_keys = ["month", "tipo_energia"]
    supplier_totals = materialize(
        filter_priced(transactions.filter(is_purchase()))
        .groupBy(load_month().alias("month"), "tipo_energia", "nombre_entidad")
        .agg(
            F.sum("cantidad_comprada").alias("quantity"),
            F.sum("amount").alias("amount"),
        )
    )
    market_stats = supplier_totals.groupBy(market_keys).agg(
        F.sum("quantity").alias("market_quantity"),
        (F.sum("amount") / F.sum("quantity")).alias("market_price"),
    )
    average_price = col("amount") / col("quantity")
    joined = Lookup(market_stats, market_keys).add_to(supplier_totals)
    return joined.select(
        *market_keys,
        "nombre_entidad",
        "quantity",
        (col("quantity") / col("market_quantity")).alias("quantity_share"),
        average_price.alias("average_price"),
        try_divide(average_price, "market_price").alias("price_ratio"),
    )


def _with_roster_date(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add the latest roster date on or before each load date (as-of join via a daily calendar)."""
    roster_dates = distinct_dates(suppliers)
    if not roster_dates:
        return purchases.withColumn("roster_date", lit(None).cast("date"))
    calendar_rows = [
        (start + timedelta(offset), start)
        for start, end in pairwise(roster_dates)
        for offset in range((end - start).days)
    ]
    # One row per calendar day, so the broadcast size is bounded.
    calendar = literal_frame(
        purchases.sparkSession, calendar_rows, "load_date date, in_force date"
    )
    roster_date = coalesce(
        "in_force", when(col("load_date") >= roster_dates[-1], roster_dates[-1])
    )
    return purchases.join(broadcast(calendar), "load_date", "left").select(
        *purchases.columns, roster_date.alias("roster_date")
    )
