"""Build current records, SCD Type 2 history and as-of joins from daily customer loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, row_number, struct, when

from wattlake.functions.numbers import line_total
from wattlake.functions.text import is_non_empty
from wattlake.operators.frames import greatest_per_key
from wattlake.operators.joins import Lookup, as_of_join
from wattlake.operators.transactions import is_sale
from wattlake.sources.keyed_table import KeyedTable
from wattlake.sources.lake import Lake
from wattlake.sources.scratch import materialize

RECORD_COLUMNS = ("tipo_identificacion", "identificacion", "nombre", "ciudad")
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
# Tie-breaker for duplicate IDs within a load: keep the record that sorts last by these columns.
ATTRIBUTE_COLUMNS = ("nombre", "ciudad", "tipo_identificacion")


def filter_records_with_id(customers: DataFrame) -> DataFrame:
    """Return the staged records that have a non-empty ID."""
    return customers.filter(is_non_empty("identificacion")).select(
        *RECORD_COLUMNS, "load_date"
    )


def latest_record_agg(date_column: str) -> Column:
    """Return an aggregate that selects the latest record as a struct aliased `newest`."""
    return F.max(struct(date_column, *ATTRIBUTE_COLUMNS)).alias("newest")


def current_customers(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the curated table with one current record per ID."""
    schema = f"{RECORD_SCHEMA}, first_load_date date, last_load_date date"
    return KeyedTable(
        spark, lake.curated("current_customers"), schema, ["identificacion"]
    )


def merge_loads(table: KeyedTable, customers: DataFrame) -> None:
    """Upsert staged loads into the current customers table, writing only the incoming IDs.

    The record with the latest load date is kept, so loads can arrive out of order or be replayed.
    """
    incoming = _to_current_schema(customers)
    existing = table.read(only=incoming.select("identificacion").distinct())
    table.upsert(_merge_records_by_id(incoming.unionByName(existing)))


def restate_loads(
    table: KeyedTable, customers: DataFrame, load_dates: Sequence[date]
) -> None:
    """Apply the loads for `load_dates`, retracting records from earlier versions of those loads.

    `customers` must contain all staged loads. An ID whose first or last record came from these
    dates is recomputed from all loads, and deleted if it no longer appears in any. If there are
    no such IDs, no other partitions are read.
    """
    in_load_dates = col("load_date").isin(load_dates)
    is_stale = col("first_load_date").isin(load_dates) | col("last_load_date").isin(
        load_dates
    )
    stale_ids = Lookup(
        table.read().filter(is_stale).select("identificacion"), ["identificacion"]
    )
    if stale_ids.is_empty:
        merge_loads(table, customers.filter(in_load_dates))
        return
    incoming = _to_current_schema(
        customers.filter(in_load_dates).unionByName(
            stale_ids.add_to(customers.filter(~in_load_dates))
        )
    )
    existing = table.read(only=incoming.select("identificacion").distinct()).filter(
        ~is_stale
    )
    merged = materialize(_merge_records_by_id(incoming.unionByName(existing)))
    table.upsert(
        merged, deleted=stale_ids.rows.join(merged, "identificacion", "left_anti")
    )


def diff_customer_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two customer snapshots, returning each ID's last known record and `change_type`."""
    load_date = col("last_load_date").alias("load_date")
    record = struct("tipo_identificacion", "nombre", "ciudad", load_date)
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return (
        before.select("identificacion", record.alias("old"))
        .join(
            after.select("identificacion", record.alias("new")),
            "identificacion",
            "full",
        )
        .withColumn("last", coalesce(new, old))
        .select("identificacion", "last.*", change_type.alias("change_type"))
    )


def versions(customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions per ID, valid from `valid_from` until `valid_to` (exclusive)."""
    daily_records = greatest_per_key(
        filter_records_with_id(customers),
        ["identificacion", "load_date"],
        ATTRIBUTE_COLUMNS,
    )
    # After deduplication, each ID has at most one row per day, however often it was exported.
    id_window = Window.partitionBy("identificacion").orderBy("load_date")
    attributes = struct(*ATTRIBUTE_COLUMNS)
    flagged_records = daily_records.withColumn(
        "is_same", attributes.eqNullSafe(lag(attributes).over(id_window))
    )
    return flagged_records.filter(~col("is_same")).select(
        *RECORD_COLUMNS,
        row_number().over(id_window).alias("version"),
        col("load_date").alias("valid_from"),
        lead("load_date").over(id_window).alias("valid_to"),
    )


def history(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the curated history table that stores the output of `versions`."""
    schema = f"{RECORD_SCHEMA}, version int, valid_from date, valid_to date"
    keys = ["identificacion", "version"]
    return KeyedTable(spark, lake.curated("customer_history"), schema, keys)


def publish_history(customers: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the history table from all staged loads, keeping the old data readable until done."""
    table = history(customers.sparkSession, lake)
    table.rebuild(versions(customers))
    return table.read()


def get_latest_by_name(customers: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest record per name, breaking ties by their highest values."""
    records = customers.select(
        col("nombre").alias("nombre_entidad"), "load_date", *columns
    )
    return greatest_per_key(records, ["nombre_entidad"], ["load_date", *columns]).drop(
        "load_date"
    )


def join_sales_as_of(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each sale by name to the single latest customer record as of its load date."""
    sales = transactions.filter(is_sale()).select(
        "load_date",
        "nombre_entidad",
        "tipo_energia",
        line_total().alias("total_pagado"),
    )
    records = greatest_per_key(
        customers.select(*RECORD_COLUMNS, "load_date"),
        ["nombre", "load_date"],
        ["identificacion", "ciudad", "tipo_identificacion"],
    ).withColumnsRenamed(
        {"nombre": "nombre_entidad", "load_date": "customer_load_date"}
    )
    return as_of_join(
        sales, records, "nombre_entidad", "load_date", "customer_load_date"
    ).select(
        "load_date",
        "nombre_entidad",
        "tipo_identificacion",
        "identificacion",
        "ciudad",
        "tipo_energia",
        "total_pagado",
        "customer_load_date",
    )


def _to_current_schema(customers: DataFrame) -> DataFrame:
    date_columns = (
        col("load_date").alias(name) for name in ("first_load_date", "last_load_date")
    )
    return filter_records_with_id(customers).select(*RECORD_COLUMNS, *date_columns)


def _merge_records_by_id(records: DataFrame) -> DataFrame:
    latest_by_id = records.groupBy("identificacion").agg(
        latest_record_agg("last_load_date"),
        F.min("first_load_date").alias("first_load_date"),
    )
    return latest_by_id.select("*", "newest.*").select(records.columns)
