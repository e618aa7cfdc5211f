"""Tables maintained incrementally by Spark's built-in streaming aggregation.

Rows are partially aggregated before reaching the state store, so a hot key costs one update per
task, and each micro-batch writes only the keys that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattlake.customers.records import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    filter_records_with_id,
    latest_record_agg,
)
from wattlake.functions.dates import load_week
from wattlake.functions.numbers import is_finite, sum_where
from wattlake.operators.standardize import standardize
from wattlake.operators.transactions import with_amount
from wattlake.sources.keyed_table import KeyedTable
from wattlake.sources.lake import Lake
from wattlake.streaming.runner import start

WEEKLY_KEYS = ["week_start", "tipo_transaccion", "tipo_energia"]
WEEKLY_SCHEMA = (
    "week_start date, tipo_transaccion string, tipo_energia string, "
    "row_count bigint, priced_count bigint, quantity double, total_amount double"
)


def weekly_totals(spark: SparkSession, lake: Lake) -> KeyedTable:
    return KeyedTable(spark, lake.curated("weekly_totals"), WEEKLY_SCHEMA, WEEKLY_KEYS)


def start_weekly_totals_stream(
    raw_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate transactions by week, type and energy source. Late rows update their own week."""
    is_priced = is_finite("amount")
    totals_df = (
        with_amount(standardize(raw_df))
        .withColumn("week_start", load_week())
        .groupBy(WEEKLY_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_if(is_priced).alias("priced_count"),
            sum_where(is_priced, "cantidad_comprada").alias("quantity"),
            sum_where(is_priced, "amount").alias("total_amount"),
        )
    )
    writer = _upsert_writer(totals_df, weekly_totals(raw_df.sparkSession, lake))
    return start(writer, lake, "weekly_totals", trigger_interval)


def get_live_customers_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    schema = f"{RECORD_SCHEMA}, load_date date, record_count bigint"
    return KeyedTable(spark, lake.curated("live_customers"), schema, ["identificacion"])


def start_live_customers_stream(
    raw_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest record per customer ID. Late-arriving older records are only counted."""
    latest_df = (
        filter_records_with_id(standardize(raw_df))
        .groupBy("identificacion")
        .agg(latest_record_agg("load_date"), count("*").alias("record_count"))
        .select("*", "newest.*")
        .select(*RECORD_COLUMNS, "load_date", "record_count")
    )
    writer = _upsert_writer(
        latest_df, get_live_customers_table(raw_df.sparkSession, lake)
    )
    return start(writer, lake, "live_customers", trigger_interval)


def _upsert_writer(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(batch_df, batch_id)
        else:
            # Spark commits state only if the batch is computed, so evaluate replayed batches too.
            batch_df.write.format("noop").save(mode="overwrite")

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
