"""Streaming queries that process all files in a data directory and return the result table."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.entities import TRANSACTIONS
from wattlake.plans.scratch_lakes import create_staged_lake
from wattlake.sources.scratch import create_scratch_lake
from wattlake.sources.tables import Tables
from wattlake.streaming import landing, live_tables, sales_pairs, staged_zone
from wattlake.streaming.jobs import FILES_PER_BATCH, StreamJobs
from wattlake.streaming.spells import ActivitySpells


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Ingest export files incrementally and return the final version of each raw key."""
    lake = create_scratch_lake(spark)
    StreamJobs(Tables(spark, data_dir), lake, files_per_batch).land().awaitTermination()
    return landing.get_manifest_table(spark, lake).read().drop("run_at")


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Aggregate streamed transactions into weekly totals per transaction type and energy source."""
    lake = create_scratch_lake(spark)
    StreamJobs(
        Tables(spark, data_dir), lake, files_per_batch
    ).weekly_totals().awaitTermination()
    return live_tables.weekly_totals(spark, lake).read()


def stream_current_customers(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return the latest record per customer ID from a stream that may be out of order."""
    lake = create_scratch_lake(spark)
    StreamJobs(
        Tables(spark, data_dir), lake, files_per_batch
    ).customers().awaitTermination()
    return live_tables.get_live_customers_table(spark, lake).read()


def stream_sales_with_customers(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Build the sales report from streams of sales and customers."""
    lake = create_scratch_lake(spark)
    StreamJobs(
        Tables(spark, data_dir), lake, files_per_batch
    ).sales_report().awaitTermination()
    return sales_pairs.read_pairs(spark, lake)


def stream_customer_activity_spells(
    spark: SparkSession,
    data_dir: str,
    max_gap: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize streamed sales into activity spells per customer and flag those that ended."""
    lake = create_scratch_lake(spark)
    StreamJobs(Tables(spark, data_dir), lake, files_per_batch).spells(
        max_gap
    ).awaitTermination()
    return ActivitySpells(spark, lake, max_gap).read()


def stream_replace_loads(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Apply a stream of corrected exports to staged transactions and summarize each load date."""
    lake = create_staged_lake(spark, data_dir, [TRANSACTIONS])
    StreamJobs(
        Tables(spark, data_dir), lake, files_per_batch
    ).correct().awaitTermination()
    return staged_zone.describe_corrected_loads(spark, lake)
