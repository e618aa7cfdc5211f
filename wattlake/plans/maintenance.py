"""Apply corrections to staged partitions and compact their files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from wattlake.entities import ENTITIES, TRANSACTIONS
from wattlake.operators.frames import union_with_label
from wattlake.plans.staging import staged_table, staging_ledger
from wattlake.session import run_concurrently
from wattlake.sources.dated_table import FileLayout, distinct_dates
from wattlake.sources.lake import Lake
from wattlake.sources.ledger import Ledger
from wattlake.sources.listing import EMPTY_LOAD_VERSION
from wattlake.sources.raw_files import raw_versions
from wattlake.sources.scratch import materialize

SINGLE_UNCOMPRESSED_LAYOUT = FileLayout(files=1, compression="none")


def drop_superseded(corrections_df: DataFrame) -> DataFrame:
    """Keep only the rows from the latest export of each corrected load date."""
    latest_exports_df = corrections_df.groupBy("load_date").agg(
        F.max("exported_at").alias("exported_at")
    )
    # One row per calendar day, so the broadcast is bounded.
    current_df = corrections_df.join(
        broadcast(latest_exports_df), ["load_date", "exported_at"], "left_semi"
    )
    return current_df.select(corrections_df.columns)


def latest_versions(corrections_df: DataFrame) -> DataFrame:
    """Return the latest version of each corrected load, without the `exported_at` column."""
    return drop_superseded(corrections_df).drop("exported_at")


def with_corrections(loads_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return the loads with each corrected date replaced or added, without writing anything."""
    uncorrected_df = loads_df.filter(
        ~col("load_date").isin(distinct_dates(corrections_df))
    )
    return uncorrected_df.unionByName(latest_versions(corrections_df))


def apply_corrections(
    corrections_df: DataFrame, lake: Lake, entity: str = TRANSACTIONS
) -> None:
    """Overwrite only the corrected partitions, each with its latest standardized version."""
    loads_df = latest_versions(corrections_df)
    load_dates = distinct_dates(corrections_df)
    publish_corrected(corrections_df.sparkSession, lake, entity, loads_df, load_dates)


def publish_corrected(
    spark: SparkSession,
    lake: Lake,
    entity: str,
    loads_df: DataFrame,
    load_dates: Sequence[date],
) -> None:
    """Publish corrected loads and update the ledgers so later jobs do not restore the originals."""
    superseded_versions = raw_versions(spark, lake.raw(entity), load_dates)
    staged_table(spark, lake, entity).publish(loads_df)
    staging_ledger(spark, lake, entity).note(superseded_versions)
    correction_ledger(spark, lake, entity).note(
        dict.fromkeys(load_dates, EMPTY_LOAD_VERSION) | superseded_versions
    )


def correction_ledger(spark: SparkSession, lake: Lake, entity: str) -> Ledger:
    """Return the ledger of all corrected dates and the raw version each correction superseded."""
    return Ledger(spark, lake.progress(f"corrected_{entity}"))


def describe_files(
    spark: SparkSession,
    lake: Lake,
    entities: Sequence[str] = ENTITIES,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Return `files`, `row_count` and `bytes` per staged partition, without reading column data."""
    files_df = union_with_label(
        {name: staged_table(spark, lake, name).files(load_dates) for name in entities}
    )
    return files_df.groupBy("entity", "load_date").agg(
        count("*").alias("files"),
        F.sum("row_count").alias("row_count"),
        F.sum("file_size").alias("bytes"),
    )


def compact(
    spark: SparkSession,
    lake: Lake,
    layout: FileLayout = SINGLE_UNCOMPRESSED_LAYOUT,
    *,
    entities: Sequence[str] = ENTITIES,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rewrite staged partitions with `layout` and return file statistics from before and after.

    A partition's old files are replaced only once all new ones are complete. Each file is written
    by a single task, so use multiple files for large partitions, or pass `FileLayout()` to size
    them by data volume.
    """

    def compact_entity(entity: str) -> None:
        table = staged_table(spark, lake, entity)
        if any(load_dates is None or day in load_dates for day in table.dates()):
            table.publish(table.read(load_dates), layout)

    before_df = materialize(describe_files(spark, lake, entities, load_dates))
    run_concurrently(spark, compact_entity, entities)
    after_df = describe_files(spark, lake, entities, load_dates).withColumnsRenamed(
        {"files": "files_after", "bytes": "bytes_after"}
    )
    return before_df.select(
        "entity", "load_date", col("files").alias("files_before")
    ).join(after_df, ["entity", "load_date"])
