"""Stream new rows and corrected loads into the staged transactions table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from wattlake.entities import TRANSACTIONS
from wattlake.functions.numbers import is_finite, sum_where
from wattlake.operators.frames import literal_frame, union_all
from wattlake.operators.standardize import standardize
from wattlake.operators.transactions import with_amount
from wattlake.plans.maintenance import (
    correction_ledger,
    publish_corrected,
    drop_superseded,
)
from wattlake.plans.staging import read_staged, staged_table
from wattlake.sources import storage
from wattlake.sources.dated_table import (
    AUTO_SIZED_LAYOUT,
    DatePartitionedTable,
    list_date_partitions,
)
from wattlake.sources.keyed_table import LogStructuredTable, KeyedTable
from wattlake.sources.lake import Lake
from wattlake.streaming.runner import start

VERSION_KEYS = ["load_date", "exported_at"]
VERSION_SCHEMA = "load_date date, exported_at timestamp_ntz"


def start_staging_stream(
    raw_df: DataFrame, lake: Lake, entity: str = TRANSACTIONS, every: str | None = None
) -> StreamingQuery:
    """Standardize a stream and append each row to its load date partition exactly once.

    Each micro-batch is written in full to a temporary directory, in as few files per partition as
    its size allows, and the files are then moved into the table. A replay moves only the remaining
    files. The table stays plain Parquet, so partitions can be corrected and compacted between
    batches. Rows that arrive for an already corrected date belong to the superseded version and
    are quarantined.
    """
    spark = raw_df.sparkSession
    checkpoint_name = f"stage_{entity}"
    table = staged_table(spark, lake, entity)
    temp_dir = f"{lake.progress(checkpoint_name)}/draft"
    quarantine_table = DatePartitionedTable(
        spark, lake.quarantine(f"{entity}_superseded")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_path = f"{temp_dir}/_batch-{batch_id}"
        if not storage.exists(spark, marker_path):
            storage.write_with_marker(
                AUTO_SIZED_LAYOUT.distribute(batch_df, "load_date"),
                temp_dir,
                "load_date",
            )
            storage.write_text(spark, marker_path)
        pending_partitions = list_date_partitions(spark, temp_dir)
        corrected_dates = (
            pending_partitions.keys() & correction_ledger(spark, lake, entity).dates()
        )
        quarantine_table.take_files(
            {day: pending_partitions.pop(day) for day in corrected_dates}
        )
        table.take_files(pending_partitions)

    return start(
        standardize(raw_df).writeStream.foreachBatch(append_batch),
        lake,
        checkpoint_name,
        every,
    )


def get_correction_versions_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of correction versions for which at least one row has been received."""
    return KeyedTable(
        spark, lake.curated("correction_versions"), VERSION_SCHEMA, VERSION_KEYS
    )


class _CorrectionBuffer(LogStructuredTable):
    """Buffer of received correction rows. Superseded versions are dropped when writes merge."""

    def _combined(self, changes: Sequence[DataFrame]) -> DataFrame:
        return drop_superseded(union_all(changes))

    _current = _combined


def start_corrections_stream(
    raw_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update each staged partition to the latest version received from a stream of corrections.

    A version may span micro-batches. Its rows are buffered and the partition is rewritten from
    all of them, because appending would duplicate rows when a batch is replayed. A version that
    is already superseded is recorded, but its rows are discarded.
    """
    spark = raw_df.sparkSession
    versions_table = get_correction_versions_table(spark, lake)
    standardized_df = standardize(raw_df)
    buffer = _CorrectionBuffer(
        spark,
        lake.curated("correction_inbox"),
        standardized_df.schema.toDDL(),
        ["load_date"],
    )

    def apply_corrections(batch_df: DataFrame, batch_id: int) -> None:
        batch_versions = batch_df.select(VERSION_KEYS).distinct()
        versions_table.upsert(batch_versions, batch_id)
        latest_versions = (
            versions_table.read()
            .groupBy("load_date")
            .agg(F.max("exported_at").alias("exported_at"))
        )
        # Safe to collect: there is at most one row per calendar day.
        updated_versions = latest_versions.join(
            batch_versions, VERSION_KEYS, "left_semi"
        ).collect()
        if not updated_versions:
            return
        updated_versions_df = broadcast(
            literal_frame(spark, updated_versions, VERSION_SCHEMA)
        )
        buffer.append(
            batch_df.join(updated_versions_df, VERSION_KEYS, "left_semi"), batch_id
        )
        corrected_df = buffer.read(only=updated_versions_df).drop("exported_at")
        publish_corrected(
            spark,
            lake,
            TRANSACTIONS,
            corrected_df,
            [day for day, _ in updated_versions],
        )

    return start(
        standardized_df.writeStream.foreachBatch(apply_corrections),
        lake,
        "correct_loads",
        every,
    )


def describe_corrected_loads(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the row count, sum of finite amounts and correction count per staged load date."""
    version_counts = (
        get_correction_versions_table(spark, lake).read().groupBy("load_date").count()
    )
    daily_totals = (
        with_amount(read_staged(spark, lake, TRANSACTIONS))
        .groupBy("load_date")
        .agg(
            count("*").alias("row_count"),
            sum_where(is_finite("amount"), "amount").alias("total_amount"),
        )
    )
    version_count = coalesce("count", lit(0)).cast("int")
    return daily_totals.join(version_counts, "load_date", "left").select(
        "load_date", version_count.alias("version_count"), "row_count", "total_amount"
    )
