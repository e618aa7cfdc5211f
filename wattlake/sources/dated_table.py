"""Date-partitioned Parquet tables with partition-level overwrites."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
)
from pyspark.sql.types import StructType

from wattlake.functions.dates import today_utc
from wattlake.operators.frames import literal_frame
from wattlake.operators.skew import (
    SALT_COLUMN,
    add_round_robin_salt,
    get_shuffle_parallelism,
)
from wattlake.sources import storage

# Files averaging at least this many rows are large enough to skip the shuffle before writing.
MIN_ROWS_PER_FILE = 100_000


def distinct_dates(df: DataFrame, column: str = "load_date") -> list[date]:
    """Collect a column's sorted distinct dates. The result is small: at most one per day."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def date_span(df: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest load dates, or today for both if `df` is empty."""
    min_date, max_date = df.agg(F.min("load_date"), F.max("load_date")).first()
    return (min_date, max_date) if min_date else (today_utc(),) * 2


def is_clustered_by_date(df: DataFrame, min_rows: int = MIN_ROWS_PER_FILE) -> bool:
    """Check whether `df` is clustered enough by load date to write large files without a shuffle.

    Only the date column is scanned.
    """
    tasks_df = df.select("load_date").withColumn("task", spark_partition_id())
    (rows_per_file,) = (
        tasks_df.groupBy("task", "load_date").count().agg(avg("count")).first()
    )
    return (rows_per_file or 0) >= min_rows


def list_date_partitions(
    spark: SparkSession, path: str, column: str = "load_date"
) -> dict[date, str]:
    """Map each date to its `<column>=YYYY-MM-DD` partition folder under `path`, in date order."""
    prefix = f"{column}="
    return {
        date.fromisoformat(name.removeprefix(prefix)): f"{path}/{name}"
        for name in storage.list_child_names(spark, path)
        if name.startswith(prefix)
    }


@dataclass(frozen=True)
class FileLayout:
    """File count and compression per date partition. Without `files`, data size sets the count."""

    files: int | None = None
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if self.files is not None and self.files < 1:
            raise ValueError("A load needs at least one file.")

    def distribute(self, df: DataFrame, column: str) -> DataFrame:
        """Repartition `df` so that each date is spread over one task per output file."""
        if self.files is None:
            # Adaptive query execution splits large date partitions and coalesces small ones.
            return df.hint("rebalance", column)
        num_partitions = max(self.files, get_shuffle_parallelism(df.sparkSession))
        file_index = unix_date(column).cast("long") * self.files + col(SALT_COLUMN)
        partition_id = pmod(file_index, lit(num_partitions)).cast("int")
        return (
            add_round_robin_salt(df, self.files)
            .repartitionById(num_partitions, partition_id)
            .drop(SALT_COLUMN)
        )


AUTO_SIZED_LAYOUT = FileLayout()


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned Parquet table at `path`. Supports one writer per partition at a time."""

    spark: SparkSession
    path: str
    column: str = "load_date"

    def dates(self) -> list[date]:
        return list(list_date_partitions(self.spark, self.path, self.column))

    def is_stream_sink(self) -> bool:
        """Check whether this is a streaming file sink, whose metadata log defines the valid files."""
        return storage.exists(self.spark, f"{self.path}/_spark_metadata")

    def read(
        self, dates: Iterable[date] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the whole table, or list and read only the partitions for `dates`.

        Without `schema`, the file schemas are merged. With `schema`, an empty DataFrame is
        returned when no partition matches, instead of raising FileNotFoundError.
        """
        df = self._scan(dates, schema)
        if schema is not None:
            return (
                literal_frame(self.spark, [], schema)
                if df is None
                else df[schema.names]
            )
        if df is None:
            raise FileNotFoundError(f"No such loads in {self.path}")
        return df.withColumn(self.column, col(self.column).cast("date"))

    def files(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Return the date, `file_path`, `file_size` and `row_count` of each file that has rows."""
        date_schema = f"{self.column} date"
        df = self._scan(dates, date_schema)
        if df is None:
            stats_schema = "file_path string, file_size bigint, row_count bigint"
            return literal_frame(self.spark, [], f"{date_schema}, {stats_schema}")
        by_file = df.groupBy(self.column, "_metadata.file_path", "_metadata.file_size")
        return by_file.agg(count("*").alias("row_count"))

    def publish(
        self,
        df: DataFrame,
        layout: FileLayout = AUTO_SIZED_LAYOUT,
        *,
        grouped: bool = False,
    ) -> None:
        """Overwrite the date partitions present in `df`, leaving all others unchanged.

        Spark writes to a staging folder and swaps the partitions in once all tasks finish.
        Set `grouped` if `df` is already clustered, with few dates per task. This skips the
        shuffle unless the layout specifies a file count.
        """
        self._require_plain_folder()
        skip_shuffle = grouped and layout.files is None
        output_df = df if skip_shuffle else layout.distribute(df, self.column)
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path,
            mode="overwrite",
            partitionBy=self.column,
            compression=layout.compression,
        )
        self.files_changed()

    def take_files(self, temp_folders: Mapping[date, str]) -> None:
        """Move files from each date's temporary folder into its partition, keeping existing files."""
        self._require_plain_folder()
        for day, folder in temp_folders.items():
            for name in storage.list_child_names(self.spark, folder):
                target = f"{self.path}/{self.column}={day}/{name}"
                storage.move_file(self.spark, f"{folder}/{name}", target)
        self.files_changed()

    def replace(
        self, df: DataFrame, dates: Iterable[date], *, grouped: bool = False
    ) -> None:
        """Overwrite the partitions for `dates` with `df`, truncating those absent from `df`."""
        stale_dates = set(self.dates()).intersection(dates)
        if stale_dates:
            stale_dates -= set(distinct_dates(df, self.column))
        self.publish(df, grouped=grouped)
        self.clear(stale_dates)

    def clear(self, dates: Iterable[date]) -> None:
        """Truncate the existing partitions for `dates`, preserving their schemas."""
        partitions = list_date_partitions(self.spark, self.path, self.column)
        for day in partitions.keys() & set(dates):
            empty_df = literal_frame(
                self.spark, [], self.read([day]).drop(self.column).schema
            )
            empty_df.write.parquet(partitions[day], mode="overwrite")
            self.files_changed()

    def files_changed(self) -> None:
        """Hook called after every write, so that subclasses can update external metadata."""

    def _require_plain_folder(self) -> None:
        if self.is_stream_sink():
            raise ValueError(
                f"A stream owns {self.path}; its log would hide these rows."
            )

    def _scan(
        self, dates: Iterable[date] | None, schema: StructType | str | None
    ) -> DataFrame | None:
        partitions = list_date_partitions(self.spark, self.path, self.column)
        selected_dates = sorted(
            partitions if dates is None else partitions.keys() & set(dates)
        )
        if not selected_dates:
            return None
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        reader = reader if schema is None else reader.schema(schema)
        if len(selected_dates) == len(partitions):
            return reader.parquet(self.path)
        if self.is_stream_sink():
            return reader.parquet(self.path).filter(
                col(self.column).isin(selected_dates)
            )
        return reader.parquet(*[partitions[day] for day in selected_dates])
