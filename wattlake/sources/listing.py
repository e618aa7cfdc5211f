"""List the files in daily loads as a DataFrame, without opening them."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from wattlake.operators.skew import get_shuffle_parallelism
from wattlake.sources.dated_table import list_date_partitions

# Hadoop's local checksum layer fails on file names that contain a colon, such as in a timestamp.
# Landed files have no checksums anyway.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LoadVersion(NamedTuple):
    """A load's version. `fingerprint` changes with any file's name, size or modification time."""

    fingerprint: str
    byte_count: int


EMPTY_LOAD_VERSION = LoadVersion("no files", 0)


class LoadFiles:
    """Files matching `pattern` in the `load_date=` partitions under `root`, optionally filtered by date."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pattern: str,
        dates: Iterable[date] | None = None,
    ) -> None:
        self.spark = spark
        self._root = root
        self._pattern = pattern
        partitions = list_date_partitions(spark, root)
        selected_dates = partitions.keys() if dates is None else set(dates)
        self.folders = {
            day: folder for day, folder in partitions.items() if day in selected_dates
        }

    def reader(self, schema: str) -> DataFrameReader:
        """Return a reader for the matching files that adds the `load_date` partition column."""
        reader = self.spark.read.schema(f"{schema}, load_date date").options(
            **NO_LOCAL_CHECKSUMS
        )
        return reader.options(basePath=self._root, pathGlobFilter=self._pattern)

    @cached_property
    def listing(self) -> DataFrame:
        """Metadata for the non-empty files, captured on first access."""
        files_df = (
            self.reader(LISTING_SCHEMA)
            .format("binaryFile")
            .load(list(self.folders.values()))
        )
        # Coalesce, or Spark launches a task per few dozen files even when reading only metadata.
        metadata_df = files_df.select("*", "_metadata.file_path").drop("content")
        return metadata_df.coalesce(get_shuffle_parallelism(self.spark))

    def versions(self) -> dict[date, LoadVersion]:
        """Return the version of each load. Only one row per date is collected to the driver."""
        versions = dict.fromkeys(self.folders, EMPTY_LOAD_VERSION)
        if versions:
            fingerprint = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
            loads_df = self.listing.groupBy("load_date").agg(
                fingerprint, F.sum("length")
            )
            versions |= {
                day: LoadVersion(*version) for day, *version in loads_df.collect()
            }
        return versions
