"""Read the CSV files of raw loads as lines, each paired with its source file's header."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    sequence,
    timestamp_millis,
    try_validate_utf8,
)

from wattlake.entities import ENTITIES
from wattlake.functions.csv_text import header_names
from wattlake.operators.frames import literal_frame
from wattlake.operators.skew import get_shuffle_parallelism
from wattlake.sources import storage, task_files
from wattlake.sources.lake import Lake
from wattlake.sources.listing import LoadFiles, LoadVersion
from wattlake.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Size of the input splits used to distribute a file across tasks.
SPLIT_BYTES = 16 * 1024 * 1024


class RawFiles(LoadFiles):
    """The CSV files of the loads under `root`, optionally filtered by load date."""

    def __init__(
        self, spark: SparkSession, root: str, dates: Iterable[date] | None = None
    ) -> None:
        super().__init__(spark, root, "*.csv", dates)

    @cached_property
    def listing(self) -> DataFrame:
        """List files on executors and materialize the result, as a load's file count is unbounded."""
        root = storage.qualify_path(self.spark, self._root)
        partitions = [
            (load_date, root + path.removeprefix(self._root))
            for load_date, path in self.folders.items()
        ]
        files = literal_frame(
            self.spark, partitions, "load_date date, folder string"
        ).mapInArrow(
            task_files.list_loads,
            "load_date date, path string, file_path string, length bigint, modified_ms bigint",
        )
        return materialize(files).withColumn(
            "modificationTime", timestamp_millis("modified_ms")
        )

    def headers(self) -> DataFrame:
        """Return each file's header `names` and `has_data` flag, reading only its first bytes."""
        paths = self.listing.select("load_date", "path")
        schema = f"{paths.schema.toDDL()}, header binary, has_data boolean"
        return _parse_header(paths.mapInArrow(task_files.read_headers, schema))

    def chunks(self) -> DataFrame:
        """Return non-empty data `lines` in chunks of a few hundred, with the header `names`.

        All files use the same splitter regardless of size. Bytes are not validated or modified.
        """
        return _read_chunks(self.listing).drop("path")


@scratch_scope()
def raw_versions(
    spark: SparkSession, root: str, dates: Iterable[date]
) -> dict[date, LoadVersion]:
    """Return the current versions of the raw loads for the given dates."""
    return RawFiles(spark, root, dates).versions()


def read_landed_lines(spark: SparkSession, lake: Lake, entity: str) -> DataFrame:
    """Read every `line` of an entity's raw loads, including exports misfiled under other names.

    Each row includes the `load_date`, the header `names`, the source file's `path`, and
    `chunk_end`, an offset shortly after the line.
    """
    listing = _list_misfiled_exports(spark, lake, entity)
    raw_files = RawFiles(spark, lake.raw(entity))
    if raw_files.folders:
        listing = listing.union(raw_files.listing.select(listing.columns))
    return (
        _read_chunks(listing)
        .withColumn("line", explode("lines"))
        .drop("lines", "file_path")
    )


@scratch_scope()
def replace_lines(edits: DataFrame) -> None:
    """Overwrite the given lines from `read_landed_lines` with their `replacement` bytes.

    A null `replacement` deletes the line. All other bytes are preserved. Every modified file is
    staged before any original is overwritten, so a retried task never edits a file twice.
    """
    spark = edits.sparkSession
    staging_dir = storage.qualify_path(spark, create_scratch_folder(spark, "drafts"))
    num_partitions = get_shuffle_parallelism(spark)
    sorted_edits = (
        edits.select("path", "chunk_end", col("line").cast("binary"), "replacement")
        .repartition(num_partitions, "path")
        .sortWithinPartitions("path", "chunk_end")
    )
    stage_files = partial(task_files.draft_edited_files, folder=staging_dir)
    staged_files = materialize(
        sorted_edits.mapInArrow(stage_files, "path string, source string")
    )
    files_to_copy = staged_files.withColumn("target", col("path")).repartition(
        num_partitions
    )
    copy_results = files_to_copy.mapInArrow(
        task_files.put_files, "path string, error string"
    )
    if failure := copy_results.agg(F.min(concat("path", lit(": "), "error"))).first()[
        0
    ]:
        raise OSError(f"Could not replace {failure}")


def _list_misfiled_exports(spark: SparkSession, lake: Lake, entity: str) -> DataFrame:
    """Files such as `_clientes.csv`. Tasks list them, since Spark hides some of these names."""
    raw_zone = storage.qualify_path(spark, lake.path(lake.raw_prefix))
    non_entity_names = [
        name
        for name in storage.list_child_names(spark, raw_zone)
        if name not in ENTITIES
    ]
    folders = literal_frame(
        spark, [[f"{raw_zone}/{name}"] for name in non_entity_names], "folder string"
    )
    files = folders.mapInArrow(task_files.walk_folders, "path string, length bigint")
    load_date = regexp_extract(
        "path", rf"/load_date=([^/]+)/[^/]*(?i:{entity})[^/]*\.csv\z", 1
    )
    dated_files = files.withColumns(
        {"load_date": load_date.try_cast("date"), "file_path": col("path")}
    )
    return dated_files.filter(col("load_date").isNotNull() & (col("length") > 0))


def _read_chunks(listing: DataFrame) -> DataFrame:
    start_offset = explode(sequence(lit(0), col("length") - 1, lit(SPLIT_BYTES)))
    splits = (
        listing.select("load_date", "file_path", "path", start_offset.alias("start"))
        .withColumn("end", col("start") + SPLIT_BYTES)
        .repartition(get_shuffle_parallelism(listing.sparkSession))
        .sortWithinPartitions("load_date", "path", "start")
    )
    schema = (
        "load_date date, file_path string, path string, chunk_end bigint, header binary, "
        "lines array<binary>"
    )
    chunks = _parse_header(splits.mapInArrow(task_files.read_splits, schema))
    return chunks.withColumn("lines", col("lines").cast("array<string>"))


def _parse_header(files: DataFrame) -> DataFrame:
    """Replace `header` with the parsed `names`, or null if its quoting or encoding is invalid."""
    column_names = header_names(try_validate_utf8(col("header").cast("string")))
    return files.withColumn("names", column_names).drop("header")
