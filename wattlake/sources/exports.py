"""List export files and route them to their destination in the lake.

An export source has one row per file found by an upload run: `file_id`, `run_at` (UTC) and
`file_path`, plus either the file's `content` (null if unreadable) or its `source` location.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    lit,
    lower,
    substring_index,
    to_date,
    when,
)

from wattlake.entities import ENTITIES
from wattlake.operators.frames import literal_frame
from wattlake.operators.skew import get_shuffle_parallelism
from wattlake.sources import storage, task_files
from wattlake.sources.scratch import materialize


def list_export_folder(
    spark: SparkSession, folder: str, run_at: datetime | None = None
) -> DataFrame:
    """Build an export source from the files in `folder`. Listing and copying run on executors.

    Spark's built-in file listing would skip empty files and names that start with an underscore.
    """
    run_at = run_at or datetime.now(UTC)
    if run_at.tzinfo:
        run_at = run_at.astimezone(UTC).replace(tzinfo=None)
    location = storage.qualify_path(spark, folder)
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"There is no folder {location}.")
    files_df = literal_frame(spark, [[location]], "folder string").mapInArrow(
        task_files.list_folders, "file_id bigint, file_path string"
    )
    return materialize(files_df.repartition(get_shuffle_parallelism(spark))).select(
        "file_id",
        lit(run_at.isoformat()).cast("timestamp_ntz").alias("run_at"),
        "file_path",
        concat(lit(f"{location}/"), "file_path").alias("source"),
    )


def is_top_level_csv() -> Column:
    """Check whether a file is a top-level .csv file. Upload runs ignore all other files."""
    return ~col("file_path").contains("/") & col("file_path").endswith(".csv")


def is_upload() -> Column:
    """Check whether a routed file is both accepted and readable."""
    return col("raw_key").isNotNull() & col("is_readable")


def route_exports(
    exports_df: DataFrame, raw_prefix: str = "raw", entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Add `load_date`, `is_readable`, and each file's destination `entity` and `raw_key`.

    A top-level .csv file is accepted if its name contains an entity name (case-insensitive).
    Its `entity` is the file name up to the first dot. For all other files, `entity` and
    `raw_key` are null.
    """
    path = col("file_path")
    entity_matches = array(*[lower(path).contains(entity) for entity in entities])
    is_accepted = is_top_level_csv() & array_contains(entity_matches, True)
    payload_column = "content" if "content" in exports_df.columns else "source"
    routed_df = exports_df.withColumns(
        {
            "load_date": to_date("run_at"),
            "is_readable": col(payload_column).isNotNull(),
            "entity": when(is_accepted, substring_index(path, ".", 1)),
        }
    )
    folder = concat("entity", lit("/load_date="), col("load_date").cast("string"))
    return routed_df.withColumn(
        "raw_key", concat(lit(f"{raw_prefix}/"), folder, lit("/"), path)
    )
