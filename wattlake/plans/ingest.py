"""Ingest export files into the raw zone without modifying them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when

from wattlake.operators.frames import union_all
from wattlake.operators.joins import Lookup
from wattlake.sources import storage, task_files
from wattlake.sources.exports import is_top_level_csv, is_upload, route_exports
from wattlake.sources.lake import Lake
from wattlake.sources.scratch import materialize

# Name of the saved result that records each file's ingestion status.
LANDING_REPORT = "landed_files"


def land_exports(exports_df: DataFrame, lake: Lake) -> DataFrame:
    """Land an export source in the raw zone and return the status of each top-level CSV file.

    `status` is 'skipped' if the file name matches no entity, 'failed' if the file could not be
    read or written, and 'uploaded' otherwise. When uploads share a name and load date, only the
    latest is written and flagged `is_current`. A failed file neither overwrites existing data nor
    aborts the job.
    """
    routed_df = mark_replaced(
        route_exports(exports_df.filter(is_top_level_csv()), lake.raw_prefix)
    )
    files_df = materialize(
        write_raw_files(routed_df, lake, only=is_upload() & ~col("is_replaced"))
    )
    # If the latest upload for a key fails to write, the earlier ones have not landed either.
    failures_df = files_df.select("raw_key", "error").dropna()
    outcomes_df = files_df.drop("error").join(failures_df, "raw_key", "left")
    status = (
        when(col("raw_key").isNull(), "skipped")
        .when(~col("is_readable") | col("error").isNotNull(), "failed")
        .otherwise("uploaded")
    )
    return outcomes_df.select(
        "file_id",
        "file_path",
        "load_date",
        status.alias("status"),
        "entity",
        "raw_key",
        ((status == "uploaded") & ~col("is_replaced")).alias("is_current"),
        "error",
    )


def mark_replaced(
    routed_df: DataFrame, landed_df: DataFrame | None = None
) -> DataFrame:
    """Add `is_replaced`, which is true if a later upload in either input has the same `raw_key`.

    The lookup contains only duplicate keys. These are few, so the join normally avoids shuffling
    file contents.
    """
    version = struct("run_at", "file_id")
    uploads_df = routed_df.filter(is_upload())
    duplicate_keys_df = (
        (uploads_df if landed_df is None else union_all([uploads_df, landed_df]))
        .groupBy("raw_key")
        .agg(F.max(version).alias("latest"), count("*").alias("uploads"))
        .filter(col("uploads") > 1)
        .drop("uploads")
    )
    joined_df = Lookup(duplicate_keys_df, ["raw_key"]).add_to(routed_df, "left")
    is_replaced = coalesce(version < col("latest"), lit(False))
    return joined_df.withColumn("is_replaced", is_replaced).drop("latest")


def write_raw_files(
    files_df: DataFrame, lake: Lake, only: Column | None = None
) -> DataFrame:
    """Return a lazy DataFrame that writes each routed file to its `raw_key` when evaluated.

    If `only` is given, only files matching that condition are written. The result lists every
    input file without its content, with an `error` column for failed writes.
    """
    root = storage.qualify_path(files_df.sparkSession, lake.root).rstrip("/")
    target_path = concat(lit(f"{root}/"), "raw_key")
    copies_df = files_df.withColumn(
        "target", target_path if only is None else when(only, target_path)
    )
    if "content" in files_df.columns:
        copies_df = copies_df.withColumn("content", col("content").cast("binary"))
    metadata_schema = copies_df.drop(*task_files.COPY_COLUMNS).schema
    return copies_df.mapInArrow(
        task_files.put_files, f"{metadata_schema.toDDL()}, error string"
    )
