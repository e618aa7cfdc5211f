"""Streaming ingestion of export files into the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2
from pyspark.sql.streaming import StreamingQuery

from wattlake.plans.ingest import mark_replaced, write_raw_files
from wattlake.sources.exports import is_upload, route_exports
from wattlake.sources.keyed_table import KeyedTable
from wattlake.sources.lake import Lake
from wattlake.sources.scratch import materialize, scratch_scope
from wattlake.streaming.runner import start

MANIFEST_SCHEMA = "raw_key string, run_at timestamp_ntz, file_id bigint, byte_count bigint, sha256 string"


def get_manifest_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the manifest of file version, size and checksum by raw key, clustered by load date."""
    path = lake.curated("raw_manifest")
    cluster_expr = "split_part(raw_key, '/', -2)"
    return KeyedTable(
        spark, path, MANIFEST_SCHEMA, ["raw_key"], cluster_by=cluster_expr
    )


def start_landing_stream(
    exports: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write each accepted file in the stream to the raw zone, unless a newer version exists.

    Files are written before the manifest, so a replayed batch writes the same files again. A
    write failure stops the query, and the file is retried on restart.
    """

    @scratch_scope()
    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = get_manifest_table(batch_df.sparkSession, lake)
        existing_df = manifest.read(only=batch_df.select("raw_key").distinct())
        latest_df = mark_replaced(batch_df, existing_df).filter(~col("is_replaced"))
        metadata_columns = {
            "byte_count": octet_length("content").cast("long"),
            "sha256": sha2("content", 256),
        }
        written_df = materialize(
            write_raw_files(latest_df.withColumns(metadata_columns), lake)
        )
        if failure := written_df.dropna(subset="error").first():
            raise OSError(f"Could not write {failure.raw_key}: {failure.error}")
        manifest.upsert(written_df.select(existing_df.columns), batch_id)

    accepted_df = route_exports(exports, lake.raw_prefix).filter(is_upload())
    return start(
        accepted_df.writeStream.foreachBatch(land_batch),
        lake,
        "land_exports",
        trigger_interval,
    )
