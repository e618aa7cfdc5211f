"""Persist intermediate tables in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from wattlake.sources import storage
from wattlake.sources.lake import Lake

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when its `scratch_scope` or the application exits."""
    folder = f"{shared_root(spark).rstrip('/')}/wattlake-{label}-{uuid4().hex}"
    register_scope_cleanup(storage.make_session_folder(spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit.

    DataFrames backed by those folders must be consumed inside the block. Without a scope, a
    streaming query would accumulate every micro-batch's folders for as long as it runs.
    """
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in the block as soon as it finishes.

    Otherwise they occupy disk space until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def register_scope_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the enclosing `scratch_scope`, if any, exits."""
    if scope := _active_scope.get():
        scope.callback(callback)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch folder."""
    return Lake(create_scratch_folder(spark, "lake"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows once and read them back to truncate lineage and get accurate size statistics."""
    return _read_materialized(rows, create_scratch_folder(rows.sparkSession, "table"))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch folders."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _read_materialized(build_df(), folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and count them in the same pass."""
    metrics = Observation()
    materialized_df = materialize(rows.observe(metrics, count("*").alias("rows")))
    return materialized_df, metrics.get["rows"]


def materialize_split(
    rows: DataFrame, condition: Column, rows_per_file: int | None = None
) -> list[tuple[DataFrame, int]]:
    """Materialize and count the rows matching `condition` and the remaining rows in one pass.

    Each subset is written to its own partition, so reading one does not scan the other.
    """
    spark = rows.sparkSession
    is_match = col("_meets")
    metrics = Observation()
    flagged_df = rows.withColumn("_meets", condition.eqNullSafe(True))
    predicates = {"meeting": is_match, "others": ~is_match}
    observed_df = flagged_df.observe(
        metrics, *(count_if(predicates[name]).alias(name) for name in predicates)
    )
    writer = observed_df.write.options(
        compression="zstd", maxRecordsPerFile=rows_per_file or 0
    )
    folder = create_scratch_folder(spark, "table")
    previous_value = spark.conf.get(CONCURRENT_WRITERS)
    # Allow more concurrent writers than partitions, or each task sorts by the partition column.
    spark.conf.set(CONCURRENT_WRITERS, 3)
    try:
        writer.parquet(folder, mode="append", partitionBy="_meets")
    finally:
        spark.conf.set(CONCURRENT_WRITERS, previous_value)
    materialized_df = spark.read.schema(flagged_df.schema).parquet(folder)
    return [
        (materialized_df.filter(predicates[name]).drop("_meets"), metrics.get[name])
        for name in predicates
    ]


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattlake-"))
    return sc.getCheckpointDir()


def _read_materialized(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
