"""Read and write query results stored as CSV in the lake."""

from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from wattlake.operators.frames import map_columns
from wattlake.sources import storage
from wattlake.sources.csv_files import DIALECT, csv_writer
from wattlake.sources.lake import Lake

# Cap the file size: values may contain line breaks, so result files are not splittable on read.
ROWS_PER_FILE = 2_000_000
# Compression is recorded in the run name so it survives a failed rewrite that empties the folder.
GZIP_SUFFIX = "-gzip"
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class SavedResult(NamedTuple):
    folder: str
    row_count: int


def save_result(
    result: DataFrame, lake: Lake, name: str, *, gzip: bool = False
) -> SavedResult:
    """Write the full result to a new run folder, keeping earlier runs and cleaning up on failure.

    With `gzip`, the same CSV, including its header, is stored in `.csv.gz` files.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}{GZIP_SUFFIX if gzip else ''}"
    folder = f"{lake.results(name)}/{run_id}"
    metrics = Observation()
    string_df = map_columns(result, lambda field, value: value.cast("string"))
    observed_df = string_df.observe(metrics, count("*").alias("rows"))
    with storage.new_folder(result.sparkSession, folder):
        _run_writer(observed_df, run_id).save(folder, mode="append")
    return SavedResult(folder, metrics.get["rows"])


def save_and_reread(result: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Compute a result with scalar columns once, save it, and return exactly the saved rows.

    Nulls and empty strings stay distinct, except in single-column results, where both are read
    back as empty strings.
    """
    positional_df = result.toDF(
        *[f"_{position}" for position in range(len(result.columns))]
    )
    folder = save_result(result, lake, name).folder
    return _read_csv_strict(result.sparkSession, folder, positional_df.schema).toDF(
        *result.columns
    )


def read_result(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read a saved result using `schema`, or as strings by default. Empty strings become null.

    A header or value that does not match the schema raises an error instead of shifting columns.
    """
    reader = spark.read.options(**DIALECT, enforceSchema=schema is None)
    return reader.csv(folder, schema, mode="FAILFAST", multiLine=True)


def list_saved_runs(spark: SparkSession, lake: Lake, name: str) -> list[str]:
    """List a report's run IDs, including runs that an interrupted rewrite left only as a draft."""
    folders = lake.results(name), lake.temp(f"results/{name}")
    return sorted(
        {
            run_id
            for folder in folders
            for run_id in storage.list_child_names(spark, folder)
        }
    )


def read_for_rewrite(
    spark: SparkSession, lake: Lake, name: str, run_id: str
) -> tuple[DataFrame, bool]:
    """Return a run's rows as strings, and whether they come from an interrupted rewrite's draft."""
    folder = f"{lake.results(name)}/{run_id}"
    draft_path = lake.temp(f"results/{name}/{run_id}")
    if storage.is_complete(spark, draft_path):
        return spark.read.parquet(draft_path), True
    return _read_csv_strict(spark, folder), False


def rewrite_result(rows: DataFrame, lake: Lake, name: str, run_id: str) -> None:
    """Overwrite a run with rows derived from it, persisting them to a temporary draft first."""
    spark = rows.sparkSession
    draft_path = lake.temp(f"results/{name}/{run_id}")

    def overwrite_run(df: DataFrame) -> None:
        _run_writer(df, run_id).save(f"{lake.results(name)}/{run_id}", mode="overwrite")

    if storage.is_complete(spark, draft_path):
        overwrite_run(rows)
        rows = _read_csv_strict(spark, f"{lake.results(name)}/{run_id}")
    with storage.draft(rows, draft_path) as draft_df:
        overwrite_run(draft_df)


def _run_writer(rows: DataFrame, run_id: str) -> DataFrameWriter:
    writer = csv_writer(rows).option("maxRecordsPerFile", ROWS_PER_FILE)
    return writer.options(**FAST_GZIP) if run_id.endswith(GZIP_SUFFIX) else writer


def _read_csv_strict(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    # Spark reads unquoted empty fields as `nullValue`. Use a sentinel no quoted field can match.
    reader = spark.read.options(**DIALECT, nullValue=uuid4().hex, lineSep="\n")
    return reader.csv(folder, schema, mode="FAILFAST", multiLine=True)
