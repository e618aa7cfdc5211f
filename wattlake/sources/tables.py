"""Batch and streaming readers for a folder of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from wattlake.entities import (
    CUSTOMERS,
    ENTITIES,
    SUPPLIERS,
    TRANSACTIONS,
    get_raw_schema,
    get_staged_schema,
)
from wattlake.operators.standardize import standardize
from wattlake.sources import storage

CORRECTIONS = "transacciones_reexport"
EXPORT_FILES = "export_files"

RAW_SCHEMAS = {
    **{entity: get_raw_schema(entity) for entity in ENTITIES},
    CORRECTIONS: get_raw_schema(TRANSACTIONS).add("exported_at", TimestampNTZType()),
    EXPORT_FILES: StructType()
    .add("file_id", LongType())
    .add("run_at", TimestampNTZType())
    .add("file_path", StringType())
    .add("content", StringType()),
}


class Tables:
    """Reads the documented columns of the raw tables in `folder`, each stored as `<name>.parquet`.

    A lake's staged zone, with one folder per entity, can be used in place of the raw entities.
    Schemas are explicit, so no Parquet footer is read before a query runs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, without standardizing its values."""
        path = self._raw_path(name)
        schema = RAW_SCHEMAS[name]
        if name in ENTITIES and not storage.exists(self.spark, path):
            path = f"{self.folder}/{name}"
            schema = get_staged_schema(name)
        return self.spark.read.schema(schema).parquet(path)

    def raw_entities(self, entities: Sequence[str] = ENTITIES) -> dict[str, DataFrame]:
        return {entity: self.raw(entity) for entity in entities}

    @property
    def customers(self) -> DataFrame:
        return standardize(self.raw(CUSTOMERS))

    @property
    def suppliers(self) -> DataFrame:
        return standardize(self.raw(SUPPLIERS))

    @property
    def transactions(self) -> DataFrame:
        return standardize(self.raw(TRANSACTIONS))

    @property
    def corrections(self) -> DataFrame:
        """Re-exported transaction loads; each (load_date, exported_at) pair is a full snapshot."""
        return standardize(self.raw(CORRECTIONS))

    @property
    def export_files(self) -> DataFrame:
        """Snapshots of the export folder at each upload run, one row per file."""
        return self.raw(EXPORT_FILES)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a raw table as a stream that picks up new files."""
        path = self._raw_path(name)
        # The file stream source rejects a single file's path, but accepts a glob matching only it.
        pattern = (
            f"{path[:-1]}[{path[-1]}]" if storage.is_file(self.spark, path) else path
        )
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def _raw_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
