"""Utilities for reading a corpus from a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels no classifier is trained on."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
