"""Catalog registration that exposes the staged zone as SQL tables."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit
from pyspark.sql.types import StructField, StructType

from wattlake.entities import DOCUMENTED_COLUMNS, ENTITIES, get_staged_schema
from wattlake.operators.frames import literal_frame, union_all
from wattlake.plans.crawl import (
    CatalogConflict,
    crawl,
    validate_identifier,
    find_new_fields,
    read_crawled_table,
)
from wattlake.plans.staging import staged_table
from wattlake.session import run_concurrently
from wattlake.sources import storage
from wattlake.sources.lake import Lake
from wattlake.sources.session_tables import set_table_size

COLUMNS_SCHEMA = "table_name string, position int, column_name string, data_type string, is_partition boolean"


def register_tables(
    spark: SparkSession,
    lake: Lake,
    database: str,
    *,
    entities: Sequence[str] = ENTITIES,
    changed_dates: Sequence[date] | None = None,
    declare_documented: bool = False,
) -> dict[str, list[date]]:
    """Run `crawl` on the staged zone, then register its tables with `open_tables`."""
    crawl(spark, lake, database, entities=entities, changed_dates=changed_dates)
    return open_tables(
        spark, lake, database, entities=entities, declare_documented=declare_documented
    )


def open_tables(
    spark: SparkSession,
    lake: Lake,
    database: str,
    *,
    entities: Sequence[str] = ENTITIES,
    declare_documented: bool = False,
) -> dict[str, list[date]]:
    """Register tables from the last crawl's metadata and return the new load dates per entity.

    No staged files are listed or read. The database and tables are created if missing. Tables point
    to the staged directories and have size statistics. Columns missing from a load read as null.
    `declare_documented` also registers documented tables and columns not yet present in any file,
    so that the standard reports always resolve.
    """
    db_location = storage.qualify_path(
        spark, lake.path("catalog", validate_identifier(database))
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(db_location)}"
    )

    def register_entity(entity: str) -> list[date]:
        table = f"{database}.{entity}"
        metadata = read_crawled_table(spark, lake, database, entity)
        fields, exists = list(metadata.fields), spark.catalog.tableExists(table)
        new_dates = sorted(
            metadata.loads.keys()
            - (list_registered_loads(spark, table) if exists else ())
        )
        if declare_documented and entity in DOCUMENTED_COLUMNS:
            crawled_cols = {field.name for field in fields}
            fields += [
                field
                for field in get_staged_schema(entity)
                if field.name not in crawled_cols
            ]
        if exists or fields:
            location = storage.qualify_path(spark, lake.staged(entity))
            (_extend_table if exists else _create_table)(spark, table, fields, location)
            _add_partitions(spark, table, new_dates)
            size_bytes = sum(load.byte_count for load in metadata.loads.values())
            set_table_size(spark, database, entity, size_bytes or None)
        return new_dates

    return dict(zip(entities, run_concurrently(spark, register_entity, entities)))


def list_tables(spark: SparkSession, database: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {validate_identifier(database)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def list_registered_loads(spark: SparkSession, table: str) -> list[date]:
    """Return the load dates of a table's registered partitions."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return sorted(
        date.fromisoformat(row[0].removeprefix("load_date=")) for row in partitions
    )


def describe_staged_columns(
    spark: SparkSession, lake: Lake, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return the columns and types in each entity's staged files, without registering them."""
    tables = {entity: staged_table(spark, lake, entity) for entity in entities}
    return _describe_columns(
        spark, {name: t.read().schema for name, t in tables.items() if t.dates()}
    )


def describe_partitions(spark: SparkSession, database: str) -> DataFrame:
    """Return every registered partition with the number of rows visible to queries."""
    registered, counts = [], []
    for name in list_tables(spark, database):
        table = f"{database}.{name}"
        registered += [(name, day, 0) for day in list_registered_loads(spark, table)]
        by_partition = spark.table(table).groupBy(
            lit(name).alias("table_name"), "load_date"
        )
        counts.append(by_partition.count())
    partitions = literal_frame(
        spark, registered, "table_name string, load_date date, count bigint"
    )
    partition_name = concat(lit("load_date="), col("load_date").cast("string"))
    return (
        union_all([partitions, *counts])
        .groupBy("table_name", "load_date", partition_name.alias("partition_name"))
        .agg(F.sum("count").alias("row_count"))
    )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per registered column, with its table's partition and row counts."""
    names = list_tables(spark, database)
    columns = _describe_columns(
        spark, {name: spark.table(f"{database}.{name}").schema for name in names}
    )
    table_stats = (
        describe_partitions(spark, database)
        .groupBy("table_name")
        .agg(count("*").alias("partition_count"), F.sum("row_count").alias("row_count"))
    )
    return columns.join(table_stats, "table_name")


def _describe_columns(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    rows = [
        (
            table,
            position,
            field.name,
            field.dataType.simpleString(),
            field.name == "load_date",
        )
        for table, schema in schemas.items()
        for position, field in enumerate(schema, start=1)
    ]
    return literal_frame(spark, rows, COLUMNS_SCHEMA)


def _create_table(
    spark: SparkSession, table: str, fields: Sequence[StructField], location: str
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_columns_to_ddl(fields)}) USING parquet "
        f"PARTITIONED BY (load_date) LOCATION {_sql_string_literal(location)}"
    )


def _extend_table(
    spark: SparkSession, table: str, fields: Sequence[StructField], location: str
) -> None:
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    current_location = storage.qualify_path(spark, details["Location"])
    if location not in (current_location, unquote(current_location)):
        raise CatalogConflict(
            f"{table} is registered at {current_location}, not at {location}."
        )
    if new_fields := find_new_fields(table, spark.table(table).schema.fields, fields):
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns_to_ddl(new_fields)})")


def _add_partitions(
    spark: SparkSession, table: str, load_dates: Sequence[date]
) -> None:
    if load_dates:
        partitions = " ".join(f"PARTITION (load_date = '{day}')" for day in load_dates)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")


def _columns_to_ddl(fields: Sequence[StructField]) -> str:
    return StructType(list(fields)).toDDL()


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
