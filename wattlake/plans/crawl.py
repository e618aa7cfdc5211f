"""Crawl staged tables for their schemas, partitions and sizes, and save that metadata in the lake."""

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wattlake.entities import ENTITIES
from wattlake.operators.frames import literal_frame
from wattlake.session import run_concurrently
from wattlake.sources import storage
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.lake import Lake
from wattlake.sources.listing import LoadFiles

LOADS_SCHEMA = "table_name string, load_date date, crawl_no int, recorded_bytes bigint"


class CatalogConflict(ValueError):
    """Raised when staged files conflict with the table registered for their entity."""


class CrawledLoad(NamedTuple):
    fingerprint: str
    byte_count: int
    crawl_no: int


@dataclass(frozen=True)
class CrawledTable:
    fields: list[StructField] = field(default_factory=list)
    loads: dict[date, CrawledLoad] = field(default_factory=dict)


def crawl(
    spark: SparkSession,
    lake: Lake,
    database: str,
    *,
    entities: Sequence[str] = ENTITIES,
    changed_dates: Sequence[date] | None = None,
) -> None:
    """Sync a database's saved catalog with the staged zone.

    New and changed partitions are detected by listing files, and only their footers are read.
    `changed_dates` limits the listing to those partitions plus any new ones. Schema evolution is
    additive: new columns are appended, none are dropped, and a type change raises an error.
    """
    saved_tables = {
        entity: read_crawled_table(spark, lake, database, entity) for entity in entities
    }
    crawl_numbers = (
        load.crawl_no
        for table in saved_tables.values()
        for load in table.loads.values()
    )
    crawl_no = 1 + max(crawl_numbers, default=0)

    def crawl_entity(entity: str) -> None:
        table = DatePartitionedTable(spark, lake.staged(entity))
        known_loads = saved_tables[entity].loads
        staged_dates = table.dates()
        dates_to_list = (
            None
            if changed_dates is None
            else {*changed_dates, *(staged_dates - known_loads.keys())}
        )
        changed_loads = {
            day: CrawledLoad(*version, crawl_no)
            for day, version in LoadFiles(spark, table.path, "*", dates_to_list)
            .versions()
            .items()
            if day not in known_loads
            or known_loads[day].fingerprint != version.fingerprint
        }
        fields = saved_tables[entity].fields
        new_fields = find_new_fields(
            entity, fields, _read_staged_fields(table, changed_loads)
        )
        loads = {
            day: changed_loads.get(day) or known_loads[day] for day in staged_dates
        }
        if loads != known_loads:
            _save_crawled_table(
                spark,
                _catalog_path(lake, database, entity),
                CrawledTable(fields + new_fields, loads),
            )

    run_concurrently(spark, crawl_entity, entities)


def read_crawled_table(
    spark: SparkSession, lake: Lake, database: str, entity: str
) -> CrawledTable:
    """Read a table's saved metadata, treating a missing or partially written file as never crawled."""
    try:
        metadata = json.loads(
            storage.read_text(spark, _catalog_path(lake, database, entity)) or ""
        )
    except json.JSONDecodeError:
        return CrawledTable()
    loads = {
        date.fromisoformat(day): CrawledLoad(**load)
        for day, load in metadata["loads"].items()
    }
    return CrawledTable(StructType.fromJson(metadata["schema"]).fields, loads)


def describe_crawled_loads(
    spark: SparkSession, lake: Lake, database: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return each load in the saved catalog with its size and the last crawl that inspected it."""
    rows = [
        (entity, day, load.crawl_no, load.byte_count)
        for entity in entities
        for day, load in read_crawled_table(spark, lake, database, entity).loads.items()
    ]
    return literal_frame(spark, rows, LOADS_SCHEMA)


def find_new_fields(
    table_name: str,
    known_fields: Sequence[StructField],
    staged_fields: Sequence[StructField],
) -> list[StructField]:
    """Return the staged fields not in `known_fields`. Raise `CatalogConflict` on a type change."""
    known_types = {column.name: column.dataType for column in known_fields}
    for column in staged_fields:
        if known_types.get(column.name, column.dataType) != column.dataType:
            raise CatalogConflict(
                f"{table_name}.{column.name} is registered as {known_types[column.name].simpleString()} "
                f"but staged as {column.dataType.simpleString()}."
            )
    return [column for column in staged_fields if column.name not in known_types]


def validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a catalog name; use letters, digits and underscores."
        )
    return name


def _read_staged_fields(
    table: DatePartitionedTable, load_dates: Collection[date]
) -> list[StructField]:
    try:
        return list(table.read(load_dates).schema) if load_dates else []
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise CatalogConflict(
            f"The loads in {table.path} disagree on a column's type."
        ) from error


def _save_crawled_table(spark: SparkSession, path: str, table: CrawledTable) -> None:
    loads = {str(day): load._asdict() for day, load in table.loads.items()}
    metadata = {"schema": StructType(table.fields).jsonValue(), "loads": loads}
    storage.write_text(spark, path, json.dumps(metadata, indent=1))


def _catalog_path(lake: Lake, database: str, entity: str) -> str:
    return f"{lake.catalogs}/{validate_identifier(database)}/{validate_identifier(entity)}.json"
