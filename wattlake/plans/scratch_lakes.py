"""Create temporary lakes for running jobs on a directory of raw tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from wattlake.entities import ENTITIES
from wattlake.plans import catalog
from wattlake.plans.staging import stage_tables
from wattlake.sources.lake import Lake
from wattlake.sources.scratch import register_scope_cleanup, create_scratch_lake
from wattlake.sources.tables import Tables


def create_scratch_database(spark: SparkSession) -> str:
    """Return a unique database name. The database is dropped when its scratch scope exits."""
    name = f"wattlake_{uuid4().hex}"
    register_scope_cleanup(lambda: spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE"))
    return name


def create_staged_lake(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = ENTITIES
) -> Lake:
    """Create a scratch lake and stage the raw tables from `data_dir` in it."""
    lake = create_scratch_lake(spark)
    stage_tables(spark, lake, Tables(spark, data_dir).raw_entities(entities))
    return lake


def create_cataloged_lake(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = ENTITIES
) -> tuple[Lake, str]:
    """Create a staged scratch lake, register its tables, and return the lake and database name."""
    lake = create_staged_lake(spark, data_dir, entities)
    database = create_scratch_database(spark)
    catalog.register_tables(
        spark, lake, database, entities=entities, declare_documented=True
    )
    return lake, database
