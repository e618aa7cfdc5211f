"""Incremental staging that detects changed raw partitions automatically."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from wattlake.entities import ENTITIES
from wattlake.plans.staging import StagingReport, stage_loads, staging_ledger
from wattlake.session import run_concurrently
from wattlake.sources.dated_table import list_date_partitions
from wattlake.sources.lake import Lake
from wattlake.sources.raw_files import raw_versions


def stage_changed_loads(
    spark: SparkSession,
    lake: Lake,
    load_dates: Sequence[date] | None = None,
    *,
    entities: Sequence[str] = ENTITIES,
    **options,
) -> list[StagingReport]:
    """Run `stage_loads` for the dates whose raw files changed since they were last staged.

    Checks `load_dates`, or all raw partitions by default. This picks up missed dates, late-arriving
    files and same-day reruns. A corrected partition is not restaged until its raw files change.

    Files are compared by name, size and modification time. They are listed before staging and
    recorded in the ledger afterwards, so an interrupted run or a file that arrives mid-run leaves
    the date pending for the next run.
    """

    def stage_entity(entity: str) -> StagingReport:
        ledger = staging_ledger(spark, lake, entity)
        raw_path = lake.raw(entity)
        dates = set(
            list_date_partitions(spark, raw_path) if load_dates is None else load_dates
        )
        current_versions = raw_versions(
            spark, raw_path, dates.intersection(ledger.dates())
        )
        pending_dates = sorted(
            dates.difference(current_versions).union(ledger.changed(current_versions))
        )
        return stage_loads(spark, lake, pending_dates, entities=[entity], **options)[0]

    return run_concurrently(spark, stage_entity, entities)
