"""Stage raw loads as standardized Parquet, overwriting whole date partitions."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from wattlake.entities import ALL_COLUMNS, ENTITIES, get_staged_schema
from wattlake.functions.dates import today_utc
from wattlake.functions.rules import STAGING_RULES, Rules
from wattlake.operators.frames import literal_frame, union_with_label
from wattlake.operators.standardize import standardize
from wattlake.session import run_concurrently
from wattlake.sources import storage
from wattlake.sources.dated_table import (
    AUTO_SIZED_LAYOUT,
    DatePartitionedTable,
    FileLayout,
    is_clustered_by_date,
)
from wattlake.sources.lake import Lake
from wattlake.sources.ledger import Ledger
from wattlake.sources.raw_zone import RawLoads, read_raw_loads
from wattlake.sources.scratch import scratch_scope
from wattlake.sources.session_tables import CatalogedTable

type Audit = Callable[[str, DataFrame], None]


@dataclass(frozen=True)
class StagingReport:
    """Summary of a staging run for one entity. Partitions for missing dates are left unchanged."""

    entity: str
    row_count: int
    published: list[date]
    empty: list[date]
    missing: list[date]
    quarantined_lines: int = 0


def staged_table(spark: SparkSession, lake: Lake, entity: str) -> DatePartitionedTable:
    return CatalogedTable(
        spark, lake.staged(entity), name=entity, catalogs=lake.catalogs
    )


def quarantined_lines(
    spark: SparkSession, lake: Lake, entity: str
) -> DatePartitionedTable:
    """Return the quarantine table for raw lines that staging could not parse."""
    return DatePartitionedTable(spark, lake.quarantine(f"{entity}_lines"))


def staging_ledger(spark: SparkSession, lake: Lake, entity: str) -> Ledger:
    """Return the ledger of raw load versions last staged or superseded by a correction."""
    return Ledger(spark, lake.progress(f"raw_versions_{entity}"))


def read_staged(
    spark: SparkSession,
    lake: Lake,
    entity: str,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read a staged entity's documented columns, optionally filtered by load date."""
    return staged_table(spark, lake, entity).read(load_dates, get_staged_schema(entity))


def read_staged_zone(
    spark: SparkSession, lake: Lake, load_dates: Sequence[date] | None = None
) -> DataFrame:
    """Union all staged entities, filling missing columns with null."""
    df = union_with_label(
        {entity: read_staged(spark, lake, entity, load_dates) for entity in ENTITIES}
    )
    return df.select("entity", "load_date", *ALL_COLUMNS)


def stage_loads(
    spark: SparkSession,
    lake: Lake,
    load_dates: Sequence[date] | None = None,
    *,
    entities: Sequence[str] = ENTITIES,
    rules: Rules = STAGING_RULES,
    multiline: bool = False,
    layout: FileLayout = AUTO_SIZED_LAYOUT,
    keep_if_empty: bool = True,
) -> list[StagingReport]:
    """Stage the given raw loads (all by default), overwriting only their date partitions.

    Each partition is written with the columns present in its source files. Malformed lines
    overwrite that date's quarantine partition. An empty load is treated as a failed export and
    overwrites nothing unless `keep_if_empty` is False. See `read_raw_loads` for `multiline`.
    """

    @scratch_scope()
    def stage_entity(entity: str) -> StagingReport:
        loads = read_raw_loads(spark, lake, entity, load_dates, multiline=multiline)
        _quarantine_malformed(spark, lake, entity, loads)
        table = staged_table(spark, lake, entity)
        row_count = 0
        for batch in loads.batches:
            observation = Observation()
            standardized_df = standardize(batch.rows, rules).observe(
                observation, count("*").alias("rows")
            )
            table.publish(standardized_df, layout, grouped=True)
            row_count += observation.get["rows"]
        published_dates = sorted(day for batch in loads.batches for day in batch.dates)
        empty_dates = sorted(set(loads.dates) - set(published_dates))
        if not keep_if_empty:
            table.clear(empty_dates)
        staging_ledger(spark, lake, entity).note(loads.versions)
        missing_dates = sorted(set(load_dates or ()) - set(loads.dates))
        return StagingReport(
            entity,
            row_count,
            published_dates,
            empty_dates,
            missing_dates,
            loads.malformed_count,
        )

    return run_concurrently(spark, stage_entity, entities)


def stage_day(
    spark: SparkSession, lake: Lake, load_date: date | None = None, **options
) -> list[StagingReport]:
    """Run `stage_loads` for a single load date, defaulting to today in UTC."""
    return stage_loads(spark, lake, [load_date or today_utc()], **options)


def stage_day_by_day(
    spark: SparkSession, lake: Lake, entity: str, *, rules: Rules = STAGING_RULES
) -> Iterator[date]:
    """Stage all of an entity's raw loads in date order, yielding each date once it is published."""
    loads = read_raw_loads(spark, lake, entity)
    table = staged_table(spark, lake, entity)
    _quarantine_malformed(spark, lake, entity, loads)
    batch_df_by_date = {
        day: batch.rows for batch in loads.batches for day in batch.dates
    }
    for day in sorted(batch_df_by_date):
        load_df = batch_df_by_date[day].filter(col("load_date") == day)
        table.publish(standardize(load_df, rules), grouped=True)
        staging_ledger(spark, lake, entity).note({day: loads.versions[day]})
        yield day


def stage_tables(
    spark: SparkSession,
    lake: Lake,
    tables: Mapping[str, DataFrame],
    *,
    rules: Rules = STAGING_RULES,
    layout: FileLayout = AUTO_SIZED_LAYOUT,
) -> None:
    """Stage raw data from DataFrames with a `load_date` column rather than from CSV files."""

    def stage_entity(entity: str) -> None:
        standardized_df = standardize(tables[entity], rules)
        is_clustered = layout.files is None and is_clustered_by_date(standardized_df)
        staged_table(spark, lake, entity).publish(
            standardized_df, layout, grouped=is_clustered
        )

    run_concurrently(spark, stage_entity, tables)


@scratch_scope()
def backfill(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    *,
    audit: Audit | None = None,
    entities: Sequence[str] = ENTITIES,
    rules: Rules = STAGING_RULES,
    multiline: bool = False,
) -> list[str]:
    """Run a resumable backfill of the entire raw zone, one entity at a time.

    Uses write-audit-publish: rows are written to the temp zone, passed to `audit` (which may
    raise to abort the run), and then published. Rerunning with the same `run_id` skips completed
    entities and overwrites the aborted run's temporary output. Returns the entities staged by
    this call.
    """
    if not re.fullmatch(r"[\w-]+", run_id, re.ASCII):
        raise ValueError(
            f"{run_id!r} cannot name a folder; use letters, digits and hyphens."
        )
    checkpoint_dir = lake.progress(f"backfill-{run_id}")
    pending_entities = [
        name
        for name in entities
        if not storage.is_complete(spark, f"{checkpoint_dir}/{name}")
    ]
    for entity in pending_entities:
        loads = read_raw_loads(spark, lake, entity, multiline=multiline)
        for batch in loads.batches:
            temp_dir = lake.temp(f"backfill-{run_id}-{entity}")
            with storage.draft(standardize(batch.rows, rules), temp_dir) as draft_df:
                if audit:
                    audit(entity, draft_df)
                staged_table(spark, lake, entity).publish(draft_df, grouped=True)
        _quarantine_malformed(spark, lake, entity, loads)
        staging_ledger(spark, lake, entity).note(loads.versions)
        load_dates_df = literal_frame(
            spark, [[day] for day in loads.dates], "load_date date"
        )
        storage.write_with_marker(load_dates_df, f"{checkpoint_dir}/{entity}")
    return pending_entities


def _quarantine_malformed(
    spark: SparkSession, lake: Lake, entity: str, loads: RawLoads
) -> None:
    if loads.malformed is not None:
        quarantined_lines(spark, lake, entity).replace(loads.malformed, loads.dates)
