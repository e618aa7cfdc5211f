"""Run the daily pipeline end to end."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattlake.plans.catalog import register_tables
from wattlake.plans.catch_up import stage_changed_loads
from wattlake.plans.ingest import LANDING_REPORT, land_exports
from wattlake.plans.reports import STANDARD_REPORTS, run_report
from wattlake.plans.staging import StagingReport
from wattlake.sources.dated_table import distinct_dates
from wattlake.sources.exports import route_exports
from wattlake.sources.lake import Lake
from wattlake.sources.results import save_result


@dataclass(frozen=True)
class RunResult:
    """Pipeline output: ingestion status per file, staging results per entity, and reports by name."""

    files: DataFrame
    staging: list[StagingReport]
    reports: dict[str, DataFrame]


def run_all(
    exports_df: DataFrame,
    lake: Lake,
    database: str,
    reports: Sequence[str] = tuple(STANDARD_REPORTS),
    **staging_options,
) -> RunResult:
    """Land an export source, stage and catalog the changed partitions, and save the reports.

    Each file's ingestion status is also saved. Every step overwrites the output of earlier
    attempts, so an interrupted run is safe to retry. Unchanged exports do not trigger restaging
    or revert corrections.
    """
    spark = exports_df.sparkSession
    load_dates = distinct_dates(route_exports(exports_df))
    file_status_df = land_exports(exports_df, lake)
    save_result(file_status_df, lake, LANDING_REPORT)
    staging_reports = stage_changed_loads(spark, lake, load_dates, **staging_options)
    register_tables(
        spark, lake, database, changed_dates=load_dates, declare_documented=True
    )
    report_dfs = {name: run_report(spark, lake, database, name) for name in reports}
    return RunResult(file_status_df, staging_reports, report_dfs)
