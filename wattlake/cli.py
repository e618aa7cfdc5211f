"""Run the lake's jobs and queries from the command line."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattlake.curation import refresh_curated
from wattlake.functions.dates import today_utc
from wattlake.plans import (
    catalog,
    ingest,
    maintenance,
    reports,
    runbook,
    staging,
    statements,
)
from wattlake.plans.catch_up import stage_changed_loads
from wattlake.plans.erasure import erase_expired
from wattlake.plans.ingest import LANDING_REPORT
from wattlake.registry import QUERIES
from wattlake.session import build_session
from wattlake.sources.dated_table import FileLayout
from wattlake.sources.exports import list_export_folder
from wattlake.sources.lake import Lake
from wattlake.sources.results import read_result, save_result
from wattlake.sources.scratch import scratch_scope
from wattlake.sources.tables import Tables
from wattlake.streaming.jobs import JOB_NAMES, StreamJobs

# Limits console output only; results are always saved in full.
MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "folder": {"help": "the folder that holds the CSV exports"},
    "statement": {"nargs": "+", "help": "SQL that names the lake's tables"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of those listed below",
    },
    "job": {"choices": JOB_NAMES, "help": "the streaming job"},
    "tables": {"help": "a folder of raw Parquet tables"},
    "--every": {
        "help": "an interval such as '1 minute' (default: catch up, then stop)"
    },
    "--lake": {"required": True, "help": "the lake's root path or URI"},
    "--raw-prefix": {"default": "raw", "help": "the raw zone's folder (default: raw)"},
    "--database": {
        "default": "wattlake",
        "help": "the catalog database (default: wattlake)",
    },
    "--gzip": {"action": "store_true", "help": "compress the saved CSV files"},
    "--no-crawl": {
        "action": "store_true",
        "help": "use the catalog as it was last saved",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the load date (default: today in UTC)",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "default: today in UTC",
    },
    "--retention-days": {
        "type": int,
        "required": True,
        "help": "counted back from the last load",
    },
    "--run-id": {"required": True, "help": "repeat it to resume a stopped run"},
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted values",
    },
    "--files": {
        "type": int,
        "help": "files per load (default: as many as its size calls for)",
    },
    "--compression": {
        "default": "snappy",
        "help": "the Parquet codec (default: snappy)",
    },
    "--tables": {
        "help": "a folder of Parquet tables (default: the lake's staged zone)"
    },
    "--params": {
        "type": json.loads,
        "default": {},
        "help": "the query's parameters, as JSON",
    },
}


def land(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Copy a folder's exports into the raw zone and save each file's status."""
    outcomes = ingest.land_exports(_list_exports(spark, args), lake)
    return _show_outcomes(
        outcomes, "file_path", save_result(outcomes, lake, LANDING_REPORT).folder
    )


def stage(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Standardize the raw loads for the given dates and publish them as Parquet."""
    layout = FileLayout(args.files, args.compression)
    load_dates = args.dates or [today_utc()]
    _show_staging(
        staging.stage_loads(
            spark, lake, load_dates, multiline=args.multiline, layout=layout
        )
    )
    return True


def catch_up(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Stage the raw loads that are new or changed since they were last staged."""
    _show_staging(stage_changed_loads(spark, lake, multiline=args.multiline))
    return True


def backfill(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Restage the entire raw zone in a resumable run."""
    print(
        "staged:", *staging.backfill(spark, lake, args.run_id, multiline=args.multiline)
    )
    return True


def correct(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Overwrite staged partitions with their latest versions from transacciones_reexport."""
    maintenance.apply_corrections(Tables(spark, args.tables).corrections, lake)
    return True


def compact(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Rewrite the staged partitions for the given dates with a new file layout."""
    layout = FileLayout(args.files, args.compression)
    load_dates = args.dates or [today_utc()]
    _show_all(maintenance.compact(spark, lake, layout, load_dates=load_dates))
    return True


def register(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Register the staged tables and their partitions in the catalog."""
    catalog.register_tables(spark, lake, args.database)
    _show_all(
        catalog.describe_tables(spark, args.database).orderBy("table_name", "position")
    )
    return True


def report(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Run and save the three standard reports."""
    _open_database(spark, lake, args, declare_documented=True)
    for name in reports.STANDARD_REPORTS:
        _show(reports.run_report(spark, lake, args.database, name), name)
    return True


def sql(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Run SQL statements and save each result, continuing if a statement fails."""
    _open_database(spark, lake, args)
    outcomes = statements.run_batch(
        spark, lake, args.database, args.statement, gzip=args.gzip
    )
    for outcome in outcomes.dropna(subset="folder").collect():
        _show_saved(spark, outcome.folder)
    return _show_outcomes(
        outcomes, "statement_no", save_result(outcomes, lake, "batch").folder
    )


def run(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Run the pipeline steps in order: land, stage, register and report."""
    run_result = runbook.run_all(_list_exports(spark, args), lake, args.database)
    all_landed = _show_outcomes(
        run_result.files, "file_path", lake.results(LANDING_REPORT)
    )
    _show_staging(run_result.staging)
    for name, report_df in run_result.reports.items():
        _show(report_df, name)
    return all_landed


def refresh(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Refresh the curated tables for the given dates and any new or corrected loads."""
    print("refreshed:", *refresh_curated(spark, lake, args.dates or [today_utc()]))
    return True


def erase(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Permanently delete customers who have not appeared within the retention period."""
    erased = erase_expired(spark, lake, args.retention_days, multiline=args.multiline)
    _show_saved(spark, save_result(erased, lake, "erasures").folder)
    return True


def query(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Run a check, report or model by name, and save its result in the lake."""
    result = QUERIES[args.name](
        spark, args.tables or lake.path("staged"), **args.params
    )
    _show_saved(spark, save_result(result, lake, args.name).folder)
    return True


def stream(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> bool:
    """Run a streaming job over a folder of source tables, resuming from its checkpoint."""
    jobs = StreamJobs(Tables(spark, args.tables), lake, every=args.every)
    getattr(jobs, args.job)().awaitTermination()
    return True


COMMANDS: dict[Callable[..., bool], list[str]] = {
    run: ["folder", "--date", "--database"],
    land: ["folder", "--date"],
    stage: ["--dates", "--multiline", "--files", "--compression"],
    catch_up: ["--multiline"],
    backfill: ["--run-id", "--multiline"],
    correct: ["tables"],
    compact: ["--dates", "--files", "--compression"],
    register: ["--database"],
    report: ["--database", "--no-crawl"],
    sql: ["statement", "--database", "--no-crawl", "--gzip"],
    refresh: ["--dates"],
    erase: ["--retention-days", "--multiline"],
    query: ["name", "--tables", "--params"],
    stream: ["job", "tables", "--every"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in ("--lake", "--raw-prefix", *options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it, or any of its files or statements, failed."""
    args = build_parser().parse_args(argv)
    try:
        with scratch_scope():
            succeeded = args.command(
                build_session(), Lake(args.lake, args.raw_prefix), args
            )
    except (FileNotFoundError, catalog.CatalogConflict) as error:
        print(f"wattlake: {error}", file=sys.stderr)
        return 1
    return 0 if succeeded else 1


def _list_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run_at = datetime.combine(args.date, time()) if args.date else None
    return list_export_folder(spark, args.folder, run_at)


def _open_database(
    spark: SparkSession, lake: Lake, args: argparse.Namespace, **options
) -> None:
    open_fn = catalog.open_tables if args.no_crawl else catalog.register_tables
    open_fn(spark, lake, args.database, **options)


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )


def _show(df: DataFrame, title: str | None = None) -> None:
    if title:
        print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=100)


def _show_saved(spark: SparkSession, folder: str) -> None:
    _show(read_result(spark, folder), f"saved in {folder}")


def _show_all(df: DataFrame) -> None:
    df.show(max(df.count(), 1), truncate=False)


def _show_outcomes(outcomes: DataFrame, id_column: str, folder: str) -> bool:
    """Print each failure and the counts by status. Return True if nothing failed."""
    failures = outcomes.filter(col("status") == "failed").orderBy(id_column)
    for failure in failures.toLocalIterator():
        print(f"failed: {failure[id_column]}: {failure.error}")
    counts = dict(sorted(outcomes.groupBy("status").count().collect()))
    print(
        *(f"{count} {status}," for status, count in counts.items()),
        f"all listed in {folder}",
    )
    return "failed" not in counts


def _show_staging(summaries: Sequence[staging.StagingReport]) -> None:
    for summary in summaries:
        print(
            f"{summary.entity}: {summary.row_count} rows in {len(summary.published)} load(s)"
        )
        if summary.quarantined_lines:
            print(
                f"{summary.entity}: {summary.quarantined_lines} malformed line(s) in quarantine"
            )
        for reason, load_dates in (
            ("empty", summary.empty),
            ("missing", summary.missing),
        ):
            for load_date in load_dates:
                print(
                    f"{summary.entity}: the raw load of {load_date} is {reason}; staged rows were kept"
                )
