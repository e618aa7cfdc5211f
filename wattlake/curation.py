"""Refresh the lake's curated tables from newly staged and restaged partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattlake.customers import records
from wattlake.customers.sales_table import SalesTable
from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.market.monthly_totals import MonthlyTotals
from wattlake.plans.runbook import RunResult, run_all
from wattlake.plans.staging import read_staged
from wattlake.sources.lake import Lake
from wattlake.sources.ledger import Ledger
from wattlake.sources.listing import LoadFiles, LoadVersion
from wattlake.sources.scratch import scratch_scope


@scratch_scope()
def refresh_curated(
    spark: SparkSession, lake: Lake, load_dates: Sequence[date] = ()
) -> list[date]:
    """Update current customers, customer history, monthly totals and the stored sales report.

    Processes `load_dates` plus every staged partition added or replaced since the last run, and
    returns the processed dates. Progress is recorded at the end, so an interrupted run leaves
    its loads pending. Reprocessing a date is idempotent.
    """
    pending = [
        _get_pending_loads(spark, lake, name, f"curated_{name}")
        for name in (CUSTOMERS, TRANSACTIONS)
    ]
    refresh_dates = sorted(
        set(load_dates).union(*(changed_loads for _, changed_loads in pending))
    )
    if not refresh_dates:
        return []
    customers = read_staged(spark, lake, CUSTOMERS)
    transactions = read_staged(spark, lake, TRANSACTIONS)
    refresh_current_customers(spark, lake)
    records.publish_history(customers, lake)
    MonthlyTotals(spark, lake).apply_loads(
        read_staged(spark, lake, TRANSACTIONS, refresh_dates), refresh_dates
    )
    SalesTable(spark, lake).restate(transactions, customers, since=refresh_dates[0])
    for ledger, changed_loads in pending:
        ledger.note(changed_loads)
    return refresh_dates


@scratch_scope()
def refresh_current_customers(spark: SparkSession, lake: Lake) -> None:
    """Apply the staged customer loads added or replaced since the last run."""
    ledger, changed_loads = _get_pending_loads(
        spark, lake, CUSTOMERS, "current_customers"
    )
    if changed_loads:
        table = records.current_customers(spark, lake)
        records.restate_loads(
            table, read_staged(spark, lake, CUSTOMERS), list(changed_loads)
        )
        ledger.note(changed_loads)


def process_exports(exports: DataFrame, lake: Lake, database: str) -> RunResult:
    """Process new or re-uploaded exports through every zone into the current customers table.

    Only changed loads are reprocessed. Rows from a replaced file are removed, even if that
    leaves the partition empty. An interrupted run is safe to retry.
    """
    run_result = run_all(exports, lake, database, reports=[], keep_if_empty=False)
    refresh_current_customers(exports.sparkSession, lake)
    return run_result


def _get_pending_loads(
    spark: SparkSession, lake: Lake, entity: str, job_name: str
) -> tuple[Ledger, dict[date, LoadVersion]]:
    """Return a job's ledger and the entity's staged loads whose current version is unprocessed."""
    ledger = Ledger(spark, lake.progress(job_name))
    return ledger, ledger.changed(LoadFiles(spark, lake.staged(entity), "*").versions())
