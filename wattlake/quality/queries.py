"""Entry points for running the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.entities import TRANSACTIONS
from wattlake.quality import (
    drift,
    export_checks,
    join_checks,
    load_checks,
    repairs,
    value_checks,
)
from wattlake.quality.misread_exports import store_misread_records
from wattlake.sources.scratch import create_scratch_lake
from wattlake.sources.tables import Tables


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export lines that do not match their header, recording the reason for each."""
    return export_checks.quarantine_lines(
        Tables(spark, data_dir).export_files, create_scratch_lake(spark)
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered header columns per load date."""
    return export_checks.header_drift(Tables(spark, data_dir).export_files)


def reconcile_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported lines that reach the staged zone and report where the rest are dropped."""
    return export_checks.line_reconciliation(Tables(spark, data_dir).export_files)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing load dates and volume changes per entity."""
    return load_checks.daily_row_counts(Tables(spark, data_dir).raw_entities())


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that duplicate an earlier export."""
    return load_checks.find_duplicate_loads(Tables(spark, data_dir).raw_entities())


def reexport_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows each corrected export would add to or remove from its partition."""
    tables = Tables(spark, data_dir)
    return load_checks.correction_differences(tables.transactions, tables.corrections)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw string column of the three entities."""
    return value_checks.profile_columns(Tables(spark, data_dir).raw_entities())


def standardization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that staging modifies or sets to null, per load and rule."""
    return value_checks.audit_rules(Tables(spark, data_dir).raw_entities())


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid from invalid transactions, returning the invalid rows and their failed checks."""
    return value_checks.split_valid(
        Tables(spark, data_dir).raw(TRANSACTIONS), create_scratch_lake(spark)
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transactions that may be double-counted."""
    return value_checks.duplicate_transactions(Tables(spark, data_dir).transactions)


def unmatched_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales and purchases that an inner join on name would drop."""
    tables = Tables(spark, data_dir)
    return join_checks.unknown_counterparties(
        tables.transactions, tables.customers, tables.suppliers
    )


def join_fanout_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which names cause join fan-out in the sales report, and why."""
    tables = Tables(spark, data_dir)
    return join_checks.name_fanout(tables.transactions, tables.customers)


def late_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose first record arrived after their first sale."""
    tables = Tables(spark, data_dir)
    return join_checks.late_arriving_customers(tables.transactions, tables.customers)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Reproducibly sample raw transactions for manual review, stratified by load and type."""
    return value_checks.sample_for_audit(
        Tables(spark, data_dir).raw(TRANSACTIONS), size, seed
    )


def load_value_drift(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Measure drift in each load's codes, quantities and prices against a trailing baseline."""
    return drift.value_drift(Tables(spark, data_dir).transactions, lookback_days)


def recover_unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for numbers such as '12,50' or '$12', with the amount missing from reports."""
    return repairs.recover_numbers(Tables(spark, data_dir).raw(TRANSACTIONS))


def energy_source_aliases(
    spark: SparkSession, data_dir: str, main_share: float = 0.01
) -> DataFrame:
    """Map misspelled energy codes and synonyms to their canonical source."""
    return repairs.source_aliases(Tables(spark, data_dir).transactions, main_share)


def recover_misread_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save records for review from exports with a nonstandard file name, delimiter or header."""
    return store_misread_records(
        Tables(spark, data_dir).export_files, create_scratch_lake(spark)
    )
