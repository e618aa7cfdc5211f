"""Incrementally maintained monthly totals per counterparty, with support for corrected loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from wattlake.functions.dates import load_month
from wattlake.operators.transactions import filter_billed
from wattlake.plans.maintenance import latest_versions
from wattlake.sources.dated_table import DatePartitionedTable, distinct_dates
from wattlake.sources.lake import Lake

GROUP_KEYS = ("tipo_transaccion", "nombre_entidad")
TOTALS_SCHEMA = "tipo_transaccion string, nombre_entidad string, row_count bigint, total_amount double"


class MonthlyTotals:
    """Totals by month, transaction type and counterparty, rolled up from stored daily subtotals.

    Each load overwrites its daily partition, and only the affected months are recomputed. This
    inserts, updates and deletes groups without subtraction, so floating-point error does not
    accumulate. Runs are idempotent and can safely be repeated or retried after an interruption.
    """

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self._days = DatePartitionedTable(spark, lake.curated("daily_totals"))
        self._months = DatePartitionedTable(
            spark, lake.curated("monthly_totals"), "month"
        )

    def apply_loads(
        self, transactions: DataFrame, load_dates: Sequence[date] | None = None
    ) -> None:
        """Aggregate complete staged loads, overwriting the existing totals for their dates.

        Pass `load_dates` explicitly if a load may now be empty.
        """
        load_dates = distinct_dates(transactions) if load_dates is None else load_dates
        subtotals = (
            filter_billed(transactions)
            .groupBy("load_date", *GROUP_KEYS)
            .agg(count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
        )
        self._days.replace(subtotals, load_dates)
        affected_months = {day.replace(day=1) for day in load_dates}
        dates_to_read = [
            day for day in self._days.dates() if day.replace(day=1) in affected_months
        ]
        totals = (
            self._days.read(dates_to_read, subtotals.schema)
            .groupBy(load_month().alias("month"), *GROUP_KEYS)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("total_amount").alias("total_amount"),
            )
        )
        self._months.replace(totals, affected_months)

    def restate(self, corrections: DataFrame) -> None:
        """Replace each corrected day with its latest version."""
        self.apply_loads(latest_versions(corrections))

    def read(self) -> DataFrame:
        return self._months.read(
            schema=StructType.fromDDL(f"month date, {TOTALS_SCHEMA}")
        )
