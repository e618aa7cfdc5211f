"""Entry points for streaming jobs that read a folder of source tables and write to a lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.sources.lake import Lake
from wattlake.sources.tables import CORRECTIONS, EXPORT_FILES, Tables
from wattlake.streaming import landing, live_tables, sales_pairs, staged_zone
from wattlake.streaming.spells import ActivitySpells

FILES_PER_BATCH = 10_000
JOB_NAMES = (
    "land",
    "stage",
    "correct",
    "weekly_totals",
    "customers",
    "sales_report",
    "spells",
)


@dataclass(frozen=True)
class StreamJobs:
    """Starts streaming jobs, one per method. Each resumes from its checkpoint in this lake.

    `every` is the trigger interval, such as '1 minute'. If set, a job runs until stopped;
    otherwise it terminates after processing all available data.
    """

    tables: Tables
    lake: Lake
    files_per_batch: int = FILES_PER_BATCH
    every: str | None = None

    def land(self) -> StreamingQuery:
        """Write export files to the raw zone."""
        return landing.start_landing_stream(
            self._follow(EXPORT_FILES), self.lake, self.every
        )

    def stage(self) -> StreamingQuery:
        """Append transactions to the staged zone."""
        transactions = self._follow(TRANSACTIONS)
        return staged_zone.start_staging_stream(
            transactions, self.lake, every=self.every
        )

    def correct(self) -> StreamingQuery:
        """Overwrite staged date partitions as their corrections arrive."""
        return staged_zone.start_corrections_stream(
            self._follow(CORRECTIONS), self.lake, self.every
        )

    def weekly_totals(self) -> StreamingQuery:
        """Maintain totals by week, transaction type and energy source."""
        return live_tables.start_weekly_totals_stream(
            self._follow(TRANSACTIONS), self.lake, self.every
        )

    def customers(self) -> StreamingQuery:
        """Maintain the latest record for each customer ID."""
        return live_tables.start_live_customers_stream(
            self._follow(CUSTOMERS), self.lake, self.every
        )

    def sales_report(self) -> StreamingQuery:
        """Join sales with customer records."""
        input_streams = self._follow(TRANSACTIONS), self._follow(CUSTOMERS)
        return sales_pairs.start_sales_pairs_stream(
            *input_streams, self.lake, self.every
        )

    def spells(self, max_gap: int = 7) -> StreamingQuery:
        """Sessionize each customer's purchases into periods of activity."""
        table = ActivitySpells(self.tables.spark, self.lake, max_gap)
        return table.follow(self._follow(TRANSACTIONS), self.every)

    def _follow(self, name: str) -> DataFrame:
        return self.tables.stream(name, self.files_per_batch)
