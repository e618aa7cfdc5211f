"""Erase the data of customers who are past the retention period."""

from collections.abc import Iterable, Iterator, Mapping
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bool_and,
    coalesce,
    col,
    count_if,
    decode,
    encode,
    is_valid_utf8,
    lit,
    when,
)

from wattlake.entities import CUSTOMERS, NAME_COLUMN, TRANSACTIONS
from wattlake.functions import csv_text
from wattlake.functions.dates import today_utc
from wattlake.operators.frames import literal_frame, union_with_label, union_all
from wattlake.operators.joins import Lookup
from wattlake.operators.redaction import Redactor
from wattlake.plans.staging import (
    quarantined_lines,
    read_staged,
    staged_table,
    staging_ledger,
)
from wattlake.sources import results
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.lake import Lake
from wattlake.sources.raw_files import read_landed_lines, raw_versions, replace_lines
from wattlake.sources.raw_zone import (
    RESCUED_COLUMN,
    RawBatch,
    RawLoads,
    read_raw_loads,
    replace_raw_loads,
)
from wattlake.sources.scratch import materialize, scratch_scope

# The name column of each saved report that contains customer names.
REPORT_NAME_COLUMNS = {
    "customers_by_id_type": "nombre",
    "transaction_totals": "nombre_entidad",
    "sales_with_customers": "nombre_entidad",
    "sales_report": "nombre_entidad",
}
# In these tables only the name is cleared. In all others the whole row is deleted.
TABLES_TO_ANONYMIZE = (TRANSACTIONS, "transaction_totals")
ERASED_SCHEMA = "zone string, table_name string, load_date date, erased_rows bigint"
# Used for lines that are not valid UTF-8, because it round-trips every byte.
FALLBACK_ENCODING = "ISO-8859-1"

# The rows to retain in a set of raw partitions, and the load dates of those partitions.
type Rewrite = tuple[DataFrame, list[date]]


@scratch_scope()
def erase_expired(
    spark: SparkSession,
    lake: Lake,
    retention_days: int,
    reports: Mapping[str, str] = REPORT_NAME_COLUMNS,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Erase expired customers from saved `reports`, quarantine, and the raw and staged zones.

    Returns the number of erased rows per zone, table and load date.

    A customer's name expires if it appears in no raw or staged row in the `retention_days` ending
    on the latest load. Their customer records are deleted and their transactions are anonymized.
    Only partitions that contain an expired name are rewritten, and raw files keep their file names
    and all other bytes. Customer records are deleted last, so a rerun after an interruption finds
    the same names and completes the erasure.

    If a line is malformed or its header lacks the expected name column, any field equal to an
    expired name is treated as a match.

    With `multiline`, quoted values may contain line breaks, and raw partitions are rewritten in
    full. Each must then have well-formed records and a single header of plain column names;
    otherwise the job fails before modifying any data.
    """
    entities = (TRANSACTIONS, CUSTOMERS)
    raw_loads = {
        entity: read_raw_loads(spark, lake, entity, multiline=multiline)
        for entity in entities
    }
    if multiline:
        _require_rewritable(
            batch for loads in raw_loads.values() for batch in loads.batches
        )

    expired_names, cutoff = _find_expired_names(spark, lake, raw_loads, retention_days)
    eraser = _Eraser(spark, lake, expired_names, cutoff)
    rewrites = {}
    if multiline:
        rewrites = {
            entity: eraser.plan_rewrites(entity, loads)
            for entity, loads in raw_loads.items()
        }
    if not expired_names.is_empty:
        for report, name_column in reports.items():
            eraser.erase_report(report, name_column)
        for entity, loads in raw_loads.items():
            eraser.erase_quarantined(entity)
            eraser.erase_raw(entity, loads, rewrites.get(entity))
            eraser.erase_staged(entity)
    counts_df = literal_frame(spark, eraser.tally, ERASED_SCHEMA)
    return counts_df.groupBy(counts_df.columns[:-1]).agg(
        F.sum("erased_rows").alias("erased_rows")
    )


def _require_rewritable(batches: Iterable[RawBatch]) -> None:
    for batch in batches:
        if RESCUED_COLUMN in batch.rows.columns:
            raise ValueError(
                f"The raw header of {batch.dates[0]} could not be written back."
            )


def _find_expired_names(
    spark: SparkSession,
    lake: Lake,
    raw_loads: Mapping[str, RawLoads],
    retention_days: int,
) -> tuple[Lookup, date]:
    """Return the expired names and the cutoff date (the last day before the retention period)."""
    names_by_entity = {
        entity: union_all(
            [read_staged(spark, lake, entity), *(batch.rows for batch in loads.batches)]
        ).select(col(NAME_COLUMN[entity]).alias("_name"), "load_date")
        for entity, loads in raw_loads.items()
    }
    load_dates = {
        day
        for entity, loads in raw_loads.items()
        for day in (*loads.dates, *staged_table(spark, lake, entity).dates())
    }
    cutoff = _latest_non_empty_date(
        union_with_label(names_by_entity), load_dates
    ) - timedelta(retention_days)
    # Skip older transactions: they neither identify a customer nor prevent a name from expiring.
    recent_df = names_by_entity[TRANSACTIONS].filter(col("load_date") > cutoff)
    grouped_by_name = (
        names_by_entity[CUSTOMERS].union(recent_df).dropna().groupBy("_name")
    )
    expiry_df = grouped_by_name.agg(
        bool_and(col("load_date") <= cutoff).alias("_expired")
    )
    return Lookup(expiry_df.filter("_expired"), ["_name"]), cutoff


def _latest_non_empty_date(df: DataFrame, load_dates: Iterable[date]) -> date:
    """Return the latest load date that has rows, or today if all loads are empty."""
    for day in sorted(load_dates, reverse=True):
        if not df.filter(col("load_date") == day).isEmpty():
            return day
    return today_utc()


class _Eraser:
    """Erasure steps that clear expired names, flag those rows as `_expired` and write the result."""

    def __init__(
        self, spark: SparkSession, lake: Lake, expired_names: Lookup, cutoff: date
    ) -> None:
        self._spark = spark
        self._lake = lake
        self._expired = expired_names
        self._cutoff = cutoff
        self.tally = []

    def plan_rewrites(self, entity: str, loads: RawLoads) -> list[Rewrite]:
        """Find the raw partitions to rewrite, failing on any malformed record."""
        rewrites = []
        for batch in loads.batches:
            flagged_df = self._without_names(batch.rows, NAME_COLUMN[entity])
            # A malformed record is only detected when all of its columns are read.
            if dates := self._count(
                "raw", entity, flagged_df, also_read=batch.rows.columns
            ):
                rewrites.append(
                    (
                        _get_retained_rows(entity, flagged_df).filter(
                            col("load_date").isin(dates)
                        ),
                        dates,
                    )
                )
        return rewrites

    def erase_report(self, report: str, name_column: str) -> None:
        """Erase expired names from every saved run of a report.

        The initial scan stops at the first match; erased rows are counted during the rewrite.
        """
        for run in results.list_saved_runs(self._spark, self._lake, report):
            report_df, is_unfinished = results.read_for_rewrite(
                self._spark, self._lake, report, run
            )
            flagged_df = self._without_names(report_df, name_column)
            observation = Observation()
            if is_unfinished or not flagged_df.filter("_expired").isEmpty():
                observed_df = flagged_df.observe(
                    observation, count_if("_expired").alias("rows")
                )
                results.rewrite_result(
                    _get_retained_rows(report, observed_df), self._lake, report, run
                )
                if erased_count := observation.get["rows"]:
                    self.tally.append(("results", report, None, erased_count))

    def erase_quarantined(self, entity: str) -> None:
        table = quarantined_lines(self._spark, self._lake, entity)
        if table.dates():
            redacted_df = self._redactor.add_to(table.read(), col("line_text"))
            flagged_df = _redact(
                redacted_df.withColumn("_expired", lit(False)), "line_text"
            )
            self._replace("quarantine", entity, table, flagged_df)

    def erase_raw(
        self, entity: str, loads: RawLoads, rewrites: list[Rewrite] | None
    ) -> None:
        """Apply the planned `rewrites`, or edit individual lines if `rewrites` is None.

        Rewritten loads that were already staged get their new version recorded in the ledger, so
        restaging does not overwrite their corrections.
        """
        ledger = staging_ledger(self._spark, self._lake, entity)
        pending_loads = ledger.changed(loads.versions)
        if rewrites is None:
            rewritten_dates = self._rewrite_lines(entity)
        else:
            rewritten_dates = self._rewrite_loads(entity, rewrites)
        for dates in rewritten_dates:
            ledger.note(
                raw_versions(
                    self._spark, self._lake.raw(entity), dates - pending_loads.keys()
                )
            )

    def erase_staged(self, entity: str) -> None:
        table = staged_table(self._spark, self._lake, entity)
        name_column = NAME_COLUMN[entity]
        if not table.dates():
            return
        staged_df = table.read()
        if RESCUED_COLUMN not in staged_df.columns:
            # Within the retention period, only a rescued field can contain an expired name.
            staged_df = staged_df.filter(col("load_date") <= self._cutoff)
        flagged_df = self._without_names(staged_df, name_column)
        if RESCUED_COLUMN in flagged_df.columns:
            is_name_missing = (
                col(name_column).isNull()
                if name_column in flagged_df.columns
                else lit(True)
            )
            redacted_df = self._redactor.add_to_json(
                flagged_df, when(is_name_missing, col(RESCUED_COLUMN))
            )
            flagged_df = _redact(redacted_df, RESCUED_COLUMN)
        self._replace("staged", entity, table, flagged_df)

    def _rewrite_loads(
        self, entity: str, rewrites: list[Rewrite]
    ) -> Iterator[list[date]]:
        """Overwrite raw partitions with their retained rows, yielding the dates after each write."""
        for retained_df, dates in rewrites:
            replace_raw_loads(retained_df, self._lake, entity, dates)
            yield dates

    def _rewrite_lines(self, entity: str) -> Iterator[list[date]]:
        """Edit or delete lines in the raw files, including misfiled ones, and yield their dates."""
        edits_df = materialize(
            self._line_edits(entity, read_landed_lines(self._spark, self._lake, entity))
        )
        if dates := self._count(
            "raw", entity, edits_df.withColumn("_expired", lit(True))
        ):
            replace_lines(edits_df)
            yield dates

    def _line_edits(self, entity: str, lines_df: DataFrame) -> DataFrame:
        """Return the lines that contain an expired name, each with its `replacement`."""
        name_column = NAME_COLUMN[entity]
        header = col("names")
        text = col("text")
        is_utf8 = is_valid_utf8("line")
        fallback_text = decode(col("line").cast("binary"), FALLBACK_ENCODING)
        has_name = csv_text.matches_header(text, header) & array_contains(
            header, name_column
        )
        name = when(
            has_name,
            csv_text.get_field_by_name(
                name_column, header, csv_text.split_fields(text)
            ),
        )
        decoded_df = lines_df.withColumn(
            "text", when(is_utf8, col("line")).otherwise(fallback_text)
        )
        redacted_df = self._redactor.add_to(decoded_df, when(~has_name, text))
        flagged_df = self._expired.add_to(redacted_df.withColumn("_name", name), "left")

        text_without_name = csv_text.clear_field(
            text, array_position(header, name_column)
        )
        redacted_text = when(col("_expired"), text_without_name).otherwise(
            col("_redacted")
        )
        # Readers skip empty lines, so a record that held only the name becomes a quoted empty string.
        record = when(redacted_text == "", '""').otherwise(redacted_text)
        encoded = when(is_utf8, record.cast("binary")).otherwise(
            encode(record, FALLBACK_ENCODING)
        )
        replacement = (
            encoded if entity in TABLES_TO_ANONYMIZE else lit(None).cast("binary")
        )
        changed_df = flagged_df.filter(col("_expired") | col("_redacted").isNotNull())
        return changed_df.select(*lines_df.columns, replacement.alias("replacement"))

    def _without_names(self, df: DataFrame, name_column: str) -> DataFrame:
        if name_column not in df.columns:
            return df.withColumn("_expired", lit(False))
        joined_df = self._expired.add_to_few(df.withColumn("_name", col(name_column)))
        is_expired = col("_expired").isNotNull()
        column_updates = {
            name_column: when(~is_expired, col(name_column)),
            "_expired": is_expired,
        }
        return joined_df.withColumns(column_updates).drop("_name")

    def _replace(
        self, zone: str, entity: str, table: DatePartitionedTable, flagged_df: DataFrame
    ) -> None:
        if dates := self._count(zone, entity, flagged_df.filter("_expired")):
            retained_df = _get_retained_rows(entity, flagged_df).filter(
                col("load_date").isin(dates)
            )
            # Anonymization deletes no rows, so there is no need to check for empty partitions.
            possibly_empty_dates = [] if entity in TABLES_TO_ANONYMIZE else dates
            table.replace(retained_df, possibly_empty_dates, grouped=True)

    def _count(
        self,
        zone: str,
        table_name: str,
        flagged_df: DataFrame,
        also_read: Iterable[str] = (),
    ) -> list[date]:
        """Record the number of expired rows per load date and return the affected dates."""
        counts_df = flagged_df.groupBy("load_date").agg(
            count_if("_expired"), *map(F.count, also_read)
        )
        erased_counts = {day: count for day, count, *_ in counts_df.collect() if count}
        self.tally += [(zone, table_name, *entry) for entry in erased_counts.items()]
        return list(erased_counts)

    @cached_property
    def _redactor(self) -> Redactor:
        return Redactor(self._expired.rows.select(col("_name").alias("name")))


def _redact(df: DataFrame, column: str) -> DataFrame:
    """Apply the `Redactor` output to `column` and flag the changed rows as `_expired`."""
    is_expired = col("_expired") | col("_redacted").isNotNull()
    column_updates = {column: coalesce("_redacted", column), "_expired": is_expired}
    return df.withColumns(column_updates).drop("_redacted")


def _get_retained_rows(table_name: str, flagged_df: DataFrame) -> DataFrame:
    retained_df = (
        flagged_df
        if table_name in TABLES_TO_ANONYMIZE
        else flagged_df.filter(~col("_expired"))
    )
    return retained_df.drop("_expired")
