"""Read and write an entity's raw CSV loads, allowing for schema drift between days."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_compact,
    array_except,
    bool_and,
    col,
    collect_set,
    count,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wattlake.functions import csv_text
from wattlake.sources.csv_files import DIALECT, csv_writer
from wattlake.sources.dated_table import (
    MIN_ROWS_PER_FILE,
    AUTO_SIZED_LAYOUT,
    is_clustered_by_date,
)
from wattlake.sources.export_lines import values_by_name
from wattlake.sources.lake import Lake
from wattlake.sources.listing import NO_LOCAL_CHECKSUMS, LoadVersion
from wattlake.sources.raw_files import RawFiles
from wattlake.sources.scratch import materialize

# Catalogs are case-insensitive and reject most punctuation, so only header names that match this
# pattern become columns.
COLUMN_NAME_PATTERN = r"(?!load_date$)[a-z0-9_]+"
# Fields with any other name, such as 'Precio', are stored in this column as a JSON object. The
# dollar sign prevents collisions with header-derived columns.
RESCUED_COLUMN = "rescued$"
RESERVED_NAMES = ("load_date", RESCUED_COLUMN)
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
# Readers bin-pack small raw files, so only tiny ones justify a shuffle. Multiline files are not
# splittable, so there is also an upper bound.
MIN_ROWS_PER_RAW_FILE = 1_000
MAX_ROWS_PER_RAW_FILE = 1_000_000
# Number of date partitions a task writes concurrently before falling back to a sort-based write.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 128

_session_conf_lock = Lock()


@dataclass(frozen=True)
class RawBatch:
    """Records from load dates that share a schema, as string columns plus `load_date`.

    Each task covers only a few dates, so a write partitioned by date needs no further shuffle.
    """

    dates: list[date]
    rows: DataFrame


@dataclass(frozen=True)
class RawLoads:
    """The result of a raw zone read: each load's version, the records and the malformed lines."""

    versions: dict[date, LoadVersion]
    batches: list[RawBatch]
    malformed: DataFrame | None = None
    malformed_count: int = 0

    @property
    def dates(self) -> list[date]:
        return list(self.versions)


def write_raw_loads(rows: DataFrame, lake: Lake, entity: str) -> None:
    """Write `rows` to the raw zone as CSV, overwriting their `load_date` partitions."""
    if not is_clustered_by_date(rows, MIN_ROWS_PER_RAW_FILE):
        rows = AUTO_SIZED_LAYOUT.distribute(rows, "load_date")
    _write_daily_partitions(rows, lake.raw(entity))


def replace_raw_loads(
    rows: DataFrame, lake: Lake, entity: str, dates: Iterable[date]
) -> None:
    """Overwrite the raw loads for `dates` with `rows`. Dates with no rows get a header-only file.

    The rows come from those loads, so each task writes back what it read, without a shuffle.
    """
    metrics = Observation()
    _write_daily_partitions(
        rows.observe(metrics, collect_set("load_date").alias("days")), lake.raw(entity)
    )
    for day in set(dates).difference(metrics.get["days"]):
        header_writer = _raw_writer(rows.drop("load_date").limit(0))
        header_writer.save(f"{lake.raw(entity)}/load_date={day}", mode="overwrite")


def read_raw_loads(
    spark: SparkSession,
    lake: Lake,
    entity: str,
    load_dates: Iterable[date] | None = None,
    *,
    multiline: bool = False,
) -> RawLoads:
    """Read an entity's loads for `load_dates` (default: all) without accessing other partitions.

    By default each line is one record, parsed using its own file's header. Large files are split
    across tasks, and malformed or non-UTF-8 lines are quarantined. With `multiline`, quoted values
    may contain line breaks; a day's files must then share one header, a malformed record raises
    an error, and the encoding is not validated.
    """
    files = RawFiles(spark, lake.raw(entity), load_dates)
    if not files.folders:
        return RawLoads({}, [])
    return _read_multiline(files) if multiline else _read_by_line(files)


def _write_daily_partitions(rows: DataFrame, folder: str) -> None:
    """Write rows without a shuffle, replacing their date partitions once all tasks finish."""
    conf = rows.sparkSession.conf
    writer = _raw_writer(rows).partitionBy("load_date")
    writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_RAW_FILE
    )
    with _session_conf_lock:
        previous_value = conf.get(OPEN_FILES_SETTING)
        conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        try:
            writer.save(folder, mode="overwrite")
        finally:
            conf.set(OPEN_FILES_SETTING, previous_value)


def _raw_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that, like landing, omits checksum files, which go stale on edit."""
    return csv_writer(rows).options(**NO_LOCAL_CHECKSUMS)


def _read_by_line(files: RawFiles) -> RawLoads:
    """Read and validate lines in one pass that provides the columns, records and quarantine."""
    metrics = Observation()
    validated_df = materialize(
        files.chunks()
        .withColumn("reasons", transform("lines", _get_quarantine_reason))
        .withColumn("malformed", size(array_compact("reasons")))
        .withColumn("sound", size("lines") - col("malformed"))
        .observe(
            metrics,
            F.sum("sound").alias("sound"),
            F.sum("malformed").alias("malformed"),
            approx_count_distinct("file_path").alias("files"),
        )
    )
    batches = []
    for columns, days in _group_days_by_columns(validated_df).items():
        chunks = validated_df.filter(col("load_date").isin(days))
        if metrics.get["sound"] < MIN_ROWS_PER_FILE * metrics.get["files"]:
            chunks = _repartition_by_day(chunks, metrics.get["sound"])
        batches.append(RawBatch(days, _parse_records(chunks, columns)))
    malformed_df = (
        _lines(validated_df.filter(col("malformed") > 0))
        .filter(col("reason").isNotNull())
        .withColumn("line_text", make_valid_utf8("line_text"))
        .groupBy("file_path", "reason", "line_text", "load_date")
        .agg(count("*").alias("copies"))
    )
    return RawLoads(
        files.versions(), batches, malformed_df, metrics.get["malformed"] or 0
    )


def _repartition_by_day(chunks: DataFrame, max_line_count: int) -> DataFrame:
    """Repartition small-file chunks by day, targeting about one large file's lines per task.

    Sizing partitions by compressed bytes would leave a single task to parse a million lines.
    """
    if max_line_count >= 2 * MIN_ROWS_PER_FILE:
        num_partitions = chunks.agg(F.sum("sound")).first()[0] // MIN_ROWS_PER_FILE
        if num_partitions > 1:
            return chunks.repartitionByRange(
                num_partitions, "load_date", "file_path", "chunk_end"
            )
    return AUTO_SIZED_LAYOUT.distribute(chunks, "load_date")


def _get_quarantine_reason(line: Column) -> Column:
    reason = csv_text.malformed_reason(line, col("names"))
    return when(is_valid_utf8(line), reason).otherwise("bad_encoding")


def _lines(chunks: DataFrame) -> DataFrame:
    lines = chunks.select("*", posexplode_outer("lines").alias("place", "line_text"))
    return lines.withColumn("reason", get("reasons", col("place")))


def _group_days_by_columns(chunks: DataFrame) -> dict[tuple[str, ...], list[date]]:
    """Group load dates by column set, taking the column order from the most common header."""
    column = when(
        col("name").rlike(rf"\A{COLUMN_NAME_PATTERN}\z"), col("name")
    ).otherwise(RESCUED_COLUMN)
    positions_df = (
        chunks.filter(col("sound") > 0)
        .groupBy("load_date", "names")
        .agg(F.sum("sound").alias("rows"))
        .select("*", posexplode("names").alias("position", "name"))
        .groupBy("load_date", column.alias("column"))
        .agg(F.min(struct(-col("rows"), xxhash64("names"), "position")).alias("place"))
    )
    columns_by_day = defaultdict(list)
    for day, _, name in sorted(
        positions_df.select("load_date", "place", "column").collect()
    ):
        columns_by_day[day].append(name)
    column_orders = {}
    days_by_columns = defaultdict(list)
    for day, columns in columns_by_day.items():
        days_by_columns[
            column_orders.setdefault(frozenset(columns), tuple(columns))
        ].append(day)
    return days_by_columns


def _parse_records(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    data_columns = [name for name in columns if name != RESCUED_COLUMN]
    values = values_by_name(data_columns)
    if RESCUED_COLUMN in columns:
        names, fields = col("names"), col("fields")
        rescued_names = array_except(names, lit(data_columns).cast("array<string>"))
        chunks = chunks.withColumn("others", rescued_names)
        rescued_values = transform(
            "others", lambda name: csv_text.get_field_by_name(name, names, fields)
        )
        rescued_json = to_json(map_from_arrays("others", rescued_values))
        values.append(when(size("others") > 0, rescued_json).alias(RESCUED_COLUMN))
    valid_df = _lines(chunks).filter(col("reason").isNull())
    parsed_df = valid_df.withColumn("fields", csv_text.split_fields(col("line_text")))
    return parsed_df.select(*values, "load_date")


def _read_multiline(files: RawFiles) -> RawLoads:
    """Read with Spark's built-in CSV reader, using one scan per distinct header."""
    has_consistent_header = bool_and(col("names").isNotNull()) & (
        F.min("names") == F.max("names")
    )
    headers_by_day = files.headers().filter("has_data").groupBy("load_date")
    days_by_header = defaultdict(list)
    for day, names in sorted(
        headers_by_day.agg(when(has_consistent_header, F.min("names"))).collect()
    ):
        if names is None:
            raise ValueError(
                f"The files in {files.folders[day]} need one sound header."
            )
        days_by_header[tuple(names)].append(day)

    batches = []
    for names, days in days_by_header.items():
        positional_schema = ", ".join(
            f"_{position} string" for position in range(len(names))
        )
        reader = files.reader(positional_schema).options(
            **DIALECT, mode="FAILFAST", multiLine=True
        )
        rows = reader.csv([files.folders[day] for day in days])
        exprs = {name: col(f"_{names.index(name)}").alias(name) for name in names}
        columns = [
            exprs[name] for name in exprs if re.fullmatch(COLUMN_NAME_PATTERN, name)
        ]
        if rescued_columns := [
            exprs[name] for name in exprs if not re.fullmatch(COLUMN_NAME_PATTERN, name)
        ]:
            columns.append(
                to_json(struct(*rescued_columns), KEEP_NULLS_OPTIONS).alias(
                    RESCUED_COLUMN
                )
            )
        batches.append(RawBatch(days, rows.select(*columns, "load_date")))
    return RawLoads(files.versions(), batches)
