"""Load-level checks: missing dates, duplicate loads and the impact of corrections."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    last,
    lit,
    nullif,
    sequence,
    shiftright,
    struct,
    when,
)

from wattlake.entities import DOCUMENTED_COLUMNS, NAME_COLUMN, TRANSACTIONS
from wattlake.functions.hashing import row_hash
from wattlake.operators.frames import literal_frame, union_with_label
from wattlake.plans.maintenance import latest_versions
from wattlake.session import run_concurrently
from wattlake.sources.dated_table import distinct_dates

# Truncate row hashes to this many bits so that summing a trillion rows cannot overflow.
FINGERPRINT_BITS = 23


def daily_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per entity for every date in the lake's range, compared with the previous load."""
    counts_df = (
        union_with_label(tables)
        .groupBy("entity", "load_date")
        .agg(count("*").alias("row_count"))
    )
    date_range_df = counts_df.filter(col("row_count") > 0).agg(
        sequence(F.min("load_date"), F.max("load_date")).alias("days")
    )
    date_spine_df = date_range_df.select(explode("days").alias("load_date")).select(
        explode(lit(list(tables))).alias("entity"), "load_date"
    )
    daily_df = date_spine_df.join(counts_df, ["entity", "load_date"], "left")
    load_stats = when(col("row_count").isNotNull(), struct("load_date", "row_count"))
    preceding_window = Window.partitionBy("entity").orderBy("load_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    row_count = coalesce("row_count", lit(0))
    return daily_df.withColumn(
        "previous", last(load_stats, ignorenulls=True).over(preceding_window)
    ).select(
        "entity",
        "load_date",
        row_count.alias("row_count"),
        col("row_count").isNull().alias("is_missing"),
        col("previous.load_date").alias("previous_load_date"),
        (row_count / col("previous.row_count")).alias("volume_ratio"),
    )


def load_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct non-empty names per load."""
    names_by_entity = {
        entity: df.select(
            "load_date", nullif(NAME_COLUMN[entity], lit("")).alias("name")
        )
        for entity, df in tables.items()
    }
    return (
        union_with_label(names_by_entity)
        .groupBy("entity", "load_date")
        .agg(count("*").alias("row_count"), count_distinct("name").alias("name_count"))
    )


def find_duplicate_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each load, with `same_as` set to the earliest prior load that has identical rows."""
    spark = next(iter(tables.values())).sparkSession
    return union_with_label(
        dict(
            zip(
                tables,
                run_concurrently(
                    spark, _find_duplicate_loads_in_table, tables.values()
                ),
            )
        )
    )


def confirm_duplicate_loads(
    rows: DataFrame, candidate_groups: Sequence[Sequence[date]]
) -> dict[date, date]:
    """Compare candidate loads row by row and map each duplicate to the earliest identical load."""
    duplicate_of = {}
    while candidate_groups := [
        sorted(dates) for dates in candidate_groups if len(dates) > 1
    ]:
        mismatched_dates = _find_mismatched_loads(rows, candidate_groups)
        for first_date, *later_dates in candidate_groups:
            duplicate_of |= {
                day: first_date for day in later_dates if day not in mismatched_dates
            }
        candidate_groups = [
            [day for day in dates if day in mismatched_dates]
            for dates in candidate_groups
        ]
    return duplicate_of


def correction_differences(
    transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the rows whose staged occurrence count each date's latest correction would change."""
    existing_df = transactions.filter(
        col("load_date").isin(distinct_dates(corrections))
    )
    combined_df = union_with_label(
        {"old": existing_df, "new": latest_versions(corrections)}, "side"
    )
    return (
        combined_df.groupBy("load_date", *DOCUMENTED_COLUMNS[TRANSACTIONS])
        .agg(
            count_if(col("side") == "old").alias("old_count"),
            count_if(col("side") == "new").alias("new_count"),
        )
        .filter(col("old_count") != col("new_count"))
    )


def _find_duplicate_loads_in_table(rows: DataFrame) -> DataFrame:
    """Find duplicate loads, selecting candidates by summed row hashes to avoid a full shuffle."""
    truncated_hash = shiftright(
        row_hash(rows.drop("load_date").columns), 64 - FINGERPRINT_BITS
    )
    load_stats = (
        rows.groupBy("load_date")
        .agg(count("*").alias("rows"), F.sum(truncated_hash).alias("fingerprint"))
        .collect()
    )
    dates_by_fingerprint = defaultdict(list)
    for load in load_stats:
        dates_by_fingerprint[load.rows, load.fingerprint].append(load.load_date)
    duplicate_of = confirm_duplicate_loads(rows, list(dates_by_fingerprint.values()))
    return literal_frame(
        rows.sparkSession,
        [
            (load.load_date, load.rows, duplicate_of.get(load.load_date))
            for load in load_stats
        ],
        "load_date date, row_count bigint, same_as date",
    )


def _find_mismatched_loads(
    rows: DataFrame, candidate_groups: Sequence[Sequence[date]]
) -> set[date]:
    first_date_by_load = {day: dates[0] for dates in candidate_groups for day in dates}
    # Small enough to broadcast: at most one row per calendar day.
    groups_df = literal_frame(
        rows.sparkSession, first_date_by_load.items(), "load_date date, first_date date"
    )
    value_cols = rows.drop("load_date").columns
    occurrences_df = (
        rows.filter(col("load_date").isin(list(first_date_by_load)))
        .join(broadcast(groups_df), "load_date")
        .groupBy("first_date", "load_date", *value_cols)
        .agg(count("*").alias("copies"))
    )
    # After aggregation, each window partition holds at most one row per load date.
    row_window = Window.partitionBy("first_date", *value_cols)
    baseline_count = F.max(when(col("load_date") == col("first_date"), col("copies")))
    load_stats = (
        occurrences_df.withColumn(
            "agrees", col("copies").eqNullSafe(baseline_count.over(row_window))
        )
        .groupBy("load_date")
        .agg(every("agrees").alias("agrees"), F.sum("copies").alias("rows"))
        .collect()
    )
    row_count_by_date = {load.load_date: load.rows for load in load_stats}
    return {
        load.load_date
        for load in load_stats
        if not load.agrees
        or load.rows != row_count_by_date[first_date_by_load[load.load_date]]
    }
