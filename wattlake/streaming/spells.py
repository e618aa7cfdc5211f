"""Incrementally sessionize out-of-order sales into activity spells for each customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wattlake.operators.standardize import standardize
from wattlake.operators.transactions import named_sales
from wattlake.sources.keyed_table import KeyedTable
from wattlake.sources.lake import Lake
from wattlake.streaming.runner import start

# All spells for a customer name are stored in one row, so merging two is a simple update.
# The array size is bounded by the number of calendar days.
SCHEMA = (
    "nombre_entidad string, "
    "spells array<struct<first_date: date, last_date: date, sale_count: bigint>>"
)


class ActivitySpells:
    """Sales sessions (spells) per customer name, with at most `max_gap` days between sales."""

    def __init__(self, spark: SparkSession, lake: Lake, max_gap: int = 7) -> None:
        self._lake = lake
        self._max_gap = max_gap
        self._name = f"activity_spells_{max_gap}d"
        self._table = KeyedTable(
            spark, lake.curated(self._name), SCHEMA, ["nombre_entidad"]
        )

    def follow(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Merge a transaction stream into the stored spells. A late sale can merge two spells."""
        sales = named_sales(standardize(raw_df)).select("nombre_entidad", "load_date")
        return start(
            sales.writeStream.foreachBatch(self._merge), self._lake, self._name, every
        )

    def read(self) -> DataFrame:
        """Return one row per spell, with `has_ended` set if no future sale could extend it."""
        spells = self._table.read().select("nombre_entidad", inline("spells"))
        latest_date = lit(spells.agg(F.max("last_date")).first()[0])
        return spells.withColumn(
            "has_ended", datediff(latest_date, "last_date") > self._max_gap
        )

    def _merge(self, sales: DataFrame, batch_id: int) -> None:
        """Aggregate a batch into one-day spells and merge them with stored spells by name."""
        daily_spells = sales.groupBy(
            "nombre_entidad", col("load_date").alias("first_date")
        ).agg(F.max("load_date").alias("last_date"), count("*").alias("sale_count"))
        existing = self._table.read(only=sales.select("nombre_entidad").distinct())
        intervals = daily_spells.unionByName(
            existing.select("nombre_entidad", inline("spells"))
        )

        window = Window.partitionBy("nombre_entidad").orderBy("first_date")
        prev_max_date = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        spells = (
            intervals.withColumn(
                "is_break", datediff("first_date", prev_max_date) > self._max_gap
            )
            .withColumn("spell", count_if("is_break").over(window))
            .groupBy("nombre_entidad", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("sale_count").alias("sale_count"),
            )
            .groupBy("nombre_entidad")
            .agg(
                collect_list(struct("first_date", "last_date", "sale_count")).alias(
                    "spells"
                )
            )
        )
        self._table.upsert(spells, batch_id)
