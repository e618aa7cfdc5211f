"""Materialized sales report, updated incrementally with each day's new sale-customer pairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.types import StructType

from wattlake.operators.pairs import incremental_pairs, sale_customer_pairs
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.lake import Lake

SCHEMA = (
    "nombre_entidad string, tipo_identificacion string, identificacion string, ciudad string, "
    "tipo_energia string, sale_load_date date, added_on date"
)


class SalesTable:
    """Table of sale-customer pairs, partitioned by the later of the two load dates."""

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self._table = DatePartitionedTable(
            spark, lake.curated("sales_report"), "added_on"
        )

    def build(
        self, transactions: DataFrame, customers: DataFrame, through: date
    ) -> None:
        """Write the pairs for all loads up to and including `through`."""
        is_loaded = col("load_date") <= through
        pairs = sale_customer_pairs(
            transactions.filter(is_loaded), customers.filter(is_loaded)
        )
        self._table.publish(_with_added_on(pairs))

    def refresh(self, transactions: DataFrame, customers: DataFrame, day: date) -> None:
        """Write the pairs added by one day's loads. Only that day's partition is written."""
        is_loaded = col("load_date") <= day
        is_new = col("load_date") == day
        pairs = incremental_pairs(
            transactions.filter(is_loaded), customers.filter(is_loaded), is_new
        )
        self._table.publish(_with_added_on(pairs), grouped=True)

    def restate(
        self, transactions: DataFrame, customers: DataFrame, since: date
    ) -> None:
        """Recompute and overwrite all partitions on or after `since`.

        Required after a load is corrected, because its rows also join to rows from later loads.
        """
        pairs = incremental_pairs(transactions, customers, col("load_date") >= since)
        self._table.replace(
            _with_added_on(pairs), [day for day in self._table.dates() if day >= since]
        )

    def read(self) -> DataFrame:
        return self._table.read(schema=StructType.fromDDL(SCHEMA))


def _with_added_on(pairs: DataFrame) -> DataFrame:
    added_on = greatest("sale_load_date", "customer_load_date")
    return pairs.withColumn("added_on", added_on).drop("customer_load_date")
