"""Keep session catalog tables in sync with their underlying files."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wattlake.sources import storage
from wattlake.sources.dated_table import DatePartitionedTable


@dataclass(frozen=True, kw_only=True)
class CatalogedTable(DatePartitionedTable):
    """A date-partitioned table that any database saved under `catalogs` may register as `name`."""

    name: str
    catalogs: str

    def files_changed(self) -> None:
        """Invalidate the cached file listing and clear size statistics until re-registration."""
        for database in storage.list_child_names(self.spark, self.catalogs):
            if self.spark.catalog.tableExists(f"{database}.{self.name}"):
                set_table_size(self.spark, database, self.name, None)


def set_table_size(
    spark: SparkSession, database: str, table_name: str, size_in_bytes: int | None
) -> None:
    """Set a table's size statistic for the optimizer and invalidate its cached file listing.

    ANALYZE TABLE would list all the files again, and SQL has no other way to set a size.
    """
    catalyst = spark._jvm.org.apache.spark.sql.catalyst
    option = spark._jvm.scala.Option
    statistics = None
    if size_in_bytes is not None:
        # The size is a Scala BigInt, which cannot be passed from Python, so parse it from JSON.
        jackson = spark._jvm.com.fasterxml.jackson
        mapper = jackson.databind.ObjectMapper()
        mapper.registerModule(jackson.module.scala.DefaultScalaModule())
        stats_json = json.dumps(
            {"sizeInBytes": size_in_bytes, "rowCount": None, "colStats": {}}
        )
        stats_class = catalyst.catalog.CatalogStatistics._java_lang_class
        statistics = mapper.readValue(stats_json, stats_class)
    spark.catalog.refreshTable(f"{database}.{table_name}")
    spark._jsparkSession.sessionState().catalog().alterTableStats(
        catalyst.TableIdentifier.apply(table_name, option.apply(database)),
        option.apply(statistics),
    )
