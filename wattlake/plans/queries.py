"""Run the lake's jobs on a directory of input tables. Jobs that write use a scratch lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from wattlake.entities import ALL_COLUMNS, CUSTOMERS, ENTITIES, TRANSACTIONS
from wattlake.functions.rules import BASE_RULES
from wattlake.operators.frames import union_with_label
from wattlake.operators.skew import HOT_KEY_ROWS
from wattlake.plans import (
    catalog,
    evolution,
    ingest,
    maintenance,
    reports,
    runbook,
    statements,
)
from wattlake.plans.crawl import crawl, describe_crawled_loads
from wattlake.plans.scratch_lakes import (
    create_cataloged_lake,
    create_scratch_database,
    create_staged_lake,
)
from wattlake.plans.staging import read_staged, stage_tables
from wattlake.quality.load_checks import load_sizes
from wattlake.sources.dated_table import date_span
from wattlake.sources.export_lines import export_records, standardized_fields
from wattlake.sources.results import read_result, save_result
from wattlake.sources.scratch import create_scratch_lake
from wattlake.sources.tables import Tables

COUNTERPARTY_ACTIVITY_SQL = """
    SELECT tipo_transaccion, nombre_entidad, count(*) AS row_count, max(load_date) AS last_load,
           max(precio) FILTER (WHERE abs(precio) < float('Infinity')) AS max_precio
    FROM transacciones
    GROUP BY ALL
"""

# Salted join: a name gets one salt per 0.1% of all sales rows, so at most 500 hot keys are broadcast.
SALES_REPORT_SQL = f"""
    WITH sales AS (FROM transacciones |> WHERE tipo_transaccion = 'venta'),
    hot AS (
        SELECT nombre_entidad AS hot_name,
               count(*) DIV (SELECT greatest(count(*) DIV 1000, {HOT_KEY_ROWS}) FROM sales) AS salts
        FROM sales
        GROUP BY nombre_entidad
        HAVING salts > 1
    ),
    scattered AS (
        SELECT /*+ BROADCAST(hot) */ nombre_entidad, tipo_energia,
               pmod(xxhash64(cantidad_comprada, precio, load_date), coalesce(salts, 1)) AS salt
        FROM sales LEFT JOIN hot ON hot_name = nombre_entidad
    ),
    copied AS (
        SELECT /*+ BROADCAST(hot) */ nombre AS nombre_entidad, tipo_identificacion, identificacion,
               ciudad, explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
        FROM clientes LEFT JOIN hot ON hot_name = nombre
    )
    SELECT nombre_entidad, tipo_identificacion, identificacion, ciudad, tipo_energia
    FROM scattered JOIN copied USING (nombre_entidad, salt)
"""

# The standard reports as SQL. The second statement references a table that does not exist.
REPORT_BATCH_SQL = (
    "FROM clientes |> WHERE tipo_identificacion = 'CC'",
    "FROM contratos",
    """FROM transacciones
       |> SELECT tipo_transaccion, nombre_entidad, cantidad_comprada, precio
       |> EXTEND cantidad_comprada * precio AS total_pagado""",
    SALES_REPORT_SQL,
)


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export files in the raw zone by entity and load date, and return each file's status."""
    exports_df = Tables(spark, data_dir).export_files
    return ingest.land_exports(exports_df, create_scratch_lake(spark)).drop("error")


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exports with mixed schemas into raw rows tagged with their source file and line."""
    return export_records(Tables(spark, data_dir).export_files, ALL_COLUMNS)


def standardize_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base rules to each exported field by header name, regardless of the file's schema."""
    return standardized_fields(Tables(spark, data_dir).export_files, BASE_RULES)


def catalog_staged_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and register the entities, and return the tables' catalog metadata."""
    database = create_scratch_database(spark)
    catalog.register_tables(spark, create_staged_lake(spark, data_dir), database)
    return catalog.describe_tables(spark, database)


def discover_new_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the historical loads, add the latest, and list all partitions with an `is_new` flag."""
    tables = Tables(spark, data_dir).raw_entities()
    lake = create_scratch_lake(spark)
    database = create_scratch_database(spark)
    _, latest_date = date_span(union_with_label(tables))
    for date_filter in (
        col("load_date") < latest_date,
        col("load_date") == latest_date,
    ):
        stage_tables(
            spark, lake, {name: df.filter(date_filter) for name, df in tables.items()}
        )
        added_dates = catalog.register_tables(spark, lake, database)
    new_partitions = [
        f"{table}/{day}" for table, dates in added_dates.items() for day in dates
    ]
    is_new = concat_ws("/", "table_name", "load_date").isin(new_partitions)
    return catalog.describe_partitions(spark, database).withColumn("is_new", is_new)


def evolve_staged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and catalog the exports by day, and report each column's first date and non-null count."""
    lake = create_scratch_lake(spark)
    ingest.land_exports(Tables(spark, data_dir).export_files, lake)
    return evolution.replay_days(spark, lake, create_scratch_database(spark))


def query_saved_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl before and after the corrections, then query each load using only the saved catalog."""
    lake = create_staged_lake(spark, data_dir)
    database = create_scratch_database(spark)
    crawl(spark, lake, database)
    maintenance.apply_corrections(Tables(spark, data_dir).corrections, lake)
    crawl(spark, lake, database)
    catalog.open_tables(spark, lake, database, declare_documented=True)
    counts_df = load_sizes(
        {entity: spark.table(f"{database}.{entity}") for entity in ENTITIES}
    )
    return describe_crawled_loads(spark, lake, database).join(
        counts_df.withColumnRenamed("entity", "table_name"), ["table_name", "load_date"]
    )


def replace_reexported_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the transactions, overwrite the corrected partitions, and return the staged table."""
    lake = create_staged_lake(spark, data_dir, [TRANSACTIONS])
    maintenance.apply_corrections(Tables(spark, data_dir).corrections, lake)
    return read_staged(spark, lake, TRANSACTIONS)


def customers_by_id_type(
    spark: SparkSession, data_dir: str, id_type: str = "CC"
) -> DataFrame:
    """Run and save the report of customer records with the given ID type."""
    lake, database = create_cataloged_lake(spark, data_dir, [CUSTOMERS])
    return reports.run_report(
        spark, lake, database, "customers_by_id_type", id_type=id_type
    )


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save the report of the total paid per transaction."""
    lake, database = create_cataloged_lake(spark, data_dir, [TRANSACTIONS])
    return reports.run_report(spark, lake, database, "transaction_totals")


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save the report of sales enriched with customer ID and city."""
    lake, database = create_cataloged_lake(spark, data_dir, [CUSTOMERS, TRANSACTIONS])
    return reports.run_report(spark, lake, database, "sales_with_customers")


def run_report_batch(
    spark: SparkSession, data_dir: str, batch: Sequence[str] = REPORT_BATCH_SQL
) -> DataFrame:
    """Run and save a batch of SQL reports, continuing if a statement fails."""
    lake, database = create_cataloged_lake(spark, data_dir, [CUSTOMERS, TRANSACTIONS])
    return statements.run_batch(spark, lake, database, batch).drop("folder")


def run_sql_as_text(
    spark: SparkSession, data_dir: str, statement: str = COUNTERPARTY_ACTIVITY_SQL
) -> DataFrame:
    """Run a SQL query on the transactions, save the result, and return all values as strings."""
    lake, database = create_cataloged_lake(spark, data_dir, [TRANSACTIONS])
    return statements.run_as_text(spark, lake, database, statement)


def reload_saved_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the totals report as CSV and read it back with its original schema."""
    totals_df = reports.totals_paid(Tables(spark, data_dir).transactions)
    saved_result = save_result(
        totals_df, create_scratch_lake(spark), "transaction_totals"
    )
    return read_result(spark, saved_result.folder, totals_df.schema)


def exports_to_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, stage and catalog the export files, and return the sales report."""
    exports_df = Tables(spark, data_dir).export_files
    report_name = "sales_with_customers"
    result = runbook.run_all(
        exports_df,
        create_scratch_lake(spark),
        create_scratch_database(spark),
        [report_name],
    )
    return result.reports[report_name]
