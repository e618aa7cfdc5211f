"""Run individual runbook steps on a directory of tables to inspect each step in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wattlake.entities import (
    CUSTOMERS,
    DOCUMENTED_COLUMNS,
    ENTITIES,
    TRANSACTIONS,
    get_raw_schema,
)
from wattlake.functions.rules import STAGING_RULES
from wattlake.operators.frames import literal_frame, union_with_label, union_all
from wattlake.operators.standardize import standardize
from wattlake.operators.transactions import is_sale, with_amount
from wattlake.plans import catalog, ingest, maintenance, reports, statements
from wattlake.plans.queries import COUNTERPARTY_ACTIVITY_SQL
from wattlake.plans.scratch_lakes import (
    create_cataloged_lake,
    create_scratch_database,
    create_staged_lake,
)
from wattlake.plans.staging import read_staged, stage_tables
from wattlake.sources.dated_table import date_span
from wattlake.sources.exports import is_top_level_csv, route_exports
from wattlake.sources.raw_zone import RawLoads, read_raw_loads, write_raw_loads
from wattlake.sources.results import read_result, save_result
from wattlake.sources.scratch import create_scratch_lake
from wattlake.sources.tables import Tables


def export_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone destination of each top-level CSV export without landing it."""
    routed_df = route_exports(
        Tables(spark, data_dir).export_files.filter(is_top_level_csv())
    )
    return routed_df.select("file_id", "file_path", "load_date", "entity", "raw_key")


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports and count uploaded, skipped and failed files per load date."""
    files_df = ingest.land_exports(
        Tables(spark, data_dir).export_files, create_scratch_lake(spark)
    )
    return files_df.groupBy("load_date", "status").agg(
        count("*").alias("file_count"), count_if("is_current").alias("current_count")
    )


def customers_landed_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer table as raw CSV loads and read them back."""
    lake = create_scratch_lake(spark)
    write_raw_loads(Tables(spark, data_dir).raw(CUSTOMERS), lake, CUSTOMERS)
    loads = read_raw_loads(spark, lake, CUSTOMERS, multiline=True)
    return _select_documented_columns(spark, loads, CUSTOMERS)


def landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports and read all raw transactions, parsing each file with its own header."""
    lake = create_scratch_lake(spark)
    ingest.land_exports(Tables(spark, data_dir).export_files, lake)
    return _select_documented_columns(
        spark, read_raw_loads(spark, lake, TRANSACTIONS), TRANSACTIONS
    )


def latest_landed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports and read the raw customers for the latest load date only."""
    lake = create_scratch_lake(spark)
    files_df = Tables(spark, data_dir).export_files
    ingest.land_exports(files_df, lake)
    _, latest_date = date_span(route_exports(files_df))
    return _select_documented_columns(
        spark, read_raw_loads(spark, lake, CUSTOMERS, [latest_date]), CUSTOMERS
    )


def id_type_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ID type to its uppercase form."""
    return _count_value_mappings(spark, data_dir, "tipo_identificacion")


def id_number_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ID number to its value with hyphens removed."""
    return _count_value_mappings(spark, data_dir, "identificacion")


def energy_type_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw energy source in suppliers and transactions to its lowercase form."""
    return _count_value_mappings(spark, data_dir, "tipo_energia")


def transaction_type_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw transaction type to its lowercase form."""
    return _count_value_mappings(spark, data_dir, "tipo_transaccion")


def quantity_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw quantity to its parsed float value."""
    return _count_value_mappings(spark, data_dir, "cantidad_comprada")


def price_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw price to its parsed float value."""
    return _count_value_mappings(spark, data_dir, "precio")


def standardized_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the shared staging rules to all three entities and union them without writing."""
    raw_tables = Tables(spark, data_dir).raw_entities()
    return union_with_label(
        {entity: standardize(df) for entity, df in raw_tables.items()}
    )


def transaction_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized transactions with their amount (quantity times price)."""
    return with_amount(Tables(spark, data_dir).transactions)


def customers_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized customers with all columns cast to string."""
    return statements.cast_to_strings(Tables(spark, data_dir).customers)


def sales_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the standardized transactions to sales."""
    return Tables(spark, data_dir).transactions.filter(is_sale())


def preview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals report directly from the raw table, without staging or saving."""
    return reports.totals_paid(Tables(spark, data_dir).transactions)


def preview_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales report directly from the raw tables, without staging or saving."""
    tables = Tables(spark, data_dir)
    return reports.sales_report(tables.transactions, tables.customers)


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions to the staged zone as Parquet and read them back."""
    return read_staged(
        spark, create_staged_lake(spark, data_dir, [TRANSACTIONS]), TRANSACTIONS
    )


def single_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customers as one uncompressed file per load, and count files and rows."""
    lake = create_scratch_lake(spark)
    raw_tables = Tables(spark, data_dir).raw_entities([CUSTOMERS])
    stage_tables(spark, lake, raw_tables, layout=maintenance.SINGLE_UNCOMPRESSED_LAYOUT)
    return maintenance.describe_files(spark, lake).select(
        "load_date", "files", "row_count"
    )


def corrected_load_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the transactions, overwrite the corrected partitions, and count rows per load."""
    lake = create_staged_lake(spark, data_dir, [TRANSACTIONS])
    maintenance.apply_corrections(Tables(spark, data_dir).corrections, lake)
    return maintenance.describe_files(spark, lake).select("load_date", "row_count")


def staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the entities and list the columns and types found in their files."""
    return catalog.describe_staged_columns(spark, create_staged_lake(spark, data_dir))


def registered_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and register the entities, and list each partition with its row count."""
    database = create_scratch_database(spark)
    catalog.register_tables(spark, create_staged_lake(spark, data_dir), database)
    return catalog.describe_partitions(spark, database)


def registered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and register the entities, and list each table's row count and load date range."""
    return (
        registered_partitions(spark, data_dir)
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )


def cataloged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged customer loads from the catalog by table name."""
    _, database = create_cataloged_lake(spark, data_dir, [CUSTOMERS])
    return spark.table(f"{database}.{CUSTOMERS}")


def typed_sql_result(
    spark: SparkSession, data_dir: str, statement: str = COUNTERPARTY_ACTIVITY_SQL
) -> DataFrame:
    """Run a SQL query on the cataloged transactions and return its typed result."""
    _, database = create_cataloged_lake(spark, data_dir, [TRANSACTIONS])
    return statements.run_statement(spark, database, statement)


def saved_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the customer report as CSV and read it back."""
    report_df = reports.customers_with_id_type(Tables(spark, data_dir).customers)
    saved_result = save_result(
        report_df, create_scratch_lake(spark), "customers_by_id_type"
    )
    return read_result(spark, saved_result.folder, report_df.schema)


def _count_value_mappings(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return each distinct raw value of `column` with its staged value and row count."""
    entities = [entity for entity in ENTITIES if column in DOCUMENTED_COLUMNS[entity]]
    raw_df = union_with_label(Tables(spark, data_dir).raw_entities(entities))
    counts_df = raw_df.groupBy(col(column).alias("raw_value")).agg(
        count("*").alias("row_count")
    )
    return counts_df.withColumn("staged_value", STAGING_RULES[column](col("raw_value")))


def _select_documented_columns(
    spark: SparkSession, loads: RawLoads, entity: str
) -> DataFrame:
    empty_df = literal_frame(spark, [], get_raw_schema(entity))
    return union_all([empty_df, *(batch.rows for batch in loads.batches)]).select(
        empty_df.columns
    )
