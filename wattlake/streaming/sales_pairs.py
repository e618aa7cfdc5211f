"""Build the sales report by joining sales and customer streams, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.operators.frames import literal_frame, union_with_label
from wattlake.operators.pairs import JOIN_KEYS, incremental_pairs, sale_customer_pairs
from wattlake.operators.standardize import standardize
from wattlake.operators.transactions import named_sales
from wattlake.sources import storage
from wattlake.sources.keyed_table import LogStructuredTable
from wattlake.sources.lake import Lake
from wattlake.sources.scratch import materialize_split, scratch_scope
from wattlake.streaming.runner import start

PAIRS_TABLE = "live_sales_report"
PAIRS_SCHEMA = (
    "nombre_entidad string, tipo_identificacion string, identificacion string, ciudad string, "
    "tipo_energia string, sale_load_date date, customer_load_date date"
)
# Rows for a hot key compress too well for size-based splitting to spread them across tasks. Each
# task reads a limited number of files, so this caps the rows per task for a materialized batch.
ROWS_PER_BATCH_FILE = 100_000


def start_sales_pairs_stream(
    raw_transactions: DataFrame,
    raw_customers: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Join sales to customer records by name and append each pair to a table exactly once.

    Either side may arrive arbitrarily late, so state can never be evicted. A stream-stream join
    would hold all sales in the state store, with all rows for a hot key in one partition. Instead,
    each side is stored as Parquet, clustered by name, and each micro-batch reads only the history
    for its own join keys.
    """
    sales = named_sales(standardize(raw_transactions)).drop(
        "cantidad_comprada", "precio"
    )
    customers = standardize(raw_customers).withColumnRenamed("nombre", "nombre_entidad")
    streams = {TRANSACTIONS: sales, CUSTOMERS: customers.dropna(subset=JOIN_KEYS)}

    @scratch_scope()
    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_dir = f"{lake.curated(PAIRS_TABLE)}/batch={batch_id}"
        # Every action on `batch_df` rereads both streams' files, whatever side or columns it needs.
        splits = materialize_split(
            batch_df, col("entity") == TRANSACTIONS, ROWS_PER_BATCH_FILE
        )
        new_rows, history = {}, {}
        for (entity, stream_df), (split_df, _) in zip(
            streams.items(), splits, strict=True
        ):
            new_rows[entity] = split_df.select(stream_df.columns)
            path = lake.curated(f"{PAIRS_TABLE}_{entity}")
            history[entity] = LogStructuredTable(
                spark, path, stream_df.schema.toDDL(), JOIN_KEYS
            )
        # Commit the pairs before appending to the history, so a replayed batch is never joined
        # against its own stored rows.
        if not storage.is_complete(spark, batch_dir):
            storage.write_with_marker(
                _join_new_pairs(new_rows, history, is_first=not batch_id), batch_dir
            )
        for entity, table in history.items():
            table.append(new_rows[entity], batch_id)

    return start(
        union_with_label(streams).writeStream.foreachBatch(join_batch),
        lake,
        PAIRS_TABLE,
        every,
    )


def read_pairs(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the sale-customer pairs from all committed batches."""
    table_path = lake.curated(PAIRS_TABLE)
    batch_ids = sorted(
        int(name.removeprefix("batch="))
        for name in storage.list_child_names(spark, table_path)
    )
    batch_dirs = [f"{table_path}/batch={batch_id}" for batch_id in batch_ids]
    if batch_dirs and not storage.is_complete(spark, batch_dirs[-1]):
        batch_dirs.pop()
    if not batch_dirs:
        return literal_frame(spark, [], PAIRS_SCHEMA)
    return spark.read.schema(PAIRS_SCHEMA).parquet(*batch_dirs)


def _join_new_pairs(
    new_rows: dict[str, DataFrame],
    history: dict[str, LogStructuredTable],
    is_first: bool,
) -> DataFrame:
    def union_with_history(entity: str, other_entity: str) -> DataFrame:
        """Union an entity's new rows with its history for the keys in the other side's new rows."""
        old_rows = history[entity].read(
            only=new_rows[other_entity].select(JOIN_KEYS).distinct()
        )
        return union_with_label({"new": new_rows[entity], "old": old_rows}, "age")

    sales = union_with_history(TRANSACTIONS, CUSTOMERS)
    customers = union_with_history(CUSTOMERS, TRANSACTIONS).withColumnRenamed(
        "nombre_entidad", "nombre"
    )
    if is_first:
        return sale_customer_pairs(sales, customers)
    return incremental_pairs(sales, customers, col("age") == "new")
