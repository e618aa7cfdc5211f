"""Tests for registering staged tables in the catalog and running SQL against them."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from tests.comparison import assert_matches_sql, get_physical_plan
from tests.made_up import collect_row_counts, day, files_under, make_sale_row, staged
from wattlake import Lake
from wattlake.entities import CUSTOMERS, ENTITIES, TRANSACTIONS
from wattlake.expected_sql import load_expected_sql
from wattlake.operators.frames import literal_frame
from wattlake.plans import catalog, statements
from wattlake.plans.crawl import describe_crawled_loads
from wattlake.plans.queries import (
    REPORT_BATCH_SQL,
    SALES_REPORT_SQL,
    query_saved_catalog,
)
from wattlake.plans.staging import staged_table
from wattlake.sources.results import read_result


def publish_staged_customers(spark, lake, day_offset, schema, *rows):
    load_df = literal_frame(
        spark, [(*row, day(day_offset)) for row in rows], f"{schema}, load_date date"
    )
    staged_table(spark, lake, CUSTOMERS).publish(load_df)


@pytest.fixture
def with_two_customers(spark, lake, database):
    publish_staged_customers(spark, lake, 0, "nombre string", ["Ana"], [None])
    catalog.register_tables(spark, lake, database)


pytestmark = pytest.mark.usefixtures("with_two_customers")


def test_registration_is_idempotent_and_copies_no_files(spark, lake, database):
    metadata_before = collect_row_counts(catalog.describe_tables(spark, database))
    files_before = files_under(lake.root)
    assert catalog.register_tables(spark, lake, database) == {
        entity: [] for entity in ENTITIES
    }
    assert (
        collect_row_counts(catalog.describe_tables(spark, database)) == metadata_before
    )
    assert files_under(lake.root) == files_before
    assert catalog.list_tables(spark, database) == [CUSTOMERS]


def test_new_and_overwritten_partitions_are_visible_in_session(spark, lake, database):
    assert spark.table(f"{database}.clientes").count() == 2
    publish_staged_customers(spark, lake, 0, "nombre string", ["Bea"])
    publish_staged_customers(spark, lake, 1, "nombre string", ["Cris"])
    assert catalog.register_tables(spark, lake, database)[CUSTOMERS] == [day(1)]
    assert set(collect_row_counts(spark.table(f"{database}.clientes"))) == {
        ("Bea", day(0)),
        ("Cris", day(1)),
    }


def test_schema_evolution_adds_columns_without_dropping_any(spark, lake, database):
    publish_staged_customers(spark, lake, 1, "estrato string", ["3"])
    catalog.register_tables(spark, lake, database, changed_dates=[day(1)])
    customers_df = spark.table(f"{database}.clientes").select("nombre", "estrato")
    assert set(collect_row_counts(customers_df)) == {
        ("Ana", None),
        (None, None),
        (None, "3"),
    }


@pytest.mark.parametrize("changed_dates", [None, [day(1)], []])
def test_column_type_change_raises_and_leaves_table_readable(
    spark, lake, database, changed_dates
):
    publish_staged_customers(spark, lake, 1, "nombre float", [1.0])
    with pytest.raises(catalog.CatalogConflict):
        catalog.register_tables(spark, lake, database, changed_dates=changed_dates)
    assert len(spark.table(f"{database}.clientes").collect()) == 2


def test_registering_second_lake_in_same_database_raises(spark, tmp_path, database):
    other_lake = Lake(str(tmp_path / "other"))
    publish_staged_customers(spark, other_lake, 0, "nombre string", ["Bea"])
    with pytest.raises(catalog.CatalogConflict, match="registered at"):
        catalog.register_tables(spark, other_lake, database)


def test_crawl_reads_only_changed_loads_and_open_tables_reads_none(
    spark, lake, database
):
    (parquet_file,) = Path(lake.staged(CUSTOMERS)).glob("*/*.parquet")
    original_stat = parquet_file.stat()
    # Corrupt the file but preserve its size and mtime, so any read of its footer would fail.
    parquet_file.write_bytes(bytes(original_stat.st_size))
    os.utime(parquet_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    publish_staged_customers(spark, lake, 1, "estrato string", ["3"])

    for _ in range(2):
        catalog.register_tables(spark, lake, database)
    first_load, second_load = sorted(
        describe_crawled_loads(spark, lake, database).collect()
    )
    assert (first_load.crawl_no, first_load.recorded_bytes, second_load.crawl_no) == (
        1,
        original_stat.st_size,
        2,
    )

    spark.sql(f"DROP DATABASE {database} CASCADE")
    publish_staged_customers(spark, lake, 2, "uncrawled string", ["x"])
    assert catalog.open_tables(spark, lake, database)[CUSTOMERS] == [day(0), day(1)]
    assert spark.table(f"{database}.clientes").columns == [
        "nombre",
        "estrato",
        "load_date",
    ]


def test_small_table_is_broadcast_only_with_size_statistics(spark, lake, database):
    query = f"SELECT * FROM range(1000000000) JOIN {database}.clientes ON nombre = string(id)"
    assert "BroadcastHashJoin" in get_physical_plan(spark.sql(query))
    publish_staged_customers(spark, lake, 0, "nombre string", ["Bea"])
    assert "BroadcastHashJoin" not in get_physical_plan(spark.sql(query))
    assert spark.table(f"{database}.clientes").collect() == [("Bea", day(0))]
    catalog.register_tables(spark, lake, database)
    assert "BroadcastHashJoin" in get_physical_plan(spark.sql(query))


def test_registers_lake_on_hadoop_only_filesystem(spark, lake, database):
    mount_key = "fs.viewfs.mounttable.remote.link./lakes"
    spark._jsc.hadoopConfiguration().set(mount_key, Path(lake.root).parent.as_uri())
    remote_lake = Lake(f"viewfs://remote/lakes/{Path(lake.root).name}")
    catalog.register_tables(spark, remote_lake, f"{database}_remote")
    assert spark.table(f"{database}_remote.clientes").count() == 2


def test_returned_rows_match_saved_rows_for_nondeterministic_query(
    spark, lake, database
):
    text_df = statements.run_as_text(
        spark, lake, database, "SELECT now() AS a, uuid() AS b"
    )
    (saved_csv,) = files_under(lake.results("sql")).values()
    assert saved_csv.decode() == f"a,b\n{','.join(text_df.first())}\n"


def test_totals_statement_returns_five_columns_after_schema_evolution(
    spark, lake, database
):
    load_df = staged(spark, TRANSACTIONS, [make_sale_row("Ana", 0)]).selectExpr(
        "*", "'7' AS contrato"
    )
    staged_table(spark, lake, TRANSACTIONS).publish(load_df)
    catalog.register_tables(spark, lake, database)
    assert (
        len(statements.run_statement(spark, database, REPORT_BATCH_SQL[2]).columns) == 5
    )


@pytest.mark.usefixtures("no_broadcast")
def test_sales_statement_distributes_skewed_join_key_without_losing_rows(
    spark, lake, database
):
    names = ["Ana", "Ana", "Eva", None]
    schema = "nombre string, tipo_identificacion string, identificacion string, ciudad string"
    publish_staged_customers(
        spark,
        lake,
        0,
        schema,
        *[(name, "CC", str(n), "Cali") for n, name in enumerate(names)],
    )
    numbered_df = staged(spark, TRANSACTIONS, [make_sale_row("Ana", 0)]).withColumn(
        "n", explode(sequence(lit(1), lit(900_000)))
    )
    name_col = lit(["Ana", "Eva", "Unknown"])[col("n") % 3]
    sales_df = numbered_df.withColumns(
        {"nombre_entidad": name_col, "precio": col("n").cast("float")}
    )
    staged_table(spark, lake, TRANSACTIONS).publish(sales_df.drop("n"))
    catalog.register_tables(spark, lake, database)

    joined_df = statements.run_statement(spark, database, SALES_REPORT_SQL)
    partition_counts_df = joined_df.groupBy(
        "identificacion", spark_partition_id()
    ).count()
    totals = (
        partition_counts_df.groupBy("identificacion")
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    assert {
        customer_id: row_count for customer_id, row_count, _ in totals
    } == dict.fromkeys("012", 300_000)
    assert all(
        max_partition_rows < 0.75 * row_count
        for _, row_count, max_partition_rows in totals
    )


def test_saved_catalog_query_matches_expected_sql(spark, odd_dir):
    loads_df = (
        query_saved_catalog(spark, odd_dir)
        .filter("recorded_bytes > 0")
        .drop("recorded_bytes")
    )
    assert_matches_sql(
        loads_df, load_expected_sql("wattlake.plans", "crawled_load_counts"), odd_dir
    )


def test_rejects_invalid_database_name(spark, lake):
    with pytest.raises(ValueError, match="underscores"):
        catalog.register_tables(spark, lake, "energy-db")


def test_statements_bind_parameters_and_restore_current_database(spark, database):
    query = "SELECT nombre FROM clientes WHERE nombre = :name"
    assert (
        statements.run_statement(spark, database, query, {"name": "Ana"}).count() == 1
    )
    with pytest.raises(AnalysisException):
        statements.run_statement(spark, database, "SELECT * FROM nowhere")
    assert spark.catalog.currentDatabase() == "default"


def test_temp_view_does_not_shadow_table(spark, database):
    spark.range(9).createTempView("clientes")
    try:
        assert (
            statements.run_statement(spark, database, "SELECT * FROM clientes").count()
            == 2
        )
    finally:
        spark.catalog.dropTempView("clientes")


def test_run_as_text_converts_all_columns_to_strings(spark, lake, database):
    query = (
        "SELECT nombre AS `a.b`, load_date AS twice, float(30000) AS twice, array(1), count(*) "
        "FROM clientes WHERE nombre IS NULL GROUP BY nombre, load_date"
    )
    text_df = statements.run_as_text(spark, lake, database, query)
    assert text_df.columns == ["a.b", "twice", "twice", "array(1)", "count(1)"]
    assert text_df.first() == ("", "2024-01-01", "30000.0", "[1]", "1")
    assert list(files_under(lake.results("sql")).values()) == [
        b'a.b,twice,twice,array(1),count(1)\n"",2024-01-01,30000.0,[1],1\n'
    ]


def test_batch_continues_after_failures_and_keeps_previous_results(
    spark, lake, database
):
    batch = [
        "SELEKT",
        "SELECT * FROM nowhere",
        "SELECT int(nombre) FROM clientes",
        "SELECT * FROM clientes",
        "SELECT * FROM clientes WHERE false",
        "REFRESH TABLE clientes",
    ]
    for _ in range(2):
        outcomes = statements.run_batch(spark, lake, database, batch).collect()
    assert [
        (o.status, o.column_count, o.row_count, bool(o.error)) for o in outcomes
    ] == [
        *[("failed", 0, 0, True)] * 3,
        ("succeeded", 2, 2, False),
        ("succeeded", 2, 0, False),
        ("succeeded", 0, 0, False),
    ]
    result_names = sorted(
        run_dir.parent.name for run_dir in Path(lake.path("results")).glob("*/*")
    )
    assert result_names == ["statement_4", "statement_4", "statement_5", "statement_5"]
    assert read_result(spark, outcomes[3].folder).count() == 2


def test_batch_gzip_output_matches_plain_csv_and_is_smaller(spark, lake, database):
    batch = [
        "SELECT nombre, id % 7 AS n FROM clientes, range(0, 5000, 1, 1) ORDER BY ALL"
    ]

    def run_and_read_output(**options):
        outcome = statements.run_batch(spark, lake, database, batch, **options).first()
        assert read_result(spark, outcome.folder).count() == outcome.row_count == 10_000
        (content,) = files_under(outcome.folder).values()
        return content

    compressed = run_and_read_output()
    plain = run_and_read_output(gzip=False)
    assert gzip.decompress(compressed) == plain
    assert plain.startswith(b"nombre,n\n") and len(compressed) < len(plain) / 5
