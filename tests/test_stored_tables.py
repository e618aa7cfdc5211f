"""Test that incremental table updates match a full rebuild and are idempotent."""

from pathlib import Path

from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql
from tests.made_up import (
    collect_row_counts,
    day,
    files_under,
    make_timestamp,
    generate_edge_case_exports,
    raw,
    make_sale_row,
    staged,
)
from wattlake.curation import process_exports, refresh_curated
from wattlake.customers import records
from wattlake.customers.sales_table import SalesTable
from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.expected_sql import load_expected_sql
from wattlake.market.monthly_totals import MonthlyTotals
from wattlake.plans.runbook import run_all
from wattlake.plans.staging import staged_table
from wattlake.quality.export_checks import quarantine_lines
from wattlake.quality.value_checks import split_valid
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.tables import CORRECTIONS, EXPORT_FILES, Tables


def test_refresh_detects_overwritten_and_cleared_partitions(spark, lake):
    transactions_table = staged_table(spark, lake, TRANSACTIONS)
    transactions_table.publish(
        staged(spark, TRANSACTIONS, [make_sale_row("Ana", n) for n in (0, 1, 2, 40)])
    )
    customers_df = staged(spark, CUSTOMERS, [("CC", "1", "Ana", "Alba", day(0))])
    staged_table(spark, lake, CUSTOMERS).publish(customers_df)
    assert refresh_curated(spark, lake) == [day(0), day(1), day(2), day(40)]

    transactions_table.replace(
        staged(spark, TRANSACTIONS, [make_sale_row("Ana", 1, 5)]), map(day, (1, 2, 40))
    )

    assert refresh_curated(spark, lake) == [day(1), day(2), day(40)]
    totals_df = MonthlyTotals(spark, lake).read().select("month", "total_amount")
    assert collect_row_counts(totals_df) == {(day(0), 6.0): 1}
    assert SalesTable(spark, lake).read().count() == 2
    assert refresh_curated(spark, lake) == []


def test_customer_upsert_is_order_independent_and_idempotent(spark, lake, odd_dir):
    customers_df = Tables(spark, odd_dir).customers
    table = records.current_customers(spark, lake)
    for start_day, end_day in [(45, 200), (0, 9), (0, 44), (45, 200)]:
        loads_df = customers_df.filter(
            col("load_date").between(day(start_day), day(end_day))
        )
        records.merge_loads(table, loads_df)
    sql = load_expected_sql("wattlake.customers", "upsert_current_customers")
    assert_matches_sql(table.read(), sql, odd_dir)


def test_sales_refresh_adds_only_new_pairs_and_is_idempotent(spark, lake):
    sales_df = staged(
        spark,
        TRANSACTIONS,
        [make_sale_row("Ana", 0), make_sale_row("Bea", 0), make_sale_row("Ana", 1)],
    )
    customers_df = staged(
        spark,
        CUSTOMERS,
        [("CC", "1", "Ana", "Alba", day(0)), ("CC", "2", "Bea", "Alba", day(1))],
    )
    sales_table = SalesTable(spark, lake)
    sales_table.build(sales_df, customers_df, through=day(0))
    files_before = files_under(lake.root)

    for _ in range(2):
        sales_table.refresh(sales_df, customers_df, day(1))

    assert collect_row_counts(
        sales_table.read().select("nombre_entidad", "sale_load_date", "added_on")
    ) == {
        ("Ana", day(0), day(0)): 1,
        ("Ana", day(1), day(1)): 1,
        ("Bea", day(0), day(1)): 1,
    }
    assert files_before.items() <= files_under(lake.root).items()


def test_sales_restatement_updates_pairs_added_on_later_days(spark, lake):
    customer_rows = [
        ("CC", "1", name, "Alba", day(n))
        for n, name in enumerate(["Ana", "Bea", "Cris"])
    ]
    customers_df = staged(spark, CUSTOMERS, customer_rows)
    sales_table = SalesTable(spark, lake)
    sales_table.build(
        staged(spark, TRANSACTIONS, [make_sale_row("Bea", 0)]),
        customers_df,
        through=day(2),
    )

    sales_table.restate(
        staged(spark, TRANSACTIONS, [make_sale_row("Cris", 0)]),
        customers_df,
        since=day(0),
    )

    assert collect_row_counts(
        sales_table.read().select("nombre_entidad", "added_on")
    ) == {("Cris", day(2)): 1}


def test_restatement_inserts_updates_and_deletes_only_in_affected_months(spark, lake):
    original_rows = [
        make_sale_row("Ana", 0),
        make_sale_row("Ana", 31),
        make_sale_row("Ana", 32),
        make_sale_row("Gone", 32),
        make_sale_row("Ana", 60),
    ]
    corrected_rows = [
        make_sale_row("Ana", 32, price=5),
        make_sale_row("New", 32),
        make_sale_row("Ana", 60, price="n/a"),
    ]
    totals_table = MonthlyTotals(spark, lake)
    totals_table.apply_loads(staged(spark, TRANSACTIONS, original_rows))
    january_partition = Path(lake.curated("monthly_totals"), f"month={day(0)}")
    files_before = files_under(january_partition)

    for _ in range(2):
        totals_table.restate(
            staged(
                spark,
                CORRECTIONS,
                [(*row, make_timestamp(70)) for row in corrected_rows],
            )
        )
        assert collect_row_counts(totals_table.read().drop("tipo_transaccion")) == {
            (day(0), "Ana", 1, 1.0): 1,
            (day(31), "Ana", 2, 6.0): 1,
            (day(31), "New", 1, 1.0): 1,
        }
    assert files_under(january_partition) == files_before


def test_validation_rerun_moves_rows_between_valid_and_quarantine_tables(spark, lake):
    def read_entity_names(path):
        return sorted(
            row.nombre_entidad
            for row in DatePartitionedTable(spark, path).read().collect()
        )

    initial_rows = [
        make_sale_row("good", 0),
        make_sale_row("bad", 1, "n/a"),
        make_sale_row("other day", 2, "n/a"),
    ]
    split_valid(raw(spark, TRANSACTIONS, initial_rows), lake)
    split_valid(
        raw(
            spark,
            TRANSACTIONS,
            [make_sale_row("now bad", 0, "NaN"), make_sale_row("now good", 1)],
        ),
        lake,
    )
    assert read_entity_names(lake.curated("valid_transactions")) == ["now good"]
    assert read_entity_names(lake.quarantine("invalid_transactions")) == [
        "now bad",
        "other day",
    ]


def test_rerun_overwrites_only_affected_quarantine_partitions(spark, lake):
    def run_quarantine(*file_contents):
        rows = [
            (n, make_timestamp(n), "clientes.csv", content)
            for n, content in enumerate(file_contents)
        ]
        quarantine_lines(raw(spark, EXPORT_FILES, rows), lake)

    run_quarantine("a,b\nmended later", "a,b\nstill short")
    run_quarantine("a,b\n1,2")
    quarantine_df = DatePartitionedTable(spark, lake.quarantine("export_lines")).read()
    assert collect_row_counts(quarantine_df.select("line_text")) == {
        ("still short",): 1
    }


def test_full_pipeline_can_be_rerun(spark, lake, database, odd_dir):
    exports_df = raw(spark, EXPORT_FILES, generate_edge_case_exports())
    run_all(
        exports_df.filter(col("run_at") < make_timestamp(1)), lake, database, reports=[]
    )
    for _ in range(2):
        result = run_all(exports_df, lake, database, reports=["sales_with_customers"])
    sql = load_expected_sql("wattlake.plans", "exports_to_sales_report")
    assert_matches_sql(result.reports["sales_with_customers"], sql, odd_dir)
    assert len(list(Path(lake.results("sales_with_customers")).iterdir())) == 2


def test_replacing_export_reverts_its_previous_changes(spark, lake, database):
    def ingest_exports(*exports):
        header = "identificacion,nombre\n"
        rows = [
            (0, make_timestamp(day_offset), "clientes.csv", header + body)
            for day_offset, body in exports
        ]
        result = process_exports(raw(spark, EXPORT_FILES, rows), lake, database)
        customers_df = (
            records.current_customers(spark, lake)
            .read()
            .select("identificacion", "nombre")
        )
        return result.staging[0].published, dict(customers_df.collect())

    initial_exports = [(0, "1,Ana\n2,Bea"), (1, "1,Zoe\n3,Cris"), (2, "4,Dani")]
    assert ingest_exports(*initial_exports)[1] == {
        "1": "Zoe",
        "2": "Bea",
        "3": "Cris",
        "4": "Dani",
    }
    revised_exports = [initial_exports[0], (1, "5,Eva"), (2, "")]
    expected = {"1": "Ana", "2": "Bea", "5": "Eva"}
    assert ingest_exports(*revised_exports) == ([day(1)], expected)
    assert ingest_exports(*revised_exports) == ([], expected)
    assert spark.table(f"{database}.clientes").count() == 3
