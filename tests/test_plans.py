"""Test that physical query plans scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparison import get_physical_plan
from tests.made_up import collect_row_counts, day, make_sale_row, staged
from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.operators import pairs, skew
from wattlake.plans import reports
from wattlake.plans.scratch_lakes import create_cataloged_lake
from wattlake.registry import QUERIES

pytestmark = pytest.mark.usefixtures("no_broadcast")

UNSCALABLE_PLAN_PATTERN = "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition"


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    _, database = create_cataloged_lake(spark, odd_dir)
    return spark.table(f"{database}.transacciones"), spark.table(f"{database}.clientes")


def test_sales_report_pushes_down_filter_and_prunes_measure_columns(tables):
    plan = get_physical_plan(reports.sales_report(*tables))
    assert "EqualTo(tipo_transaccion,venta)" in plan
    assert "precio" not in plan
    assert "Broadcast" not in plan


@pytest.mark.parametrize(("size", "tasks"), [(1_000, 100), (2_000, 200)])
def test_sales_join_partition_count_scales_with_input_size(
    spark, monkeypatch, size, tasks
):
    monkeypatch.setattr(pairs, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    names = list(map(str, range(size)))
    sales_df = staged(spark, TRANSACTIONS, [make_sale_row(name, 0) for name in names])
    customers_df = staged(
        spark, CUSTOMERS, [("CC", name, name, "Alba", day(0)) for name in names]
    )
    joined_df = pairs.sale_customer_pairs(sales_df, customers_df).select(
        "nombre_entidad", "identificacion"
    )
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(joined_df))
        == [str(tasks)] * 2
    )
    assert collect_row_counts(joined_df) == dict.fromkeys(zip(names, names), 1)


def test_load_date_filter_prunes_partitions(tables):
    plan = get_physical_plan(
        reports.totals_paid(tables[0].filter(col("load_date") == day(0)))
    )
    assert re.search(r"PartitionFilters: .*2024-01-01", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["read_export_records", "standardize_by_header"])
def test_exports_are_parsed_once_in_jvm_without_shuffle(spark, odd_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("split(line_text") == 1


def test_top_customers_applies_partial_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(QUERIES["top_customers_by_energy"](spark, odd_dir))
    assert "row_number(), 10, Partial" in plan
    assert plan.count("RLIKE(precio") == 1


@pytest.mark.parametrize(
    "name",
    [
        "column_profile",
        "customer_margins",
        "customer_monthly_statements",
        "join_fanout_by_name",
        "price_outliers",
        "purchases_with_suppliers",
        "revenue_concentration",
        "sales_rollup_by_city",
        "sales_with_customers_as_of",
        "unmatched_counterparties",
    ],
)
def test_plan_has_no_unscalable_operators(spark, odd_dir, name):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, get_physical_plan(QUERIES[name](spark, odd_dir))
    )
