"""Check that each query with reference SQL returns the same rows as that SQL."""

from importlib.resources import files

import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, run_duckdb
from wattlake.expected_sql import load_expected_sql
from wattlake.operators import joins, skew
from wattlake.registry import QUERIES

# Preview queries return the same rows as the corresponding report.
EQUIVALENT_QUERIES = {
    "preview_totals": "transaction_totals",
    "preview_sales_report": "sales_with_customers",
}


def find_expected_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.rpartition(".")[0]
    name = EQUIVALENT_QUERIES.get(name, name)
    has_sql = files(package).joinpath("sql", f"{name}.sql").is_file()
    return load_expected_sql(package, name) if has_sql else None


# Spark and DuckDB format large floats differently, so text results are tested separately.
EXACT_QUERIES = [
    name for name in QUERIES if find_expected_sql(name) and name != "run_sql_as_text"
]
END_TO_END_QUERIES = [
    name for name in EXACT_QUERIES if not QUERIES[name].__module__.endswith(".steps")
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), find_expected_sql(name), odd_dir)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_realistic_tables(spark, small_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), find_expected_sql(name), small_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "catalog_staged_zone",
        "column_profile",
        "customer_identity_clusters",
        "exports_to_sales_report",
        "load_calendar",
        "purchases_with_suppliers",
        "refresh_sales_report",
        "restate_monthly_totals",
        "revenue_concentration",
        "stream_customer_activity_spells",
        "validate_transactions",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), find_expected_sql(name), empty_dir
    )


@pytest.fixture
def other_settings(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Bogota",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.mark.usefixtures("other_settings")
@pytest.mark.parametrize(
    "name", ["customers_by_id_type", "customers_landed_as_csv", "evolve_staged_schema"]
)
def test_matches_sql_with_non_default_session_config(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), find_expected_sql(name), odd_dir)


@pytest.fixture
def as_if_huge(no_broadcast, monkeypatch):
    """Disable lookup broadcasts and lower the hot-key threshold to three rows."""
    monkeypatch.setattr(joins.Lookup.__init__, "__defaults__", (0,))
    monkeypatch.setattr(skew, "HOT_SHARES", 0)
    for join in (joins.skew_join, joins.as_of_join):
        monkeypatch.setitem(join.__kwdefaults__, "hot_rows", 3)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "customer_identity_clusters",
        "customer_margins",
        "energy_source_aliases",
        "ingest_exports",
        "price_outliers",
        "purchases_with_suppliers",
        "refresh_sales_report",
        "sales_with_customers",
        "sales_with_customers_as_of",
        "supplier_shares",
    ],
)
def test_matches_sql_with_large_table_join_strategies(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), find_expected_sql(name), odd_dir)


def test_text_result_matches_sql_after_parsing_floats(spark, odd_dir):
    def with_parsed_price(table: pa.Table) -> pa.Table:
        prices = [
            None if text == "" else float(text)
            for text in table["max_precio"].to_pylist()
        ]
        return table.drop("max_precio").append_column(
            "price", pa.array(prices, pa.float32())
        )

    actual = QUERIES["run_sql_as_text"](spark, odd_dir).toArrow()
    expected = run_duckdb(find_expected_sql("run_sql_as_text"), odd_dir)
    assert_same_rows(with_parsed_price(actual), with_parsed_price(expected))
