"""The trading mart keeps surrogate keys stable and publishes only runs that pass validation."""

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_matches_sql, count_input_rows
from tests.made_up import collect_row_counts, day, make_sale_row, staged, write_tables
from wattlake.entities import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from wattlake.expected_sql import load_expected_sql
from wattlake.market import mart
from wattlake.market.queries import build_trading_mart
from wattlake.sources.scratch import CONCURRENT_WRITERS
from wattlake.sources.tables import Tables


def create_empty_dimensions(spark):
    return [staged(spark, entity, []) for entity in (CUSTOMERS, SUPPLIERS)]


def test_mart_matches_sql_with_one_surrogate_key_per_natural_key(spark, odd_dir):
    facts_df = build_trading_mart(spark, odd_dir)
    sql = load_expected_sql("wattlake.market", "trading_facts_without_keys")
    assert_matches_sql(facts_df.drop("party_key", "energy_key"), sql, odd_dir)
    for surrogate_key, natural_key in mart.DIMENSIONS.values():
        pairs = set(collect_row_counts(facts_df.select(surrogate_key, *natural_key)))
        assert (
            len({pair[0] for pair in pairs})
            == len({pair[1:] for pair in pairs})
            == len(pairs)
        )


def test_surrogate_keys_are_stable_and_failed_validation_publishes_nothing(
    spark, lake, monkeypatch
):
    trading_mart = mart.TradingMart(spark, lake)

    def build_mart(*names):
        sales = [make_sale_row(name, 0) for name in names] + [
            make_sale_row("unusable", 0, "n/a")
        ]
        dimensions = (staged(spark, entity, []) for entity in (CUSTOMERS, SUPPLIERS))
        trading_mart.build(staged(spark, TRANSACTIONS, sales), *dimensions)

    def get_party_keys():
        return sorted(
            trading_mart.read().select("nombre_entidad", "party_key").collect()
        )

    build_mart("Bea", "Cris")
    original_described = mart._described
    with monkeypatch.context() as patch, pytest.raises(
        mart.MartValidationError, match="party_key"
    ):
        patch.setattr(
            mart, "_described", lambda *tables: original_described(*tables).limit(1)
        )
        build_mart("Ana", "Cris")
    assert get_party_keys() == [("Bea", 1), ("Cris", 2)]
    build_mart("Ana", "Cris")
    assert get_party_keys() == [("Ana", 3), ("Cris", 2)]
    assert trading_mart.table("quarantine").count() == 1


def test_build_limits_scans_and_preserves_nulls_and_duplicates(spark, lake, tmp_path):
    null_row = (None, None, None, None, None, day(0))
    rows = [
        make_sale_row("Ana", 0),
        make_sale_row(None, 0),
        make_sale_row("Ana", 0, "Infinity"),
        null_row,
    ] * 500
    transactions_df = Tables(
        spark, write_tables(tmp_path, {TRANSACTIONS: rows})
    ).transactions
    trading_mart = mart.TradingMart(spark, lake)

    rows_read = count_input_rows(
        spark,
        lambda: trading_mart.build(transactions_df, *create_empty_dimensions(spark)),
    )

    assert rows_read < 4 * len(rows)
    facts_df = trading_mart.read().select("nombre_entidad", "party_key")
    assert collect_row_counts(facts_df) == {(None, 1): 500, ("Ana", 2): 500}
    infinite_quantity_row = ("venta", "Ana", float("inf"), 1, "solar", day(0))
    assert collect_row_counts(trading_mart.table("quarantine")) == {
        infinite_quantity_row: 500,
        null_row: 500,
    }
    assert spark.conf.get(CONCURRENT_WRITERS) == "0"


def test_empty_loads_produce_empty_mart(spark, empty_dir):
    assert build_trading_mart(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        ("facts", lambda df: df.limit(1), "1 of 2 rows"),
        ("energies", lambda df: df.withColumn("energy_key", lit(2**40)), "energy_key"),
        ("parties", lambda df: df.replace(1, None, "party_key"), "party_key"),
    ],
)
def test_missing_facts_and_invalid_keys_fail_validation(
    spark, lake, monkeypatch, table, damage, message
):
    trading_mart = mart.TradingMart(spark, lake)
    original_write = trading_mart._write

    def write_corrupted(df, name, run):
        original_write(damage(df) if name == table else df, name, run)

    monkeypatch.setattr(trading_mart, "_write", write_corrupted)
    sales = [make_sale_row("Ana", 0), ("venta", "Ana", "1", "1", None, day(0))]
    with pytest.raises(mart.MartValidationError, match=message):
        trading_mart.build(
            staged(spark, TRANSACTIONS, sales), *create_empty_dimensions(spark)
        )
