"""Data quality checks and revenue analyses detect known patterns injected into test data."""

import pytest

from tests.made_up import collect_row_counts, day, raw, make_sale_row, staged
from wattlake.entities import TRANSACTIONS
from wattlake.market.bridge import revenue_bridge
from wattlake.quality.drift import value_drift
from wattlake.quality.load_checks import confirm_duplicate_loads
from wattlake.quality.repairs import recover_numbers, source_aliases


def test_only_unambiguous_numbers_are_recovered(spark):
    amounts = {"12,50": 25, "1.234,5": 2469, "$4": 8, " 3 kWh": 6, "-0,25 KWH": -0.5}
    amounts |= dict.fromkeys(["1,500", "1.2,5", "3 MWh", "n/a", ""])
    rows = [make_sale_row("Ana", 0, text, price=2) for text in [*amounts, "7", "NaN"]]
    recovered_df = recover_numbers(raw(spark, TRANSACTIONS, rows))
    assert (
        dict(recovered_df.select("raw_cantidad_comprada", "recovered_amount").collect())
        == amounts
    )


def test_source_codes_are_mapped_by_spelling_or_counterparties(spark):
    trades = {
        "Ana": ["solar"] * 20 + ["fotovoltaica", "mixta"],
        "Bea": ["solar"] * 20 + ["fotovoltaica", "solar "],
        "Cris": ["eolica"] * 20 + ["fotovoltaica"] * 3 + ["EÓLICA", "mixta"],
        "Dani": ["nuclear"],
    }
    rows = [
        ("venta", name, "1", "1", code, day(0))
        for name in trades
        for code in trades[name]
    ]
    aliases_df = source_aliases(staged(spark, TRANSACTIONS, rows), main_share=0.2)
    assert set(collect_row_counts(aliases_df.drop("row_count"))) == {
        ("solar", "solar", "main", None),
        ("eolica", "eolica", "main", None),
        ("solar ", "solar", "spelling", None),
        ("eólica", "eolica", "spelling", None),
        ("fotovoltaica", "solar", "counterparties", 2 / 3),
        ("mixta", None, "unknown", 0.5),
        ("nuclear", None, "unknown", None),
    }


def test_unit_change_causes_drift_only_in_affected_column(spark):
    baseline_rows = [
        make_sale_row("Ana", day_offset, 8, price)
        for day_offset in range(3)
        for price in (250, 500)
    ]
    rows = [
        *baseline_rows,
        make_sale_row("Ana", 3, 8, 250_000),
        make_sale_row("Ana", 20, 8, 1),
    ]
    drift = value_drift(staged(spark, TRANSACTIONS, rows)).collect()
    assert {row.load_date for row in drift} == {day(1), day(2), day(3)}
    assert [row for row in drift if row.distance] == [
        (day(3), "precio", 1, 6, 1.0, "2^18")
    ]


def test_revenue_bridge_separates_customer_volume_and_price_effects(spark):
    rows = [
        make_sale_row("Stays", 0, 10, 2),
        make_sale_row("Leaves", 6, 1, 7),
        make_sale_row("Stays", 7, 15, 3),
    ]
    rows += [make_sale_row("Joins", 13, 1, 100)]
    (week,) = revenue_bridge(staged(spark, TRANSACTIONS, rows)).collect()
    assert week[:2] == (day(7), "solar")
    assert week[2:] == pytest.approx((27, 100, -7, 10, 15, 145, 7))


def test_partial_weeks_are_compared_on_matching_weekdays(spark):
    # Each customer buys on one weekday. The data starts on a Thursday and ends on a Tuesday.
    rows = [
        make_sale_row(f"Weekday {day_offset % 7}", day_offset)
        for day_offset in range(3, 23)
    ]
    weeks = (
        revenue_bridge(staged(spark, TRANSACTIONS, rows))
        .orderBy("week_start")
        .collect()
    )
    assert [week[2:] for week in weeks] == [
        (days, 0, 0, 0, 0, days, days) for days in (4, 7, 2)
    ]


def test_duplicate_loads_are_confirmed_by_row_comparison(spark):
    loads = ["aab", "abb", "aba", "bab", "aa"]
    rows = [
        make_sale_row(name, day_offset)
        for day_offset, names in enumerate(loads)
        for name in names
    ]
    candidate_groups = [[day(day_offset) for day_offset in range(len(loads))]]
    duplicates = confirm_duplicate_loads(
        raw(spark, TRANSACTIONS, rows), candidate_groups
    )
    assert duplicates == {day(2): day(0), day(3): day(1)}
