"""Tests for model holdout accuracy, data leakage, and output ranges on edge-case rows."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows
from tests.made_up import day, make_sale_row, staged
from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.models import (
    consumption,
    demand,
    id_types,
    lapse,
    linkage,
    queries,
    sale_prices,
    segments,
)
from wattlake.operators.transactions import named_sales, filter_positive
from wattlake.sources.dated_table import date_span
from wattlake.sources.tables import Tables


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def overwrite_last_days(df, days, column, value):
    is_held_out = col("load_date") > date_span(df)[1] - timedelta(days)
    updated_col = when(is_held_out, value).otherwise(col(column))
    return df.withColumn(column, updated_col.cast(df.schema[column].dataType))


def test_forecast_outperforms_daily_mean_baseline(spark, medium_dir):
    forecast_pdf = to_pandas(queries.forecast_daily_demand(spark, medium_dir))
    assert (forecast_pdf.groupby("tipo_energia").size() == 7).all()
    errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.7 * errors.baseline


def test_forecast_is_robust_to_missing_and_duplicate_loads(spark):
    quantities = {n: 50 if n % 7 == 6 else 100 for n in range(35)} | {16: 200}
    sales = [
        make_sale_row("Ana", n, quantity)
        for n, quantity in quantities.items()
        if n != 15
    ]
    forecast_pdf = to_pandas(
        demand.backtest(
            staged(spark, TRANSACTIONS, [*sales, make_sale_row("Ana", 41, 9999)])
        )
    )
    forecast_pdf = forecast_pdf.sort_values("load_date")
    assert list(forecast_pdf.forecast) == pytest.approx([100] * 6 + [50])
    assert list(forecast_pdf.actual) == [0] * 6 + [9999]
    assert list(forecast_pdf.baseline) == pytest.approx([650 / 7] * 7)


def test_purchase_plan_compares_forecast_with_last_week_purchases(spark):
    sales = [make_sale_row("Ana", day_offset, 100) for day_offset in range(28)]
    purchases = [
        ("compra", "Sol", "250", "1", "solar", day(day_offset))
        for day_offset in (20, 21, 27)
    ]
    plan_df = demand.purchase_plan(staged(spark, TRANSACTIONS, sales + purchases))
    assert plan_df.collect() == [("solar", day(28), day(34), 700, 500, 200)]


def test_purchase_plan_covers_each_energy_source_once(spark):
    codes = ["solar"] * 3 + ["solar ", ""]
    sales = [
        ("venta", "Ana", "1", "1", code, day(n)) for code in codes for n in range(28)
    ]
    unsold_source_purchase = ("compra", "Sol", "900", "1", "eolica", day(27))
    plan_df = demand.purchase_plan(
        staged(spark, TRANSACTIONS, [*sales, unsold_source_purchase])
    )
    extra_needed = dict(plan_df.select("tipo_energia", "extra_needed").collect())
    assert extra_needed == {"solar": 28, "unspecified": 7, "eolica": -900}


def test_imputed_prices_outperform_source_median_baseline(spark, medium_dir):
    transactions_df = Tables(spark, medium_dir).transactions
    cutoff = date_span(transactions_df)[1] - timedelta(7)
    sales_df = filter_positive(named_sales(transactions_df), "precio")
    train_pdf = to_pandas(sales_df.where(col("load_date") <= cutoff))
    prices_pdf = to_pandas(queries.impute_sale_prices(spark, medium_dir))
    holdout_pdf = prices_pdf[
        (prices_pdf.load_date > cutoff) & prices_pdf.actual_price.notna()
    ]
    baseline = holdout_pdf.tipo_energia.map(
        train_pdf.groupby("tipo_energia").precio.median()
    )

    def median_relative_error(predictions):
        return (predictions / holdout_pdf.actual_price - 1).abs().median()

    assert median_relative_error(
        holdout_pdf.predicted_price
    ) < 0.4 * median_relative_error(baseline)
    assert (prices_pdf[prices_pdf.load_date <= cutoff].missing_count > 0).all()


def test_imputed_prices_use_customer_history_and_ignore_holdout(spark):
    tariffs = {"Ana": 100, "Bea": 150}
    sales = [
        make_sale_row(name, n, price=price)
        for name, price in tariffs.items()
        for n in range(5)
    ]
    sales += [
        make_sale_row("Ana", 3, price="n/a"),
        make_sale_row("Bea", 20, price=7),
        make_sale_row("New", 20, price=7),
    ]
    sales += [("venta", "New", "1", "0", "unseen source", day(20))]
    prices_df = sale_prices.impute_prices(staged(spark, TRANSACTIONS, sales))
    geometric_mean = (100 * 150) ** 0.5
    assert sorted(to_pandas(prices_df).predicted_price) == pytest.approx(
        [100, geometric_mean, geometric_mean, 150]
    )


def test_imputed_price_is_null_without_training_data(spark):
    prices_df = sale_prices.impute_prices(
        staged(spark, TRANSACTIONS, [make_sale_row("Ana", 0)])
    )
    assert [row.predicted_price for row in prices_df.collect()] == [None]


def test_segments_are_compact_and_ordered_by_quantity(spark, medium_dir):
    customers_pdf = to_pandas(queries.segment_customers(spark, medium_dir))
    features = customers_pdf[list(segments.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(customers_pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sort_values("log_quantity").index) == [0, 1, 2]
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() > 0.98
    assert (
        np.choose(customers_pdf.segment, distances.T).sum()
        < 0.6 * (scaled**2).sum().sum()
    )


def test_identical_customers_form_one_segment(spark):
    sales_df = staged(
        spark, TRANSACTIONS, [make_sale_row(name, 0, 3, 7) for name in "abcd"]
    )
    assert [row.segment for row in segments.segment(sales_df).collect()] == [0] * 4


def test_id_type_model_has_high_macro_recall_on_holdout(spark, medium_dir):
    predictions_pdf = to_pandas(queries.infer_id_type(spark, medium_dir))
    holdout_pdf = predictions_pdf[
        predictions_pdf.is_held_out & predictions_pdf.known_type.notna()
    ]
    assert (holdout_pdf.predicted_type == holdout_pdf.known_type).groupby(
        holdout_pdf.known_type
    ).mean().mean() > 0.9


def test_holdout_labels_do_not_leak_into_id_type_model(spark, small_dir):
    customers_df = Tables(spark, small_dir).customers
    expected_df = id_types.infer_id_types(customers_df)
    holdout_names = [row.nombre for row in expected_df.where("is_held_out").collect()]
    altered_label = when(col("nombre").isin(holdout_names), "NIT").otherwise(
        col("tipo_identificacion")
    )
    actual_df = id_types.infer_id_types(
        customers_df.withColumn("tipo_identificacion", altered_label)
    )
    assert_same_rows(
        actual_df.drop("known_type").toArrow(), expected_df.drop("known_type").toArrow()
    )


def test_lapse_scores_have_high_auc_and_are_calibrated(spark, medium_dir):
    scores_pdf = to_pandas(queries.predict_customer_lapse(spark, medium_dir))
    n_lapsed = scores_pdf.lapsed.sum()
    n_retained = (~scores_pdf.lapsed).sum()
    rank_sum = scores_pdf.lapse_probability.rank()[scores_pdf.lapsed].sum()
    assert (rank_sum - n_lapsed * (n_lapsed + 1) / 2) / (n_lapsed * n_retained) > 0.78
    assert scores_pdf.lapse_probability.mean() == pytest.approx(
        scores_pdf.lapsed.mean(), abs=0.05
    )


def test_future_sales_do_not_leak_into_lapse_model(spark, small_dir):
    tables = Tables(spark, small_dir)
    renamed_df = overwrite_last_days(
        tables.transactions, 14, "nombre_entidad", "Someone else"
    )
    expected_df, actual_df = (
        lapse.score(df, tables.customers) for df in (tables.transactions, renamed_df)
    )
    assert to_pandas(actual_df).lapsed.all()
    assert_same_rows(
        actual_df.drop("lapsed").toArrow(), expected_df.drop("lapsed").toArrow()
    )


def test_lapse_scores_cover_customers_known_at_cutoff(spark):
    sale_days = {
        "Stays": [3, 3, 6, 20],
        "Lapses": [1],
        "Late record": [1],
        "Late sale": [7],
    }
    sales = [
        make_sale_row(name, n)
        for name, day_offsets in sale_days.items()
        for n in day_offsets
    ]
    records = [
        ("CC", "1", name, None, day(7 if name == "Late record" else 0))
        for name in sale_days
    ]
    scores_df = lapse.score(
        staged(spark, TRANSACTIONS, sales), staged(spark, CUSTOMERS, records * 2)
    )
    actual = sorted(row[:4] for row in scores_df.collect())
    assert actual == [("Lapses", 1, 5, True), ("Stays", 3, 0, False)]


def test_injected_meter_errors_are_detected(spark):
    rng = random.Random(5)
    sales = [
        make_sale_row(
            f"c{n}",
            day_offset,
            round(10 ** (1 + n % 4) * rng.lognormvariate(0, 0.2), 2),
        )
        for n in range(40)
        for day_offset in range(15)
    ]
    anomalies = {("c0", 100): "high", ("c3", 1000): "low", ("c1", -5): "not_positive"}
    anomalies[("First sale", 7)] = "no_history"
    sales += [make_sale_row(name, 20, quantity) for name, quantity in anomalies]
    scored = consumption.score_sales(staged(spark, TRANSACTIONS, sales)).collect()
    assert len(scored) == len(sales)
    flagged = [row for row in scored if row.verdict != "usual"]
    assert {
        (r.nombre_entidad, r.cantidad_comprada): r.verdict for r in flagged
    } == anomalies


def test_linkage_merges_variants_but_not_name_collisions_or_placeholder_ids(spark):
    # Synthetic people: random letters for names and random digits for IDs.
    rng = random.Random(9)
    ground_truth = {}
    later_records = set()

    def generate_person():
        words = ("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(2))
        return (
            str(rng.randrange(10**9, 10**10)),
            " ".join(words),
            f"City {rng.randrange(30)}",
        )

    for party in range(240):
        (id_number, name, city), (new_id_number, new_name, _) = (
            generate_person(),
            generate_person(),
        )
        variants = [
            (id_number, name, "Moved"),
            (id_number, new_name, city),
            (new_id_number, name, city),
            (f"00{id_number[:3]}.{id_number[3:]}", name.upper(), f"{city}, rural"),
            (None, name[:4] + name[5:], city),
            (id_number[:-1], name, "Moved"),
        ]
        ground_truth[id_number, name, city] = party
        if party % 8 < len(variants):
            ground_truth[variants[party % 8]] = party
            later_records.add(variants[party % 8])
        elif party % 8 == 6:
            ground_truth[
                new_id_number, name, "Elsewhere" if party % 16 == 6 else city
            ] = f"namesake {party}"
        else:
            ground_truth["999999", new_name, city] = f"placeholder user {party}"
    customers_df = staged(
        spark,
        CUSTOMERS,
        [("CC", *record, day(record in later_records)) for record in ground_truth],
    )

    linked_pdf = to_pandas(linkage.link_records(customers_df))

    keys = zip(linked_pdf.identificacion, linked_pdf.nombre, linked_pdf.ciudad)
    linked_pdf["truth"] = [ground_truth[key] for key in keys]
    assert len(linked_pdf) == len(ground_truth)
    assert (linked_pdf.groupby("party_id").truth.nunique() == 1).all()
    assert (linked_pdf.groupby("truth", sort=False).party_id.nunique() == 1).all()
    assert (linked_pdf.linked_by.notna() == (linked_pdf.party_records > 1)).all()


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (queries.forecast_daily_demand, "forecast", 0, 1e300),
        (queries.plan_energy_purchases, "expected_demand", 0, 1e300),
        (queries.impute_sale_prices, "predicted_price", 1e-300, 1e300),
        (queries.segment_customers, "segment", 0, 2),
        (queries.infer_id_type, "nit_probability", 0, 1),
        (queries.predict_customer_lapse, "lapse_probability", 0, 1),
        (queries.link_customer_records, "party_records", 1, 100),
        (queries.unusual_consumption, "history_sales", 0, 1000),
    ],
)
def test_outputs_are_in_range_on_edge_case_rows(
    spark, odd_dir, query, column, low, high
):
    values = to_pandas(query(spark, odd_dir))[column]
    assert len(values) > 0
    assert values.between(low, high).all()
