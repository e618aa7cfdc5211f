"""Check queries with no exact SQL reference against error bounds or brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import fit_day_fixed_effects, levenshtein_distance
from tests.made_up import collect_row_counts
from wattlake.customers.queries import approx_active_customers, suggest_customer_names
from wattlake.entities import TRANSACTIONS
from wattlake.market.prices import QUANTILES
from wattlake.market.queries import approx_price_quantiles, like_for_like_price_index
from wattlake.plans.queries import run_report_batch
from wattlake.quality.queries import audit_sample
from wattlake.sources.tables import Tables


@pytest.fixture(params=["odd_dir", "small_dir"])
def small(request, spark) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


@pytest.fixture(params=["odd_dir", "medium_dir"])
def medium(request, spark) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


def get_named_sales(tables):
    rows = tables.transactions.collect()
    return [
        r
        for r in rows
        if r.tipo_transaccion == "venta" and r.nombre_entidad is not None
    ]


def test_active_customer_estimates_are_within_five_percent(spark, medium):
    customers_by_date = defaultdict(set)
    for row in get_named_sales(medium):
        customers_by_date[row.load_date].add(row.nombre_entidad)
    estimates = approx_active_customers(spark, medium.folder).collect()
    assert {row.load_date for row in estimates} == set(customers_by_date)
    for as_of_date, *counts in estimates:
        for estimate, window_days in zip(counts, (1, 7, math.inf)):
            daily_customers = [
                names
                for day, names in customers_by_date.items()
                if 0 <= (as_of_date - day).days < window_days
            ]
            assert estimate == pytest.approx(
                len(set().union(*daily_customers)), rel=0.05
            )


def test_price_quantile_rank_error_is_within_one_percent(spark, medium):
    prices = defaultdict(list)
    for row in medium.transactions.collect():
        if row.precio is not None and math.isfinite(row.precio):
            group_key = (
                row.load_date.replace(day=1),
                row.tipo_transaccion,
                row.tipo_energia,
            )
            prices[group_key].append(row.precio)
    estimates = approx_price_quantiles(spark, medium.folder).collect()
    assert {row[:3]: row.price_count for row in estimates} == {
        g: len(p) for g, p in prices.items()
    }
    for row in estimates:
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.sort(prices[row[:3]]) == row[name]) + 1
            assert (
                np.abs(ranks - quantile * row.price_count).min()
                <= 0.01 * row.price_count + 1
            )


def test_audit_sample_has_exact_stratum_sizes_and_weights(spark, medium):
    raw_df = medium.raw(TRANSACTIONS)
    stratum_sizes = Counter(
        (r.load_date, r[0] and r[0].lower()) for r in raw_df.collect()
    )
    sample_df = audit_sample(spark, medium.folder)
    assert collect_row_counts(sample_df.select(raw_df.columns)) <= collect_row_counts(
        raw_df
    )
    assert collect_row_counts(
        sample_df.select("load_date", "stratum_type", "stratum_rows", "weight")
    ) == {
        (*stratum, size, size / min(size, 20)): min(size, 20)
        for stratum, size in stratum_sizes.items()
    }


def test_price_index_matches_least_squares_fit(spark, small):
    observations = [
        ((row.nombre_entidad, row.tipo_energia), row.load_date, math.log(row.precio))
        for row in get_named_sales(small)
        if row.tipo_energia is not None and 0 < (row.precio or 0) < math.inf
    ]
    index = like_for_like_price_index(spark, small.folder).collect()
    assert {row.load_date: row.sale_count for row in index} == Counter(
        o[1] for o in observations
    )
    assert {
        row.load_date: math.log(row.price_index / 100) for row in index
    } == pytest.approx(fit_day_fixed_effects(observations), abs=1e-9)


def test_name_suggestions_minimize_edit_distance(spark, small):
    known_names = {row.nombre for row in small.customers.collect()} - {None}
    unmatched = Counter(
        r.nombre_entidad for r in get_named_sales(small) if r[1] not in known_names
    )
    expected = Counter()
    for name, sale_count in unmatched.items():
        candidates = [
            other for other in known_names if abs(len(other) - len(name)) <= 2
        ]
        scored = sorted(
            (levenshtein_distance(name.lower(), other.lower()), other)
            for other in candidates
        )
        closest = [(other, d) for d, other in scored if d == scored[0][0] <= 2]
        expected[
            name, sale_count, *(closest[0] if closest else (None, None)), len(closest)
        ] += 1
    assert collect_row_counts(suggest_customer_names(spark, small.folder)) == expected


def test_report_batch_counts_all_result_rows(spark, small):
    customers = small.customers.collect()
    name_counts = Counter(row.nombre for row in customers)
    outcomes = run_report_batch(spark, small.folder).collect()
    assert [(*row[:4], row.error is None) for row in outcomes] == [
        (
            1,
            "succeeded",
            5,
            sum(row.tipo_identificacion == "CC" for row in customers),
            True,
        ),
        (2, "failed", 0, 0, False),
        (3, "succeeded", 5, small.transactions.count(), True),
        (
            4,
            "succeeded",
            5,
            sum(name_counts[row.nombre_entidad] for row in get_named_sales(small)),
            True,
        ),
    ]
