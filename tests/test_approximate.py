"""Approximate queries stay within their stated error against exact answers on the sf0.01 tables."""

import bisect

import pytest

from cardlens.operators import amounts, indicators, profiling
from cardlens.plans import queries as q
from reference import data_dir


@pytest.fixture(scope="module")
def tx(spark):
    return q.load_transactions(spark, data_dir("sf0.01"))


def test_city_estimates_cover_exactly_the_same_cards(tx):
    exact = {r.card_id: r.n_cities for r in indicators.card_city_counts(tx).collect()}
    approx = {r.card_id: r.n_cities for r in indicators.card_city_counts_approx(tx).collect()}
    assert set(exact) == set(approx)
    assert min(approx.values()) >= 1
    close = sum(abs(approx[c] - exact[c]) <= 0.3 * exact[c] for c in exact)
    assert close >= 0.99 * len(exact)


def test_entity_estimates_within_five_percent(tx):
    exact = profiling.entity_counts(tx).first().asDict()
    approx = profiling.approx_entity_counts(tx).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def _rank_close(values, got, exact, tolerance=0.01):
    values = sorted(values)
    assert got in set(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = bisect.bisect_left(values, exact)
    return min(abs(r - target) for r in range(lo, hi)) <= tolerance * n


def test_approximate_median_rank(tx):
    values = [float(r.amount) for r in amounts.positive_amounts(tx).select("amount").collect()]
    got = amounts.amount_median_approx(tx).first().median
    exact = amounts.amount_median(tx).first().median
    assert _rank_close(values, got, exact)


def test_approximate_indicator_percentiles_rank(tx):
    exact = {r.indicator: r for r in indicators.indicator_percentiles(tx).collect()}
    approx = {r.indicator: r for r in indicators.approx_indicator_percentiles(tx).collect()}
    values = {
        "card_day_count": [float(r.n_tx) for r in indicators.card_day_counts(tx).collect()],
        "card_day_spend": [float(r.spend) for r in indicators.card_day_spend(tx).collect()],
        "card_error_pct": [r.error_pct for r in indicators.card_error_ratio(tx).collect()],
    }
    for name, vals in values.items():
        for p in ("p95", "p99"):
            assert _rank_close(vals, approx[name][p], exact[name][p]), (name, p)
