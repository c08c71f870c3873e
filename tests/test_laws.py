"""Invariants that must hold on any input: rule unions, monotone thresholds, partition independence."""

import random

import pytest

from cardlens.functions.graph import connected_groups
from cardlens.operators import indicators, screening
from cardlens.operators.prepare import transactions
from cardlens.plans import queries as q
from cardlens.sources import readers
from reference import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tx(spark, request):
    return q.load_transactions(spark, data_dir(request.param))


def _ids(df):
    return {r[0] for r in df.collect()}


def test_suspicious_cards_is_the_union_of_the_rules(tx):
    union = set()
    for rule in (screening.rule_daily_count, screening.rule_daily_spend, screening.rule_many_cities, screening.rule_error_ratio):
        union |= _ids(rule(tx))
    assert _ids(screening.suspicious_cards(tx)) == union


def test_raising_a_threshold_never_adds_a_card(tx):
    base = _ids(screening.suspicious_cards(tx))
    higher = screening.Thresholds(daily_count=20, daily_spend=3000, many_cities=8, error_ratio=10)
    assert _ids(screening.suspicious_cards(tx, higher)) <= base


def test_repartitioning_changes_no_exact_result(spark):
    base = data_dir("sf0.01")
    raw = readers.read_transactions(spark, base)
    shuffled = transactions(raw.repartition(7, "merchant_id"))
    plain = transactions(raw)
    for fn in (screening.card_profile, indicators.card_day_cities, screening.rule_counts):
        a = sorted(tuple(r) for r in fn(plain).collect())
        b = sorted(tuple(r) for r in fn(shuffled).collect())
        assert a == b


def test_connected_groups_of_chains_stars_and_random_links(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 230)] + [(7, 7)]
    links += [(draw.randint(1000, 1100), draw.randint(1000, 1100)) for _ in range(60)]
    want = {n: {n} for link in links for n in link if link[0] != link[1]}
    for a, b in links:
        if a != b and want[a] is not want[b]:
            joined = want[a] | want[b]
            want.update(dict.fromkeys(joined, joined))
    got = connected_groups(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.group_id for r in got.collect()} == {n: min(group) for n, group in want.items()}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
