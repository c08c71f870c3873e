"""Payment sequences, regions, column rules and period summaries on made-up rows, against plain replays."""

import datetime as dt
import math
import random
import tempfile
from decimal import Decimal

import pytest

from builders import raw_transactions, tx_row
from cardlens.operators import regions
from cardlens.operators.prepare import transactions
from cardlens.plans import queries as q
from cardlens.sources import activity
from reference import data_dir, run_sql


def tx(spark, rows):
    return transactions(raw_transactions(spark, rows))


def at(minutes):
    return (dt.datetime(2024, 1, 10, 22) + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")


# ---------------------------------------------------------------- card testing


# ---------------------------------------------------------------- recovery and refunds


# ---------------------------------------------------------------- regions

def km(a, b):
    (la, lo), (lb, mo) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_near_places_equal_a_comparison_of_all(spark):
    draw = random.Random(3)
    centres = [(0.0, 180.0), (90.0, 0.0), (-89.8, 40.0), (47.0, 8.0), (60.0, -179.9)]
    points = []
    for lat, lon in centres:
        for _ in range(25):
            longitude = (lon + draw.uniform(-2, 2) + 180) % 360 - 180
            points.append((max(-90.0, min(90.0, lat + draw.uniform(-1, 1))), longitude))
    places = spark.createDataFrame([(n, *p) for n, p in enumerate(points)] + [(999, None, None)], "place int, latitude double, longitude double")
    want = {(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if i == j or km(a, b) <= 100} | {(999, 999)}
    got = [tuple(r) for r in regions.nearby_places(places).collect()]
    assert len(got) == len(want) and set(got) == want


# ---------------------------------------------------------------- column rules


# ---------------------------------------------------------------- training set


# ---------------------------------------------------------------- active entities

EXACT = """WITH t AS (SELECT CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, client_id, card_id, merchant_id FROM card_txns),
d AS (SELECT DISTINCT day FROM t WHERE day IS NOT NULL),
p AS (SELECT DISTINCT unnest(['month', 'quarter', 'year']) AS period, unnest([date_trunc('month', day), date_trunc('quarter', day), date_trunc('year', day)])::DATE AS a,
        unnest([date_trunc('month', day) + INTERVAL 1 MONTH, date_trunc('quarter', day) + INTERVAL 3 MONTH, date_trunc('year', day) + INTERVAL 1 YEAR])::DATE - 1 AS z FROM d
      UNION ALL SELECT '28_days', day - 27, day FROM d)
SELECT period, a, z, count(DISTINCT client_id), count(DISTINCT card_id), count(DISTINCT merchant_id) FROM p JOIN t ON day BETWEEN a AND z GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_entities_lie_within_five_percent(spark, scale):
    base = data_dir(scale)
    want = {tuple(r[:3]): r[3:] for r in run_sql(base, EXACT)[1]}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in q.active_entities_job(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for period in want for g, w in zip(got[period], want[period]))


def _by_month(spark, table):
    rows = activity.active_entities(activity.kept_days(spark, table)).where("period = 'month'").collect()
    return {r.first_day.month: (r.n_clients, r.n_cards, r.n_merchants) for r in rows}


def test_days_are_added_to_and_replaced_without_the_others(spark):
    table = tempfile.mkdtemp(prefix="cardlens-activity-") + "/days"
    january = [tx_row(1, "2024-01-10 09:00:00"), tx_row(2, "2024-01-11 09:00:00", card_id=2)]
    february = [tx_row(3, "2024-02-01 09:00:00", card_id=3)]
    late = [tx_row(1, "2024-01-10 09:00:00"), tx_row(4, "2024-01-10 10:00:00", card_id=4, merchant_id=5), tx_row(5, "unreadable", card_id=9)]
    assert activity.summarise_days(spark, table, tx(spark, january + february), 0)
    assert activity.summarise_days(spark, table, tx(spark, late), 1)
    assert not activity.summarise_days(spark, table, tx(spark, february), 1)
    assert _by_month(spark, table) == {1: (1, 3, 2), 2: (1, 1, 1)}
    assert activity.compact_days(spark, table)
    # 10 January again, now with one payment of another card only
    activity.summarise_days(spark, table, tx(spark, [tx_row(6, "2024-01-10 09:00:00", card_id=2)]), 2, replace=True)
    assert _by_month(spark, table) == {1: (1, 1, 1), 2: (1, 1, 1)}
    activity.compact_days(spark, table)
    activity.summarise_days(spark, table, tx(spark, january), 3)
    assert _by_month(spark, table) == {1: (1, 2, 1), 2: (1, 1, 1)}
