"""Batch merges and streams on small hand-built arrivals: copies, late rows, replays and restarts."""

import re
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from builders import raw_transactions, tx_row
from cardlens.streaming import card_day

# Three deliveries of made-up payments: batch 1 repeats id 2 and brings a row for
# 10 January two days late; batch 2 repeats the whole of batch 0.
BATCHES = [
    [tx_row(1, date="2024-01-10 09:00:00", amount="$5.00"), tx_row(2, date="2024-01-11 09:00:00", amount="$7.00")],
    [tx_row(2, date="2024-01-11 09:00:00", amount="$7.00"), tx_row(3, date="2024-01-12 09:00:00", amount="$-1.00"),
     tx_row(4, date="2024-01-10 23:00:00", amount="$2.50", errors="Bad PIN", merchant_city="Stonebridge")],
    [tx_row(1, date="2024-01-10 09:00:00", amount="$5.00"), tx_row(2, date="2024-01-11 09:00:00", amount="$7.00")],
]
EXPECTED = {
    ("2024-01-10", 2, "7.50", 1, 2),
    ("2024-01-11", 1, "7.00", 0, 1),
    ("2024-01-12", 1, None, 0, 1),
}


def _as_set(df, with_cities=True):
    out = set()
    for r in df.collect():
        spend = None if r.spend is None else f"{r.spend:.2f}"
        row = (r.day.isoformat(), r.n_tx, spend, r.n_errors)
        out.add(row + ((r.n_cities,) if with_cities else ()))
    return out


def _land(spark, landing, n, rows):
    raw_transactions(spark, rows).coalesce(1).write.parquet(f"{landing}/arrival_{n:03d}")


def test_stream_resumes_from_its_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="cardlens-stream-")
    paths = card_day.StreamPaths(checkpoint=f"{root}/checkpoint", table=f"{root}/table")
    for n, rows in enumerate(BATCHES):
        _land(spark, f"{root}/landing", n, rows)
        # each arrival is processed by a fresh run of the same query
        card_day.start_card_day_stream(card_day.read_transaction_stream(spark, f"{root}/landing"), paths).awaitTermination()
    got = _as_set(card_day.kept_card_days(spark, paths.table), with_cities=False)
    assert got == {e[:4] for e in EXPECTED}
    alerts = card_day.daily_alerts(card_day.kept_card_days(spark, paths.table), max_count=1, max_spend=7)
    assert {(r.day.isoformat(), r.over_count, r.over_spend) for r in alerts.collect()} == {("2024-01-10", True, True)}


def test_windowed_stream_matches_for_rows_within_the_lateness_bound(spark):
    root = tempfile.mkdtemp(prefix="cardlens-window-")
    paths = card_day.StreamPaths(checkpoint=f"{root}/checkpoint", table=f"{root}/table")
    for n, rows in enumerate(BATCHES):
        _land(spark, f"{root}/landing", n, rows)
    query = card_day.start_windowed_card_day_stream(card_day.read_transaction_stream(spark, f"{root}/landing"), paths)
    query.awaitTermination()
    got = _as_set(card_day.kept_windowed_card_days(spark, paths.table), with_cities=False)
    assert got == {e[:4] for e in EXPECTED}


def _alerts(spark, table):
    return sorted((r.day.isoformat(), r.batch) for r in card_day.raised_alerts(spark, table).collect())


def test_each_alert_is_raised_once(spark):
    root = tempfile.mkdtemp(prefix="cardlens-alerts-")
    paths = card_day.StreamPaths(checkpoint=f"{root}/checkpoint", table=f"{root}/table")
    for n, rows in enumerate(BATCHES):
        _land(spark, f"{root}/landing", n, rows)
        source = card_day.read_transaction_stream(spark, f"{root}/landing")
        card_day.start_alert_stream(source, paths, max_count=1, max_spend=6).awaitTermination()
    # 11 January passes the spend at once, 10 January only with the late row of the second delivery
    assert _alerts(spark, paths.table) == [("2024-01-10", 1), ("2024-01-11", 0)]
    assert not card_day.raise_alerts(spark, paths.table, 1, max_count=1, max_spend=6)
    now = card_day.kept_daily_alerts(spark, paths.table, max_count=1, max_spend=6)
    assert {(r.day.isoformat(), r.over_count, r.over_spend) for r in now.collect()} == {("2024-01-10", True, True), ("2024-01-11", False, True)}


def test_a_new_checkpoint_cannot_use_a_kept_table(spark):
    root = tempfile.mkdtemp(prefix="cardlens-foreign-")
    _land(spark, f"{root}/landing", 0, BATCHES[0])
    source = card_day.read_transaction_stream(spark, f"{root}/landing")
    card_day.start_card_day_stream(source, card_day.StreamPaths(f"{root}/first", f"{root}/table")).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another feed"):
        card_day.start_card_day_stream(source, card_day.StreamPaths(f"{root}/second", f"{root}/table")).awaitTermination()


# Made-up payments after a compaction: a repeated id, a late row in a compacted month and one without a readable date.
LATER = [
    tx_row(2, date="2024-01-11 09:00:00", amount="$7.00"),
    tx_row(5, date="2024-01-11 10:00:00", amount="$1.00", merchant_city="Stonebridge"),
    tx_row(6, date="2024-02-01 00:00:00"),
    tx_row(7, date="soon"),
]


class Stopped(Exception):
    pass
