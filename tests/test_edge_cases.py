"""Hand-computed answers on tiny inputs: band edges, strict thresholds, nulls, ties, empty input."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import raw_codes, raw_labels, raw_transactions, tx_row
from cardlens.functions.columns import event_time, money, pct
from cardlens.operators import amounts, categories, evaluation, indicators, profiling, screening
from cardlens.operators.prepare import transactions
from cardlens.plans import jobs
from cardlens.sources import ingest
from cardlens.sources.schemas import RAW_CARDS


def tx(spark, rows):
    return transactions(raw_transactions(spark, rows))


def test_money_parsing(spark):
    texts = ["$-77.00", "$0.00", "12.5", "$1,234.00", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "amount string")
    got = [r[0] for r in df.select(money("amount")).collect()]
    assert got == [Decimal("-77.00"), Decimal("0.00"), Decimal("12.50"), None, None, None]


def test_event_time_is_wall_clock_and_strict(spark):
    texts = ["2021-03-14 02:30:00", "2021-02-30 10:00:00", "2021-01-07 23:59:60", "bad", None, "2021-1-07 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r[0] for r in df.select(event_time("date")).collect()]
    assert got == [dt.datetime(2021, 3, 14, 2, 30), None, None, None, None, None]


def test_rates_round_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 19), (1, 20), (100, 1999), (0, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [14.38, 5.26, 5.0, 5.0, None, 33.33]


def test_amount_bands_edges(spark):
    values = ["0", "9.99", "10", "49.99", "50", "199.99", "200", "200.01"]
    rows = [tx_row(i, amount=f"${v}") for i, v in enumerate(values)]
    bands = {r.band_no: r.n for r in amounts.amount_bands(tx(spark, rows)).collect()}
    assert bands == {1: 1, 2: 2, 3: 2, 4: 2}
    high = amounts.high_amount_share(tx(spark, rows)).first()
    assert high.n == 1 and high.pct == 14.29 and high.is_rare is False


def test_null_key_counts_as_a_value(spark):
    rows = [tx_row(1, card_id=1), tx_row(2, card_id=1), tx_row(3, card_id=None)]
    assert profiling.entity_counts(tx(spark, rows)).first().n_cards == 2


def test_missing_profile_counts_nulls_without_ansi_errors(spark):
    rows = [tx_row(1, mcc=None, zip=None, errors=""), tx_row(2, date=None), tx_row(2, date=None)]
    got = {r.column_name: r.n_missing for r in profiling.missing_profile(raw_transactions(spark, rows)).collect()}
    assert got == {"mcc": 1, "zip": 1, "errors": 2, "date": 1}


def test_stddev_of_one_amount_is_null_and_median_is_observed(spark):
    one = amounts.amount_stats(tx(spark, [tx_row(1, amount="$5.00")])).first()
    assert one.n == 1 and one.stddev is None and one.mean == 5.0
    four = [tx_row(i, amount=f"${i}.00") for i in (1, 2, 3, 4)]
    assert amounts.amount_median(tx(spark, four)).first().median == 2.0


def test_category_join_keeps_every_row(spark):
    codes = raw_codes(spark, [("5411", "Grocery"), ("3000", "Airlines"), ("3001", "Airlines"), ("0742", "Vets")])
    rows = [tx_row(1, mcc=9999), tx_row(2, mcc=None), tx_row(3, mcc=3000), tx_row(4, mcc=3001), tx_row(5, mcc=742)]
    enriched = {r.id: r.merchant_category for r in categories.enrich_category(tx(spark, rows), codes).collect()}
    assert enriched == {1: None, 2: None, 3: "Airlines", 4: "Airlines", 5: "Vets"}
    top = {r.merchant_category: r.n_tx for r in categories.top_categories_by_volume(tx(spark, rows), codes).collect()}
    assert top == {None: 2, "Airlines": 2, "Vets": 1}


def _day_rows(start_id, card, n, amount="$1.00", date="2024-01-10 10:00:00"):
    return [tx_row(start_id + i, card_id=card, amount=amount, date=date) for i in range(n)]


def test_daily_count_threshold_is_strict(spark):
    rows = _day_rows(0, 1, 15) + _day_rows(100, 2, 16)
    assert [r.card_id for r in screening.rule_daily_count(tx(spark, rows)).collect()] == [2]


def test_daily_spend_threshold_is_strict(spark):
    rows = [
        tx_row(1, card_id=1, amount="$2000.00"), tx_row(2, card_id=1, amount="$-50.00"),
        tx_row(3, card_id=2, amount="$2000.01"), tx_row(4, card_id=2, amount="$-50.00"),
    ]
    assert [r.card_id for r in screening.rule_daily_spend(tx(spark, rows)).collect()] == [2]


def test_city_rule_ignores_online_and_null(spark):
    five = [tx_row(i, card_id=1, merchant_city=f"Town{i}") for i in range(5)]
    five += [tx_row(10, card_id=1, merchant_city="ONLINE"), tx_row(11, card_id=1, merchant_city=None)]
    six = [tx_row(20 + i, card_id=2, merchant_city=f"Town{i}") for i in range(6)]
    online = [tx_row(30, card_id=3, merchant_city="ONLINE")]
    t = tx(spark, five + six + online)
    counts = {r.card_id: r.n_cities for r in indicators.card_city_counts(t).collect()}
    assert counts == {1: 5, 2: 6}
    assert [r.card_id for r in screening.rule_many_cities(t).collect()] == [2]


def test_error_ratio_rule_uses_rounded_rate(spark):
    def card(card_id, n, n_err, start):
        return [tx_row(start + i, card_id=card_id, errors="Bad PIN" if i < n_err else None) for i in range(n)]

    rows = card(1, 20, 1, 0) + card(2, 19, 1, 100) + card(3, 1999, 100, 1000)
    t = tx(spark, rows)
    rates = {r.card_id: r.error_pct for r in indicators.card_error_ratio(t).collect()}
    assert rates == {1: 5.0, 2: 5.26, 3: 5.0}
    assert [r.card_id for r in screening.rule_error_ratio(t).collect()] == [2]
    assert indicators.card_error_ratio(tx(spark, card(4, 160, 23, 5000))).first().error_pct == 14.38


def test_card_breaking_every_rule_is_listed_once(spark):
    rows = [
        tx_row(i, card_id=7, merchant_city=f"Town{i % 6}", amount="$200.00", errors="Bad CVV" if i < 3 else None)
        for i in range(20)
    ]
    t = tx(spark, rows)
    assert [r.card_id for r in screening.suspicious_cards(t).collect()] == [7]
    profile = screening.suspicious_card_profiles(t).first()
    assert profile.n_criteria == 4 and profile.max_day_cities == 6


def test_card_ingest_types(spark):
    raw = spark.createDataFrame(
        [(1, 1, "Visa", "Debit", "0000", "12/2022", 123, "YES", 1, "$24290", "13/2022", 2020, "No")], RAW_CARDS
    )
    row = ingest.typed_cards(raw).first()
    assert row.expires == dt.date(2022, 12, 1) and row.acct_open_date is None
    assert row.has_chip is True and row.card_on_dark_web is False and row.credit_limit == 24290.0
    zipped = ingest.typed_transactions(raw_transactions(spark, [tx_row(1, zip=1234.0)])).first()
    assert zipped.zip == "01234"


def test_merchant_labels_with_unknown_target_count(spark):
    labels = raw_labels(spark, [(1, "Yes"), (2, "unknown")])
    row = evaluation.merchant_risk(tx(spark, [tx_row(1), tx_row(2), tx_row(3)]), labels).first()
    assert (row.n_tx, row.n_labelled, row.n_fraud) == (3, 2, 1) and float(row.fraud_pct) == 50.0


def test_unlabelled_card_left_out_of_evaluation(spark):
    rows = _day_rows(0, 1, 16) + [tx_row(100, card_id=2), tx_row(200, card_id=3)]
    labels = raw_labels(spark, [(0, "Yes"), (100, " no "), (100, " no ")])
    got = {r.rule: (r.tp, r.fp, r.fn, r.tn) for r in evaluation.rule_evaluation(tx(spark, rows), labels).collect()}
    assert got["daily_count"] == (1, 0, 0, 1)
    assert got["any"] == (1, 0, 0, 1)


def test_copies_count_once(spark):
    rows = [tx_row(1, card_id=1), tx_row(1, card_id=1), tx_row(2, card_id=1)]
    assert indicators.card_day_counts(tx(spark, rows)).first().n_tx == 2


@pytest.mark.parametrize(
    "fn",
    [
        profiling.entity_counts, profiling.approx_entity_counts, profiling.entity_ratios,
        profiling.non_positive_share, profiling.error_share,
        profiling.quality_summary, amounts.amount_stats, amounts.amount_median, amounts.high_amount_share,
         indicators.card_day_count_stats,
        indicators.card_day_spend_stats, indicators.card_error_ratio_stats, indicators.indicator_percentiles,
        screening.rule_counts, screening.suspicious_share,
    ],
)
def test_empty_input_gives_zeros_and_nulls(spark, fn):
    rows = fn(tx(spark, [])).collect()
    for row in rows:
        for k, v in row.asDict().items():
            assert k == "threshold" or v is None or v == 0 or isinstance(v, str) or v is False


def test_sample_filter_is_a_superset_for_larger_fractions(spark):
    rows = raw_transactions(spark, [tx_row(i) for i in range(500)])
    small = {r.id for r in screening.repeatable_sample(rows, 0.2).collect()}
    large = {r.id for r in screening.repeatable_sample(rows, 0.5).collect()}
    assert small <= large and 0 < len(small) < len(large) < 500


def test_month_year_column(spark):
    df = spark.createDataFrame([("01/2020",), ("00/2020",), ("1/2020",), (None,)], "v string")
    got = [r[0] for r in df.select(ingest.month_year("v")).collect()]
    assert got == [dt.date(2020, 1, 1), None, None, None]


def test_yes_no_flags(spark):
    from cardlens.functions.columns import yes_no

    df = spark.createDataFrame([("YES",), (" no ",), ("Yes",), ("maybe",), (None,)], "v string")
    assert [r[0] for r in df.select(yes_no("v")).collect()] == [True, False, True, None, None]


def test_in_person_requires_exact_online(spark):
    rows = [tx_row(1, merchant_city="online"), tx_row(2, merchant_city="ONLINE "), tx_row(3, merchant_city="ONLINE")]
    got = {r.id: r.city for r in tx(spark, rows).select("id", "city").collect()}
    assert got == {1: "online", 2: "ONLINE ", 3: None}


def test_ingest_splits_every_id_between_typed_and_quarantine(spark):
    # made-up rows: a thousands comma, an impossible date, a copy, and two good rows
    rows = [
        tx_row(1, amount="$1,205.26"), tx_row(2, date="2021-02-30 10:00:00"), tx_row(3), tx_row(3),
        tx_row(4, amount="$-3.10", zip=None),
    ]
    raw = raw_transactions(spark, rows)
    typed = {r.id for r in ingest.typed_transactions(raw).collect()}
    quarantined = {r.id: r.reason for r in ingest.quarantined_transactions(raw).collect()}
    assert typed == {3, 4}
    assert quarantined == {1: "unreadable amount", 2: "unreadable date"}
    assert typed | set(quarantined) == {1, 2, 3, 4} and not typed & set(quarantined)


def test_money_takes_plain_digits_only(spark):
    rows = spark.createDataFrame([("$1e3",), ("$7d",), ("$NaN",), ("$-77.00",), ("$0.50",)], "v string")
    assert [r[0] for r in rows.select(money("v")).collect()] == [None, None, None, Decimal("-77.00"), Decimal("0.50")]
    assert [r[0] for r in rows.select(money("v", "double")).collect()] == [None, None, None, -77.0, 0.5]


def test_long_category_codes_are_known(spark):
    codes = raw_codes(spark, [("12345", "Ferries"), ("0742", "Vets")])
    t = tx(spark, [tx_row(1, mcc=12345), tx_row(2, mcc=742), tx_row(3, mcc=99999)])
    assert {r.id: r.merchant_category for r in categories.enrich_category(t, codes).collect()} == {1: "Ferries", 2: "Vets", 3: None}
    assert profiling.missing_mcc_share(t, codes).first().n_unknown == 1


def test_jobs_return_empty_tables_for_empty_input(spark, tmp_path):
    base = str(tmp_path / "in")
    raw_transactions(spark, []).write.parquet(f"{base}/card_txns.parquet")
    raw_codes(spark, []).write.parquet(f"{base}/merchant_codes.parquet")
    written = ingest.write_transactions(raw_transactions(spark, []), str(tmp_path / "typed"))
    assert ingest.read_typed_transactions(spark, written.typed).count() == 0
    assert jobs.category_error_job(spark, base, str(tmp_path / "errors")).count() == 0
    assert jobs.amount_time_job(spark, base, str(tmp_path / "amounts")).columns == ["section", "label", "n", "value"]


def test_ingested_transactions_are_not_searched_for_copies(spark):
    from cardlens.plans.storage import run_folder
    from cardlens.sources import ingest

    raw = raw_transactions(spark, [tx_row(1), tx_row(1), tx_row(2, date="2024-02-01 01:00:00"), tx_row(3, amount="ten")])
    written = ingest.write_transactions(raw, run_folder(spark, "ingest_once"))
    clean = ingest.ingested_transactions(spark, written.typed)
    assert sorted((r.id, r.hour, r.city) for r in clean.collect()) == [(1, 12, "Kelford"), (2, 1, "Kelford")]
    plan = indicators.card_day_counts(clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert [r.id for r in spark.read.parquet(written.quarantine).collect()] == [3]
