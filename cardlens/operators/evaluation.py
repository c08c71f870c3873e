"""Evaluation of the screening rules against fraud labels.

Labels are one per transaction id; transactions without a label are
unknown and never counted as fraud or as clean.  A card is evaluated when
it has at least one labelled transaction and is fraudulent when any of them
is fraud.  Labels join transactions on the unique id, a join that spreads
evenly however skewed the cards are; everything after it is per card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import money, pct, round_ratio, yes_no
from cardlens.functions.quantiles import with_running_totals
from cardlens.functions.sql import CATEGORY_CTE, TX_CTE, pct_sql, ratio_sql, units_sql
from cardlens.operators.categories import with_category
from cardlens.operators.indicators import card_table
from cardlens.operators.prepare import spread_by, unique_rows
from cardlens.operators.screening import DEFAULT, RULES, Thresholds, report_flags, screen_cards, screening_measures
from cardlens.plans.storage import written_once

# Thresholds tried per rule when refining the screening rules.
SWEEP_GRID = {
    "daily_count": (5, 10, 15, 20, 25, 30),
    "daily_spend": (500, 1000, 2000, 3000, 5000),
    "many_cities": (3, 5, 8, 12, 20),
    "error_ratio": (2, 5, 10, 15, 20),
}
SWEEP_MEASURE = {
    "daily_count": "max_day_tx",
    "daily_spend": "max_day_spend",
    "many_cities": "n_cities",
    "error_ratio": "error_pct",
}


def fraud_labels(raw_labels: DataFrame) -> DataFrame:
    """``(id, is_fraud)``, one row per labelled transaction; unknown targets give null.

    Labels are shuffled before repeats are dropped: a task that reads a file
    would otherwise hold all of its ids in memory, and hardly any repeats there.
    """
    labels = raw_labels.select(F.col("transaction_id").alias("id"), yes_no("target").alias("is_fraud"))
    return spread_by(labels, "id").dropDuplicates(["id"])


def card_label_counts(tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(card_id, n_labelled, n_fraud)`` for cards with at least one labelled transaction."""
    rows = unique_rows(tx, "card_id").join(fraud_labels(raw_labels), "id")
    return rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("n_fraud"),
    )


def label_suspicious_cards(tx: DataFrame, raw_labels: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """``(card_id, n_criteria, n_labelled, n_fraud)`` for cards meeting a report criterion."""
    flagged = report_flags(card_table(tx), th).where(F.col("n_criteria") > 0).select("card_id", "n_criteria")
    labelled = card_label_counts(tx, raw_labels)
    out = flagged.join(labelled, "card_id", "left")
    return out.select(
        "card_id",
        "n_criteria",
        F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"),
        F.coalesce("n_fraud", F.lit(0)).alias("n_fraud"),
    )


def _evaluated(cards: DataFrame, tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """Cards having a labelled transaction, with ``is_fraud_card``."""
    labelled = card_label_counts(tx, raw_labels).select("card_id", (F.col("n_fraud") > 0).alias("is_fraud_card"))
    return cards.join(labelled, "card_id")


def rule_evaluation(tx: DataFrame, raw_labels: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """``(rule, tp, fp, fn, tn, recall, precision)`` per screening rule and for ``any``."""
    flags = screen_cards(tx, th).withColumn("any", F.col("n_rules") > 0)
    cards = _evaluated(flags, tx, raw_labels)
    names = (*RULES, "any")
    fraud = F.col("is_fraud_card")
    aggs = []
    for r in names:
        hit = F.col(r)
        aggs += [
            F.count_if(hit & fraud).alias(f"{r}__tp"),
            F.count_if(hit & ~fraud).alias(f"{r}__fp"),
            F.count_if(~hit & fraud).alias(f"{r}__fn"),
            F.count_if(~hit & ~fraud).alias(f"{r}__tn"),
        ]
    counts = cards.agg(*aggs)
    entries = [
        F.struct(
            F.lit(r).alias("rule"),
            *[F.col(f"{r}__{m}").alias(m) for m in ("tp", "fp", "fn", "tn")],
        )
        for r in names
    ]
    rows = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return rows.select(
        "rule", "tp", "fp", "fn", "tn",
        round_ratio("tp", F.col("tp") + F.col("fn"), 4).alias("recall"),
        round_ratio("tp", F.col("tp") + F.col("fp"), 4).alias("precision"),
    )


def threshold_sweep(tx: DataFrame, raw_labels: DataFrame, grid: dict = SWEEP_GRID) -> DataFrame:
    """``(rule, threshold, tp, fp, fn, f1, is_best)`` for every grid threshold.

    All thresholds are evaluated in one aggregate over the evaluated cards
    (conditional counts), so the grid never multiplies the card table.
    """
    cards = _evaluated(screening_measures(tx), tx, raw_labels)
    fraud = F.col("is_fraud_card")
    aggs, entries = [], []
    for rule, values in grid.items():
        measure = F.col(SWEEP_MEASURE[rule])
        for i, t in enumerate(values):
            hit = F.coalesce(measure > F.lit(t), F.lit(False))
            key = f"{rule}__{i}"
            aggs += [
                F.count_if(hit & fraud).alias(f"{key}__tp"),
                F.count_if(hit & ~fraud).alias(f"{key}__fp"),
                F.count_if(~hit & fraud).alias(f"{key}__fn"),
            ]
            entries.append(
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"{key}__tp").alias("tp"),
                    F.col(f"{key}__fp").alias("fp"),
                    F.col(f"{key}__fn").alias("fn"),
                )
            )
    counts = cards.agg(*aggs)
    rows = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    f1 = round_ratio(F.col("tp") * 2, F.col("tp") * 2 + F.col("fp") + F.col("fn"), 4)
    scored = rows.withColumn("f1", f1)
    # at most one row per grid value: the window is bounded by the grid
    best = Window.partitionBy("rule").orderBy(F.col("f1").desc_nulls_last(), "threshold")
    return scored.withColumn("is_best", (F.row_number().over(best) == 1) & F.col("f1").isNotNull())


POWER_INDICATORS = ("day_count", "day_cities", "day_spend", "error_ratio")


def judged_indicators(tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(indicator, value, n_fraud, n_clean)``: labelled transactions per observed value of four indicators.

    The indicators describe a transaction's card-day or card as a whole.  An
    unknown target counts as clean.
    """
    labels = fraud_labels(raw_labels).select("id", F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"))
    rows = unique_rows(tx, "card_id", "day", "city", "amount", "is_error").where(F.col("day").isNotNull()).join(labels, "id", "left")
    counted = ("n_tx", "n_errors", "spend", "n_fraud", "n_clean")
    per_city = rows.groupBy("card_id", "day", "city").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if("is_error").alias("n_errors"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("spend"),
        F.count_if("is_fraud").alias("n_fraud"), F.count_if(~F.col("is_fraud")).alias("n_clean"),
    )
    days = per_city.groupBy("card_id", "day").agg(*[F.sum(c).alias(c) for c in counted], F.count("city").alias("n_cities"))
    days = written_once(days, "judged_card_days")
    cards = days.groupBy("card_id").agg(pct(F.sum("n_errors"), F.sum("n_tx")).alias("error_pct"))
    values = (F.col("n_tx"), F.col("n_cities"), F.coalesce("spend", F.lit(0)), F.col("error_pct"))
    pairs = [F.struct(F.lit(n).alias("indicator"), v.cast("double").alias("value")) for n, v in zip(POWER_INDICATORS, values, strict=True)]
    judged = days.where("n_fraud + n_clean > 0").join(cards, "card_id").select(F.inline(F.array(*pairs)), "n_fraud", "n_clean")
    return judged.groupBy("indicator", "value").agg(F.sum("n_fraud").alias("n_fraud"), F.sum("n_clean").alias("n_clean"))


def indicator_power(tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(indicator, n_fraud, n_clean, auc, best_threshold, recall, precision)``: how well four indicators tell fraud from clean.

    ``auc`` is the share of (fraud, clean) pairs in which the fraud has the
    higher value, equal ones counting half.  ``best_threshold`` is the
    observed value above which flagging gives the highest F1, of equal ones
    the lowest.  Every observed value is tried.
    """
    below = with_running_totals(written_once(judged_indicators(tx, raw_labels), "judged_values"), "indicator", "value", "n_fraud", "n_clean")
    totals = below.groupBy("indicator").agg(F.sum("n_fraud").alias("fraud"), F.sum("n_clean").alias("clean"))
    missed = F.col("n_fraud_below") + F.col("n_fraud")
    hit, false_alarms = F.col("fraud") - missed, F.col("clean") - F.col("n_clean_below") - F.col("n_clean")
    tried = below.join(F.broadcast(totals), "indicator").select("*", hit.alias("tp"), false_alarms.alias("fp"))
    f1 = F.try_divide(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("fraud"))
    won = F.col("n_fraud").cast("decimal(38,0)") * (2 * F.col("n_clean_below") + F.col("n_clean"))
    best = F.max_by(F.struct("value", "tp", "fp"), F.struct(f1, -F.col("value")))
    found = tried.groupBy("indicator", "fraud", "clean").agg(F.sum(won).alias("won"), best.alias("best"))
    names = tx.sparkSession.createDataFrame([(n,) for n in POWER_INDICATORS], "indicator string")
    some, zero = F.col("fraud") > 0, F.lit(0).cast("long")
    return names.join(found, "indicator", "left").select(
        "indicator", F.coalesce("fraud", zero).alias("n_fraud"), F.coalesce("clean", zero).alias("n_clean"),
        round_ratio("won", 2 * F.col("fraud").cast("decimal(38,0)") * F.col("clean"), 4).alias("auc"),
        F.when(some, F.col("best.value")).alias("best_threshold"),
        F.when(some, round_ratio("best.tp", "fraud", 4)).alias("recall"),
        F.when(some, round_ratio("best.tp", F.col("best.tp") + F.col("best.fp"), 4)).alias("precision"),
    )


def category_fraud_rate(tx: DataFrame, codes_raw: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(merchant_category, n_labelled, n_fraud, fraud_pct)`` over labelled transactions."""
    rows = unique_rows(tx, "mcc").join(fraud_labels(raw_labels), "id")
    rows = with_category(rows, codes_raw)
    out = rows.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("n_fraud"),
    )
    return out.withColumn("fraud_pct", round_ratio("n_fraud", "n_labelled", 2, 100))


def fraud_rate_by(tx: DataFrame, raw_labels: DataFrame, key: str) -> DataFrame:
    """``(key, n_labelled, n_fraud, fraud_pct)`` over labelled transactions, per value of ``key``."""
    rows = unique_rows(tx, key).join(fraud_labels(raw_labels), "id")
    out = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("n_fraud"),
    )
    return out.withColumn("fraud_pct", round_ratio("n_fraud", "n_labelled", 2, 100))


def fraud_rate_by_hour(tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(hour, n_labelled, n_fraud, fraud_pct)``: whether night hours really carry more fraud."""
    return fraud_rate_by(tx, raw_labels, "hour")


def fraud_rate_by_channel(tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(use_chip, n_labelled, n_fraud, fraud_pct)``: fraud rate of chip, swipe and online payments."""
    return fraud_rate_by(tx, raw_labels, "use_chip")


def merchant_risk(tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(merchant_id, n_tx, n_errors, error_pct, n_labelled, n_fraud, fraud_pct)`` for every merchant.

    One pass: the transactions (one row per id) are left-joined to the labels
    on the id, then aggregated per merchant with map-side partial
    aggregation, so even the busiest merchant reaches the shuffle as one row
    per task.
    """
    labels = fraud_labels(raw_labels).withColumn("labelled", F.lit(True))  # also where the target is unknown
    rows = unique_rows(tx, "merchant_id", "is_error").join(labels, "id", "left")
    out = rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if("is_error").alias("n_errors"),
        F.count("labelled").alias("n_labelled"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("n_fraud"),
    )
    return out.select(
        "merchant_id", "n_tx", "n_errors", round_ratio("n_errors", "n_tx", 2, 100).alias("error_pct"),
        "n_labelled", "n_fraud", round_ratio("n_fraud", "n_labelled", 2, 100).alias("fraud_pct"),
    )


def suspicious_card_context(
    tx: DataFrame, cards_raw: DataFrame, holders_raw: DataFrame, th: Thresholds = DEFAULT
) -> DataFrame:
    """Suspicious cards (report criteria) with their card and holder attributes; no card dropped."""
    flagged = report_flags(card_table(tx), th).where(F.col("n_criteria") > 0).select("card_id", "n_criteria")
    cards = cards_raw.select(
        F.col("id").alias("card_id"),
        "client_id",
        "card_type",
        yes_no("has_chip").alias("has_chip"),
        yes_no("card_on_dark_web").alias("card_on_dark_web"),
        money("credit_limit", "double").alias("credit_limit"),
    ).dropDuplicates(["card_id"])
    holders = holders_raw.select(
        F.col("id").alias("client_id"),
        money("yearly_income", "double").alias("yearly_income"),
        "credit_score",
    ).dropDuplicates(["client_id"])
    return flagged.join(cards, "card_id", "left").join(holders, "client_id", "left").select(
        "card_id", "n_criteria", "client_id", "card_type", "has_chip", "card_on_dark_web",
        "credit_limit", "yearly_income", "credit_score",
    )


# ---------------------------------------------------------------- reference SQL

_LABELS_CTE = """lab AS (
  SELECT DISTINCT transaction_id AS id,
         CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
  FROM fraud_labels
),
cl AS (SELECT tx.card_id, count(*) AS n_labelled, count(*) FILTER (WHERE lab.is_fraud) AS n_fraud
       FROM tx JOIN lab ON tx.id = lab.id GROUP BY tx.card_id)"""

_REPORT_CTE = f"""d AS (SELECT card_id, day, count(*) AS n, sum(amount) FILTER (WHERE amount > 0) AS spend,
             count(DISTINCT city) AS nc FROM tx WHERE day IS NOT NULL GROUP BY card_id, day),
dm AS (SELECT card_id, max(n) AS mt, max(spend) AS ms, max(nc) AS mc FROM d GROUP BY card_id),
er AS (SELECT card_id, {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS e FROM tx GROUP BY card_id),
rf AS (SELECT er.card_id,
         CAST(coalesce(mt > 15, false) AS INTEGER) + CAST(coalesce(mc > 3, false) AS INTEGER)
       + CAST(coalesce(ms > 2000, false) AS INTEGER) + CAST(coalesce(e > 5, false) AS INTEGER) AS n_criteria
       FROM er LEFT JOIN dm USING (card_id))"""

LABEL_SUSPICIOUS_CARDS_SQL = f"""WITH {TX_CTE}, {_LABELS_CTE}, {_REPORT_CTE}
SELECT rf.card_id, rf.n_criteria, coalesce(cl.n_labelled, 0) AS n_labelled, coalesce(cl.n_fraud, 0) AS n_fraud
FROM rf LEFT JOIN cl USING (card_id) WHERE rf.n_criteria > 0"""

_SCREEN_CTE = f"""d AS (SELECT card_id, day, count(*) AS n, sum(amount) FILTER (WHERE amount > 0) AS spend
      FROM tx WHERE day IS NOT NULL GROUP BY card_id, day),
dm AS (SELECT card_id, max(n) AS mt, max(spend) AS ms FROM d GROUP BY card_id),
ci AS (SELECT card_id, count(DISTINCT city) AS nc FROM tx WHERE city IS NOT NULL GROUP BY card_id),
er AS (SELECT card_id, {units_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS u FROM tx GROUP BY card_id),
m AS (SELECT er.card_id, dm.mt, dm.ms, coalesce(ci.nc, 0) AS nc, CAST(er.u AS DOUBLE) / 100 AS e,
             cl.n_fraud > 0 AS f
      FROM er LEFT JOIN dm USING (card_id) LEFT JOIN ci USING (card_id) JOIN cl USING (card_id))"""

RULE_EVALUATION_SQL = f"""WITH {TX_CTE}, {_LABELS_CTE}, {_SCREEN_CTE},
h AS (SELECT f, coalesce(mt > 15, false) AS daily_count, coalesce(ms > 2000, false) AS daily_spend,
             coalesce(nc > 5, false) AS many_cities, coalesce(e > 5, false) AS error_ratio FROM m),
h2 AS (SELECT *, daily_count OR daily_spend OR many_cities OR error_ratio AS "any" FROM h),
u AS (UNPIVOT h2 ON daily_count, daily_spend, many_cities, error_ratio, "any" INTO NAME rule VALUE hit),
c AS (SELECT rule, count(*) FILTER (WHERE hit AND f) AS tp, count(*) FILTER (WHERE hit AND NOT f) AS fp,
             count(*) FILTER (WHERE NOT hit AND f) AS fn, count(*) FILTER (WHERE NOT hit AND NOT f) AS tn FROM u GROUP BY rule)
SELECT rule, tp, fp, fn, tn, {ratio_sql('tp', 'tp + fn', 4)} AS recall, {ratio_sql('tp', 'tp + fp', 4)} AS precision FROM c"""

THRESHOLD_SWEEP_SQL = f"""WITH {TX_CTE}, {_LABELS_CTE}, {_SCREEN_CTE},
g(rule, threshold) AS (VALUES ('daily_count', 5.0), ('daily_count', 10.0), ('daily_count', 15.0), ('daily_count', 20.0),
  ('daily_count', 25.0), ('daily_count', 30.0), ('daily_spend', 500.0), ('daily_spend', 1000.0), ('daily_spend', 2000.0),
  ('daily_spend', 3000.0), ('daily_spend', 5000.0), ('many_cities', 3.0), ('many_cities', 5.0), ('many_cities', 8.0),
  ('many_cities', 12.0), ('many_cities', 20.0), ('error_ratio', 2.0), ('error_ratio', 5.0), ('error_ratio', 10.0),
  ('error_ratio', 15.0), ('error_ratio', 20.0)),
x AS (SELECT g.rule, CAST(g.threshold AS DOUBLE) AS threshold, m.f,
             coalesce(CASE g.rule WHEN 'daily_count' THEN m.mt > g.threshold WHEN 'daily_spend' THEN m.ms > g.threshold
                                  WHEN 'many_cities' THEN m.nc > g.threshold ELSE m.e > g.threshold END, false) AS hit
      FROM g, m),
c AS (SELECT rule, threshold, count(*) FILTER (WHERE hit AND f) AS tp, count(*) FILTER (WHERE hit AND NOT f) AS fp,
             count(*) FILTER (WHERE NOT hit AND f) AS fn FROM x GROUP BY rule, threshold),
s AS (SELECT *, {ratio_sql('2 * tp', '2 * tp + fp + fn', 4)} AS f1 FROM c)
SELECT rule, threshold, tp, fp, fn, f1,
       row_number() OVER (PARTITION BY rule ORDER BY f1 DESC NULLS LAST, threshold) = 1 AND f1 IS NOT NULL AS is_best
FROM s"""

CATEGORY_FRAUD_RATE_SQL = f"""WITH {TX_CTE}, {_LABELS_CTE}, {CATEGORY_CTE},
c AS (SELECT codes.merchant_category, count(*) AS n_labelled, count(*) FILTER (WHERE lab.is_fraud) AS n_fraud
      FROM tx JOIN lab ON tx.id = lab.id LEFT JOIN codes ON tx.mcc = codes.mcc_code GROUP BY 1)
SELECT merchant_category, n_labelled, n_fraud, {pct_sql('n_fraud', 'n_labelled')} AS fraud_pct FROM c"""

SUSPICIOUS_CARD_CONTEXT_SQL = f"""WITH {TX_CTE}, {_REPORT_CTE}
SELECT rf.card_id, rf.n_criteria, a.client_id, a.card_type,
       CASE lower(trim(a.has_chip)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_chip,
       CASE lower(trim(a.card_on_dark_web)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS card_on_dark_web,
       TRY_CAST(replace(a.credit_limit, '$', '') AS DOUBLE) AS credit_limit,
       TRY_CAST(replace(h.yearly_income, '$', '') AS DOUBLE) AS yearly_income, h.credit_score
FROM rf LEFT JOIN card_accounts a ON a.id = rf.card_id LEFT JOIN card_holders h ON h.id = a.client_id
WHERE rf.n_criteria > 0"""

FRAUD_RATE_BY_HOUR_SQL = f"""WITH {TX_CTE}, {_LABELS_CTE},
c AS (SELECT tx.hour, count(*) AS n_labelled, count(*) FILTER (WHERE lab.is_fraud) AS n_fraud
      FROM tx JOIN lab ON tx.id = lab.id GROUP BY tx.hour)
SELECT hour, n_labelled, n_fraud, {pct_sql('n_fraud', 'n_labelled')} AS fraud_pct FROM c"""

FRAUD_RATE_BY_CHANNEL_SQL = f"""WITH {TX_CTE}, {_LABELS_CTE},
c AS (SELECT tx.use_chip, count(*) AS n_labelled, count(*) FILTER (WHERE lab.is_fraud) AS n_fraud
      FROM tx JOIN lab ON tx.id = lab.id GROUP BY tx.use_chip)
SELECT use_chip, n_labelled, n_fraud, {pct_sql('n_fraud', 'n_labelled')} AS fraud_pct FROM c"""

MERCHANT_RISK_SQL = f"""WITH {TX_CTE}, {_LABELS_CTE},
c AS (SELECT tx.merchant_id, count(*) AS n_tx, count(*) FILTER (WHERE is_error) AS n_errors,
             count(lab.id) AS n_labelled, count(*) FILTER (WHERE lab.is_fraud) AS n_fraud
      FROM tx LEFT JOIN lab ON tx.id = lab.id GROUP BY tx.merchant_id)
SELECT merchant_id, n_tx, n_errors, {pct_sql('n_errors', 'n_tx')} AS error_pct,
       n_labelled, n_fraud, {pct_sql('n_fraud', 'n_labelled')} AS fraud_pct FROM c"""

INDICATOR_POWER_SQL = f"""WITH {TX_CTE},
l AS (SELECT transaction_id AS id, bool_or(lower(trim(target)) = 'yes') AS is_fraud FROM fraud_labels GROUP BY 1),
t AS (SELECT * FROM tx WHERE day IS NOT NULL),
d AS (SELECT card_id, day, count(*) AS n, count(DISTINCT city) AS c, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS s FROM t GROUP BY card_id, day),
e AS (SELECT card_id, {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS p FROM t GROUP BY card_id),
j AS (SELECT l.is_fraud, d.n, d.c, d.s, e.p FROM t JOIN l USING (id) JOIN d ON d.card_id = t.card_id AND d.day = t.day JOIN e ON e.card_id = t.card_id),
v AS (SELECT 'day_count' AS indicator, CAST(n AS DOUBLE) AS value, is_fraud FROM j UNION ALL SELECT 'day_cities', c, is_fraud FROM j
      UNION ALL SELECT 'day_spend', s, is_fraud FROM j UNION ALL SELECT 'error_ratio', p, is_fraud FROM j),
g AS (SELECT indicator, value, count(*) FILTER (WHERE is_fraud) AS f, count(*) FILTER (WHERE NOT is_fraud) AS c FROM v GROUP BY 1, 2),
r AS (SELECT *, sum(f) OVER w AS f_upto, sum(c) OVER w AS c_upto, sum(f) OVER a AS fs, sum(c) OVER a AS cs FROM g
      WINDOW w AS (PARTITION BY indicator ORDER BY value), a AS (PARTITION BY indicator)),
b AS (SELECT *, fs - f_upto AS tp, cs - c_upto AS fp,
             row_number() OVER (PARTITION BY indicator ORDER BY (fs - f_upto) / (fs - f_upto + cs - c_upto + fs) DESC, value) AS k FROM r),
s AS (SELECT indicator, max(fs) AS fs, max(cs) AS cs, sum(f * (2 * (c_upto - c) + c)) AS won, max(value) FILTER (WHERE k = 1) AS value,
             max(tp) FILTER (WHERE k = 1) AS tp, max(fp) FILTER (WHERE k = 1) AS fp FROM b GROUP BY indicator)
SELECT i.indicator, CAST(coalesce(fs, 0) AS BIGINT) AS n_fraud, CAST(coalesce(cs, 0) AS BIGINT) AS n_clean, {ratio_sql('won', '(2 * fs * cs)', 4)} AS auc,
       CASE WHEN fs > 0 THEN value END AS best_threshold, CASE WHEN fs > 0 THEN {ratio_sql('tp', 'fs', 4)} END AS recall,
       CASE WHEN fs > 0 THEN {ratio_sql('tp', '(tp + fp)', 4)} END AS precision
FROM (VALUES ('day_count'), ('day_cities'), ('day_spend'), ('error_ratio')) i(indicator) LEFT JOIN s ON s.indicator = i.indicator"""
