"""Threshold screening of cards.

Two families of rules exist.  The *screening rules* flag a card with more
than 15 payments on some day, more than 2,000 of positive spend on some day,
more than 5 distinct in-person cities over its history, or a failed-payment
rate above 5%.  The *report criteria* replace the history-wide city count by
more than 3 distinct cities on one day, and feed the card profiles and risk
levels.  All thresholds are strict and live in ``Thresholds``.

Everything is computed from one pass: transactions -> one row per card-day
-> one row per card, joined to the per-card city count; each rule is then a
boolean column of that card table, so the union of the rules is an OR and
not a four-way set union with four scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import pct, pct_units
from cardlens.functions.sql import TX_CTE, pct_sql, ratio_sql, units_sql
from cardlens.operators.indicators import card_city_counts, card_table, positive_amount
from cardlens.operators.prepare import one_per_id, transactions, unique_rows


@dataclass(frozen=True)
class Thresholds:
    """Strict thresholds of the screening rules and report criteria."""

    daily_count: float = 15
    daily_spend: float = 2000
    many_cities: float = 5
    error_ratio: float = 5
    daily_cities: float = 3


DEFAULT = Thresholds()
RULES = ("daily_count", "daily_spend", "many_cities", "error_ratio")


def screening_measures(tx: DataFrame) -> DataFrame:
    """One row per card: ``card_id, n_tx, max_day_tx, max_day_spend, n_cities, error_pct, error_units``.

    Rows with an unreadable date count toward the card's error rate but not
    toward any daily measure.
    """
    rows = unique_rows(tx, "card_id", "day", "amount", "is_error")
    days = rows.groupBy("card_id", "day").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum(positive_amount()).alias("spend"),
        F.count_if("is_error").alias("n_errors"),
    )
    has_day = F.col("day").isNotNull()
    cards = days.groupBy("card_id").agg(
        F.sum("n_tx").alias("n_tx"),
        F.sum("n_errors").alias("n_errors"),
        F.max(F.when(has_day, F.col("n_tx"))).alias("max_day_tx"),
        F.max(F.when(has_day, F.col("spend"))).alias("max_day_spend"),
    )
    return cards.join(card_city_counts(tx), "card_id", "left").select(
        "card_id",
        "n_tx",
        "max_day_tx",
        "max_day_spend",
        F.coalesce("n_cities", F.lit(0)).alias("n_cities"),
        pct("n_errors", "n_tx").alias("error_pct"),
        pct_units("n_errors", "n_tx").alias("error_units"),
    )


def _over(c: Column | str, threshold: float) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col > F.lit(threshold), F.lit(False))


def rule_flags(measures: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """The four screening rules as boolean columns, plus ``n_rules`` (0-4)."""
    flags = {
        "daily_count": _over("max_day_tx", th.daily_count),
        "daily_spend": _over("max_day_spend", th.daily_spend),
        "many_cities": _over("n_cities", th.many_cities),
        "error_ratio": _over("error_pct", th.error_ratio),
    }
    out = measures.select("card_id", *[c.alias(n) for n, c in flags.items()])
    n_rules = sum(F.col(n).cast("int") for n in RULES)
    return out.withColumn("n_rules", n_rules.cast("int"))


def screen_cards(tx: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Every card with its four rule flags and ``n_rules``."""
    return rule_flags(screening_measures(tx), th)


def rule_daily_count(tx: DataFrame, threshold: float = DEFAULT.daily_count) -> DataFrame:
    """Cards with some day of more than ``threshold`` rows."""
    rows = unique_rows(tx, "card_id", "day").where(F.col("day").isNotNull())
    days = rows.groupBy("card_id", "day").agg(F.count(F.lit(1)).alias("n_tx"))
    return days.where(F.col("n_tx") > threshold).select("card_id").distinct()


def rule_daily_spend(tx: DataFrame, threshold: float = DEFAULT.daily_spend) -> DataFrame:
    """Cards with some day whose positive amounts sum above ``threshold``."""
    rows = unique_rows(tx, "card_id", "day", "amount").where(F.col("day").isNotNull() & (F.col("amount") > 0))
    days = rows.groupBy("card_id", "day").agg(F.sum("amount").alias("spend"))
    return days.where(F.col("spend") > threshold).select("card_id").distinct()


def rule_many_cities(tx: DataFrame, threshold: float = DEFAULT.many_cities) -> DataFrame:
    """Cards with more than ``threshold`` distinct in-person cities over their history."""
    return card_city_counts(tx).where(F.col("n_cities") > threshold).select("card_id")


def rule_error_ratio(tx: DataFrame, threshold: float = DEFAULT.error_ratio) -> DataFrame:
    """Cards whose rounded failed-payment rate exceeds ``threshold`` percent."""
    rows = unique_rows(tx, "card_id", "is_error")
    cards = rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if("is_error").alias("n_errors")
    )
    return cards.where(pct("n_errors", "n_tx") > threshold).select("card_id")


def suspicious_cards(tx: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """``(card_id)`` of every card breaking at least one screening rule, each once."""
    return screen_cards(tx, th).where(F.col("n_rules") > 0).select("card_id")


def rule_counts(tx: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """``(rule, threshold, n_cards)``: four rows, cards caught by each rule."""
    flags = screen_cards(tx, th)
    counts = flags.agg(*[F.count_if(r).alias(r) for r in RULES])
    entries = [
        F.struct(F.lit(r).alias("rule"), F.lit(float(getattr(th, r))).alias("threshold"), F.col(r).alias("n_cards"))
        for r in RULES
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def suspicious_share(tx: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """``(n_suspicious, n_cards, pct)`` over the distinct cards of the input."""
    flags = screen_cards(tx, th)
    totals = flags.agg(
        F.count_if(F.col("n_rules") > 0).alias("n_suspicious"),
        F.count(F.lit(1)).alias("n_cards"),
    )
    return totals.withColumn("pct", pct("n_suspicious", "n_cards"))


# ---------------------------------------------------------------- sampling

def sample_key(id_col: Column | str, seed: int = 0) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<id>')`` as an unsigned 32-bit number."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), i.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def repeatable_sample(raw: DataFrame, fraction: float = 0.3, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Keep each transaction with probability ``fraction``, decided by a hash of its id.

    The choice depends only on ``(seed, id)``, so it is the same on every
    engine, partitioning and row order, and a larger fraction keeps a
    superset.  The filter runs before the copy-removal shuffle, so only the
    kept share of the table is shuffled.
    """
    kept = raw.where(sample_key(id_col, seed) < F.lit(float(fraction) * 2**32))
    return one_per_id(kept, id_col)


def sample_screening(raw: DataFrame, fraction: float = 0.3, seed: int = 0, th: Thresholds = DEFAULT) -> DataFrame:
    """``(card_id)`` breaking a screening rule on a repeatable sample, thresholds unscaled."""
    return suspicious_cards(transactions(repeatable_sample(raw, fraction, seed)), th)


# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = (
    "card_id", "n_tx", "total_amount", "avg_amount", "active_days", "n_cities", "n_errors",
    "tx_per_day", "error_pct", "max_day_tx", "max_day_spend", "max_day_cities",
)
CRITERIA = ("flag_daily_count", "flag_daily_cities", "flag_daily_spend", "flag_error_rate")


def card_profile(tx: DataFrame) -> DataFrame:
    """One behavioural profile row per card (see ``PROFILE_COLUMNS``)."""
    return card_table(tx).select(*PROFILE_COLUMNS)


def report_flags(profiles: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Add the four report criteria and ``n_criteria`` to card profiles."""
    flags = {
        "flag_daily_count": _over("max_day_tx", th.daily_count),
        "flag_daily_cities": _over("max_day_cities", th.daily_cities),
        "flag_daily_spend": _over("max_day_spend", th.daily_spend),
        "flag_error_rate": _over("error_pct", th.error_ratio),
    }
    out = profiles.withColumns(flags)
    return out.withColumn("n_criteria", sum(F.col(c).cast("int") for c in CRITERIA).cast("int"))


def suspicious_card_profiles(tx: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Card profiles with the four report criteria, cards meeting at least one."""
    flagged = report_flags(card_profile(tx), th)
    return flagged.where(F.col("n_criteria") > 0)


RISK_LEVELS = {1: ("low", "watch"), 2: ("moderate", "closer watch"), 3: ("high", "investigate"), 4: ("very high", "block")}


def risk_levels(flagged: DataFrame, priority_from: int = 3) -> DataFrame:
    """Add ``risk_level``, ``action`` and ``is_priority`` from ``n_criteria``."""
    level = F.lit(None).cast("string")
    action = F.lit(None).cast("string")
    for n, (lv, act) in sorted(RISK_LEVELS.items(), reverse=True):
        level = F.when(F.col("n_criteria") == n, F.lit(lv)).otherwise(level)
        action = F.when(F.col("n_criteria") == n, F.lit(act)).otherwise(action)
    return flagged.withColumns(
        {"risk_level": level, "action": action, "is_priority": F.col("n_criteria") >= priority_from}
    )


def card_risk_levels(tx: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """``(card_id, n_criteria, risk_level, action, is_priority)`` for each suspicious card."""
    return risk_levels(suspicious_card_profiles(tx, th)).select(
        "card_id", "n_criteria", "risk_level", "action", "is_priority"
    )


# ---------------------------------------------------------------- reference SQL

_CARD_MEASURES_SQL = f"""WITH {TX_CTE},
d AS (SELECT card_id, day, count(*) AS n, sum(amount) FILTER (WHERE amount > 0) AS spend
      FROM tx WHERE day IS NOT NULL GROUP BY card_id, day),
dm AS (SELECT card_id, max(n) AS max_day_tx, max(spend) AS max_day_spend FROM d GROUP BY card_id),
ci AS (SELECT card_id, count(DISTINCT city) AS n_cities FROM tx WHERE city IS NOT NULL GROUP BY card_id),
er AS (SELECT card_id, {units_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS u FROM tx GROUP BY card_id),
m AS (
  SELECT er.card_id,
         coalesce(dm.max_day_tx > 15, false) AS daily_count,
         coalesce(dm.max_day_spend > 2000, false) AS daily_spend,
         coalesce(ci.n_cities > 5, false) AS many_cities,
         coalesce(er.u > 500, false) AS error_ratio
  FROM er LEFT JOIN dm USING (card_id) LEFT JOIN ci USING (card_id)
)"""

SUSPICIOUS_CARDS_SQL = _CARD_MEASURES_SQL + """
SELECT card_id FROM m WHERE daily_count OR daily_spend OR many_cities OR error_ratio"""

RULE_COUNTS_SQL = _CARD_MEASURES_SQL + """
SELECT 'daily_count' AS rule, 15.0::DOUBLE AS threshold, count(*) FILTER (WHERE daily_count) AS n_cards FROM m
UNION ALL SELECT 'daily_spend', 2000.0::DOUBLE, count(*) FILTER (WHERE daily_spend) FROM m
UNION ALL SELECT 'many_cities', 5.0::DOUBLE, count(*) FILTER (WHERE many_cities) FROM m
UNION ALL SELECT 'error_ratio', 5.0::DOUBLE, count(*) FILTER (WHERE error_ratio) FROM m"""

SUSPICIOUS_SHARE_SQL = _CARD_MEASURES_SQL + f"""
, s AS (SELECT count(*) FILTER (WHERE daily_count OR daily_spend OR many_cities OR error_ratio) AS n_suspicious,
              count(*) AS n_cards FROM m)
SELECT n_suspicious, n_cards, {pct_sql('n_suspicious', 'n_cards')} AS pct FROM s"""

RULE_DAILY_COUNT_SQL = f"""WITH {TX_CTE}
SELECT DISTINCT card_id FROM (SELECT card_id, day, count(*) AS n FROM tx WHERE day IS NOT NULL GROUP BY card_id, day)
WHERE n > 15"""

RULE_DAILY_SPEND_SQL = f"""WITH {TX_CTE}
SELECT DISTINCT card_id FROM (SELECT card_id, day, sum(amount) AS s FROM tx
  WHERE day IS NOT NULL AND amount > 0 GROUP BY card_id, day) WHERE s > 2000"""

RULE_MANY_CITIES_SQL = f"""WITH {TX_CTE}
SELECT card_id FROM tx WHERE city IS NOT NULL GROUP BY card_id HAVING count(DISTINCT city) > 5"""

RULE_ERROR_RATIO_SQL = f"""WITH {TX_CTE}
SELECT card_id FROM tx GROUP BY card_id
HAVING {units_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} > 500"""

_PROFILE_SQL = f"""WITH {TX_CTE},
d AS (SELECT card_id, day, count(*) AS n, sum(amount) FILTER (WHERE amount > 0) AS spend,
             count(DISTINCT city) AS nc
      FROM tx WHERE day IS NOT NULL GROUP BY card_id, day),
dm AS (SELECT card_id, max(n) AS max_day_tx, CAST(max(spend) AS DECIMAL(18,2)) AS max_day_spend,
              max(nc) FILTER (WHERE nc > 0) AS max_day_cities FROM d GROUP BY card_id),
c AS (SELECT card_id, count(*) AS n_tx, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
             CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
             count(DISTINCT day) AS active_days, count(DISTINCT city) AS n_cities,
             count(*) FILTER (WHERE is_error) AS n_errors
      FROM tx GROUP BY card_id),
p AS (
  SELECT c.card_id, n_tx, total_amount, avg_amount, active_days, n_cities, n_errors,
         {ratio_sql('n_tx', 'active_days')} AS tx_per_day,
         {pct_sql('n_errors', 'n_tx')} AS error_pct,
         max_day_tx, max_day_spend, max_day_cities
  FROM c LEFT JOIN dm USING (card_id)
),
f AS (
  SELECT *, coalesce(max_day_tx > 15, false) AS flag_daily_count,
            coalesce(max_day_cities > 3, false) AS flag_daily_cities,
            coalesce(max_day_spend > 2000, false) AS flag_daily_spend,
            coalesce(error_pct > 5, false) AS flag_error_rate
  FROM p
),
g AS (
  SELECT *, CAST(flag_daily_count AS INTEGER) + CAST(flag_daily_cities AS INTEGER)
          + CAST(flag_daily_spend AS INTEGER) + CAST(flag_error_rate AS INTEGER) AS n_criteria
  FROM f
)"""

CARD_PROFILE_SQL = _PROFILE_SQL + """
SELECT card_id, n_tx, total_amount, avg_amount, active_days, n_cities, n_errors, tx_per_day, error_pct,
       max_day_tx, max_day_spend, max_day_cities FROM g"""

SUSPICIOUS_CARD_PROFILES_SQL = _PROFILE_SQL + """
SELECT card_id, n_tx, total_amount, avg_amount, active_days, n_cities, n_errors, tx_per_day, error_pct,
       max_day_tx, max_day_spend, max_day_cities, flag_daily_count, flag_daily_cities, flag_daily_spend,
       flag_error_rate, n_criteria FROM g WHERE n_criteria > 0"""

CARD_RISK_LEVELS_SQL = _PROFILE_SQL + """
SELECT card_id, n_criteria,
       CASE n_criteria WHEN 1 THEN 'low' WHEN 2 THEN 'moderate' WHEN 3 THEN 'high' ELSE 'very high' END AS risk_level,
       CASE n_criteria WHEN 1 THEN 'watch' WHEN 2 THEN 'closer watch' WHEN 3 THEN 'investigate' ELSE 'block' END AS action,
       n_criteria >= 3 AS is_priority
FROM g WHERE n_criteria > 0"""

_SAMPLE_CTE = """s AS (
  SELECT DISTINCT * FROM card_txns
  WHERE CAST(('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.3 * 4294967296.0
)"""

REPEATABLE_SAMPLE_SQL = "WITH " + _SAMPLE_CTE + "\nSELECT * FROM s"

SAMPLE_SCREENING_SQL = SUSPICIOUS_CARDS_SQL.replace("FROM card_txns", "FROM s").replace(
    "WITH tx0 AS", "WITH " + _SAMPLE_CTE + ",\ntx0 AS", 1
)
