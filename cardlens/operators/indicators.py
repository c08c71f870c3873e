"""Per-card and per-card-day behavioural indicators.

Every function takes the canonical transactions of ``prepare.transactions``
(copies still present) and returns a lazy DataFrame.  Row counts and sums
first keep one row per id (``unique_rows``); distinct-city measures skip that
shuffle because a copy never adds a city.

Aggregations run with partial (map-side) aggregation, so a card that makes
a large share of all payments reaches the shuffle as one partial row per
task instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import pct, pct_units, round_ratio
from cardlens.functions.quantiles import grouped_exact_percentiles
from cardlens.functions.sql import TX_CTE, pct_sql, ratio_sql, units_sql
from cardlens.operators.prepare import unique_rows
from cardlens.plans.storage import written_once


def is_positive() -> Column:
    """True when the amount is above 0 (refunds, zeros and nulls excluded)."""
    return F.col("amount") > 0


def positive_amount() -> Column:
    """The amount when above 0, else null."""
    return F.when(is_positive(), F.col("amount"))


def card_day_counts(tx: DataFrame) -> DataFrame:
    """``(card_id, day, n_tx)``: rows per card and calendar day; idle days absent."""
    rows = unique_rows(tx, "card_id", "day").where(F.col("day").isNotNull())
    return rows.groupBy("card_id", "day").agg(F.count(F.lit(1)).alias("n_tx"))


def card_day_count_stats(tx: DataFrame) -> DataFrame:
    """``(mean, max)`` of rows per active card-day; mean rounded half-up to cents."""
    days = card_day_counts(tx)
    return days.agg(
        round_ratio(F.sum("n_tx"), F.count(F.lit(1)), 2).alias("mean"),
        F.max("n_tx").alias("max"),
    )


def card_day_spend(tx: DataFrame) -> DataFrame:
    """``(card_id, day, spend)``: exact sum of positive amounts; days without any absent."""
    rows = unique_rows(tx, "card_id", "day", "amount").where(F.col("day").isNotNull() & is_positive())
    return rows.groupBy("card_id", "day").agg(F.sum("amount").cast("decimal(18,2)").alias("spend"))


def card_day_spend_stats(tx: DataFrame) -> DataFrame:
    """``(mean, max)`` of positive daily spend over card-days having any."""
    days = card_day_spend(tx)
    cents = (F.col("spend") * 100).cast("long")
    return days.agg(
        round_ratio(F.sum(cents), F.count(F.lit(1)) * 100, 2).alias("mean"),
        F.max("spend").cast("double").alias("max"),
    )


def card_city_counts(tx: DataFrame) -> DataFrame:
    """``(card_id, n_cities)``: exact distinct in-person cities over the whole history."""
    return (
        tx.where(F.col("city").isNotNull())
        .groupBy("card_id")
        .agg(F.count_distinct("city").alias("n_cities"))
    )


def card_city_counts_approx(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``(card_id, n_cities)`` estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    return (
        tx.where(F.col("city").isNotNull())
        .groupBy("card_id")
        .agg(F.greatest(F.approx_count_distinct("city", rsd), F.lit(1)).cast("long").alias("n_cities"))
    )


def card_city_stats(tx: DataFrame) -> DataFrame:
    """``(mean, max)`` of exact distinct in-person cities per card."""
    cards = card_city_counts(tx)
    return cards.agg(
        round_ratio(F.sum("n_cities"), F.count(F.lit(1)), 2).alias("mean"),
        F.max("n_cities").alias("max"),
    )


def error_counts(tx: DataFrame, key: str) -> DataFrame:
    """``(key, n_tx, n_errors, error_pct)`` for every value of ``key`` (card_id or client_id)."""
    rows = unique_rows(tx, key, "is_error")
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if("is_error").alias("n_errors"),
    ).withColumn("error_pct", pct("n_errors", "n_tx"))


def card_error_ratio(tx: DataFrame) -> DataFrame:
    """``(card_id, n_tx, n_errors, error_pct)`` for every card, error-free ones included."""
    return error_counts(tx, "card_id")


def card_error_ratio_stats(tx: DataFrame) -> DataFrame:
    """Unweighted mean and maximum of the rounded per-card error rates."""
    cards = error_counts(tx, "card_id").withColumn("units", pct_units("n_errors", "n_tx"))
    return cards.agg(
        round_ratio(F.sum("units"), F.count(F.lit(1)) * 100, 2).alias("mean"),
        F.max("error_pct").alias("max"),
    )


def card_day_cities(tx: DataFrame) -> DataFrame:
    """``(card_id, day, n_cities)``: distinct in-person cities per card-day having any."""
    return (
        tx.where(F.col("day").isNotNull() & F.col("city").isNotNull())
        .groupBy("card_id", "day")
        .agg(F.count_distinct("city").alias("n_cities"))
    )


def daily_city_distribution(tx: DataFrame) -> DataFrame:
    """``(bucket, n, pct)``: card-days touching 1, 2, 3 or 4+ in-person cities."""
    days = card_day_cities(tx)
    bucket = F.when(F.col("n_cities") >= 4, F.lit("4+")).otherwise(F.col("n_cities").cast("string"))
    counts = days.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    # at most four rows: an unpartitioned window is bounded
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return counts.select("bucket", "n", pct("n", "total").alias("pct"))


def top_card_days_by_count(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest card-days, ties by ascending card_id then day."""
    return card_day_counts(tx).orderBy(F.desc("n_tx"), "card_id", "day").limit(k)


def top_card_days_by_spend(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` card-days with the highest positive spend, ties by card_id then day."""
    return card_day_spend(tx).orderBy(F.desc("spend"), "card_id", "day").limit(k)


INDICATORS = ("card_day_count", "card_day_spend", "card_error_pct")


def _indicator_values(tx: DataFrame) -> DataFrame:
    """``(indicator, v)``: every value of the three screening indicators, from card-days that are written once."""
    days = unique_rows(tx, "card_id", "day", "amount", "is_error").groupBy("card_id", "day")
    days = days.agg(F.count(F.lit(1)).alias("n_tx"), F.sum(positive_amount()).alias("spend"), F.count_if("is_error").alias("n_errors"))
    days = written_once(days, "card_days")
    daily = F.array(
        F.struct(F.lit(INDICATORS[0]).alias("indicator"), F.col("n_tx").cast("double").alias("v")),
        F.struct(F.lit(INDICATORS[1]).alias("indicator"), F.col("spend").cast("double").alias("v")),
    )
    cards = days.groupBy("card_id").agg(pct(F.sum("n_errors"), F.sum("n_tx")).alias("v"))
    values = days.where(F.col("day").isNotNull()).select(F.inline(daily))
    return values.unionByName(cards.select(F.lit(INDICATORS[2]).alias("indicator"), "v")).where(F.col("v").isNotNull())


def indicator_percentiles(tx: DataFrame, percents: tuple[int, int] = (95, 99)) -> DataFrame:
    """``(indicator, p95, p99)``: exact discrete tails of the three screening indicators."""
    lo, hi = percents
    found = grouped_exact_percentiles(_indicator_values(tx), "indicator", "v", [lo, hi])
    wide = found.groupBy("indicator").agg(
        F.max(F.when(F.col("percent") == lo, F.col("value"))).alias(f"p{lo}"),
        F.max(F.when(F.col("percent") == hi, F.col("value"))).alias(f"p{hi}"),
    )
    names = tx.sparkSession.createDataFrame([(n,) for n in INDICATORS], "indicator string")
    return names.join(wide, "indicator", "left")


def approx_indicator_percentiles(tx: DataFrame, percents: tuple[int, int] = (95, 99), accuracy: int = 10_000) -> DataFrame:
    """``(indicator, p95, p99)`` from a Greenwald-Khanna sketch; rank error at most 1/accuracy."""
    lo, hi = percents
    sketch = F.percentile_approx("v", [lo / 100.0, hi / 100.0], accuracy)
    found = _indicator_values(tx).groupBy("indicator").agg(sketch.alias("q"))
    names = tx.sparkSession.createDataFrame([(n,) for n in INDICATORS], "indicator string")
    return names.join(found, "indicator", "left").select("indicator", F.col("q")[0].alias(f"p{lo}"), F.col("q")[1].alias(f"p{hi}"))


CARD_DAY_INPUT = ("card_id", "day", "amount", "is_error", "city")


def card_day_city_table(rows: DataFrame) -> DataFrame:
    """Per (card_id, day, in-person city or null) partial counts, from one-per-id ``rows``.

    ``rows`` carries the columns of ``CARD_DAY_INPUT``.  Both the card-day
    table and the per-card city counts derive from this one aggregate, so a
    query needing both shuffles the transactions once.
    """
    return rows.groupBy("card_id", "day", "city").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum(positive_amount()).alias("spend"),
        F.count_if("is_error").alias("n_errors"),
        F.sum("amount").alias("net_amount"),
        F.count("amount").alias("n_amounts"),
    )


def card_days_from_partials(per_city: DataFrame) -> DataFrame:
    """Roll the (card, day, city) partials up to one row per (card_id, day)."""
    return per_city.groupBy("card_id", "day").agg(
        F.sum("n_tx").alias("n_tx"),
        F.sum("spend").cast("decimal(18,2)").alias("spend"),
        F.sum("n_errors").alias("n_errors"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("n_amounts").alias("n_amounts"),
        F.count("city").alias("n_cities"),
    )


def card_day_table(tx: DataFrame) -> DataFrame:
    """One row per (card_id, day) with every daily indicator.

    Columns: card_id, day, n_tx, spend (positive amounts, null when none),
    n_errors, net_amount, n_amounts (non-null amounts), n_cities (distinct
    in-person cities, 0 when none).  Rows with an unreadable date form one
    group with a null day, so card totals stay complete; daily measures skip it.
    """
    return card_days_from_partials(card_day_city_table(unique_rows(tx, *CARD_DAY_INPUT)))


def card_table_from_partials(per_city: DataFrame) -> DataFrame:
    """One row per card with totals, daily peaks and whole-history cities, from the partials."""
    days = card_days_from_partials(per_city)
    has_day = F.col("day").isNotNull()
    cards = days.groupBy("card_id").agg(
        F.sum("n_tx").alias("n_tx"),
        F.sum("net_amount").cast("decimal(22,2)").alias("total_amount"),
        F.sum("n_amounts").alias("n_amounts"),
        F.count("day").alias("active_days"),
        F.sum("n_errors").alias("n_errors"),
        F.max(F.when(has_day, F.col("n_tx"))).alias("max_day_tx"),
        F.max(F.when(has_day, F.col("spend"))).alias("max_day_spend"),
        F.max(F.when(has_day & (F.col("n_cities") > 0), F.col("n_cities"))).alias("max_day_cities"),
    )
    cities = (
        per_city.where(F.col("city").isNotNull()).groupBy("card_id").agg(F.count_distinct("city").alias("n_cities"))
    )
    return cards.join(cities, "card_id", "left").select(
        "card_id",
        "n_tx",
        "total_amount",
        F.when(F.col("n_amounts") > 0, F.col("total_amount").cast("double") / F.col("n_amounts")).alias("avg_amount"),
        "active_days",
        F.coalesce("n_cities", F.lit(0)).alias("n_cities"),
        "n_errors",
        round_ratio("n_tx", "active_days", 2).alias("tx_per_day"),
        pct("n_errors", "n_tx").alias("error_pct"),
        pct_units("n_errors", "n_tx").alias("error_units"),
        "max_day_tx",
        "max_day_spend",
        "max_day_cities",
    )


def card_table(tx: DataFrame) -> DataFrame:
    """One row per card with totals, daily peaks and whole-history cities, from one de-duplication.

    Columns: card_id, n_tx, total_amount, avg_amount, active_days, n_cities,
    n_errors, tx_per_day, error_pct, error_units (rate in hundredths),
    max_day_tx, max_day_spend, max_day_cities.
    """
    return card_table_from_partials(card_day_city_table(unique_rows(tx, *CARD_DAY_INPUT)))


# Reference statements (DuckDB) over the raw tables, one per query above.

CARD_DAY_COUNTS_SQL = f"""WITH {TX_CTE}
SELECT card_id, day, count(*) AS n_tx FROM tx WHERE day IS NOT NULL GROUP BY card_id, day"""

CARD_DAY_COUNT_STATS_SQL = f"""WITH {TX_CTE},
d AS (SELECT card_id, day, count(*) AS n FROM tx WHERE day IS NOT NULL GROUP BY card_id, day)
SELECT {ratio_sql('sum(n)', 'count(*)')} AS mean, max(n) AS max FROM d"""

CARD_DAY_SPEND_SQL = f"""WITH {TX_CTE}
SELECT card_id, day, CAST(sum(amount) AS DECIMAL(18,2)) AS spend
FROM tx WHERE day IS NOT NULL AND amount > 0 GROUP BY card_id, day"""

CARD_DAY_SPEND_STATS_SQL = f"""WITH {TX_CTE},
d AS (SELECT card_id, day, sum(amount) AS spend FROM tx WHERE day IS NOT NULL AND amount > 0 GROUP BY card_id, day)
SELECT {ratio_sql('CAST(sum(spend) * 100 AS BIGINT)', 'count(*) * 100')} AS mean,
       CAST(max(spend) AS DOUBLE) AS max FROM d"""

CARD_CITY_COUNTS_SQL = f"""WITH {TX_CTE}
SELECT card_id, count(DISTINCT city) AS n_cities FROM tx WHERE city IS NOT NULL GROUP BY card_id"""

CARD_CITY_STATS_SQL = f"""WITH {TX_CTE},
c AS (SELECT card_id, count(DISTINCT city) AS n FROM tx WHERE city IS NOT NULL GROUP BY card_id)
SELECT {ratio_sql('sum(n)', 'count(*)')} AS mean, max(n) AS max FROM c"""

CARD_ERROR_RATIO_SQL = f"""WITH {TX_CTE}
SELECT card_id, count(*) AS n_tx, count(*) FILTER (WHERE is_error) AS n_errors,
       {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS error_pct
FROM tx GROUP BY card_id"""

CARD_ERROR_RATIO_STATS_SQL = f"""WITH {TX_CTE},
c AS (SELECT card_id, {units_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS u FROM tx GROUP BY card_id)
SELECT {ratio_sql('sum(u)', 'count(*) * 100')} AS mean, CAST(max(u) AS DOUBLE) / 100 AS max FROM c"""

CARD_DAY_CITIES_SQL = f"""WITH {TX_CTE}
SELECT card_id, day, count(DISTINCT city) AS n_cities FROM tx
WHERE day IS NOT NULL AND city IS NOT NULL GROUP BY card_id, day"""

DAILY_CITY_DISTRIBUTION_SQL = f"""WITH {TX_CTE},
d AS (SELECT card_id, day, count(DISTINCT city) AS n FROM tx
      WHERE day IS NOT NULL AND city IS NOT NULL GROUP BY card_id, day),
b AS (SELECT CASE WHEN n >= 4 THEN '4+' ELSE CAST(n AS VARCHAR) END AS bucket, count(*) AS n FROM d GROUP BY 1)
SELECT bucket, n, {pct_sql('n', '(SELECT count(*) FROM d)')} AS pct FROM b"""

TOP_CARD_DAYS_BY_COUNT_SQL = f"""WITH {TX_CTE}
SELECT card_id, day, count(*) AS n_tx FROM tx WHERE day IS NOT NULL GROUP BY card_id, day
ORDER BY n_tx DESC, card_id, day LIMIT 10"""

TOP_CARD_DAYS_BY_SPEND_SQL = f"""WITH {TX_CTE}
SELECT card_id, day, CAST(sum(amount) AS DECIMAL(18,2)) AS spend
FROM tx WHERE day IS NOT NULL AND amount > 0 GROUP BY card_id, day
ORDER BY spend DESC, card_id, day LIMIT 10"""

INDICATOR_PERCENTILES_SQL = f"""WITH {TX_CTE},
v AS (
  SELECT 'card_day_count' AS indicator, CAST(count(*) AS DOUBLE) AS v FROM tx WHERE day IS NOT NULL GROUP BY card_id, day
  UNION ALL
  SELECT 'card_day_spend', CAST(sum(amount) AS DOUBLE) FROM tx WHERE day IS NOT NULL AND amount > 0 GROUP BY card_id, day
  UNION ALL
  SELECT 'card_error_pct', {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} FROM tx GROUP BY card_id
),
r AS (SELECT indicator, v, cume_dist() OVER (PARTITION BY indicator ORDER BY v) AS cd FROM v)
SELECT indicator, min(v) FILTER (WHERE cd >= 0.95) AS p95, min(v) FILTER (WHERE cd >= 0.99) AS p99
FROM r GROUP BY indicator"""
