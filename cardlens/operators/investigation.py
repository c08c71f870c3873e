"""Questions an investigator asks across cards, merchants and months.

Where was card data stolen, which payments contradict the card and holder
records, which cities are new to a card, and do the fixed daily thresholds
still fit as activity changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import decimal_mean, epoch_seconds, pct, yes_no
from cardlens.functions.sql import TX_CTE, pct_sql
from cardlens.operators.evaluation import fraud_labels
from cardlens.operators.prepare import unique_rows
from cardlens.operators.screening import DEFAULT, Thresholds
from cardlens.sources.ingest import month_year

DAY_SECONDS = 86_400


def threshold_drift(tx: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Per calendar month: activity, errors and the share of card-days over each daily threshold.

    ``(month, n_tx, n_cards, avg_amount, error_pct, n_card_days,
    over_count_pct, over_spend_pct, over_cities_pct)``; undated rows are left
    out.  Rows are counted per card, day and city first, so later steps see
    card-days only.
    """
    rows = unique_rows(tx, "card_id", "day", "amount", "is_error", "city").where(F.col("day").isNotNull())
    positive = F.when(F.col("amount") > 0, F.col("amount"))
    per_city = rows.groupBy("card_id", "day", "city").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if("is_error").alias("n_errors"),
        F.sum(positive).alias("spend"), F.count(positive).alias("n_positive"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_tx", "n_errors", "spend", "n_positive")]
    days = per_city.groupBy("card_id", "day").agg(*sums, F.count("city").alias("n_cities"))
    months = days.groupBy(F.trunc("day", "month").alias("month")).agg(
        *sums,
        F.countDistinct("card_id").alias("n_cards"),
        F.count(F.lit(1)).alias("n_card_days"),
        F.count_if(F.col("n_tx") > th.daily_count).alias("over_count"),
        F.count_if(F.col("spend") > th.daily_spend).alias("over_spend"),
        F.count_if(F.col("n_cities") > th.daily_cities).alias("over_cities"),
    )
    return months.select(
        "month", "n_tx", "n_cards", decimal_mean("spend", "n_positive").alias("avg_amount"),
        pct("n_errors", "n_tx").alias("error_pct"), "n_card_days",
        *[pct(f"over_{c}", "n_card_days").alias(f"over_{c}_pct") for c in ("count", "spend", "cities")],
    )


def card_record_conflicts(tx: DataFrame, raw_cards: DataFrame, raw_holders: DataFrame) -> DataFrame:
    """``(id, card_id, conflict)``: every way in which a payment contradicts the card and holder records.

    ``unknown_card``, ``unknown_client``, ``other_client`` (the card belongs
    to someone else), ``expired``, ``not_open`` and ``no_chip`` (a chip
    payment by a card without one).  Unreadable dates raise no conflict.
    """
    rows = unique_rows(tx, "card_id", "client_id", "day", "use_chip")
    cards = raw_cards.select(
        F.col("id").alias("card_id"), F.col("client_id").alias("owner"), F.last_day(month_year("expires")).alias("last_day"),
        month_year("acct_open_date").alias("first_day"), yes_no("has_chip").alias("has_chip"), F.lit(True).alias("known_card"),
    )
    holders = raw_holders.select(F.col("id").alias("client_id"), F.lit(True).alias("known_client"))
    joined = rows.join(cards, "card_id", "left").join(holders, "client_id", "left")
    conflicts = {
        "unknown_card": F.col("known_card").isNull(),
        "unknown_client": F.col("known_client").isNull(),
        "other_client": F.col("owner") != F.col("client_id"),
        "expired": F.col("day") > F.col("last_day"),
        "not_open": F.col("day") < F.col("first_day"),
        "no_chip": (F.col("use_chip") == "Chip Transaction") & ~F.col("has_chip"),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in conflicts.items()]))
    return joined.select("id", "card_id", F.explode(found).alias("conflict"))


def compromise_points(tx: DataFrame, raw_labels: DataFrame, days: int = 30, min_exposed: int = 2) -> DataFrame:
    """Merchants where at least ``min_exposed`` cards paid in the ``days`` days before their first fraud.

    ``(merchant_id, n_cards, n_exposed, exposed_pct, first_exposure,
    last_exposure)``; undated rows are left out.
    """
    rows = unique_rows(tx, "card_id", "merchant_id", "ts").where(F.col("ts").isNotNull())
    fraud = fraud_labels(raw_labels).where("is_fraud").select("id")
    first_fraud = rows.join(fraud, "id").groupBy("card_id").agg(F.min("ts").alias("first_fraud"))
    before = epoch_seconds("first_fraud") - epoch_seconds("ts")
    exposure = F.when((before > 0) & (before <= days * DAY_SECONDS), F.col("ts"))
    visits = rows.join(first_fraud, "card_id", "left").groupBy("merchant_id", "card_id").agg(
        F.min(exposure).alias("first_exposure"), F.max(exposure).alias("last_exposure")
    )
    merchants = visits.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_cards"), F.count("first_exposure").alias("n_exposed"),
        F.min("first_exposure").alias("first_exposure"), F.max("last_exposure").alias("last_exposure"),
    )
    return merchants.where(F.col("n_exposed") >= min_exposed).select(
        "merchant_id", "n_cards", "n_exposed", pct("n_exposed", "n_cards").alias("exposed_pct"), "first_exposure", "last_exposure"
    )


def card_first_seen_city(tx: DataFrame) -> DataFrame:
    """``(id, card_id, is_new_city, n_cities_before)`` for every dated in-person payment.

    A city is its name, ignoring case and surrounding spaces, with its state.
    The cities before a payment are the first visits before it: those of
    earlier days, of earlier seconds of its day and of smaller ids in its
    second, so no window holds more than a day's seconds.
    """
    rows = unique_rows(tx, "card_id", "ts", "day", "city", "merchant_state").where("city IS NOT NULL AND ts IS NOT NULL")
    first = rows.groupBy("card_id", F.lower(F.trim("city")), "merchant_state").agg(F.min_by("id", F.struct("ts", "id")).alias("id"))
    visits = rows.select("id", "card_id", "ts", "day").join(first.select("id", F.lit(1).alias("new")), "id", "left").fillna(0, ["new"])
    seconds = visits.groupBy("card_id", "day", "ts").agg(F.sum("new").alias("n_new"))
    days = seconds.groupBy("card_id", "day").agg(F.sum("n_new").alias("n_new"))

    def earlier(column: str, order: str, *key: str):
        window = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    days = days.select("card_id", "day", earlier("n_new", "day", "card_id").alias("by_day"))
    seconds = seconds.select("card_id", "day", "ts", earlier("n_new", "ts", "card_id", "day").alias("by_second"))
    counted = visits.withColumn("by_id", earlier("new", "id", "card_id", "ts"))
    joined = counted.join(seconds.join(days, ["card_id", "day"]).drop("day"), ["card_id", "ts"])
    before = F.col("by_day") + F.col("by_second") + F.col("by_id")
    return joined.select("id", "card_id", (F.col("new") == 1).alias("is_new_city"), before.alias("n_cities_before"))


# ---------------------------------------------------------------- reference SQL

THRESHOLD_DRIFT_SQL = f"""WITH {TX_CTE},
d AS (SELECT card_id, day, count(*) AS n, sum(amount) FILTER (WHERE amount > 0) AS spend, count(DISTINCT city) AS nc
      FROM tx WHERE day IS NOT NULL GROUP BY card_id, day),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_card_days, count(*) FILTER (WHERE n > 15) AS oc,
             count(*) FILTER (WHERE spend > 2000) AS os, count(*) FILTER (WHERE nc > 3) AS oi FROM d GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_tx, count(DISTINCT card_id) AS n_cards,
             CAST(sum(amount) FILTER (WHERE amount > 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE amount > 0), 0) AS avg_amount,
             count(*) FILTER (WHERE is_error) AS ne FROM tx WHERE day IS NOT NULL GROUP BY 1)
SELECT month, n_tx, n_cards, avg_amount, {pct_sql('ne', 'n_tx')} AS error_pct, n_card_days,
       {pct_sql('oc', 'n_card_days')} AS over_count_pct, {pct_sql('os', 'n_card_days')} AS over_spend_pct,
       {pct_sql('oi', 'n_card_days')} AS over_cities_pct
FROM t JOIN m USING (month)"""

CARD_RECORD_CONFLICTS_SQL = f"""WITH {TX_CTE},
a AS (SELECT id AS account, client_id AS owner, lower(trim(has_chip)) AS chip,
        CASE WHEN regexp_full_match(expires, '[0-9]{{2}}/[0-9]{{4}}') THEN last_day(try_strptime('01/' || expires, '%d/%m/%Y')) END AS last_day,
        CASE WHEN regexp_full_match(acct_open_date, '[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime('01/' || acct_open_date, '%d/%m/%Y') END AS first_day
      FROM card_accounts),
j AS (SELECT tx.id, tx.card_id, tx.client_id, day, use_chip, a.* FROM tx LEFT JOIN a ON tx.card_id = a.account)
SELECT id, card_id, 'unknown_card' AS conflict FROM j WHERE account IS NULL
UNION ALL SELECT id, card_id, 'unknown_client' FROM j WHERE client_id NOT IN (SELECT id FROM card_holders)
UNION ALL SELECT id, card_id, 'other_client' FROM j WHERE owner <> client_id
UNION ALL SELECT id, card_id, 'expired' FROM j WHERE day > last_day
UNION ALL SELECT id, card_id, 'not_open' FROM j WHERE day < first_day
UNION ALL SELECT id, card_id, 'no_chip' FROM j WHERE use_chip = 'Chip Transaction' AND chip = 'no'"""

COMPROMISE_POINTS_SQL = f"""WITH {TX_CTE},
f AS (SELECT card_id, min(ts) AS t0 FROM tx WHERE id IN (SELECT transaction_id FROM fraud_labels WHERE lower(trim(target)) = 'yes')
      GROUP BY card_id),
e AS (SELECT merchant_id, tx.card_id, ts, coalesce(ts >= t0 - INTERVAL 30 DAY AND ts < t0, false) AS exposed
      FROM tx LEFT JOIN f ON tx.card_id = f.card_id WHERE ts IS NOT NULL),
m AS (SELECT merchant_id, count(DISTINCT card_id) AS n_cards, count(DISTINCT card_id) FILTER (WHERE exposed) AS n_exposed,
             min(ts) FILTER (WHERE exposed) AS first_exposure, max(ts) FILTER (WHERE exposed) AS last_exposure FROM e GROUP BY merchant_id)
SELECT merchant_id, n_cards, n_exposed, {pct_sql('n_exposed', 'n_cards')} AS exposed_pct, first_exposure, last_exposure
FROM m WHERE n_exposed >= 2"""

CARD_FIRST_SEEN_CITY_SQL = f"""WITH {TX_CTE},
r AS (SELECT id, card_id, ts, row_number() OVER (PARTITION BY card_id, lower(trim(city)), merchant_state ORDER BY ts, id) = 1 AS is_new
      FROM tx WHERE city IS NOT NULL AND ts IS NOT NULL)
SELECT id, card_id, is_new AS is_new_city, CAST(coalesce(sum(CAST(is_new AS INTEGER)) OVER (
         PARTITION BY card_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_cities_before
FROM r"""
