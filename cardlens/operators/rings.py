"""Groups of cards that were defrauded at the same merchants at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import seconds_between
from cardlens.functions.graph import connected_groups
from cardlens.functions.sql import TX_CTE
from cardlens.operators.evaluation import fraud_labels
from cardlens.operators.prepare import unique_rows
from cardlens.plans.storage import written_once


def fraud_payments(tx: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """``(id, card_id, merchant_id, ts, day, amount)`` of dated transactions labelled as fraud."""
    fraud = fraud_labels(raw_labels).where("is_fraud").select("id")
    return unique_rows(tx, "card_id", "merchant_id", "ts", "day", "amount").where(F.col("ts").isNotNull()).join(fraud, "id", "left_semi")


def fraud_links(frauds: DataFrame, days: int = 30) -> DataFrame:
    """``(a, b, merchant_id)``: cards whose frauds follow each other at a merchant within ``days`` days.

    Two cards with frauds close enough are always connected through the
    frauds in between, so neighbours in time are enough and a merchant with
    many frauds gives one link per fraud, not one per pair.  Windows hold one
    merchant's day; the fraud before a day's first comes from the merchant's
    previous day with frauds.
    """
    payment = F.struct("ts", "card_id")
    in_day = Window.partitionBy("merchant_id", "day").orderBy("ts", "id")
    last = frauds.groupBy("merchant_id", "day").agg(F.max_by(payment, F.struct("ts", "id")).alias("last"))
    over_days = Window.partitionBy("merchant_id").orderBy("day")
    handed = last.select("merchant_id", "day", F.lag("last").over(over_days).alias("day_before"))
    placed = frauds.withColumn("earlier", F.lag(payment).over(in_day)).join(handed, ["merchant_id", "day"])
    placed = placed.withColumn("previous", F.coalesce("earlier", "day_before"))
    near = seconds_between("previous.ts", "ts") <= days * 86_400
    return placed.where(near & (F.col("previous.card_id") != F.col("card_id"))).select(
        F.col("previous.card_id").alias("a"), F.col("card_id").alias("b"), "merchant_id"
    )


def ring_cards(links: DataFrame) -> DataFrame:
    """``(ring_id, card_id)``: every linked card with the smallest card of its ring; written once."""
    return written_once(connected_groups(links).select(F.col("group_id").alias("ring_id"), F.col("node").alias("card_id")), "ring_cards")


def fraud_rings(tx: DataFrame, raw_labels: DataFrame, days: int = 30) -> DataFrame:
    """``(ring_id, n_cards, n_merchants, n_fraud, fraud_amount, first_fraud, last_fraud)`` per ring of cards.

    Two cards are linked at a merchant where both have a fraud, at most
    ``days`` days apart; a ring is all that links connect.  ``n_merchants``
    counts the merchants of the links, the other figures cover all frauds of
    the ring's cards anywhere.
    """
    frauds = written_once(fraud_payments(tx, raw_labels), "fraud_payments")
    links = written_once(fraud_links(frauds, days), "fraud_links")
    cards = ring_cards(links)
    merchants = links.join(cards, F.col("a") == F.col("card_id")).groupBy("ring_id").agg(F.count_distinct("merchant_id").alias("n_merchants"))
    spend = F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0))).cast("decimal(18,2)")
    rings = frauds.join(cards, "card_id").groupBy("ring_id").agg(
        F.count_distinct("card_id").alias("n_cards"), F.count(F.lit(1)).alias("n_fraud"), spend.alias("fraud_amount"),
        F.min("ts").alias("first_fraud"), F.max("ts").alias("last_fraud"),
    )
    return rings.join(merchants, "ring_id").select("ring_id", "n_cards", "n_merchants", "n_fraud", "fraud_amount", "first_fraud", "last_fraud")


# ---------------------------------------------------------------- reference SQL

FRAUD_RINGS_SQL = f"""WITH RECURSIVE {TX_CTE},
f AS MATERIALIZED (SELECT tx.* FROM tx WHERE ts IS NOT NULL AND id IN (SELECT transaction_id FROM fraud_labels WHERE lower(trim(target)) = 'yes')),
e AS MATERIALIZED (SELECT DISTINCT x.card_id AS a, y.card_id AS b, x.merchant_id FROM f x JOIN f y ON x.merchant_id = y.merchant_id
      AND x.card_id <> y.card_id AND abs(epoch(x.ts) - epoch(y.ts)) <= 30 * 86400),
w AS (SELECT DISTINCT a AS card_id, a AS reached FROM e UNION SELECT w.card_id, e.b FROM w JOIN e ON w.reached = e.a),
r AS (SELECT card_id, min(reached) AS ring_id FROM w GROUP BY 1),
m AS (SELECT ring_id, count(DISTINCT merchant_id) AS n_merchants FROM e JOIN r ON e.a = r.card_id GROUP BY 1)
SELECT ring_id, count(DISTINCT f.card_id) AS n_cards, any_value(n_merchants) AS n_merchants, count(*) AS n_fraud,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS fraud_amount, min(ts) AS first_fraud, max(ts) AS last_fraud
FROM f JOIN r USING (card_id) JOIN m USING (ring_id) GROUP BY ring_id"""
