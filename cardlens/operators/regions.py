"""Fraud rates of regions: each city together with all cities near it."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import pct
from cardlens.functions.sql import TX_CTE, pct_sql
from cardlens.operators.evaluation import fraud_labels
from cardlens.operators.prepare import unique_rows
from cardlens.operators.risk import EARTH_RADIUS_KM, haversine_km

PLACE = ("merchant_city", "merchant_state")


def nearby_places(places: DataFrame, km: float = 100) -> DataFrame:
    """``(place, near)``: each place with every place at most ``km`` away, itself included.

    ``places`` has ``place`` (a value of any type, held once), ``latitude``
    and ``longitude``; a place without coordinates is near itself only.
    Points of the globe fall into cubes with edges of ``km``.  The straight
    line between two places is never longer than the way over the ground, so
    near places lie in the same cube or in adjacent ones, also around the
    poles and the date line; only these are compared.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(axis * EARTH_RADIUS_KM / km) for axis in axes]
    around = F.array(*[F.struct(*[c + step for c, step in zip(cube, steps)]) for steps in product((-1, 0, 1), repeat=3)])
    here = places.select("place", "latitude", "longitude", F.struct(*cube).alias("cube")).alias("a")
    there = places.select("place", "latitude", "longitude", F.explode(around).alias("cube")).alias("b")
    distance = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    others = here.join(there, F.col("a.cube") == F.col("b.cube")).where((F.col("a.place") != F.col("b.place")) & (distance <= km))
    return others.select(F.col("a.place").alias("place"), F.col("b.place").alias("near")).unionByName(
        places.select("place", F.col("place").alias("near"))
    )


def regional_fraud_rate(tx: DataFrame, raw_labels: DataFrame, cities: DataFrame, km: float = 100) -> DataFrame:
    """``(merchant_city, merchant_state, n_places, n_labelled, n_fraud, fraud_pct)`` of the region around each place.

    The region is every place of ``cities`` at most ``km`` away.  Places whose
    region has no labelled transaction are left out.  Transactions are counted
    per place first, so only these counts are added up over regions.
    """
    labels = fraud_labels(raw_labels).select("id", F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"))
    counts = unique_rows(tx.where(F.col("city").isNotNull()), *PLACE).join(labels, "id").groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("n_labelled"), F.count_if("is_fraud").alias("n_fraud")
    )
    counts = counts.select(F.struct(*PLACE).alias("near"), "n_labelled", "n_fraud")
    places = cities.dropDuplicates(list(PLACE)).select(F.struct(*PLACE).alias("place"), "latitude", "longitude")
    regions = nearby_places(places, km).join(counts, "near", "left").groupBy("place").agg(
        F.count(F.lit(1)).alias("n_places"), F.sum("n_labelled").alias("n_labelled"), F.sum("n_fraud").alias("n_fraud")
    )
    return regions.where("n_labelled > 0").select("place.*", "n_places", "n_labelled", "n_fraud", pct("n_fraud", "n_labelled", 4).alias("fraud_pct"))


# ---------------------------------------------------------------- reference SQL

REGIONAL_FRAUD_RATE_SQL = f"""WITH {TX_CTE},
l AS (SELECT transaction_id AS id, bool_or(coalesce(lower(trim(target)) = 'yes', false)) AS fraud FROM fraud_labels GROUP BY 1),
c AS (SELECT merchant_city, merchant_state, count(*) AS n, count(*) FILTER (WHERE fraud) AS f FROM tx JOIN l USING (id) GROUP BY 1, 2),
p AS (SELECT DISTINCT merchant_city, merchant_state, radians(latitude) AS la, radians(longitude) AS lo FROM city_points),
r AS (SELECT a.merchant_city, a.merchant_state, count(*) AS n_places, sum(n)::BIGINT AS n_labelled, sum(f)::BIGINT AS n_fraud
      FROM p a JOIN p b ON (a.merchant_city = b.merchant_city AND a.merchant_state = b.merchant_state)
        OR 2 * 6371 * asin(sqrt(pow(sin((a.la - b.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((a.lo - b.lo) / 2), 2))) <= 100
      LEFT JOIN c ON c.merchant_city = b.merchant_city AND c.merchant_state = b.merchant_state GROUP BY 1, 2)
SELECT *, {pct_sql('n_fraud', 'n_labelled', 4)} AS fraud_pct FROM r WHERE n_labelled > 0"""
