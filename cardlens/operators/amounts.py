"""Statistics of positive payment amounts.

Refunds, zero amounts and unreadable amounts are excluded; each transaction
counts once.  Sums stay in exact decimals and are converted to double only
for the final mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import decimal_mean, pct
from cardlens.functions.quantiles import exact_percentile
from cardlens.functions.sql import TX_CTE, pct_sql
from cardlens.operators.prepare import unique_rows

# Amount bands: (number, label, lower bound inclusive); band 1 starts above 0.
BANDS = ((1, "<10", 0), (2, "10-50", 10), (3, "50-200", 50), (4, ">=200", 200))


def positive_amounts(tx: DataFrame) -> DataFrame:
    """``(id, amount)`` of transactions with amount above 0, each id once."""
    return unique_rows(tx, "amount").where(F.col("amount") > 0)


def amount_stats(tx: DataFrame) -> DataFrame:
    """``(n, mean, min, max, stddev)`` of positive amounts; sample standard deviation."""
    rows = positive_amounts(tx)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        decimal_mean(F.sum("amount"), F.count(F.lit(1))).alias("mean"),
        F.min("amount").cast("double").alias("min"),
        F.max("amount").cast("double").alias("max"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev"),
    )


def amount_median(tx: DataFrame) -> DataFrame:
    """``(median)``: smallest observed amount with at least half the positive amounts at or below it."""
    rows = positive_amounts(tx).select(F.col("amount").cast("double").alias("amount"))
    return exact_percentile(rows, "amount", 50).select(F.col("value").alias("median"))


def amount_median_approx(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(median)`` from a Greenwald-Khanna sketch: an observed amount within 1/accuracy in rank."""
    rows = positive_amounts(tx)
    return rows.agg(F.percentile_approx(F.col("amount").cast("double"), 0.5, accuracy).alias("median"))


def amount_band(c: str = "amount"):
    """Band number (1-4) of a positive amount; null for refunds, zeros and nulls."""
    a = F.col(c)
    return F.when(a >= 200, 4).when(a >= 50, 3).when(a >= 10, 2).when(a > 0, 1)


def amount_bands(tx: DataFrame) -> DataFrame:
    """``(band_no, band, n, pct)``: positive amounts in four bands; empty bands absent."""
    rows = positive_amounts(tx)
    counts = rows.groupBy(amount_band().alias("band_no")).agg(F.count(F.lit(1)).alias("n"))
    label = F.lit(None).cast("string")
    for no, name, _ in BANDS:
        label = F.when(F.col("band_no") == no, F.lit(name)).otherwise(label)
    # four rows at most: the unpartitioned window is bounded
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return counts.select("band_no", label.alias("band"), "n", pct("n", "total").alias("pct"))


def high_amount_share(tx: DataFrame, threshold: float = 200, rare_below: float = 10) -> DataFrame:
    """``(n, pct, is_rare)``: amounts strictly above ``threshold`` over positive amounts."""
    rows = positive_amounts(tx)
    c = rows.agg(F.count_if(F.col("amount") > threshold).alias("n"), F.count(F.lit(1)).alias("positive"))
    share = pct("n", "positive")
    return c.select("n", share.alias("pct"), (share < rare_below).alias("is_rare"))


# ---------------------------------------------------------------- reference SQL

AMOUNT_STATS_SQL = f"""WITH {TX_CTE}
SELECT count(*) AS n, CAST(sum(amount) AS DOUBLE) / nullif(count(*), 0) AS mean,
       CAST(min(amount) AS DOUBLE) AS min, CAST(max(amount) AS DOUBLE) AS max,
       stddev_samp(CAST(amount AS DOUBLE)) AS stddev
FROM tx WHERE amount > 0"""

AMOUNT_MEDIAN_SQL = f"""WITH {TX_CTE},
p AS (SELECT CAST(amount AS DOUBLE) AS v, cume_dist() OVER (ORDER BY amount) AS cd FROM tx WHERE amount > 0)
SELECT min(v) FILTER (WHERE cd >= 0.5) AS median FROM p"""

AMOUNT_BANDS_SQL = f"""WITH {TX_CTE},
b AS (SELECT CASE WHEN amount < 10 THEN 1 WHEN amount < 50 THEN 2 WHEN amount < 200 THEN 3 ELSE 4 END AS band_no
      FROM tx WHERE amount > 0),
c AS (SELECT band_no, count(*) AS n FROM b GROUP BY band_no)
SELECT CAST(band_no AS INTEGER) AS band_no,
       CASE band_no WHEN 1 THEN '<10' WHEN 2 THEN '10-50' WHEN 3 THEN '50-200' ELSE '>=200' END AS band,
       n, {pct_sql('n', '(SELECT count(*) FROM b)')} AS pct FROM c"""

HIGH_AMOUNT_SHARE_SQL = f"""WITH {TX_CTE},
c AS (SELECT count(*) FILTER (WHERE amount > 200) AS n, count(*) AS positive FROM tx WHERE amount > 0)
SELECT n, {pct_sql('n', 'positive')} AS pct, {pct_sql('n', 'positive')} < 10 AS is_rare FROM c"""
