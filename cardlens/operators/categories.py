"""Merchant categories: the code lookup, enrichment and category rankings.

The dictionary maps category codes to names; several codes may share one name
(``Airlines``), and rankings group by the *name*.  Spark sends the lookup to
every task when it is small and joins by a shuffle when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import decimal_mean, pct, round_ratio
from cardlens.functions.sql import CATEGORY_CTE, TX_CTE, pct_sql, ratio_sql
from cardlens.operators.prepare import unique_rows


def category_codes(codes_raw: DataFrame) -> DataFrame:
    """``(mcc_code, merchant_category)``, one row per dictionary row; unreadable codes give null."""
    return codes_raw.select(
        F.col("code").try_cast("int").alias("mcc_code"),
        F.col("category").alias("merchant_category"),
    )


def category_lookup(codes_raw: DataFrame) -> DataFrame:
    """Join-ready lookup: one row per readable code."""
    codes = category_codes(codes_raw).where(F.col("mcc_code").isNotNull())
    return codes.groupBy("mcc_code").agg(F.min("merchant_category").alias("merchant_category"))


def with_category(rows: DataFrame, codes_raw: DataFrame) -> DataFrame:
    """Add ``merchant_category`` to rows with an ``mcc`` column; unknown or null codes give null."""
    lookup = category_lookup(codes_raw).withColumnRenamed("mcc_code", "mcc")
    return rows.join(lookup, "mcc", "left")


def enrich_category(tx: DataFrame, codes_raw: DataFrame) -> DataFrame:
    """``(id, mcc, merchant_category)`` for every transaction, none lost."""
    rows = with_category(unique_rows(tx, "mcc"), codes_raw)
    return rows.select("id", F.col("mcc").cast("long").alias("mcc"), "merchant_category")


def category_stats(tx: DataFrame, codes_raw: DataFrame, errors_only: bool = False) -> DataFrame:
    """Per category name (null included): ``n_tx, n_errors, n_amounts, total_amount``."""
    rows = unique_rows(tx, "mcc", "amount", "is_error")
    if errors_only:
        rows = rows.where("is_error")
    rows = with_category(rows, codes_raw)
    return rows.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if("is_error").alias("n_errors"),
        F.count("amount").alias("n_amounts"),
        F.sum("amount").alias("total_amount"),
    )


def _top(stats: DataFrame, k: int, *order) -> DataFrame:
    # categories are bounded by the dictionary, so one ordered window is small
    w = Window.orderBy(*order, F.col("merchant_category").asc_nulls_last())
    return stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_categories_by_volume(tx: DataFrame, codes_raw: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, merchant_category, n_tx, avg_amount)``: the ``k`` busiest categories."""
    stats = category_stats(tx, codes_raw)
    return _top(stats, k, F.desc("n_tx")).select(
        "rank", "merchant_category", "n_tx", decimal_mean("total_amount", "n_amounts").alias("avg_amount")
    )


def top_categories_by_errors(tx: DataFrame, codes_raw: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, merchant_category, n_errors, avg_amount)`` over failed payments only."""
    stats = category_stats(tx, codes_raw, errors_only=True)
    return _top(stats, k, F.desc("n_errors")).select(
        "rank", "merchant_category", "n_errors", decimal_mean("total_amount", "n_amounts").alias("avg_amount")
    )


def category_totals(tx: DataFrame, codes_raw: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, merchant_category, n_tx, avg_amount, total_amount)``: busiest categories, net totals."""
    stats = category_stats(tx, codes_raw)
    return _top(stats, k, F.desc("n_tx")).select(
        "rank",
        "merchant_category",
        "n_tx",
        decimal_mean("total_amount", "n_amounts").alias("avg_amount"),
        F.col("total_amount").cast("decimal(22,2)").alias("total_amount"),
    )


def top_categories_by_avg_amount(tx: DataFrame, codes_raw: DataFrame, k: int = 15) -> DataFrame:
    """``(rank, merchant_category, n_tx, avg_amount)``: highest mean amount first, null means last."""
    stats = category_stats(tx, codes_raw).withColumn("avg_amount", decimal_mean("total_amount", "n_amounts"))
    exact_mean = F.col("total_amount") / F.col("n_amounts")
    return _top(stats, k, exact_mean.desc_nulls_last()).select("rank", "merchant_category", "n_tx", "avg_amount")


def category_error_share(tx: DataFrame, codes_raw: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, merchant_category, n_errors, avg_amount, pct)``: share of all failed payments."""
    stats = category_stats(tx, codes_raw, errors_only=True)
    stats = stats.withColumn("total", F.sum("n_errors").over(Window.partitionBy()))
    stats = stats.withColumn("pct", pct("n_errors", "total"))
    return _top(stats, k, F.desc("n_errors")).select(
        "rank", "merchant_category", "n_errors", decimal_mean("total_amount", "n_amounts").alias("avg_amount"), "pct"
    )


def category_error_rate(tx: DataFrame, codes_raw: DataFrame) -> DataFrame:
    """``(merchant_category, n_tx, n_errors, error_pct, lift)`` against the overall error rate."""
    stats = category_stats(tx, codes_raw)
    everything = Window.partitionBy()
    stats = stats.withColumns({"all_tx": F.sum("n_tx").over(everything), "all_err": F.sum("n_errors").over(everything)})
    all_tx, all_err = F.col("all_tx"), F.col("all_err")
    lift = round_ratio(
        F.col("n_errors").cast("decimal(38,0)") * all_tx, F.col("n_tx").cast("decimal(38,0)") * all_err, 2
    )
    return stats.select("merchant_category", "n_tx", "n_errors", pct("n_errors", "n_tx").alias("error_pct"), lift.alias("lift"))


# ---------------------------------------------------------------- reference SQL

_ENRICHED_CTE = f"""{TX_CTE}, {CATEGORY_CTE},
e AS (SELECT tx.*, codes.merchant_category FROM tx LEFT JOIN codes ON tx.mcc = codes.mcc_code)"""

ENRICH_CATEGORY_SQL = f"""WITH {_ENRICHED_CTE}
SELECT id, CAST(mcc AS BIGINT) AS mcc, merchant_category FROM e"""

TOP_CATEGORIES_BY_VOLUME_SQL = f"""WITH {_ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, merchant_category ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_category, count(*) AS n_tx, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM e GROUP BY merchant_category ORDER BY rank LIMIT 10"""

TOP_CATEGORIES_BY_ERRORS_SQL = f"""WITH {_ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, merchant_category ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_category, count(*) AS n_errors, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM e WHERE is_error GROUP BY merchant_category ORDER BY rank LIMIT 10"""

CATEGORY_TOTALS_SQL = f"""WITH {_ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, merchant_category ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_category, count(*) AS n_tx, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM e GROUP BY merchant_category ORDER BY rank LIMIT 10"""

TOP_CATEGORIES_BY_AVG_AMOUNT_SQL = f"""WITH {_ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg(amount) DESC NULLS LAST, merchant_category ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_category, count(*) AS n_tx, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM e GROUP BY merchant_category ORDER BY rank LIMIT 15"""

CATEGORY_ERROR_SHARE_SQL = f"""WITH {_ENRICHED_CTE},
g AS (SELECT merchant_category, count(*) AS n_errors, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
      FROM e WHERE is_error GROUP BY merchant_category)
SELECT CAST(row_number() OVER (ORDER BY n_errors DESC, merchant_category ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_category, n_errors, avg_amount, {pct_sql('n_errors', '(SELECT sum(n_errors) FROM g)')} AS pct
FROM g ORDER BY rank LIMIT 10"""

CATEGORY_ERROR_RATE_SQL = f"""WITH {_ENRICHED_CTE},
g AS (SELECT merchant_category, count(*) AS n_tx, count(*) FILTER (WHERE is_error) AS n_errors FROM e GROUP BY 1),
t AS (SELECT CAST(sum(n_tx) AS HUGEINT) AS all_tx, CAST(sum(n_errors) AS HUGEINT) AS all_err FROM g)
SELECT merchant_category, n_tx, n_errors, {pct_sql('n_errors', 'n_tx')} AS error_pct,
       {ratio_sql('(n_errors * all_tx)', '(n_tx * all_err)')} AS lift
FROM g, t"""
