"""End-to-end batch jobs: exploration, amounts and time, categories and errors, screening.

Each job reads the raw tables with declared schemas, computes its report
as one lazy plan and writes it under an output folder.  Reports are long
tables (a section or metric name, a label and values) so that one file holds
everything a job publishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import WEEKDAY_NAMES, decimal_mean, pct, round_ratio
from cardlens.functions.quantiles import exact_percentile
from cardlens.functions.sql import CATEGORY_CTE, TX_CTE, pct_sql, ratio_sql
from cardlens.operators import categories, errors, profiling
from cardlens.operators.amounts import BANDS, amount_band
from cardlens.operators.indicators import error_counts, positive_amount
from cardlens.operators.prepare import one_per_id, transactions, unique_rows
from cardlens.operators.screening import DEFAULT, Thresholds
from cardlens.sources import readers


def _explode(entries: list[Column]) -> Column:
    return F.explode(F.array(*entries))


# ---------------------------------------------------------------- exploration

def exploration_metrics(raw: DataFrame) -> DataFrame:
    """``(metric, value)``: sizes, entities, ratios, two quality shares and missing counts, one aggregate."""
    amount = F.regexp_replace("amount", r"\$", "").try_cast("decimal(18,2)")
    missing = profiling.missing_flags(raw)
    rows = one_per_id(raw.select(
        "id", "client_id", "card_id", "merchant_id",
        F.coalesce(amount <= 0, F.lit(False)).alias("non_positive"),
        (F.col("errors").isNotNull() & (F.col("errors") != "")).alias("error"),
        *[f.alias(f"m_{name}") for name, f in missing.items()],
    ))
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_distinct("client_id").alias("n_clients"),
        F.count_distinct("card_id").alias("n_cards"),
        F.count_distinct("merchant_id").alias("n_merchants"),
        F.count_if("non_positive").alias("n_non_positive"),
        F.count_if("error").alias("n_error"),
        *[F.count_if(f"m_{name}").alias(f"missing_{name}") for name in missing],
    )
    metrics = {
        "n_tx": F.col("n_tx"),
        "n_clients": F.col("n_clients"),
        "n_cards": F.col("n_cards"),
        "n_merchants": F.col("n_merchants"),
        "tx_per_client": round_ratio("n_tx", "n_clients"),
        "tx_per_card": round_ratio("n_tx", "n_cards"),
        "tx_per_merchant": round_ratio("n_tx", "n_merchants"),
        "n_non_positive": F.col("n_non_positive"),
        "pct_non_positive": pct("n_non_positive", "n_tx"),
        "n_error": F.col("n_error"),
        "pct_error": pct("n_error", "n_tx"),
    }
    entries = [F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in metrics.items()]
    entries += [
        F.struct(F.lit(f"missing_{name}").alias("metric"), F.col(f"missing_{name}").cast("double").alias("value"))
        for name in missing
    ]
    out = agg.select(_explode(entries).alias("e")).select("e.*")
    keep = ~F.col("metric").startswith("missing_") | (F.col("value") > 0)
    return out.where(keep)


def exploration_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Profile the inputs: write the metrics and each input's columns and types; return the metrics."""
    tables = {n: spark.read.parquet(readers.table_path(base_dir, n))
              for n in ("card_txns", "card_accounts", "card_holders", "merchant_codes")}
    profiling.schema_profile(spark, tables).write.mode("errorifexists").parquet(f"{out_dir}/schemas")
    exploration_metrics(readers.read_transactions(spark, base_dir)).write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


# ---------------------------------------------------------------- amounts and time

def amount_time_report(tx: DataFrame) -> DataFrame:
    """``(section, label, n, value)`` with sections stat, band, hour and weekday."""
    rows = unique_rows(tx, "amount", "hour", "ts")
    positive = rows.where(F.col("amount") > 0)
    n_pos = F.col("n_pos")
    stats = positive.agg(
        F.count(F.lit(1)).alias("n"),
        decimal_mean(F.sum("amount"), F.count(F.lit(1))).alias("mean"),
        F.min("amount").cast("double").alias("min"),
        F.max("amount").cast("double").alias("max"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev"),
    )
    median = exact_percentile(positive.select(F.col("amount").cast("double").alias("a")), "a", 50).select("value").scalar()
    entries = [F.struct(F.lit(k).alias("label"), F.col(k).alias("value")) for k in ("mean", "min", "max", "stddev")]
    entries.append(F.struct(F.lit("median").alias("label"), median.alias("value")))
    stat_rows = stats.select(_explode(entries).alias("e"), "n").select(
        F.lit("stat").alias("section"), "e.label", "n", "e.value"
    ).where(F.col("n") > 0)
    label = F.lit(None).cast("string")
    for no, name, _ in BANDS:
        label = F.when(F.col("band_no") == no, F.lit(name)).otherwise(label)
    band_counts = positive.groupBy(amount_band().alias("band_no")).agg(F.count(F.lit(1)).alias("n"))
    bands = band_counts.withColumn("n_pos", positive.agg(F.count(F.lit(1))).scalar()).select(
        F.lit("band").alias("section"), label.alias("label"), "n", pct("n", n_pos).alias("value")
    )
    all_rows = rows.agg(F.count(F.lit(1))).scalar()
    total = F.col("total")
    hours = rows.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "total", all_rows
    ).select(
        F.lit("hour").alias("section"), F.col("hour").cast("string").alias("label"), "n", pct("n", total).alias("value")
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    days = rows.where(F.col("ts").isNotNull()).groupBy(F.dayofweek("ts").alias("wd")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "total", all_rows
    ).select(
        F.lit("weekday").alias("section"), F.element_at(names, F.col("wd")).alias("label"), "n", pct("n", total).alias("value")
    )
    return stat_rows.unionByName(bands).unionByName(hours).unionByName(days)


def amount_time_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the amount and time report, one folder per section; return it."""
    report = amount_time_report(transactions(readers.read_transactions(spark, base_dir)))
    report.write.mode("errorifexists").partitionBy("section").parquet(out_dir)
    return spark.read.schema(report.schema).parquet(out_dir).select("section", "label", "n", "value")


# ---------------------------------------------------------------- categories and errors

RANKING_COLUMNS = ("ranking", "rank", "item", "n", "n_errors", "value")


def _ranked(df: DataFrame, ranking: str, k: int, measure: str) -> DataFrame:
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col("item").asc_nulls_last())
    out = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return out.select(F.lit(ranking).alias("ranking"), "rank", "item", "n", "n_errors", "value")


def _top_per_key(counts: DataFrame, key: str, k: int, order: Column) -> DataFrame:
    """Top ``k`` rows of a per-card or per-client table, without ranking the whole table in one task."""
    return counts.orderBy(order, F.col(key).cast("string")).limit(k)


def category_error_report(tx: DataFrame, codes_raw: DataFrame) -> DataFrame:
    """``(ranking, rank, item, n, n_errors, value)`` for five rankings of categories, errors, cards, clients."""
    stats = categories.category_stats(tx, codes_raw)
    volume = stats.select(
        F.col("merchant_category").alias("item"), F.col("n_tx").alias("n"),
        F.lit(None).cast("long").alias("n_errors"), decimal_mean("total_amount", "n_amounts").alias("value"),
    )
    err_stats = categories.category_stats(tx, codes_raw, errors_only=True)
    by_errors = err_stats.select(
        F.col("merchant_category").alias("item"), F.col("n_tx").alias("n"),
        F.lit(None).cast("long").alias("n_errors"), decimal_mean("total_amount", "n_amounts").alias("value"),
    )
    types = errors.error_types(tx, k=15).select(
        F.col("errors").alias("item"), "n", F.lit(None).cast("long").alias("n_errors"), F.lit(None).cast("double").alias("value")
    )
    cards = error_counts(tx, "card_id").where(F.col("n_errors") > 0)
    cards = _top_per_key(cards, "card_id", 10, F.desc("error_pct")).select(
        F.col("card_id").cast("string").alias("item"), F.col("n_tx").alias("n"), "n_errors", F.col("error_pct").alias("value")
    )
    clients = error_counts(tx, "client_id").where(F.col("error_pct") > 5)
    clients = _top_per_key(clients, "client_id", 10, F.desc("error_pct")).select(
        F.col("client_id").cast("string").alias("item"), F.col("n_tx").alias("n"), "n_errors", F.col("error_pct").alias("value")
    )
    return (
        _ranked(volume, "category_volume", 10, "n")
        .unionByName(_ranked(by_errors, "category_errors", 10, "n"))
        .unionByName(_ranked(types, "error_types", 15, "n"))
        .unionByName(_ranked(cards, "card_error_rate", 10, "value"))
        .unionByName(_ranked(clients, "client_error_rate", 10, "value"))
    )


def category_error_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Build the code lookup, write it and the rankings report; return the report."""
    codes_raw = readers.read_merchant_codes(spark, base_dir)
    categories.category_codes(codes_raw).write.mode("errorifexists").parquet(f"{out_dir}/category_lookup")
    tx = transactions(readers.read_transactions(spark, base_dir))
    report = category_error_report(tx, codes_raw)
    report.write.mode("errorifexists").partitionBy("ranking").parquet(f"{out_dir}/rankings")
    return spark.read.schema(report.schema).parquet(f"{out_dir}/rankings").select(*RANKING_COLUMNS)


# ---------------------------------------------------------------- screening

def card_day_city_partials(tx: DataFrame) -> DataFrame:
    """Per (card_id, day, in-person city or null): rows, positive spend and error rows, copies removed."""
    rows = unique_rows(tx, "card_id", "day", "amount", "is_error", "city")
    return rows.groupBy("card_id", "day", "city").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum(positive_amount()).alias("spend"),
        F.count_if("is_error").alias("n_errors"),
    )


def screening_from_partials(partials: DataFrame, th: Thresholds = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The card-day indicator table and the suspicious-card table, both from the partials table."""
    card_day = partials.where(F.col("day").isNotNull()).groupBy("card_id", "day").agg(
        F.sum("n_tx").alias("n_tx"),
        F.sum("spend").cast("decimal(18,2)").alias("spend"),
        F.sum("n_errors").alias("n_errors"),
        F.count("city").alias("n_cities"),
    )
    has_day = F.col("day").isNotNull()
    per_day = partials.groupBy("card_id", "day").agg(
        F.sum("n_tx").alias("n_tx"), F.sum("spend").alias("spend"), F.sum("n_errors").alias("n_errors")
    )
    cards = per_day.groupBy("card_id").agg(
        F.sum("n_tx").alias("n_tx"),
        F.sum("n_errors").alias("n_errors"),
        F.max(F.when(has_day, F.col("n_tx"))).alias("max_day_tx"),
        F.max(F.when(has_day, F.col("spend"))).alias("max_day_spend"),
    )
    cities = partials.where(F.col("city").isNotNull()).groupBy("card_id").agg(F.count_distinct("city").alias("n_cities"))
    measures = cards.join(cities, "card_id", "left")
    flags = {
        "daily_count": F.coalesce(F.col("max_day_tx") > th.daily_count, F.lit(False)),
        "daily_spend": F.coalesce(F.col("max_day_spend") > th.daily_spend, F.lit(False)),
        "many_cities": F.coalesce(F.col("n_cities") > th.many_cities, F.lit(False)),
        "error_ratio": F.coalesce(pct("n_errors", "n_tx") > th.error_ratio, F.lit(False)),
    }
    flagged = measures.select("card_id", *[v.alias(k) for k, v in flags.items()])
    n_rules = sum(F.col(k).cast("int") for k in flags).cast("int")
    suspicious = flagged.withColumn("n_rules", n_rules).where(F.col("n_rules") > 0)
    return card_day, suspicious


def fraud_screening_job(spark: SparkSession, base_dir: str, out_dir: str, th: Thresholds = DEFAULT) -> DataFrame:
    """Screen every card on all rows; write the card-day and suspicious-card tables; return the latter.

    The transactions are scanned and de-duplicated once, into a (card, day,
    city) partials table written to ``out_dir``; the card-day table and
    every rule are computed from that far smaller table.
    """
    tx = transactions(readers.read_transactions(spark, base_dir))
    card_day_city_partials(tx).write.mode("errorifexists").parquet(f"{out_dir}/card_day_city")
    partials = spark.read.parquet(f"{out_dir}/card_day_city")
    card_day, suspicious = screening_from_partials(partials, th)
    card_day.write.mode("errorifexists").parquet(f"{out_dir}/card_day")
    suspicious.write.mode("errorifexists").parquet(f"{out_dir}/suspicious_cards")
    return spark.read.parquet(f"{out_dir}/suspicious_cards")


# ---------------------------------------------------------------- reference SQL

_MISSING_TESTS = (
    ("id", "id IS NULL"), ("date", "date IS NULL OR date = ''"), ("client_id", "client_id IS NULL"),
    ("card_id", "card_id IS NULL"), ("amount", "amount IS NULL OR amount = ''"),
    ("use_chip", "use_chip IS NULL OR use_chip = ''"), ("merchant_id", "merchant_id IS NULL"),
    ("merchant_city", "merchant_city IS NULL OR merchant_city = ''"),
    ("merchant_state", "merchant_state IS NULL OR merchant_state = ''"), ("zip", "zip IS NULL"),
    ("mcc", "mcc IS NULL"), ("errors", "errors IS NULL OR errors = ''"),
)

EXPLORATION_JOB_SQL = f"""WITH r AS (SELECT DISTINCT * FROM card_txns),
a AS (SELECT count(*) AS n_tx, count(DISTINCT client_id) AS n_clients, count(DISTINCT card_id) AS n_cards,
  count(DISTINCT merchant_id) AS n_merchants,
  count(*) FILTER (WHERE TRY_CAST(replace(amount, '$', '') AS DECIMAL(18,2)) <= 0) AS n_non_positive,
  count(*) FILTER (WHERE errors IS NOT NULL AND errors <> '') AS n_error,
  {", ".join(f"count(*) FILTER (WHERE {t}) AS missing_{c}" for c, t in _MISSING_TESTS)}
  FROM r),
m AS (
  SELECT 'n_tx' AS metric, CAST(n_tx AS DOUBLE) AS value FROM a
  UNION ALL SELECT 'n_clients', n_clients FROM a
  UNION ALL SELECT 'n_cards', n_cards FROM a
  UNION ALL SELECT 'n_merchants', n_merchants FROM a
  UNION ALL SELECT 'tx_per_client', {ratio_sql('n_tx', 'n_clients')} FROM a
  UNION ALL SELECT 'tx_per_card', {ratio_sql('n_tx', 'n_cards')} FROM a
  UNION ALL SELECT 'tx_per_merchant', {ratio_sql('n_tx', 'n_merchants')} FROM a
  UNION ALL SELECT 'n_non_positive', n_non_positive FROM a
  UNION ALL SELECT 'pct_non_positive', {pct_sql('n_non_positive', 'n_tx')} FROM a
  UNION ALL SELECT 'n_error', n_error FROM a
  UNION ALL SELECT 'pct_error', {pct_sql('n_error', 'n_tx')} FROM a
  {" ".join(f"UNION ALL SELECT 'missing_{c}', missing_{c} FROM a WHERE missing_{c} > 0" for c, _ in _MISSING_TESTS)}
)
SELECT metric, value FROM m"""

AMOUNT_TIME_JOB_SQL = f"""WITH {TX_CTE},
p AS (SELECT amount FROM tx WHERE amount > 0),
np AS (SELECT count(*) AS n FROM p),
al AS (SELECT count(*) AS n FROM tx),
med AS (SELECT min(v) FILTER (WHERE cd >= 0.5) AS m FROM
        (SELECT CAST(amount AS DOUBLE) AS v, cume_dist() OVER (ORDER BY amount) AS cd FROM p)),
st AS (SELECT count(*) AS n, CAST(sum(amount) AS DOUBLE) / count(*) AS mean, CAST(min(amount) AS DOUBLE) AS mn,
              CAST(max(amount) AS DOUBLE) AS mx, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM p),
b AS (SELECT CASE WHEN amount < 10 THEN '<10' WHEN amount < 50 THEN '10-50' WHEN amount < 200 THEN '50-200' ELSE '>=200' END AS label,
             count(*) AS n FROM p GROUP BY 1),
h AS (SELECT CAST(hour AS VARCHAR) AS label, count(*) AS n FROM tx WHERE hour IS NOT NULL GROUP BY hour),
w AS (SELECT ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dayofweek(ts) + 1] AS label,
             count(*) AS n FROM tx WHERE ts IS NOT NULL GROUP BY 1)
SELECT 'stat' AS section, 'mean' AS label, n, mean AS value FROM st WHERE n > 0
UNION ALL SELECT 'stat', 'min', n, mn FROM st WHERE n > 0
UNION ALL SELECT 'stat', 'max', n, mx FROM st WHERE n > 0
UNION ALL SELECT 'stat', 'stddev', n, sd FROM st WHERE n > 0
UNION ALL SELECT 'stat', 'median', st.n, med.m FROM st, med WHERE st.n > 0
UNION ALL SELECT 'band', label, b.n, {pct_sql('b.n', 'np.n')} FROM b, np
UNION ALL SELECT 'hour', label, h.n, {pct_sql('h.n', 'al.n')} FROM h, al
UNION ALL SELECT 'weekday', label, w.n, {pct_sql('w.n', 'al.n')} FROM w, al"""

CATEGORY_ERROR_JOB_SQL = f"""WITH {TX_CTE}, {CATEGORY_CTE},
e AS (SELECT tx.*, codes.merchant_category FROM tx LEFT JOIN codes ON tx.mcc = codes.mcc_code),
cv AS (SELECT merchant_category AS item, count(*) AS n, NULL::BIGINT AS n_errors,
              CAST(sum(amount) AS DOUBLE) / count(amount) AS value FROM e GROUP BY 1),
ce AS (SELECT merchant_category AS item, count(*) AS n, NULL::BIGINT AS n_errors,
              CAST(sum(amount) AS DOUBLE) / count(amount) AS value FROM e WHERE is_error GROUP BY 1),
et AS (SELECT errors AS item, count(*) AS n, NULL::BIGINT AS n_errors, NULL::DOUBLE AS value FROM e WHERE is_error GROUP BY 1),
cr AS (SELECT CAST(card_id AS VARCHAR) AS item, count(*) AS n, count(*) FILTER (WHERE is_error) AS n_errors,
              {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS value FROM e GROUP BY card_id HAVING count(*) FILTER (WHERE is_error) > 0),
kr AS (SELECT CAST(client_id AS VARCHAR) AS item, count(*) AS n, count(*) FILTER (WHERE is_error) AS n_errors,
              {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS value FROM e GROUP BY client_id),
r AS (
  SELECT 'category_volume' AS ranking, row_number() OVER (ORDER BY n DESC, item ASC NULLS LAST) AS rank, * FROM cv
  UNION ALL SELECT 'category_errors', row_number() OVER (ORDER BY n DESC, item ASC NULLS LAST), * FROM ce
  UNION ALL SELECT 'error_types', row_number() OVER (ORDER BY n DESC, item ASC NULLS LAST), * FROM et
  UNION ALL SELECT 'card_error_rate', row_number() OVER (ORDER BY value DESC, item ASC NULLS LAST), * FROM cr
  UNION ALL SELECT 'client_error_rate', row_number() OVER (ORDER BY value DESC, item ASC NULLS LAST), * FROM kr WHERE value > 5
)
SELECT ranking, CAST(rank AS INTEGER) AS rank, item, n, n_errors, value FROM r
WHERE rank <= CASE ranking WHEN 'error_types' THEN 15 ELSE 10 END"""

FRAUD_SCREENING_JOB_SQL = f"""WITH {TX_CTE},
d AS (SELECT card_id, day, count(*) AS n, sum(amount) FILTER (WHERE amount > 0) AS spend
      FROM tx WHERE day IS NOT NULL GROUP BY card_id, day),
dm AS (SELECT card_id, max(n) AS mt, max(spend) AS ms FROM d GROUP BY card_id),
ci AS (SELECT card_id, count(DISTINCT city) AS nc FROM tx WHERE city IS NOT NULL GROUP BY card_id),
er AS (SELECT card_id, {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS e FROM tx GROUP BY card_id),
f AS (SELECT er.card_id, coalesce(mt > 15, false) AS daily_count, coalesce(ms > 2000, false) AS daily_spend,
             coalesce(nc > 5, false) AS many_cities, coalesce(e > 5, false) AS error_ratio
      FROM er LEFT JOIN dm USING (card_id) LEFT JOIN ci USING (card_id)),
g AS (SELECT *, CAST(daily_count AS INTEGER) + CAST(daily_spend AS INTEGER) + CAST(many_cities AS INTEGER)
              + CAST(error_ratio AS INTEGER) AS n_rules FROM f)
SELECT * FROM g WHERE n_rules > 0"""
