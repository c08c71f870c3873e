"""Building blocks for the reference SQL statements kept beside each query.

Each query in the library has, where its result can be stated in plain
SQL, a constant holding that statement in DuckDB's dialect over the raw
tables (``card_txns``, ``merchant_codes``, ...).  The test-suite runs those
statements with DuckDB and compares them with the Spark result.  The
fragments here restate the shared parsing rules once.
"""

from __future__ import annotations

# Raw transactions typed and reduced to one row per id (copies are identical),
# with the calendar day and hour, the error flag and the in-person city.
TX_CTE = """tx0 AS (
  SELECT DISTINCT id,
         try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts,
         client_id, card_id,
         TRY_CAST(replace(amount, '$', '') AS DECIMAL(18,2)) AS amount,
         use_chip, merchant_id, merchant_city, merchant_state, zip,
         CAST(mcc AS INTEGER) AS mcc, errors
  FROM card_txns
),
tx AS (
  SELECT *, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour,
         (errors IS NOT NULL AND errors <> '') AS is_error,
         CASE WHEN merchant_city IS NOT NULL AND merchant_city <> 'ONLINE' THEN merchant_city END AS city
  FROM tx0
)"""

# Category lookup: code text read as an integer.
CATEGORY_CTE = """codes AS (
  SELECT TRY_CAST(code AS INTEGER) AS mcc_code, min(category) AS merchant_category FROM merchant_codes
  WHERE TRY_CAST(code AS INTEGER) IS NOT NULL GROUP BY 1
)"""


def units_sql(num: str, den: str, digits: int = 2, scale: int = 100) -> str:
    """SQL for ``scale * num / den`` rounded half-up to ``digits`` decimals, in whole units."""
    f = scale * 10**digits
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"sign({num}) * ((2 * {f} * abs({num}) + ({den})) // (2 * ({den}))) END)"
    )


def ratio_sql(num: str, den: str, digits: int = 2, scale: int = 1) -> str:
    """SQL for ``scale * num / den`` of counts, rounded half-up, as a double."""
    return f"(CAST({units_sql(num, den, digits, scale)} AS DOUBLE) / {10**digits})"


def pct_sql(num: str, den: str, digits: int = 2) -> str:
    """SQL for ``100 num / den`` of counts, rounded half-up, as a double."""
    return ratio_sql(num, den, digits, 100)
