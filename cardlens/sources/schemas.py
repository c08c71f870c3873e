"""Declared schemas of the raw inputs, as they are stored.

Reading with a declared schema skips inference (a full extra pass over text
inputs) and makes a drifted file fail loudly instead of silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_TRANSACTIONS = _schema(
    ("id", LongType()),
    ("date", StringType()),
    ("client_id", LongType()),
    ("card_id", LongType()),
    ("amount", StringType()),
    ("use_chip", StringType()),
    ("merchant_id", LongType()),
    ("merchant_city", StringType()),
    ("merchant_state", StringType()),
    ("zip", DoubleType()),
    ("mcc", LongType()),
    ("errors", StringType()),
)

RAW_CARDS = _schema(
    ("id", LongType()),
    ("client_id", LongType()),
    ("card_brand", StringType()),
    ("card_type", StringType()),
    ("card_number", StringType()),
    ("expires", StringType()),
    ("cvv", LongType()),
    ("has_chip", StringType()),
    ("num_cards_issued", LongType()),
    ("credit_limit", StringType()),
    ("acct_open_date", StringType()),
    ("year_pin_last_changed", LongType()),
    ("card_on_dark_web", StringType()),
)

RAW_HOLDERS = _schema(
    ("id", LongType()),
    ("current_age", LongType()),
    ("retirement_age", LongType()),
    ("birth_year", LongType()),
    ("birth_month", LongType()),
    ("gender", StringType()),
    ("address", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("per_capita_income", StringType()),
    ("yearly_income", StringType()),
    ("total_debt", StringType()),
    ("credit_score", LongType()),
    ("num_credit_cards", LongType()),
)

RAW_MERCHANT_CODES = _schema(("code", StringType()), ("category", StringType()))

RAW_FRAUD_LABELS = _schema(("transaction_id", LongType()), ("target", StringType()))

CITY_POINTS = _schema(
    ("merchant_city", StringType()),
    ("merchant_state", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

# Typed tables produced by the ingest jobs.
TRANSACTIONS = _schema(
    ("id", LongType()),
    ("ts", TimestampNTZType()),
    ("client_id", LongType()),
    ("card_id", LongType()),
    ("amount", DecimalType(18, 2)),
    ("use_chip", StringType()),
    ("merchant_id", LongType()),
    ("merchant_city", StringType()),
    ("merchant_state", StringType()),
    ("zip", StringType()),
    ("mcc", IntegerType()),
    ("errors", StringType()),
)

FRAUD_LABELS = _schema(("id", LongType()), ("is_fraud", BooleanType()))

CATEGORY_LOOKUP = _schema(("mcc_code", IntegerType()), ("merchant_category", StringType()))

CARD_DAY = _schema(
    ("card_id", LongType()),
    ("day", DateType()),
    ("n_tx", LongType()),
    ("spend", DecimalType(18, 2)),
    ("n_errors", LongType()),
)

RAW_SCHEMAS = {
    "card_txns": RAW_TRANSACTIONS,
    "card_accounts": RAW_CARDS,
    "card_holders": RAW_HOLDERS,
    "merchant_codes": RAW_MERCHANT_CODES,
    "fraud_labels": RAW_FRAUD_LABELS,
    "city_points": CITY_POINTS,
}
