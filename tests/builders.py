"""Small hand-built inputs for edge-case tests.

All rows here are made up for the tests: invented ids, cities and amounts.
"""

from __future__ import annotations

from cardlens.sources.schemas import RAW_FRAUD_LABELS, RAW_MERCHANT_CODES, RAW_TRANSACTIONS


def tx_row(
    id,
    date="2024-01-10 12:00:00",
    client_id=1,
    card_id=1,
    amount="$10.00",
    use_chip="Chip Transaction",
    merchant_id=100,
    merchant_city="Kelford",
    merchant_state="NE",
    zip=12345.0,
    mcc=5411,
    errors=None,
):
    return (id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors)


def raw_transactions(spark, rows):
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


def raw_codes(spark, pairs):
    return spark.createDataFrame(pairs, RAW_MERCHANT_CODES)


def raw_labels(spark, pairs):
    return spark.createDataFrame(pairs, RAW_FRAUD_LABELS)
