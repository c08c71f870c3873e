"""Readers for the raw inputs.

Every reader takes an explicit location and a declared schema.  Parquet is
the default storage; CSV (header, as exported by card processors) and JSON
are read with the same schemas so no inference pass runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from cardlens.sources.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def read_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_accounts")


def read_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_holders")


def read_merchant_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "merchant_codes")


def read_fraud_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fraud_labels")


def read_city_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_points")


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a header CSV export; with no schema the types are inferred (an extra pass).

    Leading and trailing spaces are kept: city names that differ only by a
    trailing space are different values in the source.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "PERMISSIVE").csv(path)


def read_code_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON dictionary ``{"code": "category", ...}`` as rows ``(code, category)``.

    The document is parsed into one map column instead of one inferred column
    per key, then exploded, so the schema stays fixed whatever the codes.  The
    dictionary is a small reference file (about a hundred codes).
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", MapType(StringType(), StringType())).alias("codes"))
    return parsed.select(F.explode("codes").alias("code", "category"))


def read_label_json(spark: SparkSession, path: str) -> DataFrame:
    """Read fraud labels stored as JSON Lines ``{"transaction_id": ..., "target": ...}``.

    One record per line lets Spark split the file across tasks; the declared
    schema avoids an inference pass over the whole input.
    """
    return spark.read.schema(RAW_SCHEMAS["fraud_labels"]).json(path)
