"""Readers: CSV exports, the JSON code dictionary and JSON Lines labels read back exactly."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from cardlens.operators import categories, evaluation
from cardlens.operators.prepare import in_person, positive, preview, transactions
from cardlens.sources import readers
from cardlens.sources.schemas import RAW_TRANSACTIONS
from reference import data_dir


def test_csv_export_reads_back_with_the_declared_schema(spark):
    raw = readers.read_transactions(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="cardlens-csv-")
    writer = raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
    writer.option("ignoreTrailingWhiteSpace", False).mode("overwrite").csv(folder + "/tx")
    back = readers.read_csv_table(spark, folder + "/tx", RAW_TRANSACTIONS)
    assert back.schema == RAW_TRANSACTIONS
    # the CSV writer turns empty text into null, so compare with that applied
    expected = raw.withColumn("errors", F.when(F.col("errors") != "", F.col("errors")))
    assert sorted(back.collect()) == sorted(expected.collect())


def test_code_dictionary_json_becomes_a_lookup(spark):
    folder = tempfile.mkdtemp(prefix="cardlens-json-")
    path = os.path.join(folder, "codes.json")
    # an invented dictionary in the exporter's layout: one object of code -> name
    with open(path, "w") as fh:
        json.dump({"5411": "Grocery Stores", "0742": "Veterinary Services", "4829": "Money Transfer", "x1": "Bad"}, fh, indent=2)
    lookup = {r.mcc_code: r.merchant_category for r in categories.category_codes(readers.read_code_dictionary(spark, path)).collect()}
    assert lookup == {5411: "Grocery Stores", 742: "Veterinary Services", 4829: "Money Transfer", None: "Bad"}


def test_label_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="cardlens-labels-")
    path = os.path.join(folder, "labels.jsonl")
    with open(path, "w") as fh:
        for tid, target in [(1, "Yes"), (2, "No"), (2, "No"), (3, " yes ")]:
            fh.write(json.dumps({"transaction_id": tid, "target": target}) + "\n")
    labels = {r.id: r.is_fraud for r in evaluation.fraud_labels(readers.read_label_json(spark, path)).collect()}
    assert labels == {1: True, 2: False, 3: True}


def test_filters_and_preview(spark):
    tx = transactions(readers.read_transactions(spark, data_dir("sf0.001")))
    assert positive(tx).where("amount <= 0").count() == 0
    assert in_person(tx).where("merchant_city = 'ONLINE'").count() == 0
    first = [r.id for r in preview(tx, 5, ["id"]).collect()]
    assert first == sorted(r.id for r in tx.orderBy("id").limit(5).collect())
