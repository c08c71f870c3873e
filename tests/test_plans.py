"""Physical plans: no Python in any query, pruned scans, broadcast lookups, one scan where promised."""

import tempfile

import pytest
from cardlens.operators.evaluation import fraud_labels
from cardlens.plans import queries as q
from cardlens.sources import readers
from reference import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
LAZY_QUERIES = [
    "card_day_counts", "suspicious_cards", "card_profile", "rule_counts",
     "top_categories_by_volume",
    "category_error_rate", "rule_evaluation", "threshold_sweep",
    "missing_profile_full", "quality_summary",
]

# queries that shuffle transactions by id to drop copies
DEDUPLICATED = [
    "fraud_rate_by_channel",
    "merchant_risk",
    "fraud_rate_by_hour",
    "label_suspicious_cards",
    "rule_evaluation",
    "threshold_sweep",
    "quality_summary",
    "missing_profile_full",
    "category_fraud_rate",
    "card_day_count_stats",
    "card_day_counts",
    "rule_daily_count",
    "top_card_days_by_count",
    "missing_profile",
    "missing_location_by_channel",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_in_plans(spark, name):
    text = plan(getattr(q, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    text = plan(q.card_day_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,date:string,card_id:bigint>" in text or (
        "struct<id:bigint,date:string,card_id:bigint>" in text
    )


def test_category_lookup_is_broadcast(spark):
    text = plan(q.top_categories_by_volume(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_screening_scans_transactions_at_most_twice(spark):
    text = plan(q.suspicious_cards(spark, data_dir("sf0.001")))
    assert text.count("card_txns.parquet") <= 2


@pytest.mark.parametrize("name", DEDUPLICATED)
def test_copies_are_dropped_in_partitions_that_are_never_merged(spark, name):
    text = plan(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in text
    assert "REPARTITION_BY_COL" not in text


def test_repeated_labels_are_dropped_after_the_shuffle_only(spark):
    text = plan(fraud_labels(readers.read_fraud_labels(spark, data_dir("sf0.001"))))
    assert text.count("Exchange") == 1 and text.rindex("Aggregate") < text.index("Exchange")
