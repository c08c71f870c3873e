"""Ready-to-run queries over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``card_txns.parquet``, ``merchant_codes.parquet``, ...), reads what it needs
with declared schemas and returns the lazy result DataFrame.  The work itself
lives in ``cardlens.operators``; these functions only wire inputs to
operators so that a scheduler (or a notebook) can call any analysis by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import (
    amounts, categories, evaluation, indicators, investigation, profiling, regions, rings, screening,
    
)
from cardlens.operators.prepare import transactions
from cardlens.plans import jobs
from cardlens.plans.storage import run_folder
from cardlens.sources import activity, ingest, readers, repair


def load_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical (typed, copies kept) transactions of ``base_dir``."""
    return transactions(readers.read_transactions(spark, base_dir))


# ---------------------------------------------------------------- indicators

def card_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_day_counts(load_transactions(spark, base_dir))


def card_day_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_day_count_stats(load_transactions(spark, base_dir))


def card_day_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_day_spend(load_transactions(spark, base_dir))


def card_day_spend_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_day_spend_stats(load_transactions(spark, base_dir))


def card_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_city_counts(load_transactions(spark, base_dir))


def card_city_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_city_counts_approx(load_transactions(spark, base_dir))


def card_city_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_city_stats(load_transactions(spark, base_dir))


def card_error_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_error_ratio(load_transactions(spark, base_dir))


def card_error_ratio_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_error_ratio_stats(load_transactions(spark, base_dir))


def card_day_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.card_day_cities(load_transactions(spark, base_dir))


def daily_city_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.daily_city_distribution(load_transactions(spark, base_dir))


def top_card_days_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.top_card_days_by_count(load_transactions(spark, base_dir))


def top_card_days_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.top_card_days_by_spend(load_transactions(spark, base_dir))


def indicator_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.indicator_percentiles(load_transactions(spark, base_dir))


def approx_indicator_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.approx_indicator_percentiles(load_transactions(spark, base_dir))


# ---------------------------------------------------------------- screening

def rule_daily_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.rule_daily_count(load_transactions(spark, base_dir))


def rule_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.rule_daily_spend(load_transactions(spark, base_dir))


def rule_many_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.rule_many_cities(load_transactions(spark, base_dir))


def rule_error_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.rule_error_ratio(load_transactions(spark, base_dir))


def suspicious_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.suspicious_cards(load_transactions(spark, base_dir))


def rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.rule_counts(load_transactions(spark, base_dir))


def suspicious_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.suspicious_share(load_transactions(spark, base_dir))


def repeatable_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.repeatable_sample(readers.read_transactions(spark, base_dir))


def sample_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.sample_screening(readers.read_transactions(spark, base_dir))


def card_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.card_profile(load_transactions(spark, base_dir))


def suspicious_card_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.suspicious_card_profiles(load_transactions(spark, base_dir))


def card_risk_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening.card_risk_levels(load_transactions(spark, base_dir))


# ---------------------------------------------------------------- profiling

def _codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return readers.read_merchant_codes(spark, base_dir)


def entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.entity_counts(load_transactions(spark, base_dir))


def approx_entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_entity_counts(load_transactions(spark, base_dir))


def entity_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.entity_ratios(load_transactions(spark, base_dir))


def cards_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.cards_per_client(load_transactions(spark, base_dir))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_profile(readers.read_transactions(spark, base_dir))


def missing_profile_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_profile_full(readers.read_transactions(spark, base_dir))


def non_positive_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.non_positive_share(load_transactions(spark, base_dir))


def error_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.error_share(load_transactions(spark, base_dir))


def refund_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.refund_examples(load_transactions(spark, base_dir))


def missing_mcc_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_mcc_share(load_transactions(spark, base_dir), _codes(spark, base_dir))


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.quality_summary(load_transactions(spark, base_dir))


def missing_location_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_location_by_channel(load_transactions(spark, base_dir))


def _raw_tables(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Raw tables with the types they are stored with (no declared schema)."""
    return {n: spark.read.parquet(readers.table_path(base_dir, n)) for n in names}


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("card_txns", "card_accounts", "card_holders", "merchant_codes")
    return profiling.schema_profile(spark, _raw_tables(spark, base_dir, names))


def type_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("card_txns", "card_accounts", "card_holders")
    return profiling.type_audit({n: readers.read_table(spark, base_dir, n) for n in names})


# ---------------------------------------------------------------- amounts and time

def amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return amounts.amount_stats(load_transactions(spark, base_dir))


def amount_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return amounts.amount_median(load_transactions(spark, base_dir))


def amount_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return amounts.amount_median_approx(load_transactions(spark, base_dir))


def amount_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return amounts.amount_bands(load_transactions(spark, base_dir))


def high_amount_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return amounts.high_amount_share(load_transactions(spark, base_dir))


# ---------------------------------------------------------------- categories

def enrich_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.enrich_category(load_transactions(spark, base_dir), _codes(spark, base_dir))


def top_categories_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.top_categories_by_volume(load_transactions(spark, base_dir), _codes(spark, base_dir))


def top_categories_by_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.top_categories_by_errors(load_transactions(spark, base_dir), _codes(spark, base_dir))


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.category_totals(load_transactions(spark, base_dir), _codes(spark, base_dir))


def top_categories_by_avg_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.top_categories_by_avg_amount(load_transactions(spark, base_dir), _codes(spark, base_dir))


def category_error_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.category_error_share(load_transactions(spark, base_dir), _codes(spark, base_dir))


def category_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.category_error_rate(load_transactions(spark, base_dir), _codes(spark, base_dir))


# ---------------------------------------------------------------- errors


# ---------------------------------------------------------------- risk signals


# ---------------------------------------------------------------- evaluation against labels

def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return readers.read_fraud_labels(spark, base_dir)


def label_suspicious_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.label_suspicious_cards(load_transactions(spark, base_dir), _labels(spark, base_dir))


def rule_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.rule_evaluation(load_transactions(spark, base_dir), _labels(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(load_transactions(spark, base_dir), _labels(spark, base_dir))


def category_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.category_fraud_rate(
        load_transactions(spark, base_dir), _codes(spark, base_dir), _labels(spark, base_dir)
    )


def fraud_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.fraud_rate_by_hour(load_transactions(spark, base_dir), _labels(spark, base_dir))


def fraud_rate_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.fraud_rate_by_channel(load_transactions(spark, base_dir), _labels(spark, base_dir))


def merchant_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.merchant_risk(load_transactions(spark, base_dir), _labels(spark, base_dir))


def suspicious_card_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.suspicious_card_context(
        load_transactions(spark, base_dir), readers.read_cards(spark, base_dir), readers.read_holders(spark, base_dir)
    )


def indicator_power(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.indicator_power(load_transactions(spark, base_dir), _labels(spark, base_dir))


def regional_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return regions.regional_fraud_rate(load_transactions(spark, base_dir), _labels(spark, base_dir), readers.read_city_points(spark, base_dir))


# ---------------------------------------------------------------- investigation


def fraud_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rings.fraud_rings(load_transactions(spark, base_dir), _labels(spark, base_dir))


def threshold_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return investigation.threshold_drift(load_transactions(spark, base_dir))


def card_record_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return investigation.card_record_conflicts(
        load_transactions(spark, base_dir), readers.read_cards(spark, base_dir), readers.read_holders(spark, base_dir)
    )


def compromise_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return investigation.compromise_points(load_transactions(spark, base_dir), _labels(spark, base_dir))


def card_first_seen_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return investigation.card_first_seen_city(load_transactions(spark, base_dir))


# ---------------------------------------------------------------- ingest

def transaction_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed and quarantine tables under a new run folder; return the typed table."""
    result = ingest.write_transactions(readers.read_transactions(spark, base_dir), run_folder(spark, "transaction_ingest"))
    return ingest.read_typed_transactions(spark, result.typed)


def card_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    path = ingest.write_table(ingest.typed_cards(readers.read_cards(spark, base_dir)), run_folder(spark, "card_ingest"))
    return spark.read.parquet(path)


def holder_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    path = ingest.write_table(ingest.typed_holders(readers.read_holders(spark, base_dir)), run_folder(spark, "holder_ingest"))
    return spark.read.parquet(path)


def category_code_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    path = ingest.write_table(ingest.category_code_table(_codes(spark, base_dir)), run_folder(spark, "category_code_ingest"))
    return spark.read.parquet(path)


def fraud_label_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    path = ingest.write_table(ingest.label_table(_labels(spark, base_dir)), run_folder(spark, "fraud_label_ingest"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- jobs

def exploration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.exploration_job(spark, base_dir, run_folder(spark, "exploration_job"))


def amount_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.amount_time_job(spark, base_dir, run_folder(spark, "amount_time_job"))


def category_error_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.category_error_job(spark, base_dir, run_folder(spark, "category_error_job"))


def fraud_screening_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.fraud_screening_job(spark, base_dir, run_folder(spark, "fraud_screening_job"))


def active_entities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one summary per day; return the active clients, cards and merchants of every period from these alone."""
    table = run_folder(spark, "active_entities")
    activity.summarise_days(spark, table, load_transactions(spark, base_dir), 0)
    return activity.active_entities(activity.kept_days(spark, table))


def quarantine_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the transactions, repair what was set aside, and report on every such row."""
    table = run_folder(spark, "repaired_transactions")
    repair.merge_checked(spark, table, readers.read_transactions(spark, base_dir), 0)
    repair.repair_quarantine(spark, table, 1)
    return repair.repair_report(spark, table)
