"""Investigation jobs that run on a dataset directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.business_dates import REPORT_DATE
from cardwarden.investigation import (
    casework,
    documents,
    hop_analysis,
    probing_analysis,
    terminals,
)
from cardwarden.rules.hits import find_hits, flag_transactions
from cardwarden.rules.report import find_fraud_events
from cardwarden.sources.dataset import read_bank, read_feeds, read_source_tables
from cardwarden.staging.feeds import (
    validate_blacklist,
    validate_terminals,
    validate_transactions,
)
from cardwarden.storage.scratch import materialize
from cardwarden.warehouse.loads import new_blacklist_entries, new_transactions


def city_hop_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-hop hit with its number of conflicting transactions and the nearest one."""
    return hop_analysis.build_hop_evidence(read_bank(spark, data_dir))


def city_hop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card movements between each pair of cities, and how many were implausibly fast."""
    return hop_analysis.hop_routes(read_bank(spark, data_dir))


def city_hop_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the city-hop rule's alert volume under six time limits."""
    return hop_analysis.sweep_hop_limits(read_bank(spark, data_dir))


def city_hop_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare city-hop hits by as-of and current terminal city, on stored and new transactions."""
    bank = read_bank(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    new_rows = new_transactions(
        validate_transactions(feeds.transactions).accepted, bank.transactions
    )
    new_rows = materialize(new_rows.select(bank.transactions.columns), "landed")
    updated_bank = replace(bank, transactions=bank.transactions.unionByName(new_rows))
    return hop_analysis.compare_as_of_and_current_hops(
        updated_bank, validate_terminals(feeds.terminals).accepted
    )


def amount_probing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sequence of rejected attempts leading to each amount-probing hit."""
    return probing_analysis.find_probing_chains(read_bank(spark, data_dir))


def amount_probing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount-probing rule's alert volume under twelve parameter combinations."""
    return probing_analysis.sweep_probing_limits(read_bank(spark, data_dir))


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fraud report's hits, persons and newly flagged persons by day and rule."""
    return casework.summarize_daily_hits(find_fraud_events(read_bank(spark, data_dir)))


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's report rows into cases, so that each incident is investigated once."""
    return casework.group_events_into_cases(
        find_fraud_events(read_bank(spark, data_dir))
    )


def fraud_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-priority clients for investigation."""
    return casework.rank_clients(find_hits(read_bank(spark, data_dir)))


def fraud_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the four rules, with the successful amount per combination."""
    bank = read_bank(spark, data_dir)
    return casework.measure_rule_overlap(
        flag_transactions(bank.transactions, find_hits(bank))
    )


def review_sample(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Sample 200 random hits per rule for manual review, with their sampling weights."""
    return casework.sample_hits(find_hits(read_bank(spark, data_dir)), seed=seed)


def terminal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's rejections, behavioural hits and rank within its city."""
    return terminals.score_terminals(read_bank(spark, data_dir))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely points of compromise: terminals that victims used in the week before a hit."""
    return terminals.points_of_compromise(read_bank(spark, data_dir))


def blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each blacklisted client's activity before and since the blacklist entry date."""
    bank = read_bank(spark, data_dir)
    entries = new_blacklist_entries(validate_blacklist(bank.blacklist).accepted)
    return documents.summarize_blacklist_activity(bank, entries)


def stale_dimension_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false or missed expiry alerts caused by dimensions never receiving source updates."""
    bank = read_bank(spark, data_dir)
    sources = read_source_tables(spark, data_dir)
    return documents.find_expiry_mismatches(bank, sources)


def expiring_documents(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find passports and contracts that expire within 30 days, with their card activity."""
    return documents.find_expiring_documents(read_bank(spark, data_dir), as_of)
