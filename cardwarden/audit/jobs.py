"""Audit jobs that run over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.audit import feeds, integrity
from cardwarden.audit.profile import profile_columns
from cardwarden.functions.file_names import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
)
from cardwarden.operators.frames import union_all
from cardwarden.schemas import SOURCE_TABLES
from cardwarden.sources import dataset
from cardwarden.sources.dataset import read_table
from cardwarden.staging.feeds import (
    validate_blacklist,
    validate_terminals,
    validate_transactions,
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that get a batch rejected, and colliding stored card numbers."""
    return integrity.find_key_violations(
        dataset.read_feeds(spark, data_dir),
        dataset.read_source_tables(spark, data_dir),
        read_table(spark, data_dir, "dim_cards"),
    )


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the warehouse."""
    return integrity.find_orphan_references(dataset.read_bank(spark, data_dir))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drift between the insert-only dimensions and their source tables."""
    return union_all(
        integrity.diff_dimension(
            stored_df, dataset.read_input(spark, data_dir, name)
        ).select(F.lit(name).alias("entity"), "*")
        for name, stored_df in dataset.read_history(
            spark, data_dir, SOURCE_TABLES
        ).items()
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions charged twice within a minute under different IDs."""
    return integrity.find_duplicate_charges(
        read_table(spark, data_dir, "fact_transactions")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received and rejected files and rows per feed and business date."""
    raw_feeds = dataset.read_feeds(spark, data_dir)
    validation_results = {
        TRANSACTIONS_FEED: validate_transactions(raw_feeds.transactions),
        TERMINALS_FEED: validate_terminals(raw_feeds.terminals),
        BLACKLIST_FEED: validate_blacklist(raw_feeds.blacklist),
    }
    return union_all(
        feeds.summarize_daily_feed_status(result.verdicts).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, result in validation_results.items()
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that the load skips, and flag conflicts with the retained version."""
    staged_df = validate_transactions(
        read_table(spark, data_dir, "feed_transaction_lines")
    ).accepted
    stored_df = read_table(spark, data_dir, "fact_transactions")
    return feeds.find_skipped_transactions(staged_df, stored_df)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction arrival delays for each business date."""
    lines_df = read_table(spark, data_dir, "feed_transaction_lines")
    return feeds.summarize_arrival_delays(validate_transactions(lines_df).accepted)


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest terminal snapshot with the stored terminal dimension."""
    staged_df = validate_terminals(
        read_table(spark, data_dir, "feed_terminals")
    ).accepted
    return feeds.diff_terminal_snapshot(
        staged_df, read_table(spark, data_dir, "dim_terminals")
    )


def blacklist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports added, dropped or re-dated between consecutive daily blacklists."""
    validation_result = validate_blacklist(
        read_table(spark, data_dir, "feed_blacklist")
    )
    return feeds.diff_blacklists(validation_result.accepted, validation_result.rejected)


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every warehouse column for nulls, distinct values, skew and padding."""
    return union_all(
        profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in dataset.HISTORY_TABLES.values()
    )
