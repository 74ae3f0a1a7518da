"""Job entry points that build and query sketches from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.sketches import bloom, traffic
from cardwarden.sources.dataset import read_bank, read_table
from cardwarden.storage.table import publish


def approx_active_cards(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store a card sketch per city and day, and estimate active cards from the stored sketches."""
    bank = read_bank(spark, data_dir)
    sketches = traffic.build_daily_card_sketches(bank.transactions, bank.terminals)
    return traffic.estimate_active_cards(publish(sketches, "card_sketches", location))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per city and operation type."""
    bank = read_bank(spark, data_dir)
    return traffic.estimate_amount_quantiles(bank.transactions, bank.terminals)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for at least 0.1% of all transactions."""
    return traffic.find_heavy_hitters(read_table(spark, data_dir, "fact_transactions"))


def blacklist_prescreen(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store the blacklist as a Bloom filter, and flag the clients who need an exact check."""
    bloom_filter = bloom.build_bloom_filter(
        read_table(spark, data_dir, "feed_blacklist"), "passport_num"
    )
    stored_filter = publish(bloom_filter, "blacklist_filter", location)
    clients = read_table(spark, data_dir, "dim_clients").select(
        "client_id", "passport_num"
    )
    return bloom.with_candidate_flag(clients, "passport_num", stored_filter)
