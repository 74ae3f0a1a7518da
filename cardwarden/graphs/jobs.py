"""Link analysis jobs that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.graphs import communities, identities, traffic
from cardwarden.sources.dataset import read_bank, read_table


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of clients transitively connected through shared passports or phones."""
    return identities.find_identity_rings(read_table(spark, data_dir, "dim_clients"))


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's distance to a blacklisted client via shared passports or phones."""
    clients = read_table(spark, data_dir, "dim_clients")
    return identities.compute_blacklist_distance(
        clients, read_table(spark, data_dir, "feed_blacklist")
    )


def client_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons registered under two client ids with identical or nearly identical names."""
    return identities.find_near_duplicates(read_table(spark, data_dir, "dim_clients"))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and terminals by their proximity to blacklisted clients' cards."""
    return traffic.propagate_risk(read_bank(spark, data_dir))


def card_testing_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and terminals densely linked by rejections, a sign of organised card testing."""
    return traffic.find_rejection_k_core(
        read_table(spark, data_dir, "fact_transactions")
    )


def card_terminal_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card-terminal communities and each node's share of cross-community transactions."""
    return communities.find_communities(
        read_table(spark, data_dir, "fact_transactions")
    )


def out_of_community_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made at a terminal outside the card's community."""
    return communities.find_cross_community_transactions(
        read_table(spark, data_dir, "fact_transactions")
    )
