"""Job entry points that build the data marts from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.marts import summaries, timelines
from cardwarden.rules.links import join_client_details
from cardwarden.sources.dataset import read_bank, read_table
from cardwarden.storage.table import publish


def card_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's transactions chronologically and compute the time gaps between them."""
    return timelines.number_card_transactions(
        read_table(spark, data_dir, "fact_transactions")
    )


def client_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the client's previous three amounts and results."""
    return timelines.build_lag_features(join_client_details(read_bank(spark, data_dir)))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's trailing 1-hour and 24-hour activity."""
    return timelines.compute_card_velocity(
        read_table(spark, data_dir, "fact_transactions")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with amounts far above their card's median."""
    return timelines.find_amount_outliers(
        read_table(spark, data_dir, "fact_transactions")
    )


def turnover_rollup(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Publish and return the turnover mart, rolled up by day, city and terminal type."""
    transactions = read_table(spark, data_dir, "fact_transactions")
    terminals = read_table(spark, data_dir, "dim_terminals")
    return publish(
        summaries.roll_up_turnover(transactions, terminals), "turnover", location
    )


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client with account counts, card counts and transaction totals."""
    return summaries.summarize_clients(read_bank(spark, data_dir))
