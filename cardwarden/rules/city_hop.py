"""Rule 3: one card used in different cities within an hour.

A transaction is a hit if and only if the card's closest-in-time transaction in another city is
within the limit. One ordered pass per card finds that transaction, which avoids a self-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import MICROS_PER_SECOND, to_micros, time_from_micros
from cardwarden.operators.hot_keys import NO_SAMPLE, Sample
from cardwarden.operators.windows import with_gap_to_other_value
from cardwarden.rules.links import (
    filter_known_cards,
    sample_transactions,
    with_card,
    with_terminal,
)
from cardwarden.sources.inputs import BankTables


def locate_transactions(
    transactions: DataFrame, terminals: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Add `card`, `city` and `micros`, dropping rows with a null card, timestamp or city."""
    return (
        with_terminal(with_card(transactions), terminals, sample=sample)
        .withColumnRenamed("terminal_city", "city")
        .filter("card IS NOT NULL AND trans_date IS NOT NULL AND city IS NOT NULL")
        .withColumn("micros", to_micros())
    )


def locate_with_sample(
    bank: BankTables, sample: Sample | None = None
) -> tuple[DataFrame, Sample]:
    """Apply `locate_transactions` to both the bank's transactions and a `sample` of them."""
    sample = sample or sample_transactions(bank.transactions)
    located_df = locate_transactions(bank.transactions, bank.terminals, sample)
    return located_df, sample.through(
        lambda df: locate_transactions(df, bank.terminals, NO_SAMPLE)
    )


def with_hop_gap(
    located_df: DataFrame,
    carry: Sequence[str] = ("trans_id",),
    sample: Sample | None = None,
    keys: Sequence[str] = ("card",),
) -> DataFrame:
    """Return card, timestamp, city, the passthrough columns in `carry`, and `hop_gap`.

    `hop_gap` is the time in microseconds to the card's nearest transaction in another city, or
    null if there is none.
    """
    gaps_df = with_gap_to_other_value(
        located_df, keys, "micros", "trans_id", "city", carry=carry, sample=sample
    )
    return gaps_df.withColumnRenamed("gap", "hop_gap").withColumn(
        "trans_date", time_from_micros()
    )


def is_hop_within(max_seconds: int) -> Column:
    """Return whether the `hop_gap` of a `with_hop_gap` row is at most `max_seconds`."""
    return F.col("hop_gap") <= max_seconds * MICROS_PER_SECOND


def find_city_hops(
    located_df: DataFrame, max_seconds: int, sample: Sample | None = None
) -> DataFrame:
    """Return city-hop hits with their `hop_gap`. Both transactions in a hop are included."""
    return with_hop_gap(located_df, sample=sample).filter(is_hop_within(max_seconds))


def find_known_card_hops(bank: BankTables, max_seconds: int) -> DataFrame:
    """Return one row per city-hop transaction, excluding cards missing from the card dimension."""
    located_df, sample = locate_with_sample(bank)
    return filter_known_cards(
        find_city_hops(located_df, max_seconds, sample), bank.cards, sample
    )
