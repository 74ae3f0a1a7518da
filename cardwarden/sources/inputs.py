"""Source-independent containers for the input tables of jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cardwarden.functions.file_names import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
    file_date,
)


@dataclass(frozen=True)
class BankTables:
    """The tables that the rules and analyses read.

    Keys are unique in every table except `blacklist`, of which only `passport_num` is used.
    Referential integrity is not enforced.
    """

    transactions: DataFrame
    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
    terminals: DataFrame
    blacklist: DataFrame


@dataclass(frozen=True)
class Feeds:
    """The unvalidated content of landed files: numbered text lines and workbook data rows.

    Every row includes its `file_name`.
    """

    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame

    def narrowed(self, filter_fn: Callable[[DataFrame, str], DataFrame]) -> "Feeds":
        """Filter each feed with `filter_fn`, which takes the feed's DataFrame and name."""
        return Feeds(
            filter_fn(self.transactions, TRANSACTIONS_FEED),
            filter_fn(self.terminals, TERMINALS_FEED),
            filter_fn(self.blacklist, BLACKLIST_FEED),
        )

    def up_to(self, end_date: date) -> "Feeds":
        """Filter the feeds to files dated on or before `end_date`."""
        return self.narrowed(lambda df, feed: df.filter(file_date(feed) <= end_date))


@dataclass(frozen=True)
class SourceTables:
    """Full extracts of the operational tables. Columns are mapped to the schema by position."""

    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
