"""Parsing of landed file names, which have the form `<feed>_<DDMMYYYY><suffix>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive file name prefixes of the three feeds.
TRANSACTIONS_FEED = "transactions"
TERMINALS_FEED = "terminals"
BLACKLIST_FEED = "passport_blacklist"
FEEDS = (TRANSACTIONS_FEED, TERMINALS_FEED, BLACKLIST_FEED)


def feed_from_file_name() -> Column:
    """Extract the feed name from `file_name`, returning null if no feed prefix matches."""
    prefix = F.regexp_extract("file_name", f"^({'|'.join(FEEDS)})_", 1)
    return F.nullif(prefix, F.lit("")).alias("feed")


def is_feed_file(feed: str) -> Column:
    """Return whether `file_name` starts with the prefix for `feed`."""
    return F.col("file_name").startswith(f"{feed}_")


def file_date(feed: str) -> Column:
    """Parse the business date in `file_name`; null for another feed's file or an invalid date."""
    digits = F.substring("file_name", len(feed) + 2, 8)
    iso_date = F.concat_ws(
        "-", digits.substr(5, 4), digits.substr(3, 2), digits.substr(1, 2)
    )
    is_well_formed = F.col("file_name").rlike(rf"\A{feed}_\d{{4}}(?!0000)\d{{4}}")
    return F.when(is_well_formed, iso_date.try_cast("date")).alias("file_dt")
