"""Jobs that list and decode the landed files in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.file_names import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    is_feed_file,
    file_date,
)
from cardwarden.sources import workbooks
from cardwarden.sources.dataset import read_feeds, read_table
from cardwarden.sources.landing import (
    count_file_rows,
    number_batches,
    require_folder,
    assign_batches,
    with_feed_and_date,
)
from cardwarden.storage.table import publish


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with their feed, business date, row count and batch number."""
    require_folder(spark, data_dir)
    batches = assign_batches(count_file_rows(read_feeds(spark, data_dir)))
    return batches.select("file_name", "feed", "file_dt", "row_count", "batch_no")


def batch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load order of each feed's business dates."""
    return number_batches(
        with_feed_and_date(count_file_rows(read_feeds(spark, data_dir)))
    )


def xlsx_scan_terminals(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Read the archived terminal workbooks, deriving `create_dt` from the file name."""
    terminals_df = workbooks.terminal_rows(
        _decode_archive(spark, data_dir, TERMINALS_FEED, 4, location)
    )
    return terminals_df.withColumn("create_dt", file_date(TERMINALS_FEED))


def xlsx_scan_blacklist(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Read the archived blacklist workbooks, converting Excel dates to the date type."""
    return workbooks.blacklist_rows(
        _decode_archive(spark, data_dir, BLACKLIST_FEED, 2, location)
    )


def _decode_archive(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    num_columns: int,
    location: str | None,
) -> DataFrame:
    """Decode one feed's archived workbooks, and publish a table listing the unreadable ones."""
    archive = read_table(spark, data_dir, "archive_workbooks").filter(
        is_feed_file(feed)
    )
    decoded = workbooks.decode_workbooks(archive, num_columns)
    publish(workbooks.get_unreadable_workbooks(decoded), f"unreadable_{feed}", location)
    return decoded
