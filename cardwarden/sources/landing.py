"""Readers for the landing folder, where upstream systems deliver the files of the three feeds.

Landed files are never modified. The warehouse tracks which ones have been processed.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwarden import schemas
from cardwarden.functions.file_names import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
    feed_from_file_name,
    file_date,
)
from cardwarden.operators.frames import union_all
from cardwarden.sources import workbooks
from cardwarden.sources.inputs import Feeds
from cardwarden.sources.text_lines import read_lines, tag_with_split
from cardwarden.storage import files


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is missing, so that this is not mistaken for a day with no files."""
    if not files.is_folder(spark, folder):
        raise FileNotFoundError(f"the landing folder {folder} does not exist")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name`, `path` and `length` of the landed files without opening them.

    Empty files are not listed, so they are picked up only once the sender has written data.
    """
    require_folder(spark, folder)
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "path", "length"
    )


def count_file_rows(feeds: Feeds) -> DataFrame:
    """Return the `row_count` per `file_name` in the feeds, including headers and empty lines."""
    file_names_df = union_all(df.select("file_name") for df in vars(feeds).values())
    return file_names_df.groupBy("file_name").agg(F.count("*").alias("row_count"))


def with_feed_and_date(files_df: DataFrame) -> DataFrame:
    """Add the `feed` and business date `file_dt` parsed from the file name, or null if unparseable."""
    return files_df.withColumns(
        {"feed": feed_from_file_name(), "file_dt": F.coalesce(*map(file_date, FEEDS))}
    )


def number_batches(dated_df: DataFrame) -> DataFrame:
    """Number each feed's business dates from 1 in date order, which differs from file name order."""
    batches = dated_df.select("feed", "file_dt").dropna().distinct()
    feed_window = Window.partitionBy("feed").orderBy("file_dt")
    return batches.withColumn("batch_no", F.row_number().over(feed_window))


def assign_batches(files_df: DataFrame) -> DataFrame:
    """Add each file's `feed`, `file_dt` and `batch_no`; unrecognized files get nulls."""
    dated_df = with_feed_and_date(files_df)
    return dated_df.join(number_batches(dated_df), ["feed", "file_dt"], "left")


def read_landing(
    spark: SparkSession, folder: str, skip: DataFrame | None = None
) -> Feeds:
    """Read the landed feed files, without opening those listed in `skip`.

    An unreadable workbook produces one row with a null key, so that staging rejects and reports it
    like any other invalid file.
    """
    pending_df = with_feed_and_date(list_files(spark, folder)).filter(
        "file_dt IS NOT NULL"
    )
    if skip is not None:
        pending_df = pending_df.join(skip, "file_name", "left_anti")
    # Only one run's paths are collected. Spark treats paths as globs, so escape special characters.
    paths: dict[str, list[str]] = {feed: [] for feed in FEEDS}
    for feed, path in pending_df.select("feed", "path").collect():
        paths[feed].append(re.sub(r"([\\*?\[\]{}])", r"\\\1", path))

    def read_workbook_feed(
        feed: str, parse_rows: Callable[[DataFrame], DataFrame], schema: StructType
    ) -> DataFrame:
        binary_df = spark.read.format("binaryFile").load(paths[feed])
        workbooks_df = binary_df.selectExpr("substring_index(path, '/', -1)", "content")
        decoded = workbooks.decode_workbooks(
            workbooks_df.toDF(*schemas.WORKBOOKS.names), len(schema) - 1
        )
        unreadable_df = workbooks.get_unreadable_workbooks(decoded)
        return (
            parse_rows(decoded)
            .unionByName(unreadable_df, allowMissingColumns=True)
            .select(schema.names)
        )

    return Feeds(
        transactions=read_lines(spark, paths[TRANSACTIONS_FEED]),
        terminals=read_workbook_feed(
            TERMINALS_FEED, workbooks.terminal_rows, schemas.FEED_TERMINALS
        ),
        blacklist=read_workbook_feed(
            BLACKLIST_FEED, workbooks.blacklist_rows, schemas.FEED_BLACKLIST
        ),
    )


def stream_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream newly landed transaction files as whole files, ready for `with_line_numbers`."""
    require_folder(spark, folder)
    reader = spark.readStream.option("pathGlobFilter", f"{TRANSACTIONS_FEED}_*")
    # Copied files keep their old modification time, so raise maxFileAge to avoid skipping them.
    return tag_with_split(reader.option("maxFileAge", "36500d").text(folder))
