"""Validate the three file feeds and project the rows of accepted files to the staging schemas."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwarden import schemas
from cardwarden.functions.file_names import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
)
from cardwarden.staging.checks import validate_batches, filter_feed_files
from cardwarden.staging.transactions import parse_lines
from cardwarden.storage.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

FILE_COLUMNS = ("file_name", "file_dt")


@dataclass(frozen=True)
class ValidatedFeed:
    """A feed's per-file validation results, with the rows of its accepted and rejected files."""

    verdicts: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    rejected_files: int


def validate_transactions(lines: DataFrame) -> ValidatedFeed:
    """Parse transaction files and reject those with a malformed line or a null or duplicate id.

    The parsed lines are materialized once and reused for validation and for splitting the rows.
    """
    parsed_df = materialize(
        parse_lines(lines).drop("time_text", "amount_text"), "parsed-lines"
    )
    is_malformed = F.expr("fault != 'null_key'")
    results_df = validate_batches(
        parsed_df, "trans_id", FILE_COLUMNS, F.col("is_data"), is_malformed
    )
    data_df = parsed_df.filter("is_data")
    return _split_by_validation(
        TRANSACTIONS_FEED, data_df, results_df, schemas.STAGED_TRANSACTIONS
    )


def with_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Return terminal snapshots with the file date as `create_dt` and a null `update_dt`."""
    return filter_feed_files(snapshots, TERMINALS_FEED).withColumns(
        {"create_dt": F.col("file_dt"), "update_dt": F.lit(None).cast(schemas.DATE)}
    )


def validate_terminals(
    snapshots: DataFrame, delivery_cols: Sequence[str] = ()
) -> ValidatedFeed:
    """Add dates to terminal snapshots and reject those with a null or duplicate id.

    If a file can be delivered more than once, `delivery_cols` identifies each delivery.
    """
    df = with_snapshot_dates(snapshots)
    results_df = validate_batches(df, "terminal_id", [*FILE_COLUMNS, *delivery_cols])
    return _split_by_validation(
        TERMINALS_FEED, df, results_df, schemas.STAGED_TERMINALS, delivery_cols
    )


def validate_blacklist(blacklist_df: DataFrame) -> ValidatedFeed:
    """Reject blacklist files with a null or duplicate passport number."""
    df = filter_feed_files(blacklist_df, BLACKLIST_FEED)
    results_df = validate_batches(df, "passport_num", FILE_COLUMNS)
    return _split_by_validation(
        BLACKLIST_FEED, df, results_df, schemas.STAGED_BLACKLIST
    )


def _split_by_validation(
    feed: str,
    df: DataFrame,
    results_df: DataFrame,
    staging_schema: StructType,
    delivery_cols: Sequence[str] = (),
) -> ValidatedFeed:
    """Split rows into accepted and rejected according to their file's validation result.

    The results are materialized so that Spark knows their size and can broadcast them instead of
    shuffling the rows by file.
    """
    results_df, rejected_count = materialize_measured(
        results_df, f"{feed}-verdicts", F.expr("count_if(NOT accepted)")
    )
    if rejected_count:
        log.warning("rejected %d %s file(s)", rejected_count, feed)
    rejected_files_df = results_df.filter("NOT accepted").select(
        "file_name", *delivery_cols
    )
    return ValidatedFeed(
        verdicts=results_df,
        accepted=df.join(
            rejected_files_df, rejected_files_df.columns, "left_anti"
        ).select(staging_schema.names),
        rejected=df.join(rejected_files_df, rejected_files_df.columns, "left_semi"),
        rejected_files=rejected_count,
    )
