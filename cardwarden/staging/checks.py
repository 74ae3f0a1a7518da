"""Batch-level data quality checks.

A batch is a landed file or the extract of an operational table. The whole batch is rejected if it
contains a null key, a duplicate key or a malformed row. Other batches are not affected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.file_names import is_feed_file, file_date


def filter_feed_files(df: DataFrame, feed: str) -> DataFrame:
    """Keep rows whose file name matches `feed` and has a valid date, adding that date as `file_dt`."""
    dated_df = df.filter(is_feed_file(feed)).withColumn("file_dt", file_date(feed))
    return dated_df.filter("file_dt IS NOT NULL")


def validate_batches(
    df: DataFrame,
    key_col: str,
    batch_cols: Sequence[str] = (),
    is_data: Column | None = None,
    is_malformed: Column | None = None,
) -> DataFrame:
    """Return one validation result per batch, with its row and error counts.

    If `batch_cols` is empty, the whole input is one batch. Rows are aggregated by key first, so
    validation of a very large file is distributed across many tasks.
    """
    key_counts = df.groupBy(*batch_cols, key_col).agg(
        F.count_if(F.lit(True) if is_data is None else is_data).alias("rows"),
        F.count_if(F.lit(False) if is_malformed is None else is_malformed).alias(
            "unreadable"
        ),
    )
    batch_counts = key_counts.groupBy(*batch_cols).agg(
        F.expr("coalesce(sum(rows), 0) AS data_rows"),
        F.expr("coalesce(sum(unreadable), 0) AS unreadable_rows"),
        F.expr(f"coalesce(sum(rows) FILTER (WHERE {key_col} IS NULL), 0) AS null_keys"),
        F.expr(f"count_if({key_col} IS NOT NULL AND rows > 1) AS repeated_keys"),
    )
    return batch_counts.withColumn(
        "accepted", F.expr("unreadable_rows + null_keys + repeated_keys = 0")
    )
