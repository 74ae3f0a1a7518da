"""Primary key validation and keep-first or keep-last deduplication, using partial aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(
    df: DataFrame, key: Column | str, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each `key_value` that is null or duplicated within a batch, with its `row_count`."""
    key_value = (F.col(key) if isinstance(key, str) else key).alias("key_value")
    counts = df.groupBy(*batch_cols, key_value).agg(F.count("*").alias("row_count"))
    return counts.filter("key_value IS NULL OR row_count > 1")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row according to `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(df.columns)
