"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.frames import literal_map
from cardwarden.operators.hot_keys import Sample, create_sample
from cardwarden.operators.prefilter import build_prefilter


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns of `rows`.

    Also use this to join skewed rows to an aggregate over the same keys. Spark splits a skewed
    join only if both sides come directly from a shuffle. Plain equality would reuse the
    aggregate's partitioning and leave the hot key in one task; null-safe equality never does.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: str,
    sample: Sample | None = None,
    join_fn: Callable[
        [DataFrame, DataFrame, list[str], str], DataFrame
    ] = join_null_safe,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` across tasks.

    Rows with a hot key, including null, are salted by the hash of `salt_by`, and the matching rows
    of `other` are replicated for each salt. Unlike adaptive query execution, this detects skew by
    row count, regardless of compression. Pass a `sample` of `rows`, or of the DataFrame they were
    filtered from, to avoid sampling again.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    sample = sample or create_sample(rows.select(*keys, salt_by), [*keys, salt_by])
    hot_keys = sample.through(lambda df: df.select(key_hash.alias("key"))).hot_keys(
        "key"
    )
    if not hot_keys:
        return join_fn(rows, other, list(keys), how)
    salt_count = F.coalesce(literal_map(hot_keys)[key_hash], F.lit(1))
    salted_df = rows.withColumn("_part", F.pmod(F.hash(salt_by), salt_count))
    replicated_df = other.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join_fn(salted_df, replicated_df, [*keys, "_part"], how).drop("_part")


def with_membership_flag(
    rows: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if `key` is in `members`. Duplicate and null members are ignored."""
    member_flags = (
        members.select(key).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return join_null_safe(rows, member_flags, [key], "left").fillna({flag_col: False})


def filter_new_keys(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` is not in the much larger `existing_df`.

    A direct anti-join would shuffle every existing key. A Bloom filter built from the batch drops
    nearly all of them at the scan, so the shuffle scales with the batch size.
    """
    candidate_keys = build_prefilter(rows, [key], rows.count()).thin(
        existing_df.select(key), [key]
    )
    return rows.join(candidate_keys, key, "left_anti").select(rows.columns)
