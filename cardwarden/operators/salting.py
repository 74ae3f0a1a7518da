"""Salted joins between rows and their group aggregates, for heavily skewed groups."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.storage.scratch import materialize_measured

GROUP_ROWS = "group_rows"

MIN_ROWS_PER_SALT = 256
# A salt bucket is sized to at least 1 / MAX_SALTED_GROUPS of all rows, so fewer groups than this
# are ever salted. That bounds the only broadcast regardless of data size.
MAX_SALTED_GROUPS = 65_536


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Inner-join `df` to the `groups` that satisfy `having`.

    `groups` has one row per non-null `key`, with the group's size in `GROUP_ROWS`. Large groups
    are salted by the hash of `salt_by`, and their summary row is replicated for each salt.
    """
    is_selected = F.col("_wanted")
    group_size = F.col(GROUP_ROWS)
    flagged_groups = groups.withColumn(
        "_wanted", F.lit(True) if having is None else having
    )
    groups, size_stats = materialize_measured(
        flagged_groups.filter(is_selected | (group_size > MIN_ROWS_PER_SALT)),
        "groups",
        F.struct(F.sum(group_size).alias("total"), F.max(group_size).alias("largest")),
    )
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, math.ceil((size_stats.total or 0) / MAX_SALTED_GROUPS)
    )
    summaries = groups.filter(is_selected).drop("_wanted")
    if (size_stats.largest or 0) <= rows_per_salt:
        return df.join(summaries, key)
    salt_count = F.ceil(group_size / rows_per_salt)
    skewed_groups = groups.filter(group_size > rows_per_salt).select(
        key, salt_count.alias("_parts")
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_parts", F.lit(1)))
    salted_df = df.join(F.broadcast(skewed_groups), key, "left").withColumn(
        "_salt", salt
    )
    replicated_df = summaries.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt", "_parts")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add `GROUP_ROWS` and the named group aggregates, keeping the groups that satisfy `having`.

    Equivalent to a window aggregate partitioned by `key`, but no group has to fit in one task.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = df.groupBy(key).agg(F.count("*").alias(GROUP_ROWS), *agg_exprs)
    return join_salted(df, groups, key, salt_by, having)
