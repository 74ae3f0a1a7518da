"""Sessionization of events or time spans by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.times import seconds_to_interval, time_bucket

SESSION_ID = "_session"
IS_SINGLETON = "_alone"


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Sequence[Column]
) -> DataFrame:
    """Merge each group's spans (`first_time`, `last_time`) that are at most `gap_seconds` apart.

    An event is a zero-length span. `measures` must be aggregates that can be reapplied to their
    own output, such as sums.

    Spans that start in the same `gap_seconds` time bucket always share a session, so they are
    pre-aggregated before the shuffle. The window then sees at most one row per bucket and group,
    so its size scales with the time range rather than the event volume.
    """
    bucketed_spans = merge_by_time_bucket(spans, keys, gap_seconds, measures)
    return aggregate_sessions(
        assign_session_ids(bucketed_spans, keys, gap_seconds), keys, measures
    )


def merge_by_time_bucket(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Sequence[Column]
) -> DataFrame:
    """Merge each group's spans that start in the same `gap_seconds` time bucket."""
    bucketed_spans = spans.withColumn(
        SESSION_ID, time_bucket("first_time", gap_seconds)
    )
    return aggregate_sessions(bucketed_spans, keys, measures)


def assign_session_ids(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a per-group `SESSION_ID`, and `IS_SINGLETON` to flag sessions with only one span.

    Each group is sorted in a single task, so it should have few spans per time bucket.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    max_prior_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.coalesce(
        F.col("first_time") - max_prior_end <= seconds_to_interval(gap_seconds),
        F.lit(False),
    )
    session_cols = {
        SESSION_ID: F.count_if(~F.col("_joins")).over(window),
        IS_SINGLETON: ~(F.col("_joins") | F.lead("_joins", 1, False).over(window)),
    }
    return (
        spans.withColumn("_joins", within_gap).withColumns(session_cols).drop("_joins")
    )


def aggregate_sessions(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate to one span, with its `measures`, per group and `SESSION_ID`."""
    time_bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return (
        spans.groupBy(*keys, SESSION_ID).agg(*time_bounds, *measures).drop(SESSION_ID)
    )
