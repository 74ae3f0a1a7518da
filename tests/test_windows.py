"""Tests for the sliced window operators against brute-force results, and for slice balance."""

import random
from collections import Counter
from itertools import groupby
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from cardwarden.operators.hot_keys import MIN_SLICE_ROWS_SETTING, create_sample
from cardwarden.operators.medians import with_median_and_mad
from cardwarden.operators.sessions import merge_sessions
from cardwarden.operators.slicing import SLICE_ID, plan_slices
from cardwarden.operators.windows import (
    Lag,
    RangeSum,
    with_gap_to_other_value,
    with_range_sums,
    with_lags_and_running_sums,
)
from tests.support.builders import timestamp_at, make_df
from tests.support.compare import collect_multiset

SCHEMA_DDL = "key string, time long, id string, colour string, value long"


def make_skewed_rows():
    """Generate rows with two hot keys (one null), long runs of one colour and many tied times."""
    rng = random.Random(3)
    rows = []
    for i in range(2400):
        key = rng.choice(['h"o\\t', 'h"o\\t', None, f"cold-{rng.randrange(150)}"])
        time = rng.choice([500, rng.randrange(1000), rng.randrange(1000)])
        colour = (
            rng.choice("gb") if rng.random() < (0.3 if time < 200 else 0.004) else "r"
        )
        rows.append((key, time, str(i), colour, rng.randrange(-5, 60)))
    return rows


ROWS = make_skewed_rows()
GROUPS = [
    list(group)
    for _, group in groupby(
        sorted(ROWS, key=lambda row: (row[0] or "", row[1:3])), lambda row: row[0]
    )
]


@pytest.fixture(
    scope="module", params=[2, 200, 100_000], ids=["tiny", "sampled", "uncut"]
)
def rows(request, spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, str(request.param))
    df = make_df(session, SCHEMA_DDL, ROWS)
    assert bool(plan_slices(df, ["key"], ["time", "id"]).cuts) == (
        request.param < 100_000
    )
    return df


def test_lags_and_running_sums(rows):
    result_df = with_lags_and_running_sums(
        rows,
        ["key"],
        ["time", "id"],
        lags={"previous": Lag("id"), "fifth": Lag("id", 5)},
        running_sums={"place": F.lit(1), "so_far": F.col("value")},
    )
    assert collect_multiset(
        result_df, "id", "previous", "fifth", "place", "so_far"
    ) == Counter(
        (
            row[2],
            group[n - 1][2] if n >= 1 else None,
            group[n - 5][2] if n >= 5 else None,
            n + 1,
            sum(other[4] for other in group[: n + 1]),
        )
        for group in GROUPS
        for n, row in enumerate(group)
    )


def test_gap_to_other_value(rows):
    result_df = with_gap_to_other_value(rows, ["key"], "time", "id", "colour")
    assert collect_multiset(result_df, "id", "gap") == Counter(
        (
            row[2],
            min(
                (abs(other[1] - row[1]) for other in group if other[3] != row[3]),
                default=None,
            ),
        )
        for group in GROUPS
        for row in group
    )


def test_range_sums(rows):
    sums = {
        "recent": RangeSum(F.col("value"), 30),
        "around": RangeSum(F.lit(1), 100, 7),
    }
    result_df = with_range_sums(rows, ["key"], "time", "id", sums)
    assert collect_multiset(result_df, "id", "recent", "around") == Counter(
        (
            row[2],
            sum(other[4] for other in group if -30 <= other[1] - row[1] <= 0),
            sum(-100 <= other[1] - row[1] <= 7 for other in group),
        )
        for group in GROUPS
        for row in group
    )


def test_median_and_mad(rows):
    expected = Counter()
    for group in GROUPS:
        median = median_low(row[4] for row in group)
        mad = median_low(abs(row[4] - median) for row in group)
        expected.update((row[2], len(group), median, mad) for row in group)
    result_df = with_median_and_mad(rows, ["key"], "value", "id")
    assert collect_multiset(result_df, "id", "size", "median", "mad") == expected


@pytest.mark.parametrize(
    "time", ["id", "0L"], ids=["spread over time", "all at one instant"]
)
def test_hot_key_is_split_into_balanced_slices(spark, time):
    df = spark.range(1_500_000).selectExpr(
        "IF(id < 500000, -1, id div 20) AS key", f"{time} AS time", "string(id) AS id"
    )
    slice_plan = plan_slices(df, ["key"], ["time", "id"])
    sizes_df = slice_plan.label(df).groupBy("key", SLICE_ID).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 40_000
    assert collect_multiset(sizes_df.filter("key >= 0").select("count").distinct()) == {
        (20,): 1
    }


def test_sessions_split_only_when_gap_is_exceeded(spark):
    spans = [(0, 0), (60, 60), (120.5, 900), (130, 140), (960, 960), (5000, 5000)]
    rows = [
        (key, timestamp_at(start), timestamp_at(end), 1)
        for key in ("a", None)
        for start, end in spans
    ]
    schema = "key string, first_time timestamp_ntz, last_time timestamp_ntz, size long"
    result_df = merge_sessions(
        make_df(spark, schema, rows), ["key"], 60, [F.sum("size").alias("size")]
    )
    assert collect_multiset(result_df) == Counter(
        (key, timestamp_at(start), timestamp_at(end), size)
        for key in ("a", None)
        for start, end, size in [(0, 60, 2), (120.5, 960, 3), (5000, 5000, 1)]
    )


def test_small_input_is_not_sampled(spark):
    unreadable_df = spark.range(100).selectExpr(
        "id", "CAST(raise_error('scanned') AS STRING) AS key"
    )
    assert plan_slices(unreadable_df, ["key"], ["id"]).cuts == []


@pytest.mark.parametrize(
    "kept", ["true", "id % 20 = 0"], ids=["as stored", "fewer than stored"]
)
def test_sample_size_is_bounded(slicing_spark, kept):
    df = slicing_spark.range(4_000_000).filter(kept)
    sample = create_sample(df, ["id"]).draw()
    assert 8192 <= sample.rows.count() < 70_000
    assert sample.slice_rows == pytest.approx(df.count() / 128, rel=0.05)
