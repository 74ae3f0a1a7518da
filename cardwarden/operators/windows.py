"""Exact window functions over groups of any size.

Each function matches a plain window partitioned by `keys`, with one shuffle of the rows. Skewed
groups are processed as parallel slices (see `slicing`), and state crosses slice boundaries through
a few overlap rows or a small broadcast summary.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.operators.hot_keys import Sample
from cardwarden.operators.slicing import IS_OVERLAP, SLICE_ID, SlicePlan, plan_slices
from cardwarden.storage.scratch import materialize


class Lag(NamedTuple):
    """The value of `column` `offset` rows before the current row."""

    column: str
    offset: int = 1


class RangeSum(NamedTuple):
    """The sum of `value` over the inclusive range [time - `before`, time + `after`]."""

    value: Column
    before: int
    after: int = 0


def with_lags_and_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    lags: Mapping[str, Lag] | None = None,
    running_sums: Mapping[str, Column] | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Add lag and running sum columns. A running sum of 1 gives the row number."""
    max_lag = max((lag.offset for lag in (lags or {}).values()), default=0)
    plan = plan_slices(df, keys, order_by, max_lag, sample)
    df = plan.label(df)
    if lags:
        window = plan.window()
        lag_cols = {name: F.lag(*lag).over(window) for name, lag in lags.items()}
        df = (
            plan.borrow(df)
            .withColumns(lag_cols)
            .filter(~F.col(IS_OVERLAP))
            .drop(IS_OVERLAP)
        )
    if running_sums:
        df = add_running_sums(df, plan, running_sums)
    return df.drop(SLICE_ID)


def add_running_sums(
    sliced_df: DataFrame, plan: SlicePlan, values: Mapping[str, Column]
) -> DataFrame:
    """Compute running sums of `values` within each slice, offset by the earlier slices' totals."""
    running_window = plan.window().rowsBetween(Window.unboundedPreceding, 0)
    summed_df = sliced_df.withColumns(
        {name: _window_sum(value, running_window) for name, value in values.items()}
    )
    if not plan.cuts:
        return summed_df
    preceding_slices = (
        Window.partitionBy(*plan.keys)
        .orderBy(SLICE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {name: f"_carry_{name}" for name in values}
    carry_df = (
        sliced_df.filter(plan.in_cut_group())
        .groupBy(*plan.keys, SLICE_ID)
        .agg(*(F.sum(values[name]).alias(carry) for name, carry in carry_cols.items()))
        .withColumns(
            {
                carry: _window_sum(F.col(carry), preceding_slices)
                for carry in carry_cols.values()
            }
        )
    )
    schema = summed_df.schema
    totals = {
        name: (F.col(name) + F.coalesce(carry, F.lit(0))).cast(schema[name].dataType)
        for name, carry in carry_cols.items()
    }
    return (
        plan.attach(summed_df, carry_df).withColumns(totals).drop(*carry_cols.values())
    )


def with_gap_to_other_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    *,
    carry: Sequence[str] | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Add `gap`, the distance in integer `time_col` to the nearest row whose `value_col` differs.

    `gap` is null if the group has no such row. `time_col` and `value_col` must not contain nulls.
    `carry` lists the extra columns to shuffle and return (default: all) and may omit `id_col`.
    """
    plan = plan_slices(df, keys, [time_col, id_col], sample=sample)
    columns = df.columns if carry is None else [*keys, time_col, value_col, *carry]
    sliced_df = plan.label(df).select(*columns, SLICE_ID)
    slice_window = Window.partitionBy(*keys, SLICE_ID).orderBy(time_col, value_col)
    if not plan.cuts:
        nearest_df = _with_other_value_times(
            sliced_df, slice_window, time_col, value_col
        )
    else:
        sliced_df, skewed_df = plan.shuffle_once(sliced_df)
        nearest_df = _with_other_value_times(
            sliced_df, slice_window, time_col, value_col
        )
        # A row with no match on one side within its slice has the same match as the slice's first
        # or last row, and that match is always a boundary row of some slice.
        boundary_df = _get_boundary_rows(skewed_df, keys, time_col, value_col)
        group_window = Window.partitionBy(*keys).orderBy(SLICE_ID, time_col, value_col)
        sort_key = F.struct(time_col, value_col)
        cross_slice_df = (
            _with_other_value_times(boundary_df, group_window, time_col, value_col)
            .groupBy(*keys, SLICE_ID)
            .agg(
                F.min_by("_before", sort_key).alias("_carried_before"),
                F.max_by("_after", sort_key).alias("_carried_after"),
            )
        )
        filled_cols = {
            side: F.coalesce(side, f"_carried{side}") for side in ("_before", "_after")
        }
        nearest_df = plan.attach(nearest_df, cross_slice_df).withColumns(filled_cols)
    return nearest_df.selectExpr(
        *columns, f"least({time_col} - _before, _after - {time_col}) AS gap"
    )


def _get_boundary_rows(
    sliced_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return each slice's first and last rows, and the nearest row to each with another value."""
    slice_window = Window.partitionBy(*keys, SLICE_ID)
    boundary_times = (
        F.when(
            F.row_number().over(
                slice_window.orderBy(sort_fn(end_col), sort_fn(value_col))
            )
            <= 2,
            F.col(end_col),
        )
        for end_col, sort_fn in (("first", F.asc), ("last", F.desc))
    )
    return (
        sliced_df.groupBy(*keys, SLICE_ID, value_col)
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn("edges", F.array(*boundary_times))
        .selectExpr(
            *keys,
            SLICE_ID,
            value_col,
            f"explode(array_distinct(array_compact(edges))) AS {time_col}",
        )
    )


def _with_other_value_times(
    df: DataFrame, window: WindowSpec, time_col: str, value_col: str
) -> DataFrame:
    """Record the times around each change of `value_col`, then forward- and back-fill them."""
    value_changed = F.col("_previous") != F.col(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    lag_cols = {
        "_previous": F.lag(value_col).over(window),
        "_before": F.lag(time_col).over(window),
    }
    change_cols = {
        "_before": F.when(value_changed, F.col("_before")),
        "_after": F.when(value_changed, F.col(time_col)),
    }
    filled_cols = {
        "_before": F.last("_before", ignorenulls=True).over(running_window),
        "_after": F.expr("lead(_after) IGNORE NULLS").over(window),
    }
    return df.withColumns(lag_cols).withColumns(change_cols).withColumns(filled_cols)


def with_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    sums: Mapping[str, RangeSum],
) -> DataFrame:
    """Add sums over a range of the integer `time_col` around each row, or 0 for an empty range.

    Spark recomputes a sliding frame for every row, which is quadratic for a high-volume card.
    Instead, non-skewed groups subtract two cumulative sums and skewed groups use a sweep line.
    """
    plan = plan_slices(df, keys, [time_col, id_col])
    group_window = Window.partitionBy(*keys).orderBy(time_col)

    def cumulative_sum(value: Column, offset: int) -> Column:
        return _window_sum(
            value, group_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    sum_cols = {
        name: cumulative_sum(spec.value, spec.after)
        - cumulative_sum(spec.value, -spec.before - 1)
        for name, spec in sums.items()
    }
    if not plan.cuts:
        return df.withColumns(sum_cols)
    non_skewed_df = df.filter(~plan.in_cut_group()).withColumns(sum_cols)
    skewed_df = materialize(df.filter(plan.in_cut_group()), "oversized-groups")
    return non_skewed_df.unionByName(
        _sweep_range_sums(skewed_df, keys, time_col, id_col, sums)
    )


def _sweep_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    sums: Mapping[str, RangeSum],
) -> DataFrame:
    """Compute range sums as running sums over sweep-line events: add, read and remove."""
    add_phase, read_phase, remove_phase = range(3)
    event_specs = {(0, read_phase)}
    deltas = {}
    for name, spec in sums.items():
        event_specs |= {(-spec.after, add_phase), (spec.before, remove_phase)}
        deltas[name] = F.when(
            F.expr(f"_phase = {add_phase} AND _shift = {-spec.after}"), spec.value
        ).when(
            F.expr(f"_phase = {remove_phase} AND _shift = {spec.before}"), -spec.value
        )
    events_sql = ", ".join(
        f"({shift}L, {phase})" for shift, phase in sorted(event_specs)
    )
    events = df.selectExpr(
        "*", f"inline(array({events_sql})) AS (_shift, _phase)"
    ).withColumn("_at", F.col(time_col) + F.col("_shift"))
    summed_df = with_lags_and_running_sums(
        events, keys, ["_at", "_phase", id_col], running_sums=deltas
    )
    return summed_df.filter(F.col("_phase") == read_phase).drop(
        "_at", "_phase", "_shift"
    )


def _window_sum(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(window), F.lit(0))
