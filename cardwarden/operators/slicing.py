"""Range partitioning of skewed groups into ordered slices, so no window sorts one in a single task.

Adaptive query execution splits skewed joins but never a window partition, and a fleet card or the
group of unlinked transactions can hold a large share of all rows. A sample identifies such groups
and provides slice boundaries along their sort order. Slices are balanced for any time distribution,
even when many rows share a timestamp. Non-skewed groups are never split and cost no more than a
plain window. The sample only determines the boundaries: results never depend on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cardwarden.operators.hot_keys import (
    SKEW_THRESHOLD_SLICES,
    SampleData,
    Sample,
    is_sampled,
    create_sample,
    sample_rate,
)
from cardwarden.operators.joins import join_null_safe

SLICE_ID = "_slice"
IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries along `order` for the groups of `keys`. Null keys form regular groups."""

    keys: Sequence[str]
    order: Sequence[str]
    position_type: StructType
    cuts: Sequence[Row]

    def label(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_ID`, the number of boundaries at or before each row, using binary search."""
        df = df.withColumn(SLICE_ID, F.lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            step = 2**level
            reached_boundary = self._reached(
                [boundary.start for boundary in self.cuts[step - 1 :: 2 * step]]
            )
            df = df.withColumn(
                SLICE_ID, 2 * F.col(SLICE_ID) + reached_boundary.cast("int")
            )
        return df

    def borrow(self, sliced_df: DataFrame) -> DataFrame:
        """Copy the rows just before each boundary into the next slice, flagged as `IS_OVERLAP`."""
        if not self.cuts:
            return sliced_df.withColumn(IS_OVERLAP, F.lit(False))
        in_overlap = self._reached([boundary.lead_in for boundary in self.cuts])
        overlap_flags = F.when(in_overlap, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        return sliced_df.withColumn(
            IS_OVERLAP, F.explode_outer(overlap_flags)
        ).withColumn(SLICE_ID, F.col(SLICE_ID) + F.col(IS_OVERLAP).cast("int"))

    def in_cut_group(self) -> Column:
        """Return a predicate matching the rows of the skewed groups that are split into slices."""
        return _group_hash(self.keys).isin(
            sorted({boundary.group_hash for boundary in self.cuts})
        )

    def shuffle_once(self, sliced_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Repartition by slice and return all rows and the skewed groups' rows from one shuffle.

        Spark reuses an exchange only if no consumer prunes columns or pushes filters below it.
        Each consumer's filter therefore references every column and depends on the partition ID.
        """
        shuffled_df = sliced_df.repartition(*self.keys, SLICE_ID)
        pushdown_barrier = (F.spark_partition_id() >= 0) | (
            F.hash(*sliced_df.columns) == 0
        )
        return shuffled_df.filter(pushdown_barrier), shuffled_df.filter(
            pushdown_barrier == self.in_cut_group()
        )

    def window(self) -> WindowSpec:
        """Return the ordered window partitioned by group and slice."""
        return Window.partitionBy(*self.keys, SLICE_ID).orderBy(*self.order)

    def attach(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Broadcast-join one summary row per skewed group, or per slice of one, to `df`.

        The number of boundaries is capped regardless of data size, so the broadcast is bounded.
        """
        join_keys = [
            name for name in (*self.keys, SLICE_ID) if name in summaries.columns
        ]
        return join_null_safe(df, F.broadcast(summaries), join_keys, "left")

    def _reached(self, positions: Sequence[str]) -> Column:
        """Test whether a row sorts at or after the entry of `positions` indexed by its slice ID."""
        position_array = F.from_json(
            F.lit(f"[{','.join(positions)}]"), ArrayType(self.position_type)
        )
        reached = F.get(position_array, F.col(SLICE_ID)) <= F.struct(
            *self.keys, *self.order
        )
        return F.coalesce(reached, F.lit(False))


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    overlap_rows: int = 0,
    sample: Sample | None = None,
) -> SlicePlan:
    """Find the skewed groups and choose their slice boundaries.

    `order_by` should end in an identifier and contain no timestamps (use `to_micros`).
    `SlicePlan.borrow` will copy at least `overlap_rows` rows across each boundary. Pass a `sample`
    of `df`, hashed on `order_by`, to skip the sampling pass.
    """
    positions = df.select(*keys, *order_by)
    sample_data = (sample or create_sample(positions, order_by)).draw()
    has_skew = sample_data and not sample_data.oversized_groups(keys).isEmpty()
    boundaries = (
        _choose_slice_boundaries(sample_data, keys, order_by, overlap_rows)
        if has_skew
        else []
    )
    return SlicePlan(keys, order_by, positions.schema, boundaries)


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def _choose_slice_boundaries(
    sample_data: SampleData,
    keys: Sequence[str],
    order_by: Sequence[str],
    overlap_rows: int,
) -> list[Row]:
    """Downsample to a fixed size and take every nth position of each skewed group as a boundary.

    A boundary's overlap starts `overlap_rows` sampled positions earlier. Sampled positions are
    real rows, so the overlap contains at least that many rows.
    """
    rate = min(sample_data.rate, sample_rate(sample_data.slice_rows))
    stride = max(int(sample_data.slice_rows * rate) + 1, overlap_rows)
    group_window = Window.partitionBy(*keys)
    position = F.struct(*keys, *order_by)
    ranked_df = (
        sample_data.rows.filter(is_sampled(order_by, rate))
        .distinct()
        .select(
            position.alias("position"),
            _group_hash(keys).alias("group_hash"),
            F.to_json(position).alias("start"),
            F.to_json(
                F.lag(position, overlap_rows).over(group_window.orderBy(*order_by))
            ).alias("lead_in"),
            (F.row_number().over(group_window.orderBy(*order_by)) - 1).alias("earlier"),
            F.count("*").over(group_window).alias("size"),
        )
    )
    skewed_df = ranked_df.filter(F.col("size") >= SKEW_THRESHOLD_SLICES * stride)
    boundaries = skewed_df.filter(f"earlier > 0 AND pmod(earlier, {stride}) = 0")
    return (
        boundaries.orderBy("position")
        .select("group_hash", "start", "lead_in")
        .collect()
    )
