"""Hot key detection from a sample of bounded size.

The sample only affects how work is distributed across tasks. No result depends on it.
"""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.frames import largest_input_bytes
from cardwarden.session import get_shuffle_partitions
from cardwarden.storage.scratch import materialize_measured, release

MIN_SLICE_ROWS_SETTING = "spark.cardwarden.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000
SAMPLES_PER_SLICE = 64
STORED_BYTES_PER_ROW = 16
OVERSAMPLING_FACTOR = 4

# A slice is an eighth of a typical partition, so a few hashing to the same task is harmless. A
# group counts as skewed once it alone would fill half a partition.
SLICES_PER_PARTITION = 8
SKEW_THRESHOLD_SLICES = 4

# Bounds the sample size, the collected keys and slice boundaries, and the broadcast summaries.
MAX_SLICES = 16_384


class SampleData(NamedTuple):
    """The sampled `rows`, their sampling `rate`, and the rows per slice of the full input."""

    rows: DataFrame
    rate: float
    slice_rows: float

    def oversized_groups(self, keys: Sequence[str]) -> DataFrame:
        """Return the groups too large for one task, with their estimated size in `slices`."""
        slice_count = (F.count("*") / (self.rate * self.slice_rows)).alias("slices")
        return (
            self.rows.groupBy(*keys)
            .agg(slice_count)
            .filter(F.col("slices") >= SKEW_THRESHOLD_SLICES)
        )


@dataclass(frozen=True)
class Sample:
    """A lazily computed sample that can be reused across joins and windows.

    `draw` returns None for streaming inputs and inputs too small to contain a skewed group.
    """

    draw: Callable[[], SampleData | None]

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> "Sample":
        """Return this sample with a row-wise `transform`, such as a lookup or filter, applied."""
        return Sample(
            lambda: (data := self.draw()) and data._replace(rows=transform(data.rows))
        )

    def hot_keys(self, key: str) -> dict:
        """Map each hot value of `key`, including null, to the number of salt buckets it needs."""
        sample_data = self.draw()
        groups = sample_data.oversized_groups([key]).collect() if sample_data else []
        return {value: math.ceil(slice_count) for value, slice_count in groups}


NO_SAMPLE = Sample(lambda: None)


def create_sample(df: DataFrame, id_cols: Sequence[Column | str]) -> Sample:
    """Create a lazy sample of `df` by hashing `id_cols`, which should identify a row."""
    lock = threading.Lock()
    cached_draw = cache(lambda: _draw_sample(df, id_cols))

    def draw_once() -> SampleData | None:
        with lock:
            return cached_draw()

    return Sample(draw_once)


def sample_rate(slice_rows: float) -> float:
    """Return the rate that yields about `SAMPLES_PER_SLICE` rows per slice, capped at 1."""
    return min(1.0, SAMPLES_PER_SLICE / slice_rows)


def is_sampled(id_cols: Sequence[Column | str], rate: float) -> Column:
    """Build a deterministic sampling predicate that Spark can push through joins to the scan."""
    return F.xxhash64(*id_cols) <= min(int(rate * 2**64) - 2**63, 2**63 - 1)


def _draw_sample(df: DataFrame, id_cols: Sequence[Column | str]) -> SampleData | None:
    """Sample at a rate estimated from the input's stored size, retrying if too few rows result."""
    min_slice_rows, slice_count = _get_slice_limits(df.sparkSession)
    estimated_rows = largest_input_bytes(df) / STORED_BYTES_PER_ROW
    if estimated_rows < SKEW_THRESHOLD_SLICES * min_slice_rows:
        return None
    target_size = slice_count * SAMPLES_PER_SLICE
    max_rate = sample_rate(min_slice_rows)
    while True:
        rate = min(max_rate, OVERSAMPLING_FACTOR * target_size / estimated_rows)
        sample_df, size = materialize_measured(
            df.filter(is_sampled(id_cols, rate)), "sample", F.count("*")
        )
        if size >= target_size or rate == max_rate:
            return SampleData(
                sample_df, rate, max(min_slice_rows, size / rate / slice_count)
            )
        release(sample_df)
        estimated_rows = (size + 1) / rate


def _get_slice_limits(spark: SparkSession) -> tuple[int, int]:
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    return min_slice_rows, min(
        MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )
