"""Read and update the subset of a job's persisted state affected by a micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwarden.functions.times import time_bucket
from cardwarden.operators.joins import join_null_safe
from cardwarden.operators.keys import last_per_key
from cardwarden.operators.prefilter import build_prefilter
from cardwarden.schemas import COUNT, FLAG, build_schema
from cardwarden.storage.days import affected_days_filter
from cardwarden.storage.scratch import materialize
from cardwarden.streaming.job import StreamJob


def filter_near_arrivals(
    df: DataFrame,
    arrivals: DataFrame,
    key: str,
    bucket_seconds: int,
    offsets: Sequence[int],
) -> DataFrame:
    """Return rows of `df` that share `key` with an arrival and are `offsets` time buckets from it.

    A Bloom filter built from the smaller side prefilters the larger side at scan time, so shuffle
    size scales with the smaller side. Both inputs are read repeatedly and should be materialized.
    """
    bucket = time_bucket("trans_date", bucket_seconds)
    join_keys = [key, "_bucket"]
    target_bucket = F.explode(F.array(*(bucket + offset for offset in offsets))).alias(
        "_bucket"
    )
    targets = arrivals.select(key, target_bucket)
    bucketed = df.withColumn("_bucket", bucket)
    target_count = arrivals.count() * len(offsets)
    row_count = df.count()
    if row_count < target_count:
        targets = build_prefilter(bucketed, join_keys, row_count).thin(
            targets, join_keys
        )
    else:
        bucketed = build_prefilter(targets, join_keys, target_count).thin(
            bucketed, join_keys
        )
    # Use an inner join because Spark would push a semi-join below the Bloom filter.
    return join_null_safe(bucketed, targets.distinct(), join_keys, "inner").drop(
        "_bucket"
    )


class MergeOnReadTable:
    """A keyed table whose rows can be upserted or deleted by later batches.

    Each batch appends to a change log, and reads resolve the latest change per key. The date of
    column `day_of` must be determined by the key, so all changes to a key stay in one partition.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        day_of: str,
    ):
        self.job = job
        self.columns = schema.names
        self.keys = keys
        metadata_schema = build_schema(batch_id=COUNT, stands=FLAG)
        self.changes = job.table(
            name, StructType([*schema, *metadata_schema]), day_of, self._standing
        )

    def read(
        self, *, days: Column | None = None, before: int | None = None
    ) -> DataFrame:
        """Return active rows, optionally limited to `days` and to batches earlier than `before`."""
        tag = "" if before is None else self.job.tag(before)
        return self._standing(self.changes.read(days=days, before=tag)).select(
            self.columns
        )

    def read_grouped(self, key: str) -> DataFrame:
        """Return active rows partitioned by one key column, so grouping by it adds no shuffle."""
        return self._standing(self.changes.read().repartition(key)).select(self.columns)

    def revise(
        self, batch_id: int, upserts: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Apply `upserts` and delete `withdrawn` rows in one write. A key in both is upserted."""
        changes = upserts.select(*self.columns, F.lit(True).alias("stands"))
        if withdrawn is not None:
            changes = changes.union(withdrawn.select(*self.columns, F.lit(False)))
        batch_changes = changes.withColumn("batch_id", F.lit(batch_id))
        self.changes.append(batch_changes, tag=self.job.tag(batch_id))

    def accumulate(
        self, batch_id: int, increments: DataFrame, agg_exprs: Sequence[Column]
    ) -> None:
        """Merge a batch's aggregates with those stored for the same keys and upsert the result."""
        increments = materialize(increments, "added")
        stored = self.read(
            days=affected_days_filter(increments, self.changes.day_of), before=batch_id
        )
        partial_aggs = join_null_safe(
            stored, increments, self.keys, "left_semi"
        ).unionByName(increments)
        self.revise(batch_id, partial_aggs.groupBy(*self.keys).agg(*agg_exprs))

    def compact(self) -> None:
        """Remove superseded changes from the log. A running job does this automatically."""
        self.changes.compact(condense=self._standing)

    def _standing(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self.keys, ["batch_id", "stands"]).filter("stands")
