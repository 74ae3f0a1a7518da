"""Base classes for the streaming jobs.

Transactions can arrive weeks late and must still be counted, so no job drops late data with a
watermark. State is stored in tables partitioned by day, and each batch reads only the partitions it
affects. Every write is tagged with its batch and every read uses the snapshot from before that
batch, so a batch that Spark replays after a failure neither loses nor duplicates rows.
Jobs periodically compact the small files in their tables to avoid slowing down over time.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardwarden.sources.inputs import BankTables
from cardwarden.storage import files
from cardwarden.storage.scratch import scratch_scope
from cardwarden.storage.table import Table


class StreamJob(ABC):
    """A resumable streaming job whose checkpoint and tables must stay together under `location`."""

    output_mode = "append"
    batches_per_compaction = 16
    # Whether the job's tables remain correct if a new checkpoint replays all input.
    survives_new_checkpoint = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._tables: list[tuple[Table, Callable[[DataFrame], DataFrame]]] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start or resume the job. `trigger_options` are passed to `DataStreamWriter.trigger`."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def table(
        self,
        name: str,
        schema: StructType,
        day_of: str | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Table:
        """Register and return a job table. Compaction applies `condense` to the rows it rewrites."""
        table = Table(self.spark, f"{self.location}/{name}", schema, day_of)
        self._tables.append((table, condense))
        return table

    def tag(self, batch_id: int) -> str:
        """Return the idempotency tag for a batch's writes.

        Batch IDs restart at 0 with each new checkpoint, so the tag includes the query ID.
        """
        return f"{self._stream_id()}_batch{batch_id}"

    def _stream_id(self) -> str:
        metadata = files.read_text(self.spark, f"{self.location}/checkpoint/metadata")
        return json.loads(metadata)["id"].replace("-", "")

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if batch_id == 0:
                self._require_own_tables()
            elif batch_id % self.batches_per_compaction == 0:
                self._compact(self.tag(batch_id))
            self.process(batch_df, batch_id)

    def _require_own_tables(self) -> None:
        conflicting_paths = [
            table.path for table, _ in self._tables if set(table.tags()) - {self.tag(0)}
        ]
        if conflicting_paths and not self.survives_new_checkpoint:
            raise RuntimeError(
                f"a new checkpoint would count the rows in {conflicting_paths} again"
            )

    def _compact(self, tag: str) -> None:
        """Delete superseded files and compact each table that this batch has not yet written to.

        This is safe because earlier batches can no longer be retried. Files superseded by this
        compaction remain readable until the next one.
        """
        for table, condense in self._tables:
            if tag not in table.tags():
                table.release_superseded()
                table.compact(condense=condense)


class BankStreamJob(StreamJob):
    """A streaming job that joins against warehouse tables, which must not change while it runs."""

    def __init__(self, bank: BankTables, location: str):
        super().__init__(bank.transactions.sparkSession, location)
        self.bank = bank
