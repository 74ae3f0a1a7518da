"""A Parquet table with atomic appends and overwrites.

Each write goes to a new numbered folder and is committed once Spark writes its `_SUCCESS` marker.
Readers see the latest overwrite of the table or day partition, plus any later appends. Files are
never modified in place, so a failed write leaves the previous data readable and a query may read
the table it writes to. Concurrent writers are not supported.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from itertools import dropwhile, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cardwarden.operators.frames import literal_map
from cardwarden.schemas import DATE, TEXT
from cardwarden.storage import files
from cardwarden.storage.days import (
    DAY_COLUMN,
    day_folder,
    partition_folder_column,
    day_partition_filter,
)
from cardwarden.storage.parquet import create_writer
from cardwarden.storage.scratch import scratch_folder

ROWS_PER_FILE = 1_000_000

_APPEND = "append"
_REPLACE = "replace"
_REDO = "redo"
_COMPACT = "compact"
_WRITE_FOLDER = re.compile(r"write=(\d+)-(append|replace|redo|compact)-(\w*)-\w+")

# Names of the write folders created by this process. It never deletes any others.
_own_writes: set[str] = set()


class _Write(NamedTuple):
    folder: str
    number: int
    mode: str
    tag: str


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema at `path`, partitioned by the date of column `day_of` if given.

    A write may have a tag that identifies its unit of work, such as a streaming micro-batch.
    Writing the same tag again is a no-op, which makes retries idempotent. `origin` names a string
    column that is stored when the input has it, but is only exposed through `with_origin`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_of: str | None = None
    origin: str | None = None

    def create(self) -> None:
        """Create the table with its declared schema, or validate the schema if it already exists."""
        schema_path = f"{self.path}/_schema.json"
        if not files.exists(self.spark, schema_path):
            temp_path = f"{schema_path}.{uuid.uuid4().hex}"
            files.write_text(self.spark, temp_path, self.schema.json())
            files.move(self.spark, temp_path, schema_path)
        elif (
            json.loads(files.read_text(self.spark, schema_path))
            != self.schema.jsonValue()
        ):
            raise ValueError(f"the table at {self.path} was created with other columns")

    def with_origin(self) -> "Table":
        """Return a view of this table that exposes `origin` as a regular column."""
        origin_fields = [StructField(self.origin, TEXT)] if self.origin else []
        return replace(
            self, schema=StructType([*self.schema, *origin_fields]), origin=None
        )

    def read(self, *, days: Column | None = None, before: str = "") -> DataFrame:
        """Read the current rows, or the snapshot preceding the write tagged `before`.

        `days` is a filter on the partition column `DAY_COLUMN`; other partitions are pruned.
        """
        writes = list(
            takewhile(lambda write: not before or write.tag != before, self._writes())
        )
        df = self._scan(writes)
        return (df if days is None else df.filter(days)).select(self.schema.names)

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows stored by the write with the given tag."""
        return self._scan(
            [write for write in self._writes() if write.tag == tag]
        ).select(self.schema.names)

    def tags(self) -> list[str]:
        """Return the tags of the committed writes, oldest first."""
        return [write.tag for write in self._writes()]

    def version(self) -> int:
        """Return the current table version, which each write increments by one."""
        return max((write.number for write in self._writes()), default=0)

    def read_version(self, version: int) -> DataFrame | None:
        """Read an unpartitioned table as of `version`, or return None if those files were deleted."""
        writes = [write for write in self._writes() if write.number <= version]
        base_version = max(
            (write.number for write in writes if write.mode != _APPEND), default=1
        )
        is_complete = (
            sum(write.number >= base_version for write in writes)
            == version - base_version + 1
        )
        return self._scan(writes).select(self.schema.names) if is_complete else None

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None if the changes were not append-only.

        Also returns None once compaction has merged the appended rows with older ones.
        """
        later_writes = [write for write in self._writes() if write.number > version]
        changes = list(dropwhile(lambda write: write.mode == _COMPACT, later_writes))
        if len(later_writes) != self.version() - version or any(
            write.mode != _APPEND for write in changes
        ):
            return None
        return self._scan(changes).select(self.schema.names)

    def append(self, rows: DataFrame, *, tag: str = "") -> None:
        """Append `rows`, matching them to the table's columns by name."""
        self._write(rows, _APPEND, tag)

    def replace(self, rows: DataFrame, *, tag: str = "") -> None:
        """Overwrite the entire table with `rows`."""
        self._write(rows, _REPLACE, tag)

    def replace_days(self, rows: DataFrame, days: Collection[date | None]) -> None:
        """Overwrite the given day partitions with `rows`, which must all fall on those days."""
        self._write(rows, _REDO, "", days)

    def file_counts(self) -> DataFrame:
        """Return the current number of `rows` and data `files` in each day partition."""
        row_files_df = self._scan(self._writes()).select(
            DAY_COLUMN, F.input_file_name().alias("file")
        )
        return row_files_df.groupBy(DAY_COLUMN).agg(
            F.count("*").alias("rows"), F.count_distinct("file").alias("files")
        )

    def compact(
        self,
        rows_per_file: int = ROWS_PER_FILE,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite only the day partitions that have more files than `rows_per_file` requires.

        For an unpartitioned table, appends are merged into a single write. `condense` may drop
        obsolete rows that no longer affect readers.
        """
        full_table = self.with_origin()
        if not self.day_of:
            if len(self._folders(self._writes())) > 1:
                full_table._write(
                    condense(full_table.read()).hint("rebalance"), _COMPACT, ""
                )
            return
        fragmented_df = self.file_counts().filter(
            F.col("files") > F.ceil(F.col("rows") / rows_per_file)
        )
        files_per_day = {
            day: math.ceil(row_count / rows_per_file)
            for day, row_count, _ in fragmented_df.collect()
        }
        if files_per_day:
            files_per_folder = literal_map(
                {day_folder(day): count for day, count in files_per_day.items()}
            )
            bucket = F.pmod(
                F.xxhash64(*self.schema.names),
                files_per_folder[partition_folder_column()],
            )
            full_table._write(
                condense(full_table.read(days=day_partition_filter(files_per_day))),
                _COMPACT,
                "",
                files_per_day,
                bucket,
            )

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer use, for cleanup by a retention policy."""
        return [f"{self.path}/{folder}" for folder in self._superseded()]

    def release_superseded(self) -> None:
        """Delete the `superseded_folders` that were written by this process.

        Their tags are deleted too, so call this only when those writes can no longer be retried.
        """
        for folder in self._superseded():
            if folder.partition("/")[0] in _own_writes:
                files.remove(self.spark, f"{self.path}/{folder}")

    def _writes(self) -> list[_Write]:
        matches = map(
            _WRITE_FOLDER.fullmatch, files.list_completed_writes(self.spark, self.path)
        )
        return [
            _Write(match[0], int(match[1]), match[2], match[3])
            for match in matches
            if match
        ]

    def _days(self, write: _Write) -> list[str]:
        names = files.list_subfolders(self.spark, f"{self.path}/{write.folder}")
        return [name for name in names if name.startswith(f"{DAY_COLUMN}=")]

    def _folders(self, writes: list[_Write]) -> list[str]:
        """Return the folders that are active after `writes`: whole writes or single partitions."""
        folders: list[str] = []
        overwritten_days: set[str] = set()
        for write in reversed(writes):
            is_partition_overwrite = self.day_of and write.mode in (_REDO, _COMPACT)
            if overwritten_days:
                folders += [
                    f"{write.folder}/{day}"
                    for day in self._days(write)
                    if day not in overwritten_days
                ]
            else:
                folders.append(write.folder)
            if is_partition_overwrite:
                overwritten_days.update(self._days(write))
            elif write.mode != _APPEND:
                break
        return folders

    def _superseded(self) -> list[str]:
        writes = self._writes()
        active_folders = set(self._folders(writes))
        superseded = []
        for write in (write for write in writes if write.folder not in active_folders):
            day_folders = {f"{write.folder}/{day}" for day in self._days(write)}
            superseded += (
                sorted(day_folders - active_folders)
                if day_folders & active_folders
                else [write.folder]
            )
        return superseded

    def _scan(self, writes: list[_Write]) -> DataFrame:
        partition_fields = [StructField("write", TEXT)] + [
            StructField(DAY_COLUMN, DATE)
        ] * bool(self.day_of)
        schema = StructType([*self.schema, *partition_fields])
        if not writes:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).filter("false")
        paths = (f"{self.path}/{folder}" for folder in self._folders(writes))
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        tag: str,
        days: Collection[date | None] = (),
        bucket: Column | None = None,
    ) -> None:
        if not re.fullmatch(r"\w*", tag):
            raise ValueError(
                f"a tag holds only letters, digits and underscores: {tag!r}"
            )
        writes = self._writes()
        if tag and any(write.tag == tag for write in writes):
            return
        schema = (
            self.with_origin().schema if self.origin in rows.columns else self.schema
        )
        rows = rows.select(schema.names).to(schema)
        writer = create_writer(rows)
        if self.day_of:
            # Rebalancing writes few files for small partitions and splits large ones across tasks.
            rows = rows.withColumn(DAY_COLUMN, F.col(self.day_of).cast(DATE))
            repartitioned_df = (
                rows.hint("rebalance", DAY_COLUMN)
                if bucket is None
                else rows.repartition(DAY_COLUMN, bucket)
            )
            writer = create_writer(repartitioned_df).partitionBy(DAY_COLUMN)
        next_version = writes[-1].number + 1 if writes else 1
        folder = f"write={next_version:09d}-{mode}-{tag}-{uuid.uuid4().hex[:16]}"
        _own_writes.add(folder)
        # A partition folder marks its day as overwritten, so create it even if the day has no rows.
        for day in days:
            files.make_folder(self.spark, f"{self.path}/{folder}/{day_folder(day)}")
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.mode("append").parquet(f"{self.path}/{folder}")


def publish(rows: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Write `rows` to table `name` under `location` (scratch space by default) and read it back."""
    spark = rows.sparkSession
    schema = StructType(
        [StructField(field.name, field.dataType) for field in rows.schema]
    )
    table = Table(spark, f"{location or scratch_folder(spark, name)}/{name}", schema)
    table.replace(rows)
    return table.read()
