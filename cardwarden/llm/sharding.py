"""Balanced sharding using consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard has many virtual nodes on a hash ring, and a row is assigned to the first node clockwise from
its hash. If that shard is full, the row overflows to the next node. Adding a shard or new rows
therefore reassigns few existing rows.

The ring is divided into a fixed number of cells (hash buckets). Placements are computed from the
per-cell row counts alone, and each row is joined to its placement by its rank within the cell. Cell
ids wrap around the ring, so the salted partitions of a hot key can be ranked independently while
still mapping to the same ring position.
"""

import bisect
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.frames import unique_column_name
from cardwarden.operators.salting import MIN_ROWS_PER_SALT
from cardwarden.storage.scratch import materialize

# A key is salted once its row count exceeds this multiple of the average cell size.
CELLS_PER_PARTITION = 4


class Placement(NamedTuple):
    """Maps `count` rows of `cell`, starting at `first_rank`, to `shard`, from `first_slot` on."""

    cell: int
    first_rank: int
    count: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A hash ring of `shards` shards, each capped at `1 + slack` times the mean row count.

    With zero slack, shard sizes differ by at most one row. `cells` bounds the amount of data that
    is collected to the driver and broadcast.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    cells: int = 2**16

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes, self.cells) < 1 or self.slack < 0:
            raise ValueError(
                f"counts must be positive and slack must not be negative: {self}"
            )

    def capacities(self, total_rows: int) -> list[int]:
        """Return each shard's maximum row count for a dataset of `total_rows` rows."""
        if self.slack:
            return [
                math.ceil((1 + self.slack) * total_rows / self.shards)
            ] * self.shards
        base_size, remainder = divmod(total_rows, self.shards)
        return [base_size + (shard < remainder) for shard in range(self.shards)]

    def place(self, counts: Mapping[int, int]) -> list[Placement]:
        """Assign each cell's rows to its primary shard, then place any overflow in a second pass.

        Cells are processed in deterministic hash order, so overflow is drawn evenly from the ring.
        """
        nodes = sorted(
            (_ring_position(f"node {shard} {vnode}") * self.cells, shard)
            for shard in range(self.shards)
            for vnode in range(self.virtual_nodes)
        )
        capacities = self.capacities(sum(counts.values()))
        loads = [0] * self.shards
        pending = {
            cell: counts[cell]
            for cell in sorted(counts, key=lambda c: _ring_position(str(c)))
        }
        placements = []

        def assign_to_node(cell: int, node: int) -> None:
            shard = nodes[node % len(nodes)][1]
            if num_rows := min(pending[cell], capacities[shard] - loads[shard]):
                first_rank = counts[cell] - pending[cell]
                placements.append(
                    Placement(cell, first_rank, num_rows, shard, loads[shard])
                )
                pending[cell] -= num_rows
                loads[shard] += num_rows

        primary_nodes = {
            cell: bisect.bisect_left(nodes, (cell % self.cells, 0)) for cell in pending
        }
        for cell, primary_node in primary_nodes.items():
            assign_to_node(cell, primary_node)
        for cell, node in primary_nodes.items():
            while pending[cell]:
                node += 1
                assign_to_node(cell, node)
        return placements


def _ring_position(key: str) -> float:
    return xxhash.xxh3_64_intdigest(key.encode()) / 2**64


def assign_shards(
    df: DataFrame, ring: HashRing, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `shard` and `slot` columns; `slot` numbers a shard's rows from 0 in pseudorandom order.

    Assignment depends only on `keys`, and nulls are hashed like any other value. Rows with
    duplicate keys still get distinct slots, in unspecified order, so shards always stay balanced.
    Hot keys are salted so that they are ranked by multiple tasks. Empty input produces empty
    output, and existing `shard` or `slot` columns are replaced. `df` is read more than once and
    must not change between reads.
    """
    key_hash = F.xxhash64(*keys)
    cell_col = unique_column_name(df, "cell")
    df = df.withColumn(cell_col, F.pmod(key_hash, F.lit(ring.cells)))
    cell = F.col(cell_col)
    counts = _count_rows_per_cell(df, cell_col)
    rows_per_salt = max(
        MIN_ROWS_PER_SALT,
        CELLS_PER_PARTITION * math.ceil(sum(counts.values()) / ring.cells),
    )
    if max(counts.values(), default=0) > rows_per_salt:
        df = _salt_hot_keys(df, key_hash, cell_col, ring.cells, rows_per_salt)
        counts = _count_rows_per_cell(df, cell_col)
    placements = ring.place(counts)
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan_df = df.sparkSession.createDataFrame(
        pa.table(list(columns), list(Placement._fields))
    )

    rank_col = unique_column_name(df, "rank")
    placement_col = unique_column_name(df, "place")
    rank = F.row_number().over(Window.partitionBy(cell).orderBy(key_hash, *keys)) - 1
    placement = F.col(placement_col)
    offset = F.col(rank_col) - placement["first_rank"]
    return (
        df.withColumn(rank_col, rank)
        .join(
            F.broadcast(plan_df.select(F.struct("*").alias(placement_col))),
            (cell == placement["cell"]) & offset.between(0, placement["count"] - 1),
        )
        .withColumns(
            {
                "shard": placement["shard"].cast("int"),
                "slot": placement["first_slot"] + offset,
            }
        )
        .drop(cell_col, rank_col, placement_col)
    )


def _count_rows_per_cell(df: DataFrame, cell_col: str) -> dict[int, int]:
    return dict(zip(*df.groupBy(cell_col).count().toArrow().to_pydict().values()))


def _salt_hot_keys(
    df: DataFrame, key_hash: Column, cell_col: str, num_cells: int, rows_per_salt: int
) -> DataFrame:
    """Salt keys with over `rows_per_salt` rows by adding multiples of `num_cells` to their cell id.

    There are fewer than `num_cells` hot keys, and fewer than `num_cells` full salt partitions.
    Their rows may be exact duplicates, so the salt is derived from a nondeterministic row id. The
    salted rows are materialized to keep it stable across task retries.
    """
    counts_df = (
        df.groupBy(key_hash.alias("position"))
        .count()
        .filter(F.col("count") > rows_per_salt)
    )
    hot_col = unique_column_name(df, "hot")
    hot_keys_df = materialize(
        counts_df.select(F.struct("*").alias(hot_col)), "hot_keys"
    )
    hot = F.col(hot_col)
    joined_df = df.join(F.broadcast(hot_keys_df), key_hash == hot["position"], "left")
    salt = 1 + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.ceil(hot["count"] / rows_per_salt),
    )
    salted_df = (
        joined_df.filter(hot.isNotNull())
        .withColumn(cell_col, F.col(cell_col) + salt * num_cells)
        .drop(hot_col)
    )
    return (
        joined_df.filter(hot.isNull())
        .drop(hot_col)
        .union(materialize(salted_df, "hot_rows"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
