"""Test that consistent hashing gives balanced shards, contiguous slots and few reassignments."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwarden.llm.jobs import shard_manifest
from cardwarden.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import (
    write_documents_dataset,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset


def collect_shard_assignments(spark, num_rows, ring):
    return collect_sorted_by_id(
        assign_shards(spark.range(num_rows).toDF("doc_id"), ring), "shard"
    )


def assert_balanced_and_gapless(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    slots = sorted((row.shard, row.slot) for row in rows)
    assert slots == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize(
    "ring", [HashRing(16), HashRing(7, virtual_nodes=1, cells=5), HashRing(1)]
)
@pytest.mark.parametrize(
    "ids", [[5], list(range(3001)), [None] * 400 + [1] * 400 + [2, 3]]
)
def test_shard_sizes_differ_by_at_most_one(spark, ring, ids):
    rows = assign_shards(
        make_documents_df(spark, ["copy"] * len(ids), ids), ring
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert_balanced_and_gapless(rows, ring.shards)


def test_skewed_key_is_ranked_across_partitions_and_hashes_to_one_shard(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = session.range(30_000).selectExpr("IF(id < 15000, NULL, id) AS doc_id")
    assigned_df = assign_shards(with_conflicting_columns(ids_df), HashRing(16))
    rows = assigned_df.select(
        "doc_id", "shard", "slot", F.spark_partition_id()
    ).collect()
    assert Counter(row[:1] for row in rows) == collect_multiset(ids_df)
    assert_balanced_and_gapless(rows, 16)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 7500
    unbounded_df = assign_shards(ids_df, HashRing(16, slack=100))
    assert unbounded_df.filter("doc_id IS NULL").select("shard").distinct().count() == 1


def test_only_rows_over_shard_capacity_are_reassigned(spark):
    unbounded = collect_shard_assignments(spark, 16_000, HashRing(16, slack=100))
    for slack in (0, 0.02):
        bounded, capacity = (
            collect_shard_assignments(spark, 16_000, HashRing(16, slack=slack)),
            1000 + 1000 * slack,
        )
        overflow = sum(max(0, size - capacity) for size in Counter(unbounded).values())
        assert max(Counter(bounded).values()) == capacity
        assert 0 < sum(a != b for a, b in zip(unbounded, bounded)) == overflow < 800


def test_adding_shard_or_rows_reassigns_few_rows(spark):
    baseline = collect_shard_assignments(spark, 16_000, HashRing(16))
    assert (
        sum(
            a != b
            for a, b in zip(
                baseline, collect_shard_assignments(spark, 16_000, HashRing(17))
            )
        )
        < 1600
    )
    assert (
        sum(
            a != b
            for a, b in zip(
                baseline, collect_shard_assignments(spark, 17_000, HashRing(16))
            )
        )
        < 500
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    ids_df = spark.range(500).toDF("doc_id")
    assigned_df = assign_shards(ids_df, HashRing(3))
    assert collect_sorted_by_id(assigned_df) == collect_sorted_by_id(
        assign_shards(ids_df.repartition(5), HashRing(3))
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert slots == list(range(167))


def test_manifest_reports_sizes_and_checksums(spark, tmp_path):
    docs_df = make_documents_df(spark, [None, "123456789", "é"])
    manifest_df = shard_manifest(spark, write_documents_dataset(docs_df, tmp_path))
    assert collect_sorted_by_id(manifest_df, "size", "text_crc32")[:2] == [
        (1, 0),
        (10, 0xCBF43926),
    ]
    assert collect_sorted_by_id(manifest_df, "size", "law", "grown_shard")[2] == (
        3,
        "rows",
        None,
    )
    assert_balanced_and_gapless(manifest_df.collect(), 16)
