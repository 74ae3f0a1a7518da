"""Near-duplicate detection using LSH over banded min-max signatures, with exact verification.

The groups match those of an all-pairs comparison within every bucket, without enumerating
candidate pairs or capping bucket sizes:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is compared with the most central node (the pivot) of each of its buckets. This
   connects a cluster of near duplicates of any size in linear time.
3. In buckets that still span several components, a node is pruned if too few of its shingles occur
   in any other component. This eliminates documents that only share a passage, also in linear time.
4. The remaining nodes are compared exhaustively across components, in tiles of bounded size.
   Heavily overlapping buckets are merged first, so that a pair is not compared once per band.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import map_texts
from cardwarden.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    text_hash,
    sanitize_text,
    join_findings,
)
from cardwarden.llm.shingles import SKETCH_SCHEMA, SimilarityConfig
from cardwarden.operators.frames import unique_column_name
from cardwarden.operators.graph import connected_components
from cardwarden.operators.prefilter import build_prefilter
from cardwarden.operators.salting import GROUP_ROWS, join_salted, with_group_aggregates
from cardwarden.session import get_shuffle_partitions
from cardwarden.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_measured,
)

TILE_SHINGLES = 100_000
MIN_COLUMN_NODES = 128
MAX_COLUMNS_PER_TASK = 8


class _TileMember(NamedTuple):
    """A node assigned to one tile of a bucket."""

    bucket: int
    tile: int
    n_shingles: int
    text: bytes
    component: int
    probe: bool


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` per row.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Texts are not truncated,
    and the similarity threshold is inclusive. `kept` flags the smallest id in each group.
    `version` is a hash of the text that distinguishes rows with the same id.

    A row with no words, a null text or a null id is never matched and is always kept. Rows with the
    same id are each grouped by their own text. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """

    def build_groups() -> DataFrame:
        sketch = map_texts(similarity.sketch, SKETCH_SCHEMA).alias("sketch")
        sketched = docs.select("doc_id", text_hash().alias("version"), sketch)
        sketches = materialize(
            sketched.select(*DOCUMENT_KEY_COLUMNS, "sketch.*"), "sketches"
        )
        is_eligible = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
        nodes = materialize(
            _deduplicate_shingle_sets(sketches.filter(is_eligible)), "nodes"
        )
        components = _find_connected_components(docs, nodes, similarity, tile_shingles)
        component_ids = _assign_component_ids(nodes, components)
        eligible = join_salted(
            sketches.filter(is_eligible), component_ids, "digest", "doc_id"
        )
        ineligible = sketches.filter(~is_eligible).withColumn(
            "component_id", F.col("doc_id")
        )
        columns = [*DOCUMENT_KEY_COLUMNS, "n_shingles", "component_id"]
        return eligible.select(columns).union(ineligible.select(columns))

    groups = materialize_with_cleanup(
        docs.sparkSession, "near_duplicates", build_groups
    )
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` flags as `kept`, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_counts = (
        group_near_duplicates(docs, similarity)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "kept")
        .count()
    )
    duplicates, n_repeated_keys = materialize_measured(
        key_counts.filter("count > 1 OR NOT kept"), "surplus", F.count_if("kept")
    )
    temp_col = unique_column_name(docs, "surplus")
    joined = join_findings(docs, duplicates, document_key(), temp_col)
    deduplicated = joined.filter(F.col(temp_col).isNull())
    if n_repeated_keys:
        deduplicated = deduplicated.union(
            joined.filter(F.col(temp_col)["kept"]).dropDuplicates([temp_col])
        )
    return deduplicated.drop(temp_col)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` id per distinct shingle set, with the first document that has that set.

    Node ids are only stable once the result is materialized.
    """
    first_doc = F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "n_shingles", "buckets")).alias(
        "first"
    )
    return (
        sketches.groupBy("digest")
        .agg(first_doc, F.count("*").alias(GROUP_ROWS))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            GROUP_ROWS,
            "first.*",
        )
    )


def _assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `digest`, document count and `component_id` of each shingle set."""
    linked_nodes = nodes.select("node", "doc_id").join(components, "node")
    min_doc_ids = with_group_aggregates(
        linked_nodes, "component", "node", smallest=F.min("doc_id")
    )
    return nodes.join(min_doc_ids.select("node", "smallest"), "node", "left").select(
        "digest", GROUP_ROWS, F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return the `component` of each `node` that is linked to at least one other node."""
    candidates, n_nodes = materialize_measured(
        _find_candidates(nodes), "candidates", F.count("*")
    )
    text = sanitize_text().cast("binary").alias("text")
    all_texts = docs.select("doc_id", text_hash().alias("version"), text)
    candidate_texts = _materialize_node_texts(
        candidates.select("node", *DOCUMENT_KEY_COLUMNS),
        n_nodes,
        all_texts,
        DOCUMENT_KEY_COLUMNS,
    )

    def find_verified_links(memberships: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = _build_tiles(
            materialize(memberships, "seats"),
            texts.select("node", "text"),
            tile_shingles,
        )
        return _find_component_links(tiles, similarity, tile_shingles)

    components = connected_components(
        find_verified_links(
            _build_star_buckets(candidates, similarity), candidate_texts
        )
    )
    labelled_nodes = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    unresolved, n_nodes = materialize_measured(
        _find_unresolved_nodes(labelled_nodes), "unsettled", F.count("*")
    )
    if not n_nodes:
        return components
    texts = _materialize_node_texts(
        unresolved.select("node", "component"), n_nodes, candidate_texts, ["node"]
    )
    overlapping_nodes = materialize(
        _filter_by_shingle_overlap(unresolved, texts, similarity), "viable"
    )
    additional_links = find_verified_links(
        _merge_buckets(_find_multi_component_buckets(overlapping_nodes)), texts
    )
    return connected_components(components.union(additional_links))


def _materialize_node_texts(
    nodes: DataFrame, n_nodes: int, texts: DataFrame, keys: list[str]
) -> DataFrame:
    """Materialize the nodes with their `text`. A prefilter drops most other texts before the join."""
    prefiltered = build_prefilter(nodes, keys[:1], n_nodes).thin(texts, keys[:1])
    return materialize(prefiltered.join(nodes, keys), "texts")


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), "node", *columns)


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes with their shared `buckets`. `centrality` is the sum of those buckets' sizes."""
    collisions = with_group_aggregates(
        _explode_buckets(nodes), "bucket", "node", having=F.col(GROUP_ROWS) > 1
    )
    return (
        collisions.groupBy("node")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.sum(GROUP_ROWS).alias("centrality"),
        )
        .join(nodes.select("node", *DOCUMENT_KEY_COLUMNS, "n_shingles"), "node")
    )


def _build_star_buckets(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one bucket per pivot, in which it probes the nodes of all buckets it is the pivot of."""
    memberships = _explode_buckets(candidates, "n_shingles", "centrality")
    pivot = F.max(F.struct("centrality", "node", "n_shingles"))
    size_columns = "n_shingles, pivot.n_shingles"
    endpoint_columns = "node, n_shingles, pivot.node, pivot.n_shingles"
    return (
        with_group_aggregates(memberships, "bucket", "node", pivot=pivot)
        .filter("node != pivot.node")
        .filter(
            f"100 * least({size_columns}) >= {similarity.percent} * greatest({size_columns})"
        )
        .selectExpr(
            "pivot.node AS bucket", f"stack(2, {endpoint_columns}) AS (member, size)"
        )
        .toDF("bucket", "node", "n_shingles")
        .distinct()
        .selectExpr("*", "node AS component", "node = bucket AS probe")
    )


def _find_multi_component_buckets(nodes: DataFrame, min_nodes: int = 2) -> DataFrame:
    """Return members of multi-component buckets. Nodes outside the most central component are probes."""
    memberships = with_group_aggregates(
        _explode_buckets(nodes, "n_shingles", "centrality", "component"),
        "bucket",
        "node",
        having=F.col("mixed") & (F.col(GROUP_ROWS) >= min_nodes),
        mixed=F.min("component") != F.max("component"),
        leading=F.max_by("component", "centrality"),
    )
    return memberships.withColumn("probe", F.expr("component != leading"))


def _merge_buckets(memberships: DataFrame) -> DataFrame:
    """Merge buckets with the same `leading` component, unless that requires more comparisons.

    A dense cluster of near duplicates collides in every band, so its buckets are merged. A long
    chain has different nodes in each bucket, so its buckets are left unchanged.
    """
    member_columns = ["node", "n_shingles", "component", "probe"]
    members = memberships.groupBy("leading", *member_columns).agg(
        F.collect_list("bucket").alias("buckets"), F.sum(GROUP_ROWS).alias("partners")
    )
    should_merge = F.count("*") <= F.avg(F.when(F.col("probe"), F.col("partners")))
    flagged_members = with_group_aggregates(
        materialize(members, "members"), "leading", "node", pays=should_merge
    )
    return flagged_members.selectExpr(
        "explode(IF(pays, array(leading), buckets)) AS bucket", *member_columns
    )


def _find_unresolved_nodes(labelled_nodes: DataFrame) -> DataFrame:
    """Return nodes with the `buckets` that may have missed links. The pivot pass covers two-node buckets."""
    return (
        _find_multi_component_buckets(labelled_nodes, min_nodes=3)
        .groupBy("node", "n_shingles", "centrality", "component")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _filter_by_shingle_overlap(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep nodes that share enough shingles with other components for a match to be possible."""
    shingle = F.explode(map_texts(similarity.shingle_sets, "array<long>")).alias(
        "shingle"
    )
    shingles = texts.select("node", "component", shingle)
    spans_components = F.min("component") != F.max("component")
    shared_shingles = with_group_aggregates(
        shingles, "shingle", "node", F.col("crossing"), crossing=spans_components
    )
    meets_threshold = F.expr(f"100 * count >= {similarity.percent} * n_shingles")
    return (
        nodes.join(shared_shingles.groupBy("node").count(), "node")
        .filter(meets_threshold)
        .drop("count")
    )


def _build_tiles(
    memberships: DataFrame, texts: DataFrame, tile_shingles: int
) -> DataFrame:
    """Hash-partition each bucket's probes into rows and all its nodes into columns of a tile grid.

    Every probe shares a tile with every node in its bucket. Each row and column holds about
    `tile_shingles` shingles. When there are few probes, columns shrink to the size of a row, which
    spreads a large bucket over many tasks and at most doubles the shuffled data. Once every task
    has a few columns, the columns grow instead, so replication of a probe's text scales with the
    number of tasks rather than the bucket size.
    """

    def count_blocks(condition: Column) -> Column:
        total_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.least(F.ceil(total_shingles / tile_shingles), F.count_if(condition))

    height = count_blocks(F.col("probe"))
    nodes_per_column = F.greatest(F.count_if("probe") / height, F.lit(MIN_COLUMN_NODES))
    uncapped_width = F.greatest(
        count_blocks(F.lit(True)), F.ceil(F.count("*") / nodes_per_column)
    )
    width = F.least(
        uncapped_width,
        F.lit(MAX_COLUMNS_PER_TASK * get_shuffle_partitions(memberships.sparkSession)),
    )
    row_index = "pmod(xxhash64(node), height)"
    column_index = "pmod(xxhash64(node), width)"
    column_tiles = (
        f"transform(sequence(0, height - 1), it -> it * width + {column_index})"
    )
    row_tiles = f"transform(sequence(0, width - 1), it -> {row_index} * width + it)"
    return (
        with_group_aggregates(memberships, "bucket", "node", height=height, width=width)
        .join(texts, "node")
        .selectExpr(
            "*",
            f"explode(IF(probe, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile",
        )
        .withColumn("probe", F.expr(f"probe AND tile div width = {row_index}"))
        .select(*_TileMember._fields)
    )


def _find_component_links(
    tiles: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return component pairs that match in any tile. A task holds one tile chunk in memory at a time."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _TileMember(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        links = set()
        for _, tile in groupby(members, attrgetter("bucket", "tile")):
            for chunk in _iter_tile_chunks(tile, tile_shingles):
                *_, texts, components, probe_flags = zip(*chunk)
                links.update(
                    similarity.links(
                        list(texts), np.array(components), np.array(probe_flags)
                    )
                )
        yield pa.record_batch(
            list(np.array(list(links), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    return (
        tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", F.desc("probe"))
        .mapInArrow(compare_tiles, "a long, b long")
    )


def _iter_tile_chunks(
    tile: Iterable[_TileMember], tile_shingles: int
) -> Iterator[list[_TileMember]]:
    """Yield all probes with each chunk of non-probes (about `tile_shingles`). Probes must come first."""
    probes, non_probes, chunk_shingles = [], [], 0
    for member in tile:
        if member.probe:
            probes.append(member)
            continue
        if chunk_shingles >= tile_shingles:
            yield probes + non_probes
            non_probes, chunk_shingles = [], 0
        non_probes.append(member)
        chunk_shingles += member.n_shingles
    yield probes + non_probes
