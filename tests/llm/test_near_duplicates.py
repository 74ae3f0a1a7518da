"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cardwarden.llm import near_duplicates
from cardwarden.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from cardwarden.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_random_strings,
    make_edge_case_texts,
    generate_text,
)
from tests.support.compare import collect_multiset


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(texts):
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    return [(len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate edit chains, clusters near the threshold and duplicate pairs sharing one passage."""
    rng = random.Random(1)
    texts = [generate_text(1, 100)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        apply_random_edits(generate_text(2, 120), rng, rng.randint(1, 4))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng.choice(texts), rng, rng.randint(0, 3))
        for _ in range(100)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(n // 2, 5 + n // 3)}"
        for n in range(10, 130)
    ]
    texts += (
        generate_random_strings(80, ["a ", "A\t", "é ", "É\n"], 9)
        + make_edge_case_texts()
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_shingles", [100_000, 1500])
def test_groups_match_brute_force(spark, tile_shingles):
    texts = make_near_duplicate_texts()
    groups = group_near_duplicates(
        make_documents_df(spark, texts), tile_shingles=tile_shingles
    )
    assert collect_sorted_by_id(
        groups, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts)


def test_preserves_edges_when_column_spans_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_COLUMNS_PER_TASK", 1)
    two_partition_spark = spark.newSession()
    two_partition_spark.conf.set("spark.sql.shuffle.partitions", "2")
    texts = make_near_duplicate_texts()
    groups = group_near_duplicates(
        make_documents_df(two_partition_spark, texts), tile_shingles=1500
    )
    assert collect_sorted_by_id(
        groups, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts)


def test_merges_buckets_for_dense_clusters_but_not_chains(spark):
    cluster = [
        (0, 0, 9, [100, 101, 102]),
        (1, 0, 9, [100, 101]),
        (2, 2, 1, [100, 101, 102]),
    ]
    chain = [(10 + n, 10, 9, [200 + n]) for n in range(3)]
    chain_neighbours = [(20 + n, 20 + n, 1, [200 + n]) for n in range(3)]
    nodes = spark.createDataFrame(
        cluster + chain + chain_neighbours,
        "node long, component long, centrality long, buckets array<long>",
    ).selectExpr("*", "50 AS n_shingles")
    bucket_assignments = near_duplicates._merge_buckets(
        near_duplicates._find_multi_component_buckets(nodes)
    )
    expected = [(0, 0, False), (0, 1, False), (0, 2, True)]
    expected += [
        (200 + n, base_id + n, base_id == 20) for n in range(3) for base_id in (10, 20)
    ]
    assert collect_multiset(
        bucket_assignments, "bucket", "node", "probe"
    ) == dict.fromkeys(expected, 1)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(1, 104),
        generate_text(1, 79),
        generate_text(2, 104),
        generate_text(2, 78),
        generate_text(3, 8),
        generate_text(3, 7),
    ]
    groups = group_near_duplicates(make_documents_df(spark, texts))
    assert collect_sorted_by_id(groups, "component_id") == [0, 0, 2, 3, 4, 4]


def test_keeps_one_document_per_group_with_skewed_groups(spark):
    rng = random.Random(2)
    texts = [apply_random_edits(generate_text(1, 150), rng, 1) for _ in range(1500)] + [
        generate_text(2, 60)
    ] * 1500
    texts += [generate_text(3, 60), generate_text(3, 60), None, None]
    docs = make_documents_df(spark, texts, ids=[*range(3000), 3000, 3000, 3001, 3002])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id") == {
        (doc_id,): 1 for doc_id in (0, 1500, 3000, 3001, 3002)
    }


def test_min_and_max_hashes_are_unbiased_similarity_estimators():
    config = SimilarityConfig()
    long_signatures, short_signatures = (
        config.signatures(
            config.shingle_sets(
                [generate_text(seed, num_words).encode() for seed in range(400)]
            )
        )
        for num_words in (104, 64)
    )
    for matches in np.hsplit(long_signatures == short_signatures, 2):
        assert matches.mean() == pytest.approx(0.6, abs=0.01)
    assert (long_signatures == short_signatures).mean(
        axis=1
    ).var() < 1.15 * 0.6 * 0.4 / long_signatures.shape[1]
