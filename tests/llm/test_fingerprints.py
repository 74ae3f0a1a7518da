"""Test quartile digest encoding and check distances against a per-bucket reference."""

import numpy as np
from pyspark.sql import functions as F

from cardwarden.llm import fingerprints
from cardwarden.llm.fingerprints import (
    MAX_DIFFERENCE,
    fingerprint_distance,
    digest,
    fingerprint_documents,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
)


def decode_quartiles(fingerprint):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(fingerprint)[4:]
        for shift in (6, 4, 2, 0)
    ]


def reference_difference(left, right):
    checksum_diff, *scale_diffs = (
        abs(a - b) for a, b in zip(bytes.fromhex(left[:8]), bytes.fromhex(right))
    )
    header_distance = bool(checksum_diff) + sum(
        diff and 1 + 12 * (diff - 1) for diff in scale_diffs
    )
    body_distance = sum(
        [0, 1, 2, 6][abs(a - b)]
        for a, b in zip(decode_quartiles(left), decode_quartiles(right))
    )
    return min(header_distance + body_distance, MAX_DIFFERENCE)


def test_digests_have_fixed_length(spark):
    texts = make_edge_case_texts()
    actual = collect_sorted_by_id(
        fingerprint_documents(make_documents_df(spark, texts)), "fingerprint"
    )
    assert actual == [digest((text or "").encode()) for text in texts]
    assert actual[0] == actual[1] == "0" * 72 and set(map(len, actual)) == {72}


def test_buckets_are_evenly_distributed_across_quartiles():
    counts = np.bincount(decode_quartiles(digest(generate_text(1, 5000).encode())))
    assert len(counts) == 4 and abs(counts - 32).max() <= 2


def test_digest_covers_entire_text_regardless_of_block_size(monkeypatch):
    text = generate_text(1, 20_000).encode()
    original_digest = digest(text)
    assert digest(text[:-20_000] + b"z" * 20_000)[8:] != original_digest[8:]
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 101)
    assert digest(text) == original_digest


def test_distance_matches_reference(spark):
    lengths = (30, 200, 210, 300, 900)
    texts = [
        "",
        "a",
        *(generate_text(seed, num_words) for seed in (1, 2) for num_words in lengths),
    ]
    pairs = [
        (digest(left.encode()), digest(right.encode()))
        for left in texts
        for right in texts
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    for row in pairs_df.withColumn(
        "apart", fingerprint_distance(F.col("one"), F.col("other"))
    ).collect():
        assert row.apart == reference_difference(row.one, row.other)


def test_similarity_decreases_as_more_text_changes(spark):
    text = generate_text(1, 600)
    edited_texts = [
        text[: len(text) - edit_len] + generate_text(2, 700)[:edit_len]
        for edit_len in (0, 100, 1300, len(text))
    ]
    docs = make_documents_df(spark, [*edited_texts, None]).withColumn(
        "original", F.lit(text)
    )
    scores = collect_sorted_by_id(
        fingerprint_documents(docs, ["original"]), "near_original"
    )
    assert scores[0] == 1 > scores[1] > scores[2] > scores[3] > scores[4] == 0
