"""Locality-sensitive hashing of full texts, with a bounded distance between digests.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but with a custom hash
function. Byte triplets from a sliding window are counted in 128 buckets. The digest is 72 hex
digits: one byte each for a checksum, the log length and two quartile ratios of the bucket counts,
followed by two bits per bucket that encode its quartile.
"""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm.documents import sanitize_text
from cardwarden.llm.spans import bind_once
from cardwarden.llm.words import mix64
from cardwarden.shipping import ship_package

BUCKETS = 128
WINDOW = 5
# The last byte of the window forms a triplet with each pair of the four preceding bytes.
PARTNERS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
LENGTH_BASE = 1.3
MAX_DIFFERENCE = 300

_HEADER_BYTES = 4
_BLOCK_BYTES = 2**15
_MULTIPLIERS = mix64(np.arange(1, WINDOW + 2, dtype=np.uint64)).astype(np.uint32) | 1
_QUARTILE_RANKS = [BUCKETS * quartile // 4 - 1 for quartile in (1, 2, 3)]
_PLACE_VALUES = np.array([64, 16, 4, 1])
_LOW_BITS = 0x55555555


def digest(text: bytes) -> str:
    """Compute the fingerprint of a single text. An empty text produces all zeros."""
    counts = _bucket_counts(text)
    quartiles = np.sort(counts)[_QUARTILE_RANKS]
    ratios = 16 * quartiles[:2] // max(quartiles[2], 1)
    log_length = int(math.log(len(text) + 1, LENGTH_BASE))
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ _PLACE_VALUES
    return bytes(
        [zlib.crc32(text) % 256, log_length, *ratios.tolist(), *body.tolist()]
    ).hex()


def _bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per bucket, left-padding with zeros so that every byte has a full window."""
    padded = np.frombuffer(bytes(WINDOW - 1) + text, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + WINDOW - 1].astype(np.uint32) + 1
        lagged = [
            block[WINDOW - 1 - n : len(block) - n] * _MULTIPLIERS[n]
            for n in range(WINDOW)
        ]
        triplets = np.concatenate(
            [lagged[0] ^ lagged[i] ^ lagged[j] for i, j in PARTNERS]
        )
        counts += np.bincount(triplets * _MULTIPLIERS[-1] >> 25, minlength=BUCKETS)
    return counts


def fingerprint(text: Column | str = "text") -> Column:
    """Compute the `digest` of a text column, treating null as empty."""
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def digest_udf(texts: pa.Array) -> pa.Array:
        return pa.array((digest(value.as_py()) for value in texts), pa.string())

    return digest_udf(sanitize_text(text).cast("binary"))


def fingerprint_distance(left_digest: Column, right_digest: Column) -> Column:
    """Return the distance between two fingerprints: 0 if equal, capped at `MAX_DIFFERENCE`.

    Each bucket adds the difference between its two quartiles, or 6 if they are at opposite
    extremes. The length and ratio bytes each add 1 for the first unit of difference and 12 for
    each additional unit. A checksum mismatch adds 1.
    """

    def parse_bytes(hex_digest: Column, start: Column | int, size: int) -> Column:
        return F.conv(F.substring(hex_digest, 2 * start + 1, 2 * size), 16, 10).cast(
            "long"
        )

    def packed_bucket_distance(left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        low = diff_bits.bitwiseAND(_LOW_BITS)
        high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS)
        extreme_mask = F.bitwise_not(left.bitwiseXOR(F.shiftright(left, 1)))
        two_apart = high.bitwiseAND(F.bitwise_not(low))
        three_apart = high.bitwiseAND(low).bitwiseAND(extreme_mask)
        return (
            F.bit_count(low) + 2 * F.bit_count(two_apart) + 5 * F.bit_count(three_apart)
        )

    def uncapped_distance(left: Column, right: Column) -> Column:
        checksum_diff, *scale_diffs = (
            F.abs(parse_bytes(left, offset, 1) - parse_bytes(right, offset, 1))
            for offset in range(_HEADER_BYTES)
        )
        header_distance = F.least(checksum_diff, F.lit(1)) + sum(
            F.greatest(diff, 12 * diff - 11) for diff in scale_diffs
        )
        offsets = F.lit(list(range(_HEADER_BYTES, _HEADER_BYTES + BUCKETS // 4, 4)))
        body_distances = F.zip_with(
            F.transform(offsets, lambda offset: parse_bytes(left, offset, 4)),
            F.transform(offsets, lambda offset: parse_bytes(right, offset, 4)),
            packed_bucket_distance,
        )
        return F.aggregate(body_distances, header_distance, lambda acc, x: acc + x)

    distance = bind_once(
        left_digest,
        lambda left: bind_once(
            right_digest, lambda right: uncapped_distance(left, right)
        ),
    )
    return F.least(distance, F.lit(MAX_DIFFERENCE))


def fingerprint_similarity(left_digest: Column, right_digest: Column) -> Column:
    """Convert `fingerprint_distance` to a similarity from 0 (unrelated or null) to 1 (equal)."""
    return 1 - fingerprint_distance(left_digest, right_digest) / MAX_DIFFERENCE


def fingerprint_documents(
    docs: DataFrame, compare_with: Sequence[str] = ()
) -> DataFrame:
    """Add a `fingerprint` column computed from the full text, without a shuffle.

    For each text column NAME in `compare_with`, also add `NAME_fingerprint` and `near_NAME`, its
    similarity to the document's fingerprint. Existing columns with these names are overwritten.

    Identical texts get identical fingerprints, and null text is treated as empty. Ids are not
    read, so they may be null or duplicated. Empty input produces an empty result.
    """
    comparison_cols = {
        f"{name}_fingerprint": fingerprint(name) for name in compare_with
    }
    similarity_cols = {
        f"near_{name}": fingerprint_similarity(
            F.col("fingerprint"), F.col(f"{name}_fingerprint")
        )
        for name in compare_with
    }
    return docs.withColumns(
        {"fingerprint": fingerprint(), **comparison_cols}
    ).withColumns(similarity_cols)
