"""Min-max hash signatures and exact Jaccard comparison for word shingle sets.

Min-max hashing follows Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Under a random
permutation, two sets share their maximum with the same probability as their minimum, namely their
Jaccard similarity. Each permutation therefore yields two unbiased samples instead of one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cardwarden.llm.batches import to_list_array
from cardwarden.llm.words import WHITESPACE, mix64, split_words, build_translation_table

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"

_TRANSLATION_TABLE = build_translation_table(WHITESPACE, lower=True)
_SHINGLES_PER_BLOCK = 2**11


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Texts are linked if their `words`-word shingle sets have a Jaccard similarity of at least
    `percent` percent. They are candidates for comparison if all `band_rows` signature values match
    in at least one of the `bands`. With the defaults, the false negative rate is 5e-6 at exactly
    75% similarity and 5e-8 at 80%.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self):
        if (
            self.bands % 2
            or min(self.words, self.percent, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"need positive settings and an even number of bands: {self}"
            )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes.

        A text shorter than the shingle size is treated as a single shingle.
        """
        words = split_words(texts, _TRANSLATION_TABLE)
        ngrams = words.grams(self.words).view(np.int64)
        return [
            _unique_values(
                ngrams[start : min(end, max(end - self.words + 1, start + 1))]
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the per-permutation minima followed by the maxima."""
        num_perm = self.bands * self.band_rows // 2
        seeds = mix64(np.arange(1, 2 * num_perm + 1, dtype=np.uint64)).astype(
            np.uint32
        )[:, None]
        factors = seeds[:num_perm] | 1
        shifts = seeds[num_perm:]
        minima = np.full((len(shingle_sets), num_perm), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for shingles, min_row, max_row in zip(shingle_sets, minima, maxima):
            for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
                permuted = factors * shingles[
                    start : start + _SHINGLES_PER_BLOCK
                ].astype(np.uint32)
                permuted += shifts
                np.minimum(min_row, permuted.min(axis=1), out=min_row)
                np.maximum(max_row, permuted.max(axis=1), out=max_row)
        return np.hstack([minima, maxima])

    def sketch(self, texts: list[bytes]) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text: shingle count, set digest and LSH buckets.

        A permutation's minimum and maximum go to different bands, so the values within a band
        stay independent even for the smallest sets.
        """
        sets = self.shingle_sets(texts)
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.band_rows)
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + banded[:, :, row])
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, sets), pa.int64()),
                pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                to_list_array(
                    buckets.ravel().view(np.int64),
                    np.arange(len(sets) + 1) * self.bands,
                ),
            ],
            ["n_shingles", "digest", "buckets"],
        )

    def links(
        self, texts: list[bytes], components: np.ndarray, probe_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Compare probes to all texts by exact Jaccard similarity and yield components to merge.

        Each pair of components is merged at most once, so there are fewer edges than texts.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        starts = np.cumsum(sizes) - sizes
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        components = components.copy()
        for probe in np.flatnonzero(probe_mask):
            probe_component = components[probe]
            if (components == probe_component).all():
                return
            in_probe = np.zeros(len(unique_shingles), np.int32)
            in_probe[shingle_ids[starts[probe] : starts[probe] + sizes[probe]]] = 1
            intersection = np.add.reduceat(
                in_probe[shingle_ids], starts, dtype=np.int64
            )
            is_similar = 100 * intersection >= self.percent * (
                sizes + sizes[probe] - intersection
            )
            to_merge = sorted(set(components[is_similar].tolist()) - {probe_component})
            yield from ((int(probe_component), other) for other in to_merge)
            components[np.isin(components, to_merge)] = probe_component


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
