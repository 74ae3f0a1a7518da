"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
# Multipliers from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def build_translation_table(separators: bytes, *, lower: bool) -> bytes:
    """Build a byte translation table that maps `separators` to spaces and optionally A-Z to a-z."""
    uppercase = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordHashes:
    """Flattened 64-bit word `hashes` for a batch of texts. Text i starts at `offsets[i]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, n: int) -> np.ndarray:
        """Return a rolling hash of the n-gram starting at each word, truncated at end of text."""
        ngram_hashes = self.hashes.copy()
        remaining = self.remaining
        for shift in range(1, n):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes[:-shift] += self.hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(ngram_hashes)


def split_words(texts: list[bytes], translation_table: bytes) -> WordHashes:
    """Apply a table from `build_translation_table`, split on spaces and hash each word."""
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return WordHashes(
        _hash_words(buffer, starts, lengths), np.searchsorted(starts, text_starts)
    )


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte blocks, falling back to xxHash for the rare long words."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[bytes_left > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])
    return hashes
