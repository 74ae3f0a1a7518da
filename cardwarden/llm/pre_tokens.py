"""Split texts into pre-tokens, the units that a tokenizer's model encodes independently."""

import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardwarden.llm.batches import to_list_array

# Config of a tokenizer that lowercases, drops whitespace and separates letters from punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# Sentinel for any added token, which always counts as one token. No other pre-token is empty.
ADDED_TOKEN = ""


class PreTokenFrequencies(NamedTuple):
    """Sparse counts: `vocabulary[entries[i]]` occurs `counts[i]` times in text `texts[i]`."""

    vocabulary: pa.Array
    texts: np.ndarray
    entries: np.ndarray
    counts: np.ndarray


class PreTokenizer:
    """Runs the pre-tokenization and model stages of a `tokenizers` JSON definition separately."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_buffer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        added_tokens = config["added_tokens"]
        unsupported_flags = ["single_word", "lstrip", "rstrip"]
        if self._normalizer is not None:
            unsupported_flags.append("normalized")
        if self._splitter is None or any(
            t[f] for t in added_tokens for f in unsupported_flags
        ):
            raise ValueError(
                "need a tokenizer with a pre-tokenizer and only literal added tokens"
            )
        literals = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, literals)) or "(?!)")
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers")
            == _WORD_LEVEL_PRE_TOKENIZERS
            and all(re.fullmatch(r"[<\[]\S*", literal) for literal in literals)
        )
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(letter): "".join(self.split(letter)) for letter in letters
        }

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens, in the representation the model expects."""
        pre_tokens = []
        for segment in self._added.split(text):
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            pre_tokens += [
                token for token, _ in self._splitter.pre_tokenize_str(segment) if token
            ]
            pre_tokens.append(ADDED_TOKEN)
        return pre_tokens[:-1]

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens the model produces for a pre-token."""
        return 1 if pre_token == ADDED_TOKEN else len(self._model.tokenize(pre_token))

    def frequencies(self, texts: pa.Array) -> PreTokenFrequencies:
        """Count the occurrences of each pre-token in each text, ordered by text index.

        If pre-tokens cannot span whitespace, each distinct word is split only once.
        """
        if self._by_word:
            segments = pc.ascii_split_whitespace(texts)
            split_fn = self._split_word
        else:
            segments = to_list_array(texts, np.arange(len(texts) + 1))
            split_fn = self.split
        encoded = segments.flatten().dictionary_encode()
        token_lists = pa.array(
            map(split_fn, encoded.dictionary.to_pylist()), pa.list_(pa.string())
        )
        tokens = token_lists.flatten().dictionary_encode()
        token_ids = to_list_array(tokens.indices, token_lists.offsets).take(
            encoded.indices
        )
        text_ids = pc.list_parent_indices(segments).take(
            pc.list_parent_indices(token_ids)
        )
        pairs = text_ids.to_numpy() << 32 | token_ids.flatten().to_numpy()
        pairs, counts = np.unique(pairs, return_counts=True)
        return PreTokenFrequencies(
            tokens.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts
        )

    def _split_word(self, word: str) -> list[str]:
        if match := _PLAIN_WORD.fullmatch(word):
            letters = match[1].translate(self._spelling)
            return [letters, match[2]] if match[2] else [letters]
        return self.split(word)


@lru_cache(maxsize=1)
def load_pre_tokenizer(definition: bytes) -> PreTokenizer:
    """Return a cached `PreTokenizer`, shared by all tasks in a Python worker."""
    return PreTokenizer(definition)
