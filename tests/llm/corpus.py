"""Helpers for building small test corpora."""

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from cardwarden.llm.batches import tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Characters that tokenizers and word splitters are known to treat differently.
EDGE_CASE_FRAGMENTS = [
    *"abeEsStz019'.,!-_<|>  \n\n\t\r\v\f\x00\x1c\x7f\x85\xa0\xadßéÉİıſΣς×中🙂",
    *"̸́  ​▁﻿�K\U000e0041",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<s>",
    "<0x41>",
]


def generate_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate a text of random words in which no word trigram is likely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def generate_random_strings(
    count: int, fragments=tuple(EDGE_CASE_FRAGMENTS), max_fragments: int = 60
) -> list[str]:
    """Generate `count` random concatenations of `fragments`."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, very short, very long and special-character texts."""
    long_texts = [
        generate_text(-1, 40_000),
        "a" * 200_000,
        "word " * 30_000,
        " " * 5000,
        "\n" * 5000,
    ]
    return [None, "", " ", "x", "two words", *long_texts, *generate_random_strings(120)]


def make_documents_df(spark, texts, ids=None, sources=None, langs=None):
    """Create a documents DataFrame from `texts`. IDs default to a sequence starting at 0."""
    columns = {
        "doc_id": list(range(len(texts))) if ids is None else ids,
        "text": texts,
        "lang": langs or ["en"] * len(texts),
        "source": sources or ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(pa.table(columns, SCHEMA))


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "version host kept words lines count id block bits names spans secrets pii licenses ids "
        "n_tokens decoded fingerprint shard slot cell rate copies posteriors domain quality node "
        "digest component_id n_shingles n_words _likely _LIKELY_ _hash _page _words _change "
        "_surplus _candidate _secrets _proposed _encoded _rank _place _assessed _copy a.b `c`"
    )
    return docs.withColumns(
        {name: F.create_map(F.lit(1), F.lit(2)) for name in names.split()}
    )


def collect_sorted_by_id(df, *columns) -> list:
    """Collect rows sorted by `doc_id`: values for one column, tuples for several, Rows for none."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    if len(columns) == 1:
        return [row[columns[0]] for row in rows]
    return [tuple(row[name] for name in columns) for row in rows] if columns else rows


def write_documents_dataset(docs, folder) -> str:
    """Write `docs` as a Parquet dataset under `folder` and return the folder's path."""
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return str(folder)


def get_piece_model_path() -> str:
    return tokenizer_path("piece_bpe_32k.model")


def get_word_tokenizer_path() -> str:
    return tokenizer_path("word_bpe_49k.json")
