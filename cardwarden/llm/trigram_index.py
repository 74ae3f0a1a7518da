"""An inverted index from trigrams to documents, built and queried with built-in Spark functions.

Each posting list is split into blocks of 64 consecutive ids, and each block is stored as an integer
bitmap (`bits`). This avoids skew even for a trigram that occurs in every document, and lets posting
lists be intersected with a bitwise AND.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.documents import sanitize_text
from cardwarden.llm.trigram_query import Query


def posting_id() -> Column:
    """Return a document's id in the index. Id collisions only produce extra candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build case-insensitive postings (`trigram`, `block`, `bits`) for the given trigrams.

    If `trigrams` is None, all printable ASCII trigrams are indexed. That index is much larger, but
    it can be persisted and reused for any future rule.
    """
    pattern = "[ -~]{3}" if trigrams is None else _build_trie_pattern(trigrams)
    matches = F.regexp_extract_all(sanitize_text(), F.lit(f"(?i)(?=({pattern}))"), 1)
    return (
        docs.select(
            posting_id().alias("id"),
            F.explode(F.array_distinct(matches)).alias("found"),
        )
        .groupBy(
            F.lower("found").alias("trigram"), F.shiftright("id", 6).alias("block")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `id` that matches at least one query, with the `names` of all that match."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    query_bitmaps = (
        F.struct(F.lit(name).alias("name"), _matching_bits(query).alias("bits"))
        for name, query in queries.items()
    )
    return (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
                "postings"
            )
        )
        .select("block", F.inline(F.array(*query_bitmaps)))
        .filter("bits != 0")
        .selectExpr(
            "*",
            "explode(filter(sequence(0, 63), it -> bit_get(bits, it) = 1)) AS place",
        )
        .groupBy("block", "place")
        .agg(F.collect_set("name").alias("names"))
        .selectExpr("shiftleft(block, 6) + place AS id", "names")
    )


def _matching_bits(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], F.lit(0).cast("long"))
    bitmaps = [_matching_bits(term) for term in query.terms]
    return reduce(
        lambda a, b: a.bitwiseAND(b) if query.every else a.bitwiseOR(b), bitmaps
    )


def _build_trie_pattern(literals: Collection[str]) -> str:
    """Build a regex matching any of the equal-length `literals`, factoring out common prefixes."""
    if "" in literals:
        return ""
    branches = (
        rf"\x{ord(first_char):02x}"
        + _build_trie_pattern({literal[1:] for literal in group})
        for first_char, group in groupby(
            sorted(literals), key=lambda literal: literal[0]
        )
    )
    return f"(?:{'|'.join(branches) or '(?!)'})"
