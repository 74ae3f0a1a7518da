"""Compute exact token counts without encoding full documents.

A tokenizer encodes each pre-token independently, and a corpus has far fewer distinct pre-tokens
than words. Token counts are therefore computed once per distinct pre-token, joined to each
document's pre-token frequencies and summed.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import broadcast_file, iter_chunks, map_texts, to_list_array
from cardwarden.llm.documents import sanitize_text
from cardwarden.llm.pre_tokens import load_pre_tokenizer
from cardwarden.shipping import ship_package
from cardwarden.storage.scratch import materialize

# Larger chunks contain more repeated words, which makes per-chunk deduplication more effective.
CHUNK_BYTES = 2**22
MAX_BROADCAST_PRE_TOKENS = 2**18
KEY_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_broadcast: int = MAX_BROADCAST_PRE_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using a `tokenizers` JSON file.

    No BOS or EOS token is added, and a special token's literal string counts as that token. Up to
    `max_broadcast` of the most frequent pre-tokens are broadcast and joined map-side. Only the rest
    are shuffled, so the shuffle has no hot keys. Join keys are at most `KEY_BYTES` long regardless
    of pre-token length, which bounds the broadcast size.

    Texts are not truncated, and null or empty texts count as 0. Rows with a null or duplicate id
    each get the count for their own text. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_bc = broadcast_file(spark, tokenizer_file)
    vocab_df = materialize(_build_vocabulary(docs, tokenizer_bc), "vocabulary")
    is_common = F.col("documents") > _find_broadcast_threshold(vocab_df, max_broadcast)
    common_vocab = vocab_df.filter(is_common).select("pre_token", "pieces").toArrow()
    doc_counts = _count_common_and_rare(
        tokenizer_bc, spark.sparkContext.broadcast(common_vocab)
    )

    # Only a document's first exploded row carries its byte length and common-token subtotal.
    exploded_df = (
        docs.select(
            "doc_id",
            F.hash(sanitize_text()).alias("version"),
            F.octet_length(sanitize_text()).alias("n_bytes"),
            doc_counts.alias("tally"),
        )
        .selectExpr("*", "posexplode_outer(tally.rare) AS (place, entry)")
        .selectExpr(
            "doc_id",
            "version",
            "coalesce(entry.pre_token, string(hash(doc_id, version))) AS pre_token",
            "entry.frequency",
            "IF(place > 0, NULL, n_bytes) AS n_bytes",
            "IF(place > 0, NULL, tally.common_tokens) AS common_tokens",
        )
    )
    totals_df = (
        exploded_df.join(vocab_df.filter(~is_common), "pre_token", "left")
        .groupBy("doc_id", "version")
        .agg(
            F.count("n_bytes").alias("copies"),
            F.max("n_bytes").cast("long").alias("n_bytes"),
            F.expr(
                "sum(common_tokens) + coalesce(sum(frequency * pieces), 0) AS tokens"
            ),
        )
    )
    per_row_df = totals_df.selectExpr("*", "explode(sequence(1, copies))")
    return per_row_df.selectExpr("doc_id", "n_bytes", "tokens div copies AS n_tokens")


def _build_vocabulary(docs: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return the join key, document frequency and token count of each distinct pre-token."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch.column(0), CHUNK_BYTES):
                freqs = load_pre_tokenizer(tokenizer_bc.value).frequencies(texts)
                counts = np.bincount(freqs.entries)
                yield pa.record_batch(
                    {"pre_token": freqs.vocabulary, "documents": counts}
                )

    @F.arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        count_fn = load_pre_tokenizer(tokenizer_bc.value).pieces
        return pa.array(map(count_fn, pre_tokens.to_pylist()), pa.int64())

    join_key_udf = F.arrow_udf(_pre_token_keys, "string")
    return (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_doc_frequencies, "pre_token string, documents long")
        .groupBy("pre_token")
        .agg(F.sum("documents").alias("documents"))
        .withColumns(
            {
                "pieces": count_pieces("pre_token"),
                "pre_token": join_key_udf("pre_token"),
            }
        )
    )


def _pre_token_keys(pre_tokens: pa.Array) -> pa.Array:
    """Return join keys: short pre-tokens unchanged, and SHA-256 digests for long ones.

    A digest is longer than any short pre-token, so the two cannot collide.
    """
    is_long = pc.greater_equal(pc.binary_length(pre_tokens), KEY_BYTES)
    digests = (
        hashlib.sha256(t.as_buffer()).hexdigest() for t in pre_tokens.filter(is_long)
    )
    return pc.replace_with_mask(pre_tokens, is_long, pa.array(digests, pre_tokens.type))


def _find_broadcast_threshold(vocab_df: DataFrame, max_broadcast: int) -> int:
    """Return a document frequency threshold that at most `max_broadcast` pre-tokens exceed.

    Uses a log-scale histogram with eight bins per doubling, so at most a few hundred rows are
    collected to the driver.
    """
    histogram_df = vocab_df.groupBy(F.floor(8 * F.log2("documents"))).agg(
        F.max("documents").alias("top"), F.count("*").alias("pre_tokens")
    )
    cumulative_count = 0
    for bin_max, count in sorted(
        histogram_df.select("top", "pre_tokens").collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > max_broadcast:
            return bin_max
    return 0


def _count_common_and_rare(
    tokenizer_bc: Broadcast, common_vocab_bc: Broadcast
) -> Column:
    """Return each text's token subtotal for common pre-tokens and the frequencies of rare ones."""

    def count_chunk(texts: list[bytes]) -> pa.Array:
        freqs = load_pre_tokenizer(tokenizer_bc.value).frequencies(
            pa.array(texts, pa.string())
        )
        keys = _pre_token_keys(freqs.vocabulary)
        indices = pc.index_in(keys, common_vocab_bc.value["pre_token"])
        pieces = (
            common_vocab_bc.value["pieces"]
            .take(indices)
            .fill_null(-1)
            .to_numpy()[freqs.entries]
        )
        is_rare = pieces < 0
        subtotals = np.bincount(
            freqs.texts, np.where(is_rare, 0, pieces) * freqs.counts, len(texts)
        )
        rare_entries = pa.StructArray.from_arrays(
            [keys.take(freqs.entries[is_rare]), freqs.counts[is_rare]],
            ["pre_token", "frequency"],
        )
        offsets = np.searchsorted(freqs.texts[is_rare], np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [subtotals.astype(np.int64), to_list_array(rare_entries, offsets)],
            ["common_tokens", "rare"],
        )

    schema = "common_tokens long, rare array<struct<pre_token string, frequency long>>"
    return map_texts(count_chunk, schema, CHUNK_BYTES)
