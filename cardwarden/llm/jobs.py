"""Jobs that run the corpus operators on a dataset's `documents` and return one row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import spans
from cardwarden.llm.batches import tokenizer_path
from cardwarden.llm.documents import read_documents, read_labels, sanitize_text
from cardwarden.llm.domains import build_domain_labels, train_classifier
from cardwarden.llm.license_scan import WORD_PATTERN, find_licenses
from cardwarden.llm.license_templates import CORE_PHRASES
from cardwarden.llm.line_quality import METRIC_COLUMNS, judge_documents
from cardwarden.llm.mixing import fit_mixture, assign_sampling_rates
from cardwarden.llm.near_duplicates import group_near_duplicates
from cardwarden.llm.piece_encoding import encode_documents
from cardwarden.llm.pii import CORE_RECOGNIZERS, find_pii
from cardwarden.llm.secret_scan import CORE_RULES, find_secrets
from cardwarden.llm.sharding import HashRing, assign_shards
from cardwarden.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, filter result and amount of source boilerplate."""
    return judge_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.col("removed_words").alias("n_removed_words"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the core kinds, plus all spans."""
    scanned_docs = find_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        scanned_docs, F.col("secrets"), [rule.kind for rule in CORE_RULES]
    )


def token_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds `limit` tokens."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's core license positions, all license labels and best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    all_matches = F.col("licenses")
    core_matches = F.filter(
        all_matches, lambda match: match["template"] < len(CORE_PHRASES)
    )
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
        F.size(core_matches).cast("long").alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
    )


def encoding_report(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_documents(
        read_documents(spark, data_dir), model_path, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the core kinds, plus spans and scores."""
    scanned_docs = find_pii(read_documents(spark, data_dir))
    pii = F.col("pii")
    scores = F.array_join(pii["score"].cast("array<string>"), ",").alias("scores")
    return _build_span_report(
        scanned_docs, pii, [recognizer.kind for recognizer in CORE_RECOGNIZERS], scores
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Report each document's shard, slot, stored size and checksum.

    Shards are balanced by row count, as recorded in `law`. A row's assignment depends on the other
    rows, so its shard on a ring with one more shard cannot be guaranteed and `grown_shard` is null.
    """
    entries = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
    )
    return assign_shards(entries, HashRing(shards)).select(
        *entries.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's domain probabilities and its sampling rate in the default mixture."""
    docs = read_documents(spark, data_dir)
    domain_labels = build_domain_labels(docs, read_labels(spark, data_dir))
    classifier = train_classifier(docs, domain_labels)
    posterior_cols = (
        F.col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(classifier.domains)
    )
    docs_with_rates = assign_sampling_rates(docs, fit_mixture(docs, classifier))
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "rate", "copies", *posterior_cols
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_documents(spark, data_dir)).drop("version")


def _build_span_report(
    docs: DataFrame, all_spans: Column, core_kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    counts = (
        F.size(spans.filter_by_kind(all_spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in core_kinds
    )
    digest = F.sha2(spans.describe(spans.filter_by_kind(all_spans, core_kinds)), 256)
    return docs.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        spans.describe(all_spans).alias("spans"),
        *extra_cols,
    )
