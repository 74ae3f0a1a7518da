"""Boilerplate removal and quality filtering based on cross-document line frequency.

Menus, footers and notices recur across documents from the same host. Lines are normalised and
hashed, and those that appear in too many of a host's documents are removed. A document is rejected
if this removes most of its words, or if the original text is too short or too repetitive.
"""

import string
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import map_texts
from cardwarden.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    text_hash,
    join_findings,
    with_text,
)
from cardwarden.llm.spans import bind_once
from cardwarden.llm.words import (
    WHITESPACE,
    WordHashes,
    mix64,
    split_words,
    build_translation_table,
)
from cardwarden.operators.frames import unique_column_name
from cardwarden.operators.joins import join_null_safe
from cardwarden.operators.salting import GROUP_ROWS, join_salted
from cardwarden.storage.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

_CASE_SENSITIVE_TABLE = build_translation_table(WHITESPACE, lower=False)
_DIGITS_TO_ZERO_TABLE = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_LINE_CHARS = WHITESPACE + string.punctuation.encode()
_PROFILE_SCHEMA = (
    ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    + ", lines array<struct<line_no int, line_hash long, words int>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection.

    A line is removed if it appears in more than `line_documents` of its host's documents and also
    in more than the fraction `line_share` of them. The absolute threshold prevents false positives
    on small hosts, and the relative one on large hosts.
    """

    line_documents: int = 3
    line_share: float = 0.005
    max_removed_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def judge_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return quality metrics and filter flags for each row of `docs`.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated trigram. `base_failed` flags short or
    repetitive texts, `removed_lines` lists the zero-based boilerplate line numbers, `depleted`
    flags texts with too many `removed_words`, and `kept` is true when neither flag is set.

    Boilerplate matching ignores case, whitespace and ASCII punctuation, and treats all digits as
    equal; a line that is empty after normalisation is never removed. Exact copies and duplicate
    rows count as one document and get the same result, so mirroring a page does not turn its lines
    into boilerplate. A value equal to a threshold passes. Null hosts are grouped as one host, null
    ids are evaluated normally, and null or empty texts have no words and fail. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    profiles = materialize(
        docs.select(
            "doc_id",
            _host_text_hash(host).alias("version"),
            F.xxhash64(host).alias("host"),
            map_texts(_profile_texts, _PROFILE_SCHEMA).alias("profile"),
        ).select(*DOCUMENT_KEY_COLUMNS, "host", "profile.*"),
        "line_profiles",
    )
    removed_lines = (
        _find_boilerplate_lines(profiles, limits)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(F.struct("line_no", "words"))).alias("removed"))
    )
    is_repetitive = f"100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    exceeds_removal_limit = (
        f"100 * removed_words > {limits.max_removed_percent} * n_words"
    )
    return (
        join_null_safe(profiles, removed_lines, DOCUMENT_KEY_COLUMNS, "left")
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            *METRIC_COLUMNS,
            f"n_words < {limits.min_words} OR {is_repetitive} AS base_failed",
            "coalesce(removed.line_no, array()) AS removed_lines",
            "coalesce(aggregate(removed.words, 0L, (sum, it) -> sum + it), 0) AS removed_words",
        )
        .withColumn("depleted", F.expr(exceeds_removal_limit))
        .withColumn("kept", F.expr("NOT (base_failed OR depleted)"))
    )


def clean_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return the rows that pass `judge_documents`, with all columns and boilerplate removed."""
    changes = (
        judge_documents(docs, limits, host)
        .filter("removed_words > 0 OR NOT kept")
        .select("doc_id", "version", "removed_lines", "kept")
        .distinct()
    )
    temp_col = unique_column_name(docs, "change")
    change = F.col(temp_col)

    def strip_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), change["removed_lines"]
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: F.get(lines, index)), "\n"
        )

    text = F.when(change.isNull(), F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), strip_boilerplate)
    )
    joined = join_findings(docs, changes, document_key(_host_text_hash(host)), temp_col)
    return with_text(joined.filter(change.isNull() | change["kept"]), text).drop(
        temp_col
    )


def _host_text_hash(host: str) -> Column:
    return F.xxhash64(host, text_hash())


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return all occurrences of lines that exceed both frequency thresholds within their host."""
    lines = profiles.selectExpr(
        "doc_id", "version", "host", "inline(lines)"
    ).withColumn("line_hash", F.xxhash64("host", "line_hash"))
    host_doc_counts = profiles.groupBy("host").agg(
        F.count_distinct("version").alias(GROUP_ROWS)
    )
    frequencies = (
        lines.groupBy("host", "line_hash")
        .agg(
            F.count_distinct("version").alias("documents"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("occurrences") > limits.line_documents)
    )
    threshold = F.greatest(
        F.lit(limits.line_documents), limits.line_share * F.col(GROUP_ROWS)
    )
    line_flags = join_salted(frequencies, host_doc_counts, "host", "line_hash").select(
        "line_hash",
        F.col("occurrences").alias(GROUP_ROWS),
        (F.col("documents") > threshold).alias("boilerplate"),
    )
    return join_salted(
        lines, line_flags, "line_hash", "doc_id", having=F.col("boilerplate")
    )


def _profile_texts(texts: list[bytes]) -> list[tuple]:
    words = split_words(texts, _CASE_SENSITIVE_TABLE)
    return [
        (
            n_words,
            len(text.translate(None, WHITESPACE).decode()),
            len(text) - len(text.translate(None, SYMBOLS)),
            _count_duplicate_lines(text),
            n_repeat_words,
            _hash_lines(text),
        )
        for text, n_words, n_repeat_words in zip(
            texts, words.counts, _count_repeated_words(words)
        )
    ]


def _count_duplicate_lines(text: bytes) -> int:
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    return len(non_blank_lines) - len(set(non_blank_lines))


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    return [
        (line_no, xxhash.xxh3_64_intdigest(normalised) - 2**63, len(line.split()))
        for line_no, line in enumerate(text.decode().lower().encode().split(b"\n"))
        if (normalised := line.translate(_DIGITS_TO_ZERO_TABLE, _IGNORED_LINE_CHARS))
    ]


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    doc_indices = words.owners
    starts = np.flatnonzero(words.remaining >= REPEAT_NGRAM_SIZE)
    ngram_hashes = (
        words.grams(REPEAT_NGRAM_SIZE) ^ mix64(doc_indices.astype(np.uint64))
    )[starts]
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.counts))
