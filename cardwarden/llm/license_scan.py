"""Detection of license names and notices in texts using diagonal voting.

Each word n-gram in a document is joined to its occurrences in the templates. The hits from a copy
of a template all share one diagonal: the document position minus the template offset. Inserted or
deleted words shift later hits to a nearby diagonal, so nearby diagonals are merged. Candidate
spans with enough votes are then verified against the actual words.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardwarden.llm.batches import map_texts, to_list_array
from cardwarden.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    text_hash,
    sanitize_text,
    join_findings,
)
from cardwarden.llm.license_templates import TEMPLATES, LicenseTemplate
from cardwarden.llm.words import NON_ALPHANUMERIC, split_words, build_translation_table
from cardwarden.operators.frames import unique_column_name

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each template uses the largest n-gram size that does not exceed its word count.
NGRAM_SIZES = (2, 4)
MAX_DRIFT_WORDS = 8
MIN_VOTE_SHARE = 0.2
MAX_BROADCAST_NGRAMS = 2_000_000

_TRANSLATION_TABLE = build_translation_table(NON_ALPHANUMERIC, lower=True)
_MATCHES_SCHEMA = (
    "array<struct<start long, end long, template int, label string, score double>>"
)


class _Match(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    score: float


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add a `licenses` column with the verified matches in the full text, sorted by position.

    Words are matches of `WORD_PATTERN`, compared after lowercasing A-Z. Each match has a zero-based
    `start` word index, an exclusive `end`, the `template` index, the `label` and a `score` of at
    most 1. Every occurrence of an exact template is reported. Among overlapping fuzzy matches, only
    the highest-scoring one is kept; ties go to the earlier template.

    Null and empty texts have no matches. Rows with a null or duplicate id are evaluated on their
    own text. Empty input produces an empty result, and an existing `licenses` column is overwritten.
    """
    result_type = DataType.fromDDL(_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def verify_udf(texts: pa.Array, candidate_spans: pa.Array) -> pa.Array:
        rows = zip(texts, candidate_spans.to_pylist())
        matches = [
            _verify_matches(text.as_py(), spans, templates) if spans else []
            for text, spans in rows
        ]
        return pa.array(matches, arrow_type)

    candidates_col = unique_column_name(docs, "proposed")
    candidates = _merge_diagonals(_count_diagonal_votes(docs, templates))
    joined = join_findings(docs, candidates, document_key(), candidates_col)
    text = F.when(F.col(candidates_col).isNotNull(), sanitize_text().cast("binary"))
    return joined.withColumn(
        "licenses", verify_udf(text, F.col(candidates_col)["spans"])
    ).drop(candidates_col)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a lookup table of template n-grams with their `offset` and matching thresholds."""
    rows = []
    for template_id, template in enumerate(templates):
        words = split_words([template.text.encode()], _TRANSLATION_TABLE)
        valid_sizes = [size for size in NGRAM_SIZES if size <= len(words.hashes)]
        if not valid_sizes:
            raise ValueError(
                f"a template needs {min(NGRAM_SIZES)} words: {template.text!r}"
            )
        size = max(valid_sizes)
        ngrams = words.grams(size)[words.remaining >= size].view(np.int64).tolist()
        is_exact = template.min_similarity == 1
        max_drift, min_vote_share = (
            (0, 1.0) if is_exact else (MAX_DRIFT_WORDS, MIN_VOTE_SHARE)
        )
        match_params = (template_id, size, max_drift, min_vote_share * len(ngrams))
        rows += [(ngram, offset, *match_params) for offset, ngram in enumerate(ngrams)]
    column_names = ["gram", "offset", "template", "size", "drift", "votes_needed"]
    ngrams_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names)
    )
    return F.broadcast(ngrams_df) if len(rows) <= MAX_BROADCAST_NGRAMS else ngrams_df


def _hash_ngrams(texts: list[bytes]) -> pa.Array:
    """Hash one n-gram of each size in `NGRAM_SIZES` at every word position of each text."""
    words = split_words(texts, _TRANSLATION_TABLE)
    ngrams = np.stack(
        [words.grams(size) * (words.remaining >= size) for size in NGRAM_SIZES], axis=1
    )
    return to_list_array(
        ngrams.ravel().view(np.int64), words.offsets * len(NGRAM_SIZES)
    )


def _count_diagonal_votes(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Collect the matched template `offsets` and word range per document, template and diagonal."""
    ngrams = F.posexplode(map_texts(_hash_ngrams, "array<long>")).alias("place", "gram")
    return (
        docs.select("doc_id", text_hash().alias("version"), "text")
        .select(*DOCUMENT_KEY_COLUMNS, ngrams)
        .join(_build_template_ngrams(docs.sparkSession, templates), "gram")
        .withColumn("position", F.expr(f"place div {len(NGRAM_SIZES)}"))
        .withColumn("diagonal", F.col("position") - F.col("offset"))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "template", "drift", "votes_needed", "diagonal")
        .agg(
            F.collect_set("offset").alias("offsets"),
            F.min("position").alias("start"),
            F.max(F.col("position") + F.col("size")).alias("end"),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into each document's candidate `spans`, keeping those with enough votes."""
    window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("template", "diagonal")
    exceeds_drift = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    return (
        votes.withColumn("too_far", exceeds_drift)
        .withColumn("run", F.count_if("too_far").over(window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "template", "votes_needed", "run")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias(
                "votes"
            ),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .where("votes >= votes_needed")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "end", "template")).alias("spans"))
    )


def _verify_matches(
    text: bytes, spans: list[dict], templates: Sequence[LicenseTemplate]
) -> list[_Match]:
    words = text.translate(_TRANSLATION_TABLE).split()
    exact_matches, fuzzy_matches = [], []
    for start, end, template_id in (span.values() for span in spans):
        template = templates[template_id]
        template_words = template.text.encode().translate(_TRANSLATION_TABLE).split()
        score = (
            2
            * _lcs_length(template_words, words[start:end])
            / (len(template_words) + end - start)
        )
        if score >= template.min_similarity:
            matches = exact_matches if template.min_similarity == 1 else fuzzy_matches
            matches.append(_Match(start, end, template_id, template.label, score))
    covered = np.zeros(len(words), bool)
    best_matches = []
    for match in sorted(fuzzy_matches, key=lambda m: (-m.score, m.template, m.start)):
        if covered[match.start : match.end].mean() < 0.5:
            covered[match.start : match.end] = True
            best_matches.append(match)
    return sorted(exact_matches + best_matches)


def _lcs_length(expected: list[bytes], actual: list[bytes]) -> int:
    """Return the longest common subsequence length, using the bit-parallel method of Hyyrö (2004)."""
    position_masks: dict[bytes, int] = defaultdict(int)
    for position, word in enumerate(expected):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(expected)) - 1
    for word in actual:
        match_bits = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + match_bits) | (unmatched - match_bits)) & full_mask
    return len(expected) - unmatched.bit_count()
