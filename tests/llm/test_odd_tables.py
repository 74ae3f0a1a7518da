"""Test every operator on empty tables, null and duplicate IDs, and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from cardwarden.llm.domains import train_classifier
from cardwarden.llm.fingerprints import fingerprint_documents
from cardwarden.llm.license_scan import find_licenses
from cardwarden.llm.line_quality import judge_documents
from cardwarden.llm.mixing import fit_mixture, assign_sampling_rates
from cardwarden.llm.near_duplicates import group_near_duplicates
from cardwarden.llm.piece_encoding import encode_documents
from cardwarden.llm.pii import find_pii
from cardwarden.llm.secret_scan import find_secrets
from cardwarden.llm.sharding import HashRing, assign_shards
from cardwarden.llm.token_counts import count_tokens
from tests.llm.corpus import (
    make_documents_df,
    get_piece_model_path,
    generate_text,
    with_conflicting_columns,
    get_word_tokenizer_path,
)
from tests.support.compare import collect_multiset

# The email address and credential are fake test values.
MULTI_MATCH_TEXT = (
    f"{generate_text(1, 60)} MIT License bob@example.org password=zzzzzzzzzzzz"
)
ROWS = [
    (1, MULTI_MATCH_TEXT),
    (1, MULTI_MATCH_TEXT),
    (1, "plain words"),
    (None, MULTI_MATCH_TEXT),
    (None, None),
    (2, ""),
]


def rated(docs):
    classifier = train_classifier(docs, docs.selectExpr("doc_id", "'en' AS domain"))
    return assign_sampling_rates(docs, fit_mixture(docs, classifier))


# Each entry is (operator, SQL expression summarizing its output, expected value for each of ROWS).
OPERATORS = {
    "quality": (judge_documents, "int(kept) + n_words", [65, 65, 2, 65, 0, 0]),
    "secrets": (find_secrets, "size(secrets)", [1, 1, 0, 1, 0, 0]),
    "tokens": (
        lambda docs: count_tokens(docs, get_word_tokenizer_path(), max_broadcast=0),
        "n_tokens",
        [203, 203, 2, 203, 0, 0],
    ),
    "fingerprints": (
        fingerprint_documents,
        "int(fingerprint > repeat(0, 72))",
        [1, 1, 1, 1, 0, 0],
    ),
    "licenses": (find_licenses, "size(licenses)", [1, 1, 0, 1, 0, 0]),
    "pieces": (
        lambda docs: encode_documents(docs, get_piece_model_path(), round_trip=True),
        "least(size(ids), 100)",
        [100, 100, 4, 100, 2, 2],
    ),
    "pii": (find_pii, "size(pii)", [1, 1, 0, 1, 0, 0]),
    "shards": (lambda docs: assign_shards(docs, HashRing(16)), "slot", [0] * 6),
    "mixing": (rated, "copies", [1, 1, 1, 1, 0, 0]),
    "duplicates": (
        group_near_duplicates,
        "int(kept) * n_shingles",
        [60, 60, 1, 60, 0, 0],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_per_row_results_despite_conflicting_columns(spark, name):
    operator, summary_expr, expected = OPERATORS[name]
    ids, texts = map(list, zip(*ROWS))
    docs = make_documents_df(spark, texts, ids, sources=[None] * 6, langs=[None] * 6)
    result = operator(with_conflicting_columns(docs))
    expected_df = spark.createDataFrame(
        list(zip(ids, expected)), "doc_id long, summary long"
    )
    assert collect_multiset(result, "doc_id", F.expr(summary_expr)) == collect_multiset(
        expected_df
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, tmp_path, name):
    operator, summary_expr, _ = OPERATORS[name]
    make_documents_df(spark, []).write.parquet(str(tmp_path / "empty"))
    result = operator(spark.read.parquet(str(tmp_path / "empty")))
    assert result.selectExpr("doc_id", summary_expr).collect() == []


@pytest.mark.parametrize("name", ["quality", "tokens", "pieces", "pii"])
def test_invalid_utf8_is_treated_as_replacement_character(spark, name):
    operator, summary_expr, _ = OPERATORS[name]
    # The first text intentionally contains invalid UTF-8.
    docs = spark.sql("VALUES (1L, string(X'61FF62'), 's'), (2L, 'a�b', 's')")
    result = operator(docs.toDF("doc_id", "text", "source"))
    assert list(collect_multiset(result, F.expr(summary_expr)).values()) == [2]
