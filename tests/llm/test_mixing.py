"""Test the domain classifier on held-out data and fitted sampling rates against target weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwarden.llm.documents import read_documents, read_labels
from cardwarden.llm.domains import build_domain_labels, train_classifier
from cardwarden.llm.jobs import mixing_plan
from cardwarden.llm.mixing import (
    DEFAULT_WEIGHTS,
    fit_mixture,
    resample_documents,
    assign_sampling_rates,
)
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, generate_text
from tests.support.compare import collect_multiset

ALPHABETS = {"a": "abcdefgh", "b": "ijklmnop", "c": "qrstuvwx"}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build three imbalanced synthetic languages plus bilingual and empty texts, and a classifier."""
    langs = ["a"] * 400 + ["b"] * 150 + ["c"] * 50
    texts = [
        generate_text(n, 20 + n % 90, ALPHABETS[lang]) for n, lang in enumerate(langs)
    ]
    unlabelled = [f"{texts[n]} {texts[450 + n]}" for n in range(60)] + [None, "", " \n"]
    docs = make_documents_df(
        spark, texts + unlabelled, langs=langs + [None] * len(unlabelled)
    )
    return docs, train_classifier(
        docs, docs.selectExpr("doc_id", "lang AS domain"), max_rows=200
    )


def sum_weighted_posteriors(rows, weight_col="rate"):
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir("sf0.1"))
    domain_labels = build_domain_labels(docs, read_labels(spark, sample_dir("sf0.1")))
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    classifier = train_classifier(docs, domain_labels.where(~is_held_out))
    rows = docs.join(domain_labels.where(is_held_out), "doc_id").collect()
    predictions = classifier.posteriors([row.text.encode() for row in rows]).argmax(
        axis=1
    )
    assert (
        np.mean(
            [
                classifier.domains[index] == row.domain
                for index, row in zip(predictions, rows)
            ]
        )
        > 0.95
    )


def test_rates_match_direct_least_squares_solution(corpus):
    docs, classifier = corpus
    rows = collect_sorted_by_id(
        assign_sampling_rates(
            docs, fit_mixture(docs, classifier, {"a": 5, "b": 3, "c": 2})
        )
    )
    assert [row.rate for row in rows[-3:]] == [0, 0, 0]
    token_counts = np.array([row.n_tokens for row in rows[:-3]])
    posteriors = np.array([row.posteriors for row in rows[:-3]])
    assert (posteriors.max(axis=1) < 0.8).sum() >= 30
    target_tokens = token_counts.sum() * np.array([0.5, 0.3, 0.2])
    adjustment = np.linalg.lstsq(
        posteriors.T * np.sqrt(token_counts), target_tokens - token_counts @ posteriors
    )[0]
    assert [row.rate for row in rows[:-3]] == pytest.approx(
        1 + adjustment / np.sqrt(token_counts)
    )
    assert sum_weighted_posteriors(rows, "copies") == pytest.approx(
        target_tokens, rel=0.1
    )


def test_projection_keeps_rates_in_bounds_and_still_meets_targets(corpus):
    docs, classifier = corpus
    mixture = fit_mixture(docs, classifier, {"a": 5, "b": 75, "c": 20, "unknown": 50})
    rows = assign_sampling_rates(docs, mixture).where("n_tokens > 0").collect()
    assert len(mixture.steps) > 1 and min(row.rate for row in rows) == 0
    total_tokens = sum(row.n_tokens for row in rows)
    assert sum_weighted_posteriors(rows) / total_tokens == pytest.approx(
        [0.05, 0.75, 0.2], abs=1e-3
    )


def test_infeasible_targets_clip_rates_and_log_warning(corpus, caplog):
    docs, classifier = corpus
    rows = assign_sampling_rates(
        docs, fit_mixture(docs, classifier, {"c": 1})
    ).collect()
    assert "are wanted" in caplog.text
    assert {row.rate for row in rows if row.lang == "c"} == {4}
    assert {row.rate for row in rows if row.lang == "a"} == {0}


def test_resampling_matches_copy_counts_regardless_of_partitioning(corpus):
    docs, classifier = corpus
    mixture = fit_mixture(docs, classifier, {"a": 1, "b": 1, "c": 1}, epochs=0.5)
    copy_counts = dict(
        collect_sorted_by_id(
            assign_sampling_rates(docs, mixture).where("copies > 0"), "doc_id", "copies"
        )
    )
    resampled = resample_documents(docs.repartition(3), mixture)
    assert resampled.columns == docs.columns and max(copy_counts.values()) > 1
    assert collect_multiset(resampled, "doc_id") == {
        (doc_id,): count for doc_id, count in copy_counts.items()
    }


@pytest.mark.parametrize("condition", ["false", "lang = 'a'"])
def test_resampling_is_noop_with_fewer_than_two_domains(corpus, condition):
    docs = corpus[0].where("lang IS NOT NULL")
    domain_labels = docs.where(condition).selectExpr("doc_id", "lang AS domain")
    classifier = train_classifier(docs, domain_labels)
    assert collect_multiset(
        resample_documents(docs, fit_mixture(docs, classifier, {"a": 1, "b": 1}))
    ) == collect_multiset(docs)


def test_default_plan_matches_target_weights(spark, sample_dir):
    plan = mixing_plan(spark, sample_dir("sf0.01")).toPandas()
    for domain, weight in DEFAULT_WEIGHTS.items():
        expected_tokens = (plan.rate * plan.n_tokens * plan[f"p_{domain}"]).sum()
        assert expected_tokens / plan.n_tokens.sum() == pytest.approx(weight, abs=1e-3)
