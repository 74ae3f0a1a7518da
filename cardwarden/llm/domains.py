"""Domain classifier that predicts a probability per domain for each text.

The model is a softmax regression on hashed byte bigrams, which separate languages, code and
low-quality text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import map_texts, to_list_array
from cardwarden.llm.documents import text_hash
from cardwarden.llm.words import mix64

LOW_QUALITY = "low_quality"
MAX_TRAINING_ROWS = 10_000
PAIR_BUCKETS = 256
TRAINING_STEPS = 300
L2_PENALTY = 1e-4

_PAIR_TO_BUCKET = (mix64(np.arange(2**16, dtype=np.uint64)) % PAIR_BUCKETS).astype(
    np.uint8
)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression model. `weights` has one row per feature and one column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        """Return the domain probabilities, one row per text."""
        if not self.domains:
            return np.zeros((len(texts), 0))
        return _softmax(_extract_features(texts) @ self.weights + self.intercepts)


def build_domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each labelled `doc_id` a `domain`: its language if quality is 1, `LOW_QUALITY` if 0.

    The domain is null if the quality label, or a high-quality document's language, is unknown.
    """
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    labelled_docs = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    return labelled_docs.select("doc_id", domain.alias("domain"))


def train_classifier(
    docs: DataFrame, domain_labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DomainClassifier:
    """Fit the classifier on a deterministic sample of at most `max_rows` labelled documents.

    `domain_labels` has `doc_id` and `domain` columns; rows with a null in either are ignored. If
    there are no training examples, the returned classifier has no domains.
    """
    sampled_labels = (
        domain_labels.select("doc_id", F.col("domain").cast("string"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "domain")
        .limit(max_rows)
    )
    features = map_texts(
        lambda texts: matrix_to_list_array(_extract_features(texts)), "array<float>"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", text_hash().alias("version"), "domain", features.alias("features")
        )
        .orderBy("doc_id", "version", "domain")
        .limit(max_rows)
        .toArrow()
    )
    if not sample.num_rows:
        return DomainClassifier((), np.zeros((0, 0)), np.zeros(0))
    domains, class_ids = np.unique(sample["domain"].to_pylist(), return_inverse=True)
    feature_matrix = list_array_to_matrix(sample["features"].combine_chunks()).astype(
        float
    )
    return DomainClassifier(
        tuple(domains.tolist()),
        *_fit_softmax_regression(feature_matrix, np.eye(len(domains))[class_ids]),
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of each text's hashed bigram frequencies, and its scaled log length."""
    counts = np.zeros((len(texts), PAIR_BUCKETS))
    for row, text in zip(counts, texts):
        bigrams = np.ndarray(len(text), "<u2", text + b"  ", strides=(1,))
        row += np.bincount(_PAIR_TO_BUCKET[bigrams], minlength=PAIR_BUCKETS)
    lengths = counts.sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(counts / np.maximum(lengths, 1)), np.log1p(lengths) / 10])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and intercepts using Nesterov momentum and the Hessian bound of Böhning (1992)."""
    inputs = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.diag([L2_PENALTY] * features.shape[1] + [0.0])
    preconditioner = np.linalg.inv(inputs.T @ inputs / (2 * len(inputs)) + penalty)
    weights = prev_weights = np.zeros((inputs.shape[1], targets.shape[1]))
    for _ in range(TRAINING_STEPS):
        lookahead = weights + 0.9 * (weights - prev_weights)
        gradient = (
            inputs.T @ (_softmax(inputs @ lookahead) - targets) / len(inputs)
            + penalty @ lookahead
        )
        prev_weights = weights
        weights = lookahead - preconditioner @ gradient
    return weights[:-1], weights[-1]
