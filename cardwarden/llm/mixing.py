"""Resample a corpus to target domain weights using soft domain assignments.

A document with n tokens, domain probabilities p and sampling rate r contributes an expected
r * n * p tokens to the domains. Projected gradient descent fits the rates, bounded by 0 and a
maximum, to minimise the squared error between these totals and the targets. Each step aggregates
over all documents in Spark and collects one value per domain. A rate can be recomputed from a
document's probabilities and the gradient steps, so no rate table is ever stored or joined.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import map_texts
from cardwarden.llm.documents import text_hash
from cardwarden.llm.domains import (
    LOW_QUALITY,
    DomainClassifier,
    matrix_to_list_array,
    list_array_to_matrix,
)
from cardwarden.operators.frames import unique_column_name
from cardwarden.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

DEFAULT_WEIGHTS = {"en": 0.48, "de": 0.17, "fr": 0.17, "es": 0.15, LOW_QUALITY: 0.03}
MAX_STEPS = 60
# The fit has converged when a step changes no domain total by more than this fraction of all tokens.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. `wanted` (target) and `expected` are token totals in domain order."""

    classifier: DomainClassifier
    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()
    wanted: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    def rates(self, token_counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Compute per-document sampling rates by applying each gradient step and its projection."""
        rates = np.full(len(token_counts), self.start)
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.max_rate)
        return rates * (token_counts > 0)

    def domain_tokens(
        self, token_counts: np.ndarray, posteriors: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of tokens the documents contribute to each domain."""
        return (self.rates(token_counts, posteriors) * token_counts) @ posteriors

    def assess(self) -> Column:
        """Return a struct of `n_tokens` (whitespace-delimited words), `posteriors` and `rate`."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            token_counts = np.array([len(text.split()) for text in texts])
            posteriors = self.classifier.posteriors(texts)
            return pa.StructArray.from_arrays(
                [
                    token_counts,
                    matrix_to_list_array(posteriors),
                    self.rates(token_counts, posteriors),
                ],
                ["n_tokens", "posteriors", "rate"],
            )

        return map_texts(
            score_batch, "n_tokens long, posteriors array<double>, rate double"
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    epochs: float = 1.0,
    max_rate: float = 4.0,
) -> Mixture:
    """Fit sampling rates that allocate `epochs` times the corpus token count by `weights`.

    A domain without a weight has a target of zero. Weights for domains unknown to the classifier
    are ignored; if no positive weight remains, every document keeps the rate `epochs`. Infeasible
    targets are approximated as closely as the rate bounds allow, and a warning is logged.
    """
    if min(weights.values(), default=0) < 0 or not 0 <= epochs <= max_rate:
        raise ValueError(
            "weights must not be negative, and epochs must lie within the rates"
        )
    mixture = Mixture(classifier, float(epochs), max_rate)
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    )
    if not domain_weights.any():
        return mixture
    n_domains = len(domain_weights)
    with scratch_scope():
        scores = materialize(
            docs.select(mixture.assess().alias("it")).select("it.*"), "members"
        )
        overlap = _sum_over_batches(
            scores, lambda n, p: (p.T * n @ p).ravel(), n_domains**2
        ).reshape(n_domains, n_domains)
        (
            target,
            expected,
        ) = epochs * overlap.sum() * domain_weights / domain_weights.sum(), epochs * overlap.sum(
            0
        )
        # Preconditioning the residual with the inverse overlap matrix makes the optimal step size 1.
        preconditioner = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
        abs_tolerance = TOLERANCE * target.sum()
        for _ in range(MAX_STEPS):
            mixture = replace(
                mixture, steps=(*mixture.steps, preconditioner @ (target - expected))
            )
            previous, expected = expected, _sum_over_batches(
                scores, mixture.domain_tokens, n_domains
            )
            if (
                min(abs(expected - previous).max(), abs(expected - target).max())
                <= abs_tolerance
            ):
                break
    if abs(expected - target).max() > 100 * abs_tolerance:
        log.warning(
            "the mix gives %s tokens where %s are wanted",
            expected.round(),
            target.round(),
        )
    return replace(
        mixture, wanted=tuple(target.tolist()), expected=tuple(expected.tolist())
    )


def assign_sampling_rates(
    docs: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add `n_tokens`, domain `posteriors`, sampling `rate` and `copies` columns.

    `copies` is the rate stochastically rounded using a hash of `seed`, id and text, so it is
    unbiased and deterministic across runs. Null texts and texts without words have rate 0. Null ids
    are handled normally, and duplicate rows get the same values. Empty input returns an empty
    DataFrame, and existing columns with these names are overwritten.
    """
    temp_col = unique_column_name(docs, "assessed")
    fields = {
        field: F.col(temp_col)[field] for field in ("n_tokens", "posteriors", "rate")
    }
    return (
        docs.withColumn(temp_col, mixture.assess())
        .withColumns({**fields, "copies": _num_copies(fields["rate"], seed)})
        .drop(temp_col)
    )


def resample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row `copies` times, as computed by `assign_sampling_rates`, keeping the schema."""
    temp_col = unique_column_name(docs, "copy")
    copies = F.array_repeat(F.lit(0), _num_copies(mixture.assess()["rate"], seed))
    return docs.withColumn(temp_col, F.explode(copies)).drop(temp_col)


def _num_copies(rate: Column, seed: int) -> Column:
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_hash()), 32) / 2**32
    )
    return F.floor(rate + uniform_sample).cast("int")


def _sum_over_batches(
    scores: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `batch_fn` to each Arrow batch and sum the resulting vectors of length `size`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch_fn(
                batch["n_tokens"].to_numpy(), list_array_to_matrix(batch["posteriors"])
            )
            yield pa.record_batch({"sums": matrix_to_list_array(sums[None])})

    partial_sums = scores.select("n_tokens", "posteriors").mapInArrow(
        compute_partial_sums, "sums array<double>"
    )
    return np.array(
        partial_sums.selectExpr(
            [f"coalesce(sum(sums[{i}]), 0)" for i in range(size)]
        ).first()
    )
