"""Topic modeling with batch variational latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

Spark ML has no batch variational optimizer: its online optimizer samples documents with replacement
and is seeded per partition. Here, each pass infers the document-topic distributions within each task,
and Spark sums the expected term counts used to update the topics.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrow import matrix_to_lists
from newsloom.functions.literals import literal
from newsloom.functions.scores import argmax
from newsloom.models.features import (
    TOPIC_VECTORIZER,
    TermMatrix,
    Vectorizer,
    Vocabulary,
    lowercase_text,
)
from newsloom.models.storage import FittedModel
from newsloom.operators.sampling import SEED
from newsloom.plans.arrays import sum_over_tasks
from newsloom.plans.sizing import repartition_evenly
from newsloom.plans.staging import cached

N_TOP_WORDS = 10
_MAX_DOCUMENT_STEPS = 100
_DOCUMENT_TOLERANCE = 1e-3
# Expected counts are summed as integer multiples of this unit, so the model does not depend on summation order.
_COUNT_UNIT = 2.0**-20
# A block is read twice per iteration for up to 100 iterations, so it should fit in the CPU cache.
_BLOCK_SIZE = 2**18
_MIN_ACTIVE_FRACTION = 0.75


class _PaddedBlock(NamedTuple):
    """A subset of a batch with one row of `terms` and `counts` per document, padded with zero counts."""

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _blocks(counts: TermMatrix, n_topics: int) -> Iterator[_PaddedBlock]:
    """Bucket non-empty documents by padded width into blocks of about `_BLOCK_SIZE` term-topic weights.

    A document's width depends only on its own length, so other documents cannot affect its floating-point rounding.
    """
    offsets = counts.offsets()
    lengths = np.diff(offsets)
    alignments = 2 ** np.maximum(np.frexp(lengths)[1] - 3, 2)
    widths = -(-lengths // alignments) * alignments
    for width in np.unique(widths[widths > 0]).tolist():
        bucket = np.flatnonzero(widths == width)
        cols = np.arange(width)
        for docs in np.array_split(
            bucket,
            min(len(bucket), math.ceil(len(bucket) * width * n_topics / _BLOCK_SIZE)),
        ):
            doc_lengths = lengths[docs, None]
            indices = offsets[docs, None] + np.minimum(cols, doc_lengths - 1)
            yield _PaddedBlock(
                docs,
                counts.terms[indices],
                np.where(cols < doc_lengths, counts.values[indices], 0.0),
            )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to 1e-9 using the asymptotic series at x + 6 and the recurrence relation."""
    shifted, product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    series = (
        inverse_sq * (inverse_sq * (1 / 120 - inverse_sq * (1 / 252)) - 1 / 12)
        - 0.5 * inverse
    )
    # The six recurrence terms 1 / (x + k) for k = 0..5, summed in pairs (k, 5 - k).
    series -= (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    return shifted * np.exp(series)


def _exp_expected_log_probs(topic_terms: np.ndarray) -> np.ndarray:
    """Return exp(E[log p(term | topic)]) as a term-by-topic matrix."""
    return np.ascontiguousarray(
        _exp_digamma(topic_terms.T) / _exp_digamma(topic_terms.sum(axis=1))
    )


def _infer_document_topics(term_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Infer each document's Dirichlet parameters (gamma) from a block's (document, term, topic) weights.

    Documents converge independently. Dropping converged ones copies the block, so it is deferred until many converge.
    """
    n_documents, _, n_topics = term_weights.shape
    final_gamma = np.ones((n_documents, n_topics))
    gamma = np.ones((n_documents, n_topics))
    rows = np.arange(n_documents)
    active = np.ones(n_documents, bool)
    for _ in range(_MAX_DOCUMENT_STEPS):
        topic_weights = _exp_digamma(gamma)
        ratios = counts / (term_weights @ topic_weights[:, :, None])[:, :, 0]
        prev_gamma = gamma
        gamma = 1 / n_topics + topic_weights * (ratios[:, None] @ term_weights)[:, 0]
        deltas = np.einsum("dt->d", np.abs(gamma - prev_gamma))
        converged = np.flatnonzero(active & (deltas < _DOCUMENT_TOLERANCE * n_topics))
        if not converged.size:
            continue
        final_gamma[rows[converged]], active[converged] = gamma[converged], False
        if np.count_nonzero(active) <= _MIN_ACTIVE_FRACTION * len(active):
            rows = rows[active]
            gamma = gamma[active]
            term_weights = term_weights[active]
            counts = counts[active]
            active = active[active]
            if not rows.size:
                break
    final_gamma[rows[active]] = gamma[active]
    return final_gamma


def _expected_term_counts(term_weights: np.ndarray, counts: TermMatrix) -> np.ndarray:
    """Compute the expected topic-term counts for one batch, in units of `_COUNT_UNIT`."""
    n_terms, n_topics = term_weights.shape
    totals = np.zeros((n_topics, n_terms))
    for block in _blocks(counts, n_topics):
        joint = term_weights.take(block.terms, axis=0)
        topic_weights = _exp_digamma(_infer_document_topics(joint, block.counts))
        joint *= block.counts[:, :, None] / (joint @ topic_weights[:, :, None])
        joint *= topic_weights[:, None] / _COUNT_UNIT
        terms = block.terms.ravel().astype(np.intp)
        for total, scaled_counts in zip(
            totals, np.rint(joint, out=joint).reshape(-1, n_topics).T, strict=True
        ):
            total += np.bincount(terms, scaled_counts, n_terms)
    return totals


def _stacked_term_counts(
    candidates: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Sum the expected topic-term counts over a task's batches, stacking the candidate models vertically."""
    term_weights = [_exp_expected_log_probs(topic_terms) for topic_terms in candidates]
    totals = np.zeros_like(np.vstack(candidates))
    for batch in batches:
        bags = batch.column(0)
        terms, values = (field.to_numpy() for field in bags.flatten().flatten())
        counts = TermMatrix(
            len(bags), pc.list_parent_indices(bags).to_numpy(), terms, values
        )
        totals += np.vstack(
            [_expected_term_counts(weights, counts) for weights in term_weights]
        )
    return totals


@dataclass(frozen=True)
class TopicModel(FittedModel):
    """A fitted LDA model: a vocabulary and the Dirichlet parameters of each topic's term distribution.

    Once the topics have been labeled, `labels` maps each topic id to its label.
    """

    vocabulary: Vocabulary
    topic_terms: np.ndarray
    labels: Sequence[int] = ()

    def label_of(self, topic: Column | str) -> Column:
        """Map a topic id to its label, or to itself if the topics have not been labeled."""
        return F.get(
            literal(list(self.labels or range(len(self.topic_terms))), "array<int>"),
            topic,
        )

    def term_probabilities(self) -> np.ndarray:
        """Return each topic's expected term distribution."""
        return self.topic_terms / self.topic_terms.sum(axis=1, keepdims=True)

    def shares(self, counts: TermMatrix) -> np.ndarray:
        """Return the expected topic distributions for a batch, one row per document."""
        gamma = np.ones((counts.n_documents, len(self.topic_terms)))
        for block in _blocks(counts, len(self.topic_terms)):
            gamma[block.documents] = _infer_document_topics(
                self._affinities.take(block.terms, axis=0), block.counts
            )
        return gamma / gamma.sum(axis=1, keepdims=True)

    @cached_property
    def _affinities(self) -> np.ndarray:
        return _exp_expected_log_probs(self.topic_terms)

    def topic_shares(self, text: Column | str) -> Column:
        """Return a text's topic distribution as an array column."""

        @F.arrow_udf("array<double>")
        def infer_topic_probs(texts: pa.Array) -> pa.Array:
            return matrix_to_lists(self.shares(self.vocabulary.count(texts)))

        return infer_topic_probs(lowercase_text(text))

    def assign(self, df: DataFrame, text: Column | str) -> DataFrame:
        """Add `topic_probs`, the dominant `topic_id` and its probability `topic_conf`."""
        topic_probs = F.col("topic_probs")
        scored = df.withColumn("topic_probs", self.topic_shares(text))
        return scored.withColumns(
            {"topic_id": argmax(topic_probs), "topic_conf": F.array_max(topic_probs)}
        )

    def top_terms(self, n: int = N_TOP_WORDS) -> list[list[tuple[str, float]]]:
        """Return each topic's top `n` terms with their probabilities, breaking ties by code point order."""
        return [
            sorted(
                zip(self.vocabulary.terms, row, strict=True),
                key=lambda pair: (-pair[1], pair[0]),
            )[:n]
            for row in self.term_probabilities().tolist()
        ]

    def top_words(self, n: int = N_TOP_WORDS) -> list[str]:
        """Return each topic's top `n` terms as a comma-separated string."""
        return [", ".join(term for term, _ in terms) for terms in self.top_terms(n)]


@dataclass(frozen=True)
class TopicTrainer:
    """Hyperparameters for fitting a `TopicModel`. Both Dirichlet priors are 1 / `n_topics`."""

    vectorizer: Vectorizer = TOPIC_VECTORIZER
    n_topics: int = 6
    passes: int = 5
    seed: int = SEED

    def fit(self, documents: DataFrame, text: Column | str) -> TopicModel:
        """Fit a model on all documents. The result does not depend on how they are partitioned."""
        return self.fit_each(documents, text, [self.n_topics])[0]

    def fit_each(
        self, documents: DataFrame, text: Column | str, topic_counts: Sequence[int]
    ) -> list[TopicModel]:
        """Fit one model per topic count, as `fit` would, sharing the vocabulary and the passes over the data."""
        vocabulary = self.vectorizer.fit(documents, text)

        @F.arrow_udf("array<struct<term: int, n: int>>")
        def count_terms(texts: pa.Array) -> pa.Array:
            counts = vocabulary.count(texts)
            entries = pa.StructArray.from_arrays(
                [counts.terms, counts.values.astype(np.int32)], ["term", "n"]
            )
            return pa.ListArray.from_arrays(counts.offsets(), entries)

        n_terms = len(vocabulary.terms)
        end_rows = np.cumsum(topic_counts).tolist()
        candidates = [
            np.random.default_rng(self.seed).gamma(100, 1 / 100, (n, n_terms))
            for n in topic_counts
        ]
        with cached(
            repartition_evenly(
                documents.select(count_terms(lowercase_text(text)).alias("bag"))
            )
        ) as bags:
            for _ in range(self.passes):
                totals = sum_over_tasks(
                    bags,
                    partial(_stacked_term_counts, candidates),
                    (end_rows[-1], n_terms),
                )
                candidates = [
                    1 / len(sums) + sums * _COUNT_UNIT
                    for sums in np.split(np.rint(totals), end_rows[:-1])
                ]
        return [TopicModel(vocabulary, topic_terms) for topic_terms in candidates]
