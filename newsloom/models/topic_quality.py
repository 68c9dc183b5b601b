"""Unsupervised evaluation metrics for topic models.

Document completion perplexity (Wallach et al., 2009) measures predictive quality: a document's topics are
inferred from half of its terms, and the held-out half is scored. Coherence (Lau, Newman and Baldwin, 2014)
measures interpretability: how much more often a topic's top words co-occur than expected by chance.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.models.features import TermMatrix, Vectorizer, lowercase_text
from newsloom.models.topics import TopicModel
from newsloom.plans.arrays import sum_over_tasks


def document_completion_score(model: TopicModel, text: Column | str) -> Column:
    """Return the `log_likelihood` and `n_terms` of a document's held-out half, given its observed half.

    In-vocabulary terms are assigned to the halves alternately, in vocabulary order. Scoring needs at least two.
    """

    # Not an iterator UDF, so that scoring several models uses a single Python worker.
    @F.arrow_udf("struct<log_likelihood: double, n_terms: bigint>")
    def score_held_out(texts: pa.Array) -> pa.Array:
        term_probs = model.term_probabilities()
        observed, held_out = _split_term_counts(model.vocabulary.count(texts))
        likelihoods = np.einsum(
            "ct,tc->c",
            model.shares(observed)[held_out.documents],
            term_probs[:, held_out.terms],
        )
        log_likelihoods = held_out.sum_by_document(
            held_out.values * np.log(likelihoods)
        ).astype(np.float64)
        n_terms = held_out.sum_by_document(held_out.values).astype(np.int64)
        return pa.StructArray.from_arrays(
            [log_likelihoods, n_terms], ["log_likelihood", "n_terms"]
        )

    return score_held_out(lowercase_text(text))


def perplexity(scores: Column) -> Column:
    """Aggregate `document_completion_score` results into a perplexity. Return null if no terms were scored."""
    return F.exp(
        -F.try_divide(F.sum(scores["log_likelihood"]), F.sum(scores["n_terms"]))
    )


def coherence_scores(
    documents: DataFrame,
    text: Column | str,
    vectorizer: Vectorizer,
    word_lists: Sequence[Sequence[str]],
) -> list[float | None]:
    """Return each list's mean normalized pointwise mutual information (NPMI), or None if it has no word pairs.

    A pair scores -1 if the words never co-occur in a document, 0 if they are independent, and 1 if they only
    occur together. All lists are counted in one pass; each task emits one small co-occurrence matrix per list.
    """
    words = sorted(set().union(*word_lists))
    word_indices = [
        [words.index(word) for word in word_list] for word_list in word_lists
    ]
    # The first row and column of each matrix represent a dummy word present in every document.
    shape = (len(word_indices), *[1 + max(map(len, word_indices), default=0)] * 2)

    def count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        cooccurrences = np.zeros(shape)
        for term_counts in (
            vectorizer.count(batch.column(0), words) for batch in batches
        ):
            contains_word = np.zeros((term_counts.n_documents, len(words)), bool)
            contains_word[term_counts.documents, term_counts.terms] = True
            for matrix, indices in zip(cooccurrences, word_indices, strict=True):
                indicators = np.column_stack(
                    [np.ones(len(contains_word)), contains_word[:, indices]]
                )
                matrix[: len(indices) + 1, : len(indices) + 1] += (
                    indicators.T @ indicators
                )
        return cooccurrences

    cooccurrences = sum_over_tasks(
        documents.select(lowercase_text(text)), count_cooccurrences, shape
    ).round()
    return [
        _mean_npmi(matrix, len(indices))
        for matrix, indices in zip(cooccurrences, word_indices, strict=True)
    ]


def _mean_npmi(cooccurrences: np.ndarray, n_words: int) -> float | None:
    if n_words < 2:
        return None
    rows, cols = (indices + 1 for indices in np.triu_indices(n_words, 1))
    probs = cooccurrences / max(cooccurrences[0, 0], 1)
    p_joint = probs[rows, cols]
    p_independent = probs[0, rows] * probs[0, cols]
    scores = np.where(p_joint == 0, -1.0, 1.0)
    is_defined = (p_joint > 0) & (p_joint < 1)
    scores[is_defined] = (
        np.log(p_independent[is_defined]) / np.log(p_joint[is_defined]) - 1
    )
    return float(scores.mean())


def _split_term_counts(counts: TermMatrix) -> tuple[TermMatrix, TermMatrix]:
    def to_term_matrix(values: np.ndarray) -> TermMatrix:
        nonzero = values > 0
        return TermMatrix(
            counts.n_documents,
            counts.documents[nonzero],
            counts.terms[nonzero],
            values[nonzero],
        )

    token_offsets = np.cumsum(counts.values) - counts.values
    token_offsets -= token_offsets[counts.offsets()[counts.documents]]
    held_out = (token_offsets + counts.values) // 2 - token_offsets // 2
    return to_term_matrix(counts.values - held_out), to_term_matrix(held_out)
