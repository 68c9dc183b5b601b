"""Vocabularies, term counts and TF-IDF weights.

Spark's built-in `IDF` has no sublinear term frequency and its vocabulary breaks ties arbitrarily. Here
each task counts terms with Arrow kernels and emits a summary of its frequent terms. The top terms of
the merged summary are counted exactly, and its error bounds guarantee that no other term belongs
in the vocabulary. Applying a vocabulary is a narrow transformation.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrow import MAX_CHUNK_BYTES, by_portions, split_batches
from newsloom.functions.text import or_empty
from newsloom.models.storage import FittedModel
from newsloom.plans import frequent
from newsloom.plans.arrays import sum_over_tasks

logger = logging.getLogger(__name__)

# Regex matches are expensive, so spaces, which separate most words, are handled by a literal split instead.
_OTHER_SEPARATORS = r"[^\pL\pN_ ]+"
_MIN_WORD_LENGTH = 2
_TERM_SEPARATOR = b"\t"
# (summary resolution, candidate count) for each attempt, as multiples of `max_features`.
# Raise the candidate count first: it is cheap, whereas a higher resolution shuffles most of the rare terms.
_ATTEMPTS = ((50, 2), (50, 16), (2_000, 16))


class TermMatrix(NamedTuple):
    """A sparse document-term matrix for one batch, in coordinate (COO) format, sorted by document and term."""

    n_documents: int
    documents: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> "TermMatrix":
        """Build a matrix from unwrapped sparse or dense Spark ML vectors. Null vectors become empty rows."""
        _, _, indices, values = vectors.flatten()
        lengths = values.value_lengths().fill_null(0).to_numpy()
        documents = np.repeat(np.arange(len(vectors)), lengths)
        terms = np.arange(len(documents)) - (np.cumsum(lengths) - lengths)[documents]
        terms[indices.is_valid().to_numpy(zero_copy_only=False)[documents]] = (
            indices.flatten().to_numpy()
        )
        return cls(len(vectors), documents, terms, values.flatten().to_numpy())

    def offsets(self) -> np.ndarray:
        """Return the start offset of each document's entries, followed by the final end offset."""
        return np.searchsorted(self.documents, np.arange(self.n_documents + 1)).astype(
            np.int32
        )

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one per matrix entry, by document."""
        return np.bincount(self.documents, values, self.n_documents)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return the dot product of each document with each row of `matrix`, which has one column per term."""
        return np.column_stack(
            [self.sum_by_document(self.values * row[self.terms]) for row in matrix]
        )

    def to_vectors(self, n_terms: int) -> pa.StructArray:
        """Convert to one sparse Spark ML vector per document."""
        offsets = self.offsets()
        fields = {
            "type": np.zeros(self.n_documents, np.int8),
            "size": np.full(self.n_documents, n_terms, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, self.terms),
            "values": pa.ListArray.from_arrays(offsets, self.values.astype(np.float64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_term_matrix(
    n_documents: int, documents: np.ndarray, terms: np.ndarray
) -> TermMatrix:
    """Build a count matrix from the document index and term index of each occurrence."""
    packed_keys, counts = np.unique(
        (documents.astype(np.int64) << 32) | terms, return_counts=True
    )
    return TermMatrix(
        n_documents, packed_keys >> 32, packed_keys.astype(np.int32), counts
    )


def lowercase_text(text: Column | str) -> Column:
    """Normalise text for a vocabulary by lower-casing it and replacing null with ''."""
    return F.lower(or_empty(text))


@dataclass(frozen=True)
class Vectorizer:
    """Tokenizes text into terms and selects a vocabulary from them.

    Words are sequences of two or more letters, numbers or underscores. Stop words are removed before
    bigrams are formed. A term must occur in at least `min_df` documents and at most the fraction `max_df`
    of them. The `max_features` most frequent eligible terms are kept, with ties broken by code point order.
    """

    max_features: int
    max_df: float
    min_df: int = 2
    pairs: bool = False
    stop_words: Sequence[str] = ()

    def fit(
        self, documents: DataFrame, text: Column | str, n_documents: int | None = None
    ) -> "Vocabulary":
        """Build the vocabulary. Pass `n_documents`, if known, to avoid a count job."""
        n_documents = documents.count() if n_documents is None else n_documents
        return self.fit_terms(documents.select(lowercase_text(text)), n_documents)

    def terms(self, text: Column | str) -> Column:
        """Serialise a text's terms into one binary value that any vocabulary accepts in place of the text."""

        @F.arrow_udf("binary")
        @by_portions
        def split_terms(texts: pa.Array) -> pa.Array:
            terms, documents = self.split(texts)
            order = np.argsort(documents, kind="stable")
            offsets = np.searchsorted(documents[order], np.arange(len(texts) + 1))
            term_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), terms.take(order).cast(pa.binary())
            )
            return pc.if_else(
                np.diff(offsets) > 0, pc.binary_join(term_lists, _TERM_SEPARATOR), None
            )

        return split_terms(lowercase_text(text))

    def fit_terms(self, documents: DataFrame, n_documents: int) -> "Vocabulary":
        """Build the vocabulary from a single column of lower-cased texts or serialised `terms`.

        The result always matches an exact count of every term. If the summary's bounds cannot guarantee that,
        retry with more candidates, then with a higher resolution, and finally fall back to counting every term.
        """
        rare_cutoff = max(self.min_df, 1) - 1
        for resolution, n_candidates in _ATTEMPTS:
            n_candidates *= self.max_features
            summary = frequent.summarise(
                documents, self.tally, resolution * self.max_features
            )
            top = frequent.leaders(
                summary.filter(F.isnull("term") | (F.col("excess") > rare_cutoff)),
                n_candidates + 1,
            )
            candidates, first_excluded = (
                top.terms[:n_candidates],
                top.terms[n_candidates:].to_pylist(),
            )
            selected = self._commonest(
                self.recount(documents, candidates) if top.error else candidates,
                n_documents,
            )
            # Best-case sort keys for non-candidate terms; "" is a placeholder for the rare terms.
            excluded_keys = [
                (-top.error - rare_cutoff, ""),
                *((-row["at_most"], row["term"]) for row in first_excluded),
            ]
            if -min(excluded_keys)[0] <= rare_cutoff or self._last_place(
                selected
            ) < min(excluded_keys):
                break
            logger.info(
                "A summary with an error of %d does not settle the vocabulary; widening it",
                top.error,
            )
        else:
            doc_freq = F.col("df")
            is_eligible = (doc_freq >= self.min_df) & (
                F.try_divide(doc_freq, F.lit(n_documents)) <= self.max_df
            )
            totals = frequent.summarise(documents, self.tally, None).filter(
                F.isnull("term") | is_eligible
            )
            selected = frequent.leaders(totals, self.max_features).terms
        return Vocabulary(
            self, selected["term"].to_pylist(), selected["df"].to_pylist(), n_documents
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split a batch of lower-cased texts or serialised `terms` into term occurrences and their document indices."""
        if texts.type in (pa.binary(), pa.large_binary()):
            term_lists = pc.split_pattern(texts, _TERM_SEPARATOR)
            return (
                term_lists.flatten().cast(pa.string()),
                pc.list_parent_indices(term_lists).to_numpy(),
            )
        word_lists = pc.split_pattern(
            pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " "), " "
        )
        words = word_lists.flatten()
        is_valid = pc.greater_equal(pc.utf8_length(words), _MIN_WORD_LENGTH)
        if self.stop_words:
            is_valid = pc.and_not(
                is_valid, pc.is_in(words, pa.array(self.stop_words, words.type))
            )
        words = words.filter(is_valid)
        documents = pc.list_parent_indices(word_lists).filter(is_valid).to_numpy()
        if not self.pairs:
            return words, documents
        same_document = documents[1:] == documents[:-1]
        bigrams = pc.binary_join_element_wise(
            words[:-1], words[1:], pa.scalar(" ", words.type)
        ).filter(same_document)
        return pa.concat_arrays([words, bigrams]), np.concatenate(
            [documents, documents[1:][same_document]]
        )

    def tally(self, batch: pa.RecordBatch) -> pa.Table:
        """Count the `occurrences` and document frequency `df` of each distinct `term` in a single-column batch."""
        terms, documents = self.split(batch.column(0))
        encoded = terms.dictionary_encode()
        term_indices = encoded.indices.to_numpy()
        doc_freq = np.bincount(
            build_term_matrix(batch.num_rows, documents, term_indices).terms
        )
        return pa.table(
            {
                "term": encoded.dictionary,
                "occurrences": np.bincount(term_indices),
                "df": doc_freq,
            }
        )

    def count(self, texts: pa.Array, vocab: Sequence[str] | pa.Array) -> TermMatrix:
        """Count each `vocab` term per document in a batch of lower-cased texts or serialised `terms`."""
        terms, documents = self.split(texts)
        vocab = (
            vocab.cast(terms.type)
            if isinstance(vocab, pa.Array)
            else pa.array(vocab, terms.type)
        )
        indices = pc.index_in(terms, vocab).fill_null(-1).to_numpy()
        in_vocab = indices >= 0
        return build_term_matrix(len(texts), documents[in_vocab], indices[in_vocab])

    def recount(self, documents: DataFrame, candidates: pa.Table) -> pa.Table:
        """Compute exact `occurrences` and `df` per candidate `term`. Sums per-task arrays to avoid shuffling terms."""
        terms = candidates["term"].combine_chunks()
        # The candidate hash table is rebuilt for each chunk, so use chunks large enough to amortise that cost.
        chunk_bytes = max(MAX_CHUNK_BYTES, 2 * terms.nbytes)

        def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            totals = np.zeros((2, len(terms)))
            for counts in (
                self.count(batch.column(0), terms)
                for batch in split_batches(batches, chunk_bytes)
            ):
                totals += [
                    np.bincount(counts.terms, weights, len(terms))
                    for weights in (counts.values, None)
                ]
            return totals

        occurrences, doc_freq = (
            sum_over_tasks(documents, count_partition, (2, len(terms)))
            .round()
            .astype(np.int64)
        )
        return pa.table(
            {"term": candidates["term"], "occurrences": occurrences, "df": doc_freq}
        )

    def _commonest(self, term_counts: pa.Table, n_documents: int) -> pa.Table:
        doc_freq = term_counts["df"].to_numpy()
        eligible = term_counts.filter(
            pa.array(
                (doc_freq >= self.min_df)
                & (doc_freq / max(n_documents, 1) <= self.max_df)
            )
        )
        return eligible.sort_by([("occurrences", "descending"), ("term", "ascending")])[
            : self.max_features
        ]

    def _last_place(self, selected: pa.Table) -> tuple[int, str]:
        """Return the sort key a term must precede to enter the vocabulary. Any term qualifies until it is full."""
        if len(selected) < self.max_features:
            return 1, ""
        return -selected["occurrences"][-1].as_py(), selected["term"][-1].as_py()


@dataclass(frozen=True)
class Vocabulary(FittedModel):
    """Fitted terms and their document frequencies."""

    vectorizer: Vectorizer
    terms: Sequence[str]
    df: Sequence[int]
    n_documents: int

    def count(self, texts: pa.Array) -> TermMatrix:
        """Count each vocabulary term per document in a batch of lower-cased texts or serialised `terms`."""
        return self.vectorizer.count(texts, self._listed)

    @cached_property
    def _listed(self) -> pa.Array:
        return pa.array(self.terms, pa.string())

    @cached_property
    def _idf(self) -> np.ndarray:
        return 1 + np.log((1 + self.n_documents) / (1 + np.array(self.df, np.float64)))

    def weigh(self, counts: TermMatrix) -> TermMatrix:
        """Compute sublinear, smoothed TF-IDF weights, L2-normalised per document."""
        weights = (1 + np.log(counts.values)) * self._idf[counts.terms]
        norms = np.sqrt(counts.sum_by_document(weights * weights))
        return counts._replace(values=weights / norms[counts.documents])

    def vectors(self, texts: Column | str) -> Column:
        """Convert lower-cased texts or serialised `terms` to sparse Spark ML vectors of TF-IDF weights."""

        @F.arrow_udf(VectorUDT())
        @by_portions
        def tfidf_vectors(batch: pa.Array) -> pa.Array:
            return self.weigh(self.count(batch)).to_vectors(len(self.terms))

        return tfidf_vectors(texts)

    def term_rows(self, documents: DataFrame, text: Column | str) -> DataFrame:
        """Return one row per `row_id` and vocabulary `term` in its text, with `tf`, `df` and TF-IDF `weight`."""

        def to_long_format(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freq = np.array(self.df, np.int64)
            for ids, texts in (batch.columns for batch in batches):
                counts = self.count(texts)
                yield pa.record_batch(
                    {
                        "row_id": ids.take(counts.documents),
                        "term": pa.array(self.terms, texts.type).take(counts.terms),
                        "tf": counts.values.astype(np.int32),
                        "df": doc_freq[counts.terms],
                        "weight": self.weigh(counts).values,
                    }
                )

        texts = documents.select(F.col("row_id").cast("bigint"), lowercase_text(text))
        return texts.mapInArrow(
            to_long_format,
            "row_id bigint, term string, tf int, df bigint, weight double",
        )


TOPIC_VECTORIZER = Vectorizer(max_features=5_000, max_df=0.95)
CLASSIFIER_VECTORIZER = Vectorizer(max_features=10_000, max_df=0.8, pairs=True)
