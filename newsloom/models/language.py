"""A statistical language detector: naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.arrow import matrix_to_lists
from newsloom.functions.literals import literal, lookup
from newsloom.functions.scores import argmax
from newsloom.models.features import build_term_matrix, lowercase_text
from newsloom.models.linear import softmax_rows
from newsloom.models.storage import FittedModel
from newsloom.operators.languages import UNKNOWN
from newsloom.plans.sizing import collect_small

FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 3
SMOOTHING = 0.05
MAX_LANGUAGES = 1_000
_CHARACTERS_PER_SLICE = 30_000
# Ethiopic, Han and Hangul have more characters than a small training set can cover, so every
# character in these Unicode blocks is mapped to the block's first code point.
_LARGE_SCRIPTS = ((0x1200, 0x137F), (0x4E00, 0x9FFF), (0xAC00, 0xD7AF))
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _slice_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts to keep the per-character arrays small."""
    chunk_ids = np.cumsum(pc.utf8_length(texts).to_numpy()) // _CHARACTERS_PER_SLICE
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(offsets))


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the text indices and hash buckets of all occurrences, in text order."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    for first, last in _LARGE_SCRIPTS:
        code_points[(code_points >= first) & (code_points <= last)] = first
    text_ids = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    hashes = np.ones(len(code_points), np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        shifted = code_points[offset:]
        hashes = (hashes[: len(shifted)] + shifted) * _HASH_MULTIPLIER
        within_text = text_ids[offset:] == text_ids[: len(shifted)]
        yield text_ids[offset:][within_text], (
            hashes[within_text] >> np.uint64(64 - FEATURE_BITS)
        ).astype(np.int32)


def _ngram_vectors(texts: pa.Array) -> pa.Array:
    text_ids, buckets = map(np.concatenate, zip(*_hash_ngrams(texts), strict=True))
    return build_term_matrix(len(texts), text_ids, buckets).to_vectors(2**FEATURE_BITS)


@dataclass(frozen=True)
class LanguageDetector(FittedModel):
    """A detector for `annotate_language` whose confidence is the probability of the predicted language."""

    codes: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def __call__(self, frame: DataFrame, text_col: str) -> DataFrame:
        @F.arrow_udf("array<double>")
        def language_probabilities(texts: pa.Array) -> pa.Array:
            return matrix_to_lists(
                np.concatenate(
                    [self._probabilities(chunk) for chunk in _slice_batch(texts)]
                )
            )

        probs = F.col("_probs")
        code = F.get(literal(list(self.codes), "array<string>"), argmax(probs))
        scored = frame.withColumn(
            "_probs", language_probabilities(lowercase_text(text_col))
        )
        return scored.withColumns(
            {"language_code": code, "language_confidence": F.array_max(probs)}
        ).drop("_probs")

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = np.tile(self.log_priors, (len(texts), 1))
        for text_ids, buckets in _hash_ngrams(texts):
            starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
            logits[text_ids[starts]] += np.add.reduceat(
                self.log_likelihoods.take(buckets, axis=1), starts, axis=1
            ).T
        return softmax_rows(logits)


def fit_language_detector(labelled: DataFrame) -> LanguageDetector:
    """Fit a detector on the rows with a non-empty `text` and a known `language_code`."""
    examples = labelled.filter(
        (F.col("text") != "") & (F.col("language_code") != UNKNOWN)
    )
    language_rows = collect_small(
        examples.select("language_code").distinct(), "languages", MAX_LANGUAGES
    )
    codes = sorted(code for (code,) in language_rows)
    if not codes:
        raise InvalidInputError(
            "There are no texts with a known language to learn from"
        )

    @F.arrow_udf(VectorUDT())
    def ngram_vectors(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_ngram_vectors(chunk) for chunk in _slice_batch(texts)]
        )

    instances = examples.select(
        lookup(
            "language_code", {code: index for index, code in enumerate(codes)}, "double"
        ).alias("label"),
        ngram_vectors(lowercase_text("text")).alias("features"),
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(instances)
    return LanguageDetector(
        codes, model.pi.toArray(), np.ascontiguousarray(model.theta.toArray())
    )
