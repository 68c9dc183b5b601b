"""Score toxicity by compression distance, using zstandard dictionaries for toxic and ordinary (non-toxic) text.

Each dictionary is trained only on its own class and contains that class's most frequent phrases. Toxic
text is mostly ordinary words, so its dictionary is small and is loaded together with the large ordinary
one. Texts are split into eight-word windows. A window that compresses better with both dictionaries than
with the ordinary one alone contains a word or phrase that is common only in toxic text.

Windows that save at least 1, 2, ... bytes are counted as hits and compared with each class's hit rate.
Logistic regression maps those ratios to a score. The rates and coefficients are calibrated on labelled
documents held out from dictionary training.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrow import lists_to_matrix, matrix_to_lists
from newsloom.llm.batches import MAX_CHUNK_BYTES, byte_lengths
from newsloom.llm.corpus import aggregate_by_key, stage, text_or_empty
from newsloom.llm.ragged import (
    Ragged,
    cut,
    mix64,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from newsloom.plans.ranking import top_rows_per_group
from newsloom.plans.sizing import collect_small, create_local_frame, ensure_parallelism
from newsloom.plans.staging import cached

TOXICITY_THRESHOLD = 0.7
WINDOW_WORDS = 8
THRESHOLDS = range(1, 7)
# Longer runs of letters, such as in scripts without spaces, are split into multiple words.
MAX_WORD_BYTES = 24
# zstandard stores very short inputs uncompressed. Appending this padding ensures every window is compressed.
FILLER = b"\1" * 24

_MAX_PHRASE_WORDS = 4
_TOXIC_BYTES, _ORDINARY_BYTES = 14_000, 112_000
# A match costs one more bit each time its distance doubles. This padding equalizes the cost of all phrases.
_ZERO_PADDING = bytes(1 << 17)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 6,
    "hash_log": 19,
    "chain_log": 20,
    "window_log": 21,
    "write_dict_id": False,
}
# Candidate minimum context counts for including a phrase in the toxic dictionary. Calibration selects one.
_MIN_CONTEXTS = (1, 4, 16, 64)
_N_FOLDS, _NO_FOLD = 4, -1
_RIDGE, _NEWTON_STEPS = 0.5, 25


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the two zstandard dictionaries.

    zstandard searches only the last few candidate match positions. With `toxic_last`, these include toxic
    phrases that start with a common word; without it, toxic phrases never displace an ordinary match.
    """

    toxic: bytes
    ordinary: bytes
    toxic_last: bool

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        """Build a compressor with both dictionaries and a baseline with the toxic dictionary zeroed out."""
        parts = self.toxic, bytes(len(self.toxic))
        return tuple(
            _build_compressor(
                self.ordinary + part if self.toxic_last else part + self.ordinary
            )
            for part in parts
        )

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Count, per text (row), the windows saving at least each of `THRESHOLDS` bytes (column), and all windows."""
        compressors = self.compressors()
        hits = np.zeros((len(texts), len(THRESHOLDS)))
        n_windows = np.zeros(len(texts))
        for rows, words, n_words in _words(texts):
            text_indices, _, lengths = cut(n_words, WINDOW_WORDS)
            windows = _join_padded_words(words, lengths, FILLER).to_pylist()
            toxic_sizes, baseline_sizes = (
                np.fromiter(map(len, map(compressor.compress, windows)), int)
                for compressor in compressors
            )
            counts = [
                np.bincount(
                    text_indices,
                    baseline_sizes - toxic_sizes >= threshold,
                    len(n_words),
                )
                for threshold in THRESHOLDS
            ]
            hits[rows], n_windows[rows] = np.column_stack(counts), np.bincount(
                text_indices, minlength=len(n_words)
            )
        return hits, n_windows


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, each class's hits per window at each threshold, and the logistic regression weights."""

    dictionaries: Dictionaries | None = None
    rates: np.ndarray | None = None
    weights: tuple[float, ...] = ()

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null is treated as empty; an untrained model returns 0."""
        if self.dictionaries is None:
            return F.lit(0.0)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            # Avoid a matrix product: its rounding varies by row, and identical texts must get identical scores.
            terms = (
                _hit_ratio_features(*self.dictionaries.hits(texts), self.rates)
                * self.weights
            )
            return pa.array(_sigmoid(sum(terms.T)))

        return toxicity(text)


class _PhraseStats:
    """N-grams of up to four words in one class's texts, with their counts of distinct contexts (adjacent words).

    Counting contexts rather than occurrences prevents near-duplicates from dominating a dictionary.
    """

    def __init__(self, texts: pa.Array, folds: np.ndarray) -> None:
        _, word_chunks, word_counts = zip(*_words(texts))
        self._words = pa.concat_arrays(word_chunks)
        word_folds = np.repeat(folds.astype(np.int8), np.concatenate(word_counts))
        codes = self._words.dictionary_encode().indices.to_numpy().astype(
            np.uint64
        ) + np.uint64(1)
        hashes, ngram_stats = np.zeros_like(codes), []
        for length in range(1, _MAX_PHRASE_WORDS + 1):
            hashes = mix64(hashes + np.roll(codes, 1 - length))
            contexts = mix64(hashes + np.roll(codes, 1)) + np.roll(codes, -length)
            positions = np.unique(
                contexts[: max(0, len(codes) - length + 1)], return_index=True
            )[1]
            _, first_indices, phrase_ids = np.unique(
                hashes[positions], return_index=True, return_inverse=True
            )
            is_candidate = np.bincount(phrase_ids) >= min(length, 2)
            counts = [
                np.bincount(phrase_ids, word_folds[positions] == fold)[is_candidate]
                for fold in range(_N_FOLDS)
            ]
            ngram_stats.append(
                (
                    positions[first_indices[is_candidate]],
                    np.full(is_candidate.sum(), length),
                    np.column_stack(counts),
                )
            )
        self._starts, self._lengths, self._counts = map(
            np.concatenate, zip(*ngram_stats)
        )

    def dictionary(self, n_bytes: int, min_contexts: int, held_out_fold: int) -> bytes:
        """Return the most frequent phrases outside `held_out_fold`, top-ranked last. Each extra word halves a count."""
        counts = self._counts[:, np.arange(_N_FOLDS) != held_out_fold].sum(axis=1)
        ranked = np.argsort(counts / 2.0**self._lengths, kind="stable")
        selected = ranked[counts[ranked] >= min_contexts][-n_bytes // 4 :]
        words = self._words.take(
            concat_ranges(self._starts[selected], self._lengths[selected])
        )
        return b"".join(
            _join_padded_words(words, self._lengths[selected], b"\n").to_pylist()
        )[-n_bytes:]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_texts: int = 4_000, max_bytes: int = 8 << 20
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Distinct texts are randomly sampled, up to `max_texts` texts and `max_bytes` bytes per class, and used
    without truncation. Conflicting labels for a document or for identical texts are resolved by majority
    vote, with ties treated as toxic. Returns an untrained model only if the sample is missing a class.
    """
    sample, class_weights = _sample_labelled_texts(docs, labels, max_texts, max_bytes)
    if len(class_weights) < 2:
        return ToxicityModel()
    trials = _train_dictionaries(sample)
    out_of_fold_hits = _count_out_of_fold_hits(sample, trials)

    def calibrate_trial(trial: int) -> tuple[float, ToxicityModel]:
        trial_rows = out_of_fold_hits.filter(pc.equal(out_of_fold_hits["trial"], trial))
        hits = lists_to_matrix(trial_rows["hits"].combine_chunks(), len(THRESHOLDS))
        n_windows = trial_rows["n_windows"].to_numpy()
        is_toxic = trial_rows["is_toxic"].to_numpy()
        rates = np.array(
            [
                (hits[mask].sum(axis=0) + 1) / (n_windows[mask].sum() + 1)
                for mask in (is_toxic, ~is_toxic)
            ]
        )
        sample_weights = np.where(is_toxic, class_weights[True], class_weights[False])
        loss, coefs = _fit_logistic_regression(
            _hit_ratio_features(hits, n_windows, rates), is_toxic, sample_weights
        )
        return loss, ToxicityModel(trials[trial][_NO_FOLD], rates, coefs)

    return min(map(calibrate_trial, range(len(trials))), key=lambda result: result[0])[
        1
    ]


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the toxicity `score` column, keeping all rows, including duplicates.

    Texts are scored without truncation. Null text is treated as empty, and empty input gives empty output.
    """
    return ensure_parallelism(docs).withColumn("score", model.score(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score (see `score_documents`) is below `threshold`, unchanged."""
    return ensure_parallelism(docs).filter(model.score(text_or_empty()) < threshold)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return sampled texts with `digest`, `is_toxic` and `fold`, and weights that restore the class proportions."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    labelled = texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    labelled = labelled.join(
        aggregate_by_key(valid_labels, "doc_id", F.avg("toxic").alias("toxic")),
        "doc_id",
    )
    deduplicated = labelled.groupBy("digest", "size").agg(
        (F.avg("toxic") >= 0.5).alias("is_toxic")
    )
    with cached(deduplicated):
        class_counts = dict(deduplicated.groupBy("is_toxic").count().collect())
        candidates = collect_small(
            top_rows_per_group(deduplicated, ["is_toxic"], ["digest"], max_texts),
            "texts",
            2 * max_texts,
        )

    selected = []
    n_selected = Counter()
    remaining_bytes = {True: max_bytes, False: max_bytes}
    for digest, size, is_toxic, _ in sorted(candidates):
        if size <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= size
            n_selected[is_toxic] += 1
            selected.append((digest, is_toxic, n_selected[is_toxic] % _N_FOLDS))
    sample_keys = F.broadcast(
        create_local_frame(
            docs.sparkSession, selected, "digest long, is_toxic boolean, fold int"
        )
    )
    sample = stage(
        texts.join(sample_keys, "digest").drop("doc_id").distinct(), "toxicity-sample"
    )
    return sample, {
        label: class_counts[label] / sum(class_counts.values()) * len(selected) / n
        for label, n in n_selected.items()
    }


def _train_dictionaries(sample: DataFrame) -> list[dict[int, Dictionaries]]:
    """Train dictionaries for each hyperparameter setting, keyed by held-out fold. Each class runs in one task."""

    def train_class(rows: pa.Table) -> pa.Table:
        rows, is_toxic = rows.sort_by("digest"), rows["is_toxic"][0].as_py()
        phrases = _PhraseStats(rows["text"].combine_chunks(), rows["fold"].to_numpy())
        n_bytes, min_contexts_grid = (
            (_TOXIC_BYTES, _MIN_CONTEXTS) if is_toxic else (_ORDINARY_BYTES, [1])
        )
        trials = product(min_contexts_grid, [_NO_FOLD, *range(_N_FOLDS)])
        columns = zip(
            *[
                (is_toxic, *trial, phrases.dictionary(n_bytes, *trial))
                for trial in trials
            ]
        )
        return pa.table(
            list(map(list, columns)), ["is_toxic", "min_contexts", "fold", "content"]
        )

    schema = "is_toxic boolean, min_contexts long, fold long, content binary"
    rows = collect_small(
        sample.groupBy("is_toxic").applyInArrow(train_class, schema), "dictionaries"
    )
    ordinary = {
        fold: bytes(content) for is_toxic, _, fold, content in rows if not is_toxic
    }
    toxic = {
        (min_contexts, fold): bytes(content)
        for is_toxic, min_contexts, fold, content in rows
        if is_toxic
    }
    return [
        {
            fold: Dictionaries(toxic[min_contexts, fold], ordinary[fold], toxic_last)
            for fold in ordinary
        }
        for min_contexts, toxic_last in product(_MIN_CONTEXTS, (True, False))
    ]


def _count_out_of_fold_hits(
    sample: DataFrame, trials: list[dict[int, Dictionaries]]
) -> pa.Table:
    """Compute `hits` and `n_windows` for each `trial` and text, using dictionaries trained on the other folds."""

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, fold in (
            (batch, fold) for batch in batches for fold in range(_N_FOLDS)
        ):
            rows = batch.filter(pc.equal(batch["fold"], fold))
            get_hits = cache(partial(Dictionaries.hits, texts=rows["text"]))
            for trial, dictionaries_by_fold in enumerate(trials):
                hits, n_windows = get_hits(dictionaries_by_fold[fold])
                columns = {
                    "digest": rows["digest"],
                    "is_toxic": rows["is_toxic"],
                    "n_windows": n_windows,
                }
                yield pa.record_batch(
                    columns
                    | {
                        "hits": matrix_to_lists(hits),
                        "trial": np.full(len(rows), trial),
                    }
                )

    schema = "digest long, is_toxic boolean, n_windows double, hits array<double>, trial long"
    return (
        ensure_parallelism(sample)
        .mapInArrow(count_hits, schema)
        .toArrow()
        .sort_by("digest")
    )


def _words(texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
    """Yield each chunk's row slice, lowercased words (runs of letters) and word count per row."""
    for rows in iter_chunk_slices(byte_lengths(texts), MAX_CHUNK_BYTES):
        chunk = Ragged.from_binary(pc.utf8_lower(texts[rows]))
        is_letter = (chunk.values - np.uint8(ord("a")) < 26) | (chunk.values >= 0x80)
        is_boundary = np.diff(is_letter, prepend=False, append=False)
        is_boundary[chunk.offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        run_indices, offsets_in_run, lengths = cut(
            np.diff(run_offsets) * is_letter[run_offsets[:-1]], MAX_WORD_BYTES
        )
        n_words = np.diff(
            np.searchsorted(run_offsets[run_indices] + offsets_in_run, chunk.offsets)
        )
        yield rows, Ragged(
            chunk.values[is_letter], lengths_to_offsets(lengths)
        ).to_binary(), n_words


def _join_padded_words(words: pa.Array, lengths: np.ndarray, suffix: bytes) -> pa.Array:
    """Join consecutive groups of `lengths` words, with a space around each word and `suffix` after each group."""
    phrases = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), words),
        b" ",
    )
    return pc.binary_join_element_wise(b"", phrases, suffix, b" ")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content + _ZERO_PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _hit_ratio_features(
    hits: np.ndarray, n_windows: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Return an intercept and log ratios of observed to expected hits, which generalize to much longer texts."""
    log_ratios = [
        np.log1p(hits) - np.log1p(np.outer(n_windows, class_rates))
        for class_rates in rates
    ]
    return np.column_stack([np.ones(len(hits)), *log_ratios])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression with Newton's method and return its loss and coefficients."""
    coefs = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefs)
        gradient = features.T @ (sample_weights * (is_toxic - scores)) - ridge @ coefs
        coefs += np.linalg.solve(
            features.T * (sample_weights * scores * (1 - scores)) @ features + ridge,
            gradient,
        )
    margins = np.where(is_toxic, 1, -1) * (features @ coefs)
    return float(
        sample_weights @ np.logaddexp(0, -margins) + coefs @ ridge @ coefs / 2
    ), tuple(coefs.tolist())
