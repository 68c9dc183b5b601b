"""Sliding-window classification of texts that may exceed a model's maximum sequence length.

A text's subword ids are split into overlapping windows, so no phrase shorter than the overlap is lost
at a boundary. Each window is a separate row, which keeps inference batches balanced regardless of text
length. Logits are averaged per text, and only the partial aggregates are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.arrow import matrix_to_lists
from newsloom.functions.keywords import DEFAULT_LANGUAGE, KeywordCounter, TopicKeywords
from newsloom.functions.labels import N_CLASSES
from newsloom.functions.scores import argmax, softmax
from newsloom.models.inference import validate_logits, onnx_model
from newsloom.models.tokens import (
    MAX_LENGTH,
    special_token_ids,
    load_full_text_tokenizer,
)
from newsloom.sources import files
from newsloom.sources.lookups import Taxonomy

# Maps a batch of windows (arrays of subword ids without special tokens) to one row of logits per window.
WindowScorer = Callable[[Sequence[np.ndarray]], np.ndarray]

# For keyword matching, each token id is encoded as a character at this offset, above the surrogate range.
_ID_CODE_POINT_OFFSET = 0x10000


@dataclass(frozen=True)
class WindowConfig:
    """Window length and overlap between consecutive windows, both in tokens."""

    window_length: int = MAX_LENGTH - 2
    overlap: int = 128

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window_length:
            raise InvalidInputError(
                "The overlap must be at least 0 and less than the window length"
            )

    def cut(self, df: DataFrame, ids: Column, id_col: str = "row_id") -> DataFrame:
        """Explode each text into one row per zero-based `window`, with its `window_ids` and the text's `n_tokens`.

        Windowing stops at the first window that reaches the end. A text with no tokens produces one empty window.
        """
        length = self.window_length
        stride = self.window_length - self.overlap
        last_index = F.greatest(
            F.ceil((F.size("_ids") - length) / stride), F.lit(0)
        ).cast("int")
        windows = F.transform(
            F.sequence(F.lit(0), last_index),
            lambda i: F.slice("_ids", i * stride + 1, length),
        )
        return df.select(id_col, ids.alias("_ids")).select(
            id_col,
            F.size("_ids").alias("n_tokens"),
            F.posexplode_outer(windows).alias("window", "window_ids"),
        )


def score_windows(
    windows: DataFrame,
    load_scorer: Callable[[], WindowScorer],
    n_classes: int = N_CLASSES,
    batch_size: int = 256,
) -> DataFrame:
    """Replace `window_ids` with `logits`. `load_scorer` runs once per task, so the model is not serialized."""

    @F.arrow_udf("array<double>")
    def predict_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = load_scorer()
        for batch in batches:
            ids = np.split(
                batch.flatten().to_numpy(), np.cumsum(batch.value_lengths().to_numpy())
            )[:-1]
            chunks = (
                ids[start : start + batch_size]
                for start in range(0, len(ids), batch_size)
            )
            logits = [
                validate_logits(scorer(chunk), len(chunk), n_classes)
                for chunk in chunks
            ]
            yield matrix_to_lists(np.vstack([np.zeros((0, n_classes)), *logits]))

    return windows.withColumn("logits", predict_logits("window_ids")).drop("window_ids")


def pool_windows(
    scored: DataFrame, n_classes: int = N_CLASSES, id_col: str = "row_id"
) -> DataFrame:
    """Mean-pool window `logits` per text, adding `n_windows`, `predicted_label_id` and softmax `confidence`.

    `first_window_label_id` is the prediction the model would make if the text were truncated to one window.
    """
    logits = F.col("logits")
    pooled = scored.groupBy(id_col, "n_tokens").agg(
        F.count("*").cast("int").alias("n_windows"),
        F.array(*[F.avg(logits[label]) for label in range(n_classes)]).alias("logits"),
        F.max(F.when(F.col("window") == 0, argmax(logits))).alias(
            "first_window_label_id"
        ),
    )
    return pooled.withColumns(
        {
            "predicted_label_id": argmax(logits),
            "confidence": F.array_max(softmax(logits)),
        }
    )


def keyword_window_scorer(
    spark: SparkSession,
    taxonomy: Taxonomy,
    tokenizer_file: str,
    n_classes: int = N_CLASSES,
) -> Callable[[], WindowScorer]:
    """Return a loader for a baseline scorer whose logits count each topic's tokenized English keywords in a window."""
    tokenizer = load_full_text_tokenizer(files.read_text(spark, tokenizer_file))
    encoded_keywords = [
        [
            _ids_to_chars(enc.ids)
            for enc in tokenizer.encode_batch(list(keywords), add_special_tokens=False)
            if enc.ids
        ]
        for keywords in taxonomy.keywords_in(DEFAULT_LANGUAGE, range(n_classes))
    ]
    return partial(_load_keyword_scorer, encoded_keywords)


def _load_keyword_scorer(keywords: TopicKeywords) -> WindowScorer:
    count_keywords = KeywordCounter(keywords)
    return lambda windows: count_keywords(list(map(_ids_to_chars, windows)))


def _ids_to_chars(ids: Sequence[int] | np.ndarray) -> str:
    return (
        (np.asarray(ids, "<i4") + _ID_CODE_POINT_OFFSET).tobytes().decode("utf-32-le")
    )


def onnx_window_scorer(
    spark: SparkSession, model_file: str, tokenizer_file: str
) -> Callable[[], WindowScorer]:
    """Return a loader for an ONNX classifier (see `onnx_scorer`) that wraps each window in special tokens."""
    load_model = onnx_model(spark, model_file)
    tokenizer_json = files.read_text(spark, tokenizer_file)
    prefix_ids, suffix_ids, pad_id = special_token_ids(tokenizer_json)

    def load_scorer() -> WindowScorer:
        run_model = load_model()

        def score(windows: Sequence[np.ndarray]) -> np.ndarray:
            lengths = np.array(
                [len(prefix_ids) + len(ids) + len(suffix_ids) for ids in windows]
            )
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.full(mask.shape, pad_id)
            ids[mask] = np.concatenate(
                [
                    part
                    for window in windows
                    for part in (prefix_ids, window, suffix_ids)
                ]
            )
            return run_model(
                input_ids=ids, attention_mask=mask, token_type_ids=np.zeros_like(ids)
            )

        return score

    return load_scorer
