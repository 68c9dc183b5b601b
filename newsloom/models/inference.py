"""Batch inference with a caller-supplied model."""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import PurePosixPath

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from newsloom.functions.keywords import DEFAULT_LANGUAGE, KeywordCounter, TopicKeywords
from newsloom.functions.labels import N_CLASSES
from newsloom.functions.scores import argmax, softmax
from newsloom.functions.text import or_empty
from newsloom.models.tokens import MAX_LENGTH, load_tokenizer
from newsloom.sources import files
from newsloom.sources.lookups import Taxonomy

# Maps a batch of texts to a logits matrix with one row per text.
Scorer = Callable[[Sequence[str]], np.ndarray]

_ENCODING_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def score_texts(
    frame: DataFrame,
    text: Column | str,
    load_scorer: Callable[[], Scorer],
    taxonomy: Taxonomy,
    *,
    n_classes: int = N_CLASSES,
    batch_size: int = 1024,
) -> DataFrame:
    """Add `predicted_label_id`, `predicted_label_name` and the softmax `confidence`.

    `load_scorer` runs once per Python worker, so a large model is loaded there rather than serialised by the driver.
    """

    def load_validating_scorer() -> Scorer:
        scorer = load_scorer()
        return lambda texts: validate_logits(
            scorer(texts.reshape(-1).tolist()), len(texts), n_classes
        )

    score_udf = predict_batch_udf(
        load_validating_scorer,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
    )
    label = argmax(F.col("_logits"))
    prediction_columns = {
        "predicted_label_id": label,
        "predicted_label_name": taxonomy.name_of(label),
        "confidence": F.array_max(softmax(F.col("_logits"))),
    }
    return (
        frame.withColumn("_logits", score_udf(or_empty(text)))
        .withColumns(prediction_columns)
        .drop("_logits")
    )


def validate_logits(
    scorer_output: np.ndarray, n_texts: int, n_classes: int
) -> np.ndarray:
    """Cast a scorer's output to doubles, raising `ValueError` unless its shape is `(n_texts, n_classes)`."""
    logits = np.asarray(scorer_output, np.float64)
    if logits.shape != (n_texts, n_classes):
        raise ValueError(
            f"The scorer must give {n_classes} logits per text, not shape {logits.shape}"
        )
    return logits


def keyword_scorer(
    taxonomy: Taxonomy, n_classes: int = N_CLASSES
) -> Callable[[], Scorer]:
    """Return a loader for a baseline scorer that uses each topic's English keyword match count as its logit."""
    return partial(
        _load_keyword_scorer, taxonomy.keywords_in(DEFAULT_LANGUAGE, range(n_classes))
    )


def _load_keyword_scorer(keywords: TopicKeywords) -> Scorer:
    count_keywords = KeywordCounter(keywords)
    return lambda texts: count_keywords([text.lower() for text in texts])


def onnx_model(
    spark: SparkSession, model_file: str
) -> Callable[[], Callable[..., np.ndarray]]:
    """Return a loader for an ONNX model. The loaded function takes named integer inputs and ignores unused ones."""
    spark.sparkContext.addFile(model_file)
    model_name = PurePosixPath(model_file).name

    def load() -> Callable[..., np.ndarray]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(SparkFiles.get(model_name), options)
        input_names = [model_input.name for model_input in session.get_inputs()]
        return lambda **inputs: session.run(
            None, {name: np.array(inputs[name], np.int64) for name in input_names}
        )[0]

    return load


def onnx_scorer(
    spark: SparkSession,
    model_file: str,
    tokenizer_file: str,
    max_length: int = MAX_LENGTH,
) -> Callable[[], Scorer]:
    """Return a loader for a text classifier exported to ONNX, such as a fine-tuned transformer.

    The model takes `input_ids` and, optionally, `attention_mask` and `token_type_ids`; its first
    output must be the logits. The tokenizer adds its own special tokens.
    """
    load_model = onnx_model(spark, model_file)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_file)
    )

    def load() -> Scorer:
        run_model = load_model()
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        tokenizer.enable_truncation(max_length)
        tokenizer.enable_padding(**{**(tokenizer.padding or {}), "length": None})

        def score(texts: Sequence[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch(texts)
            return run_model(
                **{
                    name: [getattr(enc, attr) for enc in encodings]
                    for name, attr in _ENCODING_FIELDS.items()
                }
            )

        return score

    return load
