"""Subword tokenization for text encoders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsloom.errors import MissingInputError
from newsloom.functions.text import or_empty
from newsloom.sources import files

MAX_LENGTH = 512


def tokenizer_path(file: str) -> Path:
    """Resolve a vocabulary file to an absolute path, falling back to the `TOKENIZER_DIR` directory."""
    for path in (Path(file), Path(os.environ.get("TOKENIZER_DIR", ""), file)):
        if path.is_file():
            return path.absolute()
    raise MissingInputError(
        f"There is no vocabulary file {file}; give its path or set TOKENIZER_DIR"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a single-threaded tokenizer for use in a task. Special tokens in the input are treated as plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def load_full_text_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Like `load_tokenizer`, but with padding and truncation disabled."""
    tokenizer = load_tokenizer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def special_token_ids(tokenizer_json: str) -> tuple[list[int], list[int], int]:
    """Return the tokenizer's prefix token ids, suffix token ids and padding token id."""
    encoding = load_full_text_tokenizer(tokenizer_json).encode("a")
    text_positions = [
        i
        for i, sequence_id in enumerate(encoding.sequence_ids)
        if sequence_id is not None
    ]
    padding = Tokenizer.from_str(tokenizer_json).padding or {}
    return (
        encoding.ids[: text_positions[0]],
        encoding.ids[text_positions[-1] + 1 :],
        padding.get("pad_id", 0),
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    words = pc.split_pattern(texts, " ")
    dict_encoded = words.flatten().dictionary_encode()
    ids = _encode(tokenizer, dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def subword_ids(
    spark: SparkSession, text: Column | str, tokenizer_file: str, by_word: bool = False
) -> Column:
    """Tokenize text into subword ids using a `tokenizers` JSON file, without truncation.

    `by_word` encodes each distinct word in a batch only once. This is several times faster, and produces
    the same ids if the tokenizer drops whitespace and never merges across it.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_file)
    )

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_full_text_tokenizer(tokenizer_broadcast.value)
        for texts in batches:
            yield (
                _encode_by_word(tokenizer, texts)
                if by_word
                else _encode(tokenizer, texts)
            )

    return tokenize(or_empty(text))


def exceeds_length(
    spark: SparkSession, text: Column | str, tokenizer_file: str, max_length: int
) -> Column:
    """Check whether a text's token count, including special tokens, exceeds `max_length`."""
    n_special = Tokenizer.from_str(
        files.read_text(spark, tokenizer_file)
    ).num_special_tokens_to_add(False)
    return F.size(subword_ids(spark, text, tokenizer_file)) + n_special > max_length


def encode_tokens(
    df: DataFrame,
    text: Column | str,
    tokenizer_file: str,
    *,
    start_id: int,
    end_id: int,
    pad_id: int = 0,
    max_length: int = MAX_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Add fixed-length `input_ids` and `attention_mask` columns for an encoder, plus the unpadded `n_tokens`.

    Padding is applied in the JVM, so only unpadded ids are transferred from Python.
    """
    truncated_ids = F.slice(
        subword_ids(df.sparkSession, text, tokenizer_file, by_word), 1, max_length - 2
    )
    ids = F.col("input_ids")
    n_tokens = F.size(ids)

    def pad(values: Column, pad_value: int) -> Column:
        return F.concat(values, F.array_repeat(F.lit(pad_value), max_length - n_tokens))

    return df.withColumn(
        "input_ids", F.concat(F.lit([start_id]), truncated_ids, F.lit([end_id]))
    ).withColumns(
        {
            "input_ids": pad(ids, pad_id),
            "attention_mask": pad(F.array_repeat(F.lit(1), n_tokens), 0),
            "n_tokens": n_tokens,
        }
    )
