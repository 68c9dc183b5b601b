"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. Each prefix of a text therefore has one valid last token, which
depends only on shorter prefixes. The table of last tokens is built byte by byte and backtracked to
recover the encoding. After an edit, all entries before the edit position remain valid.
"""

import base64
import math
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.llm.batches import MAX_CHUNK_BYTES, byte_lengths
from newsloom.llm.corpus import select_texts
from newsloom.llm.ragged import Ragged, iter_chunk_slices
from newsloom.llm.tokenizing import (
    encode_by_words,
    coalesce_small_partitions,
    mark_word_starts,
)
from newsloom.models.tokens import tokenizer_path

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace are encoded separately.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""

_PAIR_CACHE_SIZE = 1 << 17

Ranks = Mapping[bytes, int]


def load_ranks(filename: str) -> dict[bytes, int]:
    """Load a BPE rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = map(
        bytes.split, filter(None, tokenizer_path(filename).read_bytes().splitlines())
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidInputError(f"{filename} does not have a token for every byte")
    return ranks


class PrefixTable:
    """Incrementally updated table of the last token of every prefix of a pre-tokenized piece."""

    def __init__(self, ranks: Ranks):
        self.piece = b""
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        # Indexed by prefix length: the last token and its start offset.
        self._last: list[int | None] = [None]
        self._starts = [0]
        self._merges = cache(self._trace_merges)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def append(self, suffix: bytes) -> None:
        """Append bytes to the piece without recomputing existing entries."""
        piece = self.piece = self.piece + suffix
        last_tokens = self._last
        starts = self._starts
        get_rank = self._ranks.get
        is_valid_pair = self._may_follow
        for end in range(len(last_tokens), len(piece) + 1):
            # Try the likeliest candidates first: extend the previous token, then go from shortest to longest.
            start, fallback_start = starts[-1], end
            while (token := get_rank(piece[start:end])) is None or not is_valid_pair(
                last_tokens[start], token
            ):
                start = fallback_start = fallback_start - 1
            last_tokens.append(token)
            starts.append(start)

    def rewrite(self, piece: bytes) -> None:
        """Rebuild the table for a new piece, reusing the entries for the common prefix."""
        prefix_len = 0
        for old, new in zip(self.piece, piece):
            if old != new:
                break
            prefix_len += 1
        del self._last[prefix_len + 1 :], self._starts[prefix_len + 1 :]
        self.piece = piece[:prefix_len]
        self.append(piece[prefix_len:])

    def ids(self) -> list[int]:
        """Return the piece's token ids. A piece in the vocabulary is one token, even if no merges produce it."""
        if self.piece in self._ranks:
            return [self._ranks[self.piece]]
        ids, end = [], len(self.piece)
        while end:
            ids.append(self._last[end])
            end = self._starts[end]
        return ids[::-1]

    def _trace_merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Run BPE on a token's bytes and return (next merge rank, first part, last part) for each step."""
        parts = [bytes([byte]) for byte in self._tokens[token]]
        steps = []
        while True:
            candidates = (
                (self._ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            rank, pos = min(candidates, default=(math.inf, 0))
            steps.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return steps
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Check that merges can produce `right` and that no merge across its boundary with `left` takes priority."""
        right_steps = self._merges(right)
        if right_steps[-1][1] != self._tokens[right]:
            return False
        if left is None:
            return True
        left_steps, i, j = self._merges(left), 0, 0
        while True:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(left_edge + right_edge, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


def encode_documents(
    docs: DataFrame, ranks: Ranks, with_decoded: bool = False
) -> DataFrame:
    """Encode each row as `doc_id, ids`. If `with_decoded` is set, add the round-tripped bytes as `decoded`.

    Null or empty text yields no ids, and runtime is linear in the text length. Rows are encoded independently
    of their id, so duplicates are preserved. Other columns are ignored, and empty input yields empty output.
    """
    pattern = _expand_split_pattern()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _build_text_encoder(ranks, pattern)
        token_table = _build_token_table(ranks)

        def encode_words(words: pa.StringArray) -> Ragged:
            # The words are sorted, so consecutive words tend to share a prefix.
            chunks = (
                words[rows].to_pylist()
                for rows in iter_chunk_slices(
                    byte_lengths(words), MAX_CHUNK_BYTES // 16
                )
            )
            return Ragged.concat(
                [
                    Ragged.from_rows(list(map(encode_text, chunk)), np.int32)
                    for chunk in chunks
                ]
            )

        for batch, ids in encode_by_words(batches, encode_words):
            decoded = (
                {"decoded": _decode(token_table, ids).to_binary()}
                if with_decoded
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_lists()} | decoded
            )

    schema = "doc_id long, ids array<int>" + ", decoded binary" * with_decoded
    return coalesce_small_partitions(select_texts(docs)).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `doc_id, ids` rows to `doc_id, decoded`. A null list is treated as empty; an unknown id fails the job."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_table = _build_token_table(ranks)
        for batch in batches:
            for rows in iter_chunk_slices(
                Ragged.from_lists(batch["ids"]).lengths, MAX_CHUNK_BYTES // 4
            ):
                decoded = _decode(token_table, Ragged.from_lists(batch["ids"][rows]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "decoded": decoded.to_binary()}
                )

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )


def apply_edits(edits: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the byte range `[start, end)` of each encoded text with `replacement` and return `doc_id, ids`.

    Only the affected words are re-encoded. A null `start` or `end` means the end of the text, so two nulls
    append, and a null replacement deletes the range. An edit that splits a UTF-8 character fails the job.
    """
    pattern = _expand_split_pattern()

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _build_text_encoder(ranks, pattern)
        token_table = _build_token_table(ranks)

        def apply_edit(
            ids: np.ndarray, start: int | None, end: int | None, replacement: str | None
        ) -> np.ndarray:
            text = _look_up_tokens(token_table, ids)
            size = len(text.values)
            start, end, _ = slice(size if start is None else start, end).indices(size)
            end = max(start, end)
            # A word boundary depends on its own byte and the previous three, so all must lie outside the edit.
            bounds = np.flatnonzero(mark_word_starts(text.values))
            low = bounds[bounds < start].max(initial=0)
            high = bounds[bounds >= end + 3].min(initial=size)
            prefix = text.values[low:start].tobytes().decode()
            suffix = text.values[end:high].tobytes().decode()
            token_start, token_end = np.searchsorted(text.offsets, [low, high])
            new_ids = np.array(
                encode_text(prefix + (replacement or "") + suffix), np.int32
            )
            return np.concatenate([ids[:token_start], new_ids, ids[token_end:]])

        for batch in batches:
            changes = zip(
                Ragged.from_lists(batch["ids"]),
                *(column.to_pylist() for column in batch.columns[2:]),
            )
            ids = pa.array(
                [apply_edit(*change) for change in changes], pa.list_(pa.int32())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    input_df = edits.select(
        F.col("doc_id").cast("long"), "ids", "start", "end", "replacement"
    )
    return input_df.mapInArrow(edit_batches, "doc_id long, ids array<int>")


def _expand_split_pattern() -> str:
    return re.sub(
        r"\\p\{[LN]\}|\\s", lambda name: _character_ranges(name[0]), _SPLIT_PATTERN
    )


@cache
def _character_ranges(name: str) -> str:
    """Return tiktoken's ranges for a character class; Python and its regex packages use different Unicode versions."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        name, pat_str=f"{name}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    code_points = np.array(
        list(map(ord, bytes(matcher.encode_ordinary(all_chars)).decode()))
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _build_text_encoder(ranks: Ranks, pattern: str) -> Callable[[str], list[int]]:
    prefix_table = PrefixTable(ranks)
    pretokenize = re.compile(pattern).findall

    def encode(text: str) -> list[int]:
        ids = []
        for piece in map(str.encode, pretokenize(text)):
            # Emit in-vocabulary pieces directly, preserving the table's entries for the next similar word.
            if piece in ranks:
                ids.append(ranks[piece])
            else:
                prefix_table.rewrite(piece)
                ids += prefix_table.ids()
        return ids

    return encode


def _build_token_table(ranks: Ranks) -> Ragged:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return Ragged.from_rows(
        [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)], np.uint8
    )


def _look_up_tokens(token_table: Ragged, ids: np.ndarray) -> Ragged:
    if (
        np.all((ids >= 0) & (ids < len(token_table)))
        and (tokens := token_table.take(ids)).lengths.all()
    ):
        return tokens
    raise InvalidInputError("Some ids are null or not in the vocabulary")


def _decode(token_table: Ragged, ids: Ragged) -> Ragged:
    tokens = _look_up_tokens(token_table, ids.values)
    return Ragged(tokens.values, tokens.offsets[ids.offsets])
