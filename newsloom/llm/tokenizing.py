"""Token ids of whole texts, at the price of tokenising each distinct word of a task once.

Subword tokenizers first split a text into words and never merge across them. A text is therefore
cut where a word must end, the distinct cuts are tokenised, and their ids are copied into place.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from newsloom.llm.batches import split_batches_by_size, gathered
from newsloom.llm.ragged import Ragged, lengths_to_offsets
from newsloom.models.tokens import load_tokenizer, tokenizer_path
from newsloom.plans.sizing import input_bytes

ID_TYPE = np.dtype("<u4")

# A task looks up this much text at a time, and remembers words until they fill this much.
_SPAN_BYTES, _REMEMBERED_BYTES = 8 << 20, 16 << 20
_TASK_INPUT_BYTES = 128 << 20
_WORDS_PER_CALL = 128
_SEPARATOR = " ~"
# Every kind of place where `split_words` cuts or must not cut.
_PROBE_TEXT = (
    "It's  one,two.\n\nThree \t(4.5),\r\n e\u0301té.\xa0x\u2003 y\xa0\nend... "
)

WordEncoder = Callable[[pa.StringArray], Ragged]


def coalesce_small_partitions(texts: DataFrame) -> DataFrame:
    """Merge small splits while all cores stay busy: the more text a task sees, the fewer of its words are new."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(max(cores, input_bytes(texts) // _TASK_INPUT_BYTES))


def mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes where white space follows other text, or a full stop or comma follows an ASCII letter."""
    is_space = (data == ord(" ")) | (data - np.uint8(9) < 5)
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_stop = (data == ord(".")) | (data == ord(","))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (is_space[1:] & (data[:-1] > ord(" "))) | (
        is_stop[1:] & is_letter[:-1]
    )
    # The character before may be white space too if its UTF-8 form begins with C2 or E1 to E3.
    starts[2:-1] &= data[:-2] != 0xC2
    starts[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    return starts


def split_words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, with the white space before them, and the offsets of each text's words."""
    starts = mark_word_starts(texts.values)
    starts[texts.offsets] = True
    bounds = np.flatnonzero(starts)
    return Ragged(texts.values, bounds).to_binary().view(pa.string()), np.searchsorted(
        bounds, texts.offsets
    )


def encode_by_words(
    batches: Iterable[pa.RecordBatch], encode_words: WordEncoder
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Small batches, each with the ids of its `text` column. `encode_words` gets new words in sorted order."""
    memory = _WordCache(encode_words)
    for held in gathered(split_batches_by_size(batches, "text"), _SPAN_BYTES):
        words, offsets = zip(
            *(split_words(Ragged.from_binary(batch["text"])) for batch in held)
        )
        words = (
            pa.chunked_array([pa.array([""]), *words])
            .dictionary_encode()
            .combine_chunks()
        )
        ids = memory.ids_of(words.dictionary)
        codes = np.split(
            words.indices.to_numpy()[1:], np.cumsum([bounds[-1] for bounds in offsets])
        )
        for batch, own_codes, bounds in zip(held, codes, offsets):
            own = ids.take(own_codes)
            yield batch, Ragged(own.values, own.offsets[bounds])


class _WordCache:
    """The ids of the words that a task met first, which are the common ones, up to a fixed size."""

    def __init__(self, encode_words: WordEncoder):
        self._encode_words = encode_words
        self._words = pa.array([""])
        self._ids = encode_words(self._words)

    def ids_of(self, distinct: pa.StringArray) -> Ragged:
        places = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        rows = np.full(len(distinct), -1)
        rows[places[places >= 0]] = np.flatnonzero(places >= 0)
        new, ids = np.flatnonzero(rows < 0), self._ids
        if len(new):
            new = new[pc.sort_indices(distinct.take(new)).to_numpy()]
            rows[new] = len(ids) + np.arange(len(new))
            ids = Ragged.concat([ids, self._encode_words(distinct.take(new))])
            if self._words.nbytes < _REMEMBERED_BYTES:
                self._words, self._ids = (
                    pa.concat_arrays([self._words, distinct.take(new)]),
                    ids,
                )
        pa.default_memory_pool().release_unused()
        return ids.take(rows)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A `tokenizers` vocabulary and the id that closes every document.

    No other special token is added, and their names in a text count as ordinary text.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, file: str, end_id: int) -> "DocumentTokenizer":
        """Read a tokenizer's JSON file, which then travels with the tasks."""
        return cls(tokenizer_path(file).read_text(encoding="utf-8"), end_id)

    def n_ids(self) -> int:
        """One more than the largest id that can occur."""
        return max(self.end_id, *self._load().get_vocab().values()) + 1

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Inside a task: small batches, each with the ids of its `text` column."""
        tokenizer = self._load()
        if _preserves_word_boundaries(tokenizer):
            encoded = encode_by_words(
                batches, lambda words: _encode_words(tokenizer, words)
            )
        else:
            encoded = (
                (batch, _encode_each(tokenizer, batch["text"]))
                for batch in split_batches_by_size(batches, "text")
            )
        for batch, ids in encoded:
            yield batch, Ragged(
                np.insert(ids.values, ids.offsets[1:], self.end_id),
                lengths_to_offsets(ids.lengths + 1),
            )

    def _load(self) -> Tokenizer:
        tokenizer = load_tokenizer(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer itself parts a text wherever `split_words` does, and with the same ids."""
    probe = pa.array([_PROBE_TEXT])
    words, _ = split_words(Ragged.from_binary(probe))
    whole = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    parts = _encode_each(tokenizer, words)
    if whole.ids != parts.values.tolist():
        return False
    return all(
        whole.word_ids[at - 1] != whole.word_ids[at]
        for at in parts.offsets
        if 0 < at < len(whole.ids)
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.StringArray) -> Ragged:
    return Ragged.from_rows(
        [
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ],
        ID_TYPE,
    )


def _encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> Ragged:
    """Words that stay apart when strung together share calls, which halves the tokenizer's time."""
    can_join = pc.match_substring_regex(words, r"^[ \n][\pL\pN\pP\pS]+$").to_numpy(
        zero_copy_only=False
    )
    joinable = words.filter(can_join)
    parts = [_encode_each(tokenizer, words.filter(~can_join))]
    parts += (
        _encode_joined(tokenizer, joinable[at : at + _WORDS_PER_CALL])
        for at in range(0, len(joinable), _WORDS_PER_CALL)
    )
    return Ragged.concat(parts).take(np.argsort(np.argsort(can_join, kind="stable")))


def _encode_joined(tokenizer: Tokenizer, words: pa.StringArray) -> Ragged:
    """A rare word between the others shows where they end; offsets would cost as much again as the ids."""
    text = _SEPARATOR.join([_SEPARATOR, *words.to_numpy(zero_copy_only=False), ""])
    ids = np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )
    (marks,) = (ids == ids[:1]).nonzero()
    if len(marks) != len(words) + 2 or marks[1] != 1:
        return _encode_each(tokenizer, words)
    return Ragged(ids[ids != ids[0]], marks[1:] - np.arange(1, len(marks)))
