"""Count how many of each topic's keywords occur in a text.

A single Aho-Corasick scan matches the keywords of all topics, so the cost scales with text length.
A `contains` check per keyword would scale with the size of the lexicon.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.arrow import matrix_to_lists, iter_chunk_slices

DEFAULT_LANGUAGE = "en"

TopicKeywords = Sequence[Sequence[str]]


def _is_word_character(text: str, index: int) -> bool:
    return 0 <= index < len(text) and (text[index].isalnum() or text[index] == "_")


class KeywordCounter:
    """Counts the keywords found in a text per topic. A keyword listed twice is counted twice."""

    def __init__(self, keywords: TopicKeywords, whole_words: bool = False):
        self._n_topics = len(keywords)
        self._whole_words = whole_words
        self._topics_of = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for topic, topic_keywords in enumerate(keywords):
            for keyword in topic_keywords:
                self._topics_of[keyword].append(topic)
                self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return a count matrix with one row per text and one column per topic."""
        flat_indices = [
            row * self._n_topics + topic
            for row, text in enumerate(texts if self._topics_of else ())
            for keyword in self._entries_in(text)
            for topic in self._topics_of[keyword]
        ]
        counts = np.bincount(
            np.array(flat_indices, np.int64), minlength=len(texts) * self._n_topics
        )
        return counts.reshape(len(texts), self._n_topics)

    def _entries_in(self, text: str) -> Iterable[str]:
        matches = self._automaton.iter(text)
        if not self._whole_words:
            return {keyword for _, keyword in matches}
        return {
            keyword
            for end, keyword in matches
            if not (
                _is_word_character(text, end - len(keyword))
                or _is_word_character(text, end + 1)
            )
        }


def keyword_counts(
    text: Column,
    language: Column,
    lexicon: Mapping[str, TopicKeywords],
    whole_words: bool = False,
) -> Column:
    """Return an array with the number of matched keywords per topic. `text` must not be null.

    `lexicon` maps each language to its per-topic keyword lists. Null and unknown languages fall back to
    `DEFAULT_LANGUAGE`.
    """
    languages = list(lexicon)
    n_topics = len(lexicon[DEFAULT_LANGUAGE])

    @F.arrow_udf("array<int>")
    def count_keywords(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counters = [KeywordCounter(lexicon[code], whole_words) for code in languages]
        chunks = (
            (texts[row_slice], codes[row_slice])
            for texts, codes in batches
            for row_slice in iter_chunk_slices(texts)
        )
        for text_chunk, language_chunk in chunks:
            texts = text_chunk.to_numpy(zero_copy_only=False)
            matched_indices = pc.index_in(
                language_chunk, pa.array(languages, language_chunk.type)
            )
            language_indices = matched_indices.fill_null(
                languages.index(DEFAULT_LANGUAGE)
            ).to_numpy()
            counts = np.zeros((len(texts), n_topics), np.int32)
            for index in np.unique(language_indices):
                mask = language_indices == index
                counts[mask] = counters[index](texts[mask])
            yield matrix_to_lists(counts)

    # The counts are deterministic; the flag only stops Catalyst from re-evaluating the UDF in a filter.
    return count_keywords.asNondeterministic()(text, language)
