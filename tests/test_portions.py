"""Test that tasks process batches in chunks, so peak memory does not scale with batch size."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from newsloom.functions.arrow import iter_chunk_slices
from newsloom.functions.keywords import keyword_counts
from newsloom.functions.text import strip_accents, unescape_html
from newsloom.models.features import Vectorizer, Vocabulary
from newsloom.sources.feeds import parse_feed_entries
from newsloom.sources.schemas import SCHEMAS
from tests.helpers import measure_peak_memory, table, collect_tuples

N_TEXTS, MEGABYTE = 2_000, 2**20


@pytest.fixture(scope="module")
def texts(spark):
    """Return a DataFrame holding about 6 MB of text in a single batch."""
    text = F.repeat(
        F.when(F.col("id") % 2 == 0, "petroleums ").otherwise("parliament "), 300
    )
    return spark.range(N_TEXTS, numPartitions=1).select("id", text.alias("text"))


@pytest.fixture
def vocabulary():
    return Vocabulary(
        make_size_limited_vectorizer(MEGABYTE),
        ["petroleums", "parliament"],
        [1_000, 1_000],
        N_TEXTS,
    )


def capture_arrow_function(build):
    """Return the first function that `build` wraps as an Arrow UDF."""
    arrow_udf, captured = F.arrow_udf, []
    with patch.object(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured.append(func)
        or arrow_udf(return_type)(func),
    ):
        build()
    return captured[0]


def make_size_limited_vectorizer(max_bytes):
    class SizeLimitedVectorizer(Vectorizer):
        def split(self, texts):
            if texts.nbytes > max_bytes:
                raise MemoryError(f"{texts.nbytes} bytes at once")
            return Vectorizer.split(self, texts)

    return SizeLimitedVectorizer(max_features=10, max_df=1.0)


@pytest.mark.parametrize(
    "expected",
    [
        [[]],
        [[None, ""]],
        [["ab", None, "é"], ["longer than two portions"], ["", "abc", "d"], ["e"]],
    ],
)
def test_chunks_keep_texts_intact_and_in_order(expected):
    batch = pa.array(
        ["not in the batch", *(text for chunk in expected for text in chunk)]
    )[1:]
    assert [
        batch[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(batch, 4)
    ] == expected


def test_vectorizer_tokenizes_fits_and_recounts_in_chunks(texts):
    vectorizer = make_size_limited_vectorizer(MEGABYTE)
    space_separated_terms = F.replace(
        vectorizer.terms("text").cast("string"), F.lit("\t"), F.lit(" ")
    )
    assert texts.filter(space_separated_terms == F.trim("text")).count() == N_TEXTS
    term_counts = vectorizer.recount(
        texts.select("text"), pa.table({"term": ["parliament"]})
    )
    assert term_counts.to_pylist() == [
        {"term": "parliament", "occurrences": 300_000, "df": 1_000}
    ]
    vocabulary = make_size_limited_vectorizer(5 * MEGABYTE).fit(texts, "text")
    assert (vocabulary.terms, vocabulary.df) == (
        ["parliament", "petroleums"],
        [1_000, 1_000],
    )


def test_keywords_are_counted_in_chunks(spark):
    lexicon = {"en": [["oil"], ["bank"]], "fr": [["pétrole"], ["banque"]]}
    count_keywords = capture_arrow_function(
        lambda: keyword_counts(F.col("text"), F.col("code"), lexicon)
    )
    counts = []
    batch = pa.array(["oil banque" + " " * 3_000] * 2_100), pa.array(
        ["en", "fr", None] * 700
    )
    list(count_keywords([tuple(column[:1] for column in batch)]))
    assert measure_peak_memory(counts.extend, count_keywords([batch])) < 2 * MEGABYTE
    assert pa.concat_arrays(counts).to_pylist() == [[1, 0], [0, 1], [1, 0]] * 700


def test_accents_are_stripped_in_every_chunk(texts):
    unaccented = F.when(F.col("id") % 3 > 0, F.col("text"))
    assert (
        texts.filter(
            strip_accents(F.translate(unaccented, "e", "é")).eqNullSafe(unaccented)
        ).count()
        == N_TEXTS
    )


def test_feature_weights_are_computed_in_chunks(texts, vocabulary):
    weights = vector_to_array(vocabulary.vectors("text"))
    assert collect_tuples(texts, "id", weights) == [
        (i, pytest.approx([1 - i % 2, i % 2])) for i in range(N_TEXTS)
    ]


def test_feed_documents_are_parsed_in_chunks(spark):
    parse = capture_arrow_function(
        lambda: parse_feed_entries(table(spark, SCHEMAS["feed_fetches"]))
    )
    parsed = []
    titles = [f"{i}{'x' * 3_000}" for i in range(N_TEXTS)]
    # These feeds are synthetic test data.
    bodies = pa.array(
        [None, *(f"<RDF><item><title>{title}</title></item></RDF>" for title in titles)]
    )
    assert measure_peak_memory(parsed.extend, parse([bodies])) < 3 * MEGABYTE
    parsed_titles = [
        [entry["title"] for entry in entries]
        for entries in pa.concat_arrays(parsed).to_pylist()
    ]
    assert parsed_titles == [[], *([title] for title in titles)]


def test_html_entities_are_decoded_in_chunks(spark):
    decode = capture_arrow_function(lambda: unescape_html(F.col("text")))
    padding = "x" * 3_000
    batch = pa.array([None, *(f"{i}&amp;{padding}" for i in range(N_TEXTS))])
    assert decode(batch).to_pylist() == [
        None,
        *(f"{i}&{padding}" for i in range(N_TEXTS)),
    ]
    assert measure_peak_memory(decode, batch) < 3 * MEGABYTE
