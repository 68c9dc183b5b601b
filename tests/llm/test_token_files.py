import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.errors import InvalidInputError
from newsloom.llm import queries
from newsloom.llm.huffman import CanonicalCode, code_lengths
from newsloom.llm.ragged import Ragged
from newsloom.llm.token_files import read_token_files, write_token_files
from newsloom.llm.tokenizing import DocumentTokenizer
from tests.helpers import collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 5, 40, 900]), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    min_total_bits = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = code_lengths(np.array([0, *counts]), max_bits).astype(int)
    assert lengths[0] == 0 and lengths.max() <= max_bits
    assert (0.5 ** lengths[1:]).sum() == 1 and lengths[1:] @ counts == min_total_bits


def test_codewords_are_assigned_in_length_and_id_order():
    code = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8))
    payloads, bit_offsets = code.encode(Ragged.from_rows([[1, 4, 0, 3], [4]], int))
    assert list(map(list, payloads)) == [[0b0_10_110_11, 0b1_0000000], [0b10_000000]]
    assert bit_offsets.tolist() == [0, 1, 3, 6, 16]


@pytest.mark.parametrize(
    "counts", [[0, 5], [1, 1], 2 ** np.arange(40), np.ones(70_000, int)]
)
def test_decoding_can_start_at_any_checkpoint(counts):
    code = CanonicalCode(code_lengths(np.array(counts), 24))
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 1_003)
    payloads, bit_offsets = code.encode(Ragged(ids, np.array([0, 1_000, 1_003])))
    decoded = code.decode(
        payloads.values, bit_offsets[[1_000, 0, 500]], np.array([3, 500, 500])
    )
    assert decoded.tolist() == [*ids[1_000:], *ids[:1_000]]


def test_rejects_insufficient_max_bits():
    with pytest.raises(InvalidInputError):
        code_lengths(np.ones(9, int), 3)


def test_edge_case_documents_round_trip_in_id_order(
    spark, odd_docs, vocabularies, tmp_path
):
    write_token_files(
        odd_docs, DocumentTokenizer.from_file("byte_bpe_50k.json", 2), str(tmp_path)
    )
    reference_encode = vocabularies("byte_bpe_50k.json")
    stream = []
    expected = []
    for doc_id, text in EDGE_CASE_TEXTS.items():
        ids = reference_encode(text) + [2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == expected

    blocks = [
        row
        for part in sorted(tmp_path.glob("blocks/*.parquet"))
        for row in pq.read_table(part).to_pylist()
    ]
    assert [block["doc_id"] for block in blocks] == list(EDGE_CASE_TEXTS)
    assert sum(len(block["payload"]) for block in blocks) < len(stream)

    for start, end in [
        (0, 1),
        (100, 9_000),
        (len(stream) - 300, len(stream) + 5),
        (50, 50),
    ]:
        actual = b"".join(
            ids
            for *_, ids in collect_tuples(
                read_token_files(spark, str(tmp_path), start, end)
            )
        )
        assert np.frombuffer(actual, "<u4").tolist() == stream[start:end]


def test_empty_table_round_trips(spark, no_docs, vocabularies, tmp_path):
    write_token_files(
        no_docs, DocumentTokenizer.from_file("byte_bpe_50k.json", 2), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_huffman_token_files_query_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, vocabularies
):
    reference_encode = vocabularies("byte_bpe_50k.json")
    start = 0
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(reference_encode(text) + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(queries.huffman_token_files(spark, sample_dir)) == expected
