import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.errors import InvalidInputError
from newsloom.llm import queries
from newsloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_layouts,
)
from tests.helpers import collect_records, table, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS


def pack_sequentially(lengths, capacity):
    large = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large:
        bins.append([large.pop(0)])
        if best_fit := next((n for n in large if n + bins[-1][0] <= capacity), None):
            large.remove(best_fit)
            bins[-1].append(best_fit)
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            contents for contents in bins if sum(contents) + n <= capacity
        ]:
            max(candidate_bins, key=sum).append(n)
        else:
            bins.append([n])
    return bins


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_packing_matches_sequential_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 30)
    bins = [
        [n for n, count in layout.contents for _ in range(count)]
        for layout in layouts
        for _ in range(layout.count)
    ]
    assert sorted(n for contents in bins for n in contents) == sorted(lengths)
    assert sorted(map(sum, bins)) == sorted(map(sum, pack_sequentially(lengths, 30)))


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 == 0 else rng.randint(1, 64), "old")
        for doc_id in range(900)
    ]
    chunks_df = table(
        spark, "doc_id long, piece int, length long, offset string", *rows
    )
    packed_df = pack_chunks(chunks_df, 64)
    assert len(assert_gapless(collect_records(packed_df), 64)) == len(
        pack_sequentially([row[2] for row in rows], 64)
    )
    assert collect_tuples(packed_df) == collect_tuples(
        pack_chunks(chunks_df.repartition(7), 64)
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(InvalidInputError, match="2 pieces"):
        pack_chunks(
            table(
                spark,
                "doc_id long, piece int, length long",
                (1, 0, 9),
                (2, 0, None),
                (3, 0, 8),
            ),
            8,
        )


def test_edge_case_documents_round_trip_through_packed_sequences(
    odd_docs, vocabularies
):
    packed_df = pack_chunks(
        chunk_documents(odd_docs, queries.get_packing_tokenizer(), 256), 256
    )
    chunks = collect_records(packed_df)
    assert_gapless(chunks, 256)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_records(assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda row: row["piece"]):
        assert chunk["start"] == len(restored[chunk["doc_id"]]) == 256 * chunk["piece"]
        restored[chunk["doc_id"]] += sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    reference_encode = vocabularies("word_bpe_49k.json")
    assert restored == {
        doc_id: reference_encode(text) + [0] for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_input_produces_no_sequences(no_docs, vocabularies):
    assert assemble_sequences(
        pack_chunks(chunk_documents(no_docs, queries.get_packing_tokenizer()))
    ).isEmpty()


def test_query_matches_reference_and_packs_near_optimally(
    spark, sample_dir, sample_texts, vocabularies
):
    rows = collect_records(queries.best_fit_packing(spark, sample_dir))
    reference_encode = vocabularies("word_bpe_49k.json")
    expected = {}
    for doc_id, text in sample_texts.items():
        ids = np.array(reference_encode(text) + [0], "<u4")
        expected |= {
            (doc_id, start): zlib.crc32(ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        }
    assert {
        (row["doc_id"], row["start"]): row["ids_crc32"] for row in rows
    } == expected and len(rows) == len(expected)
    sequence_lengths = assert_gapless(rows, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2
