import random
import sys
from hashlib import sha256
from itertools import batched

import pytest
import tiktoken

from newsloom.llm import queries
from newsloom.llm.byte_pairs import (
    PrefixTable,
    apply_edits,
    decode_documents,
    encode_documents,
    load_ranks,
)
from tests.helpers import collect_records, table, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"  \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2028\u3000.,'stA1²é\u0301日🙂",
    " the",
    "'ll",
    "ing",
]


@pytest.fixture(scope="module")
def ranks(vocabularies):
    return load_ranks("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_edge_case_text(rng, max_fragments):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.mark.parametrize("seed", range(20))
def test_append_and_rewrite_match_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(20)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    prefix_table = PrefixTable(ranks)
    for _ in range(200):
        new_bytes = bytes(rng.choices(b"ab", k=rng.randint(0, 6)))
        if rng.random() < 0.7:
            prefix_table.append(new_bytes)
        else:
            prefix_table.rewrite(
                prefix_table.piece[: rng.randint(0, 20)]
                + new_bytes
                + prefix_table.piece[30:]
            )
        assert prefix_table.ids() == reference_encoding.encode_ordinary(
            prefix_table.piece.decode()
        )


def test_encoding_matches_tiktoken_for_random_texts(spark, ranks, library):
    rng = random.Random(0)
    texts = {doc_id: make_edge_case_text(rng, 30) for doc_id in range(5_000)}
    assert collect_tuples(encode_documents(documents(spark, texts), ranks)) == [
        (doc_id, library(text)) for doc_id, text in texts.items()
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point(spark, ranks, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    texts = dict(
        enumerate(
            "".join(f"a{char}'s1{char}2" for char in batch)
            for batch in batched(characters, 4_096)
        )
    )
    actual = dict(
        collect_tuples(encode_documents(documents(spark, texts).repartition(8), ranks))
    )
    assert [
        doc_id for doc_id, text in texts.items() if actual[doc_id] != library(text)
    ] == []


def test_encode_decode_round_trips_edge_case_rows(odd_docs, no_docs, ranks, library):
    encoded_df = encode_documents(odd_docs, ranks)
    assert [tuple(row.values()) for row in collect_records(encoded_df)] == [
        (doc_id, library(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [
        row["decoded"].decode()
        for row in collect_records(decode_documents(encoded_df, ranks))
    ] == [text or "" for _, text in EDGE_CASE_ROWS]
    assert decode_documents(encode_documents(no_docs, ranks), ranks).isEmpty()


def test_decode_treats_null_arrays_as_empty_and_rejects_unknown_ids(spark, ranks):
    assert collect_tuples(
        decode_documents(table(spark, "doc_id long, ids array<int>", (1, None)), ranks)
    ) == [(1, b"")]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_documents(
            table(spark, "doc_id long, ids array<int>", (1, [5, -1])), ranks
        ).collect()


def test_apply_edits_matches_reencoding_edited_text(spark, ranks, library):
    rng, edits, expected = random.Random(1), [], []
    for doc_id in range(3_000):
        prefix, old, suffix, new = (
            make_edge_case_text(rng, max_fragments) for max_fragments in (12, 3, 12, 3)
        )
        start = len(prefix.encode())
        edits.append(
            (
                doc_id,
                library(prefix + old + suffix),
                start,
                start + len(old.encode()),
                new or None,
            )
        )
        expected.append((doc_id, library(prefix + new + suffix)))
    edits += [
        (3_000, library("keep go"), None, None, "ing"),
        (3_001, None, 0, 0, "new"),
    ]
    expected += [(3_000, library("keep going")), (3_001, library("new"))]
    schema = "doc_id long, ids array<int>, start int, end int, replacement string"
    assert collect_tuples(apply_edits(table(spark, schema, *edits), ranks)) == expected


def test_query_hashes_token_ids_and_decoded_bytes(
    spark, sample_dir, sample_texts, library
):
    def compute_digests(text):
        ids = library(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert collect_tuples(queries.prefix_bpe(spark, sample_dir)) == expected
