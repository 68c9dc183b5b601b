import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from newsloom.llm import queries, repeats, shared_keys
from newsloom.llm.repeats import remove_repeats, repeated_spans
from tests.helpers import collect_records, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def find_spans_brute_force(texts, window):
    seen, spans_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        if any(duplicate_mask):
            spans_by_doc[doc_id] = [
                match.span() for match in re.finditer(b"x+", duplicate_mask)
            ]
    return spans_by_doc


def collect_repeated_spans(docs_df, window):
    rows = collect_records(repeated_spans(docs_df, window))
    return {
        row["doc_id"]: [tuple(span.values()) for span in row["spans"]] for row in rows
    }


@pytest.mark.parametrize("window", [2, 13, 30])
def test_small_alphabet_spans_match_brute_force(spark, window, monkeypatch):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 20_000)
    monkeypatch.setattr(repeats, "_HASHED_WINDOWS", 100)
    rng = random.Random(window)
    ids = rng.sample(range(-999, 999), 150)
    texts = {
        doc_id: "".join(rng.choices("aé\x00", [6, 2, 1], k=rng.randint(0, 200)))
        for doc_id in ids
    }
    assert collect_repeated_spans(
        documents(spark, texts), window
    ) == find_spans_brute_force(texts, window)


def test_boilerplate_and_frequent_duplicates_match_brute_force(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(shared_keys, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(shared_keys, "_FAN_OUT", 2)
    monkeypatch.setattr(repeats, "_CROWD", 32)
    phrase = prose(-1, 30)[:90]
    passage = prose(1_000, 50)
    variants = (
        [passage, prose(i, 20) + phrase + prose(i + 500, 9), prose(i, 5) + passage]
        for i in range(300)
    )
    texts = {doc_id: choices[doc_id % 3] for doc_id, choices in enumerate(variants)}
    assert collect_repeated_spans(
        documents(spark, texts), 100
    ) == find_spans_brute_force(texts, 100)


def test_spans_match_brute_force_when_keys_remain_skewed(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_CROWD", 2)
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("ab", [9, 1], k=150))
        for doc_id in rng.sample(range(999), 60)
    }
    assert collect_repeated_spans(
        documents(spark, texts), 12
    ) == find_spans_brute_force(texts, 12)


def test_many_near_duplicates_produce_few_segments_and_no_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_CROWD", 256)
    segment_dfs, sharded_dfs = [], []
    build_segments = repeats._distinct_segments
    find_ranges = repeats._first_ranges
    monkeypatch.setattr(
        repeats,
        "_distinct_segments",
        lambda *args: segment_dfs.append(build_segments(*args)) or segment_dfs[-1],
    )
    monkeypatch.setattr(
        repeats,
        "_first_ranges",
        lambda df, window: sharded_dfs.append(df) or find_ranges(df, window),
    )
    words = prose(0, 100).split()
    texts = {
        i: " ".join([*words[: i % 100], f"edit{i}", *words[i % 100 + 1 :]])
        for i in range(3_000)
    }
    assert collect_repeated_spans(
        documents(spark, texts), 100
    ) == find_spans_brute_force(texts, 100)

    n_bytes = sum(len(text.encode()) for text in texts.values())
    sizes = [
        df.agg(F.count("*"), F.sum(F.length("bytes"))).first() for df in segment_dfs
    ]
    assert len(segment_dfs) > 1 and all(
        n_rows < n_bytes / 50 and size < 3 * n_bytes for n_rows, size in sizes
    )
    assert sharded_dfs[0].groupBy("key").count().agg(F.max("count")).first()[0] < 256


def test_window_size_is_exact_and_respects_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=400))
    texts = {
        1: text[:200],
        2: text[200:],
        3: text[150:250],
        4: f"<{text[:99]}>",
        5: f"({text[300:]})",
        6: "xyz" * 35,
    }
    assert collect_repeated_spans(documents(spark, texts), 100) == {
        5: [(1, 101)],
        6: [(3, 105)],
    }


def test_deduplicates_edge_case_documents_and_preserves_schema(odd_docs, no_docs):
    assert collect_repeated_spans(odd_docs, 100) == find_spans_brute_force(
        EDGE_CASE_TEXTS, 100
    )
    deduplicated_df = remove_repeats(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = {i: (text, None) for i, text in EDGE_CASE_TEXTS.items() if i != 7} | {
        4: (None, None),
        2**62: ("a", 1),
    }
    assert {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in collect_records(deduplicated_df)
    } == expected
    assert remove_repeats(no_docs).isEmpty()


def test_removes_whole_multibyte_character_at_span_boundary(spark):
    texts = {1: "one é shared words é one", 2: "two ĩ shared words è two"}
    assert collect_tuples(remove_repeats(documents(spark, texts), 10)) == [
        (1, texts[1]),
        (2, "two  two"),
    ]


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir, sample_texts):
    spans_by_doc = find_spans_brute_force(sample_texts, 100)
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        remaining_bytes = bytearray(text.encode())
        spans = spans_by_doc.get(doc_id, [])
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert (
        spans_by_doc
        and collect_tuples(queries.suffix_array_dedup(spark, sample_dir)) == expected
    )
