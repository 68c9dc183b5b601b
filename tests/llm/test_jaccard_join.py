import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from newsloom.llm import jaccard_join, queries, shared_keys
from newsloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    prose,
)


def jaccard_join_brute_force(texts, shingle_size=5, threshold="0.75"):
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x & y
    )
    edges = [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= Fraction(threshold)
    ]
    components = find_connected_components(shingle_sets, edges)
    return edges, [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def make_near_duplicates(seed):
    """Generate clusters of texts of varying length, each grown by randomly editing its earlier texts."""
    rng, texts = random.Random(seed), []
    for n_words in (1, 3, 5, 8, 12, 20, 40, 90):
        cluster = [rng.choices("abcdefgh", k=n_words)]
        for _ in range(30):
            words = list(rng.choice(cluster))
            for _ in range(1 + n_words // 20):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    "abcdefgh", k=rng.randint(0, 2)
                )
            cluster.append(words)
        texts += cluster
    return dict(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("threshold", "subset_size", "boundary"),
    [("0.75", 2, 0), ("0.75", 2, 16), ("0.75", 2, 999), ("0.4", 3, 12)],
)
def test_join_matches_brute_force_for_any_size_boundary(
    spark, threshold, subset_size, boundary, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 5)
    texts = make_near_duplicates(boundary)
    edges, components = jaccard_join_brute_force(texts, 3, threshold)
    join = JaccardJoin(
        documents(spark, texts), 3, float(threshold), subset_size, boundary
    )
    duplicate_ids = {right_id for _, right_id, similarity in edges if similarity == 1}
    assert collect_tuples(join.pairs()) == [
        edge for edge in edges if not duplicate_ids & set(edge[:2])
    ]
    assert collect_tuples(join.components()) == components


def test_join_matches_brute_force_with_many_duplicates_and_shared_passage(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(shared_keys, "_SAMPLE_SHARE", 1.0)
    base_words = prose(1_000, 150).split()
    passage = prose(1_001, 80)
    short_phrase = prose(1_002, 8)

    def make_text(doc_id):
        edited = (
            f"edit{doc_id}" if (index + doc_id) % (20 + doc_id % 50) == 0 else word
            for index, word in enumerate(base_words)
        )
        return [
            passage,
            " ".join(edited),
            f"{prose(doc_id, doc_id // 4)} {passage}",
            f"{short_phrase} {doc_id % 40}",
        ][doc_id % 4]

    texts = {doc_id: make_text(doc_id) for doc_id in range(320)}
    join = JaccardJoin(documents(spark, texts))
    assert 5 <= join.boundary < 146
    assert collect_tuples(join.components()) == jaccard_join_brute_force(texts)[1]


def test_boilerplate_documents_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    passages = [prose(seed, 50) for seed in range(40)]
    candidate_dfs = []
    original_method = JaccardJoin._meetings
    monkeypatch.setattr(
        JaccardJoin,
        "_meetings",
        lambda *args: candidate_dfs.append(original_method(*args)) or candidate_dfs[-1],
    )
    texts = {doc_id: " ".join(rng.sample(passages, 8)) for doc_id in range(500)}
    texts |= {500 + i: f"{texts[i]} {passages[i]}" for i in range(20)}
    assert (
        collect_tuples(JaccardJoin(documents(spark, texts)).components())
        == jaccard_join_brute_force(texts)[1]
    )
    assert (
        0
        < candidate_dfs[0].filter("own.set_id != other.set_id").count()
        < 2 * len(texts)
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = {1: "a b c d e f g h", 2: "A\tB  c\nd e f g", 3: "b c d e f g h x"}
    texts |= {4: "é ok", 5: "É ok", 6: "é OK", 7: "é\xa0ok"}
    expected = [
        (1, 4, 1),
        (2, 3, 1),
        (3, 4, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 4),
        (7, 1, 7),
    ]
    assert collect_tuples(JaccardJoin(documents(spark, texts)).components()) == expected


def test_deduplication_preserves_schema_and_keeps_blank_documents(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert dict(collect_tuples(deduplicated_df, "doc_id", "text")) == {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 7
    } | {4: None}
    assert drop_near_duplicates(no_docs).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert (
        collect_tuples(queries.ngram_jaccard_join(spark, sample_dir))
        == jaccard_join_brute_force(sample_texts)[1]
    )
