import math

import numpy as np
import pytest

from newsloom.errors import InvalidInputError
from newsloom.llm import queries, vector_search
from newsloom.llm.ragged import Ragged
from newsloom.llm.vector_search import (
    Vectors,
    quantise,
    prune_candidate_pairs,
    top_k_matches,
)
from tests.helpers import stored, table, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def find_top_k_brute_force(query_vectors, candidates, k):
    matches = []
    for query_id, query in query_vectors.items():
        scores = {
            i: sum(x * y for x, y in zip(query, vector))
            for i, vector in candidates.items()
            if i != query_id
        }
        scores = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(matches)


def search(spark, query_vectors, candidates, k):
    return collect_tuples(
        top_k_matches(
            table(spark, VECTOR_SCHEMA, *query_vectors.items()),
            table(spark, VECTOR_SCHEMA, *candidates.items()),
            k,
        )
    )


def make_vectors(matrix):
    return Vectors.of(
        np.arange(len(matrix)),
        Ragged.from_rows(matrix.tolist(), np.int64),
        matrix.shape[1],
    )


@pytest.mark.parametrize("width", [1, 2, 7, 64, 100])
def test_lower_bounds_tighten_monotonically_and_never_exceed_distance(width):
    matrix = np.random.default_rng(width).integers(-64, 64, (40, width))
    levels = [*make_vectors(matrix).statistics, matrix]
    distances = [np.square(rows[:, None] - rows).sum(axis=2) for rows in levels]
    assert (np.diff(distances, axis=0) > -1e-6).all()


def test_prunes_most_smooth_vector_pairs_without_false_negatives():
    matrix = np.random.default_rng(0).integers(-5, 6, (500, 64)).cumsum(axis=1)
    scores = matrix[:30] @ matrix.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    candidates = set(
        zip(
            *prune_candidate_pairs(
                make_vectors(matrix[:30]), make_vectors(matrix), thresholds
            )
        )
    )
    assert (
        candidates >= set(zip(*np.nonzero(scores >= thresholds[:, None])))
        and len(candidates) < 0.03 * scores.size
    )


def test_multi_block_multi_round_search_with_ties_matches_brute_force(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(vector_search, "_BLOCK_VALUES", 200)
    monkeypatch.setattr(vector_search, "_STRIP_QUERIES", 7)
    rng = np.random.default_rng(1)
    candidates = {
        int(vec_id): rng.integers(-2, 3, 5).tolist()
        for vec_id in rng.permutation(600) - 100
    }
    candidates |= {vec_id: [2, 2, -1, 0, 2] for vec_id in candidates if vec_id % 3 == 0}
    query_vectors = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 7 == 0
    }
    assert search(spark, query_vectors, candidates, 6) == find_top_k_brute_force(
        query_vectors, candidates, 6
    )


def test_duplicate_vectors_are_searched_once_and_match_each_other(spark, monkeypatch):
    input_counts = []
    best_matches = vector_search._best_matches

    def record_input_counts(queries_df, candidates_df, k):
        input_counts.append((queries_df.count(), candidates_df.count()))
        return best_matches(queries_df, candidates_df, k)

    monkeypatch.setattr(vector_search, "_best_matches", record_input_counts)
    vectors = {i: [5, -3, 4] for i in range(300)} | {
        i: [i % 7, i - 100, 1] for i in range(100, 110)
    }
    assert search(spark, vectors, vectors, 3) == find_top_k_brute_force(
        vectors, vectors, 3
    )
    assert input_counts == [(10 + 1, 10 + 4)]


def test_ragged_empty_and_extreme_vectors_have_exact_or_saturated_scores(spark):
    vectors = {
        1: [3, -1, 2],
        2: [],
        3: [0, 0],
        4: [-7],
        5: [2**62, 2**62],
        6: [-(2**62), 5],
        7: [2**53 + 1],
    }
    vectors |= {2**63 - 1: [-(2**62)], -(2**63): [1]}
    for k in (2, 20):
        assert search(spark, vectors, vectors, k) == find_top_k_brute_force(
            vectors, vectors, k
        )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (0, [1.0, 0.5]),
        (0, [1.0, 0.5]),
        (1, [0.25, -0.01]),
        (1, [0.5, 0.0]),
        (1, None),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (6, [0.0, 0.0]),
    ]
    df = table(
        spark,
        "vec_id long, e array<float>, score string, block string",
        *[(*row, "x", "y") for row in rows]
    )
    vectors_df = df.withColumn("vector", quantise("e", 64))
    valid = {0: [64, 32], 1: [16, -1], 6: [0, 0]}
    assert collect_tuples(
        top_k_matches(vectors_df, vectors_df, 5)
    ) == find_top_k_brute_force(valid, valid, 5)


def test_empty_tables_and_single_vector_return_no_matches(spark):
    single = {1: [1]}
    assert (
        search(spark, {}, single, 3)
        == search(spark, single, {}, 3)
        == search(spark, single, single, 3)
        == []
    )
    with pytest.raises(InvalidInputError):
        search(spark, single, single, 0)


def test_exact_top_matches_query_matches_brute_force(spark, data_root):
    rows = stored(data_root / "sf0.1", "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    matches_df = queries.exact_top_matches(spark, str(data_root / "sf0.1"))
    assert matches_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_tuples(matches_df) == find_top_k_brute_force(
        {i: vec for i, vec in vectors.items() if i % 20 == 0}, vectors, 20
    )
