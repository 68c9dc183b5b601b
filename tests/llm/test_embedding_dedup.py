import math

import numpy as np
import pytest

from newsloom.llm import binary_codes, embedding_dedup, queries
from newsloom.llm.binary_codes import fit_quantizer, learn_rotation, normalize_rows
from newsloom.llm.embedding_dedup import find_near_duplicate_vectors
from tests.helpers import stored, table, collect_tuples
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def deduplicate_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = sorted(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in degrees
    ]


def test_rotation_reduces_quantization_error_and_keeps_bits_balanced():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2_000, 16)) * np.linspace(0.2, 2, 16)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), steps) for steps in (0, 30)
    )
    assert np.allclose(learned @ learned.T, np.eye(16))
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()
    assert np.abs((points @ learned > 0).mean(axis=0) - 0.5).max() < 0.05


def test_longer_keys_reduce_collision_rate_for_anisotropic_vectors():
    # The mean cosine similarity of these vectors is 0.8.
    vectors = np.random.default_rng(0).standard_normal((800, 32)) + 2
    collision_rates = []
    for key_bits in (10, 18, 26):
        quantizer = fit_quantizer(vectors[:200], 0.98, key_bits, 0.99)
        codes = quantizer.codes(vectors[200:])
        collisions = (
            np.bitwise_count(codes[:, None] ^ codes) <= quantizer.probe_radius
        ).any(axis=2)
        collision_rates.append(np.triu(collisions, 1).sum() / math.comb(600, 2))
        assert quantizer.key_bits == key_bits
    assert (
        quantizer.probe_radius > 0
        and collision_rates[0] > 4 * collision_rates[1] > 16 * collision_rates[2]
    )


def test_multi_probe_counts_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(binary_codes, "_MAX_TABLES", 8)
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 3)
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((80, 32)) + 2, 4, axis=0
    ) + 0.25 * rng.standard_normal((320, 32))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    actual_degrees = np.array(
        collect_tuples(find_near_duplicate_vectors(table(spark, SCHEMA, *rows)))
    )[:, 1]
    exact_degrees = np.array(deduplicate_brute_force(rows))[:, 1]
    assert fit_quantizer(vectors, 0.98, 8, 0.99).probe_radius > 0
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.98 * exact_degrees.sum() > 500


@pytest.mark.parametrize(("width", "offset"), [(16, 0), (200, 1)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(0)
    centroids = np.repeat(
        normalize_rows(rng.standard_normal((300, width)) + offset), 4, axis=0
    )
    vectors = centroids + 0.143 * normalize_rows(rng.standard_normal(centroids.shape))
    rows = [
        (vec_id, vector.tolist(), vec_id // 6 % 2)
        for vec_id, vector in enumerate(vectors)
    ]
    actual_degrees = np.array(
        collect_tuples(find_near_duplicate_vectors(table(spark, SCHEMA, *rows)))
    )[:, 1]
    exact_degrees = np.array(deduplicate_brute_force(rows))[:, 1]
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.97 * exact_degrees.sum() > 500


def test_large_cluster_of_near_and_exact_duplicates_is_counted_across_blocks(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 20)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 32))
    vectors[::3] = vectors[0] + 0.02 * rng.standard_normal((200, 32))
    vectors[1::6] = vectors[3]
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(600).tolist(), vectors)
    ]
    assert collect_tuples(
        find_near_duplicate_vectors(table(spark, SCHEMA, *rows))
    ) == deduplicate_brute_force(rows)


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (10 + i, vector, 1)
        for i, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    unmatched_rows += [
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0], 2),
        (8, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [
        (vec_id, [scale, 2 * scale], 1)
        for vec_id, scale in [(1, 1.0), (1, 1.0), (2, 1e300), (3, 1e-300), (4, 1.0)]
    ]
    all_rows = [
        (*row, "x", "x")
        for row in [
            *unmatched_rows,
            *duplicate_rows,
            (None, [1.0, 2.0], 1),
            (4, None, 1),
        ]
    ]
    actual = collect_tuples(
        find_near_duplicate_vectors(
            table(spark, f"{SCHEMA}, kept string, digest string", *all_rows)
        )
    )
    assert actual == [(vec_id, 3, 1, vec_id == 1) for vec_id in range(1, 5)] + sorted(
        (vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows
    )
    assert find_near_duplicate_vectors(table(spark, SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, data_root):
    rows = [tuple(row.values()) for row in stored(data_root / "sf0.1", "embeddings")]
    assert collect_tuples(
        queries.embedding_near_dedup(spark, str(data_root / "sf0.1"))
    ) == deduplicate_brute_force(rows)
