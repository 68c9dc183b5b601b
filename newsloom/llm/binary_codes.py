"""Binary vector codes from iterative quantisation (Gong and Lazebnik, 2011), split for multi-index hashing."""

import math
from dataclasses import dataclass, replace
from itertools import combinations, count

import numpy as np

from newsloom.llm.ragged import Ragged, concat_ranges

_ROTATION_BITS = 64
_ITERATIONS = 30
_MAX_TABLES = 48
_N_PROBES = 4_096


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors as the sign bits of `(unit vector - centre) @ projection`.

    Each code is split into substrings of `key_bits` bits, one per hash table. Two vectors collide if their
    substrings in any table are within Hamming distance `probe_radius`. They become a candidate pair if
    their full codes are also within Hamming distance `radius`.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    probe_radius: int = 0
    radius: int = 0

    @property
    def n_tables(self) -> int:
        """The number of hash tables, one per code substring."""
        return self.projection.shape[1] // self.key_bits

    def flips(self) -> list[int]:
        """Return the XOR masks for probing all keys within `probe_radius`, including the zero mask."""
        bits = [1 << position for position in range(self.key_bits)]
        return [
            sum(flipped)
            for n_bits in range(self.probe_radius + 1)
            for flipped in combinations(bits, n_bits)
        ]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of integer keys, one per hash table."""
        bits = (normalize_rows(vectors) - self.centre) @ self.projection > 0
        return bits.reshape(len(bits), self.n_tables, self.key_bits) @ (
            1 << np.arange(self.key_bits, dtype=np.int32)
        )


def as_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix. Short vectors are zero-padded; long ones are summed by index modulo `width`."""
    flat_indices = (
        np.repeat(np.arange(len(vectors)) * width, vectors.lengths)
        + concat_ranges(0, vectors.lengths) % width
    )
    return np.bincount(flat_indices, vectors.values, len(vectors) * width).reshape(
        -1, width
    )


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring its values."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    scaled = rescale_rows(vectors)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, n_iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn the ITQ rotation for centred points, alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(n_iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantizer(
    sample: np.ndarray, threshold: float, key_bits: int, recall: float
) -> Quantizer:
    """Fit a quantizer with the fewest hash tables that reach `recall` for pairs at cosine similarity `threshold`.

    Recall is measured on sample vectors paired with copies rotated by the corresponding angle, both in
    random directions and towards other vectors. Keys always have `key_bits` bits. If recall is too low at
    the maximum table count, as with highly anisotropic vectors, neighbouring keys are probed as well.
    """
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(sample)
    centre = unit_vectors.mean(axis=0)
    principal_axes = np.linalg.eigh(
        (unit_vectors - centre).T @ (unit_vectors - centre)
    )[1][:, -_ROTATION_BITS:]
    points = (unit_vectors - centre) @ principal_axes

    probes = rng.choice(unit_vectors, _N_PROBES)
    direction_sets = rng.standard_normal(probes.shape), rng.choice(
        unit_vectors, _N_PROBES
    )
    rotated_probes = [
        _rotate_towards(probes, directions, threshold) for directions in direction_sets
    ]
    projection = np.zeros((len(centre), 0))
    for probe_radius in count():
        for n_tables in range(math.ceil(_ROTATION_BITS / key_bits), _MAX_TABLES + 1, 4):
            while projection.shape[1] < key_bits * n_tables:
                projection = np.hstack(
                    [projection, principal_axes @ learn_rotation(points, rng)]
                )
            quantizer = Quantizer(
                centre, projection[:, : key_bits * n_tables], key_bits, probe_radius
            )
            hamming_distances = np.bitwise_count(
                quantizer.codes(probes)
                ^ np.array([quantizer.codes(rotated) for rotated in rotated_probes])
            )
            if (hamming_distances <= probe_radius).any(axis=2).mean(
                axis=1
            ).min() >= recall:
                return replace(
                    quantizer, radius=int(hamming_distances.sum(axis=2).max())
                )


def _rotate_towards(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = directions - unit_vectors * (directions * unit_vectors).sum(
        axis=1, keepdims=True
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize_rows(orthogonal)
