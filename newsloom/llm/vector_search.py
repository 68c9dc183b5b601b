"""Exact top-k inner product search with segment-statistics pruning (Hwang, Han and Ahn, 2012).

When two vectors are split into the same segments, their squared distance is at least the sum, over the
segments, of length * ((difference of means)^2 + (difference of standard deviations)^2). Finer segments
only tighten this lower bound. Since q.c = (|q|^2 + |c|^2 - |q - c|^2) / 2, a query's current k-th best
score gives the maximum distance at which a candidate can enter its top k. Pairs are checked against that
distance from coarse to fine segments, and only the remaining pairs are scored, using integer arithmetic.

Both sides are hash-partitioned into blocks of bounded size, and each task compares one query block with
one candidate block. Candidate blocks are searched in waves that grow eightfold. Each wave starts from the
score thresholds of all previous waves, so it prunes more pairs and adds only a few rows per query,
regardless of how many blocks it has.

The bounds cannot distinguish identical vectors, so these are deduplicated first. Each distinct query
vector is searched once for k + 1 matches, and each query then excludes its own id. Ties are broken by
the smaller id, so only the first k + 1 of any identical candidates need to be searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.llm.corpus import deduplicate_by_id, stage
from newsloom.llm.ragged import Ragged, concat_ranges, find_run_offsets
from newsloom.plans.ranking import top_rows_per_group
from newsloom.plans.sizing import create_local_frame

_BLOCK_VALUES = 1 << 21
_MIN_BLOCK_ROWS = 1 << 10
_WAVE_GROWTH_FACTOR = 8
# Maximum number of queries and candidates compared in one batch within a task.
_STRIP_QUERIES, _STRIP_CANDIDATES = 256, 1024
_VALUES_PER_SCORING_BATCH = 1 << 17
# Bounds are computed in doubles. This tolerance, relative to the squared norms, far exceeds the rounding error.
_BOUND_TOLERANCE = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column | str, scale: float) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class Vectors:
    """Integer vectors stored as matrix rows, with their squared norms and segment statistics at each resolution."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    statistics: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: Ragged, dim: int) -> "Vectors":
        """Build from ragged vectors, zero-padded to `dim` components."""
        values = np.zeros((len(ids), dim), np.int64)
        values[np.arange(dim) < vectors.lengths[:, None]] = vectors.values
        float_values = values.astype(float)
        statistics = tuple(
            _segment_statistics(float_values, length)
            for length in _segment_lengths(dim)
        )
        return cls(ids, values, np.square(float_values).sum(axis=1), statistics)

    def __getitem__(self, rows: slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.values[rows],
            self.norms[rows],
            tuple(stats[rows] for stats in self.statistics),
        )


def prune_candidate_pairs(
    queries: Vectors, candidates: Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose bounds allow a score at or above the query's threshold."""
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    norms = queries.norms[:, None] + candidates.norms
    max_distances = (1 + _BOUND_TOLERANCE) * norms - 2.0 * thresholds[:, None]
    is_active = np.ones(norms.shape, bool)
    max_distances[thresholds == _LOWEST] = np.inf
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        lower_bounds = norms - (2 * query_stats[rows]) @ candidate_stats[columns].T
        is_active &= lower_bounds <= max_distances
        row_mask = is_active.any(axis=1)
        column_mask = is_active.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            rows = rows[row_mask]
            columns = columns[column_mask]
            remaining = np.ix_(row_mask, column_mask)
            norms = norms[remaining]
            max_distances = max_distances[remaining]
            is_active = is_active[remaining]
    row_indices, column_indices = np.nonzero(is_active)
    return rows[row_indices], columns[column_indices]


def top_k_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id, rank, vec_id, score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by the
    smaller id. A query never matches its own id and gets fewer than `k` rows if there are too few
    candidates. An empty input gives an empty result. Rows with a null id, vector or component are dropped.
    For duplicate ids, the vector that sorts first is kept. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range.
    """
    if k < 1:
        raise InvalidInputError("k must be at least 1")
    queries = _valid_vectors(queries)
    distinct = stage(
        queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id")),
        "distinct-queries",
    )
    capped_candidates = top_rows_per_group(
        _valid_vectors(candidates), ["vector"], ["vec_id"], k + 1
    ).drop("rank")
    best = _best_matches(distinct, stage(capped_candidates, "candidates"), k + 1)

    ranked = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias(
        "matches"
    )
    grouped = (
        best.groupBy("query_id")
        .agg(ranked)
        .join(distinct.withColumnRenamed("vec_id", "query_id"), "query_id")
    )
    joined = queries.withColumnRenamed("vec_id", "query_id").join(
        stage(grouped.drop("query_id"), "matches"), "vector"
    )
    non_self_matches = F.slice(
        F.filter("matches", lambda match: match["vec_id"] != F.col("query_id")), 1, k
    )
    exploded = joined.select(
        "query_id", F.posexplode(non_self_matches).alias("place", "match")
    )
    return exploded.select(
        "query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", "match.score"
    )


def _best_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query for staged, validated inputs, allowing self-matches."""
    spark = queries.sparkSession
    (n_queries, query_dim), (n_candidates, dim) = _count_and_max_dimension(
        queries
    ), _count_and_max_dimension(candidates)
    block_rows = max(1, _BLOCK_VALUES // max(query_dim, dim))
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    min_blocks = min(
        spark.sparkContext.defaultParallelism, n_candidates // _MIN_BLOCK_ROWS
    )
    n_blocks = max(min_blocks, math.ceil(n_candidates / block_rows))
    queries = queries.withColumn(
        "query_block", _block(n_query_blocks)
    ).withColumnRenamed("vec_id", "query_id")
    candidates = candidates.withColumn("block", _block(n_blocks))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block_pair(query_block, candidate_block, k)

    best = create_local_frame(spark, [], f"{_MATCH_SCHEMA}, rank int")
    for wave in _geometric_slices(1, n_blocks, _WAVE_GROWTH_FACTOR, n_blocks):
        kth_matches = best.filter(F.col("rank") == k).drop("rank")
        wave_queries = queries.join(kth_matches, "query_id", "left").withColumn(
            "block", _explode_range(wave.start, wave.stop)
        )
        wave_candidates = candidates.filter(
            F.col("block").between(wave.start, wave.stop - 1)
        )
        wave_candidates = wave_candidates.withColumn(
            "query_block", _explode_range(0, n_query_blocks)
        )
        cogrouped = wave_queries.groupBy("query_block", "block").cogroup(
            wave_candidates.groupBy("query_block", "block")
        )
        matches = cogrouped.applyInArrow(search, _MATCH_SCHEMA).union(best.drop("rank"))
        best = stage(
            top_rows_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k),
            "best-matches",
        )
    return best


def _valid_vectors(frame: DataFrame) -> DataFrame:
    typed = frame.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return deduplicate_by_id(
        typed.filter(F.forall("vector", F.isnotnull)), "vec_id", "vector"
    )


def _count_and_max_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    n_rows, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, dim or 1


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))


def _geometric_slices(
    first: int, total: int, growth_factor: int, max_size: int
) -> Iterator[slice]:
    """Yield consecutive slices up to `total` with geometrically growing end offsets, each at most `max_size` long."""
    start, stop = 0, first
    while start < total:
        stop = min(stop, start + max_size, total)
        yield slice(start, stop)
        start, stop = stop, stop * growth_factor


def _segment_lengths(dim: int) -> list[int]:
    """Return segment lengths from one covering the whole vector down to 2, each a divisor of the previous one."""
    lengths = [2]
    while lengths[0] < dim:
        lengths.insert(0, 4 * lengths[0])
    return lengths


def _segment_statistics(values: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so the distance between two rows is the lower bound."""
    starts = np.arange(0, values.shape[1], length)
    lengths = np.diff(starts, append=values.shape[1])
    means = np.add.reduceat(values, starts, axis=1) / lengths
    variances = (
        np.add.reduceat(
            np.square(values - np.repeat(means, lengths, axis=1)), starts, axis=1
        )
        / lengths
    )
    return np.hstack([means, np.sqrt(variances)]) * np.tile(np.sqrt(lengths), 2)


def _search_block_pair(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    """Return up to `k` matches per query that outrank its current k-th match, given by `score` and `vec_id`."""
    query_vectors, candidate_vectors = (
        Ragged.from_lists(block["vector"].combine_chunks())
        for block in (query_block, candidate_block)
    )
    dim = max(
        query_vectors.lengths.max(initial=1), candidate_vectors.lengths.max(initial=1)
    )
    queries = Vectors.of(query_block["query_id"].to_numpy(), query_vectors, dim)
    candidates = Vectors.of(
        candidate_block["vec_id"].to_numpy(), candidate_vectors, dim
    )
    thresholds = query_block["score"].fill_null(_LOWEST).to_numpy()
    kth_ids = query_block["vec_id"].fill_null(_HIGHEST).to_numpy()
    batch_slices = (
        slice(start, start + _STRIP_QUERIES)
        for start in range(0, len(query_block), _STRIP_QUERIES)
    )
    matches = [
        _search_query_batch(
            queries[rows], candidates, thresholds[rows].copy(), kth_ids[rows].copy(), k
        )
        for rows in batch_slices
    ]
    return pa.table(
        list(np.hstack([np.zeros((3, 0), np.int64), *matches])),
        ["query_id", "vec_id", "score"],
    )


def _search_query_batch(
    queries: Vectors,
    candidate_block: Vectors,
    thresholds: np.ndarray,
    kth_ids: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a matrix with one column per match. Candidate batches start small to raise the thresholds early."""
    best = np.zeros((3, 0), np.int64)
    for batch_slice in _geometric_slices(
        2 * k, len(candidate_block.ids), 2, _STRIP_CANDIDATES
    ):
        candidates = candidate_block[batch_slice]
        rows, columns = prune_candidate_pairs(queries, candidates, thresholds)
        ids = candidates.ids[columns]
        scores = _exact_scores(queries, candidates, rows, columns)
        is_better = (scores > thresholds[rows]) | (
            (scores == thresholds[rows]) & (ids <= kth_ids[rows])
        )
        best = np.hstack([best, np.stack([rows, ids, scores])[:, is_better]])
        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        ranks = concat_ranges(1, np.diff(find_run_offsets(best[0])))
        filled_rows, kth_ids[filled_rows], thresholds[filled_rows] = best[:, ranks == k]
        best = best[:, ranks <= k]
    return np.vstack([queries.ids[best[0]], best[1:]])


def _exact_scores(
    queries: Vectors, candidates: Vectors, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, _VALUES_PER_SCORING_BATCH // queries.values.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.values[rows[batch]], candidates.values[columns[batch]]
        )
    for i in np.flatnonzero(
        queries.norms[rows] * candidates.norms[columns] >= 2.0**124
    ):
        unclamped_score = queries.values[rows[i]].astype(object) @ candidates.values[
            columns[i]
        ].astype(object)
        scores[i] = min(max(unclamped_score, _LOWEST), _HIGHEST)
    return scores
