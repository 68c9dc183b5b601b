"""Near-duplicate embedding detection using binary codes, multi-index hashing and exact cosine reranking.

Identical vectors are deduplicated first. Each distinct vector gets a binary code (see `binary_codes`) and
is indexed in one hash table per code substring. If that alone gives too little recall, it also probes the
buckets of nearby lower keys. Codes in a bucket are compared by Hamming distance, and only vectors with
a candidate match are fetched and reranked. A pair is counted only in the first table where it collides.

Large buckets are split into blocks, and each pair of blocks forms a tile of bounded size that any task
can process. Tiles emit link counts and connected components rather than individual pairs.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.arrow import lists_to_matrix, matrix_to_lists
from newsloom.functions.literals import literal
from newsloom.llm.batches import MAX_CHUNK_BYTES, rebatch_by_key
from newsloom.llm.binary_codes import Quantizer, as_matrix, fit_quantizer, rescale_rows
from newsloom.llm.components import connected_components, with_component
from newsloom.llm.corpus import deduplicate_by_id, aggregate_by_key, stage
from newsloom.llm.ragged import Ragged, iter_chunk_slices, find_run_offsets
from newsloom.plans.ranking import top_n_rows

_BLOCK_VECTORS = 512
# Key width scales with the largest label group, so that a bucket holds about this many unrelated vectors.
_VECTORS_PER_BUCKET = 32
_KEY_BITS = (8, 30)
_TILES_SCHEMA = "tile long, side int, table int, first long, code array<int>"
_LINKS_SCHEMA = "first long, n_links long, root long"


class Tile(NamedTuple):
    """A pair of blocks: their rows, the row indices of each block, and a mask of candidate pairs to rerank."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    is_candidate: np.ndarray


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.99,
    sample_size: int = 4_096,
) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`, `label`) of equal label and dimension with cosine similarity >= `threshold`.

    Returns `vec_id, n_links, component_id, kept` for every vector; the smallest id in each component is
    kept. There are no false positive links. The quantizer is fitted on at most `sample_size` vectors to
    achieve roughly `recall` for pairs exactly at the threshold, and higher recall for more similar pairs.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or
    non-finite element. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    first by embedding and label. Other columns are ignored, and empty input yields empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise InvalidInputError(
            "The threshold and the recall must be above 0 and at most 1"
        )
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    vectors = deduplicate_by_id(input_df, "vec_id", "embedding", "label")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        *[F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2)]
    )
    vectors = vectors.withColumn("digest", F.when(is_valid, digest))

    valid_df = vectors.filter(F.col("digest").isNotNull()).withColumn(
        "group", F.xxhash64("label", F.size("embedding"))
    )
    grouped = valid_df.groupBy("digest", "group", "embedding")
    distinct_df = stage(
        grouped.agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")),
        "distinct-vectors",
    )
    quantizer = _fit_quantizer_on_sample(distinct_df, threshold, recall, sample_size)
    candidates = _apply_per_tile(
        _assign_tiles(distinct_df, quantizer),
        quantizer,
        _select_candidate_rows,
        _TILES_SCHEMA,
    )
    candidate_vectors = candidates.join(
        distinct_df.select("first", "weight", "embedding"), "first"
    )
    links = stage(
        _apply_per_tile(
            candidate_vectors,
            quantizer,
            lambda tile: _rerank(tile, threshold),
            _LINKS_SCHEMA,
        ),
        "vector-links",
    )

    degrees = links.groupBy("first").agg(F.sum("n_links").alias("n_links"))
    link_stats = distinct_df.select("digest", "first", "weight").join(
        degrees, "first", "left"
    )
    link_stats = with_component(
        link_stats, "first", connected_components(links.select("first", "root"))
    )
    joined = vectors.select("vec_id", "digest").join(link_stats, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("weight") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _fit_quantizer_on_sample(
    distinct_df: DataFrame, threshold: float, recall: float, sample_size: int
) -> Quantizer:
    sample_table = (
        top_n_rows(distinct_df, ["digest"], sample_size).select("embedding").toArrow()
    )
    if not len(sample_table):
        return fit_quantizer(np.ones((1, 1)), threshold, min(_KEY_BITS), recall)
    sample = Ragged.from_lists(sample_table["embedding"].combine_chunks())
    max_group_size = distinct_df.groupBy("group").count().agg(F.max("count")).first()[0]
    key_bits = int(
        np.clip(math.ceil(math.log2(max_group_size / _VECTORS_PER_BUCKET)), *_KEY_BITS)
    )
    return fit_quantizer(
        as_matrix(sample, int(np.median(sample.lengths))), threshold, key_bits, recall
    )


def _assign_tiles(distinct_df: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Return one row per code and tile. `side` identifies the code's block, or is 0 if both blocks are the same."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dim = len(quantizer.centre)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(np.full(len(batch), dim), MAX_CHUNK_BYTES)
        ):
            codes = quantizer.codes(
                as_matrix(Ragged.from_lists(chunk["embedding"]), dim)
            )
            yield chunk.select(["first", "group"]).append_column(
                "code", matrix_to_lists(codes)
            )

    vectors = distinct_df.select("first", "group", "embedding")
    encoded = stage(
        vectors.mapInArrow(encode_batches, "first long, group long, code array<int>"),
        "vector-codes",
    )
    entries = encoded.select("*", F.posexplode("code").alias("table", "key"))
    entries = entries.withColumn(
        "flip", F.explode(literal(quantizer.flips(), "array<int>"))
    )
    probe_key = F.col("key").bitwiseXOR(F.col("flip"))
    is_probe = F.col("flip") > 0
    bucket = F.xxhash64("group", "table", probe_key).alias("bucket")
    entries = entries.filter(probe_key <= F.col("key")).select(
        "first", "code", "table", "flip", bucket
    )
    bucket_sizes = aggregate_by_key(
        entries,
        "bucket",
        F.count_if(~is_probe).alias("n_own"),
        F.count_if(is_probe).alias("n_visits"),
    )
    collisions = entries.join(
        bucket_sizes.filter(
            (F.col("n_own") > 0) & (F.col("n_own") + F.col("n_visits") > 1)
        ),
        "bucket",
    )

    # Probe blocks are numbered after the bucket's index blocks and are only paired with index blocks.
    n_index_blocks, n_probe_blocks = (
        F.ceil(F.col(name) / _BLOCK_VECTORS) for name in ("n_own", "n_visits")
    )
    id_hash = F.xxhash64("first")
    other_block = F.col("other")
    block = F.when(
        is_probe, n_index_blocks + F.pmod(id_hash, n_probe_blocks)
    ).otherwise(F.pmod(id_hash, n_index_blocks))
    n_tiles = F.when(is_probe, n_index_blocks).otherwise(
        n_index_blocks + n_probe_blocks
    )
    return collisions.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.signum(block - other_block).cast("int").alias("side"),
        "table",
        "first",
        "code",
    )


def _apply_per_tile(
    df: DataFrame,
    quantizer: Quantizer,
    func: Callable[[Tile], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile that has at least one candidate pair."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", MAX_CHUNK_BYTES):
            offsets = find_run_offsets(batch["tile"].to_numpy())
            tiles = (
                _compare_codes(batch[start:end], quantizer)
                for start, end in zip(offsets, offsets[1:])
            )
            if results := [func(tile) for tile in tiles if tile.is_candidate.any()]:
                yield pa.concat_batches(results)

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_batches, schema)
    )


def _compare_codes(batch: pa.RecordBatch, quantizer: Quantizer) -> Tile:
    codes = lists_to_matrix(batch["code"], quantizer.n_tables)
    side = batch["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    is_new_pair = (left[:, None] < right) | (side[0] != 0)
    distance = np.zeros(is_new_pair.shape, np.int16)
    for table_idx, keys in enumerate(codes.T):
        key_distance = np.bitwise_count(keys[left, None] ^ keys[right])
        distance += key_distance
        if table_idx < batch["table"][0].as_py():
            is_new_pair &= key_distance > quantizer.probe_radius
    return Tile(batch, left, right, is_new_pair & (distance <= quantizer.radius))


def _select_candidate_rows(tile: Tile) -> pa.RecordBatch:
    left = tile.left[tile.is_candidate.any(axis=1)]
    right = tile.right[tile.is_candidate.any(axis=0)]
    return tile.rows.take(np.union1d(left, right))


def _rerank(tile: Tile, threshold: float) -> pa.RecordBatch:
    """Rerank by exact cosine and return each linked vector's weighted degree and minimum reachable id in the tile."""
    embeddings = tile.rows["embedding"]
    vectors = rescale_rows(
        lists_to_matrix(embeddings, len(embeddings[0])).astype(np.float64)
    )
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[tile.left]
        @ vectors[tile.right].T
        / np.outer(norms[tile.left], norms[tile.right])
    )
    left_idx, right_idx = np.nonzero(tile.is_candidate & (similarities >= threshold))
    src = np.concatenate([tile.left[left_idx], tile.right[right_idx]])
    dst = np.roll(src, len(left_idx))

    n_links = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    np.add.at(n_links, src, tile.rows["weight"].to_numpy()[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    ids = tile.rows["first"].to_numpy()
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.record_batch(
        {"first": ids, "n_links": n_links, "root": min_ids[roots]}
    ).filter(n_links > 0)
