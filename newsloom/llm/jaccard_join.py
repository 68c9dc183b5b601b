"""An exact, size-aware Jaccard similarity join on word shingles (Deng, Tao and Li, 2018).

Shingles are sorted by ascending document frequency. Two similar sets share at least `c` shingles within
short prefixes of that order. Small sets enumerate every `c`-subset of their prefix and use it as a join
key. Large sets would produce too many subsets, so they scan the inverted list of each prefix shingle
instead. The size boundary between the two strategies is chosen by estimated cost.

Before the join, identical sets are deduplicated and shingles unique to one document are dropped, because
they count towards its size but never towards an overlap. Shingles are compared by 56-bit hashes.

Documents made of boilerplate share long inverted lists without being similar. Lists with the same members
are therefore scanned once, long lists are split into tiles, and a bitmap filter (Sandes, Teodoro and
Melo, 2020) bounds each pair's overlap during the scan, so pairs that cannot match are never materialized.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.arrow import matrix_to_lists
from newsloom.llm.batches import split_batches_by_size
from newsloom.llm.components import connected_components, with_component
from newsloom.llm.corpus import (
    select_unique_documents,
    deduplicate_by_id,
    aggregate_by_key,
    stage,
)
from newsloom.llm.ragged import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from newsloom.llm.shared_keys import KEY_BITS, map_shared_key_records, hashes_to_keys
from newsloom.plans.sizing import collect_small

_BYTES_PER_WORD = 6
# A token is a shingle key prefixed with a frequency bucket, which grows by this much when document frequency doubles.
_STEPS_PER_DOUBLING = 3
_SIZE_CLASS_RATIO = 1.1
_BITMAP_WORDS = 16
_TILE_SETS = 2_048


def shingle_sets(texts: pa.Array, n_words: int) -> Ragged:
    """Return the sorted keys of each text's distinct `n_words`-word shingles. A shorter text forms one shingle.

    Words are split on ASCII whitespace, and only the letters A to Z are lowercased.
    """
    words = [
        (text or b"").lower().split()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    padded = [row + [b""] * (n_words - len(row)) if row else row for row in words]
    hashes = Ragged.from_rows(
        [list(map(xxhash.xxh3_64_intdigest, row)) for row in padded], np.uint64
    )
    counts = np.maximum(hashes.lengths - n_words + 1, 0)
    starts = concat_ranges(hashes.offsets[:-1], counts)
    combined = hashes.values[starts]
    for offset in range(1, n_words):
        combined = mix64(combined) + hashes.values[starts + offset]

    shingles = Ragged(hashes_to_keys(combined), lengths_to_offsets(counts))
    for row in shingles:
        row.sort()
    run_offsets = find_run_offsets(
        shingles.values, np.repeat(np.arange(len(counts)), counts)
    )
    return Ragged(
        shingles.values[run_offsets[:-1]],
        np.searchsorted(run_offsets, shingles.offsets),
    )


class JaccardJoin:
    """An index for finding documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Null or blank texts have empty sets and match nothing. The threshold is inclusive, and every
    shingle is used regardless of text length. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows.
    `boundary` overrides the cost-based choice of the maximum size of a small set.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.75,
        subset_size: int = 2,
        boundary: int | None = None,
    ):
        if not (0 < threshold <= 1 and n_words >= 1 and subset_size >= 1):
            raise InvalidInputError(
                "The threshold must be above 0 and at most 1, and the sizes must be positive"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._subset_size = subset_size
        documents = select_unique_documents(docs)
        #: `doc_id, n_shingles, set_id` for every document; `set_id` is the smallest id with an equal, non-empty set.
        self.members = _assign_set_ids(documents, n_words)
        representatives = self.members.filter(F.col("doc_id") == F.col("set_id"))
        sizes = representatives.select("set_id", F.col("n_shingles").alias("size"))
        sets = _get_shared_tokens(documents, n_words).join(sizes, "set_id")
        self._sets = stage(
            sets.filter(F.size("tokens") >= self._least_overlap()), "shingle-sets"
        )
        self.boundary = self._cheapest_boundary() if boundary is None else boundary
        self._lists = stage(self._build_lists(), "shingle-lists")

    def pairs(self) -> DataFrame:
        """Return `set_id, other_id, similarity` for every matching pair of distinct sets, smaller id first.

        The pair count is quadratic in the size of a near-duplicate cluster. `components` avoids enumerating them.
        """
        candidates = self._meetings(self._lists, self._lists).filter(
            F.col("own.set_id") < F.col("other.set_id")
        )
        return self._verified(candidates)

    def components(self) -> DataFrame:
        """Return `doc_id, n_shingles, component_id`, labelling each document with the smallest id in its component.

        Each set is first compared with the pivot (most typical set) of each of its inverted lists, which connects
        a near-duplicate cluster at linear cost. Sets still outside the pivot's component then scan the whole list.
        No pair is skipped unless it is already connected.
        """
        pivot_edges = self._verified(self._lists.withColumnRenamed("pivot", "other"))
        pivot_components = connected_components(pivot_edges.drop("similarity"))
        labelled = with_component(self._lists, "set_id", pivot_components)
        labelled = labelled.withColumn(
            "own", F.col("own").withField("component", F.col("component_id"))
        )
        viable = labelled.filter(
            self._is_enough(F.col("own.reach"), F.col("own.size") + F.col("least_size"))
        )
        viable = with_component(
            viable.withColumn("pivot", F.col("pivot.set_id")),
            "pivot",
            pivot_components,
            "main",
        )
        probes = viable.filter(F.col("component_id") != F.col("main")).select(
            "list", "n_sets", "set_id", "own"
        )
        candidates = self._meetings(stage(probes, "scanning-sets"), labelled)
        cross_edges = self._verified(
            candidates.filter(F.col("own.component") != F.col("other.component"))
        )
        components = connected_components(
            pivot_components.union(cross_edges.drop("similarity"))
        )
        return with_component(self.members, "set_id", components).drop("set_id")

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with any matching set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.call_function(
            "div", F.col("size") * numerator + (denominator - 1), F.lit(denominator)
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap.cast("long") * (numerator + denominator) >= size_sum * numerator

    def _prefix(self, n_common: int) -> Column:
        """Return the prefix that contains the first `n_common` tokens a set shares with any matching set."""
        return F.slice(
            "tokens",
            1,
            (F.size("tokens") - self._least_overlap() + n_common).cast("int"),
        )

    def _cheapest_boundary(self) -> int:
        """Choose the lowest-cost size boundary. A subset costs one row; an inverted list costs 1 + log2(length)."""
        n_tokens = F.size(self._prefix(self._subset_size)).cast("double")
        subset_cost = math.prod(
            (n_tokens - i) / (i + 1) for i in range(self._subset_size)
        )
        scan_cost = F.size(self._prefix(1)) + _sum_log_doc_frequencies(self._prefix(1))
        by_class = self._sets.groupBy(
            F.floor(F.log(_SIZE_CLASS_RATIO, "size")).alias("class")
        )
        savings = by_class.agg(
            F.max("size").alias("size"), F.sum(scan_cost - subset_cost).alias("saving")
        )
        size_classes = sorted(collect_small(savings, "size classes"))
        cumulative_savings = accumulate(
            (row["saving"] for row in size_classes), initial=0.0
        )
        return max(
            zip(cumulative_savings, [0, *(row["size"] for row in size_classes)])
        )[1]

    def _build_lists(self) -> DataFrame:
        """Build the inverted index: one row per set (`own`) and list, with its pivot. Singleton lists are dropped."""
        numerator, denominator = self._threshold.as_integer_ratio()
        size = F.col("size")
        # Sets that can match on fewer than `subset_size` shingles must also use the per-shingle inverted lists.
        cutoff = (self._subset_size - 1) * denominator // numerator
        small_sets = self._sets.filter((size > cutoff) & (size <= self.boundary))
        needs_scan = (size * denominator > self.boundary * numerator) | (
            size * numerator <= cutoff * denominator
        )
        entries = self._entries(small_sets, self._subset_size).union(
            self._entries(self._sets.filter(needs_scan), 1)
        )
        aggs = [
            F.max("own").alias("pivot"),
            F.min("own.size").alias("least_size"),
            F.count("*").alias("n_sets"),
        ]
        aggs.append(F.bit_xor(F.xxhash64("own.set_id")).alias("members"))
        shared = entries.join(
            aggregate_by_key(entries, "list", *aggs).filter(F.col("n_sets") > 1), "list"
        )
        grouped = shared.groupBy(
            F.col("members").alias("list"), "own.set_id", "least_size", "n_sets"
        )
        return grouped.agg(F.max("own").alias("own"), F.max("pivot").alias("pivot"))

    def _entries(self, sets: DataFrame, n_common: int) -> DataFrame:
        """Emit a row per `n_common`-subset of each prefix. `reach` bounds any overlap that starts with that subset."""
        entries = sets.select(
            (_sum_log_doc_frequencies(F.col("tokens")) / F.col("size"))
            .cast("float")
            .alias("typicality"),
            "set_id",
            "size",
            (F.size("tokens") + n_common).alias("reach"),
            F.lit(n_common).cast("long").alias("list"),
            self._prefix(n_common).alias("rest"),
        )
        updates = {
            "list": F.xxhash64("list", "col"),
            "reach": F.col("reach") - F.col("pos") - 1,
            "rest": F.slice("rest", F.col("pos") + 2, F.size("rest")),
        }
        for _ in range(n_common):
            entries = (
                entries.select("*", F.posexplode("rest"))
                .withColumns(updates)
                .drop("pos", "col")
            )
        return entries.select(
            "list", F.struct("typicality", "set_id", "size", "reach").alias("own")
        )

    def _meetings(self, probes: DataFrame, inverted_lists: DataFrame) -> DataFrame:
        """Return candidate pairs of a probe set (`own`) and an `other` set in its list that pass the bitmap filter."""

        def with_bitmap(entries: DataFrame) -> DataFrame:
            return entries.join(
                self._sets.select("set_id", "n_tokens", "bitmap"), "set_id"
            )

        def assign_tiles(
            df: DataFrame, side: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            payload = F.struct("own.*", "n_tokens", "bitmap").alias(side)
            tile = F.pmod(F.xxhash64("set_id"), F.ceil(F.col(count_col) / _TILE_SETS))
            other_tiles = F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(other_count_col) / _TILE_SETS) - 1)
            )
            return df.select(
                "list",
                payload,
                tile.alias(f"of_{count_col}"),
                other_tiles.alias(f"of_{other_count_col}"),
            )

        probe_counts = stage(
            probes.groupBy("list").agg(F.count("*").alias("n_probes")), "scanned-lists"
        )
        probe_side = assign_tiles(
            with_bitmap(probes.join(probe_counts, "list")), "own", "n_probes", "n_sets"
        )
        index_side = assign_tiles(
            with_bitmap(inverted_lists.join(probe_counts, "list")),
            "other",
            "n_sets",
            "n_probes",
        )
        word_pairs = [
            [F.col(f"{side}.bitmap")[i] for side in ("own", "other")]
            for i in range(_BITMAP_WORDS)
        ]
        # Each differing bit implies at least one token that is in only one of the two sets.
        hamming_distance = sum(
            F.bit_count(left.bitwiseXOR(right)) for left, right in word_pairs
        )
        max_overlap = F.shiftright(
            F.col("own.n_tokens") + F.col("other.n_tokens") - hamming_distance, 1
        )
        candidates = probe_side.join(index_side, ["list", "of_n_probes", "of_n_sets"])
        return candidates.filter(
            self._is_enough(max_overlap, F.col("own.size") + F.col("other.size"))
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs of `own` and `other` sets whose exact similarity meets the threshold."""
        can_match = self._is_enough(
            F.least("own.reach", "other.reach"), F.col("own.size") + F.col("other.size")
        )
        ids = ("own.set_id", "other.set_id")
        pairs = candidates.filter(can_match).select(
            F.least(*ids).alias("set_id"), F.greatest(*ids).alias("other_id")
        )
        sets = self._sets.select("set_id", "size", "tokens")
        joined = (
            pairs.filter(F.col("set_id") != F.col("other_id"))
            .distinct()
            .join(sets, "set_id")
        )
        joined = joined.join(
            sets.toDF("other_id", "other_size", "other_tokens"), "other_id"
        )
        overlap = F.size(F.array_intersect("tokens", "other_tokens"))
        size_sum = F.col("size") + F.col("other_size")
        matches = joined.filter(self._is_enough(overlap, size_sum))
        return matches.select(
            "set_id", "other_id", (overlap / (size_sum - overlap)).alias("similarity")
        )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate by id and return the document with the smallest id in each near-duplicate cluster, unchanged.

    All null and blank texts are kept. Rows with a null id are dropped.
    """
    components = JaccardJoin(docs, n_words, threshold).components()
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return unique_docs.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _sum_log_doc_frequencies(tokens: Column) -> Column:
    """Sum the log2 document frequencies of the tokens."""
    steps = F.aggregate(
        tokens,
        F.lit(0).cast("long"),
        lambda acc, token: acc + F.shiftright(token, KEY_BITS),
    )
    return steps / _STEPS_PER_DOUBLING


def _assign_set_ids(documents: DataFrame, n_words: int) -> DataFrame:
    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            sets = shingle_sets(batch["text"], n_words)
            digests = list(map(xxhash.xxh3_128_digest, sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "digest": digests,
                }
            )

    hashed = stage(
        documents.mapInArrow(
            compute_digests, "doc_id long, n_shingles long, digest binary"
        ),
        "set-digests",
    )
    joined = hashed.join(
        aggregate_by_key(hashed, "digest", F.min("doc_id").alias("first")), "digest"
    )
    set_id = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", set_id.alias("set_id"))


def _get_shared_tokens(documents: DataFrame, n_words: int) -> DataFrame:
    """Return the shingles each document shares with others, rarest first, and a `bitmap` in which each flips a bit."""

    def emit_postings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        sets = shingle_sets(batch["text"], n_words)
        yield np.stack(
            [sets.values, np.repeat(batch["doc_id"].to_numpy(), sets.lengths)]
        )

    def build_token_sets(records: np.ndarray) -> pa.Table:
        keys, doc_ids, counts = records[:, np.argsort(records[1])]
        sets = Ragged(
            (_STEPS_PER_DOUBLING * np.log2(counts)).astype(np.int64) << KEY_BITS | keys,
            find_run_offsets(doc_ids),
        )
        for tokens in sets:
            tokens.sort()
        bitmaps = np.zeros((len(sets), _BITMAP_WORDS), np.int64)
        word_indices = (
            np.repeat(np.arange(len(sets)) * _BITMAP_WORDS, sets.lengths)
            + (keys >> 6) % _BITMAP_WORDS
        )
        np.bitwise_xor.at(bitmaps.reshape(-1), word_indices, 1 << (keys & 63))
        columns = {"set_id": doc_ids[sets.offsets[:-1]], "tokens": sets.to_lists()}
        return pa.table(
            columns | {"n_tokens": sets.lengths, "bitmap": matrix_to_lists(bitmaps)}
        )

    schema = "set_id long, tokens array<long>, n_tokens long, bitmap array<long>"
    return map_shared_key_records(
        documents, emit_postings, _BYTES_PER_WORD, build_token_sets, schema
    )
