"""Lossy counting (Manku and Motwani, 2002) to find the most frequent terms without shuffling rare ones.

A summary is a table with columns `term`, `occurrences`, `df` and `excess`. A single row with a null
term stores the total occurrence count and, in `excess`, the summary's error bound. A tracked term's
true count lies between `occurrences` and `excess` plus the error bound, an interval no wider than the
error bound. An untracked term's count is at most the error bound.

All counts are additive, so summaries of different texts can be merged by summing, in any order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.arrow import split_batches
from newsloom.plans.ranking import top_n_rows

_SUM_COLUMNS = ("occurrences", "df", "excess")
_SUMMARY_SCHEMA = pa.schema(
    {"term": pa.string()} | dict.fromkeys(_SUM_COLUMNS, pa.int64())
)
# Each batch's counts are merged with all tracked terms, so smaller batches would be slower.
_COUNT_BATCH_BYTES = 4 * 1024 * 1024
_MAX_HELD_TERMS = 500_000

# Returns the distinct `term` values of a batch with their `occurrences` and `df`.
TermCounter = Callable[[pa.RecordBatch], pa.Table]


@dataclass(frozen=True)
class HeavyHitters:
    """A summary's candidate frequent terms in rank order, each with an upper bound `at_most` on its count."""

    terms: pa.Table
    n_total: int
    error: int


def summarise(
    texts: DataFrame, tally: TermCounter, resolution: int | None, min_listed: int = 0
) -> DataFrame:
    """Build a summary with an error of at most one per `resolution` occurrences, or an exact one for None.

    After each batch, a task prunes the terms that its error budget allows, always keeping its `min_listed`
    most frequent. It therefore holds at most about `resolution` terms and emits far fewer. If a high-resolution
    or exact summary exceeds `_MAX_HELD_TERMS`, the task flushes its partial counts for Spark to aggregate.
    """
    if resolution is not None and resolution < 1:
        raise InvalidInputError("The resolution must be at least 1")
    flush_threshold = max(_MAX_HELD_TERMS, min_listed)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _SUMMARY_SCHEMA.empty_table()
        n_total = 0
        error = 0
        for counts in map(tally, split_batches(batches, _COUNT_BATCH_BYTES)):
            n_total += int(counts["occurrences"].to_numpy().sum())
            summary = _merge_counts(
                summary,
                counts.append_column("excess", counts["occurrences"]).cast(
                    _SUMMARY_SCHEMA
                ),
            )
            if resolution and (error_budget := n_total // resolution - error):
                summary = _prune_summary(summary, error_budget, min_listed)
                error = error + error_budget
            if len(summary) > flush_threshold:
                yield from summary.to_batches()
                summary = _SUMMARY_SCHEMA.empty_table()
        yield from summary.to_batches()
        yield pa.record_batch([[None], [n_total], [0], [error]], schema=_SUMMARY_SCHEMA)

    return merge_summaries(
        texts.mapInArrow(
            summarise_partition, "term string, occurrences long, df long, excess long"
        )
    )


def merge_summaries(rows: DataFrame) -> DataFrame:
    """Merge the rows of several summaries into one with the lowest of their resolutions."""
    return rows.groupBy("term").agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])


def leaders(summary: DataFrame, n: int, by: str = "excess") -> HeavyHitters:
    """Return the top `n` terms by upper bound, or by lower bound if `by="occurrences"`; ties in code point order."""
    rows = top_n_rows(
        summary, [F.isnotnull("term"), F.desc(by), "term"], n + 1
    ).toArrow()
    n_total, error = (
        sum(rows[name][:1].to_pylist()) for name in ("occurrences", "excess")
    )
    upper_bounds = pa.array(rows["excess"].to_numpy() + error)
    return HeavyHitters(
        rows.append_column("at_most", upper_bounds).drop_columns("excess")[1:],
        n_total,
        error,
    )


def possibly_common(texts: DataFrame, tally: TermCounter, one_in: int) -> HeavyHitters:
    """Return every term with a relative frequency of at least 1 / `one_in`, plus some false positives near it.

    The summary's error is at most half that threshold. Every candidate is therefore guaranteed to reach
    half the threshold, which limits the result to 2 * `one_in` terms for any input.
    """
    top = leaders(summarise(texts, tally, 2 * one_in), 2 * one_in)
    return replace(
        top,
        terms=top.terms.filter(
            pa.array(top.terms["at_most"].to_numpy() * one_in >= top.n_total)
        ),
    )


def _merge_counts(summary: pa.Table, counts: pa.Table) -> pa.Table:
    if not len(summary):
        return counts
    sums = (
        pa.concat_tables([summary, counts])
        .group_by("term", use_threads=False)
        .aggregate([(c, "sum") for c in _SUM_COLUMNS])
    )
    return sums.rename_columns(_SUMMARY_SCHEMA.names)


def _prune_summary(summary: pa.Table, error_budget: int, min_listed: int) -> pa.Table:
    """Subtract `error_budget` from each term's excess and drop terms that reach zero, keeping at least `min_listed`."""
    excess = np.maximum(summary["excess"].to_numpy() - error_budget, 0)
    keep_mask = excess > 0
    if keep_mask.sum() < min_listed:
        keep_mask[np.argsort(summary["occurrences"].to_numpy())[-min_listed:]] = True
    return summary.set_column(
        _SUMMARY_SCHEMA.get_field_index("excess"), "excess", pa.array(excess)
    ).filter(keep_mask)
