"""Map the arbitrary IDs of discovered topics to manually assigned article labels."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.plans.sizing import collect_small

# The assignment search visits every subset of labels, so it has up to 2 ** MAX_PAIRED_TOPICS states.
MAX_PAIRED_TOPICS = 18


def topic_label_counts(
    articles: DataFrame, topic_col: str, label_col: str, n_topics: int
) -> list[list[int]]:
    """Build a contingency matrix of articles by topic (row) and label (column), ignoring out-of-range values."""
    in_range = articles.filter(
        F.col(topic_col).between(0, n_topics - 1)
        & F.col(label_col).between(0, n_topics - 1)
    )
    counts = [[0] * n_topics for _ in range(n_topics)]
    for topic, label, n in collect_small(
        in_range.groupBy(topic_col, label_col).count(), "topic and label pairs"
    ):
        counts[topic][label] = n
    return counts


def optimal_label_assignment(counts: Sequence[Sequence[int]]) -> list[int]:
    """Return the one-to-one assignment of labels to topics that maximizes the total count.

    A majority vote per topic would give a large class several topics and a small one none.
    Ties are broken by the lowest label for the first topic, then for the second, and so on.
    """
    if len(counts) > MAX_PAIRED_TOPICS:
        raise InvalidInputError(
            f"At most {MAX_PAIRED_TOPICS} topics can be paired with labels"
        )

    @cache
    def solve(unassigned: frozenset[int]) -> tuple[int, tuple[int, ...]]:
        """Return the minimum cost (negated total count) and its labels for the last `len(unassigned)` topics."""
        candidates = []
        for label in unassigned:
            cost, remaining_labels = solve(unassigned - {label})
            candidates.append(
                (
                    cost - counts[len(counts) - len(unassigned)][label],
                    (label, *remaining_labels),
                )
            )
        return min(candidates, default=(0, ()))

    return list(solve(frozenset(range(len(counts))))[1])
