"""Deterministic samples, splits and folds with exact quotas.

Randomness comes from a hash of each row's ID, so the same input yields the same sample regardless
of row order, partitioning or task recomputation.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.literals import lookup
from newsloom.plans.ranking import (
    first_per_key,
    hash_bucket,
    top_rows,
    top_rows_per_group,
    range_bucket,
    with_row_number,
)
from newsloom.plans.sizing import collect_small

SEED = 42
TEST_FRACTION = 0.15
MONTH_KEYS = ["country", "topic", "year", "month"]

ClassCounts = Mapping[int | str, int]


def random_key(namespace: str, seed: int, *id_cols: str) -> Column:
    """Return a uniformly distributed 63-bit hash per row. Keys in different namespaces are independent."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{namespace}:{seed}"), *id_cols), 1)


def text_fold(text_col: str, n_folds: int, seed: int = SEED) -> Column:
    """Hash the text to a zero-based fold, so duplicate texts cannot leak between training and test data."""
    if n_folds < 2:
        raise InvalidInputError("There must be at least two folds")
    return (random_key("text-fold", seed, text_col) % n_folds).cast("int")


def sample_rows(
    frame: DataFrame, n: int, rank_col: str, *, id_col: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Sample `n` rows uniformly at random, or all rows if there are fewer, numbered from 1 in `rank_col`."""
    return top_rows(frame, [random_key("rows", seed, id_col), id_col], n, rank_col)


def sample_per_month(
    articles: DataFrame,
    n: int = 1,
    *,
    id_cols: Sequence[str] = ("row_id",),
    seed: int = SEED,
) -> DataFrame:
    """Sample up to `n` articles per country, topic, year and month, adding the group size as `n_candidates`."""
    candidates = articles.dropna(subset=MONTH_KEYS)
    sort_keys = [random_key("month", seed, *id_cols), *id_cols]
    n_candidates = F.count("*").alias("n_candidates")
    if n == 1:
        return first_per_key(candidates, MONTH_KEYS, sort_keys, n_candidates)
    sampled = top_rows_per_group(candidates, MONTH_KEYS, sort_keys, n, "_draw").drop(
        "_draw"
    )
    return sampled.join(candidates.groupBy(*MONTH_KEYS).agg(n_candidates), MONTH_KEYS)


def _sample_per_class(
    frame: DataFrame,
    class_col: str,
    quota_fn: Callable[[ClassCounts], ClassCounts],
    id_col: str,
    seed: int,
) -> tuple[DataFrame, ClassCounts]:
    """Sample each class's quota by lowest random key, returning the rows (numbered in `draw_no`) and the quotas.

    A first pass builds a histogram of key bit lengths per class. This gives the exact bit length cutoff that
    covers the quota, so only about twice the quota is shuffled and sorted, regardless of class size.
    """
    key = random_key("class", seed, id_col)
    bit_length = F.length(F.bin(key))
    labelled = frame.filter(F.col(class_col).isNotNull())
    histogram = sorted(
        collect_small(
            labelled.groupBy(class_col, bit_length).count(), "classes and key lengths"
        )
    )
    sizes = Counter()
    for label, _, count in histogram:
        sizes[label] += count
    quotas = quota_fn(sizes)
    cumulative_counts, max_bit_lengths = Counter(), {}
    for label, length, count in histogram:
        if cumulative_counts[label] < quotas[label]:
            max_bit_lengths[label] = length
        cumulative_counts[label] += count

    sampled = (
        labelled.filter(bit_length <= lookup(class_col, max_bit_lengths, "int"))
        .withColumn(
            "draw_no",
            F.row_number().over(Window.partitionBy(class_col).orderBy(key, id_col)),
        )
        .filter(F.col("draw_no") <= lookup(class_col, quotas, "bigint"))
        .withColumn("class_size", lookup(class_col, sizes, "bigint"))
    )
    return sampled, quotas


def _capped_quotas(cap: int) -> Callable[[ClassCounts], ClassCounts]:
    return lambda sizes: {label: min(size, cap) for label, size in sizes.items()}


def cap_per_class(
    examples: DataFrame, cap: int, *, id_col: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Downsample each `label` to `cap` rows, adding `draw_no` and `class_size`. Smaller classes keep all rows."""
    return _sample_per_class(examples, "label", _capped_quotas(cap), id_col, seed)[0]


def proportional_sample(
    frame: DataFrame,
    class_col: str,
    n: int,
    *,
    name_col: str | None = None,
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Return a stratified sample of up to `n` rows, ranked by class name.

    Each class's quota is proportional to its size, with a minimum of one row.
    """

    def compute_quotas(sizes: ClassCounts) -> ClassCounts:
        total = sum(sizes.values())
        return {
            label: min(size, max(1, n * size // total)) for label, size in sizes.items()
        }

    sampled, _ = _sample_per_class(frame, class_col, compute_quotas, id_col, seed)
    return top_rows(sampled, [name_col or class_col, class_col, "draw_no"], n).drop(
        "draw_no"
    )


def held_out_quotas(sizes: ClassCounts, fraction: float) -> dict[int | str, int]:
    """Allocate `ceil(fraction * rows)` holdout rows to classes by largest remainder, breaking ties by lowest label."""
    if not 0 <= fraction < 1:
        raise InvalidInputError(
            f"A held-out share must be at least 0 and below 1, not {fraction}"
        )
    total = sum(sizes.values())
    n_holdout = math.ceil(Fraction(str(fraction)) * total)
    exact_quotas = {
        label: Fraction(n_holdout * size, total or 1) for label, size in sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _assign_splits(
    ranked: DataFrame,
    position: Column,
    sizes: ClassCounts,
    test_fraction: float,
    val_fraction: float,
) -> DataFrame:
    test_quotas = held_out_quotas(sizes, test_fraction)
    val_quotas = held_out_quotas(
        {label: size - test_quotas[label] for label, size in sizes.items()},
        val_fraction,
    )
    val_position = position - lookup("label", test_quotas, "bigint")
    train_position = val_position - lookup("label", val_quotas, "bigint")
    is_test = val_position <= 0
    is_val = train_position <= 0
    return ranked.withColumns(
        {
            "split": F.when(is_test, "test")
            .when(is_val, "validation")
            .otherwise("train"),
            "draw_no": F.when(is_test, position)
            .when(is_val, val_position)
            .otherwise(train_position),
        }
    )


def capped_split(
    examples: DataFrame,
    cap: int,
    test_fraction: float = TEST_FRACTION,
    val_fraction: float = 0.0,
    *,
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Downsample as in `cap_per_class`, then split as in `stratified_split`, using a single random ordering."""
    sampled, quotas = _sample_per_class(
        examples, "label", _capped_quotas(cap), id_col, seed
    )
    return _assign_splits(
        sampled.drop("class_size"),
        F.col("draw_no"),
        quotas,
        test_fraction,
        val_fraction,
    )


def stratified_split(
    examples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    val_fraction: float = 0.0,
    *,
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a random `split` with exact quotas per `label`, and `draw_no`, the row number within label and split.

    `val_fraction` applies to the rows that remain after the test rows are held out.
    """
    labelled = examples.filter(F.col("label").isNotNull())
    sizes = dict(collect_small(labelled.groupBy("label").count(), "classes"))
    key = random_key("split", seed, id_col)
    ranked = with_row_number(
        labelled, ["label"], [key, id_col], hash_bucket(labelled, key)
    )
    with_split = _assign_splits(
        ranked, F.col("position"), sizes, test_fraction, val_fraction
    )
    return with_split.drop("position", "position_total")


def stratified_folds(
    examples: DataFrame,
    k: int = 5,
    *,
    id_col: str = "row_id",
    tier: Column | None = None,
) -> DataFrame:
    """Add `fold` by splitting each label's rows, in ID order, into `k` contiguous folds, larger folds first.

    `tier` is an optional small integer sort key that takes precedence over the ID.
    """
    labelled = examples.filter(F.col("label").isNotNull())
    bucket = range_bucket(labelled, id_col)
    if tier is not None:
        bucket = F.shiftleft(tier.cast("bigint"), 32) + bucket
    ranked = with_row_number(labelled, ["label"], [id_col], bucket)
    index = F.col("position") - 1
    size = F.col("position_total")
    base_size, n_large = F.floor(size / k), size % k
    in_large_fold = index < n_large * (base_size + 1)
    fold = F.when(in_large_fold, F.floor(index / (base_size + 1))).otherwise(
        F.floor((index - n_large) / base_size)
    )
    return ranked.withColumn("fold", (fold + 1).cast("int")).drop(
        "position", "position_total"
    )
