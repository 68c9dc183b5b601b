"""Post-processing for arrays of class scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.binding import evaluate_once


def is_finite_vector(vector: Column, size: int) -> Column:
    """Return true if the vector is exactly `size` finite numbers, otherwise false or null (a filter drops both)."""
    # NaN sorts above infinity, and `array_contains` returns null if there is no match and an element is null.
    return (
        (F.size(vector) == size)
        & (F.array_max(vector) < math.inf)
        & ~F.array_contains(vector, F.lit(-math.inf).cast("float"))
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the first occurrence of the highest score."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_margin(scores: Column) -> Column:
    """Return the difference between the two highest scores, or 0 if they are tied."""
    return F.array_max(scores) - F.get(F.sort_array(scores, asc=False), 1)


def softmax(logits: Column) -> Column:
    """Compute a numerically stable softmax in double precision."""

    def normalize(exponentials: Column) -> Column:
        total = F.aggregate(exponentials, F.lit(0.0), lambda acc, value: acc + value)
        return evaluate_once(
            total,
            lambda divisor: F.transform(exponentials, lambda value: value / divisor),
        )

    def shift_and_exponentiate(max_logit: Column) -> Column:
        return F.transform(
            logits, lambda logit: F.exp(logit.cast("double") - max_logit)
        )

    return evaluate_once(
        evaluate_once(F.array_max(logits).cast("double"), shift_and_exponentiate),
        normalize,
    )
