"""Let-binding for intermediate values within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it.

    Catalyst inlines a column expression into every conditional branch that uses it. A long chain of such
    branches also makes the generated method too large for the JVM to compile. Binding the value avoids both.
    """
    return F.get(F.transform(F.array(value), func), 0)
