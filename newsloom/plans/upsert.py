"""Upsert rules whose results are independent of row order and batching."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Upsert:
    """Rules for merging rows that share a key.

    `sums` columns are summed and `maxima` columns take their maximum. The remaining non-key columns come
    from the first row in `order`, or the last if `latest` is set, and must include the `order` columns.
    """

    keys: Sequence[str]
    sums: Sequence[str] = ()
    maxima: Sequence[str] = ()
    order: Sequence[str] = ()
    latest: bool = False

    def combine(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Merge rows into one per key within each group defined by `group_cols`."""
        keys = [*group_cols, *self.keys]
        value_cols = [
            name for name in df.columns if name not in (*keys, *self.sums, *self.maxima)
        ]
        aggregates = [F.sum(name).alias(name) for name in self.sums] + [
            F.max(name).alias(name) for name in self.maxima
        ]
        if value_cols:
            select_row = F.max_by if self.latest else F.min_by
            aggregates.append(
                select_row(F.struct(*value_cols), F.struct(*self.order)).alias("_row")
            )
        combined = df.groupBy(*keys).agg(*aggregates)
        return combined.select(
            *[f"_row.{name}" if name in value_cols else name for name in df.columns]
        )
