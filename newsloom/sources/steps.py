"""Persist responses after each step, so an interrupted run loses at most one step."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.plans.sizing import create_local_frame
from newsloom.sources.tables import write_observed

logger = logging.getLogger(__name__)


def process_pending_requests(
    pending: DataFrame,
    keys: Sequence[str],
    fetch: Callable[[DataFrame], DataFrame],
    path: str,
    *counts: Column
) -> tuple[DataFrame, DataFrame]:
    """Append responses to the table at `path` until every pending request, identified by `keys`, has one.

    `fetch` receives all remaining requests, so each step can use the whole cluster. It must process at least
    one request, and none twice. Returns the full table and one row of `counts` summed over the new responses.
    """
    n_remaining, totals, remaining = pending.count(), [0] * len(counts), pending
    while True:
        responses, metrics = write_observed(
            fetch(remaining), path, F.count("*").alias("_rows"), *counts, append=True
        )
        n_written, *step_counts = metrics.first()
        n_remaining, totals = n_remaining - n_written, [
            total + count for total, count in zip(totals, step_counts, strict=True)
        ]
        logger.info("Stored %d answers; %d requests are open", n_written, n_remaining)
        if n_remaining <= 0 or n_written == 0:
            return responses, create_local_frame(
                pending.sparkSession, [totals], metrics.drop("_rows").schema
            )
        # CSV reads empty strings back as null, so restore them in the join keys.
        remaining = pending.join(
            responses.fillna("", list(keys)), list(keys), "left_anti"
        )
