"""Download specs for search responses and feed documents, and a downloader that replays recorded responses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans.deliveries import drop_duplicates_by_id
from newsloom.plans.ranking import first_per_key, top_rows_per_group
from newsloom.sources.catalog import Catalog
from newsloom.sources.search import REQUEST_KEYS
from newsloom.sources.web import FIRST_ERROR_STATUS


@dataclass(frozen=True)
class DownloadSpec:
    """Download settings for a source: its target table, request keys and retry policy."""

    source: str
    table: str
    id_col: str
    request_keys: Sequence[str]
    max_attempts: int
    good_statuses: range

    def succeeded(self) -> Column:
        """Return whether a row's `status` is a success code. The result is never null."""
        return (
            F.col("status")
            .between(self.good_statuses[0], self.good_statuses[-1])
            .eqNullSafe(True)
        )


SEARCHES = DownloadSpec(
    "search", "search_responses", "response_id", REQUEST_KEYS, 1, range(200, 201)
)
FEEDS = DownloadSpec(
    "feed",
    "feed_fetches",
    "fetch_id",
    ["feed_name"],
    3,
    range(-(2**31), FIRST_ERROR_STATUS),
)


class Downloader(Protocol):
    """Fetches responses for a DataFrame of requests."""

    def download(self, requests_df: DataFrame, spec: DownloadSpec) -> DataFrame:
        """Add `attempts`, the final `status` (null if there was no response), `body` (on success) and `fetched_at`.

        A call may process only some requests, but at least one, so results can be persisted before the next call.
        """


@dataclass(frozen=True)
class RecordedDownloads:
    """Replays recorded payloads by source. A request's n-th attempt gets its response with the n-th lowest id."""

    recordings: Mapping[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load the payload tables from a folder."""
        return cls(
            {
                spec.source: Catalog(spark, folder).table(spec.table)
                for spec in (SEARCHES, FEEDS)
            }
        )

    def download(self, requests_df: DataFrame, spec: DownloadSpec) -> DataFrame:
        """Simulate retries using ids and statuses, then load the body of only the final attempt."""
        recorded = self.recordings[spec.source]
        keys = list(spec.request_keys)
        is_success = spec.succeeded()
        metadata = recorded.select(
            *keys, spec.id_col, "status", "fetched_at"
        ).distinct()
        attempts = top_rows_per_group(
            metadata, keys, [spec.id_col], spec.max_attempts, "attempts"
        )
        final_attempts = first_per_key(
            attempts.filter(is_success | (F.col("attempts") == spec.max_attempts)),
            keys,
            ["attempts"],
        )
        bodies = (
            recorded.filter(is_success)
            .select(spec.id_col, "body")
            .join(final_attempts, spec.id_col, "left_semi")
        )
        responses = final_attempts.join(
            drop_duplicates_by_id(bodies, spec.id_col), spec.id_col, "left"
        ).drop(spec.id_col)
        defaults = {
            "attempts": F.lit(spec.max_attempts),
            "fetched_at": F.current_timestamp(),
        }
        return requests_df.join(responses, keys, "left").withColumns(
            {name: F.coalesce(name, default) for name, default in defaults.items()}
        )
