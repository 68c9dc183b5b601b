"""HTTP requests sent from the executors."""

import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Self

import pyarrow as pa
import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.errors import InvalidInputError
from newsloom.functions.urls import url_host
from newsloom.plans.ranking import top_rows_per_group
from newsloom.plans.sizing import num_shuffle_partitions
from newsloom.sources.downloads import DownloadSpec
from newsloom.sources.tables import read_table
from newsloom.sources.web import (
    FIRST_ERROR_STATUS,
    MAX_REDIRECTS,
    NOT_BEFORE,
    ReplayTransport,
    Transport,
)

USER_AGENT = "Mozilla/5.0 (compatible; newsloom)"

# Per-task and per-connection URL limits for one step. Remaining URLs are deferred to the next step.
_TASK_CHECKS = 100_000
_TASK_DOWNLOADS = 2_000
_CONNECTION_REQUESTS = 1_000


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to `hosts_per_task` hosts concurrently in each task, and sequentially within each host.

    To rate-limit each host, its URLs are partitioned across at most `connections_per_host` tasks. Each task
    sleeps `pause` seconds before a request and starts the host's URLs at least `interval` seconds apart.
    Failed downloads are retried with exponential backoff, starting at `retry_wait` seconds.

    A task starts no new URL after `step_seconds` and processes the hosts with the fewest URLs first, so a
    slow or large host leaves URLs pending instead of blocking the others. Every evaluation of a result
    resends its requests, so write results once and read them back from storage.
    """

    timeout: float = 10.0
    connections_per_host: int = 16
    hosts_per_task: int = 16
    pause: float = 0.0
    interval: float = 0.0
    retry_wait: float = 1.0
    step_seconds: float = 120.0
    open_session: Callable[[], requests.Session] = requests.Session

    def with_interval(self, seconds: float) -> Self:
        """Return a copy that uses one connection per host and starts its URLs at least `seconds` apart."""
        return replace(self, connections_per_host=1, interval=seconds)

    def request(self, urls: DataFrame) -> DataFrame:
        """Run one step of link checks without reading response bodies. Implements `Transport`."""
        response_ddl = "status int, final_url string, error string, elapsed double"
        return self._step(urls, self._check, response_ddl, _TASK_CHECKS)

    def download(self, requests_df: DataFrame, spec: DownloadSpec) -> DataFrame:
        """Run one step of downloads. Implements `Downloader`."""
        if "url" not in requests_df.columns:
            raise InvalidInputError(f"Live {spec.source} requests need an address")
        response_ddl = "attempts int, status int, body string, fetched_at timestamp"
        return self._step(
            requests_df, partial(self._download, spec), response_ddl, _TASK_DOWNLOADS
        )

    def _step(
        self,
        urls: DataFrame,
        fetch: Callable[[requests.Session, str], dict],
        response_ddl: str,
        max_rows: int,
    ) -> DataFrame:
        schema = StructType([*urls.schema, *StructType.fromDDL(response_ddl)])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for host_responses in self._ask_hosts(
                _group_by_host(batches, max_rows), fetch
            ):
                yield pa.RecordBatch.from_pylist(host_responses, arrow_schema)

        bucket = F.pmod(F.xxhash64("url"), F.lit(self.connections_per_host))
        not_before = F.col(NOT_BEFORE) if NOT_BEFORE in urls.columns else F.lit(0.0)
        bucketed = urls.withColumns(
            {"_host": url_host("url"), "_lane": bucket, "_due": not_before}
        )
        scheduled = top_rows_per_group(
            bucketed, ["_host", "_lane"], ["_due", "url"], _CONNECTION_REQUESTS, "_turn"
        )
        partitioned = scheduled.repartition(
            num_shuffle_partitions(urls.sparkSession), "_host", "_lane"
        ).sortWithinPartitions("_turn")
        return partitioned.mapInArrow(fetch_partition, schema)

    def _ask_hosts(
        self,
        host_groups: list[list[dict]],
        fetch: Callable[[requests.Session, str], dict],
    ) -> Iterator[list[dict]]:
        deadline = time.time() + self.step_seconds

        def fetch_host_urls(rows: list[dict]) -> tuple[list[dict], float]:
            responses, next_allowed_at = [], -math.inf
            with self.open_session() as session:
                session.max_redirects = MAX_REDIRECTS
                session.headers["User-Agent"] = USER_AGENT
                for row in rows:
                    start_at = max(time.time(), row["_due"], next_allowed_at)
                    if start_at > deadline and row is not host_groups[0][0]:
                        break
                    _sleep_until(start_at)
                    next_allowed_at = time.time() + self.interval
                    responses.append(row | fetch(session, row["url"]))
            return responses, next_allowed_at

        with ThreadPoolExecutor(self.hosts_per_task) as pool:
            results = list(pool.map(fetch_host_urls, host_groups))
        # Wait out every host's rate-limit interval, because the next step may start immediately.
        _sleep_until(
            max((next_allowed_at for _, next_allowed_at in results), default=0)
        )
        return (responses for responses, _ in results if responses)

    def _send(
        self, session: requests.Session, method: str, url: str
    ) -> requests.Response:
        time.sleep(self.pause)
        return session.request(
            method, url, timeout=self.timeout, allow_redirects=True, stream=True
        )

    def _check(self, session: requests.Session, url: str) -> dict:
        result = {}
        for method in ("HEAD", "GET"):
            started_at = time.monotonic() + self.pause
            try:
                with self._send(session, method, url) as response:
                    elapsed = time.monotonic() - started_at
                    result = {
                        "status": response.status_code,
                        "final_url": response.url,
                        "elapsed": elapsed,
                    }
            except Exception as error:
                # Malformed URLs and hostile servers can raise exceptions other than `RequestException`.
                return {**result, "error": _format_error(error)}
            if result["status"] < FIRST_ERROR_STATUS:
                break
        return result

    def _download(
        self, spec: DownloadSpec, session: requests.Session, url: str
    ) -> dict:
        for attempt in range(1, spec.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.retry_wait * 2 ** (attempt - 2))
            result = {"attempts": attempt, "fetched_at": datetime.now(UTC)}
            # As in `_check`, an exception must not fail the task. It counts as an attempt with no response.
            with suppress(Exception), self._send(session, "GET", url) as response:
                if response.status_code in spec.good_statuses:
                    return result | {
                        "status": response.status_code,
                        "body": _decode_body(response),
                    }
                result["status"] = response.status_code
        return result


def open_transport(spark: SparkSession, transport: Transport | str | None) -> Transport:
    """Return the given transport, a `ReplayTransport` if given a path, or an `HttpTransport` by default."""
    if isinstance(transport, str):
        return ReplayTransport(
            read_table(
                spark, transport, ["url", "location", "head_status", "get_status"]
            )
        )
    return transport or HttpTransport()


def _group_by_host(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> list[list[dict]]:
    """Group a task's first `max_rows` rows by host, smallest group first."""
    rows_by_host = defaultdict(list)
    for batch in batches:
        for row in batch[:max_rows].to_pylist():
            rows_by_host[row["_host"]].append(row)
        max_rows = max(0, max_rows - len(batch))
    return sorted(rows_by_host.values(), key=lambda rows: (len(rows), rows[0]["_due"]))


def _sleep_until(timestamp: float) -> None:
    time.sleep(max(0.0, timestamp - time.time()))


def _decode_body(response: requests.Response) -> str:
    """Decode the body, trying UTF-8 first because servers often omit or misreport their charset."""
    try:
        return response.content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return response.text


def _format_error(error: Exception) -> str:
    if isinstance(error, requests.Timeout):
        return "timeout"
    if isinstance(error, requests.ConnectionError):
        return "connection_error"
    if isinstance(error, requests.TooManyRedirects):
        return "too_many_redirects"
    return str(error) or type(error).__name__
