"""Jobs that download search responses and feed documents into tables for downstream jobs."""

import time
from collections.abc import Sequence
from datetime import date
from functools import partial
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.coverage import collection_gaps
from newsloom.plans.ranking import hash_bucket, with_row_number
from newsloom.plans.staging import materialize, run_concurrently
from newsloom.sources import search
from newsloom.sources.downloads import (
    FEEDS,
    SEARCHES,
    Downloader,
    DownloadSpec,
    RecordedDownloads,
)
from newsloom.sources.http import HttpTransport
from newsloom.sources.lookups import CollectorSettings
from newsloom.sources.search import REQUEST_KEYS, RESPONSE_COLUMNS
from newsloom.sources.steps import process_pending_requests
from newsloom.sources.tables import has_part_files, read_table

# Search APIs throttle clients; one connection with a delay between requests stays within public rate limits.
RATE_LIMITED_TRANSPORT = HttpTransport(timeout=30.0, connections_per_host=1, pause=1.5)


def download_sources(
    spark: SparkSession,
    settings: str,
    output: str,
    as_of: date,
    search_url: str | None = None,
    feed_urls: str | None = None,
    countries: Sequence[str] | None = None,
    topics: Sequence[str] | None = None,
    days_back: int = search.DAYS_BACK,
    transport: Downloader | str | None = None,
) -> DataFrame:
    """Send each planned search once, attempt each feed up to three times, and store the responses.

    Writes `search_responses.parquet` and `feed_fetches.parquet` for `collect-corpus`. Requests use
    rate-limited HTTP, with URLs from the `search_url` template (see `fetch-search-responses`) and the
    `feed_urls` table, unless `transport` is a custom downloader or a directory of recorded payloads.
    Responses are checkpointed every few minutes and requests with a response in `output` are skipped, so
    an interrupted run can resume. Returns the outcome of each request, including failed ones.
    """
    config = CollectorSettings.read(spark, settings)
    searches = search.request_grid(config.targets(countries, topics), as_of, days_back)
    feeds = config.feeds
    if search_url:
        searches = searches.withColumn("url", _render_template(search_url))
    if feed_urls:
        feeds = feeds.join(_read_feed_urls(spark, feed_urls), "feed_name", "left")
    if isinstance(transport, str):
        transport = RecordedDownloads.read(spark, transport)

    def fetch(
        requests: DataFrame, spec: DownloadSpec, request_name: Column
    ) -> DataFrame:
        path = f"{output}/{spec.table}.parquet"
        if has_part_files(spark, path):
            requests = requests.join(
                read_table(spark, path), list(spec.request_keys), "left_anti"
            )
        responses = _download(requests, spec, transport or RATE_LIMITED_TRANSPORT, path)
        outcomes = responses.withColumns(
            {
                "source": F.lit(spec.source),
                "request": request_name,
                "ok": spec.succeeded(),
            }
        )
        return outcomes.select("source", "request", "attempts", "ok", "status", "body")

    search_name = F.concat_ws("|", "country", "topic", search.start_stamp())
    tasks = [
        partial(fetch, searches, SEARCHES, search_name),
        partial(fetch, feeds, FEEDS, F.col("feed_name")),
    ]
    search_outcomes, feed_outcomes = run_concurrently(spark, tasks)
    return search_outcomes.union(feed_outcomes)


def fetch_search_responses(
    spark: SparkSession,
    settings: str,
    url_template: str,
    responses: str,
    as_of: date,
    days_back: int = search.DAYS_BACK,
    web: HttpTransport = RATE_LIMITED_TRANSPORT,
) -> None:
    """Send the monthly search requests that have not yet succeeded and append the responses.

    `url_template` takes request fields as placeholders: {query}, {start_stamp}, {end_stamp} and
    {max_records}. Responses are checkpointed every few minutes, so an interrupted run loses little work.
    """
    requests = search.request_grid(
        CollectorSettings.read(spark, settings).targets(), as_of, days_back
    )
    if has_part_files(spark, responses):
        gaps = collection_gaps(
            requests,
            search.response_outcomes(read_table(spark, responses, RESPONSE_COLUMNS)),
        )
        requests = requests.join(
            gaps.filter(F.col("reason") != "no_articles"), REQUEST_KEYS, "left_semi"
        )
    _download(
        requests.withColumn("url", _render_template(url_template)),
        SEARCHES,
        web,
        responses,
    )


def fetch_feeds(
    spark: SparkSession, feeds: str, fetches: str, web: HttpTransport = HttpTransport()
) -> None:
    """Poll every feed in a table of `feed_name` and `url` once, and append the documents."""
    _download(_read_feed_urls(spark, feeds), FEEDS, web, fetches)


def _read_feed_urls(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_table(spark, path, ["feed_name", "url"])
        .select("feed_name", "url")
        .dropna()
        .distinct()
    )


def _download(
    requests: DataFrame, spec: DownloadSpec, transport: Downloader, path: str
) -> DataFrame:
    """Send the requests, append the responses to the table at `path` and return that table."""

    def fetch_batch(batch: DataFrame) -> DataFrame:
        responses = transport.download(batch, spec)
        return responses.select(
            spec.id_col, *spec.request_keys, "status", "body", "fetched_at", "attempts"
        )

    requests_with_ids = materialize(
        _assign_request_ids(requests, spec.id_col), "requests"
    )
    return process_pending_requests(
        requests_with_ids, [spec.id_col], fetch_batch, path
    )[0]


def _render_template(template: str) -> Column:
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts += (
            [F.lit(text), F.url_encode(F.col(field).cast("string"))]
            if field
            else [F.lit(text)]
        )
    return F.concat(*parts)


def _assign_request_ids(requests: DataFrame, id_col: str) -> DataFrame:
    row_hash = F.xxhash64(*requests.columns)
    numbered = with_row_number(
        requests, [], [row_hash, *requests.columns], hash_bucket(requests, row_hash)
    )
    # Offset the row numbers by the current timestamp so that IDs increase across runs.
    return numbered.withColumn(id_col, F.col("position") + time.time_ns()).drop(
        "position", "position_total"
    )
