"""Streaming jobs that check the links of incoming articles and aggregate link-check results."""

import heapq
import math
import time
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsloom.errors import InvalidInputError
from newsloom.functions.text import or_empty
from newsloom.functions.urls import url_host
from newsloom.operators.links import RESULT_SCHEMA, link_ok, probe_urls
from newsloom.plans.joins import skew_aware_join
from newsloom.plans.ranking import hash_bucket, with_row_number
from newsloom.plans.sizing import collect_small
from newsloom.plans.staging import cached
from newsloom.plans.upsert import Upsert
from newsloom.sources.batches import BatchTable
from newsloom.sources.http import open_transport
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.web import NOT_BEFORE, Transport
from newsloom.streaming.runner import (
    TriggerConfig,
    read_stream,
    run_stream,
    running_stream,
)

_HEALTH_COUNTS = ("n_checked", "n_ok", "n_broken", "n_timeouts", "n_timed")
HOSTS = BatchTable(
    "hosts",
    ", ".join(
        [
            "host string",
            *(f"{name} bigint" for name in _HEALTH_COUNTS),
            "total_elapsed double",
        ]
    ),
    Upsert(["host"], sums=[*_HEALTH_COUNTS, "total_elapsed"]),
)
MENTIONS = BatchTable(
    "mentions", "url string, n_articles bigint", Upsert(["url"], sums=["n_articles"])
)
QUEUE = BatchTable(
    "queue", f"url string, host string, host_turn bigint, {NOT_BEFORE} double"
)
RESULTS = BatchTable("results.parquet", RESULT_SCHEMA)

# Polling interval while the queue is empty, in seconds.
_IDLE_WAIT_SECONDS = 5
# Look-ahead window in seconds, and maximum batches per step. Excess batches are deferred to the next step.
_LOOK_AHEAD, _STEP_BATCHES = 120, 1_000


def track_link_health(
    spark: SparkSession,
    results: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running link-check totals in the `hosts` table and return health metrics for each host."""
    checks = read_stream(spark, results, SCHEMAS["past_link_checks"], pace)
    is_ok = link_ok(checks)
    elapsed = F.when(F.abs("elapsed") < math.inf, F.col("elapsed"))
    metrics = checks.select(
        url_host("url").alias("host"),
        F.lit(1).alias("n_checked"),
        is_ok.cast("int").alias("n_ok"),
        (~is_ok).cast("int").alias("n_broken"),
        F.col("error").eqNullSafe("timeout").cast("int").alias("n_timeouts"),
        elapsed.isNotNull().cast("int").alias("n_timed"),
        elapsed.alias("total_elapsed"),
    )
    run_stream(metrics, HOSTS.write, output, pace)
    mean_elapsed = F.try_divide("total_elapsed", "n_timed")
    return (
        HOSTS.read(spark, output)
        .withColumn("mean_elapsed", mean_elapsed)
        .drop("n_timed", "total_elapsed")
    )


def check_arriving_links(
    spark: SparkSession,
    articles: str,
    output: str,
    transport: Transport | str | None = None,
    checks_per_minute: float = 60.0,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Check each distinct URL in the article stream once, rate-limited to `checks_per_minute` per host.

    The stream counts articles per URL in `mentions` and adds new URLs to `queue`, each with a sequence
    number and earliest request time derived from per-host rate-limit state. Concurrently, due URLs are
    checked in steps and appended to `results.parquet`. Steps are time-limited: a slow or busy host's remaining
    URLs are deferred to the next step, so they block neither other hosts nor new articles. Each step reads only
    batches with a due URL, so it does not slow down as results accumulate. A restart resumes with the URLs
    that have no stored result. `transport` works as in `check-links`; replayed responses are never throttled.
    """
    if checks_per_minute <= 0:
        raise InvalidInputError("A host's budget must be above 0 checks per minute")
    interval = 60 / checks_per_minute
    throttled_transport = open_transport(spark, transport).with_interval(interval)
    article_stream = read_stream(spark, articles, SCHEMAS["regional_articles"], pace)
    backlog = _Backlog(spark, output)

    def enqueue_batch(events: DataFrame, _: str, batch_id: int) -> None:
        _enqueue(interval, events, output, batch_id)
        backlog.add(batch_id)

    with running_stream(
        _build_link_events(article_stream, interval), enqueue_batch, output, pace
    ) as query:
        while True:
            is_terminated = not query.isActive
            if not backlog.step(throttled_transport):
                query.awaitTermination(_IDLE_WAIT_SECONDS)
                if is_terminated:
                    return read_checked_links(spark, output)


def read_checked_links(spark: SparkSession, output: str) -> DataFrame:
    """Read each URL checked so far by `check_arriving_links`, with its sequence number, result and article count."""
    checked_df = (
        QUEUE.read(spark, output)
        .drop(NOT_BEFORE)
        .join(RESULTS.read(spark, output), "url")
    )
    return checked_df.join(MENTIONS.read(spark, output), "url")


def _build_link_events(articles: DataFrame, interval: float) -> DataFrame:
    """Build a stream of `mentions` (URL counts), `new` (first-seen URLs) and `grant` (per-host request slots) events.

    Rows are pre-aggregated before both shuffles, so a hot URL or host sends few rows to its state partition.
    """

    def allocate_slots(
        key: tuple, counts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        n_new = sum(int(pdf["n"].sum()) for pdf in counts)
        n_allocated, next_slot_time = state.get if state.exists else (0, 0.0)
        start_time = max(next_slot_time, state.getCurrentProcessingTimeMs() / 1000)
        state.update((n_allocated + n_new, start_time + n_new * interval))
        yield pd.DataFrame({"host": key, "n_taken": n_allocated, "start": start_time})

    mentions = _count_within_partitions(articles, or_empty("url"), "url")
    new_urls = mentions.select("url").dropDuplicates()
    allocations = (
        _count_within_partitions(new_urls, url_host("url"), "host")
        .groupBy("host")
        .applyInPandasWithState(
            allocate_slots,
            outputStructType="host string, n_taken bigint, start double",
            stateStructType="n_taken bigint, free_at double",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    events = mentions.withColumn("kind", F.lit("mentions"))
    for kind, frame in (("new", new_urls), ("grant", allocations)):
        events = events.unionByName(
            frame.withColumn("kind", F.lit(kind)), allowMissingColumns=True
        )
    return events


def _count_within_partitions(frame: DataFrame, value: Column, name: str) -> DataFrame:
    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(batch.column(0).value_counts().flatten(), [name, "n"])
            for batch in batches
        )

    return frame.select(value).mapInArrow(count_values, f"{name} string, n bigint")


def _enqueue(interval: float, events: DataFrame, output: str, batch_id: int) -> None:
    with cached(events):
        mentions, new_urls, allocations = (
            events.where(F.col("kind") == kind) for kind in ("mentions", "new", "grant")
        )
        MENTIONS.write(
            mentions.select("url", F.col("n").alias("n_articles")), output, batch_id
        )
        # A retried batch would get the same sequence numbers, and checks of the queued copy may be in progress.
        if QUEUE.has(events.sparkSession, output, batch_id):
            return
        url_hash = F.xxhash64("url")
        urls = new_urls.select("url", url_host("url").alias("host"))
        allocated_df = skew_aware_join(
            urls, allocations.select("host", "n_taken", "start"), "host", id_col="url"
        )
        ranked_df = with_row_number(
            allocated_df, ["host"], [url_hash, "url"], hash_bucket(urls, url_hash)
        )
        position = F.col("position")
        schedule_cols = {
            "host_turn": F.col("n_taken") + position,
            NOT_BEFORE: F.col("start") + (position - 1) * interval,
        }
        QUEUE.write(ranked_df.withColumns(schedule_cols), output, batch_id)


class _Backlog:
    """Tracks queued batches that may contain unchecked URLs, with a lower bound on each batch's due time.

    Results are stored under the batch that queued their URL, so each batch is compared only with its own results.
    This state needs no checkpoint: after a restart, every batch is treated as due until a step inspects it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self._due = dict.fromkeys(QUEUE.numbers(spark, output), 0.0)

    def add(self, batch_id: int) -> None:
        """Register a newly queued batch. The streaming thread may call this while a step is running."""
        self._due[batch_id] = 0.0

    def step(self, transport: Transport) -> bool:
        """Check a subset of the pending URLs and store the results. Return False if the backlog is empty."""
        batch_ids = self._upcoming()
        if not batch_ids:
            return False
        queued_df, checked_df = (
            table.read_numbered(self._spark, self._output, batch_ids)
            for table in (QUEUE, RESULTS)
        )
        with cached(
            queued_df.join(checked_df, "url", "left_anti").select(
                "url", NOT_BEFORE, "batch"
            )
        ) as pending_df:
            pending_due_times = dict(
                collect_small(
                    pending_df.groupBy("batch").min(NOT_BEFORE),
                    "batches",
                    _STEP_BATCHES,
                )
            )
            self._due.update(pending_due_times)
            for batch_id in batch_ids - pending_due_times.keys():
                del self._due[batch_id]
            # A live transport blocks until its first URL is due, so skip the checks if another batch is due much sooner.
            if self._upcoming() & pending_due_times.keys():
                results = probe_urls(pending_df.drop("batch"), transport)
                RESULTS.append(
                    results.join(pending_df.select("url", "batch"), "url"), self._output
                )
        return True

    def _upcoming(self) -> set[int]:
        due_times = self._due.copy()
        cutoff = max(time.time(), min(due_times.values(), default=0.0)) + _LOOK_AHEAD
        return {
            batch_id
            for batch_id in heapq.nsmallest(_STEP_BATCHES, due_times, due_times.get)
            if due_times[batch_id] <= cutoff
        }
