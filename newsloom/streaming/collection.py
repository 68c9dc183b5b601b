"""Streaming ingestion of feed fetches and search responses from a running collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.collection import feed_articles
from newsloom.plans.ranking import first_per_key
from newsloom.plans.upsert import Upsert
from newsloom.sources.batches import BatchTable
from newsloom.sources.feeds import parse_feed_entries
from newsloom.sources.lookups import CollectorSettings
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.search import REQUEST_KEYS, response_outcomes
from newsloom.streaming.runner import TriggerConfig, read_stream, run_stream

TITLES = BatchTable(
    "titles",
    "title string, fetch_id bigint, position int, source_name string, country string, url string, "
    "published_at timestamp, n_fetches bigint, last_fetched_at timestamp",
    Upsert(
        ["title"],
        sums=["n_fetches"],
        maxima=["last_fetched_at"],
        order=["fetch_id", "position"],
    ),
)
COVERAGE = BatchTable(
    "coverage",
    "country string, topic string, month_start date, n_responses bigint, n_failed bigint, n_articles bigint, "
    "last_fetched_at timestamp",
    Upsert(
        REQUEST_KEYS,
        sums=["n_responses", "n_failed", "n_articles"],
        maxima=["last_fetched_at"],
    ),
)


def ingest_feeds(
    spark: SparkSession,
    fetches: str,
    settings: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert feed articles into the `titles` table, keeping the earliest article for each title.

    Redelivered fetches are deduplicated however late they arrive, and malformed documents produce no rows.
    """
    feeds = CollectorSettings.read(spark, settings).feeds

    def write_batch(entries: DataFrame, output_dir: str, batch_id: int) -> None:
        articles = feed_articles(entries, feeds).select(
            *(
                "title",
                "fetch_id",
                "position",
                "source_name",
                "country",
                "url",
                "published_at",
            ),
            F.lit(1).cast("bigint").alias("n_fetches"),
            F.col("fetched_at").alias("last_fetched_at"),
        )
        TITLES.write(
            first_per_key(articles, ["fetch_id", "title"], ["position"]),
            output_dir,
            batch_id,
        )

    fetch_stream = read_stream(spark, fetches, SCHEMAS["feed_fetches"], pace)
    run_stream(parse_feed_entries(fetch_stream), write_batch, output, pace)
    return TITLES.read(spark, output)


def track_search_coverage(
    spark: SparkSession,
    responses: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert response, failure and article counts for each request into the `coverage` table."""
    outcomes = response_outcomes(
        read_stream(spark, responses, SCHEMAS["search_responses"], pace)
    ).select(
        *REQUEST_KEYS,
        F.lit(1).alias("n_responses"),
        F.col("failed").cast("int").alias("n_failed"),
        "n_articles",
        F.col("fetched_at").alias("last_fetched_at"),
    )
    run_stream(outcomes, COVERAGE.write, output, pace)
    return COVERAGE.read(spark, output)
