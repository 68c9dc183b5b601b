"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans.staging import work_folder
from newsloom.sources.catalog import Catalog
from newsloom.streaming import collection, links, topics


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest feed article per title, with the number of fetches it appeared in."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "feed-stream")
    return collection.ingest_feeds(
        spark, table_path("feed_fetches"), table_path("collector_settings"), output_dir
    )


def stream_search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, failures and articles per requested country, topic and month."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "search-stream")
    return collection.track_search_coverage(
        spark, table_path("search_responses"), output_dir
    )


def stream_link_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate link check metrics per host."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "link-stream")
    return links.track_link_health(spark, table_path("past_link_checks"), output_dir)


def stream_check_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct regional URL with its per-host request order and result from recorded HTTP responses."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "link-check-stream")
    return links.check_arriving_links(
        spark, table_path("regional_articles"), output_dir, table_path("url_replies")
    ).drop("elapsed")


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword-labelled world articles per day and topic."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "article-stream")
    return topics.count_topics(
        spark, table_path("world_articles"), table_path("topics"), output_dir
    )


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current correction for each article ID."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "correction-stream")
    return topics.take_corrections(
        spark, table_path("reviews"), table_path("topics"), output_dir
    )
