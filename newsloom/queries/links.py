"""Queries on the reachability of article links."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import links as jobs
from newsloom.operators import links
from newsloom.plans.staging import work_folder
from newsloom.sources.catalog import Catalog
from newsloom.sources.web import ReplayTransport


def check_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each distinct regional URL by replaying recorded HTTP responses."""
    catalog = Catalog(spark, data_dir)
    output_dir = work_folder(spark, "link-check")
    transport = ReplayTransport(catalog.table("url_replies"))
    results = jobs.check_links(
        spark,
        catalog.path("regional_articles"),
        f"{output_dir}/results.parquet",
        output_dir,
        transport,
    )
    return results.drop("elapsed")


def keep_reachable_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional articles whose URL has a successful stored link check."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "link-filter")
    reachable_articles = jobs.keep_reachable_articles(
        spark,
        table_path("regional_articles"),
        table_path("past_link_checks"),
        output_dir,
    )
    return reachable_articles.select("row_id", "source", "country", "title", "url")


def link_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored link checks with totals and the most common failures."""
    return links.link_health(Catalog(spark, data_dir).table("past_link_checks"))


def reachability_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize article reachability per publisher domain."""
    catalog = Catalog(spark, data_dir)
    return links.reachability_by_domain(
        catalog.table("regional_articles"), catalog.table("past_link_checks")
    )


def distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs to check, each with its first article and article count."""
    return links.distinct_urls(Catalog(spark, data_dir).table("regional_articles"))
