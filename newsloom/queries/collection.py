"""Queries on payloads, collected articles and collection coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.dates import start_of_day
from newsloom.jobs import collection as jobs
from newsloom.jobs import fetching
from newsloom.jobs.corpus import convert_articles
from newsloom.jobs.reports import report_collection
from newsloom.operators import cleaning, collection, coverage, sampling
from newsloom.operators.collection import SEARCH
from newsloom.operators.sampling import MONTH_KEYS
from newsloom.plans.staging import work_folder
from newsloom.sources import feeds, search
from newsloom.sources.catalog import Catalog

# Date of the collection run recorded in the standard tables.
RUN_DATE = date(2025, 11, 20)


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly search requests for every country and topic, flagging those still pending."""
    settings = Catalog(spark, data_dir).settings()
    targets = search.mark_pending(
        settings.targets(), search.covered_pairs(settings.search_state)
    )
    requests = search.request_grid(targets, RUN_DATE)
    return requests.select(
        *search.REQUEST_KEYS,
        "query",
        "start_stamp",
        "end_stamp",
        "max_records",
        "pending",
    )


def download_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each planned search and feed poll, replaying stored payloads in place of network calls."""
    settings = Catalog(spark, data_dir).path("collector_settings")
    output = work_folder(spark, "downloads")
    return fetching.download_sources(
        spark, settings, output, RUN_DATE, transport=str(data_dir)
    )


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse articles from the stored search responses."""
    return search.parse_search_responses(
        Catalog(spark, data_dir).table("search_responses")
    )


def parse_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse entries from the stored feed documents."""
    return feeds.parse_feed_entries(
        Catalog(spark, data_dir).table("feed_fetches")
    ).drop("fetched_at")


def feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert recent entries from the configured feeds to the article schema."""
    catalog = Catalog(spark, data_dir)
    entries = feeds.parse_feed_entries(catalog.table("feed_fetches"))
    return collection.feed_articles(entries, catalog.settings().feeds).drop(
        "fetched_at"
    )


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the search and feed articles and deduplicate by title."""
    return collection.combine_sources(
        parse_search_responses(spark, data_dir),
        feed_articles(spark, data_dir),
        RUN_DATE,
    )


def collect_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article from a collection run with its `slot` key and `kept` flag."""
    path = Catalog(spark, data_dir).path
    output = work_folder(spark, "collection")
    articles = jobs.collect_corpus(
        spark,
        path("search_responses"),
        path("collector_settings"),
        output,
        RUN_DATE,
        fetches=path("feed_fetches"),
    )
    month_key = F.concat_ws("|", *MONTH_KEYS)
    entry_key = F.concat_ws("|", "payload_id", "position")
    return articles.select(
        F.when(F.col("source") == SEARCH, month_key).otherwise(entry_key).alias("slot"),
        "*",
    )


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume collection from the saved state and report the outcome for each country and topic."""
    path = Catalog(spark, data_dir).path
    output = work_folder(spark, "resumed-collection")
    return jobs.resume_collection(
        spark, path("search_responses"), path("collector_settings"), output, RUN_DATE
    )


def merge_collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regional corpus's collection runs incrementally, deduplicating by title."""
    articles = Catalog(spark, data_dir).path("regional_articles")
    return jobs.merge_collection_runs(
        spark, articles, work_folder(spark, "merged-runs")
    )


def sample_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample one search article per country, topic and month."""
    search_articles = (
        Catalog(spark, data_dir)
        .table("regional_articles")
        .filter(F.col("source") == SEARCH)
    )
    sampled = sampling.sample_per_month(
        search_articles.select(*MONTH_KEYS, "row_id", "title", "url")
    )
    return sampled.select(*MONTH_KEYS, "n_candidates", "row_id", "title", "url")


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the regional articles by title, keeping the first, and parse their dates."""
    articles = Catalog(spark, data_dir).table("regional_articles")
    return cleaning.clean_articles(
        articles.select("row_id", "source", "country", "title", "url", "published_at")
    )


def article_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regional articles as CSV and read them back."""
    articles = Catalog(spark, data_dir).path("regional_articles")
    return convert_articles(
        spark, articles, f"{work_folder(spark, 'converted')}/articles.csv"
    )


def collection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regional articles overall, per source and per country."""
    articles = Catalog(spark, data_dir).path("regional_articles")
    return report_collection(
        spark, articles, work_folder(spark, "collection-report"), audits=False
    )


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage against the target of twelve articles per country, topic and year."""
    return coverage.yearly_coverage(Catalog(spark, data_dir).table("regional_articles"))


def monthly_quota_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the regional corpus against the quota of one article per country, topic and month."""
    return coverage.monthly_quota_audit(
        Catalog(spark, data_dir).table("regional_articles")
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned requests that have not yielded any articles yet."""
    catalog = Catalog(spark, data_dir)
    requests = search.request_grid(catalog.settings().targets(), RUN_DATE)
    return coverage.collection_gaps(
        requests, search.response_outcomes(catalog.table("search_responses"))
    )


def approx_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles and URLs in the regional corpus."""
    return coverage.approx_distinct_stories(
        Catalog(spark, data_dir).table("regional_articles")
    )


def recent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional articles from the year leading up to the run, plus those without a parseable date."""
    articles = (
        Catalog(spark, data_dir)
        .table("regional_articles")
        .select("row_id", "source", "title", "published_at")
    )
    return cleaning.recent_articles(
        articles, start_of_day(RUN_DATE), collection.FEED_DAYS_BACK
    )
