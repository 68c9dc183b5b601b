"""Combine search results and feed entries into a single article table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.dates import parse_date, start_of_day, utc_date
from newsloom.operators.cleaning import recent_articles
from newsloom.plans.joins import skew_aware_join
from newsloom.plans.ranking import first_per_key
from newsloom.plans.upsert import Upsert

SEARCH = "search"
FEED = "feed"
FEED_DAYS_BACK = 365
ARTICLE_KEYS = ["source", "payload_id", "position"]
ARTICLE_COLUMNS = [
    *ARTICLE_KEYS,
    *(
        "source_name",
        "country",
        "topic",
        "year",
        "month",
        "title",
        "description",
        "url",
    ),
    *("published_at", "domain", "language", "tone", "collected_at"),
]
# Keeps the first article per title, along with the title's occurrence count and latest collection time.
TITLE_OCCURRENCE_UPSERT = Upsert(
    ["title"], sums=["n_seen"], maxima=["last_collected_at"], order=["row_id"]
)


def attach_country(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Inner join entries to the configured `feeds` to add each feed's country."""
    return skew_aware_join(entries, feeds, "feed_name", "inner", id_col="fetch_id")


def feed_articles(
    entries: DataFrame, feeds: DataFrame, days_back: int | None = FEED_DAYS_BACK
) -> DataFrame:
    """Convert the configured feeds' entries to articles, dropping those over `days_back` days old at fetch time."""
    # The generator blocks predicate pushdown of the age filter, which would duplicate the date parsing.
    published_at = F.explode(F.array(parse_date(F.col("published_at"))))
    parsed_entries = attach_country(entries, feeds).withColumn(
        "published_at", published_at
    )
    published_date = utc_date("published_at")
    return recent_articles(parsed_entries, F.col("fetched_at"), days_back).select(
        "fetch_id",
        "position",
        F.lit(FEED).alias("source"),
        F.col("feed_name").alias("source_name"),
        "country",
        F.year(published_date).alias("year"),
        F.month(published_date).alias("month"),
        "title",
        "description",
        "url",
        "published_at",
        F.lit("unknown").alias("language"),
        "fetched_at",
    )


def union_sources(search: DataFrame, feed: DataFrame, as_of: date) -> DataFrame:
    """Union search and feed articles under a common schema, setting `collected_at` to the run date."""
    search_articles = search.withColumnRenamed("response_id", "payload_id").withColumns(
        {"source": F.lit(SEARCH), "published_at": parse_date(F.col("published_at"))}
    )
    articles = search_articles.unionByName(
        feed.withColumnRenamed("fetch_id", "payload_id"), allowMissingColumns=True
    )
    return articles.withColumn("collected_at", start_of_day(as_of)).select(
        *ARTICLE_COLUMNS
    )


def dedup_by_title(articles: DataFrame) -> DataFrame:
    """Deduplicate by exact title, preferring search over feed, then the lowest `payload_id` and `position`."""
    return first_per_key(
        articles, ["title"], [F.col("source") != SEARCH, "payload_id", "position"]
    )


def combine_sources(search: DataFrame, feed: DataFrame, as_of: date) -> DataFrame:
    """Union search and feed articles and deduplicate by title. Null titles are treated as equal."""
    return dedup_by_title(union_sources(search, feed, as_of))


def filter_new_articles(collected: DataFrame, existing: DataFrame) -> DataFrame:
    """Filter the output of `combine_sources` to non-null titles with no exact match in `existing`."""
    with_title = collected.filter(F.col("title").isNotNull())
    return with_title.join(
        existing.select("title").distinct(), "title", "left_anti"
    ).select(*collected.columns)


def collection_quarter(collected_at: Column | str) -> Column:
    """Return the quarter label of a row's collection run, such as "2024Q3". Labels sort chronologically."""
    day = utc_date(collected_at)
    quarter = F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"), F.lit("Q"), F.quarter(day)
    )
    return F.coalesce(quarter, F.lit("undated"))


def title_occurrences(articles: DataFrame) -> DataFrame:
    """Return one occurrence row per article with a non-null title, as input to `TITLE_OCCURRENCE_UPSERT`."""
    return articles.filter(F.col("title").isNotNull()).select(
        "title",
        "row_id",
        "source",
        "url",
        F.lit(1).cast("bigint").alias("n_seen"),
        F.col("collected_at").alias("last_collected_at"),
    )
