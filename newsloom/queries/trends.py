"""Queries that build processed corpora from raw articles and compute their topic trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.jobs import study
from newsloom.jobs.corpus import finish_corpus
from newsloom.operators import trends
from newsloom.operators.cleaning import dedup_first
from newsloom.operators.keywords import label_by_own_keywords
from newsloom.operators.years import infer_year
from newsloom.plans.staging import work_folder
from newsloom.sources.catalog import CORPORA, Catalog


def _load_corpora_with_year_and_topic(catalog: Catalog) -> dict[str, DataFrame]:
    """Load each corpus, impute missing `year` values and add the keyword label as `topic`."""
    taxonomy = catalog.taxonomy()

    def enrich(articles: DataFrame, date_col: str) -> DataFrame:
        labelled = label_by_own_keywords(infer_year(articles, date_col), taxonomy)
        return labelled.withColumn("topic", F.col("predicted_label_name"))

    return catalog.each_corpus(enrich)


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per corpus, topic and year after deduplicating by title within each corpus."""
    # Label before deduplicating so that only titles, not descriptions, are shuffled.
    corpora = _load_corpora_with_year_and_topic(Catalog(spark, data_dir))
    articles = trends.stack_corpora(
        {
            name: df.select("row_id", "title", "year", "topic")
            for name, df in corpora.items()
        }
    )
    deduplicated = dedup_first(
        articles.filter(F.col("title").isNotNull()), ["corpus", "title"]
    )
    return trends.topic_trends(deduplicated, by=["corpus"])


def compare_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic, year, language and source distributions of the two corpora."""
    return trends.compare_corpora(
        _load_corpora_with_year_and_topic(Catalog(spark, data_dir))
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each corpus's size, year coverage and distinct value counts."""
    corpora = _load_corpora_with_year_and_topic(Catalog(spark, data_dir))
    return trends.stack_corpora(
        {name: trends.corpus_summary(df) for name, df in corpora.items()}
    )


def finish_regional_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the regional articles, filter by link reachability and add language, topic and year."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "finished-corpus")
    processed = finish_corpus(
        spark,
        table_path("regional_articles"),
        table_path("past_link_checks"),
        table_path("languages"),
        table_path("topics"),
        output_dir,
    )
    return processed.select(
        *("row_id", "source", "title", "language_code", "language_name"),
        F.col("predicted_label_name").alias("label_name"),
        F.col("prediction_confidence").alias("confidence"),
        *("year", "year_method"),
    )


def run_topic_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed articles of both corpora with their year and model-predicted topic."""
    tables = (
        "regional_articles",
        "world_articles",
        "past_link_checks",
        "manual_labels",
        "reviews",
        "topics",
    )
    paths = map(Catalog(spark, data_dir).path, (*tables, "languages"))
    return study.run_topic_study(spark, *paths, work_folder(spark, "study"))


def topic_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deduplicated article counts per topic and year across the two corpora."""
    return trends.topic_year_comparison(topic_trends(spark, data_dir), list(CORPORA))


def search_topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of regional articles by search term."""
    return trends.value_distribution(
        Catalog(spark, data_dir).table("regional_articles"), "topic"
    )


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common declared languages in the regional corpus."""
    return trends.top_values(
        Catalog(spark, data_dir).table("regional_articles"), "language"
    )
