"""Topic modelling queries on the English world articles."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.jobs import selection
from newsloom.jobs import topics as jobs
from newsloom.models.features import TOPIC_VECTORIZER
from newsloom.models.storage import save_model
from newsloom.models.topics import TopicModel
from newsloom.operators.cleaning import article_text
from newsloom.operators.languages import filter_english
from newsloom.plans.sizing import create_local_frame
from newsloom.plans.staging import work_folder
from newsloom.sources.catalog import Catalog


def _fit_topic_model(catalog: Catalog) -> tuple[DataFrame, TopicModel]:
    english_articles = jobs.EnglishSelection().read(
        catalog.spark, catalog.path("world_articles")
    )
    return english_articles, jobs.fit_topics(english_articles, catalog.languages())


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document-term counts used to fit the topic model."""
    catalog = Catalog(spark, data_dir)
    english_articles = filter_english(catalog.texts("world_articles"))
    text = article_text(english_articles)
    vocabulary = replace(
        TOPIC_VECTORIZER, stop_words=catalog.languages().all_stop_words()
    ).fit(english_articles, text)
    return vocabulary.term_rows(english_articles, text).select(
        "row_id", "term", F.col("tf").alias("n")
    )


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out perplexity and coherence for 1 to 18 topics and select the smallest adequate topic count."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "topic-counts")
    return selection.choose_topic_count(
        spark, table_path("world_articles"), table_path("languages"), output_dir
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a six-topic model and return each English article's topic distribution."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "topics")
    assignments = jobs.discover_topics(
        spark,
        table_path("world_articles"),
        table_path("languages"),
        table_path("topics"),
        f"{output_dir}/model.json",
        output_dir,
    )
    return assignments.select(
        "row_id", "id", "topic_probs", "topic_id", "topic_conf", "topic_label"
    )


def assign_corrected_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a topic model, assign each English article a topic and apply reviewer corrections."""
    catalog = Catalog(spark, data_dir)
    output_dir = work_folder(spark, "corrected-topics")
    model_file = f"{output_dir}/model.json"
    _, model = _fit_topic_model(catalog)
    save_model(spark, model, model_file)
    assignments = jobs.assign_corrected_topics(
        spark,
        catalog.path("world_articles"),
        catalog.path("topics"),
        model_file,
        output_dir,
        catalog.path("reviews"),
    )
    return assignments.select(
        "row_id",
        "id",
        "model_topic_id",
        "topic_conf",
        "corrected_topic",
        "topic_id",
        "topic_label",
    )


def name_discovered_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed English articles per discovered topic and reviewer label, and find the best one-to-one mapping."""
    catalog = Catalog(spark, data_dir)
    output_dir = work_folder(spark, "named-topics")
    model_file = f"{output_dir}/model.json"
    save_model(spark, _fit_topic_model(catalog)[1], model_file)
    return jobs.name_topics(
        spark,
        *map(catalog.path, ("world_articles", "reviews", "topics")),
        model_file,
        output_dir,
    )


def topic_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms per discovered topic."""
    _, model = _fit_topic_model(Catalog(spark, data_dir))
    jobs.write_top_words(spark, model, work_folder(spark, "top-words"))
    rows = [
        (topic_id, rank, term, weight)
        for topic_id, terms in enumerate(model.top_terms())
        for rank, (term, weight) in enumerate(terms, start=1)
    ]
    return create_local_frame(
        spark, rows, "topic_id int, rank int, term string, weight double"
    )


def topic_review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a random sample of 200 English articles with their discovered topics for manual review."""
    catalog = Catalog(spark, data_dir)
    english_articles, model = _fit_topic_model(catalog)
    return jobs.write_review_sheet(
        english_articles, model, catalog.taxonomy(), work_folder(spark, "review-sheet")
    )
