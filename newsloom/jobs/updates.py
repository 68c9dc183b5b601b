"""Incremental updates: train a reusable classifier and label newly collected articles."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.jobs.multilingual import LabellingInputs
from newsloom.models import stages
from newsloom.operators import collection, review
from newsloom.operators.keywords import FALLBACK_THRESHOLD
from newsloom.operators.training import KEYWORD_THRESHOLD
from newsloom.plans.sizing import create_local_frame, ensure_parallelism
from newsloom.plans.staging import materialize
from newsloom.sources.feeds import FETCH_COLUMNS, parse_feed_entries
from newsloom.sources.files import Paths
from newsloom.sources.lookups import CollectorSettings, Taxonomy
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.search import RESPONSE_COLUMNS, parse_search_responses
from newsloom.sources.tables import has_part_files, read_table, write_sheet, write_table

_LABEL_COLUMNS = (
    *("language_code", "model_label_id", "model_confidence"),
    *(
        "predicted_label_id",
        "predicted_label_name",
        "prediction_confidence",
        "prediction_source",
    ),
)


def train_pipeline(
    spark: SparkSession,
    articles: Paths,
    manual_labels: str,
    topics: str,
    model: str,
    keyword_threshold: float = KEYWORD_THRESHOLD,
    language_col: str = "language",
) -> None:
    """Train on manual and high-confidence keyword labels; save preprocessing and classifier as one Spark ML model.

    The `model` path must not already exist. The model reads `title`, `description` and `language_code`.
    """
    stages.require_unused(spark, model)
    inputs = LabellingInputs.read(spark, articles, manual_labels, topics, language_col)
    examples = inputs.raw_training_set(keyword_threshold).select(
        F.col("text").alias("title"), "language_code", "label"
    )
    stages.save_pipeline(
        spark,
        stages.classifier_pipeline().fit(materialize(examples, "examples")),
        model,
    )


def label_new_articles(
    spark: SparkSession,
    known: Paths,
    responses: str,
    settings: str,
    topics: str,
    model: str,
    output: str,
    as_of: date,
    fetches: str | None = None,
    fallback_threshold: float = FALLBACK_THRESHOLD,
) -> DataFrame:
    """Label articles from stored responses whose titles are not in the `known` corpus, without retraining.

    `model` is the output of `train-pipeline`, or the `model.json` from `label-multilingual`. Each article is
    classified in its detected language and appended to `new_articles.parquet` unless its title is already
    there, so a rerun never changes stored labels, even with a different model. Returns that table and
    writes its lowest-confidence articles to `review_queue.csv`.
    """
    fallback = stages.KeywordFallback.of(
        Taxonomy.read(spark, topics), threshold=fallback_threshold
    )
    pipeline = PipelineModel(
        [stages.LanguageDetector(), stages.load_pipeline(spark, model), fallback]
    )
    table_path = f"{output}/new_articles.parquet"
    existing_titles = read_table(spark, known, ["title"]).select("title")
    if has_part_files(spark, table_path):
        existing_titles = existing_titles.union(
            read_table(spark, table_path).select("title")
        )

    fetches_df = (
        read_table(spark, fetches, FETCH_COLUMNS)
        if fetches
        else create_local_frame(spark, [], SCHEMAS["feed_fetches"])
    )
    incoming_df = collection.combine_sources(
        parse_search_responses(read_table(spark, responses, RESPONSE_COLUMNS)),
        collection.feed_articles(
            parse_feed_entries(fetches_df),
            CollectorSettings.read(spark, settings).feeds,
        ),
        as_of,
    )
    new_df = ensure_parallelism(
        collection.filter_new_articles(incoming_df, existing_titles)
    )
    labelled_df = pipeline.transform(new_df).select(
        F.xxhash64("title").alias("row_id"), *new_df.columns, *_LABEL_COLUMNS
    )
    stored_df = write_table(labelled_df, table_path, append=True)

    confidence = F.col("prediction_confidence").alias("confidence")
    queue = review.review_queue(
        stored_df.select(
            "row_id", "predicted_label_name", confidence, "prediction_source"
        )
    )
    write_sheet(
        review.queue_sheet(queue, stored_df, "language_code"),
        f"{output}/review_queue.csv",
        "rank",
    )
    return stored_df
