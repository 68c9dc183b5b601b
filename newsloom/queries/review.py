"""Queries that queue the stored classifier's predictions for manual review and merge the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.jobs import reviews as jobs
from newsloom.operators import review
from newsloom.operators.confidence import decode_scores
from newsloom.plans.joins import join_details
from newsloom.plans.staging import work_folder
from newsloom.sources.catalog import Catalog
from newsloom.sources.tables import write_sheet


def _predictions(catalog: Catalog) -> DataFrame:
    decoded = decode_scores(
        catalog.table("model_outputs").select("row_id", "probs"), "probs"
    )
    predictions = decoded.withColumn(
        "predicted_label_name", catalog.taxonomy().name_of("prediction")
    )
    return predictions.join(
        catalog.table("world_articles").select(
            "row_id", F.col("label").alias("old_label")
        ),
        "row_id",
    )


def _export_queue(catalog: Catalog, queue: DataFrame, *output_cols: str) -> DataFrame:
    sheet = join_details(queue, catalog.table("world_articles")).select(
        "rank", *output_cols, "manual_label", "review_notes"
    )
    return write_sheet(
        sheet, f"{work_folder(catalog.spark, 'review-queue')}/review_queue.csv", "rank"
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the most confident disagreements with the stored labels, then the least confident predictions."""
    catalog = Catalog(spark, data_dir)
    queue = review.review_queue(_predictions(catalog))
    article_cols = ("row_id", "language", "title", "description")
    prediction_cols = ("predicted_label_name", "confidence")
    return _export_queue(
        catalog, queue, "reason", *article_cols, *prediction_cols, "old_label", "url"
    )


def review_queue_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the articles with the smallest margin between their top two topic probabilities."""
    catalog = Catalog(spark, data_dir)
    queue = review.review_queue(
        _predictions(catalog),
        strategy="uncertainty_sampling",
        include_disagreements=False,
    )
    return _export_queue(
        catalog,
        queue,
        "row_id",
        "title",
        "url",
        "predicted_label_name",
        "confidence",
        "margin",
    )


def review_queue_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a random sample of articles, proportionally stratified by predicted topic."""
    catalog = Catalog(spark, data_dir)
    queue = review.review_queue(
        _predictions(catalog), strategy="random_stratified", include_disagreements=False
    )
    renamed_queue = queue.withColumnRenamed("predicted_label_name", "label_name")
    return _export_queue(
        catalog,
        renamed_queue,
        "label_name",
        "class_size",
        "row_id",
        "title",
        "confidence",
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reviewer corrections to the stored classifier's topic assignments."""
    catalog = Catalog(spark, data_dir)
    predictions = decode_scores(catalog.table("model_outputs"), "probs").join(
        catalog.table("world_articles"), "row_id"
    )
    assignments = predictions.select(
        "row_id",
        "id",
        F.col("prediction").alias("topic_id"),
        F.col("confidence").alias("topic_conf"),
    )
    output_dir = work_folder(spark, "corrections")
    updated = jobs.update_assignments(
        assignments, catalog.table("reviews"), catalog.taxonomy(), output_dir
    )
    is_corrected = F.col("corrected_topic").isNotNull()
    return updated.select(
        "row_id",
        "id",
        "topic_id",
        "topic_label",
        "topic_conf",
        is_corrected.alias("corrected"),
    )


def merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelled rows from submitted review queues into the manual training set."""
    table_path = Catalog(spark, data_dir).path
    return jobs.merge_reviews(
        spark,
        table_path("manual_labels"),
        table_path("reviews"),
        work_folder(spark, "manual-set"),
    )
