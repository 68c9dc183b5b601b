"""Queries on the stored classifier's prediction confidence."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.text import snippet
from newsloom.operators import confidence
from newsloom.plans.joins import join_details
from newsloom.sources.catalog import Catalog


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = confidence.decode_scores(
        Catalog(spark, data_dir).table("model_outputs"), "probs"
    )
    return decoded.select("row_id", "prediction", "confidence")


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prediction confidence overall and per topic."""
    return confidence.confidence_summary(_predictions(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions retained at each confidence threshold."""
    return confidence.threshold_curve(_predictions(spark, data_dir))


def confidence_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of confidence for each topic."""
    return confidence.confidence_quartiles(_predictions(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence percentiles for each topic."""
    return confidence.approx_confidence_quantiles(_predictions(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence histogram with 50 equal-width bins."""
    return confidence.confidence_histogram(_predictions(spark, data_dir))


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions in each of the four reported confidence bands."""
    return confidence.confidence_bands(_predictions(spark, data_dir))


def topic_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predicted topics against confidence levels."""
    crosstab = confidence.topic_band_crosstab(_predictions(spark, data_dir))
    label_name = Catalog(spark, data_dir).taxonomy().name_of("label")
    return crosstab.select(
        "label", label_name.alias("label_name"), *crosstab.drop("label").columns
    )


def confidence_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least confident predictions, with title snippets."""
    catalog = Catalog(spark, data_dir)
    articles = catalog.table("world_articles")
    extremes = confidence.confidence_extremes(
        _predictions(spark, data_dir).join(articles, "row_id", "left_semi")
    )
    return join_details(extremes, articles).select(
        "side",
        "rank",
        "row_id",
        catalog.taxonomy().name_of("prediction").alias("label_name"),
        "confidence",
        snippet("title", 70, "...").alias("snippet"),
    )


def confidence_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by prediction confidence."""
    predictions = _predictions(spark, data_dir).withColumn(
        "topic", Catalog(spark, data_dir).taxonomy().name_of("prediction")
    )
    return confidence.confidence_by_topic(predictions, "topic")
