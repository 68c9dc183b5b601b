"""Queries that label articles by keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import keywords
from newsloom.operators.confidence import decode_scores
from newsloom.sources.catalog import Catalog
from newsloom.sources.lookups import Taxonomy

_PREDICTION_COLUMNS = (
    "row_id",
    "predicted_label_id",
    "predicted_label_name",
    "prediction_confidence",
)


def keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each regional article against every topic using the keywords for its language."""
    catalog = Catalog(spark, data_dir)
    taxonomy = catalog.taxonomy()
    return keywords.explode_keyword_scores(
        keywords.keyword_scores(catalog.texts("regional_articles"), taxonomy), taxonomy
    )


def keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each world article with a topic using the English keywords."""
    catalog = Catalog(spark, data_dir)
    labelled = keywords.label_by_english_keywords(
        catalog.texts("world_articles"), catalog.taxonomy()
    )
    return labelled.select(*_PREDICTION_COLUMNS, "keyword_hits")


def keyword_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize English keyword label coverage of the world corpus."""
    return keywords.keyword_summary(keyword_labels(spark, data_dir))


def _scored_predictions(catalog: Catalog) -> tuple[DataFrame, Taxonomy]:
    taxonomy = catalog.taxonomy()
    predictions = decode_scores(catalog.table("model_outputs"), "probs").select(
        "row_id",
        F.col("prediction").alias("model_label_id"),
        F.col("confidence").alias("model_confidence"),
    )
    # Score before the join to shuffle a few counts per article instead of its full text.
    scores = keywords.keyword_scores(catalog.texts("world_articles"), taxonomy).select(
        "row_id", keywords.SCORES_COL
    )
    return scores.join(predictions, "row_id"), taxonomy


def keyword_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored classifier's predictions, falling back to keyword labels when confidence is low."""
    predictions = keywords.keyword_fallback(
        *_scored_predictions(Catalog(spark, data_dir))
    )
    return predictions.select(*_PREDICTION_COLUMNS, "prediction_source")


def prediction_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the keyword fallback applies, and how often it changes the label, at thresholds 0.4 and 0.5."""
    return keywords.prediction_sources(*_scored_predictions(Catalog(spark, data_dir)))
