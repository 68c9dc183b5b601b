"""Queries that evaluate the stored models against the labels of the world articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.labels import is_valid_label
from newsloom.functions.text import snippet
from newsloom.models.projection import project_embeddings
from newsloom.operators import evaluation, review
from newsloom.operators.confidence import decode_scores
from newsloom.operators.keywords import label_by_english_keywords
from newsloom.plans.joins import join_details
from newsloom.plans.sizing import materialize_local
from newsloom.plans.staging import work_folder
from newsloom.sources.catalog import Catalog
from newsloom.sources.tables import write_sheet, write_table


def _examples(catalog: Catalog, scores_col: str, *article_cols: str) -> DataFrame:
    """Decode `scores_col` and join the predictions to the articles that have a valid label."""
    decoded = decode_scores(
        catalog.table("model_outputs"), scores_col, logits=scores_col == "logits"
    )
    labelled = (
        catalog.table("world_articles")
        .filter(is_valid_label(F.col("label")))
        .select("row_id", "label", *article_cols)
    )
    return decoded.select("row_id", "probs", "prediction", "confidence").join(
        labelled, "row_id"
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encoder's precision, recall and F1 per topic, with their averages."""
    return evaluation.class_report(_examples(Catalog(spark, data_dir), "logits"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoder's confusion matrix and write its rates to CSV as a square matrix."""
    matrix = materialize_local(
        evaluation.confusion_matrix(_examples(Catalog(spark, data_dir), "logits")),
        "matrix cells",
    )
    output_dir = work_folder(spark, "confusion")
    write_sheet(
        evaluation.confusion_rates(matrix),
        f"{output_dir}/confusion_matrix.csv",
        "true_label",
    )
    return matrix


def prediction_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoder's per-article evaluation results to CSV and return them."""
    catalog = Catalog(spark, data_dir)
    examples = _examples(catalog, "logits", "description")
    analysis = evaluation.prediction_analysis(
        examples, catalog.taxonomy(), "description"
    )
    write_table(analysis, f"{work_folder(spark, 'analysis')}/prediction_analysis.csv")
    return analysis


def best_and_worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoder's top ten incorrect and top ten correct predictions by confidence."""
    catalog = Catalog(spark, data_dir)
    top_predictions = evaluation.best_and_worst(
        _examples(catalog, "logits").drop("probs")
    )
    return join_details(
        top_predictions, catalog.table("world_articles").select("row_id", "description")
    ).select(
        "correct",
        "rank",
        "row_id",
        F.col("label").alias("true_label"),
        F.col("prediction").alias("predicted_label"),
        "confidence",
        snippet("description", 200).alias("text"),
    )


def confidence_by_correctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the encoder's confidence for correct and incorrect predictions."""
    return evaluation.confidence_by_correctness(
        _examples(Catalog(spark, data_dir), "logits")
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's ROC curves."""
    return evaluation.roc_points(_examples(Catalog(spark, data_dir), "probs"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encoder's ROC AUC scores."""
    return evaluation.roc_auc(_examples(Catalog(spark, data_dir), "logits"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's agreement rates with the keyword labels and the stored labels."""
    catalog = Catalog(spark, data_dir)
    labelled = label_by_english_keywords(
        catalog.texts("world_articles"), catalog.taxonomy()
    )
    predictions = decode_scores(catalog.table("model_outputs"), "probs").select(
        "row_id", "prediction"
    )
    prediction = F.col("prediction")
    keyword_label = F.col("predicted_label_id")
    stored_label = F.col("label")
    comparisons = {
        "keyword_all": prediction.eqNullSafe(keyword_label),
        "keyword_classified": prediction == keyword_label,
        "stored_label": F.when(
            is_valid_label(stored_label), prediction == stored_label
        ),
    }
    return evaluation.label_agreement(labelled.join(predictions, "row_id"), comparisons)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's accuracy and support-weighted precision, recall and F1."""
    return evaluation.weighted_metrics(_examples(Catalog(spark, data_dir), "probs"))


def align_labellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored classifier prediction to the article's English keyword label."""
    catalog = Catalog(spark, data_dir)
    predictions = decode_scores(catalog.table("model_outputs"), "probs").select(
        "row_id", "prediction", "confidence"
    )
    keyword_labels = label_by_english_keywords(
        catalog.texts("world_articles"), catalog.taxonomy()
    ).select(
        "row_id",
        F.col("predicted_label_id").alias("old_label"),
        F.col("prediction_confidence").alias("old_confidence"),
    )
    return evaluation.align_labellings(predictions, keyword_labels, "old_label")


def top_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most confident predictions that disagree with a keyword label."""
    classified = align_labellings(spark, data_dir).filter(
        F.col("old_label").isNotNull()
    )
    return review.top_disagreements(classified.drop("labels_match"), 10)


def embedding_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored embeddings to 2D and join the article labels for plotting by class."""
    catalog = Catalog(spark, data_dir)
    points = project_embeddings(
        catalog.table("model_outputs").select("row_id", "embedding")
    )
    return points.join(
        catalog.table("world_articles").select("row_id", "label"), "row_id", "left"
    )
