"""Two-stage labelling of an English corpus: keyword matching, then a classifier trained on those labels."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.models.classifier import ClassifierTrainer
from newsloom.models.features import CLASSIFIER_VECTORIZER
from newsloom.models.storage import save_model
from newsloom.operators import keywords, review, training
from newsloom.operators.cleaning import article_text
from newsloom.operators.evaluation import label_agreement
from newsloom.plans.sizing import ensure_parallelism
from newsloom.plans.staging import run_concurrently
from newsloom.sources import files
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Languages, Taxonomy
from newsloom.sources.tables import read_articles, write_reports, write_table

logger = logging.getLogger(__name__)

N_DISAGREEMENTS_SHOWN = 5
# Candidate column names for the label shown to the reviewer in a completed review sheet.
SHOWN_LABEL_COLUMNS = ("shown_label", "topic_id")
_KEYWORD_COLUMNS = {
    "predicted_label_id": "keyword_label_id",
    "predicted_label_name": "keyword_label_name",
    "prediction_confidence": "keyword_confidence",
}


def label_english(
    spark: SparkSession,
    articles: Paths,
    topics: str,
    languages: str,
    output: str,
    reviews: str | None = None,
    min_confidence: float = keywords.MIN_CONFIDENCE,
    keyword_threshold: float = 0.6,
    cv_folds: int = 5,
) -> DataFrame:
    """Label by English keywords, train on reviewed labels and high-confidence keyword labels, then relabel.

    Writes `keyword_labelled.parquet` first and returns early if the review sheets or their
    label column are missing. Otherwise also writes `model.json`, `labelled.parquet` with both sets
    of labels, label agreement reports and a cross-validation report (unless `cv_folds` is 0).
    """
    corpus = ensure_parallelism(read_articles(spark, articles, ["title"]))
    taxonomy = Taxonomy.read(spark, topics)
    keyword_labelled = write_table(
        keywords.label_by_english_keywords(corpus, taxonomy, min_confidence),
        f"{output}/keyword_labelled.parquet",
    )
    initial_reports = {
        "keyword_summary": partial(keywords.keyword_summary, keyword_labelled)
    }
    sheets = (
        read_articles(spark, reviews, id_col="review_id")
        if reviews and files.exists(spark, reviews)
        else None
    )
    label_col = next(
        (
            name
            for name in SHOWN_LABEL_COLUMNS
            if sheets is not None and name in sheets.columns
        ),
        None,
    )
    if label_col is None:
        logger.warning(
            "No reviewed labels in %s; stopping after the keyword stage", reviews
        )
        write_reports(spark, output, initial_reports)
        return keyword_labelled

    weak_df = training.keyword_examples(keyword_labelled, keyword_threshold)
    stop_words = Languages.read(spark, languages).stop_words.get("en", ())
    trainer = ClassifierTrainer(replace(CLASSIFIER_VECTORIZER, stop_words=stop_words))
    examples = trainer.store(
        training.training_union(
            review.sheet_examples(sheets, label_col), weak_df, normalize=False
        )
    )
    if cv_folds:
        initial_reports["cross_validation"] = partial(
            trainer.cross_validate, examples, cv_folds
        )

    def train_and_relabel() -> DataFrame:
        model = trainer.fit(examples)
        save_model(spark, model, f"{output}/model.json")
        predictions = model.predict(
            keyword_labelled.withColumnsRenamed(_KEYWORD_COLUMNS),
            article_text(keyword_labelled),
        )
        labelled = write_table(
            _add_ml_and_keyword_labels(predictions, taxonomy),
            f"{output}/labelled.parquet",
        )
        reports = {
            "agreement": partial(
                label_agreement, labelled, {"keyword_classified": F.col("labels_match")}
            ),
            "disagreements": partial(_get_first_disagreements, labelled),
        }
        write_reports(spark, output, reports)
        return labelled

    labelled, _ = run_concurrently(
        spark,
        [train_and_relabel, partial(write_reports, spark, output, initial_reports)],
    )
    return labelled


def _add_ml_and_keyword_labels(predictions: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    return predictions.withColumns(
        {
            "ml_predicted_label_id": F.col("prediction"),
            "ml_predicted_label_name": taxonomy.name_of("prediction"),
            "ml_prediction_confidence": F.col("confidence"),
            "labels_match": F.col("prediction") == F.col("keyword_label_id"),
        }
    ).drop("prediction", "confidence")


def _get_first_disagreements(labelled: DataFrame) -> DataFrame:
    classified = labelled.filter(F.col("keyword_label_id").isNotNull()).select(
        "row_id",
        F.col("keyword_label_id").alias("old_label"),
        "keyword_confidence",
        F.col("ml_predicted_label_id").alias("prediction"),
        F.col("ml_prediction_confidence").alias("confidence"),
    )
    return review.top_disagreements(
        classified, N_DISAGREEMENTS_SHOWN, by_confidence=False
    )
