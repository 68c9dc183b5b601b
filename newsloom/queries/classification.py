"""Queries that build training sets for the TF-IDF classifier, train it and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.labels import is_valid_label
from newsloom.functions.text import or_empty
from newsloom.jobs import multilingual, selection, updates
from newsloom.jobs.english import label_english
from newsloom.jobs.retraining import retrain_on_reviews
from newsloom.jobs.terms import compare_terms, shortlist_terms
from newsloom.models.features import CLASSIFIER_VECTORIZER
from newsloom.operators import sampling, training
from newsloom.operators.cleaning import article_text
from newsloom.plans.staging import work_folder
from newsloom.queries.collection import RUN_DATE
from newsloom.sources.catalog import Catalog

MANUAL_CLASS_CAP = 1_000
_PREDICTION_COLUMNS = (
    "predicted_label_id",
    "predicted_label_name",
    "prediction_confidence",
)


def _labelling_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    path = Catalog(spark, data_dir).path
    return {
        "articles": path("regional_articles"),
        "manual_labels": path("manual_labels"),
        "topics": path("topics"),
    }


def _manual_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Catalog(spark, data_dir)
        .table("manual_labels")
        .filter(is_valid_label(F.col("label")))
    )


def training_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised union of manual labels and regional articles with high-confidence keyword labels."""
    inputs = multilingual.LabellingInputs.read(
        spark, **_labelling_paths(spark, data_dir), language_col="language"
    )
    return inputs.training_set().select("origin", "example_id", "text", "label")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the combined training set by origin and label, with balanced class weights."""
    return training.training_mix(training_union(spark, data_dir))


def cap_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample at most 1,000 manual labels per class."""
    sampled = sampling.cap_per_class(
        _manual_labels(spark, data_dir), MANUAL_CLASS_CAP, id_col="line_id"
    )
    return sampled.select(
        "label", "draw_no", "class_size", "line_id", or_empty("text").alias("text")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the manual labels to five unshuffled, stratified folds."""
    fold_assignments = sampling.stratified_folds(
        _manual_labels(spark, data_dir), id_col="line_id"
    )
    return fold_assignments.select("line_id", "label", "fold")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of every vocabulary unigram and bigram in each world article."""
    articles = Catalog(spark, data_dir).texts("world_articles")
    text = article_text(articles)
    return CLASSIFIER_VECTORIZER.fit(articles, text).term_rows(articles, text)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10,000 unigrams and bigrams per corpus and overall, accurate to one in 500,000 occurrences."""
    path = Catalog(spark, data_dir).path
    output = work_folder(spark, "frequent-terms")
    return shortlist_terms(
        spark, path("regional_articles"), path("world_articles"), output
    ).drop("max_error")


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unigrams and bigrams with frequency of at least 1/10,000 in either corpus, and which each is typical of."""
    path = Catalog(spark, data_dir).path
    output = work_folder(spark, "distinctive-terms")
    return compare_terms(
        spark, path("regional_articles"), path("world_articles"), output
    )


def classify_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the manual labels, save and reload it, then classify the regional articles."""
    path = Catalog(spark, data_dir).path
    output = work_folder(spark, "classified")
    model_file = f"{output}/model.json"
    multilingual.train_classifier(spark, path("manual_labels"), model_file)
    classified = multilingual.classify_articles(
        spark, path("regional_articles"), path("topics"), model_file, output
    )
    return classified.select("row_id", *_PREDICTION_COLUMNS)


def label_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the regional articles with the weakly supervised classifier and its keyword fallback."""
    output = work_folder(spark, "multilingual")
    labelled = multilingual.label_multilingual(
        spark, **_labelling_paths(spark, data_dir), output=output
    )
    return labelled.select(
        "row_id",
        "model_label_id",
        "model_confidence",
        *_PREDICTION_COLUMNS,
        "prediction_source",
    )


def label_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label collected articles not yet in the regional corpus, using its saved and reloaded classifier."""
    path = Catalog(spark, data_dir).path
    output = work_folder(spark, "new-articles")
    updates.train_pipeline(
        spark, **_labelling_paths(spark, data_dir), model=f"{output}/model"
    )
    inputs = map(
        path, ("regional_articles", "search_responses", "collector_settings", "topics")
    )
    labelled = updates.label_new_articles(
        spark, *inputs, f"{output}/model", output, RUN_DATE, path("feed_fetches")
    )
    article_cols = (
        "source",
        "payload_id",
        "position",
        "title",
        "year",
        "language_code",
    )
    return labelled.select(
        *article_cols,
        "model_label_id",
        "model_confidence",
        *_PREDICTION_COLUMNS,
        "prediction_source",
    )


def relabelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regional article's keyword and classifier labels, ranking the first disagreements."""
    paths = _labelling_paths(spark, data_dir)
    output = work_folder(spark, "relabelling")
    multilingual.label_multilingual(spark, **paths, output=output)
    return multilingual.report_relabelling(
        spark, f"{output}/labelled.parquet", paths["topics"], output
    )


def classifier_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-topic metrics for the weakly supervised classifier on its training set."""
    return multilingual.report_training(spark, **_labelling_paths(spark, data_dir))


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation metrics for the weakly supervised classifier."""
    output = work_folder(spark, "cross-validation")
    return multilingual.cross_validate_classifier(
        spark, **_labelling_paths(spark, data_dir), output=output
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out F1 at three regularisation strengths and save the best classifier as a Spark ML model."""
    paths = _labelling_paths(spark, data_dir)
    output = work_folder(spark, "tuning")
    return selection.tune_classifier(
        spark, **paths, model=f"{output}/model", output=output
    )


def keyword_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the training set and classifier produced at each keyword confidence threshold."""
    return multilingual.sweep_keyword_threshold(
        spark, **_labelling_paths(spark, data_dir)
    )


def review_retrain_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how predictions on the regional corpus change as the classifier is retrained on completed reviews."""
    reviews = Catalog(spark, data_dir).path("reviews")
    output = work_folder(spark, "retraining")
    return retrain_on_reviews(
        spark, **_labelling_paths(spark, data_dir), reviews=reviews, output=output
    )


def label_english_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the world articles by keyword, then with a classifier trained on those labels, and return both."""
    path = Catalog(spark, data_dir).path
    output = work_folder(spark, "english")
    labelled = label_english(
        spark,
        path("world_articles"),
        path("topics"),
        path("languages"),
        output,
        path("reviews"),
    )
    return labelled.select(
        *("row_id", "keyword_label_id", "keyword_label_name", "keyword_confidence"),
        *[f"ml_{name}" for name in _PREDICTION_COLUMNS],
        "labels_match",
    )


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median length of the manually labelled texts in each class."""
    return training.text_length_stats(_manual_labels(spark, data_dir), by=["label"])
