"""Jobs that train the multilingual topic classifier on manual and keyword labels, and label a corpus."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.models.classifier import ClassifierTrainer, TextClassifier
from newsloom.models.storage import load_model, save_model
from newsloom.operators import keywords, review, training
from newsloom.operators.cleaning import normalized_article_text
from newsloom.operators.evaluation import label_agreement, class_report_from_counts
from newsloom.operators.training import KEYWORD, KEYWORD_THRESHOLD, MANUAL
from newsloom.plans.sizing import (
    materialize_local,
    create_local_frame,
    ensure_parallelism,
)
from newsloom.plans.staging import run_fits, run_concurrently
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Taxonomy
from newsloom.sources.run_log import append_metrics
from newsloom.sources.tables import (
    read_articles,
    write_reports,
    write_sheet,
    write_table,
)

MODEL_NAME = "tfidf-multilingual"
SWEEP_THRESHOLDS = (40, 50, 60)
_OLD_COLUMNS = {
    "old_label": "predicted_label_id",
    "old_label_name": "predicted_label_name",
    "old_confidence": "prediction_confidence",
}


@dataclass(frozen=True)
class LabellingInputs:
    """The corpus, manually labelled examples and keyword lists used to train a classifier."""

    corpus: DataFrame
    manual: DataFrame
    taxonomy: Taxonomy
    language_col: str

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        articles: Paths,
        manual_labels: str,
        topics: str,
        language_col: str,
    ) -> Self:
        """Read the three input tables and validate their required columns."""
        manual = read_manual_examples(spark, manual_labels)
        corpus = ensure_parallelism(read_articles(spark, articles, ["title"]))
        return cls(corpus, manual, Taxonomy.read(spark, topics), language_col)

    def raw_training_set(
        self, keyword_threshold: float = KEYWORD_THRESHOLD
    ) -> DataFrame:
        """Return the union of the manual examples and the articles with high-confidence keyword labels."""
        labelled = keywords.label_by_own_keywords(
            self.corpus, self.taxonomy, self.language_col, keyword_threshold
        )
        weak_df = training.keyword_examples(
            labelled, keyword_threshold, self.language_col
        )
        return training.union_examples(self.manual, weak_df)

    def training_set(self, keyword_threshold: float = KEYWORD_THRESHOLD) -> DataFrame:
        """Return the examples from `raw_training_set` with normalised text."""
        return training.training_union(self.raw_training_set(keyword_threshold))

    def predict(self, model: TextClassifier) -> DataFrame:
        """Return the corpus with the model's `probs`, `prediction` and `confidence` columns added."""
        return model.predict(
            self.corpus, normalized_article_text(self.corpus, self.language_col)
        )


def read_manual_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read manual labels as training examples; raises if the `text` or `label` column is missing."""
    return training.manual_examples(
        read_articles(spark, path, ["text", "label"], id_col="line_id")
    )


def label_multilingual(
    spark: SparkSession,
    articles: Paths,
    manual_labels: str,
    topics: str,
    output: str,
    keyword_threshold: float = KEYWORD_THRESHOLD,
    fallback_threshold: float = keywords.FALLBACK_THRESHOLD,
    cv_folds: int | None = None,
    review_strategy: str = "lowest_confidence",
    language_col: str = "language",
    review_unclassified: bool = True,
) -> DataFrame:
    """Train on manual and high-confidence keyword labels, label the corpus and queue uncertain articles for review.

    Predictions with confidence below `fallback_threshold` fall back to keywords; 0 disables this. The review
    queue treats articles without a keyword label as disagreements only if `review_unclassified` is set. Writes
    `model.json`, `labelled.parquet`, `review_queue.csv` and reports, and appends a row to `run_log.csv`.
    """
    review.validate_strategy(review_strategy)
    inputs = LabellingInputs.read(spark, articles, manual_labels, topics, language_col)
    trainer = ClassifierTrainer()
    examples = trainer.store(inputs.training_set(keyword_threshold))
    model = trainer.fit(examples)

    def label_corpus() -> DataFrame:
        labelled = write_table(
            _predict_hybrid(inputs, model, fallback_threshold),
            f"{output}/labelled.parquet",
        )
        agreement = partial(
            label_agreement,
            labelled,
            {KEYWORD: F.equal_null("predicted_label_id", "old_label")},
        )
        report_task = partial(
            write_reports, spark, output, {"keyword_agreement": agreement}
        )
        queue_task = partial(
            _write_review_queue,
            labelled,
            language_col,
            review_strategy,
            review_unclassified,
            output,
        )
        run_concurrently(spark, [report_task, queue_task])
        return labelled

    def evaluate() -> None:
        report = materialize_local(_build_training_report(model, examples), "classes")
        _log_run(
            spark,
            f"{output}/run_log.csv",
            report,
            trainer.cross_validate(examples, cv_folds) if cv_folds else None,
        )
        write_reports(
            spark,
            output,
            {
                "training": lambda: report,
                "manual_agreement": partial(_compute_manual_agreement, report),
            },
        )

    return run_concurrently(
        spark,
        [
            label_corpus,
            evaluate,
            partial(save_model, spark, model, f"{output}/model.json"),
        ],
    )[0]


def _predict_hybrid(
    inputs: LabellingInputs, model: TextClassifier, threshold: float
) -> DataFrame:
    """Predict labels with keyword fallback, keeping the keyword label and confidence in the `old_*` columns."""
    renames = {"prediction": "model_label_id", "confidence": "model_confidence"}
    taxonomy = inputs.taxonomy
    scored = keywords.keyword_scores(
        inputs.predict(model).withColumnsRenamed(renames), taxonomy, inputs.language_col
    )
    keyword_labelled = keywords.keyword_label(scored, taxonomy).drop("keyword_hits")
    with_old_labels = keyword_labelled.withColumns(
        {target: F.col(source) for target, source in _OLD_COLUMNS.items()}
    )
    return keywords.keyword_fallback(with_old_labels, taxonomy, threshold)


def _write_review_queue(
    labelled: DataFrame,
    language_col: str,
    strategy: str,
    with_unclassified: bool,
    output: str,
) -> None:
    predictions = labelled.select(
        "row_id",
        "probs",
        F.col("predicted_label_id").alias("prediction"),
        "predicted_label_name",
        F.col("prediction_confidence").alias("confidence"),
        "prediction_source",
        "old_label",
    )
    queue = review.review_queue(
        predictions, strategy=strategy, skip_unlabelled=not with_unclassified
    )
    write_sheet(
        review.queue_sheet(queue, labelled, language_col),
        f"{output}/review_queue.csv",
        "rank",
    )


def _build_training_report(model: TextClassifier, examples: DataFrame) -> DataFrame:
    counts = model.predict(examples).groupBy("origin", "label", "prediction").count()
    is_manual = F.col("origin") == MANUAL
    is_misclassified = F.col("prediction") != F.col("label")
    return class_report_from_counts(
        counts, n_manual=is_manual, n_manual_wrong=is_manual & is_misclassified
    )


def _compute_manual_agreement(fit: DataFrame) -> DataFrame:
    n_matches = F.col("n_manual") - F.col("n_manual_wrong")
    return fit.filter(F.col("scope") == "weighted").select(
        F.lit(MANUAL).alias("comparison"),
        F.col("n_manual").alias("n_compared"),
        n_matches.alias("n_matches"),
        F.col("n_manual_wrong").alias("n_mismatches"),
        F.try_divide(n_matches, "n_manual").alias("agreement"),
    )


def _log_run(
    spark: SparkSession, path: str, fit: DataFrame, cv_results: DataFrame | None
) -> None:
    train_metrics = fit.filter(F.col("scope") == "weighted").first()
    metrics = {
        "train_accuracy": train_metrics.recall,
        "train_precision_weighted": train_metrics.precision,
    }
    if cv_results is not None:
        for summary in cv_results.filter(F.col("fold").isin("mean", "std")).take(2):
            metrics[f"cv_accuracy_{summary.fold}"] = summary.accuracy
            metrics[f"cv_precision_{summary.fold}"] = summary.precision_weighted
    append_metrics(spark, path, MODEL_NAME, metrics)


def report_relabelling(
    spark: SparkSession,
    labelled: Paths,
    topics: str,
    output: str,
    percentages: Sequence[int] = (40, 50),
) -> DataFrame:
    """Compare `label-multilingual` labels with keyword labels and evaluate alternative fallback thresholds.

    Reports label agreement, the first ten disagreements with both confidences, and the prediction sources
    at each threshold. Returns both labels for every article.
    """
    corpus = read_articles(
        spark,
        labelled,
        [*_OLD_COLUMNS, "model_label_id", "model_confidence", keywords.SCORES_COL],
    )
    comparison = review.compare_keyword_and_final_labels(corpus)
    sources = keywords.prediction_sources(
        corpus, Taxonomy.read(spark, topics), percentages
    )
    reports = {
        "relabelling_agreement": partial(
            label_agreement, comparison, {KEYWORD: F.col("labels_match")}
        ),
        "disagreements": lambda: comparison.dropna(subset=["report_rank"]).orderBy(
            "report_rank"
        ),
        # Rename `label` because a CSV column with that name is parsed as numeric on read.
        "prediction_sources": partial(
            sources.withColumnRenamed, "label", "topic_scope"
        ),
    }
    write_reports(spark, output, reports)
    return comparison


def report_training(
    spark: SparkSession,
    articles: Paths,
    manual_labels: str,
    topics: str,
    keyword_threshold: float = KEYWORD_THRESHOLD,
    language_col: str = "language",
) -> DataFrame:
    """Return the classifier's precision, recall and F1 per topic on the training set.

    `n_manual_wrong` counts manual labels that the model disagrees with; these are worth reviewing.
    """
    inputs = LabellingInputs.read(spark, articles, manual_labels, topics, language_col)
    trainer = ClassifierTrainer()
    examples = trainer.store(inputs.training_set(keyword_threshold))
    return _build_training_report(trainer.fit(examples), examples)


def cross_validate_classifier(
    spark: SparkSession,
    articles: Paths,
    manual_labels: str,
    topics: str,
    output: str,
    keyword_threshold: float = KEYWORD_THRESHOLD,
    cv_folds: int = 5,
    language_col: str = "language",
) -> DataFrame:
    """Cross-validate the classifier and append the metrics to `run_log.csv`."""
    inputs = LabellingInputs.read(spark, articles, manual_labels, topics, language_col)
    trainer = ClassifierTrainer()
    examples = trainer.store(inputs.training_set(keyword_threshold))
    fit_tasks = [
        partial(trainer.cross_validate, examples, cv_folds),
        partial(trainer.fit, examples),
    ]
    cv_results, model = run_fits(examples, fit_tasks)
    _log_run(
        spark,
        f"{output}/run_log.csv",
        _build_training_report(model, examples),
        cv_results,
    )
    return cv_results


def sweep_keyword_threshold(
    spark: SparkSession,
    articles: Paths,
    manual_labels: str,
    topics: str,
    percentages: Sequence[int] = SWEEP_THRESHOLDS,
    language_col: str = "language",
) -> DataFrame:
    """Compare training set size and training accuracy across keyword confidence thresholds."""
    inputs = LabellingInputs.read(spark, articles, manual_labels, topics, language_col)
    all_examples = ClassifierTrainer().store(
        inputs.training_set(min(percentages) / 100)
    )
    is_manual = F.col("origin") == MANUAL
    is_correct = (F.col("prediction") == F.col("label")).cast("int")

    def evaluate_threshold(percentage: int) -> tuple:
        examples = all_examples.filter(
            is_manual | (F.col("keyword_confidence") >= percentage / 100)
        )
        predictions = ClassifierTrainer().fit(examples).predict(examples)
        metrics = predictions.agg(
            F.count_if(is_manual),
            F.count_if(~is_manual),
            F.avg(is_correct),
            F.avg(F.when(is_manual, is_correct)),
        )
        return (percentage, *metrics.first())

    rows = run_fits(
        all_examples,
        [partial(evaluate_threshold, percentage) for percentage in percentages],
    )
    schema = "threshold_pct int, n_manual bigint, n_keyword bigint, train_accuracy double, manual_agreement double"
    return create_local_frame(spark, rows, schema)


def train_classifier(spark: SparkSession, manual_labels: str, model: str) -> None:
    """Train on manual labels only and save the vocabulary, weights and classifier together."""
    examples = training.training_union(
        ensure_parallelism(read_manual_examples(spark, manual_labels))
    )
    save_model(spark, ClassifierTrainer().fit(examples), model)


def classify_articles(
    spark: SparkSession,
    articles: Paths,
    topics: str,
    model: str,
    output: str,
    language_col: str = "language",
) -> DataFrame:
    """Label a corpus with a saved classifier and write the result to `classified.parquet`."""
    classifier = load_model(spark, TextClassifier, model)
    corpus = ensure_parallelism(read_articles(spark, articles, ["title"]))
    predictions = classifier.predict(
        corpus, normalized_article_text(corpus, language_col)
    )
    labelled = predictions.withColumns(
        {
            "predicted_label_id": F.col("prediction"),
            "predicted_label_name": Taxonomy.read(spark, topics).name_of("prediction"),
            "prediction_confidence": F.col("confidence"),
        }
    )
    return write_table(
        labelled.drop("prediction", "confidence"), f"{output}/classified.parquet"
    )
