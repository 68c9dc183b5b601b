"""Jobs that write report tables for charts: collection coverage, confidence, model quality and corpus comparisons."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.labels import is_valid_label
from newsloom.operators import confidence, coverage, evaluation, trends
from newsloom.operators.training import resolve_column
from newsloom.plans.staging import materialize
from newsloom.sources.files import Paths
from newsloom.sources.schemas import optional_column
from newsloom.sources.tables import read_articles, read_table, write_reports

# Topic name columns written by the labelling jobs; later stages take precedence.
TOPIC_NAME_COLUMNS = ("ml_predicted_label_name", "predicted_label_name", "topic_label")


def report_collection(
    spark: SparkSession, articles: Paths, output: str, audits: bool = True
) -> DataFrame:
    """Count articles in total, per source and per country, and optionally audit yearly and monthly quotas."""
    corpus = read_table(
        spark, articles, ["source", "country", "topic", "year", "month"]
    )
    counts = materialize(coverage.collection_report(corpus), "collection-report")
    reports = {"collection": lambda: counts}
    if audits:
        reports["yearly_coverage"] = partial(coverage.yearly_coverage, corpus)
        reports["monthly_quota"] = partial(coverage.monthly_quota_audit, corpus)
    write_reports(spark, output, reports)
    return counts


def report_confidence(
    spark: SparkSession,
    labelled: Paths,
    output: str,
    label_col: str = "predicted_label_id",
    confidence_col: str = "prediction_confidence",
    bins: int = 50,
) -> None:
    """Report prediction confidence for a labelled corpus: overall, by topic, by band and by threshold."""
    corpus = read_articles(spark, labelled, [label_col, confidence_col])
    predictions = (
        corpus.select("row_id", label_col, confidence_col)
        .toDF("row_id", "prediction", "confidence")
        .dropna()
    )
    operators = (
        confidence.confidence_summary,
        confidence.confidence_quartiles,
        confidence.confidence_bands,
        confidence.confidence_extremes,
        confidence.threshold_curve,
        confidence.topic_band_crosstab,
    )
    reports = {
        operator.__name__: partial(operator, predictions) for operator in operators
    }
    reports["confidence_histogram"] = partial(
        confidence.confidence_histogram, predictions, bins
    )
    write_reports(spark, output, reports)


def evaluate_scores(
    spark: SparkSession,
    articles: Paths,
    scores: str,
    output: str,
    score_col: str = "probs",
    logits: bool = False,
) -> None:
    """Evaluate any model's class scores against the articles' `label`: metrics, confusion matrix and ROC curves."""
    labels = (
        read_table(spark, articles, ["row_id", "label"])
        .filter(is_valid_label(F.col("label")))
        .select("row_id", "label")
    )
    predictions = confidence.decode_scores(
        read_table(spark, scores, ["row_id", score_col]), score_col, logits=logits
    )
    joined = predictions.select("row_id", "probs", "prediction", "confidence").join(
        labels, "row_id"
    )
    examples = materialize(joined, "examples")
    operators = (
        evaluation.class_report,
        evaluation.confusion_matrix,
        evaluation.confidence_by_correctness,
        evaluation.best_and_worst,
        evaluation.roc_points,
        evaluation.roc_auc,
    )
    write_reports(
        spark,
        output,
        {operator.__name__: partial(operator, examples) for operator in operators},
    )


def compare_corpora(
    spark: SparkSession, regional: Paths, world: Paths, output: str
) -> None:
    """Summarise two labelled and dated corpora, and compare their distributions and topic trends."""
    corpora = {
        "regional": _read_dimensions(spark, regional),
        "world": _read_dimensions(spark, world),
    }
    yearly_trends = trends.topic_trends(trends.stack_corpora(corpora), by=["corpus"])
    summaries = {
        name: trends.corpus_summary(corpus) for name, corpus in corpora.items()
    }
    reports = {
        "corpus_summary": partial(trends.stack_corpora, summaries),
        "distributions": partial(trends.compare_corpora, corpora),
        "topic_trends": partial(
            trends.topic_year_comparison, yearly_trends, list(corpora)
        ),
    }
    write_reports(spark, output, reports)


def _read_dimensions(spark: SparkSession, path: Paths) -> DataFrame:
    """Read the topic, year, language and source columns from the output of any labelling job."""
    corpus = read_table(spark, path, ["year"])
    topic = resolve_column(corpus, TOPIC_NAME_COLUMNS, "topic", require_values=False)
    language = F.coalesce(
        optional_column(corpus, "language_code"), optional_column(corpus, "language")
    )
    return corpus.select(
        topic, "year", language, optional_column(corpus, "source")
    ).toDF(*trends.DIMENSIONS)
