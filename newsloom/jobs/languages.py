"""Jobs that detect article languages and export a corpus partitioned by language."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.models.language import fit_language_detector
from newsloom.operators.languages import (
    UNKNOWN,
    annotate_language,
    language_confidence_histogram,
    language_profile,
    language_stats,
    model_coverage,
)
from newsloom.plans.sizing import ensure_parallelism
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Languages
from newsloom.sources.tables import (
    read_articles,
    read_table,
    write_reports,
    write_table,
)


def annotate_languages(
    spark: SparkSession,
    articles: Paths,
    languages: str,
    output: str,
    learn_from: str | None = None,
) -> DataFrame:
    """Write the corpus with each article's language, and report the language distribution and best encoder.

    Detection uses marker words unless `learn_from` points to labelled texts for training a statistical detector.
    """
    corpus = ensure_parallelism(read_articles(spark, articles, ["title"]))
    lookup = Languages.read(spark, languages)
    detector = (
        fit_language_detector(read_table(spark, learn_from, ["text", "language_code"]))
        if learn_from
        else None
    )
    annotated = write_table(
        annotate_language(corpus, lookup, detector=detector),
        f"{output}/annotated.parquet",
    )
    reports = {
        "language_stats": partial(language_stats, annotated),
        "language_confidence": partial(language_confidence_histogram, annotated),
        "language_profile": partial(language_profile, annotated, "language_code"),
        "model_coverage": partial(
            model_coverage, annotated, lookup.model_support(), "language_code"
        ),
    }
    write_reports(spark, output, reports)
    return annotated


def export_by_language(
    spark: SparkSession, articles: Paths, languages: str, output: str
) -> DataFrame:
    """Write CSV partitioned by detected language to `by_language.csv/code=<code>` and return the exported rows.

    Each partition contains every column, so it can be read on its own. Articles of unknown language are excluded.
    """
    corpus = read_articles(spark, articles, ["title"])
    if "language_code" not in corpus.columns:
        corpus = annotate_language(
            ensure_parallelism(corpus), Languages.read(spark, languages)
        )
    # Use explode instead of a filter: predicate pushdown would run language detection twice per row.
    filtered = corpus.withColumn(
        "code", F.explode(F.array_remove(F.array("language_code"), UNKNOWN))
    )
    return write_table(filtered, f"{output}/by_language.csv", partition_by="code")
