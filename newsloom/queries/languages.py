"""Queries for article language detection, language filtering and text cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import trim_space
from newsloom.jobs import languages as jobs
from newsloom.models.language import fit_language_detector
from newsloom.operators import cleaning, languages
from newsloom.plans.staging import materialize, work_folder
from newsloom.sources.catalog import Catalog

_ANNOTATION_COLUMNS = ("language_code", "language_confidence", "language_name")


def _annotate_regional_articles(
    catalog: Catalog, detector: languages.Detector | None = None
) -> DataFrame:
    return languages.annotate_language(
        catalog.texts("regional_articles"), catalog.languages(), detector=detector
    )


def annotate_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each regional article's language from its script and marker words."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "languages")
    annotated = jobs.annotate_languages(
        spark, table_path("regional_articles"), table_path("languages"), output_dir
    )
    return annotated.select("row_id", *_ANNOTATION_COLUMNS)


def detect_language_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each regional article's language with a model trained on the manually labelled texts."""
    catalog = Catalog(spark, data_dir)
    annotated = _annotate_regional_articles(
        catalog, fit_language_detector(catalog.texts("manual_labels"))
    )
    too_short = languages.is_too_short(
        cleaning.article_text(annotated, skip_nulls=True)
    )
    return annotated.select(
        "row_id", too_short.alias("too_short"), *_ANNOTATION_COLUMNS
    )


def language_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build confidence histograms for the marker-word and trained detectors on the regional articles."""
    catalog = Catalog(spark, data_dir)

    def build_histogram(name: str, detector: languages.Detector | None) -> DataFrame:
        confidences = materialize(
            _annotate_regional_articles(catalog, detector).select(
                "language_confidence"
            ),
            "confidences",
        )
        return languages.language_confidence_histogram(confidences).select(
            F.lit(name).alias("detector"), "*"
        )

    return build_histogram("markers", None).union(
        build_histogram(
            "learned", fit_language_detector(catalog.texts("manual_labels"))
        )
    )


def language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of articles and mean confidence per detected language."""
    return languages.language_stats(
        _annotate_regional_articles(Catalog(spark, data_dir))
    )


def language_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five articles per detected language."""
    samples = languages.sample_by_language(
        _annotate_regional_articles(Catalog(spark, data_dir))
    )
    return samples.select(
        "language_code",
        "rank",
        "row_id",
        "title",
        "language_name",
        "language_confidence",
        "source_name",
    )


def export_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the regional articles to CSV by language and read them back."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "language-export")
    exported = jobs.export_by_language(
        spark, table_path("regional_articles"), table_path("languages"), output_dir
    )
    return exported.select(
        "row_id", F.col("code").alias("language_code"), "language_name", "title", "url"
    )


def model_language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate encoder's coverage of the regional corpus, based on declared language."""
    catalog = Catalog(spark, data_dir)
    return languages.model_coverage(
        catalog.table("regional_articles"),
        catalog.languages().model_support(),
        "language",
    )


def language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the declared languages of the regional corpus in one row."""
    return languages.language_profile(
        Catalog(spark, data_dir).table("regional_articles"), "language"
    )


def strict_english_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the world articles declared as English whose text also passes the strict English filter."""
    declared_english = languages.filter_english(
        Catalog(spark, data_dir).texts("world_articles")
    )
    texts = declared_english.select(
        "row_id",
        trim_space(cleaning.article_text(declared_english)).alias("combined_text"),
    )
    return languages.strict_english(texts, "combined_text")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each regional article's text for use as classifier input."""
    articles = Catalog(spark, data_dir).texts("regional_articles")
    return articles.select(
        "row_id",
        "language",
        cleaning.normalized_article_text(articles).alias("processed_text"),
    )


def unescape_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities in the titles and descriptions of the world articles."""
    articles = Catalog(spark, data_dir).texts("world_articles")
    return cleaning.unescape_texts(articles.select("row_id", "title", "description"))


def english_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the world articles whose declared language exactly matches an alias for English."""
    articles = Catalog(spark, data_dir).table("world_articles")
    return languages.filter_english(articles, "exact").select(
        "row_id", "language", "title"
    )
