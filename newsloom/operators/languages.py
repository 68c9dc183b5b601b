"""Detect languages, filter for English articles and profile a corpus's language distribution."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.binding import evaluate_once
from newsloom.functions.literals import literal, lookup
from newsloom.functions.scores import argmax
from newsloom.functions.shares import percentage
from newsloom.functions.text import SPACE_CLASS, TEXT_COLUMNS
from newsloom.operators.cleaning import article_text
from newsloom.operators.confidence import histogram_with_bounds
from newsloom.plans.ranking import top_rows_per_group
from newsloom.sources.lookups import Languages

UNKNOWN = "unknown"
MIN_DETECTABLE_LENGTH = 10
MARKER_CONFIDENCE = 0.85
_ARABIC_BLOCK = r"\p{InArabic}"
# Function words that identify a language. Ties go to the language listed first.
MARKER_WORDS = {
    "en": ("the", "and", "of", "to", "in", "is", "for"),
    "fr": ("le", "la", "les", "de", "des", "que", "pour", "avec"),
    "es": ("el", "la", "los", "las", "de", "que", "para", "con"),
    "pt": ("que", "para", "com", "por", "não", "mais"),
}
# Language values that sources use for English.
ENGLISH_NAMES = ("en", "eng", "english")
# Regional languages that few pretrained encoders support.
REGIONAL_LANGUAGES = ("am", "ha", "ig", "so", "sw", "yo", "zu")

# Takes a DataFrame and a text column name, and adds `language_code` and `language_confidence`.
Detector = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class MarkerDetector:
    """Detect Arabic by its script, and other languages by counting distinct marker words."""

    markers: Mapping[str, Sequence[str]] = field(default_factory=lambda: MARKER_WORDS)

    def __call__(self, df: DataFrame, text_col: str) -> DataFrame:
        # A marker needs a space on both sides; padding with dots excludes the first and last word.
        words = F.split(F.concat(F.lit("."), F.lower(text_col), F.lit(".")), " ")
        word_lists = self.markers.values()
        votes = {
            marker: [int(marker in word_list) for word_list in word_lists]
            for marker in sorted(set().union(*word_lists))
        }
        hits = F.aggregate(
            F.array_intersect(words, literal(list(votes), "array<string>")),
            literal([0] * len(word_lists), "array<int>"),
            lambda acc, marker: F.zip_with(
                acc, lookup(marker, votes, "array<int>"), lambda a, b: a + b
            ),
        )
        scored = df.withColumn("_hits", hits)
        top_language = F.get(
            literal(list(self.markers), "array<string>"), argmax(F.col("_hits"))
        )
        code = F.when(F.col(text_col).rlike(_ARABIC_BLOCK), "ar").when(
            F.array_max("_hits") > 0, top_language
        )
        language_cols = {
            "language_code": code.otherwise(UNKNOWN),
            "language_confidence": F.lit(MARKER_CONFIDENCE),
        }
        return scored.withColumns(language_cols).drop("_hits")


def is_too_short(text: Column) -> Column:
    """Check whether the whitespace-trimmed text is too short for language detection."""
    non_space = f"[^{SPACE_CLASS}]"
    return ~text.rlike(
        f"(?s)^{SPACE_CLASS}*+.{{{MIN_DETECTABLE_LENGTH - 1}}}{SPACE_CLASS}*+{non_space}"
    )


def annotate_language(
    articles: DataFrame,
    languages: Languages,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    detector: Detector | None = None,
) -> DataFrame:
    """Add `language_code`, `language_confidence` and `language_name`, using `MarkerDetector` by default."""
    with_text = articles.withColumn(
        "_text", article_text(articles, text_cols, skip_nulls=True)
    )
    detected = (detector or MarkerDetector())(with_text, "_text").withColumn(
        "_short", is_too_short(F.col("_text"))
    )
    is_short = F.col("_short")
    return (
        detected.withColumns(
            {
                "language_code": F.when(is_short, UNKNOWN).otherwise(
                    F.col("language_code")
                ),
                "language_confidence": F.when(is_short, 0.0).otherwise(
                    F.col("language_confidence")
                ),
            }
        )
        .withColumn("language_name", languages.name_of("language_code"))
        .drop("_text", "_short")
    )


def filter_english(
    articles: DataFrame, mode: str = "prefix", language_col: str = "language"
) -> DataFrame:
    """Keep the articles tagged as English.

    "prefix" keeps every language that starts with "en". "exact" uses `language_code` if present,
    otherwise matches `language_col` against `ENGLISH_NAMES`, and keeps all rows if neither column exists.
    """
    if mode == "prefix":
        return articles.filter(F.lower(language_col).startswith("en"))
    if mode != "exact":
        raise InvalidInputError(
            f"Unknown English filter {mode!r}; choose prefix or exact"
        )
    if "language_code" in articles.columns:
        return articles.filter(F.col("language_code") == "en")
    if language_col in articles.columns:
        return articles.filter(F.lower(language_col).isin(*ENGLISH_NAMES))
    return articles


def strict_english(
    articles: DataFrame, text_col: str, threshold: float = 0.6, min_words: int = 3
) -> DataFrame:
    """Keep articles whose text looks English, adding `ascii_ratio` (over letters only) and `ascii_words`."""
    n_non_ascii = F.regexp_count(text_col, F.lit(r"[\p{L}&&[^A-Za-z]]"))
    n_ascii = F.length(F.regexp_replace(text_col, "[^A-Za-z]+", ""))

    def compute_ascii_ratio(non_ascii_count: Column) -> Column:
        # Most texts have no non-ASCII letters, so counting their ASCII letters can be skipped.
        ascii_only_ratio = F.col(text_col).rlike("[A-Za-z]").cast("double")
        return F.when(non_ascii_count == 0, ascii_only_ratio).otherwise(
            evaluate_once(n_ascii, lambda n: n / (n + non_ascii_count))
        )

    metrics = F.struct(
        evaluate_once(n_non_ascii, compute_ascii_ratio).alias("ascii_ratio"),
        F.regexp_count(text_col, F.lit("[A-Za-z]{2,}")).alias("ascii_words"),
    )
    # The generator blocks predicate pushdown, which would compute the metrics twice.
    with_metrics = articles.select("*", F.inline(F.array(metrics)))
    return with_metrics.filter(
        (F.col("ascii_ratio") >= threshold) & (F.col("ascii_words") >= min_words)
    )


def language_stats(annotated: DataFrame) -> DataFrame:
    """Compute the count, percentage, mean confidence and rank per detected language, rounding half to even."""
    # Decimal sums are exact, so floating-point error cannot shift a mean off a rounding tie.
    counts = annotated.groupBy("language_name").agg(
        F.count("*").alias("n_articles"),
        F.avg(F.col("language_confidence").cast("decimal(18, 15)")).alias("mean"),
    )
    n_articles = F.col("n_articles")
    return counts.select(
        "language_name",
        "n_articles",
        F.bround(
            percentage(n_articles, F.sum(n_articles).over(Window.partitionBy())), 2
        ).alias("pct"),
        F.bround("mean", 3).cast("double").alias("avg_confidence"),
        F.row_number()
        .over(Window.orderBy(n_articles.desc(), "language_name"))
        .alias("rank"),
    )


def language_confidence_histogram(annotated: DataFrame, bins: int = 30) -> DataFrame:
    """Count articles per equal-width bin of `language_confidence`, with the overall mean on every row."""
    col_name = "language_confidence"
    low, high, mean = annotated.agg(
        F.min(col_name), F.max(col_name), F.avg(col_name)
    ).first()
    return histogram_with_bounds(annotated, col_name, low, high, bins).withColumn(
        "mean_confidence", F.lit(mean).cast("double")
    )


def model_coverage(
    articles: DataFrame, support: Mapping[str, Sequence[str]], code_col: str
) -> DataFrame:
    """Count articles in each encoder's supported languages and flag the highest coverage as `recommended`."""
    covered_counts = [
        F.count_if(F.col(code_col).isin(list(codes))) for codes in support.values()
    ]
    counts = articles.agg(
        F.map_from_arrays(
            literal(list(support), "array<string>"),
            F.array(*covered_counts).cast("array<bigint>"),
        ).alias("by"),
        F.count("*").alias("n_articles"),
    )
    return counts.select(
        F.explode("by").alias("model", "n_covered"), "n_articles"
    ).withColumns(
        {
            "coverage_pct": F.zeroifnull(
                percentage(F.col("n_covered"), F.col("n_articles"))
            ),
            "recommended": F.row_number().over(
                Window.orderBy(F.desc("n_covered"), "model")
            )
            == 1,
        }
    )


def language_profile(articles: DataFrame, code_col: str, n_top: int = 3) -> DataFrame:
    """Summarize the corpus's most common languages, English percentage and regional languages in one row."""
    code, count = F.col("code"), F.col("count")
    counts = articles.groupBy(
        F.coalesce(code_col, F.lit(UNKNOWN)).alias("code")
    ).count()
    top_languages = (
        counts.orderBy(count.desc(), code)
        .limit(n_top)
        .agg(
            F.sort_array(F.collect_list(F.struct((-count).alias("order"), code, count)))
        )
    )
    totals = counts.agg(
        F.zeroifnull(F.sum(count)).alias("n_articles"),
        F.zeroifnull(
            percentage(F.sum(F.when(code == "en", count)), F.sum(count))
        ).alias("english_pct"),
        F.sort_array(
            F.collect_list(F.when(code.isin(*REGIONAL_LANGUAGES), code))
        ).alias("regional_languages"),
    )
    english_pct = F.col("english_pct")
    tier = (
        F.when(english_pct >= 95, "english")
        .when(english_pct >= 80, "mostly_english")
        .otherwise("multilingual")
    )
    return totals.withColumn("top", top_languages.scalar()).select(
        "n_articles",
        F.col("top.code").alias("top_languages"),
        F.col("top.count").alias("top_counts"),
        "english_pct",
        tier.alias("tier"),
        "regional_languages",
    )


def sample_by_language(
    annotated: DataFrame, n: int = 5, language: str | None = None
) -> DataFrame:
    """Return the first `n` articles per detected language, optionally filtered to one `language` code or name."""
    if language is not None:
        annotated = annotated.filter(
            (F.col("language_code") == language) | (F.col("language_name") == language)
        )
    return top_rows_per_group(annotated, ["language_code"], ["row_id"], n)
