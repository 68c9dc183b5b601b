"""Impute and repair publication years, and audit the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.dates import plausible_year_or_null, relative_year, utc_year
from newsloom.functions.shares import percentage
from newsloom.functions.text import has_content, or_empty
from newsloom.operators.cleaning import column_as_timestamp
from newsloom.plans.joins import skew_aware_join
from newsloom.plans.quantiles import median_from_counts
from newsloom.plans.ranking import top_rows_per_group
from newsloom.plans.sizing import ensure_parallelism
from newsloom.plans.staging import with_accurate_stats
from newsloom.sources.schemas import optional_column

# Columns to search for relative date phrases, in order of preference.
TEXT_CANDIDATES = ("combined_text", "processed_text", "description", "title")
VALID_YEAR_RANGE = (2010, 2030)
FILL_METHODS = ("date", "relative", "source_median", "collected")


def coalesce_text(articles: DataFrame) -> Column:
    """Return the first non-null value among the candidate text columns present in `articles`."""
    return F.coalesce(*[optional_column(articles, name) for name in TEXT_CANDIDATES])


def year_from_phrases(articles: DataFrame, anchor_col: str = "collected_at") -> Column:
    """Infer the year from date phrases in each article's text, relative to the year of `anchor_col`."""
    return relative_year(
        coalesce_text(articles), utc_year(column_as_timestamp(articles, anchor_col))
    )


def source_median_year(articles: DataFrame) -> DataFrame:
    """Compute the median existing year per `source`, truncated to an integer, as `source_year`."""
    year_counts = (
        articles.dropna(subset=["source", "year"]).groupBy("source", "year").count()
    )
    return year_counts.groupBy("source").agg(
        median_from_counts("year").cast("int").alias("source_year")
    )


def fill_year_by_source(articles: DataFrame, source_years: DataFrame) -> DataFrame:
    """Fill missing years from a `source` to `source_year` lookup table, and add a `filled` flag."""
    is_filled = F.col("year").isNull() & F.col("source_year").isNotNull()
    joined = skew_aware_join(articles, source_years, "source")
    return joined.withColumns(
        {"year": F.coalesce("year", "source_year"), "filled": is_filled}
    ).drop("source_year")


def infer_year(
    articles: DataFrame,
    date_col: str,
    *,
    anchor_col: str = "collected_at",
    trusted: tuple[int, int] | None = None,
    more_spellings: bool = False,
) -> DataFrame:
    """Impute `year` and record the method used in `year_method`.

    In order of precedence, use the existing year (only within `trusted`, if given), the date, a date phrase
    in the text, the source's median existing year, or the collection date. Dates and text are parsed
    only for rows that still have no year. `more_spellings` is passed through to `parse_date`.
    """
    frame = articles.withColumns(
        {
            "year": optional_column(articles, "year").try_cast("int"),
            "source": optional_column(articles, "source"),
        }
    )
    medians = with_accurate_stats(
        source_median_year(frame), "source-years"
    ).withColumnRenamed("source_year", "_median")
    existing = (
        F.col("year")
        if trusted is None
        else F.when(F.col("year").between(*trusted), F.col("year"))
    )
    from_date = F.when(
        existing.isNull(),
        plausible_year_or_null(
            utc_year(column_as_timestamp(frame, date_col, more_spellings))
        ),
    )
    from_phrases = F.when(
        existing.isNull() & F.col("_dated").isNull(),
        year_from_phrases(frame, anchor_col),
    )
    parsed = (
        ensure_parallelism(frame)
        .withColumn("_dated", from_date)
        .withColumn("_phrased", from_phrases)
    )
    candidates = {
        "existing": existing,
        "date": F.col("_dated"),
        "relative": F.col("_phrased"),
        "source_median": F.col("_median"),
        "collected": plausible_year_or_null(
            utc_year(column_as_timestamp(frame, "collected_at"))
        ),
    }
    method = F.coalesce(
        *[F.when(year.isNotNull(), name) for name, year in candidates.items()],
        F.lit("none"),
    )
    imputed = skew_aware_join(parsed, medians, "source").withColumns(
        {"year": F.coalesce(*candidates.values()), "year_method": method}
    )
    return imputed.drop(
        "_dated", "_phrased", "_median", *({"source"} - set(articles.columns))
    )


def repair_year(
    articles: DataFrame, date_col: str, trusted: tuple[int, int] = VALID_YEAR_RANGE
) -> DataFrame:
    """Re-infer years that are missing or outside `trusted`, preserving the original value as `old_year`."""
    return infer_year(
        articles.withColumn("old_year", F.col("year")), date_col, trusted=trusted
    )


def year_evidence_by_source(articles: DataFrame, date_col: str) -> DataFrame:
    """Count the articles that have each input for year inference, per source (null as '')."""
    is_parseable = F.col("_readable")
    return (
        ensure_parallelism(articles)
        .withColumn("_readable", column_as_timestamp(articles, date_col).isNotNull())
        .groupBy(or_empty("source").alias("source"))
        .agg(
            F.count("*").alias("n_articles"),
            F.count("year").alias("n_year"),
            F.count_if(is_parseable).alias("n_date"),
            F.count_if(
                ~is_parseable & has_content(F.col(date_col).cast("string"))
            ).alias("n_unreadable"),
            F.count(coalesce_text(articles)).alias("n_text"),
            F.count("collected_at").alias("n_collected"),
        )
    )


def year_fill_counts() -> list[Column]:
    """Return the aggregate expressions used to audit a corpus after year imputation."""
    method = F.col("year_method")
    return [
        F.count("*").alias("n_articles"),
        F.count_if(method != "existing").alias("missing_before"),
        *[F.count_if(method == name).alias(f"by_{name}") for name in FILL_METHODS],
        F.count_if(method == "none").alias("missing_after"),
    ]


def year_fill_audit(imputed: DataFrame) -> DataFrame:
    """Return one row counting the years that were missing, were filled by each method and are still missing."""
    return with_fill_shares(imputed.agg(*year_fill_counts()))


def with_fill_shares(counts: DataFrame) -> DataFrame:
    """Add filled and missing percentages to a precomputed row of `year_fill_counts`."""
    total = F.col("n_articles")
    before = F.col("missing_before")
    after = F.col("missing_after")
    return counts.withColumns(
        {
            "filled_pct": percentage(before - after, before),
            "missing_before_pct": percentage(before, total),
            "missing_after_pct": percentage(after, total),
        }
    )


def latest_years(articles: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return article counts for the `n` latest years in each `by` group, ranked by descending year."""
    counts = (
        articles.filter(F.col("year").isNotNull())
        .groupBy(*by, "year")
        .agg(F.count("*").alias("n_articles"))
    )
    return top_rows_per_group(counts, by, [F.desc("year")], n)
