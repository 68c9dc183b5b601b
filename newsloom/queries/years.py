"""Queries on publication dates and years."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.dates import parse_date
from newsloom.functions.text import or_empty
from newsloom.jobs import years as jobs
from newsloom.operators import years
from newsloom.operators.trends import stack_corpora
from newsloom.plans.sizing import ensure_parallelism
from newsloom.plans.staging import run_concurrently, work_folder
from newsloom.sources.catalog import CORPORA, Catalog


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's date string into a UTC timestamp."""

    def parse_corpus_dates(articles: DataFrame, date_col: str) -> DataFrame:
        return ensure_parallelism(articles).select(
            "row_id", parse_date(F.col(date_col)).alias("published_ts")
        )

    return stack_corpora(Catalog(spark, data_dir).each_corpus(parse_corpus_dates))


def learn_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates using each source's inferred format, and include its day-first and month-first vote counts."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "date-formats")
    tasks = [
        partial(
            jobs.learn_date_formats,
            spark,
            table_path(table),
            f"{output_dir}/{name}",
            date_col,
        )
        for name, (table, date_col) in CORPORA.items()
    ]
    output_cols = (
        "row_id",
        or_empty("source").alias("source"),
        "day_votes",
        "month_votes",
        "date_order",
        "published_ts",
    )
    return stack_corpora(
        {
            name: df.select(*output_cols)
            for name, df in zip(CORPORA, run_concurrently(spark, tasks))
        }
    )


def infer_relative_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each article's year from relative time expressions in its text."""

    def extract_relative_year(articles: DataFrame, _: str) -> DataFrame:
        return ensure_parallelism(articles).select(
            "row_id", years.year_from_phrases(articles).alias("relative_year")
        )

    return stack_corpora(Catalog(spark, data_dir).each_corpus(extract_relative_year))


def infer_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing years and return each article's year with the method used to determine it."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "years")
    tasks = [
        partial(
            jobs.infer_years, spark, table_path(table), f"{output_dir}/{name}", date_col
        )
        for name, (table, date_col) in CORPORA.items()
    ]
    imputed_corpora = [
        df.select("row_id", "year", "year_method")
        for df in run_concurrently(spark, tasks)
    ]
    return stack_corpora(dict(zip(CORPORA, imputed_corpora, strict=True)))


def year_evidence_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the signals available for year inference per source."""
    return stack_corpora(
        Catalog(spark, data_dir).each_corpus(years.year_evidence_by_source)
    )


def fill_default_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing years in the world articles with each source's configured default."""
    catalog = Catalog(spark, data_dir)
    articles = catalog.table("world_articles").select("row_id", "source", "year")
    return years.fill_year_by_source(articles, catalog.settings().default_years)


def repair_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-infer missing and implausible years in the world articles."""
    repaired = years.repair_year(
        Catalog(spark, data_dir).table("world_articles"), "published"
    )
    return repaired.select("row_id", "old_year", "year", "year_method")


def year_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how missing years were imputed in each corpus."""
    imputed_corpora = Catalog(spark, data_dir).each_corpus(years.infer_year)
    return stack_corpora(
        {name: years.year_fill_audit(df) for name, df in imputed_corpora.items()}
    )


def latest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles for each corpus's 20 most recent years after imputation."""
    imputed_corpora = Catalog(spark, data_dir).each_corpus(years.infer_year)
    combined = stack_corpora(
        {name: df.select("year") for name, df in imputed_corpora.items()}
    )
    return years.latest_years(combined, by=["corpus"])


def source_median_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's median year, the fallback for articles whose year cannot be inferred."""
    catalog = Catalog(spark, data_dir)
    return stack_corpora(
        {
            name: years.source_median_year(catalog.table(table))
            for name, (table, _) in CORPORA.items()
        }
    )
