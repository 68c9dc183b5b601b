"""Parse article dates using per-source formats and fill in missing publication years."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import date_formats, years
from newsloom.operators.cleaning import column_as_timestamp
from newsloom.plans.staging import materialize
from newsloom.sources.files import Paths
from newsloom.sources.tables import (
    read_articles,
    write_observed,
    write_reports,
    write_table,
)


def learn_date_formats(
    spark: SparkSession,
    articles: Paths,
    output: str,
    date_col: str = "published_at",
    induce: bool = False,
) -> DataFrame:
    """Infer whether each source uses day-first or month-first dates, and parse them accordingly.

    Writes the corpus with `published_ts` to `learned_dates.parquet`. The `date_sources` report lists each
    source's date order, votes and unparseable values; `date_spellings` lists its formats with their counts.
    `induce` also parses formats that are not predefined, such as 5-Mar-19, if a source uses them consistently.
    """
    parsed_df = date_formats.parse_dates_by_source(
        read_articles(spark, articles, [date_col]), date_col, induce
    )
    stored_df = write_table(parsed_df, f"{output}/learned_dates.parquet")
    format_counts = materialize(
        date_formats.date_spellings(stored_df), "date-spellings"
    )
    reports = {
        "date_spellings": lambda: format_counts,
        "date_sources": partial(date_formats.date_sources, format_counts),
    }
    write_reports(spark, output, reports)
    return stored_df


def infer_years(
    spark: SparkSession,
    articles: Paths,
    output: str,
    date_col: str = "published_at",
    repair: bool = False,
    more_date_spellings: bool = False,
    learn_dates: bool = False,
) -> DataFrame:
    """Write the corpus with its missing years filled, and report the methods used and the latest years.

    With `repair`, out-of-range stored years are also re-inferred. `more_date_spellings` enables extra
    formats, such as 2019/03/05 and feed dates ending in EST. `learn_dates` parses dates as
    `learn-date-formats --induce` does, and stores them in `published_ts`.
    """
    corpus = read_articles(spark, articles, [date_col])
    if learn_dates:
        parsed_df = date_formats.parse_dates_by_source(corpus, date_col, induce=True)
        published_ts = F.coalesce(
            "published_ts", column_as_timestamp(corpus, date_col, more_date_spellings)
        )
        corpus = parsed_df.withColumn("published_ts", published_ts).drop(
            *date_formats.DATE_INFERENCE_COLUMNS
        )
        date_col = "published_ts"
    valid_range = years.VALID_YEAR_RANGE if repair else None
    dated_df = years.infer_year(
        corpus, date_col, trusted=valid_range, more_spellings=more_date_spellings
    )
    stored_df, counts = write_observed(
        dated_df, f"{output}/dated.parquet", *years.year_fill_counts()
    )
    build_fill_report = partial(years.with_fill_shares, counts)
    build_latest_years_report = partial(years.latest_years, stored_df)
    write_reports(
        spark,
        output,
        {"year_fill": build_fill_report, "latest_years": build_latest_years_report},
    )
    return stored_df
