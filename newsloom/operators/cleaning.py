"""Filter, deduplicate and normalize articles."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from newsloom.functions.dates import subtract_days, parse_date
from newsloom.functions.text import (
    TEXT_COLUMNS,
    combine_text,
    normalize_text,
    unescape_html,
)
from newsloom.plans.ranking import first_per_key
from newsloom.sources.schemas import optional_column


def article_text(
    articles: DataFrame,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    skip_nulls: bool = False,
) -> Column:
    """Concatenate the text columns with a space separator, treating missing columns as null."""
    return combine_text(
        *[optional_column(articles, name) for name in text_cols], skip_nulls=skip_nulls
    )


def normalized_article_text(
    articles: DataFrame, language_col: str = "language"
) -> Column:
    """Return the title and description with language-specific normalization for feature extraction."""
    return normalize_text(
        article_text(articles), optional_column(articles, language_col)
    )


def column_as_timestamp(
    df: DataFrame, column: str, more_spellings: bool = False
) -> Column:
    """Return a column as a timestamp, parsing date strings if needed, or null if the column is missing."""
    if column not in df.columns or isinstance(
        df.schema[column].dataType, TimestampType
    ):
        return optional_column(df, column, "timestamp_ltz")
    return parse_date(F.col(column).cast("string"), more_spellings)


def dedup_first(
    df: DataFrame, keys: Sequence[str] = ("title",), id_col: str = "row_id"
) -> DataFrame:
    """Deduplicate by exact key, keeping the row with the lowest id. Null keys are treated as equal."""
    return first_per_key(df, keys, [id_col])


def clean_articles(
    articles: DataFrame, date_col: str = "published_at", more_spellings: bool = False
) -> DataFrame:
    """Keep the first article per non-null title, parse its date and add `title_length` in code points."""
    deduped = dedup_first(articles.filter(F.col("title").isNotNull()))
    return deduped.withColumns(
        {
            date_col: column_as_timestamp(deduped, date_col, more_spellings),
            "title_length": F.length("title"),
        }
    )


def recent_articles(
    articles: DataFrame, as_of: Column, days_back: int | None
) -> DataFrame:
    """Drop articles published more than `days_back` days before `as_of`. Undated articles are kept."""
    if not days_back:
        return articles
    is_old = column_as_timestamp(articles, "published_at") < subtract_days(
        as_of, days_back
    )
    return articles.filter(~is_old.eqNullSafe(True))


def unescape_texts(
    articles: DataFrame, text_cols: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Decode HTML entities in the text columns and add a `changed` flag marking the modified rows."""
    decoded = {name: unescape_html(F.col(name)) for name in text_cols}
    changed = reduce(
        or_, [~text.eqNullSafe(F.col(name)) for name, text in decoded.items()]
    )
    return articles.withColumns({**decoded, "changed": changed})
