"""Infer each source's date formats from a corpus and parse its dates accordingly.

03/05/2019 is in March for one source and in May for another. Only the source's other dates can
disambiguate it: 13/05/2019 is a vote for day-first order, and 05/13/2019 for month-first.

Unrecognized formats, such as 5-Mar-19, 5 de março de 2019 or 2019年3月5日, can be inferred as
well. A source's unparsed strings are grouped by shape, and each shape is parsed with the order of year,
month and day that yields valid dates for nearly all of its strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from newsloom.errors import InvalidInputError
from newsloom.functions.binding import evaluate_once
from newsloom.functions.calendar_words import (
    LETTERS,
    WEEKDAY_PREFIXES,
    normalize_date_text,
    build_month_lookup,
)
from newsloom.functions.dates import make_utc_midnight, parse_date
from newsloom.functions.literals import lookup
from newsloom.functions.text import has_content, or_empty, trim_space
from newsloom.plans.joins import skew_aware_join
from newsloom.plans.sizing import ensure_parallelism
from newsloom.plans.staging import materialize, with_accurate_stats
from newsloom.sources.schemas import optional_column

DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"
YEAR_FIRST = "year_first"
UNREADABLE, MISSING = "unreadable", "missing"
MIN_PARSED_FRACTION = 0.8
# Metadata columns describing how a date was parsed.
DATE_INFERENCE_COLUMNS = ("date_order", "day_votes", "month_votes", "date_spelling")

# The (year, month, day) field indices for each date order.
_FIELD_POSITIONS = {MONTH_FIRST: (2, 0, 1), DAY_FIRST: (2, 1, 0), YEAR_FIRST: (0, 1, 2)}
_NUMERIC_DATE = r"^\d\d?([/.-])\d\d?\1\d{4}\z"
# Regex replacements that normalize free-form dates to formats `parse_date` supports.
_NORMALIZATION_RULES = (
    (r"(?<![^ ])(\d\d?)(?i:st|nd|rd|th)(?=,? )", "$1"),
    (r"^(\d{4})([/.])(\d\2)", "$1$20$3"),
    (r"^(\d{4}([/.])\d\d\2)(\d)(?!\d)", "$10$3"),
    (r"^(\d{4})([/.])(\d\d)\2", "$1-$3-"),
)
# Three numbers or words with arbitrary separators, an optional leading weekday and an optional trailing time.
_SEPARATOR_CHAR = rf"[^{LETTERS}\d:]"
_FIELD = rf"(\d{{4}}|\d\d?|[{LETTERS}]{{3,10}})(?:(?<=\d)(?:st|nd|rd|th|er))?"
_FIELD_SEPARATOR = (
    rf"(?:{_SEPARATOR_CHAR}{{0,2}} (?:of|del?) |{_SEPARATOR_CHAR}{{1,3}})"
)
_WEEKDAY = rf"(?:{'|'.join(' '.join(WEEKDAY_PREFIXES.values()).split())})[{LETTERS}]*(?:-feira)?{_SEPARATOR_CHAR}{{0,2}} "
_TIME_OF_DAY = r"(?:t| (?:(?:at|as?|a las?|-) )?)\d\d?[:h]\d\d.{0,20}"
_THREE_FIELD_DATE = rf"^(?:{_WEEKDAY})??{_FIELD}{_FIELD_SEPARATOR}{_FIELD}{_FIELD_SEPARATOR}{_FIELD}{_SEPARATOR_CHAR}?(?:{_TIME_OF_DAY})?\z"
_MONTH_NUMBERS = build_month_lookup()
# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
_CENTURY_PIVOT = 69
# Regex replacements that turn a built-in format's shape into a human-readable pattern.
_PATTERN_PARTS = (
    (r"^9{8}T9{6}", "yyyyMMddTHHmmss"),
    (r"99?:99:99", "HH:mm:ss"),
    (r"(?<=ss\.)9+", "S"),
    (r"(?<=[sS ])[+-]99(:?)99$", "+hh$1mm"),
    (r"a$", "GMT"),
    (r"^a, ", "EEE, "),
    (r"a", "MMM"),
    (r"9{4}", "yyyy"),
    (r"(?<=^yyyy.)99?", "MM"),
    (r"(?<=9)(?i:st|nd|rd|th)(?=,? )", "th"),
    (r"99?", "dd"),
)


def date_shape(text: Column) -> Column:
    """Replace each digit with 9 and each run of three or more ASCII letters with "a"."""
    return F.regexp_replace(
        F.translate(text, "012345678", "9" * 9), "[A-Za-z]{3,}", "a"
    )


def date_order_votes(articles: DataFrame, date_col: str) -> DataFrame:
    """Count dates valid only day-first or only month-first, per `source` (null as '') with numeric dates."""
    dates = _date_texts(articles, date_col).filter(F.col("text").rlike(_NUMERIC_DATE))
    dates = dates.withColumn("fields", _numeric_fields(F.col("text")))
    valid_dmy, valid_mdy = (
        _fields_to_timestamp(F.col("fields"), order).isNotNull()
        for order in (DAY_FIRST, MONTH_FIRST)
    )
    votes = [
        F.count_if(valid_dmy & ~valid_mdy).alias("day_votes"),
        F.count_if(valid_mdy & ~valid_dmy).alias("month_votes"),
    ]
    return dates.groupBy("source").agg(*votes)


def infer_date_formats(
    articles: DataFrame, date_col: str, min_parsed_fraction: float = MIN_PARSED_FRACTION
) -> DataFrame:
    """Infer unrecognized formats per `source` and `shape`, with `n_texts` and the `orders` that parse the most.

    A shape is dropped unless one order yields valid dates for at least `min_parsed_fraction` of its
    strings. Version numbers, scores and other numeric triples rarely meet that threshold.
    """
    text = F.col("text")
    unparsed = _date_texts(ensure_parallelism(articles), date_col).filter(
        ~text.rlike(_NUMERIC_DATE) & _parse_free_form_date(text).isNull()
    )
    candidates = unparsed.withColumn("fields", _extract_date_fields(text)).dropna(
        subset=["fields"]
    )
    parsed_counts = [
        F.count(_fields_to_timestamp(F.col("fields"), order)).alias(order)
        for order in _FIELD_POSITIONS
    ]
    by_shape = candidates.groupBy(
        "source", date_shape(normalize_date_text(text)).alias("shape")
    )
    shapes = by_shape.agg(F.count("*").alias("n_texts"), *parsed_counts)
    max_parsed = F.greatest(*_FIELD_POSITIONS)
    orders = F.array_compact(
        F.array(
            *[F.when(F.col(order) == max_parsed, order) for order in _FIELD_POSITIONS]
        )
    )
    valid_shapes = shapes.filter(max_parsed >= min_parsed_fraction * F.col("n_texts"))
    return valid_shapes.select("source", "shape", "n_texts", orders.alias("orders"))


def parse_dates_by_source(
    articles: DataFrame, date_col: str, induce: bool = False
) -> DataFrame:
    """Add `published_ts` and its `date_spelling`, with the source's `day_votes`, `month_votes` and `date_order`.

    Numeric dates are parsed in their source's order (month-first on a tie), falling back to the other
    order. Other strings use `parse_date`, extended to 2019/03/05, 2019.03.05 and ordinals such as 5th.
    With `induce`, the rest are parsed at day precision using `infer_date_formats`, preferring the
    source's order when several match. Unparseable and blank strings yield null.
    """
    keyed = ensure_parallelism(articles).withColumns(
        _source_and_text(articles, date_col, "_")
    )
    votes = with_accurate_stats(
        date_order_votes(articles, date_col), "date-votes"
    ).withColumnRenamed("source", "_source")
    with_votes = skew_aware_join(keyed, votes, "_source").fillna(
        0, ["day_votes", "month_votes"]
    )
    text = F.col("_text")
    fields = F.col("_fields")
    selected_order = F.col("_order")
    source_order = F.when(
        F.col("day_votes") > F.col("month_votes"), DAY_FIRST
    ).otherwise(MONTH_FIRST)
    numeric_orders = F.array(F.lit(MONTH_FIRST), F.lit(DAY_FIRST))
    with_fields = with_votes.withColumns(
        {
            "date_order": source_order,
            "_fields": _numeric_fields(text),
            "_orders": numeric_orders,
        }
    )
    if induce:
        with_fields = _with_inferred_fields(
            with_fields,
            materialize(infer_date_formats(articles, date_col), "date-formats"),
        )

    def order_if_valid(order: str) -> Column:
        return F.when(
            F.array_contains("_orders", order)
            & _fields_to_timestamp(fields, order).isNotNull(),
            order,
        )

    preferred_order = F.coalesce(
        F.when(F.col("date_order") == DAY_FIRST, order_if_valid(DAY_FIRST)),
        *map(order_if_valid, _FIELD_POSITIONS),
    )
    parsed_ts = F.coalesce(
        *[
            F.when(selected_order == order, _fields_to_timestamp(fields, order))
            for order in _FIELD_POSITIONS
        ]
    )
    return (
        with_fields.withColumn("_order", F.when(fields.isNotNull(), preferred_order))
        .withColumn(
            "published_ts",
            F.when(fields.isNull(), _parse_free_form_date(text)).otherwise(parsed_ts),
        )
        .withColumn(
            "date_spelling",
            _format_pattern(text, selected_order, F.col("published_ts")),
        )
        .drop("_source", "_text", "_fields", "_orders", "_order")
    )


def date_spellings(parsed: DataFrame) -> DataFrame:
    """Summarize `parse_dates_by_source` output per source and format: order, votes, `n_texts` and date range."""
    source = or_empty(optional_column(parsed, "source")).alias("source")
    by_format = parsed.groupBy(source, *DATE_INFERENCE_COLUMNS)
    date_range = [
        F.min("published_ts").alias("earliest"),
        F.max("published_ts").alias("latest"),
    ]
    return by_format.agg(F.count("*").alias("n_texts"), *date_range)


def date_sources(spellings: DataFrame) -> DataFrame:
    """Summarize `date_spellings` output per source: most common format and parsed, unparseable and missing counts."""
    date_format = F.col("date_spelling")
    n_texts = F.col("n_texts")
    is_parsed = ~date_format.isin(UNREADABLE, MISSING)
    conditions = {
        "n_read": is_parsed,
        "n_unreadable": date_format == UNREADABLE,
        "n_missing": date_format == MISSING,
    }
    return spellings.groupBy("source", "date_order", "day_votes", "month_votes").agg(
        F.count_if(is_parsed).alias("n_spellings"),
        F.min(F.when(is_parsed, F.struct(-n_texts, date_format)))[
            "date_spelling"
        ].alias("commonest_spelling"),
        *[
            F.sum(F.when(condition, n_texts).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
    )


def _source_and_text(
    articles: DataFrame, date_col: str, prefix: str = ""
) -> dict[str, Column]:
    if isinstance(articles.schema[date_col].dataType, TimestampType):
        raise InvalidInputError(
            f"{date_col} holds instants already, so it has no formats to learn"
        )
    source = or_empty(optional_column(articles, "source"))
    text = trim_space(F.col(date_col).cast("string"))
    return {f"{prefix}source": source, f"{prefix}text": text}


def _date_texts(articles: DataFrame, date_col: str) -> DataFrame:
    return articles.select(
        *[
            column.alias(name)
            for name, column in _source_and_text(articles, date_col).items()
        ]
    )


def _numeric_fields(text: Column) -> Column:
    return F.when(text.rlike(_NUMERIC_DATE), F.split(text, "[/.-]"))


def _extract_date_fields(text: Column) -> Column:
    def split_fields(normalized: Column) -> Column:
        return F.when(
            normalized.rlike(_THREE_FIELD_DATE),
            F.split(F.regexp_replace(normalized, _THREE_FIELD_DATE, "$1 $2 $3"), " "),
        )

    return evaluate_once(normalize_date_text(text), split_fields)


def _with_inferred_fields(df: DataFrame, formats: DataFrame) -> DataFrame:
    """Set `_fields` and `_orders` for strings with an inferred shape, unless a built-in format parses them."""
    text = F.col("_text")
    format_lookup = formats.select(
        F.array("source", "shape").alias("_format"), F.col("orders").alias("_induced")
    )
    joined = skew_aware_join(
        df.withColumn(
            "_format", F.array("_source", date_shape(normalize_date_text(text)))
        ),
        format_lookup,
        "_format",
    )
    is_inferred = F.col("_induced").isNotNull() & _parse_free_form_date(text).isNull()
    inferred_cols = {
        "_fields": _extract_date_fields(text),
        "_orders": F.col("_induced"),
    }
    updated_cols = {
        name: F.when(is_inferred, value).otherwise(F.col(name))
        for name, value in inferred_cols.items()
    }
    return joined.withColumns(updated_cols).drop("_format", "_induced")


def _fields_to_timestamp(fields: Column, order: str) -> Column:
    """Convert three date fields in the given order to midnight UTC, or null if the date is invalid."""

    def build_timestamp(parts: Column) -> Column:
        year, month, day = (
            F.get(parts, position) for position in _FIELD_POSITIONS[order]
        )
        short_year = _parse_int(year, 2)
        full_year = F.coalesce(
            _parse_int(year, 4),
            short_year + F.when(short_year < _CENTURY_PIVOT, 2000).otherwise(1900),
        )
        month_number = F.coalesce(
            _parse_int(month, 1, 2), lookup(month, _MONTH_NUMBERS, "int")
        )
        return make_utc_midnight(full_year, month_number, _parse_int(day, 1, 2))

    return evaluate_once(fields, build_timestamp)


def _parse_int(field: Column, *allowed_lengths: int) -> Column:
    return F.when(F.length(field).isin(*allowed_lengths), field.try_cast("int"))


def _apply_replacements(text: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _parse_free_form_date(text: Column) -> Column:
    return parse_date(_apply_replacements(text, _NORMALIZATION_RULES))


def _format_pattern(text: Column, order: Column, timestamp: Column) -> Column:
    """Return a pattern such as "dd MMM yyyy" for a built-in format, otherwise the shape and its field order."""
    return (
        F.when(~has_content(text), MISSING)
        .when(timestamp.isNull(), UNREADABLE)
        .when(order.isNull(), _apply_replacements(date_shape(text), _PATTERN_PARTS))
        .otherwise(
            F.concat_ws(
                " ",
                F.regexp_replace(
                    date_shape(normalize_date_text(text)), r"(?<!9)9(?!9)", "99"
                ),
                order,
            )
        )
    )
