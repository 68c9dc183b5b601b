"""Parse dates and years from text. Results are in UTC regardless of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.binding import evaluate_once
from newsloom.functions.text import SPACE_CLASS, first_match, trim_space

PLAUSIBLE_YEARS = (1900, 2100)
_SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)(\d{4})"
_TIME = r"(\d\d:\d\d:\d\d(?:\.\d+)?)"
_MONTH_NUMBER = r"(0?[1-9]|1[0-2])"
# Accepts a full or three-letter English month name and captures its first three letters.
_MONTH_NAME = (
    r"(?=([A-Za-z]{3}))(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?"
    r"|aug(?:ust)?|sep(?:tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_FEED_TIMESTAMP = (
    rf"(?:[A-Za-z]{{3,9}}, )?(\d\d?) {_MONTH_NAME} {_YEAR} (\d\d?:\d\d:\d\d)"
)

# Supported formats, most common first. Each replacement produces year-month-day, time and offset.
_NUMERIC_FORMATS = (
    (rf"{_YEAR}-(\d\d-\d\d)[T ]{_TIME}(Z|[+-]\d\d:\d\d)", "$1-$2T$3$4"),
    (rf"{_YEAR}(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z", "$1-$2-$3T$4:$5:$6Z"),
    (rf"{_YEAR}-(\d\d-\d\d)", "$1-$2T00:00:00Z"),
    (rf"{_YEAR}-(\d\d-\d\d)[T ]{_TIME}", "$1-$2T$3Z"),
    (rf"{_MONTH_NUMBER}/(\d\d?)/{_YEAR}", "$3-$1-$2T00:00:00Z"),
    (rf"(\d\d?)/{_MONTH_NUMBER}/{_YEAR}", "$3-$2-$1T00:00:00Z"),
    (rf"{_YEAR}-(\d\d)", "$1-$2-01T00:00:00Z"),
    (_YEAR, "$1-01-01T00:00:00Z"),
)
_MONTH_NAME_FORMATS = (
    (rf"{_FEED_TIMESTAMP}(?: GMT)?", "$3-$2-$1 $4Z"),
    (rf"{_FEED_TIMESTAMP} ([+-]\d{{4}})", "$3-$2-$1 $4$5"),
    (rf"{_MONTH_NAME} (\d\d?), {_YEAR}", "$3-$1-$2 00:00:00Z"),
    (rf"(\d\d?) {_MONTH_NAME} {_YEAR}", "$3-$2-$1 00:00:00Z"),
)

# UTC offsets in hours for the RFC 822 time zone abbreviations that feeds still use.
_TIMEZONE_OFFSET_HOURS = {
    "UTC?": 0,
    "EDT": -4,
    "EST|CDT": -5,
    "CST|MDT": -6,
    "MST|PDT": -7,
    "PST": -8,
}
_EXTRA_NUMERIC_FORMATS = (
    (rf"{_YEAR}-(\d\d-\d\d)[T ](\d\d:\d\d)Z?", "$1-$2T$3:00Z"),
    (rf"{_YEAR}-(\d\d-\d\d)[T ]{_TIME} ?([+-]\d\d)(\d\d)", "$1-$2T$3$4:$5"),
    (rf"{_YEAR}/(\d\d?)/(\d\d?)", "$1-$2-$3T00:00:00Z"),
)
_EXTRA_MONTH_NAME_FORMATS = tuple(
    (rf"{_FEED_TIMESTAMP} (?:{names})", f"$3-$2-$1 $4{hours:+03d}00")
    for names, hours in _TIMEZONE_OFFSET_HOURS.items()
)

# Offsets from the anchor year for "last/this/next year", and unit conversions for "N <unit>s ago".
_NAMED_OFFSETS = {"last": -1, "this": 0, "next": 1}
_UNITS_PER_YEAR = {"year": 1, "month": 12, "week": 52}
# Java regex lookbehind steps by full code points only if the pattern itself contains one above U+FFFF.
_WORD_CLASS = "[\\p{L}\\p{N}_\U00010000]"


def _normalize_date_format(text: Column, formats: Sequence[tuple[str, str]]) -> Column:
    candidates = []
    for pattern, replacement in formats:
        anchored_pattern = rf"^{pattern}\z"
        candidates.append(
            F.when(
                text.rlike(anchored_pattern),
                F.regexp_replace(text, anchored_pattern, replacement),
            )
        )
    return F.coalesce(*candidates)


def parse_date(text: Column, more_spellings: bool = False) -> Column:
    """Parse a string into a timestamp, returning null for invalid dates and unsupported formats.

    Missing components default to January, day 1, midnight and UTC. Slash-separated dates are parsed
    month first, falling back to day first. The format is matched before parsing because every failed
    parse throws a costly exception and Spark's own parser would accept words such as "now".

    `more_spellings` also accepts times without seconds, offsets without a colon, year/month/day, and feed
    dates ending in a North American time zone abbreviation, which can mean a different zone elsewhere.
    """
    numeric_formats = _NUMERIC_FORMATS + (
        _EXTRA_NUMERIC_FORMATS if more_spellings else ()
    )
    month_name_formats = _MONTH_NAME_FORMATS + (
        _EXTRA_MONTH_NAME_FORMATS if more_spellings else ()
    )

    def parse(trimmed: Column) -> Column:
        return F.coalesce(
            _normalize_date_format(trimmed, numeric_formats).try_cast("timestamp_ltz"),
            F.try_to_timestamp(
                _normalize_date_format(trimmed, month_name_formats),
                F.lit("yyyy-MMM-d H:mm:ssXX"),
            ),
        )

    return evaluate_once(trim_space(text), parse)


def start_of_day(day: date) -> Column:
    """Return midnight UTC on the given date as a constant timestamp column."""
    return F.timestamp_seconds(
        F.lit(int(datetime.combine(day, time(), UTC).timestamp()))
    )


def make_utc_midnight(year: Column, month: Column, day: Column) -> Column:
    """Build a midnight UTC timestamp from date parts. Invalid dates return null without a costly exception."""

    def to_timestamp_if_valid(parts: Column) -> Column:
        month_start = F.make_date(parts[0], parts[1], F.lit(1))
        timestamp = F.timestamp_seconds(
            (F.unix_date(month_start).cast("bigint") + parts[2] - 1) * _SECONDS_PER_DAY
        )
        valid_timestamp = F.when(
            parts[2].between(1, F.day(F.last_day(month_start))), timestamp
        )
        return F.when(
            parts[0].between(1, 9999) & parts[1].between(1, 12), valid_timestamp
        )

    return evaluate_once(F.array(year, month, day), to_timestamp_if_valid)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract `days` 24-hour periods from a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - days * _SECONDS_PER_DAY * 1_000_000
    )


def plausible_year_or_null(year: Column) -> Column:
    """Return the year if it is within `PLAUSIBLE_YEARS`, otherwise null."""
    return evaluate_once(
        year, lambda value: F.when(value.between(*PLAUSIBLE_YEARS), value.cast("int"))
    )


def relative_year(text: Column, anchor_year: Column) -> Column:
    """Infer a year within `PLAUSIBLE_YEARS` from a date phrase in the text, relative to `anchor_year`.

    Rules apply in this order, regardless of position in the text: last, this or next year; N years
    ago; N months or N weeks ago if that is at least a year; "in 1987". Each rule uses only its first
    match. Returns null if `anchor_year` is null.
    """

    def apply_rules(lowered: Column) -> Column:
        named_offsets = [
            F.when(lowered.rlike(_build_phrase_pattern(word, "year")), offset)
            for word, offset in _NAMED_OFFSETS.items()
        ]
        years_ago = [_extract_years_ago(lowered, unit) for unit in _UNITS_PER_YEAR]
        offset = F.coalesce(
            F.when(lowered.contains("year"), F.coalesce(*named_offsets)),
            F.when(lowered.contains("ago"), -F.coalesce(*years_ago)),
        )
        return F.coalesce(
            anchor_year + offset,
            first_match(lowered, _build_phrase_pattern("in", r"((?:19|20)\d\d)")).cast(
                "int"
            ),
        )

    return F.when(
        anchor_year.isNotNull(),
        plausible_year_or_null(evaluate_once(F.lower(text), apply_rules)),
    )


def _build_phrase_pattern(first_word: str, suffix_pattern: str) -> str:
    # Placing the lookbehind after the first word lets the regex engine search for a literal prefix.
    return f"{first_word}(?<!{_WORD_CLASS}{first_word}){SPACE_CLASS}++{suffix_pattern}(?!{_WORD_CLASS})"


def _extract_years_ago(lowered: Column, unit: str) -> Column:
    """Convert "N <unit>s ago" to whole years. N is cast to double so that long digit strings do not overflow."""
    count = first_match(
        lowered, rf"(?<!\d)(\d++){SPACE_CLASS}++{unit}s?{SPACE_CLASS}++ago"
    ).cast("double")
    years = F.floor(count / _UNITS_PER_YEAR[unit]).cast("double")
    return (
        years
        if unit == "year"
        else evaluate_once(years, lambda value: F.when(value > 0, value))
    )
