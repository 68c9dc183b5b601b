"""Concatenate, trim, normalise and tokenise article text."""

import html
import re
import sys
import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.arrow import by_portions

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_CLASS = r"\p{IsWhite_Space}"

TEXT_COLUMNS = ("title", "description")
# Languages whose accents are stripped before feature extraction.
UNACCENTED_LANGUAGES = ("en", "fr", "es", "pt")

_ENTITY_PATTERN = re.compile(r"&(?:#0*([0-9]+)|#[xX]0*([0-9a-fA-F]+)|[0-9A-Za-z]+);?")


def combine_text(*columns: Column | str, skip_nulls: bool = False) -> Column:
    """Concatenate columns with spaces. Nulls become '' and keep their separator unless `skip_nulls` is set."""
    if skip_nulls:
        return F.concat_ws(" ", *columns)
    return F.concat_ws(" ", *map(or_empty, columns))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_space(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Returns false for null."""
    return or_empty(text).rlike(f"[^{SPACE_CLASS}]")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE_CLASS}+", " "))


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 of the first match. Unlike `regexp_extract`, returns null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def snippet(text: Column | str, max_length: int, ellipsis: str = "") -> Column:
    """Truncate the text to `max_length` characters for display, appending `ellipsis` if it was truncated."""
    full_text = or_empty(text)
    truncated = F.concat(F.substring(full_text, 1, max_length), F.lit(ellipsis))
    return F.when(F.length(full_text) > max_length, truncated).otherwise(full_text)


@cache
def _combining_marks() -> str:
    return "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))


def strip_accents(text: Column) -> Column:
    """Apply NFKD decomposition and remove combining marks. Spark has no built-in for Unicode normalisation."""
    marks_pattern = f"[{_combining_marks()}]+"

    @F.arrow_udf("string")
    @by_portions
    def remove_combining_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), marks_pattern, ""
        )

    return remove_combining_marks(text)


def normalize_arabic(text: Column) -> Column:
    """Remove short-vowel diacritics and replace alef maksura with yeh."""
    return F.replace(
        F.regexp_replace(text, "[\u064b-\u0652]", ""), F.lit("\u0649"), F.lit("\u064a")
    )


def normalize_text(text: Column, language: Column) -> Column:
    """Lowercase the text, strip diacritics according to its language and collapse whitespace. Never returns null."""
    text = or_empty(text)
    lowered = F.lower(text)
    # Send only non-ASCII text to the Python UDF; rows that cannot change are passed as null.
    may_have_accents = language.isin(*UNACCENTED_LANGUAGES) & (
        F.octet_length(text) > F.length(text)
    )
    normalized = F.coalesce(
        strip_accents(F.when(may_have_accents, lowered)),
        F.when(language == "ar", normalize_arabic(lowered)).otherwise(lowered),
    )
    return collapse_whitespace(normalized)


def decode_entities(text: str) -> str:
    """Decode the HTML5 character references in a string in a single pass."""
    return _ENTITY_PATTERN.sub(_decode_entity, text)


def _decode_entity(reference: re.Match) -> str:
    decimal, hexadecimal = reference.groups()
    if not (decimal or hexadecimal):
        return html.unescape(reference[0])
    # Truncation is safe because eight digits already exceed the maximum code point.
    code_point = int(decimal[:8]) if decimal else int(hexadecimal[:8], 16)
    # `html.unescape` drops control characters and noncharacters, which HTML5 preserves.
    return html.unescape(f"&#{code_point};") or chr(code_point)


def unescape_html(text: Column) -> Column:
    """Decode named and numeric HTML5 entities in a single pass. Only text with an ampersand is sent to the UDF."""

    @F.arrow_udf("string")
    @by_portions
    def decode_batch(texts: pa.Array) -> pa.Array:
        values = texts.to_numpy(zero_copy_only=False)
        return pa.array(
            [value and decode_entities(value) for value in values], texts.type
        )

    return F.coalesce(decode_batch(F.when(text.contains("&"), text)), text)
