"""Lenient URL parsing that tolerates malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.text import or_empty


def url_host(url: Column | str) -> Column:
    """Extract the lowercased authority (between "://" and the path, query or fragment), or '' if there is none."""
    return F.lower(F.regexp_extract(or_empty(url), "://([^/?#]*)", 1))


def looks_like_url(text: Column | str) -> Column:
    """Check whether the text starts with "http://", "https://" or "www.". Returns false for null."""
    text = or_empty(text)
    return (
        text.startswith("http://")
        | text.startswith("https://")
        | text.startswith("www.")
    )
