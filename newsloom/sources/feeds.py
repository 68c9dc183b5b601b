"""Parse entries from stored RSS, RDF and Atom documents.

Most documents have a plain layout and are parsed in the JVM (see `plain_feeds`). The rest fall back to
Python's XML parser, because `from_xml` needs a fixed schema and cannot extract text from nested markup.
"""

from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrow import iter_chunk_slices
from newsloom.functions.text import WHITE_SPACE, decode_entities, unescape_html
from newsloom.plans.deliveries import drop_duplicate_payloads
from newsloom.sources.plain_feeds import plain_entries

MAX_ENTRIES = 100
FETCH_COLUMNS = ["fetch_id", "feed_name", "status", "body", "fetched_at"]

# Maps an entry's child tags to output columns.
_TAG_TO_COLUMN = {
    "title": "title",
    "description": "description",
    "summary": "description",
    "link": "url",
    "pubDate": "published_at",
    "published": "published_at",
}
_ENTRY_COLUMNS = ("title", "description", "url", "published_at")


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_xml(text: str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(text)
    except (ElementTree.ParseError, ValueError):
        return None


def _extract_entry_values(
    entry: ElementTree.Element,
) -> tuple[str, str, str, str | None]:
    children = {_TAG_TO_COLUMN.get(_local_name(child)): child for child in entry}
    texts = {
        column: "".join(child.itertext()).strip(WHITE_SPACE)
        for column, child in children.items()
        if column
    }
    url = children["url"].get("href", texts["url"]) if "url" in children else ""
    return (
        texts.get("title", ""),
        texts.get("description", ""),
        url,
        texts.get("published_at"),
    )


def _document_entries(body: str, max_entries: int | None) -> list[tuple]:
    root = _parse_xml(body)
    if root is None:
        root = _parse_xml(decode_entities(body))
    if root is None:
        return []
    for tag in ("item", "entry"):
        entries = list(
            islice(
                (node for node in root.iter() if _local_name(node) == tag), max_entries
            )
        )
        if entries:
            return [_extract_entry_values(entry) for entry in entries]
    return []


def parse_feed_entries(
    fetches: DataFrame, max_entries: int | None = MAX_ENTRIES
) -> DataFrame:
    """Return one row for each of the first `max_entries` entries of every successful fetch.

    Fetches are deduplicated by `fetch_id`. A document that fails to parse is retried with its HTML
    entities decoded, and produces no rows if it is still malformed.
    """
    entry_type = pa.struct([(column, pa.string()) for column in _ENTRY_COLUMNS])

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{column}: string' for column in _ENTRY_COLUMNS)}>>"
    )
    def extract_feed_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in (
            batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch)
        ):
            entry_lists = [
                _document_entries(body, max_entries) if body else []
                for body in bodies.to_pylist()
            ]
            yield pa.array(entry_lists, pa.list_(entry_type))

    successful = drop_duplicate_payloads(fetches, "fetch_id").filter(
        F.col("status") < 400
    )
    jvm_parsed = successful.withColumn(
        "_entries", plain_entries(F.col("body"), max_entries)
    )
    entry_array = F.coalesce(
        "_entries", extract_feed_entries(F.when(F.isnull("_entries"), F.col("body")))
    )
    entries = jvm_parsed.select("*", F.posexplode(entry_array).alias("index", "entry"))
    entries = entries.select(
        "fetch_id",
        (F.col("index") + 1).alias("position"),
        "feed_name",
        "entry.*",
        "fetched_at",
    )
    return entries.withColumns(
        {name: unescape_html(F.col(name)) for name in ("title", "description")}
    )
