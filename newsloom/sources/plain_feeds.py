"""Parse plain RSS and Atom documents entirely in the JVM with `from_xml`.

`from_xml` is more lenient than the feed parsing rules. It ignores tag case, a second channel and any
content after the root, keeps nested markup as text, and may partially parse a malformed document.
A regex therefore first validates that a document is well-formed and has a plain layout, where none of
these differences apply: entries are direct children of a single channel or feed, tags have no namespace
prefix, and the extracted child elements contain only text.
"""

from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.text import or_empty, trim_space

_OPTIONS = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}
_CHILD = "array<struct<_VALUE: string, _href: string>>"

_SPACE = r"[ \t\r\n]"
# Characters that are invalid in XML, and character references for the common valid ones.
_FORBIDDEN = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}-\x{FFFF}"
_DECIMAL = r"3[2-9]|[4-9]\d|\d{3,4}|[1-4]\d{4}"
_HEXADECIMAL = r"[2-9A-Fa-f]\p{XDigit}|[1-9A-Ca-c]?\p{XDigit}{3}"
_REFERENCE = rf"&(?:amp|lt|gt|quot|apos|#0*+(?:{_DECIMAL})|#x0*+(?:{_HEXADECIMAL}));"
_BRACKET = r"\](?!\]>)"
_TEXT = rf"(?:[^<&\]{_FORBIDDEN}]++|{_REFERENCE}|{_BRACKET}|<!\[CDATA\[(?:[^\]{_FORBIDDEN}]++|{_BRACKET})*+\]\]>)*+"
_DECLARATION = (
    r'(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?(?: standalone="yes")? ?\?>)?'
)
_OTHER_NAME = r"(?!(?i:item|entry|channel|title|description|summary|link|pubDate|published)\b)[A-Za-z]{1,99}+"


def _build_attributes_pattern(
    name_pattern: str, value_pattern: str, group_name: str
) -> str:
    duplicate_pattern = (
        rf'(?:{_SPACE}++[\w:]++="[^"]*+"){{0,20}}{_SPACE}++\k<{group_name}>='
    )
    return rf'(?:{_SPACE}++(?<{group_name}>{name_pattern})="{value_pattern}"(?!{duplicate_pattern})){{0,20}}+{_SPACE}*+'


def _build_element_pattern(tag_pattern: str, content: str, group_name: str) -> str:
    value_pattern = f'(?:[^"<&{_FORBIDDEN}]++|{_REFERENCE})*+'
    attributes = _build_attributes_pattern(
        "href|(?!(?i:href|value|xml))[A-Za-z]{1,99}+",
        value_pattern,
        f"{group_name}Attribute",
    )
    return rf"<(?<{group_name}>{tag_pattern}){attributes}(?:/>|>{content}</\k<{group_name}>>)"


def _build_children_pattern(*child_patterns: str) -> str:
    return f"(?:{_SPACE}++|{'|'.join(child_patterns)})*+"


@dataclass(frozen=True)
class _FeedLayout:
    """A feed format's element path from root to entry, and the tags of an entry's description and date."""

    path: tuple[str, ...]
    description: str
    date: str

    def pattern(self) -> str:
        """Build a regex matching an entire plain document. Unused elements, such as an image, may have children."""
        tag_pattern = f"title|link|{self.description}|{self.date}|{_OTHER_NAME}"

        def build_alternatives(group_name: str) -> list[str]:
            nested_pattern = _build_element_pattern(
                rf"(?!\k<{group_name}Group>\b)(?:{tag_pattern})",
                _TEXT,
                f"{group_name}Inner",
            )
            return [
                _build_element_pattern(tag_pattern, _TEXT, group_name),
                _build_element_pattern(
                    _OTHER_NAME,
                    _build_children_pattern(nested_pattern),
                    f"{group_name}Group",
                ),
            ]

        root_tag, *container_tags, entry_tag = self.path
        content = _build_children_pattern(
            f"<{entry_tag}>{_build_children_pattern(*build_alternatives('own'))}</{entry_tag}>",
            *build_alternatives("head"),
        )
        for container_tag in reversed(container_tags):
            content = (
                f"{_SPACE}*+<{container_tag}>{content}</{container_tag}>{_SPACE}*+"
            )
        attributes = _build_attributes_pattern(
            "version|xml:lang|xmlns(?::(?!xml)[a-z]{1,99}+)?",
            r"[\w:/.#-]{1,200}+",
            "root",
        )
        return rf"^{_DECLARATION}{_SPACE}*+<{root_tag}{attributes}>{content}</{root_tag}>{_SPACE}*+\z"

    def entries(self, body: Column) -> Column:
        """Return the entries of a plain document, or null if it has none or is malformed."""
        _, *container_tags, entry_tag = self.path
        child_fields = ", ".join(
            f"{tag}: {_CHILD}" for tag in ("title", "link", self.description, self.date)
        )
        schema = f"{entry_tag}: array<struct<{child_fields}>>"
        for container_tag in reversed(container_tags):
            schema = f"{container_tag}: struct<{schema}>"
        document = F.from_xml(body, f"struct<{schema}>", _OPTIONS)
        return F.transform(reduce(getitem, self.path[1:], document), self._values)

    def _values(self, entry: Column) -> Column:
        def get_text(tag: str) -> Column:
            return trim_space(
                or_empty(F.try_element_at(entry[tag], F.lit(-1))["_VALUE"])
            )

        return F.struct(
            get_text("title").alias("title"),
            get_text(self.description).alias("description"),
            F.coalesce(
                F.try_element_at(entry["link"], F.lit(-1))["_href"], get_text("link")
            ).alias("url"),
            F.when(entry[self.date].isNotNull(), get_text(self.date)).alias(
                "published_at"
            ),
        )


_FEED_LAYOUTS = (
    _FeedLayout(("rss", "channel", "item"), description="description", date="pubDate"),
    _FeedLayout(("feed", "entry"), description="summary", date="published"),
)


def plain_entries(body: Column, max_entries: int | None = None) -> Column:
    """Return the first `max_entries` entries of a plain document with text trimmed, or null for other documents."""
    entries = F.coalesce(
        *[
            F.when(body.rlike(layout.pattern()), layout.entries(body))
            for layout in _FEED_LAYOUTS
        ]
    )
    return entries if max_entries is None else F.slice(entries, 1, max_entries)
