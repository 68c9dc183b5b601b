"""Small lookup tables that configure the jobs: topics, languages and collector settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.keywords import DEFAULT_LANGUAGE, TopicKeywords
from newsloom.functions.labels import N_CLASSES
from newsloom.functions.literals import lookup
from newsloom.plans.sizing import collect_small, input_bytes, create_local_frame
from newsloom.sources.tables import read_table

# Word lists are serialized with every task, so their tables are limited by size as well as row count.
MAX_WORD_LIST_BYTES = 32 * 1024 * 1024


def _collect_lookup_rows(df: DataFrame, description: str) -> list[Row]:
    if input_bytes(df) > MAX_WORD_LIST_BYTES:
        raise InvalidInputError(
            f"The table of {description} is larger than {MAX_WORD_LIST_BYTES:,} bytes"
        )
    return collect_small(df, description)


@dataclass(frozen=True)
class Taxonomy:
    """Topic classes, with names by label and keywords by label and language."""

    names: Mapping[int, str]
    keywords: Mapping[int, Mapping[str, Sequence[str]]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, topics: DataFrame) -> Self:
        """Build a taxonomy from rows of `label`, `label_name` and `keywords`, skipping null and empty keywords."""
        names, keywords = {}, {}
        for label, name, entries in _collect_lookup_rows(
            topics.select("label", "label_name", "keywords"), "topics"
        ):
            names[label] = name
            keywords[label] = {}
            for language, keyword in filter(None, entries or ()):
                if language is not None:
                    keywords[label].setdefault(language, []).extend(
                        [keyword] if keyword else []
                    )
        return cls(names, keywords)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read the topics table at a path."""
        return cls.from_table(
            read_table(spark, path, ["label", "label_name", "keywords"])
        )

    @classmethod
    def numbered(cls, n_classes: int = N_CLASSES) -> Self:
        """Create a taxonomy that uses the numeric labels as names and has no keywords."""
        return cls({label: str(label) for label in range(n_classes)})

    @property
    def labels(self) -> list[int]:
        """The labels in ascending order, which is also the order of keyword scores."""
        return sorted(self.names)

    def name_of(self, label: Column | str) -> Column:
        """Return the name for a label, or null if the label is unknown."""
        return lookup(label, self.names)

    def label_of(self, name: Column | str) -> Column:
        """Return the label for a name, or null if the name is unknown."""
        return lookup(
            name, {label_name: label for label, label_name in self.names.items()}, "int"
        )

    def keywords_in(
        self, language: str, labels: Sequence[int] | None = None
    ) -> TopicKeywords:
        """Return each topic's keywords in a language, falling back to English if the topic has no list for it."""
        keyword_maps = [
            self.keywords.get(label, {})
            for label in (self.labels if labels is None else labels)
        ]
        return [
            by_language.get(language, by_language.get(DEFAULT_LANGUAGE, ()))
            for by_language in keyword_maps
        ]

    def lexicon(self) -> dict[str, TopicKeywords]:
        """Return the topic keywords for every language in the taxonomy, plus the default language."""
        languages = {DEFAULT_LANGUAGE}.union(*self.keywords.values())
        return {language: self.keywords_in(language) for language in sorted(languages)}


@dataclass(frozen=True)
class Languages:
    """Language names, stop words and supported encoders, keyed by language code."""

    names: Mapping[str, str]
    stop_words: Mapping[str, Sequence[str]] = field(default_factory=dict)
    models: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, languages: DataFrame) -> Self:
        """Build the lookup from rows of `code`, `name`, `stop_words` and `models`."""
        rows = _collect_lookup_rows(
            languages.select("code", "name", "stop_words", "models"), "languages"
        )

        def index_by_code(column: str) -> dict[str, list[str]]:
            return {
                row.code: [value for value in row[column] or () if value is not None]
                for row in rows
            }

        return cls(
            {row.code: row.name for row in rows},
            index_by_code("stop_words"),
            index_by_code("models"),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read the languages table at a path."""
        return cls.from_table(
            read_table(spark, path, ["code", "name", "stop_words", "models"])
        )

    def name_of(self, code: Column | str) -> Column:
        """Return the language name for a code, falling back to the uppercased code."""
        return F.coalesce(lookup(code, self.names), F.upper(code))

    def all_stop_words(self) -> tuple[str, ...]:
        """Return the sorted, distinct stop words across all languages."""
        return tuple(sorted(set().union(*self.stop_words.values())))

    def model_support(self) -> dict[str, list[str]]:
        """Map each encoder to the language codes it supports."""
        model_names = sorted(set().union(*self.models.values()))
        return {
            model: [code for code, models in self.models.items() if model in models]
            for model in model_names
        }


class CollectorSettings:
    """Collector configuration and saved state, stored as rows of `kind`, `name` and `value`."""

    def __init__(self, table: DataFrame):
        self._table = table

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read the settings table at a path."""
        return cls(read_table(spark, path, ["kind", "name", "value"]))

    def _names(self, kind: str) -> DataFrame:
        return (
            self._table.filter(F.col("kind") == kind)
            .select(F.col("name").alias(kind))
            .distinct()
        )

    @property
    def countries(self) -> list[str]:
        """The countries to search for, collected to the driver for jobs that process them in batches."""
        return sorted(
            country for (country,) in collect_small(self._names("country"), "countries")
        )

    def targets(
        self,
        countries: Sequence[str] | None = None,
        topics: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return one row per `country` and `topic` to search for. The arguments override the configured values."""

        def resolve_names(kind: str, overrides: Sequence[str] | None) -> DataFrame:
            if overrides is None:
                return self._names(kind)
            return create_local_frame(
                self._table.sparkSession,
                zip(dict.fromkeys(overrides)),
                f"{kind} string",
            )

        topic_array = (
            resolve_names("topic", topics).agg(F.collect_list("topic")).scalar()
        )
        return (
            resolve_names("country", countries)
            .withColumn("topic", topic_array)
            .withColumn("topic", F.explode("topic"))
        )

    @property
    def search_state(self) -> DataFrame:
        """The search collector's saved JSON `state`, as at most one row."""
        state_rows = self._table.filter(
            (F.col("kind") == "state") & (F.col("name") == "search")
        )
        return state_rows.select(F.col("value").alias("state"))

    @property
    def feeds(self) -> DataFrame:
        """One row per configured feed: `feed_name` and its `country`, which may be null."""
        feeds = self._table.filter(F.col("kind") == "feed")
        return feeds.select(
            F.col("name").alias("feed_name"), F.col("value").alias("country")
        )

    @property
    def default_years(self) -> DataFrame:
        """One row per `source` that has a four-digit default year, returned as `source_year`."""
        defaults = self._table.filter(
            (F.col("kind") == "default_year") & F.col("value").rlike(r"^\d{4}\z")
        )
        return defaults.select(
            F.col("name").alias("source"),
            F.col("value").try_cast("int").alias("source_year"),
        )
