"""Catalog of the standard input tables, each stored as `<name>.parquet` in a data directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans.sizing import ensure_parallelism
from newsloom.sources.lookups import CollectorSettings, Languages, Taxonomy
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.tables import read_with_schema

# Maps each corpus name to its table and raw date string column.
CORPORA = {
    "regional": ("regional_articles", "published_at"),
    "world": ("world_articles", "published"),
}


@dataclass(frozen=True)
class Catalog:
    """Reads the tables in a data directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_with_schema(self.spark, self.path(name), SCHEMAS[name])

    def texts(self, name: str) -> DataFrame:
        """Read a table for text processing, repartitioning it across cores if it is small."""
        return ensure_parallelism(self.table(name))

    def each_corpus(
        self, transform: Callable[[DataFrame, str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Apply `transform(articles, date_col)` to each corpus and return the results keyed by corpus name."""
        return {
            name: transform(self.table(table), date_col)
            for name, (table, date_col) in CORPORA.items()
        }

    def taxonomy(self) -> Taxonomy:
        """Load the topic classes and their keywords."""
        return Taxonomy.from_table(self.table("topics"))

    def languages(self) -> Languages:
        """Load the language names and word lists."""
        return Languages.from_table(self.table("languages"))

    def settings(self) -> CollectorSettings:
        """Load the collector's configuration and saved state."""
        return CollectorSettings(self.table("collector_settings"))
