"""Distributions of topics, years, languages and sources, within a corpus and across corpora."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.labels import UNCLASSIFIED
from newsloom.functions.shares import percentage
from newsloom.plans.ranking import top_rows

DIMENSIONS = ("topic", "year", "language", "source")


def stack_corpora(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding a leading `corpus` column to identify each one."""
    tagged_frames = [
        frame.select(F.lit(name).alias("corpus"), "*")
        for name, frame in corpora.items()
    ]
    return reduce(DataFrame.unionByName, tagged_frames)


def _value_counts(frame: DataFrame, column: str) -> DataFrame:
    return (
        frame.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )


def value_distribution(frame: DataFrame, column: str) -> DataFrame:
    """Return the count `n` and percentage `pct` of each non-null value in a column."""
    counts = _value_counts(frame, column)
    return counts.withColumn(
        "pct", percentage(F.col("n"), counts.agg(F.sum("n")).scalar())
    )


def top_values(frame: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Return the `n` most frequent non-null values in a column, breaking ties by ascending value."""
    return top_rows(_value_counts(frame, column), [F.desc("n"), column], n)


def topic_trends(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count articles per `year` and `topic`, adding the yearly total and the topic's share of it."""
    counts = (
        articles.dropna(subset=["year", "topic"])
        .groupBy(*by, "year", "topic")
        .agg(F.count("*").alias("n_articles"))
    )
    total = F.sum("n_articles").over(Window.partitionBy(*by, "year"))
    return counts.withColumns(
        {"year_total": total, "share": F.col("n_articles") / total}
    )


def topic_year_comparison(trends: DataFrame, corpora: Sequence[str]) -> DataFrame:
    """Pivot per-corpus `topic_trends` to one row per topic and year, with count and share columns per corpus."""
    metric_cols = [
        F.zeroifnull(F.max(F.when(F.col("corpus") == name, F.col(metric)))).alias(
            f"{name}_{suffix}"
        )
        for name in corpora
        for metric, suffix in (("n_articles", "count"), ("share", "share"))
    ]
    return trends.groupBy("topic", "year").agg(*metric_cols)


def _unpivot_dimensions(
    frame: DataFrame, dimensions: Sequence[str], *id_cols: str
) -> DataFrame:
    map_args = [
        expr
        for name in dimensions
        for expr in (F.lit(name), F.col(name).cast("string"))
    ]
    return frame.select(
        *id_cols, F.explode(F.create_map(*map_args)).alias("dimension", "value")
    )


def compare_corpora(
    corpora: Mapping[str, DataFrame], dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each corpus's count and percentage of its non-null values, per dimension and value."""
    combined = stack_corpora(
        {name: frame.select(*dimensions) for name, frame in corpora.items()}
    )
    counts = (
        _unpivot_dimensions(combined, dimensions, "corpus")
        .filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(
            *[
                F.count_if(F.col("corpus") == name).alias(f"{name}_count")
                for name in corpora
            ]
        )
    )
    totals = counts.groupBy("dimension").agg(
        *[F.sum(f"{name}_count").alias(f"{name}_total") for name in corpora]
    )
    metric_cols = []
    for name in corpora:
        count = F.col(f"{name}_count")
        metric_cols += [
            count,
            percentage(count, F.col(f"{name}_total")).alias(f"{name}_pct"),
        ]
    # Safe to broadcast: `totals` has one row per dimension.
    return counts.join(F.broadcast(totals), "dimension").select(
        "dimension", "value", *metric_cols
    )


def corpus_summary(articles: DataFrame) -> DataFrame:
    """Return one row with the corpus size, year range and coverage, and distinct source, language and topic counts."""
    # Pre-aggregate so that the three distinct counts expand the groups rather than every article row.
    group_counts = articles.groupBy(*DIMENSIONS).count()
    count = F.col("count")
    n_with_year = F.sum(F.when(F.col("year").isNotNull(), count).otherwise(0))
    return group_counts.agg(
        F.zeroifnull(F.sum(count)).alias("n_articles"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        percentage(n_with_year, F.sum(count)).alias("year_coverage_pct"),
        F.count_distinct("source").alias("n_sources"),
        F.count_distinct("language").alias("n_languages"),
        F.count_distinct(F.nullif(F.col("topic"), F.lit(UNCLASSIFIED))).alias(
            "n_topics"
        ),
    )
