"""Collection coverage metrics, measured against the collection plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.shares import percentage
from newsloom.operators.collection import SEARCH
from newsloom.operators.sampling import MONTH_KEYS
from newsloom.plans.quantiles import median_from_counts
from newsloom.sources.search import REQUEST_KEYS

N_SEARCH_TOPICS = 13
ARTICLES_PER_YEAR = 12
# 2**14 HyperLogLog registers give a standard error of 0.8% and near-exact counts at low cardinality.
_SKETCH_BITS = 14


def collection_report(
    articles: DataFrame,
    n_topics: int = N_SEARCH_TOPICS,
    per_year: int = ARTICLES_PER_YEAR,
) -> DataFrame:
    """Count articles overall and per source, and search articles per country alongside the expected count."""
    from_search = F.col("source") == SEARCH
    counts = (
        articles.select(
            F.explode(
                F.create_map(
                    *(F.lit("total"), F.lit("all")),
                    *(F.lit("source"), F.col("source")),
                    *(F.lit("country"), F.when(from_search, F.col("country"))),
                )
            ).alias("level", "name"),
            F.lit(1).alias("n"),
        )
        .filter(F.col("name").isNotNull())
        .union(articles.sparkSession.sql("SELECT 'total', 'all', 0"))
        .groupBy("level", "name")
        .agg(F.sum("n").alias("n_articles"))
    )
    n_years = articles.filter(from_search).agg(F.count_distinct("year")).scalar()
    return counts.withColumns(
        {
            "rank": F.row_number().over(
                Window.partitionBy("level").orderBy(F.desc("n_articles"), "name")
            ),
            "expected": F.when(
                F.col("level") == "country", n_years * (n_topics * per_year)
            ),
        }
    )


def _count_search_articles(articles: DataFrame, keys: Sequence[str]) -> DataFrame:
    search_articles = articles.filter(F.col("source") == SEARCH).dropna(
        subset=list(keys)
    )
    return search_articles.groupBy(*keys).agg(F.count("*").alias("cell_size"))


def yearly_coverage(articles: DataFrame, target: int = ARTICLES_PER_YEAR) -> DataFrame:
    """Return the size distribution of (country, topic, year) cells, with overall statistics on every row."""
    # N articles yield at most about sqrt(2N) distinct sizes, so the unpartitioned window stays small.
    size_counts = (
        _count_search_articles(articles, ["country", "topic", "year"])
        .groupBy("cell_size")
        .agg(F.count("*").alias("n_cells"))
    )
    size = F.col("cell_size")
    n_cells = F.col("n_cells")
    global_window = Window.partitionBy()
    total = F.sum(n_cells).over(global_window)
    return size_counts.withColumns(
        {
            "total_cells": total,
            "mean_size": F.sum(size * n_cells).over(global_window) / total,
            "median_size": median_from_counts("cell_size", "n_cells").over(
                global_window
            ),
            "min_size": F.min(size).over(global_window),
            "max_size": F.max(size).over(global_window),
            "on_target_pct": percentage(
                F.sum(F.when(size == target, n_cells).otherwise(0)).over(global_window),
                total,
            ),
        }
    )


def monthly_quota_audit(
    articles: DataFrame, quota: int = 1, n_cases: int = 5
) -> DataFrame:
    """Summarize (country, topic, month) cell sizes in one row, listing the first `n_cases` cells over `quota`."""
    cells = _count_search_articles(articles, MONTH_KEYS)
    over_quota = F.col("cell_size") > quota
    fields = [*MONTH_KEYS, "cell_size"]
    first_cases = (
        cells.filter(over_quota)
        .orderBy(*MONTH_KEYS)
        .limit(n_cases)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(*fields, F.concat_ws("|", *fields).alias("text"))
                )
            )["text"]
        )
    )
    summary = cells.agg(
        F.count("*").alias("n_cells"),
        F.avg("cell_size").alias("mean_size"),
        F.max("cell_size").alias("max_size"),
        F.count_if(over_quota).alias("n_over_quota"),
    )
    return summary.withColumn("first_cases", first_cases.scalar())


def collection_gaps(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the planned `requests` that have yielded no articles, with the reason for each."""
    response_stats = outcomes.groupBy(*REQUEST_KEYS).agg(
        F.count("*").alias("n_responses"),
        F.bool_and("failed").alias("all_failed"),
        F.max("n_articles").alias("most_articles"),
    )
    reason = F.when(F.col("n_responses").isNull(), "not_fetched").when(
        F.col("all_failed"), "failed"
    )
    return (
        requests.join(response_stats, REQUEST_KEYS, "left")
        .filter(F.zeroifnull("most_articles") == 0)
        .select(
            *REQUEST_KEYS,
            F.zeroifnull("n_responses").alias("n_responses"),
            reason.otherwise("no_articles").alias("reason"),
        )
    )


def approx_distinct_stories(articles: DataFrame) -> DataFrame:
    """Estimate distinct title and URL counts per country and overall with HyperLogLog.

    Each row updates only its country's sketches; the total is the union of those sketches.
    """
    # Hash the values first: the sketch skips empty strings, which must be counted here.
    sketches = articles.groupBy("country").agg(
        F.count("*").alias("n_articles"),
        *[
            F.hll_sketch_agg(
                F.when(F.col(name).isNotNull(), F.xxhash64(name)), _SKETCH_BITS
            ).alias(name)
            for name in ("title", "url")
        ],
    )
    scopes = F.create_map(
        F.lit("country"), F.col("country"), F.lit("total"), F.lit("all")
    )
    return (
        sketches.unionByName(
            articles.sparkSession.sql("SELECT 0L AS n_articles"),
            allowMissingColumns=True,
        )
        .select("*", F.explode(scopes).alias("level", "name"))
        .filter(F.col("name").isNotNull())
        .groupBy("level", "name")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            _estimate_cardinality(F.hll_union_agg("title", True)).alias(
                "approx_titles"
            ),
            _estimate_cardinality(F.hll_union_agg("url", True)).alias("approx_urls"),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Self-union for determinism: an unmerged sketch's estimate depends on input order, a merged one's does not.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
