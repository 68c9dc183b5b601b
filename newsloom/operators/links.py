"""Validate article URLs and filter a corpus by the link check results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.shares import percentage
from newsloom.functions.text import has_content, or_empty
from newsloom.plans.joins import skew_aware_join
from newsloom.plans.ranking import top_n_rows, top_rows
from newsloom.sources.schemas import optional_column
from newsloom.sources.warehouse import get_bucket_count, filter_bucketed_articles
from newsloom.sources.web import FIRST_ERROR_STATUS, Transport

# Values of the stored `ok` column that indicate a successful check.
TRUTHY_VALUES = ("true", "1", "yes")
RESULT_SCHEMA = (
    "url string, status int, ok boolean, final_url string, error string, elapsed double"
)
REACHABLE = "reachable"


def distinct_urls(articles: DataFrame, limit: int | None = None) -> DataFrame:
    """Return distinct URLs (null as '') with `first_row_id` and `n_articles`, optionally only the first `limit`."""
    urls = articles.groupBy(or_empty("url").alias("url")).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("n_articles")
    )
    return urls if limit is None else top_n_rows(urls, ["first_row_id"], limit)


def probe_urls(urls: DataFrame, transport: Transport) -> DataFrame:
    """Check the given distinct URLs and return a result for each response from the transport.

    Blank URLs fail with "empty_url" without being requested.
    """
    has_url = has_content("url")
    blank_urls = urls.filter(~has_url).select("url", F.lit("empty_url").alias("error"))
    responses = transport.request(urls.filter(has_url)).unionByName(
        blank_urls, allowMissingColumns=True
    )
    ok = (F.col("status") < FIRST_ERROR_STATUS).eqNullSafe(True)
    return responses.select(
        "url", "status", ok.alias("ok"), "final_url", "error", "elapsed"
    )


def link_ok(checks: DataFrame) -> Column:
    """Return a non-null success flag from the `ok` column, or from `status` if that column is absent."""
    if "ok" in checks.columns:
        is_ok = F.lower(F.col("ok").cast("string")).isin(*TRUTHY_VALUES)
    else:
        status = F.col("status").try_cast("double")
        is_ok = (status >= 200) & (status < FIRST_ERROR_STATUS)
    return F.coalesce(is_ok, F.lit(False))


def keep_reachable(articles: DataFrame, checks: DataFrame) -> DataFrame:
    """Keep articles whose exact URL passed at least one check. Text is not shuffled if the corpus is bucketed."""
    reachable = checks.filter(link_ok(checks)).select("url").distinct()
    if get_bucket_count(articles):
        return filter_bucketed_articles(
            articles,
            skew_aware_join(
                articles.select("row_id", "url"), reachable, "url", "left_semi"
            ),
        )
    return skew_aware_join(articles, reachable, "url", "left_semi")


def with_link_state(articles: DataFrame, checks: DataFrame) -> DataFrame:
    """Add `link_state`: "reachable" if any check of the exact URL succeeded, otherwise "broken" or "unchecked"."""
    state = (
        F.when(F.col("reached"), REACHABLE)
        .when(~F.col("reached"), "broken")
        .otherwise("unchecked")
    )
    return (
        skew_aware_join(articles, _reachability_by_url(checks), "url")
        .withColumn("link_state", state)
        .drop("reached")
    )


def _reachability_by_url(checks: DataFrame) -> DataFrame:
    return (
        checks.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.bool_or(link_ok(checks)).alias("reached"))
    )


def top_link_failures(checks: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most frequent statuses among failed checks, reporting a missing status as "error"."""
    status = F.coalesce(
        optional_column(checks, "status").cast("string"), F.lit("error")
    )
    failures = (
        checks.filter(~link_ok(checks))
        .groupBy(status.alias("name"))
        .agg(F.count("*").alias("n_checks"))
    )
    return top_rows(failures, [F.desc("n_checks"), "name"], n)


def link_totals(ok: Column) -> list[Column]:
    """Return aggregate expressions for the `checked`, `ok` and `broken` counts."""
    return [
        F.count("*").alias("checked"),
        F.count_if(ok).alias("ok"),
        F.count_if(~ok).alias("broken"),
    ]


def link_health(
    checks: DataFrame, n_failures: int = 20, counts: DataFrame | None = None
) -> DataFrame:
    """Report the checked, OK and broken totals, followed by the most frequent failure statuses.

    Pass a precomputed row of `link_totals` as `counts` to avoid an extra scan of the checks.
    """
    counts = checks.agg(*link_totals(link_ok(checks))) if counts is None else counts
    totals = counts.withColumn("section", F.lit("total")).unpivot(
        "section", None, "name", "n_checks"
    )
    failures = top_link_failures(checks, n_failures).withColumn(
        "section", F.lit("failure")
    )
    return totals.unionByName(failures, allowMissingColumns=True)


def reachability_by_domain(articles: DataFrame, checks: DataFrame) -> DataFrame:
    """Count articles with reachable, broken and unchecked links per publisher domain."""
    url_counts = (
        articles.filter(F.col("domain").isNotNull()).groupBy("domain", "url").count()
    )

    def count_articles_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_reachable = F.col("reached")
    return (
        skew_aware_join(
            url_counts, _reachability_by_url(checks), "url", id_col="domain"
        )
        .groupBy("domain")
        .agg(
            F.sum("count").alias("n_articles"),
            F.count("url").alias("n_urls"),
            count_articles_if(is_reachable).alias("n_reachable"),
            count_articles_if(~is_reachable).alias("n_broken"),
            count_articles_if(is_reachable.isNull()).alias("n_unchecked"),
        )
        .withColumn(
            "reachable_pct", percentage(F.col("n_reachable"), F.col("n_articles"))
        )
    )
