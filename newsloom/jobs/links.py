"""Jobs that check article links and write the reachable articles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.operators import links
from newsloom.plans.ranking import first_per_key
from newsloom.plans.staging import materialize, run_concurrently
from newsloom.sources.files import Paths
from newsloom.sources.http import open_transport
from newsloom.sources.steps import process_pending_requests
from newsloom.sources.tables import (
    has_part_files,
    read_articles,
    read_table,
    write_reports,
    write_table,
)
from newsloom.sources.web import Transport


def check_links(
    spark: SparkSession,
    articles: Paths,
    results: str,
    output: str,
    transport: Transport | str | None = None,
    max_urls: int | None = None,
    reuse_results: bool = False,
) -> DataFrame:
    """Probe every distinct article URL, store the results and write the reachable articles.

    Requests use HTTP unless `transport` is a custom transport or a path to recorded responses.
    Results are appended to `results` incrementally and URLs already present there are skipped, so an
    interrupted run can resume and a full recheck needs a new path. `max_urls` limits the check to the
    first N URLs; `reuse_results` uses stored results without sending requests. Returns each URL with its
    result and the number of articles retained for it.
    """
    corpus = read_articles(spark, articles, ["url"])
    urls = materialize(links.distinct_urls(corpus, max_urls), "urls")
    if reuse_results:
        checks = _read_results(spark, results)
        totals = None
    else:
        checks, totals = _probe_missing(urls, open_transport(spark, transport), results)
    report_task = partial(
        write_reports,
        spark,
        output,
        {"link_health": partial(links.link_health, checks, counts=totals)},
    )
    run_concurrently(
        spark, [partial(_write_reachable, corpus, checks, output), report_task]
    )
    is_reachable = links.link_ok(checks)
    url_results = checks.fillna({"url": ""})
    if reuse_results:
        url_results = first_per_key(
            url_results, ["url"], [~is_reachable, *checks.columns]
        )
    n_kept = F.when(is_reachable, F.col("n_articles")).otherwise(0)
    return (
        urls.join(url_results, "url", "left")
        .withColumn("n_kept", n_kept)
        .drop("n_articles")
    )


def keep_reachable_articles(
    spark: SparkSession, articles: Paths, results: str, output: str
) -> DataFrame:
    """Write and return the articles whose URL has a successful check in the stored results."""
    return _write_reachable(
        read_articles(spark, articles, ["url"]), _read_results(spark, results), output
    )


def _probe_missing(
    urls: DataFrame, transport: Transport, results: str
) -> tuple[DataFrame, DataFrame | None]:
    """Probe unchecked URLs and return all results and their totals (None on resume, as they would be partial)."""
    spark = urls.sparkSession
    pending = urls.select("url")
    if is_resumed := has_part_files(spark, results):
        pending = pending.join(
            _read_results(spark, results).fillna({"url": ""}), "url", "left_anti"
        )
        pending = materialize(pending, "pending-urls")
    probe = partial(links.probe_urls, transport=transport)
    checks, totals = process_pending_requests(
        pending, ["url"], probe, results, *links.link_totals(F.col("ok"))
    )
    return checks, None if is_resumed else totals


def _read_results(spark: SparkSession, path: str) -> DataFrame:
    checks = read_table(spark, path, ["url"])
    if not {"ok", "status"} & set(checks.columns):
        raise InvalidInputError(f"{path} has neither an ok nor a status column")
    return checks


def _write_reachable(corpus: DataFrame, checks: DataFrame, output: str) -> DataFrame:
    return write_table(
        links.keep_reachable(corpus, checks), f"{output}/reachable.parquet"
    )
