"""The transport protocol for link checks, and an implementation that replays recorded HTTP responses.

Every transport sends a HEAD request, following redirects, and falls back to GET only if HEAD returns a
status of 400 or above. A failed request produces a result row with an error.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.plans.joins import skew_aware_join
from newsloom.plans.staging import materialize

MAX_REDIRECTS = 30
FIRST_ERROR_STATUS = 400
# Growth factor of unresolved redirect chains per materialized iteration, chosen so two iterations exceed the limit.
_STRETCH = 6
# Optional column holding the earliest time a live request may be sent for a URL, in Unix epoch seconds.
NOT_BEFORE = "not_before"


class Transport(Protocol):
    """Interface for checking a DataFrame of URLs."""

    def request(self, urls: DataFrame) -> DataFrame:
        """Return `status`, `final_url`, `error` and `elapsed` seconds for distinct, non-blank `url` values.

        May return partial results, covering at least one URL, so they can be persisted before the next call.
        """

    def with_interval(self, seconds: float) -> "Transport":
        """Return this transport rate-limited to start checks of the same host at least `seconds` apart."""


@dataclass(frozen=True)
class ReplayTransport:
    """Transport that joins URLs against `replies`, which holds one recorded crawler response per URL."""

    replies: DataFrame
    max_redirects: int = MAX_REDIRECTS

    def with_interval(self, seconds: float) -> Self:
        """Return self, since replayed responses need no rate limiting."""
        return self

    def request(self, urls: DataFrame) -> DataFrame:
        """Follow each URL's recorded redirects and return the final response."""
        pages = (
            self.replies.filter(F.col("location").isNull())
            .drop("location")
            .withColumnRenamed("url", "target")
        )
        direct_df = pages.withColumns({"url": F.col("target"), "hops": F.lit(0)})
        redirected_df = skew_aware_join(
            self._destinations, pages, "target", id_col="url"
        )
        responses = urls.join(direct_df.unionByName(redirected_df), "url", "left")

        head_error = F.when(
            F.col("hops") > self.max_redirects, "too_many_redirects"
        ).otherwise(_get_request_error("head"))
        needs_get = head_error.isNull() & (F.col("head_status") >= FIRST_ERROR_STATUS)
        status = F.when(
            needs_get & _get_request_error("get").isNull(), F.col("get_status")
        ).otherwise(F.col("head_status"))
        return responses.select(
            "url",
            F.when(head_error.isNull(), status).alias("status"),
            F.when(head_error.isNull(), F.col("target")).alias("final_url"),
            F.when(needs_get, _get_request_error("get"))
            .otherwise(head_error)
            .alias("error"),
            F.lit(None).cast("double").alias("elapsed"),
        )

    @cached_property
    def _destinations(self) -> DataFrame:
        """Resolve each redirecting `url` to its final `target` and number of `hops`.

        Each iteration joins the unresolved chains with all chains, multiplying the hops they cover.
        Iteration stops once all chains are resolved or the redirect limit is reached, which also bounds
        cycles. Only redirects that are the target of another redirect take part in the iteration.
        """
        redirects = self.replies.filter(F.col("location").isNotNull()).select(
            "url",
            F.col("location").alias("target"),
            F.lit(1).alias("hops"),
            F.lit(True).alias("is_open"),
        )
        target_urls = redirects.select(F.col("target").alias("url")).distinct()
        chains = frontier = materialize(
            redirects.join(target_urls, "url", "left_semi"), "redirects"
        )
        depth = 1
        while depth < self.max_redirects and not frontier.filter("is_open").isEmpty():
            frontier = materialize(
                reduce(
                    _follow_redirects,
                    [chains] * (_STRETCH - 1),
                    frontier.filter("is_open"),
                ),
                "redirects",
            )
            chains = chains.filter(~F.col("is_open")).union(frontier)
            depth = depth * _STRETCH
        return _follow_redirects(redirects, chains).drop("is_open")


def _follow_redirects(chains: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend `chains` through `onward`. Neither side is an aggregate, so AQE can split skewed `target` partitions."""
    return chains.join(
        onward.toDF("target", "next_target", "more_hops", "goes_on"), "target", "left"
    ).select(
        "url",
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("more_hops")).alias("hops"),
        F.col("goes_on").eqNullSafe(True).alias("is_open"),
    )


def _get_request_error(method: str) -> Column:
    return F.coalesce(
        f"{method}_error",
        F.when(F.col(f"{method}_status").isNull(), "connection_error"),
    )
