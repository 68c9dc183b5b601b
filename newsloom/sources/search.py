"""Build news search API requests and parse articles from the stored JSON responses."""

import json
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.documents import (
    parse_json_array,
    get_json_number,
    get_json_string,
    parse_json_object,
)
from newsloom.plans.deliveries import drop_duplicate_payloads, drop_duplicates_by_id

DAYS_BACK = 3650
MAX_RECORDS = 250
PAIR_KEYS = ["country", "topic"]
REQUEST_KEYS = ["country", "topic", "month_start"]
RESPONSE_COLUMNS = ["response_id", *REQUEST_KEYS, "status", "body"]


def request_grid(
    targets: DataFrame,
    as_of: date,
    days_back: int = DAYS_BACK,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """Build one request per target and calendar month. The last month ends on `as_of`."""
    end_date = F.lit(as_of.isoformat()).cast("date")
    start_date = get_start_month(as_of, days_back)
    n_months = (as_of.year - start_date.year) * 12 + as_of.month - start_date.month + 1
    months = F.transform(
        F.sequence(F.lit(0), F.lit(n_months - 1)),
        lambda offset: F.add_months(F.lit(start_date.isoformat()).cast("date"), offset),
    )
    return targets.withColumn("month_start", F.explode(months)).withColumns(
        {
            "query": F.concat_ws(" ", "country", "topic"),
            "start_stamp": start_stamp(),
            "end_stamp": _format_timestamp(
                F.least(F.last_day("month_start"), end_date), "235959"
            ),
            "max_records": F.lit(max_records),
        }
    )


def start_stamp() -> Column:
    """Return midnight on `month_start` in the API's `yyyyMMddHHmmss` format."""
    return _format_timestamp(F.col("month_start"), "000000")


def _format_timestamp(date_col: Column, time_suffix: str) -> Column:
    return F.concat(F.replace(date_col.cast("string"), F.lit("-")), F.lit(time_suffix))


def get_start_month(as_of: date, days_back: int) -> date:
    """Return the first day of the earliest month in a lookback window of `days_back` days."""
    return (as_of - timedelta(days=days_back)).replace(day=1)


def covered_pairs(states: DataFrame) -> DataFrame:
    """Return the distinct country/topic pairs covered in `state`. Missing or malformed state produces no rows."""
    state = parse_json_object(
        F.col("state"), "covered_pairs: array<array<string>>, last_run: string"
    )
    pairs = states.select(F.explode(state["covered_pairs"]).alias("pair"))
    pair = F.col("pair")
    return (
        pairs.filter(F.size(pair) == 2)
        .select(pair[0].alias("country"), pair[1].alias("topic"))
        .distinct()
    )


def format_state(pairs: Iterable[tuple[str, str]], as_of: date) -> str:
    """Serialize the search state to the JSON format that `covered_pairs` reads."""
    return json.dumps(
        {"covered_pairs": sorted(pairs), "last_run": as_of.isoformat()},
        ensure_ascii=False,
    )


def mark_pending(targets: DataFrame, covered: DataFrame) -> DataFrame:
    """Add a `pending` flag that is true for country/topic pairs not yet collected."""
    return targets.join(
        covered.withColumn("pending", F.lit(False)), PAIR_KEYS, "left"
    ).fillna({"pending": True})


def _extract_articles() -> Column:
    articles = parse_json_array(
        F.col("body"),
        "articles",
        ("title", "url", "seendate", "domain", "language", "tone"),
    )
    return F.when(F.col("status") == 200, articles)


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """Return one row per article in each successful response. Malformed bodies produce no rows.

    Responses are deduplicated by `response_id`. `year` and `month` come from the request, and
    `published_at` is the raw date string.
    """
    successful = drop_duplicate_payloads(responses, "response_id").filter(
        F.col("status") == 200
    )
    exploded = successful.select(
        "*", F.posexplode_outer(_extract_articles()).alias("index", "article")
    )
    article = F.col("article")
    return exploded.filter(F.col("index").isNotNull()).select(
        "response_id",
        (F.col("index") + 1).alias("position"),
        "country",
        "topic",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        get_json_string(article, "title").alias("title"),
        get_json_string(article, "url").alias("url"),
        get_json_string(article, "seendate").alias("published_at"),
        get_json_string(article, "domain").alias("domain"),
        get_json_string(article, "language").alias("language"),
        get_json_number(article, "tone").alias("tone"),
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per distinct response, replacing `body` with `failed` and `n_articles`.

    Bodies are dropped before deduplication to avoid shuffling them. Also supports streaming DataFrames.
    """
    outcomes = responses.withColumns(
        {
            "failed": ~F.col("status").eqNullSafe(200),
            "n_articles": F.zeroifnull(F.array_size(_extract_articles())),
        }
    )
    return drop_duplicates_by_id(outcomes.drop("body"), "response_id")
