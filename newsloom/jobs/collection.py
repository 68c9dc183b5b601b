"""Jobs that build a corpus from stored payloads, resume an interrupted collection and merge collection runs."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.operators import collection, coverage
from newsloom.operators.collection import ARTICLE_KEYS, FEED, FEED_DAYS_BACK, SEARCH
from newsloom.operators.sampling import SEED, sample_per_month
from newsloom.plans.sizing import collect_small, materialize_local, create_local_frame
from newsloom.plans.staging import materialize, run_concurrently
from newsloom.sources import files, search
from newsloom.sources.batches import BatchTable
from newsloom.sources.feeds import FETCH_COLUMNS, parse_feed_entries
from newsloom.sources.files import Paths
from newsloom.sources.lookups import CollectorSettings
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.search import PAIR_KEYS, RESPONSE_COLUMNS
from newsloom.sources.tables import (
    read_articles,
    read_table,
    write_reports,
    write_table,
)

_PAIR_SCHEMA = "country string, topic string"
COLLECTED_TABLE = BatchTable(
    "articles",
    f"response_id bigint, position int, {_PAIR_SCHEMA}, year int, month int, title string, url string, "
    "published_at string, domain string, language string, tone double",
)
MERGED_TABLE = BatchTable(
    "titles",
    "title string, row_id bigint, source string, url string, n_seen bigint, last_collected_at timestamp",
    collection.TITLE_OCCURRENCE_UPSERT,
)


def collect_corpus(
    spark: SparkSession,
    responses: str,
    settings: str,
    output: str,
    as_of: date,
    fetches: str | None = None,
    countries: Sequence[str] | None = None,
    topics: Sequence[str] | None = None,
    feeds: Sequence[str] | None = None,
    days_back: int | None = None,
    feed_days_back: int = FEED_DAYS_BACK,
    articles_per_month: int = 1,
    feed_limit: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Build a sampled, deduplicated corpus from stored search responses and feed documents.

    Writes `search.csv`, `feed.csv`, `combined_<UTC time of the run>.csv`, `clean.csv` and the collection
    report. `countries`, `topics`, `feeds` and `days_back` (the search lookback) are optional filters. Feed
    entries more than `feed_days_back` days old at fetch time are dropped; 0 disables this filter. Returns
    all collected articles, with a `kept` column flagging those in the clean corpus.
    """
    responses_df = _filter_responses(
        read_table(spark, responses, RESPONSE_COLUMNS),
        as_of,
        countries,
        topics,
        days_back,
    )
    sampled_df = sample_per_month(
        search.parse_search_responses(responses_df),
        articles_per_month,
        id_cols=["response_id", "position"],
        seed=seed,
    )
    fetches_df = (
        read_table(spark, fetches, FETCH_COLUMNS)
        if fetches
        else create_local_frame(spark, [], SCHEMAS["feed_fetches"])
    )
    feed_config_df = CollectorSettings.read(spark, settings).feeds
    feed_articles_df = collection.feed_articles(
        parse_feed_entries(fetches_df, feed_limit),
        (
            feed_config_df
            if feeds is None
            else feed_config_df.filter(F.col("feed_name").isin(list(feeds)))
        ),
        feed_days_back,
    )
    articles_df = materialize(
        collection.union_sources(sampled_df, feed_articles_df, as_of), "gathered"
    )
    deduplicated_df = materialize(collection.dedup_by_title(articles_df), "combined")
    clean_df = deduplicated_df.filter(F.col("title").isNotNull()).withColumn(
        "title_length", F.length("title")
    )

    outputs = {
        "search": articles_df.filter(F.col("source") == SEARCH),
        "feed": articles_df.filter(F.col("source") == FEED),
        f"combined_{datetime.now(UTC):%Y%m%d_%H%M%S}": deduplicated_df,
        "clean": clean_df,
    }
    n_topics = len(topics) if topics else coverage.N_SEARCH_TOPICS
    build_report = partial(
        coverage.collection_report,
        clean_df,
        n_topics,
        coverage.ARTICLES_PER_YEAR * articles_per_month,
    )
    write_tasks = [
        partial(write_table, df, f"{output}/{name}.csv") for name, df in outputs.items()
    ]
    run_concurrently(
        spark,
        [
            *write_tasks,
            partial(write_reports, spark, output, {"collection": build_report}),
        ],
    )

    flagged_df = articles_df.join(
        clean_df.select(*ARTICLE_KEYS, F.lit(True).alias("_kept")), ARTICLE_KEYS, "left"
    )
    return flagged_df.withColumns(
        {"title_length": F.length("title"), "kept": F.col("_kept").isNotNull()}
    ).drop("_kept")


def _filter_responses(
    responses: DataFrame,
    as_of: date,
    countries: Sequence[str] | None,
    topics: Sequence[str] | None,
    days_back: int | None,
) -> DataFrame:
    for column, allowed_values in (("country", countries), ("topic", topics)):
        if allowed_values is not None:
            responses = responses.filter(F.col(column).isin(list(allowed_values)))
    if days_back is not None:
        responses = responses.filter(
            F.col("month_start").between(
                search.get_start_month(as_of, days_back), as_of
            )
        )
    return responses


def resume_collection(
    spark: SparkSession,
    responses: str,
    settings: str,
    output: str,
    as_of: date,
    countries_per_step: int = 100,
) -> DataFrame:
    """Collect articles for the (country, topic) pairs not yet covered by the saved state.

    Articles are appended to the `articles` table and progress is checkpointed to `state.json` after each
    batch. The first run takes its initial state from the settings. Returns the outcome for each pair.
    """
    collector_settings = CollectorSettings.read(spark, settings)
    responses_df = read_table(spark, responses, RESPONSE_COLUMNS)
    state_file = f"{output}/state.json"
    targets_df = materialize_local(
        collector_settings.targets(), "country and topic pairs"
    )
    state_df = collector_settings.search_state
    if files.exists(spark, state_file):
        state_df = create_local_frame(
            spark, [(files.read_text(spark, state_file),)], "state string"
        )
    elif files.exists(spark, f"{output}/{COLLECTED_TABLE.name}"):
        raise InvalidInputError(
            f"{output} has articles but no state.json that says what they cover"
        )
    skipped_pairs = set(
        map(
            tuple,
            collect_small(search.covered_pairs(state_df).dropna(), "covered pairs"),
        )
    )
    counts_by_pair = {}

    def save_state() -> None:
        files.write_text(
            spark,
            state_file,
            search.format_state(skipped_pairs | counts_by_pair.keys(), as_of),
        )

    save_state()
    for countries in batched(collector_settings.countries, countries_per_step):
        covered_df = create_local_frame(
            spark, skipped_pairs | counts_by_pair.keys(), _PAIR_SCHEMA
        )
        pending_df = targets_df.join(covered_df, PAIR_KEYS, "left_anti")
        batch_df = responses_df.filter(F.col("country").isin(*countries)).join(
            pending_df, PAIR_KEYS, "left_semi"
        )
        # Derive the batch id from the starting state so that a retried batch overwrites its own output.
        batch_id = len(skipped_pairs) + len(counts_by_pair)
        COLLECTED_TABLE.write(search.parse_search_responses(batch_df), output, batch_id)
        counts_by_pair |= _count_articles_by_country_topic(
            COLLECTED_TABLE.read(spark, output, batch_id)
        )
        save_state()

    count_rows = [(*pair, count) for pair, count in counts_by_pair.items()]
    outcome = (
        F.when(~F.col("pending"), "skipped")
        .when(F.col("n_articles") > 0, "collected")
        .otherwise("pending")
    )
    return (
        search.mark_pending(
            targets_df, create_local_frame(spark, skipped_pairs, _PAIR_SCHEMA)
        )
        .join(
            create_local_frame(spark, count_rows, f"{_PAIR_SCHEMA}, n_articles bigint"),
            PAIR_KEYS,
            "left",
        )
        .select(
            *PAIR_KEYS,
            outcome.alias("outcome"),
            F.zeroifnull("n_articles").alias("n_articles"),
        )
    )


def _count_articles_by_country_topic(articles: DataFrame) -> dict[tuple[str, str], int]:
    counts = collect_small(
        articles.groupBy(*PAIR_KEYS).count(), "country and topic pairs"
    )
    return {(country, topic): count for country, topic, count in counts}


def merge_collection_runs(
    spark: SparkSession, articles: Paths, output: str
) -> DataFrame:
    """Upsert articles into a table with one row per title, treating each calendar quarter as one run.

    New articles are first appended to the `sightings` table. For each run in the input, its `titles`
    partition is then overwritten with all of that run's sightings. This makes the job idempotent: replays
    and restarts neither skip nor double-count rows, and late-arriving articles for a merged quarter count once.
    """
    incoming_df = collection.title_occurrences(
        read_articles(spark, articles, ["title", "source", "url", "collected_at"])
    )
    incoming_df, path = (
        incoming_df.withColumn(
            "run", collection.collection_quarter("last_collected_at")
        ),
        f"{output}/sightings",
    )
    runs = sorted(
        run
        for (run,) in collect_small(
            incoming_df.select("run").distinct(), "collection runs"
        )
    )
    if files.count_names(spark, path, "run=*"):
        dedup_key = F.struct(
            "row_id", F.xxhash64("title").alias("title"), "last_collected_at"
        ).alias("identity")
        existing_keys_df = (
            read_table(spark, path).filter(F.col("run").isin(runs)).select(dedup_key)
        )
        incoming_df = (
            incoming_df.select("*", dedup_key)
            .join(existing_keys_df, "identity", "left_anti")
            .drop("identity")
        )
    sightings_df = write_table(incoming_df, path, partition_by="run", append=True)
    for run in runs:
        MERGED_TABLE.write(
            sightings_df.filter(F.col("run") == run).drop("run"), output, run
        )
    return MERGED_TABLE.read(spark, output)
