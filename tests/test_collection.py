import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.jobs import collection as jobs
from newsloom.jobs.corpus import finish_corpus
from newsloom.operators import coverage
from newsloom.operators.collection import ARTICLE_COLUMNS
from newsloom.queries import collection as queries
from newsloom.queries.collection import RUN_DATE
from newsloom.sources import batches, files
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.tables import read_table, write_table
from tests import plain
from tests.helpers import (
    Stop,
    assert_same_rows,
    collect_records,
    read_report,
    fail_on_nth_call,
    stored,
    table,
    collect_tuples,
)


def all_articles(data_dir):
    """Return all search and feed articles, earliest first."""
    feed_rows = [
        row | {"payload_id": row["fetch_id"]} for row in plain.feed_articles(data_dir)
    ]
    run_metadata = {"collected_at": datetime(2025, 11, 20, tzinfo=UTC)}
    rows = [
        {name: row.get(name) for name in ARTICLE_COLUMNS} | run_metadata
        for row in [*plain.search_articles(data_dir), *feed_rows]
    ]
    return sorted(rows, key=identity)


def identity(row):
    return row["source"] != "search", row["payload_id"], row["position"]


def slot(row):
    key_columns = (
        ("country", "topic", "year", "month")
        if row["source"] == "search"
        else ("payload_id", "position")
    )
    return "|".join(str(row[name]) for name in key_columns)


def test_combine_sources_keeps_earliest_article_per_title(spark, data_dir):
    earliest_by_title = {row["title"]: row for row in reversed(all_articles(data_dir))}
    assert_same_rows(
        collect_records(queries.combine_sources(spark, data_dir)),
        list(earliest_by_title.values()),
    )


def test_collect_corpus_fills_every_slot_and_flags_first_article_per_title(
    spark, data_dir
):
    candidates = {
        identity(row): row
        for row in all_articles(data_dir)
        if row["source"] == "search" or row["position"] <= 10
    }
    rows = sorted(
        collect_records(queries.collect_corpus(spark, data_dir)), key=identity
    )
    assert sorted(row["slot"] for row in rows) == sorted(
        set(map(slot, candidates.values()))
    )
    seen_titles = {None}
    for row in rows:
        title = row["title"]
        derived = {
            "slot": slot(row),
            "title_length": None if title is None else len(title),
            "kept": title not in seen_titles,
        }
        assert row == candidates[identity(row)] | derived
        seen_titles.add(title)


def test_collect_corpus_applies_filters_and_writes_outputs(spark, small, tmp_path):
    countries = small.settings().countries[:20]
    started_at = datetime.now(UTC)
    corpus_df = jobs.collect_corpus(
        *(
            spark,
            small.path("search_responses"),
            small.path("collector_settings"),
            str(tmp_path),
            RUN_DATE,
        ),
        countries=countries,
        days_back=2000,
        articles_per_month=2,
    )
    rows = collect_records(corpus_df)
    assert all(
        row["country"] in countries and (row["year"], row["month"]) >= (2020, 5)
        for row in rows
    )
    assert max(list(map(slot, rows)).count(slot(row)) for row in rows) == 2
    n_kept = sum(row["kept"] for row in rows)
    assert read_table(spark, f"{tmp_path}/search.csv").count() == len(rows)
    assert read_table(spark, f"{tmp_path}/feed.csv").count() == 0
    (combined_path,) = tmp_path.glob("combined_*.csv")
    assert read_table(spark, str(combined_path)).count() == len(
        {row["title"] for row in rows}
    )
    assert (
        f"combined_{started_at:%Y%m%d_%H%M%S}"
        <= combined_path.stem
        <= f"combined_{datetime.now(UTC):%Y%m%d_%H%M%S}"
    )
    assert read_table(spark, f"{tmp_path}/clean.csv").count() == n_kept
    (total,) = [
        row
        for row in read_report(spark, tmp_path, "collection")
        if row["level"] == "total"
    ]
    assert int(total["n_articles"]) == n_kept


def test_interrupted_collection_resumes_without_data_loss_or_duplicates(
    spark, small, tmp_path, monkeypatch
):
    def run(name, countries_per_step=20):
        paths = (
            small.path("search_responses"),
            small.path("collector_settings"),
            str(tmp_path / name),
        )
        outcomes = jobs.resume_collection(spark, *paths, RUN_DATE, countries_per_step)
        return collect_tuples(outcomes), collect_tuples(
            jobs.COLLECTED_TABLE.read(spark, f"{tmp_path}/{name}")
        )

    outcomes, articles = run("unbroken", 100)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        # The third state write happens after the second step has written its articles.
        patch.setattr(files, "write_text", fail_on_nth_call(files.write_text, 3))
        run("stopped")
    assert run("stopped", 15)[1] == articles

    state = json.loads((tmp_path / "stopped/state.json").read_text(encoding="utf-8"))
    covered_pairs = {
        (country, topic)
        for country, topic, outcome, _ in outcomes
        if outcome != "pending"
    }
    assert (
        set(map(tuple, state["covered_pairs"])) & {row[:2] for row in outcomes}
        == covered_pairs
    )
    rerun_outcomes, rerun_articles = run("stopped", 100)
    assert rerun_articles == articles
    assert {outcome for _, _, outcome, _ in rerun_outcomes} == {"skipped", "pending"}


def test_merge_collection_runs_recovers_from_failure_and_is_idempotent(
    spark, tiny, tmp_path, monkeypatch
):
    def merge():
        return collect_tuples(
            jobs.merge_collection_runs(
                spark, tiny.path("regional_articles"), str(tmp_path)
            )
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(batches, "write_batch", fail_on_nth_call(batches.write_batch, 3))
        merge()
    first_two_batches_df = tiny.table("regional_articles").filter(
        F.col("collected_at") < datetime(2024, 7, 1, tzinfo=UTC)
    )
    n_seen = (
        jobs.MERGED_TABLE.read(spark, str(tmp_path)).agg(F.sum("n_seen")).first()[0]
    )
    assert n_seen == first_two_batches_df.filter("title IS NOT NULL").count()
    assert (
        merge()
        == merge()
        == collect_tuples(queries.merge_collection_runs(spark, tiny.folder))
    )


def test_late_arriving_article_in_merged_quarter_is_counted_once(spark, tmp_path):
    def merge(*rows):
        schema = "row_id bigint, title string, source string, url string, collected_at timestamp"
        articles_df = table(
            spark,
            schema,
            *[(*row, "feed", None, datetime(2024, 2, 1, tzinfo=UTC)) for row in rows],
        )
        write_table(articles_df, f"{tmp_path}/articles")
        return collect_tuples(
            jobs.merge_collection_runs(spark, f"{tmp_path}/articles", str(tmp_path)),
            "title",
            "n_seen",
        )

    assert merge((5, "a")) == [("a", 1)]
    assert (
        merge((5, "a"), (2, "a"), (7, "b"))
        == merge((5, "a"), (2, "a"), (7, "b"))
        == [("a", 2), ("b", 1)]
    )
    assert merge((5, "c")) == [("a", 2), ("b", 1), ("c", 1)]


def test_longer_feed_lookback_includes_older_entries(spark, tiny, tmp_path):
    # A synthetic entry that was 500 days old when it was fetched.
    body = "<rss><item><title>old</title><pubDate>2024-01-01</pubDate></item></rss>"
    fetch = (
        1,
        tiny.settings().feeds.first().feed_name,
        200,
        body,
        datetime(2025, 5, 15, tzinfo=UTC),
    )
    write_table(table(spark, SCHEMAS["feed_fetches"], fetch), f"{tmp_path}/fetches")
    inputs = (
        tiny.path("search_responses"),
        tiny.path("collector_settings"),
        str(tmp_path),
        RUN_DATE,
    )
    for lookback_kwargs, expected in (({}, []), ({"feed_days_back": 730}, [("old",)])):
        corpus_df = jobs.collect_corpus(
            spark,
            *inputs,
            fetches=f"{tmp_path}/fetches",
            countries=[],
            **lookback_kwargs,
        )
        assert collect_tuples(corpus_df, "title") == expected


def test_finish_corpus_resumes_from_saved_stage(spark, tiny, tmp_path):
    def finish(articles="regional_articles", resume_after=None):
        paths = map(tiny.path, (articles, "past_link_checks", "languages", "topics"))
        return collect_tuples(finish_corpus(spark, *paths, str(tmp_path), resume_after))

    with pytest.raises(MissingInputError, match="annotated"):
        finish(resume_after="annotated")
    with pytest.raises(InvalidInputError, match="stage 'clean'"):
        finish("manual_labels")
    assert finish() == finish("gone", "annotated") == finish("gone", "finished")


def test_approx_distinct_stories_is_within_tolerance(spark, data_dir):
    articles = stored(data_dir, "regional_articles")
    estimates = collect_records(queries.approx_distinct_stories(spark, data_dir))
    assert len(estimates) == len({row["country"] for row in articles} | {None})
    for estimate in estimates:
        group_rows = [
            row
            for row in articles
            if estimate["level"] == "total" or row["country"] == estimate["name"]
        ]
        assert estimate["n_articles"] == len(group_rows)
        for name in ("title", "url"):
            exact_count = len({row[name] for row in group_rows} - {None})
            assert estimate[f"approx_{name}s"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_approx_distinct_stories_counts_empty_titles_and_ignores_nulls(spark):
    articles_df = table(
        spark,
        "country string, title string, url string",
        ("A", "", None),
        ("A", None, None),
    )
    assert collect_tuples(coverage.approx_distinct_stories(articles_df)) == [
        ("country", "A", 2, 1, 0),
        ("total", "all", 2, 1, 0),
    ]
    assert collect_tuples(coverage.approx_distinct_stories(articles_df.limit(0))) == [
        ("total", "all", 0, 0, 0)
    ]


def test_approx_distinct_stories_is_invariant_to_duplicates_and_row_order(spark):
    stories_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'A' AS country", "hex(id) AS title", "bin(id) AS url"
    )
    duplicated_df = (
        stories_df.union(stories_df.limit(9_000)).orderBy(F.hash("url")).repartition(3)
    )
    assert collect_tuples(
        coverage.approx_distinct_stories(stories_df).drop("n_articles")
    ) == collect_tuples(
        coverage.approx_distinct_stories(duplicated_df).drop("n_articles")
    )
