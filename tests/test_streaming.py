"""Test stream recovery from a failure between write and commit, with input rows split randomly across files."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsloom.queries import sql
from newsloom.sources.batches import BatchTable
from newsloom.streaming import collection, links, topics
from newsloom.streaming.runner import TriggerConfig
from tests import plain
from tests.helpers import (
    Stop,
    assert_same_rows,
    collect_records,
    run_sql,
    collect_tuples,
)
from tests.test_link_stream import assert_turns_and_results


@pytest.fixture
def interrupted(spark, small, tmp_path, monkeypatch):
    original_write = BatchTable.write
    failed_batches = []

    def write_then_fail_once(batch_table, df, output_dir, batch_id):
        original_write(batch_table, df, output_dir, batch_id)
        if batch_id == 1 and not failed_batches:
            failed_batches.append(batch_id)
            raise Stop

    monkeypatch.setattr(BatchTable, "write", write_then_fail_once)

    def run(job, table_name, *lookup_tables, redeliver=False):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        rows = pq.read_table(small.path(table_name))
        *early_splits, late_split = np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 3
        )
        job_args = (
            spark,
            str(input_dir),
            *map(small.path, lookup_tables),
            str(tmp_path),
            TriggerConfig(files_per_batch=1),
        )
        for file_index, row_indices in enumerate(early_splits):
            pq.write_table(rows.take(row_indices), input_dir / f"{file_index}.parquet")
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(*job_args)
        pq.write_table(
            rows.take([*late_split, *early_splits[0]] if redeliver else late_split),
            input_dir / "late.parquet",
        )
        os.utime(input_dir / "late.parquet", (10**9, 10**9))
        return collect_records(job(*job_args))

    return run


def get_sql_records(catalog, name):
    return run_sql(catalog.folder, sql.load_statement(name)).to_pylist()


def test_feed_ingest(small, interrupted):
    by_title = {}
    for article in sorted(
        plain.feed_articles(small.folder),
        key=lambda row: (row["fetch_id"], row["position"]),
    ):
        by_title.setdefault(article["title"], []).append(article)
    expected = [
        {
            name: articles[0][name]
            for name in (
                "title",
                "fetch_id",
                "position",
                "source_name",
                "country",
                "url",
                "published_at",
            )
        }
        | {
            "n_fetches": len({row["fetch_id"] for row in articles}),
            "last_fetched_at": max(row["fetched_at"] for row in articles),
        }
        for articles in by_title.values()
    ]
    assert_same_rows(
        interrupted(
            collection.ingest_feeds,
            "feed_fetches",
            "collector_settings",
            redeliver=True,
        ),
        expected,
    )


def test_search_coverage(small, interrupted):
    actual = interrupted(
        collection.track_search_coverage, "search_responses", redeliver=True
    )
    assert_same_rows(actual, get_sql_records(small, "stream_search_coverage"))


def test_link_health(small, interrupted):
    assert_same_rows(
        interrupted(links.track_link_health, "past_link_checks"),
        get_sql_records(small, "stream_link_health"),
    )


def test_link_checks(small, interrupted):
    def check_links(spark, articles_path, replies_path, output_dir, trigger_config):
        return links.check_arriving_links(
            spark, articles_path, output_dir, replies_path, pace=trigger_config
        ).drop("elapsed")

    assert_turns_and_results(
        interrupted(check_links, "regional_articles", "url_replies"), small.folder
    )


def test_topic_counts(spark, small, interrupted, tmp_path):
    assert_same_rows(
        interrupted(topics.count_topics, "world_articles", "topics"),
        get_sql_records(small, "stream_topic_counts"),
    )
    labelled_df = topics.LABELLED.read(spark, str(tmp_path))
    assert collect_tuples(labelled_df, "row_id") == collect_tuples(
        small.table("world_articles"), "row_id"
    )


def test_corrections(spark, small, interrupted, tmp_path):
    assert_same_rows(
        interrupted(topics.take_corrections, "reviews", "topics"),
        get_sql_records(small, "stream_corrections"),
    )
    reviews = get_sql_records(small, "typed_reviews")
    invalid_ids = [
        (row["review_id"],)
        for row in reviews
        if (row["corrected_topic"] or "").strip() and row["correction"] is None
    ]
    assert collect_tuples(
        topics.INVALID.read(spark, str(tmp_path)), "review_id"
    ) == sorted(invalid_ids)
