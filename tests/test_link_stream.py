import time
from collections import defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest

from newsloom.errors import InvalidInputError
from newsloom.queries import sql
from newsloom.queries import streams as queries
from newsloom.sources.batches import BatchTable
from newsloom.sources.tables import read_table
from newsloom.streaming import links
from newsloom.streaming.links import check_arriving_links, read_checked_links
from newsloom.streaming.runner import TriggerConfig
from tests.helpers import (
    Stop,
    assert_same_rows,
    collect_records,
    run_sql,
    fail_on_nth_call,
    table,
    collect_tuples,
)
from tests.test_links import make_fake_transport


def assert_turns_and_results(rows, data_dir):
    turns_by_host = defaultdict(list)
    for row in rows:
        turns_by_host[row["host"]].append(row.pop("host_turn"))
    assert all(
        sorted(turns) == list(range(1, len(turns) + 1))
        for turns in turns_by_host.values()
    )
    assert_same_rows(
        rows, run_sql(data_dir, sql.load_statement("checked_links_by_host")).to_pylist()
    )


@pytest.fixture
def arrive(spark, tmp_path):
    def append_urls(*urls):
        table(spark, "url string", *zip(urls)).coalesce(1).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        return spark, f"{tmp_path}/inbox", f"{tmp_path}/out"

    return append_urls


def make_logging_transport(log_path, **settings):
    """Return a fake transport that logs every request, delays on host `slow` and raises on host `down`."""

    def handle_request(_, url):
        with log_path.open("a") as log_file:
            log_file.write(f"{time.time()} {url}\n")
        if urlsplit(url).hostname == "down":
            raise RuntimeError("refused")
        time.sleep(1.5 * (urlsplit(url).hostname == "slow"))
        return 200, {}, ""

    return make_fake_transport(handle_request, **settings)


def read_request_log(log_path):
    return sorted(
        (float(timestamp), url)
        for timestamp, url in map(str.split, log_path.read_text().splitlines())
    )


def test_stream_results_match_sql_with_consecutive_host_turns(spark, data_dir):
    assert_turns_and_results(
        collect_records(queries.stream_check_links(spark, data_dir)), data_dir
    )


def test_slow_host_does_not_block_others_and_restart_skips_stored_urls(
    spark, arrive, tmp_path, monkeypatch
):
    slow_urls = [f"https://slow/{i}" for i in range(3)]
    fast_urls = [f"https://quick{i % 4}/{i}" for i in range(12)]
    transport = make_logging_transport(tmp_path / "requests.txt", step_seconds=1)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(links, "probe_urls", fail_on_nth_call(links.probe_urls, 2))
        check_arriving_links(
            *arrive(*slow_urls, *fast_urls, fast_urls[0], None),
            transport,
            checks_per_minute=6_000,
        )
    first_step_urls = {
        url
        for (url,) in collect_tuples(
            read_checked_links(spark, f"{tmp_path}/out"), "url"
        )
    }
    assert (
        first_step_urls > {"", *fast_urls}
        and len(first_step_urls & set(slow_urls)) == 1
    )

    checked_df = check_arriving_links(
        *arrive(fast_urls[0], "https://down/"), transport, checks_per_minute=6_000
    )
    expected = {
        (url, None, 3 if url == fast_urls[0] else 1) for url in slow_urls + fast_urls
    }
    expected |= {("", "empty_url", 1), ("https://down/", "refused", 1)}
    assert set(collect_tuples(checked_df, "url", "error", "n_articles")) == expected
    assert sorted(
        url for _, url in read_request_log(tmp_path / "requests.txt")
    ) == sorted([*slow_urls, *fast_urls, "https://down/"])


def test_live_requests_are_rate_limited_per_host(arrive, tmp_path):
    urls = [f"https://busy/{i}" for i in range(6)]
    checked_df = check_arriving_links(
        *arrive(*urls),
        make_logging_transport(tmp_path / "log", step_seconds=1),
        checks_per_minute=150,
    )
    timestamps, requested_urls = zip(*read_request_log(tmp_path / "log"))
    assert np.diff(timestamps).min() > 0.3 and collect_tuples(
        checked_df, "host_turn", "url"
    ) == list(enumerate(requested_urls, start=1))


def test_rate_limit_persists_across_batches_and_restarts_without_delaying_replay(
    spark, tiny, arrive, tmp_path
):
    for urls in (
        ["https://a/1", "https://A/2", "https://b/1"],
        ["https://a/1", "https://a/3", "https://c/1"],
    ):
        checked_df = check_arriving_links(
            *arrive(*urls), tiny.path("url_replies"), checks_per_minute=1 / 60
        )
    queue = collect_tuples(
        links.QUEUE.read(spark, f"{tmp_path}/out"), "host", "host_turn", "not_before"
    )
    delay_hours = [
        (host, turn, round((not_before - time.time()) / 3_600))
        for host, turn, not_before in queue
    ]
    assert (
        delay_hours == [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 1, 0), ("c", 1, 0)]
        and checked_df.count() == 5
    )
    with pytest.raises(InvalidInputError, match="budget"):
        check_arriving_links(*arrive(), checks_per_minute=0)


def test_step_reads_only_batches_with_due_urls(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path)
    batch_reads = []
    original_read = BatchTable.read_numbered
    monkeypatch.setattr(
        BatchTable,
        "read_numbered",
        lambda *args: batch_reads.append(args[-1]) or original_read(*args),
    )
    transport = make_logging_transport(tmp_path / "log", step_seconds=1).with_interval(
        0
    )
    backlog = links._Backlog(spark, output_dir)

    def enqueue_batch(batch_id, **delays):
        rows = [
            (f"https://a/{path}", "a", 1, time.time() + delay)
            for path, delay in delays.items()
        ]
        links.QUEUE.write(table(spark, links.QUEUE.schema, *rows), output_dir, batch_id)
        backlog.add(batch_id)

    def run_step():
        assert backlog.step(transport)
        return batch_reads[-1]

    enqueue_batch(0, first=0)
    enqueue_batch(1, second=0, tomorrow=86_400)
    enqueue_batch(2)
    assert run_step() == {0, 1, 2}
    enqueue_batch(3, third=0)
    assert run_step() == {0, 1, 3}
    enqueue_batch(4, fourth=0)
    assert run_step() == {3, 4}
    expected = [
        (0, "https://a/first"),
        (1, "https://a/second"),
        (3, "https://a/third"),
        (4, "https://a/fourth"),
    ]
    assert (
        collect_tuples(
            read_table(spark, f"{output_dir}/results.parquet"), "batch", "url"
        )
        == expected
    )
    assert len(read_request_log(tmp_path / "log")) == 4 and backlog._due.keys() == {
        1,
        4,
    }


def test_batches_over_step_limit_are_deferred_to_next_step(
    spark, arrive, tmp_path, monkeypatch
):
    monkeypatch.setattr(links, "_STEP_BATCHES", 1)
    urls = [f"https://host{i}/" for i in range(2)]
    inputs = [arrive(url) for url in urls][-1]
    checked_df = check_arriving_links(
        *inputs,
        make_logging_transport(tmp_path / "log"),
        6_000,
        TriggerConfig(files_per_batch=1),
    )
    assert collect_tuples(checked_df, "url", "ok") == [(url, True) for url in urls]
    assert links.RESULTS.numbers(spark, f"{tmp_path}/out") == [0, 1]
