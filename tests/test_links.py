import io
import json
import time
from datetime import date
from functools import partial
from urllib.parse import parse_qs, urlsplit

import numpy as np
import pytest
import requests

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.jobs import fetching
from newsloom.jobs import links as jobs
from newsloom.jobs.collection import collect_corpus
from newsloom.operators import links
from newsloom.sources import steps
from newsloom.sources import web as recorded
from newsloom.sources.feeds import parse_feed_entries
from newsloom.sources.http import HttpTransport
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.search import parse_search_responses
from newsloom.sources.tables import read_table, write_table
from newsloom.sources.web import ReplayTransport
from tests.helpers import (
    Stop,
    read_report,
    session_settings,
    fail_on_nth_call,
    table,
    collect_tuples,
)


def results(spark, urls, transport):
    probed_df = links.probe_urls(
        table(spark, "url string", *[(url,) for url in urls]), transport
    )
    return {url: tuple(rest) for url, *rest in probed_df.drop("elapsed").collect()}


@pytest.mark.parametrize("large", [False, True])
def test_replay_transport_handles_redirects_get_fallback_and_errors(
    spark, request, large
):
    if large:
        request.getfixturevalue("without_broadcasts")
    redirects = {f"hop{n}": f"hop{n - 1}" for n in range(1, 41)} | {
        "ping": "pong",
        "pong": "ping",
        "astray": "gone",
    }
    responses = {
        "hop0": (200, None, 500, None),
        "get only": (405, None, 200, None),
        "slow get": (403, None, 200, "timeout"),
        "mute get": (404, None, None, None),
        "slow head": (200, "timeout", 200, None),
        "mute": (None, None, 200, None),
        " ": (200, None, 200, None),
    }
    rows = [
        (url, target, 301, "ignored", 301, None) for url, target in redirects.items()
    ]
    transport = ReplayTransport(
        table(
            spark,
            SCHEMAS["url_replies"],
            *rows,
            *[(url, None, *response) for url, response in responses.items()],
        )
    )
    expected = {
        **{f"hop{n}": (200, True, "hop0", None) for n in range(31)},
        **dict.fromkeys(
            ["hop31", "hop32", "hop40", "ping"],
            (None, False, None, "too_many_redirects"),
        ),
        **dict.fromkeys(
            ["astray", "gone", "mute"], (None, False, None, "connection_error")
        ),
        **dict.fromkeys(["", " "], (None, False, None, "empty_url")),
        "get only": (200, True, "get only", None),
        "slow get": (403, False, "slow get", "timeout"),
        "mute get": (404, False, "mute get", "connection_error"),
        "slow head": (None, False, None, "timeout"),
    }
    assert results(spark, expected, transport) == expected


def make_fake_transport(handler, **settings):
    """Return an `HttpTransport` that gets its responses from `handler(method, url)` instead of the network."""

    class FakeAdapter(requests.adapters.HTTPAdapter):
        def send(self, request, **_):
            response = requests.Response()
            response.status_code, headers, body = handler(request.method, request.url)
            response.url, response.request, response.raw = (
                request.url,
                request,
                io.BytesIO(body.encode()),
            )
            response.headers.update(headers)
            return response

    def open_session():
        session = requests.Session()
        session.mount("https://", FakeAdapter())
        return session

    return HttpTransport(open_session=open_session, **{"retry_wait": 0} | settings)


def test_live_requests_fall_back_to_get_and_record_errors_without_raising(spark):
    def handle_request(method, url):
        match urlsplit(url).path, method:
            case ("/slow", "HEAD") | ("/slow-get", "GET"):
                raise requests.ConnectTimeout
            case "/down", _:
                raise requests.ConnectionError
            case "/moved", _:
                return 301, {"location": "/get-only"}, ""
            case "/loop", _:
                return 302, {"location": "/loop"}, ""
        return 405 if method == "HEAD" else 200, {}, ""

    base_url = "https://a.example"
    expected = {
        f"{base_url}/moved": (200, True, f"{base_url}/get-only", None),
        f"{base_url}/slow": (None, False, None, "timeout"),
        f"{base_url}/slow-get": (405, False, f"{base_url}/slow-get", "timeout"),
        f"{base_url}/down": (None, False, None, "connection_error"),
        f"{base_url}/loop": (None, False, None, "too_many_redirects"),
    }
    actual = results(
        spark, [*expected, "no scheme"], make_fake_transport(handle_request)
    )
    assert "no scheme" in actual.pop("no scheme")[-1]
    assert actual == expected


def test_check_links_respects_max_urls_and_reuses_stored_results(spark, tmp_path):
    urls = [
        "https://a.example/1",
        None,
        "https://a.example/404",
        "https://a.example/1",
        "https://a.example/late",
    ]
    articles_path = f"{tmp_path}/articles.csv"
    results_path = f"{tmp_path}/results.csv"
    write_table(
        table(spark, "row_id bigint, url string", *enumerate(urls)), articles_path
    )
    transport = make_fake_transport(
        lambda _, url: (404 if url.endswith("404") else 200, {}, ""), step_seconds=0
    )

    checked_df = jobs.check_links(
        spark, articles_path, results_path, str(tmp_path), transport, max_urls=3
    )
    assert collect_tuples(checked_df, "first_row_id", "ok", "n_kept") == [
        (0, True, 2),
        (1, False, 0),
        (2, False, 0),
    ]
    health = {
        row["name"]: int(row["n_checks"])
        for row in read_report(spark, tmp_path, "link_health")
    }
    assert health == {"checked": 3, "ok": 1, "broken": 2, "404": 1, "error": 1}

    jobs.check_links(
        spark,
        articles_path,
        results_path,
        f"{tmp_path}/again",
        make_fake_transport(None),
        reuse_results=True,
    )
    assert collect_tuples(
        read_table(spark, f"{tmp_path}/again/reachable.parquet"), "row_id"
    ) == [(0,), (3,)]


def test_interrupted_check_resumes_without_duplicate_requests(
    spark, tmp_path, monkeypatch
):
    urls = [f"https://host{i % 3}.example/{i}" for i in range(30)]
    articles_path = f"{tmp_path}/articles"
    results_path = f"{tmp_path}/results"
    log_path = tmp_path / "requests.txt"
    write_table(
        table(spark, "row_id bigint, url string", *enumerate(urls)), articles_path
    )

    def handle_request(_, url):
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n")
        return 200, {}, ""

    run_check = partial(
        jobs.check_links,
        spark,
        articles_path,
        results_path,
        str(tmp_path),
        make_fake_transport(handle_request, step_seconds=0),
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(links, "probe_urls", fail_on_nth_call(links.probe_urls, 3))
        run_check()
    checked_urls = [
        url for (url,) in collect_tuples(read_table(spark, results_path), "url")
    ]
    assert 0 < len(checked_urls) < 30 and checked_urls == sorted(
        log_path.read_text().split()
    )
    assert collect_tuples(run_check(), "url", "ok") == [
        (url, True) for url in sorted(urls)
    ]
    assert sorted(log_path.read_text().split()) == sorted(urls)


def test_single_task_requests_different_hosts_concurrently(spark, tmp_path):
    def handle_request(_, url):
        (tmp_path / urlsplit(url).hostname).touch()
        deadline = time.monotonic() + 20
        while len(list(tmp_path.iterdir())) < 3 and time.monotonic() < deadline:
            time.sleep(0.01)
        return 200 + len(list(tmp_path.iterdir())), {}, ""

    single_partition_conf = {"spark.sql.shuffle.partitions": "1"}
    with session_settings(spark, single_partition_conf):
        actual = results(
            spark,
            [f"https://{host}.example/" for host in "abc"],
            make_fake_transport(handle_request),
        )
    assert [status for status, *_ in actual.values()] == [203] * 3


def test_redirect_joins_stop_once_all_chains_are_resolved(spark, monkeypatch):
    rows = [
        (f"hop{n}", f"hop{n - 1}" if n else None, 200, None, 200, None)
        for n in range(3)
    ]
    monkeypatch.setattr(
        recorded, "materialize", fail_on_nth_call(recorded.materialize, 3)
    )
    transport = ReplayTransport(table(spark, SCHEMAS["url_replies"], *rows))
    assert results(spark, ["hop2"], transport) == {"hop2": (200, True, "hop0", None)}


def test_keep_reachable_uses_status_when_ok_column_is_missing(spark):
    checks_df = table(
        spark,
        "url string, status int",
        *[(str(status), status) for status in (199, 200, 399, 400, None)],
    )
    assert collect_tuples(links.keep_reachable(checks_df.select("url"), checks_df)) == [
        ("200",),
        ("399",),
    ]


def test_missing_results_file_or_url_column_raises(spark, tiny, tmp_path):
    with pytest.raises(MissingInputError, match="results.csv"):
        jobs.keep_reachable_articles(
            spark,
            tiny.path("regional_articles"),
            f"{tmp_path}/results.csv",
            str(tmp_path),
        )
    with pytest.raises(InvalidInputError, match="url"):
        jobs.check_links(
            spark, tiny.path("manual_labels"), f"{tmp_path}/results.csv", str(tmp_path)
        )


def test_search_rerun_retries_only_failed_requests(spark, tmp_path):
    settings_path = f"{tmp_path}/settings"
    responses_path = f"{tmp_path}/responses"
    rows = [
        ("country", "A & B", None),
        ("topic", "oil", None),
        ("topic", "roads", None),
    ]
    write_table(table(spark, SCHEMAS["collector_settings"], *rows), settings_path)

    def fetch(throttled_topic):
        def handle_request(_, url):
            params = {
                name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
            }
            body = json.dumps(
                {"articles": [{"title": f"{params['q']} {params['to']}"}]}
            )
            return 429 if throttled_topic in params["q"] else 200, {}, body

        template = "https://search.example/?q={query}&to={end_stamp}&n={max_records}"
        fetching.fetch_search_responses(
            spark,
            settings_path,
            template,
            responses_path,
            date(2024, 3, 10),
            15,
            make_fake_transport(handle_request),
        )

    fetch(throttled_topic="oil")
    fetch(throttled_topic="roads")
    responses_df = read_table(spark, responses_path)
    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == 6
    )
    expected_titles = [
        (f"A & B {topic} {day}235959",)
        for topic in ("oil", "roads")
        for day in ("20240229", "20240310")
    ]
    assert (
        collect_tuples(parse_search_responses(responses_df), "title") == expected_titles
    )


def test_fetch_feeds_writes_parseable_table(spark, tmp_path):
    def handle_request(_, url):
        if "down" in url:
            raise requests.ConnectionError
        return (
            200,
            {"content-type": "text/xml"},
            "<rss><item><title>Café</title></item></rss>",
        )

    feeds_df = table(
        spark,
        "feed_name string, url string",
        ("Up", "https://up.example/"),
        ("Down", "https://down.example/"),
    )
    write_table(feeds_df, f"{tmp_path}/feeds.csv")
    fetching.fetch_feeds(
        spark,
        f"{tmp_path}/feeds.csv",
        f"{tmp_path}/fetches",
        make_fake_transport(handle_request),
    )
    fetches_df = read_table(spark, f"{tmp_path}/fetches")
    assert collect_tuples(fetches_df, "feed_name", "status") == [
        ("Down", None),
        ("Up", 200),
    ]
    assert collect_tuples(parse_feed_entries(fetches_df), "title") == [("Café",)]


def test_download_sources_retries_only_feeds_and_produces_corpus_inputs(
    spark, tmp_path
):
    settings_path = f"{tmp_path}/settings"
    feeds_path = f"{tmp_path}/feeds"
    attempt_marker = tmp_path / "tried"
    settings_rows = [
        ("country", "A"),
        ("topic", "oil"),
        ("topic", "busy"),
        ("feed", "flaky"),
        ("feed", "down"),
    ]
    write_table(
        table(
            spark,
            SCHEMAS["collector_settings"],
            *[(*row, None) for row in settings_rows],
        ),
        settings_path,
    )
    feed_rows = [(name, f"https://{name}.example/") for name in ("flaky", "down")]
    write_table(table(spark, "feed_name string, url string", *feed_rows), feeds_path)

    def handle_request(_, url):
        if "search" in url:
            return (
                429 if "busy" in url else 200,
                {},
                json.dumps({"articles": [{"title": urlsplit(url).query}]}),
            )
        if "down" in url:
            raise requests.ConnectionError
        status = 200 if attempt_marker.exists() else 404
        attempt_marker.touch()
        return status, {}, "<rss><item><title>At last</title></item></rss>"

    template = "https://search.example/?{query},{start_stamp},{end_stamp},{max_records}"
    end_date = date(2024, 3, 10)
    download = partial(
        fetching.download_sources,
        spark,
        settings_path,
        str(tmp_path),
        end_date,
        days_back=5,
    )
    outcomes_df = download(
        template, feeds_path, transport=make_fake_transport(handle_request)
    )
    assert collect_tuples(
        outcomes_df.withColumn("body", outcomes_df["body"].isNotNull())
    ) == [
        ("feed", "down", 3, False, None, False),
        ("feed", "flaky", 2, True, 200, True),
        ("search", "A|busy|20240301000000", 1, False, 429, False),
        ("search", "A|oil|20240301000000", 1, True, 200, True),
    ]
    corpus_args = (
        f"{tmp_path}/search_responses.parquet",
        settings_path,
        str(tmp_path),
        end_date,
        f"{tmp_path}/feed_fetches.parquet",
    )
    expected_titles = [("A+oil,20240301000000,20240310235959,250",), ("At last",)]
    assert (
        collect_tuples(collect_corpus(spark, *corpus_args), "title") == expected_titles
    )
    with pytest.raises(InvalidInputError, match="address"):
        download(transport=make_fake_transport(handle_request))


def test_interrupted_download_resumes_without_duplicate_searches(
    spark, tmp_path, monkeypatch
):
    settings_path = f"{tmp_path}/settings"
    feeds_path = f"{tmp_path}/feeds"
    log_path = tmp_path / "requests.txt"
    write_table(
        table(
            spark,
            SCHEMAS["collector_settings"],
            ("country", "A", None),
            ("topic", "oil", None),
        ),
        settings_path,
    )
    write_table(table(spark, "feed_name string, url string"), feeds_path)

    def handle_request(_, url):
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n")
        return 200, {}, "{}"

    transport = make_fake_transport(
        handle_request, step_seconds=0, connections_per_host=1
    )
    template = "https://search.example/{start_stamp}"
    download_args = (
        spark,
        settings_path,
        str(tmp_path),
        date(2024, 4, 10),
        template,
        feeds_path,
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            steps, "write_observed", fail_on_nth_call(steps.write_observed, 4)
        )
        fetching.download_sources(*download_args, days_back=90, transport=transport)
    assert (
        read_table(spark, f"{tmp_path}/search_responses.parquet").count()
        == len(log_path.read_text().split())
        == 2
    )
    assert (
        collect_tuples(
            fetching.download_sources(
                *download_args, days_back=90, transport=transport
            ),
            "ok",
        )
        == [(True,)] * 4
    )
    assert (
        len(log_path.read_text().split()) == len(set(log_path.read_text().split())) == 4
    )


def test_feed_retries_use_exponential_backoff(spark, tmp_path):
    def handle_request(*_):
        with (tmp_path / "times.txt").open("a") as log_file:
            log_file.write(f"{time.time()}\n")
        return 503, {}, ""

    write_table(
        table(spark, "feed_name string, url string", ("Busy", "https://busy.example/")),
        f"{tmp_path}/feeds",
    )
    fetching.fetch_feeds(
        spark,
        f"{tmp_path}/feeds",
        f"{tmp_path}/fetches",
        make_fake_transport(handle_request, retry_wait=0.3),
    )
    assert (np.diff(np.loadtxt(tmp_path / "times.txt")) >= [0.3, 0.6]).all()
