import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from newsloom.plans import deliveries
from newsloom.queries import collection as queries
from newsloom.sources import feeds, search
from newsloom.sources.lookups import CollectorSettings
from newsloom.sources.plain_feeds import plain_entries
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.tables import read_table
from newsloom.streaming.collection import track_search_coverage
from tests import plain
from tests.helpers import (
    assert_same_rows,
    apply_column_function,
    get_physical_plan,
    collect_records,
    session_settings,
    table,
    collect_tuples,
)

NOW = datetime(2025, 1, 1, tzinfo=UTC)

# All payloads below are synthetic, and many are intentionally malformed.


def make_responses_df(spark, *bodies):
    rows = [
        (index, "A", "t", date(2024, 2, 1), 200, body, NOW)
        for index, body in enumerate(bodies)
    ]
    return table(spark, SCHEMAS["search_responses"], *rows, *rows)


def entries(spark, *bodies, limit=100):
    rows = [(index, "feed", 200, body, NOW) for index, body in enumerate(bodies)]
    parsed_df = feeds.parse_feed_entries(
        table(spark, SCHEMAS["feed_fetches"], *rows, *rows), limit
    )
    return collect_tuples(
        parsed_df, "position", "title", "description", "url", "published_at"
    )


def test_malformed_json_returns_no_rows(spark):
    valid = '{"articles": [{"title": "a"}]}'
    malformed_df = make_responses_df(
        spark,
        *(
            None,
            "",
            "null",
            "{}",
            '{"articles": []}',
            '{"articles": {"title": "a"}}',
            '{"articles": "[{}]"}',
        ),
        *(
            valid[:-1],
            valid[:-1] + ', "more":',
            valid + "}",
            valid + " x",
            valid + valid,
            f"[{valid}]",
        ),
        *(
            valid + ',"x":1',
            valid + ',"complete":true} junk',
            valid + ',{"_mark":0}] junk',
            f"{valid},{valid}",
            valid + "]",
        ),
        *(valid.replace('"', "'"), valid.replace("articles", "Articles")),
    )
    assert search.parse_search_responses(malformed_df).isEmpty()
    assert {
        row.n_articles for row in search.response_outcomes(malformed_df).collect()
    } == {0}


def test_type_mismatch_does_not_affect_other_fields(spark):
    body = r"""{"articles": [
        {"title": " a\u00e9\n&amp;", "tone": -2, "extra": {"title": "no"}}, {"title": "", "tone": "1.5"},
        {"title": 5, "tone": 1e2}, {"title": ["a"], "tone": true}, null, 7, {"title": "b", "tone": "NaN"}]}"""
    assert collect_tuples(
        search.parse_search_responses(make_responses_df(spark, body)),
        "position",
        "title",
        "tone",
    ) == [
        (1, " aé\n&amp;", -2.0),
        (2, "", None),
        (3, None, 100.0),
        (4, None, None),
        (5, None, None),
        (6, None, None),
        (7, "b", None),
    ]


def test_duplicate_json_keys_do_not_drop_articles_in_batch_or_streaming(
    spark, tmp_path
):
    duplicate_keys_body = '{"articles":[{"title":"a","tone":1},{"extra":1,"title":"b","extra":{"x":1,"x":2},"tone":"2"},7]}'
    responses_df = make_responses_df(
        spark, duplicate_keys_body, '{"articles":[{"title":"c"}]},"x":1'
    )
    expected = [(1, "a", 1.0), (2, "b", None), (3, None, None)]
    assert (
        collect_tuples(
            search.parse_search_responses(responses_df), "position", "title", "tone"
        )
        == expected
    )
    responses_df.write.parquet(f"{tmp_path}/responses")
    coverage_df = track_search_coverage(
        spark, f"{tmp_path}/responses", f"{tmp_path}/out"
    )
    assert collect_tuples(coverage_df, "n_responses", "n_articles") == [(2, 3)]


@pytest.mark.parametrize(
    "query", [queries.parse_search_responses, queries.parse_feed_entries]
)
def test_large_table_body_column_is_scanned_once_and_not_shuffled(spark, small, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        plan = get_physical_plan(query(spark, small.folder))
        rows = collect_records(query(spark, small.folder))
    assert_same_rows(rows, collect_records(query(spark, small.folder)))
    assert [
        "body" in columns for columns in re.findall(r"ReadSchema: (\S+)", plan)
    ] == [True, False]
    assert "body" not in plan.split("Exchange", 1)[1]


@pytest.mark.parametrize(
    ("limit", "has_bitmap"),
    [("-1", False), ("64", False), ("16k", True), ("1g", False)],
)
def test_deduplicates_payloads_when_most_ids_are_duplicated(
    spark, tmp_path, limit, has_bitmap
):
    ids_df = (
        spark.range(70_000, numPartitions=1)
        .union(spark.range(900, 69_000))
        .union(spark.range(50))
    )
    ids_df.withColumn("body", F.hex("id")).write.parquet(f"{tmp_path}/payloads")
    payloads_df = read_table(spark, f"{tmp_path}/payloads")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        deduplicated_df = deliveries.drop_duplicate_payloads(payloads_df, "id")
        assert (
            collect_tuples(deduplicated_df) == collect_tuples(payloads_df.distinct())
            and ("bitmap" in get_physical_plan(deduplicated_df)) == has_bitmap
        )
        assert (
            deliveries.drop_duplicate_payloads(
                payloads_df.union(payloads_df), "id"
            ).count()
            == 70_000
        )


def test_covered_pairs_ignores_malformed_state(spark):
    state = '{"covered_pairs": [["A", "t"], ["A", "t"], ["B"], ["C", "t", "x"], null]}'
    assert collect_tuples(
        search.covered_pairs(table(spark, "state string", (state,)))
    ) == [("A", "t")]
    malformed = (None, "", state[:-1], state + ',"x":1', '{"covered_pairs": 3}')
    assert search.covered_pairs(table(spark, "state string", *zip(malformed))).isEmpty()


def test_last_request_ends_on_run_date(spark):
    settings = CollectorSettings(
        table(spark, SCHEMAS["collector_settings"], ("topic", "t", None))
    )
    grid_df = search.request_grid(
        settings.targets(countries=["A", "A"]), date(2024, 3, 10), days_back=15
    )
    assert collect_tuples(grid_df, "query", "start_stamp", "end_stamp") == [
        ("A t", "20240201000000", "20240229235959"),
        ("A t", "20240301000000", "20240310235959"),
    ]


def test_entry_fields_use_last_direct_child_including_nested_text(spark):
    body = """<r xmlns:x="urn:x"><deep><x:item>
        <title>first</title><x:title>\xa0a <b>bold</b><!-- no --> <![CDATA[&lt;c&gt;&nbsp;]]></x:title>
        <description>first</description><summary>last</summary><group><title>indirect</title></group>
        <link href="">text</link><pubDate/>
    </x:item></deep><item><link> text </link></item><entry><title>ignored</title></entry></r>"""
    assert entries(spark, body) == [
        (1, "a bold <c>\xa0", "last", "", ""),
        (2, "", "", "text", None),
    ]


def test_repairs_html_entities_and_skips_unparseable_feeds(spark):
    repairable = "<feed><entry><title>a&raquo;</title></entry></feed>"
    unparseable = [
        repairable.replace("a&", "&amp; &"),
        repairable[:-3],
        "No entry.",
        "",
        None,
    ]
    assert entries(spark, repairable, *unparseable) == [(1, "a»", "", "", None)]


def test_entry_limit_keeps_first_entries(spark):
    assert [
        row[0] for row in entries(spark, f"<rss>{'<item/>' * 5}</rss>", limit=3)
    ] == [1, 2, 3]


def test_plain_feeds_bypass_python_parser(spark, small, monkeypatch):
    monkeypatch.setattr(
        feeds, "_document_entries", lambda *_: [("from Python", "", "", None)]
    )
    rss = "<rss><channel><item><title> a &amp;amp; <![CDATA[<b>]]></title><pubDate/></item></channel></rss>"
    atom = '<feed xmlns="urn:x"><entry><link href="u"/><author><name>n</name></author></entry></feed>'
    assert entries(spark, rss, atom, rss.replace("a &", "<i>a</i> &")) == [
        (1, "", "", "u", None),
        (1, "a & <b>", "", "", ""),
        (1, "from Python", "", "", None),
    ]
    is_plain = plain_entries(F.col("body")).isNotNull().cast("int")
    assert (
        small.table("feed_fetches")
        .filter("status < 400")
        .agg(F.avg(is_plain))
        .first()[0]
        > 0.4
    )


# Fragments for generating random feeds, as pairs of (common values, unusual or malformed values).
TAG_NAMES = ["title", "link", "DESCRIPTION", "DATE", "image", "id"], [
    "Title",
    "x:title",
    "summary",
    "pubDate",
    "item",
]
ATTRIBUTES = ["", "", ' href=" u\tv&amp;"', ' href=""', ' a="1" '], [
    ' HREF="h"',
    ' a="1" a="2"',
    " href='q'",
]
TEXTS = (
    [
        "a",
        " ",
        "\r\n",
        "é🙂",
        "&lt;",
        "&#x20;",
        "null",
        "007",
        "<![CDATA[ <]&amp;]]>",
        "<![CDATA[]]>",
        "\xa0",
        ">",
    ],
    [
        "<b>x</b>",
        "<!-- c -->",
        "&nbsp;",
        "&#1;",
        "\x01",
        "]]>",
        "&",
        "\x85",
        "&#xD800;",
        "\uffff",
    ],
)


def make_random_feed(rng):
    def pick(common, unusual):
        return rng.choice(unusual if rng.random() < 0.03 else common)

    def make_child(depth):
        name = pick(*TAG_NAMES)
        attributes = pick(*ATTRIBUTES)
        if name == "image" and depth < 2:
            return f"<image>{make_children(depth + 1)}</image>"
        text = "".join(pick(*TEXTS) for _ in range(rng.randint(0, 3)))
        return (
            f"<{name}{attributes}>{text}</{name}>"
            if rng.random() < 0.9
            else f"<{name}{attributes}/>"
        )

    def make_children(depth=0):
        return pick(["", "\n "], ["stray"]).join(
            make_child(depth) for _ in range(rng.randint(0, 4))
        )

    rss = "<rss><channel>%s</channel></rss>", "item", "description", "pubDate"
    template, entry_tag, description_tag, date_tag = rng.choice(
        [rss, ("<feed>%s</feed>", "entry", "summary", "published")]
    )
    parts = (
        (
            f"<{entry_tag}>{make_children()}</{entry_tag}>"
            if rng.random() < 0.7
            else make_child(0)
        )
        for _ in range(rng.randint(0, 4))
    )
    body = template % "\n".join(parts).replace("DESCRIPTION", description_tag).replace(
        "DATE", date_tag
    )
    return (
        pick(["", '<?xml version="1.0"?>\n'], [" <?xml?>"])
        + body
        + pick(["", "\n"], ["junk"])
    )


def test_jvm_and_python_parsers_agree_on_plain_feeds(spark):
    bodies = [make_random_feed(random.Random(seed)) for seed in range(4_000)]
    jvm_results = {
        body: parsed
        for body, parsed in zip(
            bodies, apply_column_function(spark, plain_entries, bodies)
        )
        if parsed is not None
    }
    assert len(jvm_results) > 1_000
    for body, jvm_entries in jvm_results.items():
        assert [
            tuple(entry.values()) for entry in jvm_entries
        ] == feeds._document_entries(body, None), body


def drop_fetch_time(rows):
    return [
        {name: value for name, value in row.items() if name != "fetched_at"}
        for row in rows
    ]


def test_stored_feeds_match_reference_dom_parser(spark, data_dir):
    assert_same_rows(
        collect_records(queries.parse_feed_entries(spark, data_dir)),
        drop_fetch_time(plain.feed_entries(data_dir)),
    )
    assert_same_rows(
        collect_records(queries.feed_articles(spark, data_dir)),
        drop_fetch_time(plain.feed_articles(data_dir)),
    )
