from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.dates import parse_date, utc_year
from newsloom.jobs.years import infer_years
from newsloom.operators import years
from newsloom.operators.cleaning import recent_articles
from tests.helpers import apply_column_function, read_report, table, collect_tuples

COLLECTED_AT = datetime(2024, 6, 1, tzinfo=UTC)
ARTICLE_SCHEMA = "row_id int, source string, year int, published string, title string, collected_at timestamp"

DATE_FORMAT_CASES = {
    "2019-03-05": "2019-03-05T00:00",
    "\xa02019-03-05 14:30:00\n": "2019-03-05T14:30",
    "2019-03-05T14:30:00.25-05:00": "2019-03-05T19:30:00.25",
    "2019-03-05T14:30:00.123456789Z": "2019-03-05T14:30:00.123456",
    "20190305T143000Z": "2019-03-05T14:30",
    "Fri, 5 Mar 2019 14:30:00 +0200": "2019-03-05T12:30",
    "Tuesday, 05 March 2019 14:30:00 GMT": "2019-03-05T14:30",
    "29 feb 2024 06:00:00 +0530": "2024-02-29T00:30",
    "Tue, 5 Mar 2019 14:30:00": "2019-03-05T14:30",
    "03/04/2021": "2021-03-04T00:00",
    "13/4/2021": "2021-04-13T00:00",
    "JUNE 9, 2018": "2018-06-09T00:00",
    "05 Sep 2019": "2019-09-05T00:00",
    "2019-03": "2019-03-01T00:00",
    "1500": "1500-01-01T00:00",
}
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        " ",
        "now",
        "epoch",
        "10:15:00",
        "0000-00-00",
        "19",
        "20190305",
        "2019-3-5",
        "2019-03-05x",
    ),
    *(
        "2021-02-30",
        "29 Feb 1900",
        "2/30/2021",
        "31/31/2020",
        "2019-13",
        "2019-03-05T24:00:00",
        "5 Marc 2019",
    ),
    *("2019-03-05T14:30", "2019-03-05Z", "2019-03-05T14:30:00+25:00"),
]
RELATIVE_YEAR_CASES = {
    "This year, unlike LAST\xa0 year": 2023,
    "(next year)": 2025,
    "blast year, last years, this year_": None,
    "in 2019, 2 years ago": 2022,
    "0 years ago": 2024,
    "x0000000000000000000003 year agony": 2021,
    "18 months ago": 2023,
    "6 months ago, 30 months ago": None,
    "6 months ago, in 2019": 2019,
    "30 weeks ago": None,
    "60 weeks ago": 2023,
    "500 years ago, in 2019": None,
    f"{'9' * 400} months ago, in 2019": None,
    "berlin 2019, in 20190, in 1850, in 1987": 1987,
    "élast year": None,
    "\U0001d400last year": None,
    "\U0001f600last year": 2023,
    None: None,
}


def test_parses_dates_as_utc_timestamps(spark):
    expected = [
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        for timestamp in DATE_FORMAT_CASES.values()
    ]
    assert apply_column_function(spark, parse_date, DATE_FORMAT_CASES) == expected


def test_invalid_and_unsupported_dates_parse_to_null(spark):
    assert dict(
        zip(
            UNPARSEABLE_DATES,
            apply_column_function(spark, parse_date, UNPARSEABLE_DATES),
            strict=True,
        )
    ) == dict.fromkeys(UNPARSEABLE_DATES)


def test_extended_date_formats_are_opt_in(spark):
    extended_cases = {
        "2019-03-05 14:30": "2019-03-05T14:30",
        "2019/03/05": "2019-03-05T00:00",
        "2019-03-05T14:30:00+0200": "2019-03-05T12:30",
        "Tue, 31 Dec 2019 22:30:00 EST": "2020-01-01T03:30",
        "5 Jul 2019 14:30:00 PDT": "2019-07-05T21:30",
    }
    expected = [
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        for timestamp in (extended_cases | DATE_FORMAT_CASES).values()
    ]
    assert apply_column_function(
        spark,
        lambda text: parse_date(text, True),
        [*extended_cases, *DATE_FORMAT_CASES, "2019/02/30"],
    ) == [*expected, None]
    assert apply_column_function(spark, parse_date, extended_cases) == [None] * len(
        extended_cases
    )


def test_year_boundary_is_midnight_utc(spark):
    timestamps = [
        "2022-01-01T00:20:00+02:00",
        "2022-01-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    assert apply_column_function(
        spark, lambda text: utc_year(parse_date(text)), timestamps
    ) == [2021, 2022, 1969]


def test_infers_year_from_phrases(spark):
    rows = [
        (index, phrase, COLLECTED_AT)
        for index, phrase in enumerate(RELATIVE_YEAR_CASES)
    ] + [(99, "in 2019", None)]
    df = table(spark, "row_id int, title string, collected_at timestamp", *rows)
    actual = collect_tuples(
        df, "row_id", "title", years.year_from_phrases(df).alias("year")
    )
    assert [row[1:] for row in actual] == [
        *RELATIVE_YEAR_CASES.items(),
        ("in 2019", None),
    ]


@pytest.fixture
def articles(spark):
    return table(
        spark,
        ARTICLE_SCHEMA,
        (1, "a", 1999, "2020", None, COLLECTED_AT),
        (2, "a", 2020, None, None, None),
        (3, "a", None, "2018-05-05", "last year", COLLECTED_AT),
        (4, "a", None, "1800", "last year", COLLECTED_AT),
        (5, "a", None, "n/a", "500 years ago", COLLECTED_AT),
        (6, None, 2011, None, None, None),
        (7, None, None, None, None, COLLECTED_AT),
        (8, "b", None, None, "in 2019", None),
    )


@pytest.mark.parametrize("large", [False, True])
def test_infer_year_uses_first_applicable_method(articles, request, large):
    if large:
        request.getfixturevalue("without_broadcasts")
    assert collect_tuples(
        years.infer_year(articles, "published"), "row_id", "year", "year_method"
    ) == [
        (1, 1999, "existing"),
        (2, 2020, "existing"),
        (3, 2018, "date"),
        (4, 2023, "relative"),
        (5, 2009, "source_median"),
        (6, 2011, "existing"),
        (7, 2024, "collected"),
        (8, None, "none"),
    ]


def test_repair_replaces_only_implausible_years(articles):
    repaired_df = years.repair_year(articles, "published").filter("row_id <= 2")
    assert collect_tuples(repaired_df, "old_year", "year", "year_method") == [
        (1999, 2020, "date"),
        (2020, 2020, "existing"),
    ]


def test_infer_year_requires_only_date_column(spark):
    inferred_df = years.infer_year(
        table(spark, "row_id int, published string", (1, "2019")), "published"
    )
    assert inferred_df.first().asDict() == {
        "row_id": 1,
        "published": "2019",
        "year": 2019,
        "year_method": "date",
    }


def test_recent_articles_includes_cutoff_date_and_undated_rows(spark):
    dates = ["2024-03-02T23:59:59Z", "2024-03-03", "2030", "n/a"]
    df = table(spark, "published_at string", *[(date,) for date in dates])
    assert collect_tuples(recent_articles(df, F.lit(COLLECTED_AT), 90)) == [
        (date,) for date in dates[1:]
    ]
    assert recent_articles(df, F.lit(COLLECTED_AT), 0) is df


def test_job_preserves_other_columns_and_writes_reports(spark, tiny, tmp_path):
    original_df = tiny.table("world_articles")
    written_df = infer_years(
        spark, tiny.path("world_articles"), str(tmp_path), "published"
    )
    assert collect_tuples(written_df.drop("year", "year_method")) == collect_tuples(
        original_df.drop("year")
    )
    (audit,) = read_report(spark, tmp_path, "year_fill")
    assert int(audit["missing_before"]) == original_df.filter("year IS NULL").count()
    assert 0 < len(read_report(spark, tmp_path, "latest_years")) <= 20
    with pytest.raises(InvalidInputError, match="published_at"):
        infer_years(spark, tiny.path("world_articles"), str(tmp_path))
