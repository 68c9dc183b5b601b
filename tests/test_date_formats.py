from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.errors import InvalidInputError
from newsloom.jobs import years as jobs
from newsloom.operators.date_formats import parse_dates_by_source
from newsloom.queries import sql
from newsloom.queries import years as queries
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.tables import write_table
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    read_report,
    run_sql,
    table,
    collect_tuples,
)
from tests.test_years import DATE_FORMAT_CASES

# Synthetic sources, each mapping its raw date strings to the expected parsed dates.
SOURCES = {
    "day": {
        "13/05/2019": "2019-05-13",
        "31.1.2020": "2020-01-31",
        "3-5-2019": "2019-05-03",
        "5/13/2019": "2019-05-13",
    },
    "month": {
        "05/13/2019": "2019-05-13",
        " 03.05.2019\n": "2019-03-05",
        "5/5/2019": "2019-05-05",
    },
    "tie": {
        "29/02/2020": "2020-02-29",
        "2-29-2020": "2020-02-29",
        "03/05/2019": "2019-03-05",
        "29/02/2019": None,
    },
    None: {
        "30/4/2019": "2019-04-30",
        "13/13/2019": None,
        "13/05.2019": None,
        "13/05/19": None,
        "0/5/2019": None,
    },
    "": {
        "03/05/2019": "2019-05-03",
        "2019/03/05": "2019-03-05",
        "2019.3.5": "2019-03-05",
        "2019/03.05": None,
    },
    "prose": {
        "March 5th, 2019": "2019-03-05",
        "1ST may 2019": "2019-05-01",
        "Feb 30th, 2019": None,
        "2019th": None,
    },
}
DATE_ORDER_VOTES = {
    "day": (2, 1),
    "month": (0, 1),
    "tie": (1, 1),
    None: (1, 0),
    "": (1, 0),
    "prose": (0, 0),
}
UNLISTED_FORMAT_CASES = {
    "ledger": {
        "5-Mar-19": "2019-03-05",
        "31-Dec-99": "1999-12-31",
        "5-Xyz-19": None,
        "2019-03-05": "2019-03-05",
    }
    | {f"{day}-Sept-20": f"2020-09-0{day}" for day in range(1, 5)},
    "east": {
        "2019年3月5日": "2019-03-05",
        "99.12.31": "1999-12-31",
        "05.03.04": "2005-03-04",
    },
    "diary": {
        "Tuesday, 5th of March 2019 at 14:30": "2019-03-05",
        "Mar. 5, 2019": "2019-03-05",
    },
    "day": {"13/05/2019": "2019-05-13", "03/05/04": "2004-05-03"},
    "month": {"03/05/04": "2004-03-05", "2019-03-05 14:30:00": "2019-03-05T14:30"},
    "software": {"10.11.12": None, "14.15.60": None, "14.16.70": None},
}
LOCALIZED_DATE_CASES = {
    "fr": {
        "1er février 2019": "2019-02-01",
        "Mardi 5 mars 2019 à 14h30": "2019-03-05",
        "15 AOÛT 2020": "2020-08-15",
    }
    | {"3 juil. 2021": "2021-07-03", "3 jui 21": None},
    "es": {
        "miércoles, 4 de septiembre de 2019": "2019-09-04",
        "6 de ene. del 2020 a las 9:05": "2020-01-06",
    },
    "pt": {
        "terça-feira, 5 de março de 2019": "2019-03-05",
        "1.º de maio de 2018": "2018-05-01",
    }
    | {"25/dez/2017 às 08h00": "2017-12-25", "31 de fevereiro de 2019": None},
    "ar": {
        "الثلاثاء، ٥ مارس ٢٠١٩": "2019-03-05",
        "12 أكتوبر 2020": "2020-10-12",
        "٢٠٢١/٠٤/٣٠": "2021-04-30",
    },
}


def make_articles_df(spark, sources):
    rows = [(source, text) for source, texts in sources.items() for text in texts]
    return table(
        spark,
        "row_id bigint, source string, published string",
        *[(row_id, *row) for row_id, row in enumerate(rows)],
    )


def get_expected_timestamps(sources):
    iso_dates = (iso_date for cases in sources.values() for iso_date in cases.values())
    return [
        (row_id, iso_date and datetime.fromisoformat(iso_date).replace(tzinfo=UTC))
        for row_id, iso_date in enumerate(iso_dates)
    ]


def test_date_order_is_inferred_per_source_by_majority_vote(spark):
    parsed_df = parse_dates_by_source(make_articles_df(spark, SOURCES), "published")
    assert collect_tuples(
        parsed_df, "row_id", "published_ts"
    ) == get_expected_timestamps(SOURCES)
    assert {
        source: tuple(votes)
        for source, *votes in collect_tuples(
            parsed_df, "source", "day_votes", "month_votes"
        )
    } == DATE_ORDER_VOTES
    assert set(
        collect_tuples(parsed_df.filter("date_order = 'day_first'"), "source")
    ) == {("day",), ("",), (None,)}
    assert "Python" not in get_physical_plan(parsed_df)


def test_known_formats_parse_the_same_with_and_without_inference(spark):
    cases = {
        text: {text: expected}
        for text, expected in DATE_FORMAT_CASES.items()
        if expected
    }
    for infer_formats in (False, True):
        parsed_df = parse_dates_by_source(
            make_articles_df(spark, cases), "published", infer_formats
        )
        assert collect_tuples(
            parsed_df, "row_id", "published_ts"
        ) == get_expected_timestamps(cases)


def test_parsing_handles_empty_input_and_rejects_timestamp_columns(spark):
    assert parse_dates_by_source(
        make_articles_df(spark, {}), "published", induce=True
    ).isEmpty()
    with pytest.raises(InvalidInputError, match="instants"):
        parse_dates_by_source(
            table(spark, "row_id bigint, published timestamp"), "published"
        )


def test_unlisted_formats_are_inferred_when_consistent_within_source(
    spark, without_broadcasts
):
    parsed_df = parse_dates_by_source(
        make_articles_df(spark, UNLISTED_FORMAT_CASES), "published", induce=True
    )
    assert collect_tuples(
        parsed_df, "row_id", "published_ts"
    ) == get_expected_timestamps(UNLISTED_FORMAT_CASES)
    assert (
        dict(collect_tuples(parsed_df, "published", "date_spelling"))["05.03.04"]
        == "99.99.99 year_first"
    )


def test_localized_date_formats_are_inferred(spark):
    parsed_df = parse_dates_by_source(
        make_articles_df(spark, LOCALIZED_DATE_CASES), "published", induce=True
    )
    assert collect_tuples(
        parsed_df, "row_id", "published_ts"
    ) == get_expected_timestamps(LOCALIZED_DATE_CASES)


def test_reports_list_each_format_and_count_unparseable_dates(spark, tmp_path):
    raw_dates = [
        "13/05/2019",
        "3/5/2019",
        "5/13/2019",
        "Tue, 5 Mar 2019 14:30:00 +0200",
        "2019-03-05T14:30:00.25Z",
    ]
    raw_dates += [
        "20190305T143000Z",
        "March 5th, 2019",
        "soon",
        "31/31/2019",
        " ",
        None,
    ]
    write_table(make_articles_df(spark, {"A": raw_dates}), f"{tmp_path}/articles")
    jobs.learn_date_formats(spark, f"{tmp_path}/articles", str(tmp_path), "published")
    assert {
        row["date_spelling"]: int(row["n_texts"])
        for row in read_report(spark, tmp_path, "date_spellings")
    } == {
        "99/99/9999 day_first": 1,
        "99/99/9999 month_first": 2,
        "EEE, dd MMM yyyy HH:mm:ss +hhmm": 1,
        "yyyy-MM-ddTHH:mm:ss.SZ": 1,
        "yyyyMMddTHHmmssZ": 1,
        "MMM ddth, yyyy": 1,
        "unreadable": 2,
        "missing": 2,
    }
    (source_row,) = read_report(spark, tmp_path, "date_sources")
    assert list(source_row.values()) == [
        "A",
        "month_first",
        "1",
        "1",
        "6",
        "99/99/9999 month_first",
        "7",
        "2",
        "2",
    ]


def test_infer_years_uses_learned_date_formats(spark, tmp_path):
    write_table(
        make_articles_df(spark, {"A": ["March 5th, 2019", "05.03.2018", "5-Mar-17"]}),
        f"{tmp_path}/articles",
    )
    dated_df = jobs.infer_years(
        spark, f"{tmp_path}/articles", str(tmp_path), "published", learn_dates=True
    )
    assert collect_tuples(dated_df, "year", "year_method") == [
        (year, "date") for year in (2017, 2018, 2019)
    ]


def test_query_matches_reference_sql_on_free_form_and_day_first_dates(
    spark, tiny, tmp_path
):
    for name in SCHEMAS:
        arrow_table = pq.read_table(tiny.path(name))
        if name == "world_articles":
            arrow_table = pa.Table.from_pylist(
                collect_records(make_articles_df(spark, SOURCES)), arrow_table.schema
            )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    expected = run_sql(tmp_path, sql.load_statement("learn_date_formats")).to_pylist()
    assert_same_rows(
        collect_records(queries.learn_date_formats(spark, str(tmp_path))), expected
    )
