"""Test queries on tables that keep their schema but are empty or have only nulls in their nullable columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.queries import all_queries, sql
from newsloom.sources.schemas import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    collect_records,
    run_sql,
    stored,
    collect_tuples,
)
from tests.test_queries_against_sql import QUERIES_WITH_SQL

LOOKUP_TABLES = ("topics", "languages", "collector_settings")
# Queries that use salted joins when a table is too large to broadcast.
SALTING_QUERIES = (
    *(
        "check_links",
        "keep_reachable_articles",
        "reachability_by_domain",
        "apply_corrections",
    ),
    *("infer_years", "repair_years", "fill_default_years", "topic_trends"),
)
NON_NULL_COLUMNS = {
    "search_responses": ("country", "topic", "month_start", "fetched_at"),
    "feed_fetches": ("feed_name", "fetched_at"),
    "regional_articles": ("source",),
    "reviews": ("review_round",),
}


def without_rows(name, rows):
    return rows.slice(0, 0)


def without_values(name, rows):
    non_null_cols = (rows.column_names[0], *NON_NULL_COLUMNS.get(name, ()))
    return pa.table(
        {
            field.name: (
                rows[field.name]
                if field.name in non_null_cols
                else pa.nulls(len(rows), field.type)
            )
            for field in rows.schema
        },
    )


@pytest.fixture(scope="module", params=[without_rows, without_values])
def hollow_dir(request, tiny, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hollow")
    for name in SCHEMAS:
        rows = pq.read_table(tiny.path(name))
        pq.write_table(
            rows if name in LOOKUP_TABLES else request.param(name, rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name != "request_grid"]
)
def test_query_matches_sql_on_empty_or_null_tables(spark, hollow_dir, name):
    assert_same_rows(
        collect_records(QUERIES_WITH_SQL[name](spark, hollow_dir)),
        run_sql(hollow_dir, sql.load_statement(name)).to_pylist(),
    )


def test_frequent_terms_long_texts_and_link_stream_handle_empty_or_null_tables(
    spark, hollow_dir, tokenizer_file
):
    def run_query(name, *columns):
        return collect_tuples(all_queries()[name](spark, hollow_dir), *columns)

    n_regional, n_world = (
        len(stored(hollow_dir, name))
        for name in ("regional_articles", "world_articles")
    )
    assert run_query("approx_frequent_terms") == []
    assert (
        run_query("score_long_texts", "n_tokens", "n_windows", "predicted_label_id")
        == [(0, 1, 0)] * n_world
    )
    assert run_query("stream_check_links", "host_turn", "n_articles") == (
        [(1, n_regional)] if n_regional else []
    )


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in SALTING_QUERIES
            else pytest.param(name, marks=pytest.mark.exhaustive)
        )
        for name in QUERIES_WITH_SQL
    ],
)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, small, without_broadcasts, name
):
    assert_same_rows(
        collect_records(QUERIES_WITH_SQL[name](spark, small.folder)),
        run_sql(small.folder, sql.load_statement(name)).to_pylist(),
    )
