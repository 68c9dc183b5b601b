import re
import uuid

import pytest

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.jobs import warehouse as jobs
from newsloom.jobs.links import keep_reachable_articles
from newsloom.operators.links import keep_reachable
from newsloom.sources.tables import read_table, write_table
from newsloom.sources.warehouse import get_bucket_count
from tests.helpers import get_physical_plan, table, collect_tuples

PREDICTION_SCHEMA = (
    "row_id bigint, predicted_label_id int, prediction_confidence double"
)


@pytest.fixture
def store(spark, tmp_path):
    def create_warehouse_table(source, **options):
        table_name = f"test_{uuid.uuid4().hex}"
        if not isinstance(source, str):
            write_table(source, source := f"{tmp_path}/{table_name}-source")
        jobs.store_in_warehouse(
            spark, source, table_name, location=f"{tmp_path}/{table_name}", **options
        )
        return f"table:{table_name}"

    return create_warehouse_table


def get_shuffled_columns(df):
    """Return the input column names of all Exchange nodes in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return {
        name
        for exchange in re.findall(r"Exchange\nInput.*", plan)
        for name in re.findall(r"(\w+)#", exchange)
    }


def test_each_bucket_is_one_file_sorted_by_id(spark, tiny, store):
    articles_df = read_table(spark, store(tiny.path("regional_articles"), n_buckets=3))
    assert (
        get_bucket_count(articles_df.filter("year > 2020"))
        == len(articles_df.inputFiles())
        == 3
    )
    assert collect_tuples(articles_df) == collect_tuples(
        tiny.table("regional_articles")
    )
    ids = [
        row.row_id for row in spark.read.parquet(articles_df.inputFiles()[0]).collect()
    ]
    assert (
        ids == sorted(ids) and get_bucket_count(tiny.table("regional_articles")) is None
    )


def test_bucketed_link_filter_returns_same_rows_without_shuffling_text(
    spark, small, store, without_broadcasts, tmp_path
):
    table_ref = store(small.path("regional_articles"), n_buckets=3)
    checks_df = small.table("past_link_checks")
    unbucketed_df = keep_reachable(small.table("regional_articles"), checks_df)
    assert "description" in get_shuffled_columns(unbucketed_df)
    assert {"title", "description"}.isdisjoint(
        get_shuffled_columns(keep_reachable(read_table(spark, table_ref), checks_df))
    )
    reachable_df = keep_reachable_articles(
        spark, [table_ref], small.path("past_link_checks"), str(tmp_path)
    )
    assert collect_tuples(reachable_df) == collect_tuples(unbucketed_df)


def test_cobucketed_predictions_and_corpus_join_without_exchange(
    spark, store, without_broadcasts, monkeypatch
):
    corpus_ref = store(
        table(spark, "row_id bigint, title string", *enumerate("abcde")), n_buckets=3
    )
    new_ref = store(
        table(
            spark,
            PREDICTION_SCHEMA,
            (0, 1, 0.9),
            (1, 2, 0.8),
            (2, 2, 0.7),
            (3, 1, 0.6),
            (9, 1, 0.5),
        ),
        like=corpus_ref,
    )
    old_ref = store(
        table(
            spark,
            PREDICTION_SCHEMA,
            (0, 1, 0.4),
            (1, 3, 0.3),
            (2, None, 0.0),
            (4, 1, 1),
            (9, 2, 1),
        ),
        like=corpus_ref,
    )
    monkeypatch.setattr(jobs, "write_table", lambda df, _: df)
    disputed_df = jobs.export_disputed_articles(
        spark, corpus_ref, new_ref, old_ref, "unused"
    )
    assert "Exchange" not in get_physical_plan(disputed_df) and collect_tuples(
        disputed_df
    ) == [(1, "b", 2, 0.8, 3, 0.3)]


def test_reading_missing_table_or_creating_existing_table_raises(spark, tiny, store):
    with pytest.raises(MissingInputError, match="absent"):
        read_table(spark, "table:absent")
    with pytest.raises(InvalidInputError, match="exists already"):
        jobs.store_in_warehouse(
            spark, tiny.path("world_articles"), store(tiny.path("world_articles"))
        )
