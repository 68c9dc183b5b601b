import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.plans.upsert import Upsert
from newsloom.sources.batches import BatchTable
from newsloom.sources.run_log import append_metrics
from newsloom.sources.tables import (
    read_articles,
    read_table,
    write_observed,
    write_table,
)
from tests.helpers import assert_same_rows, collect_records, table, collect_tuples

COUNT_SCHEMA = "key string, n bigint"
TOTALS = BatchTable("totals", COUNT_SCHEMA, Upsert(["key"], sums=["n"]))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("a,\"'\\#\t\n\r\0 \xa0\ufeff\u2028\U0001f600", max_size=6),
        min_size=100,
        max_size=150,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    texts = [*texts, '""', "\r\n", "null", "first", "x" * 100_000, None]
    df = table(
        spark,
        "first string, row_id int, last string",
        *[(text, index, text) for index, text in enumerate(texts)],
    )
    restored_df = write_table(df, f"{tmp_path_factory.mktemp('csv')}/texts.csv")
    assert collect_tuples(restored_df, "row_id", "first", "last") == [
        (index, text or None, text or None) for index, text in enumerate(texts)
    ]


def test_csv_round_trip_preserves_declared_types(spark, tmp_path):
    df = table(
        spark,
        "row_id bigint, tone double, collected_at timestamp, probs array<double>",
        (
            2**62 + 1,
            0.1 + 0.2,
            datetime(2024, 11, 3, 4, 0, 0, 123456, UTC),
            [0.25, 0.75],
        ),
        (2, math.nan, datetime(1890, 1, 1, tzinfo=UTC), []),
        (3, -math.inf, None, None),
    )
    path = f"{tmp_path}/typed.csv"
    assert_same_rows(collect_records(write_table(df, path)), collect_records(df))
    assert_same_rows(collect_records(read_table(spark, path)), collect_records(df))


def test_reads_spreadsheet_export_and_assigns_row_ids(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_bytes(
        '\ufeffid,title,year\r\n007,"two\r\nlines",2019.0\r\n8,b,?\r\n'.encode()
    )
    assert collect_tuples(read_articles(spark, str(path), ["id", "year"])) == [
        (0, "007", "two\r\nlines", 2019),
        (1, "8", "b", None),
    ]


def test_missing_inputs_and_columns_fail_early(spark, tiny, tmp_path):
    with pytest.raises(MissingInputError, match="a.csv.*b.csv"):
        read_table(spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"])
    with pytest.raises(InvalidInputError, match="headline"):
        read_table(spark, tiny.path("topics"), ["label", "headline"])


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/out")
    assert write_table(spark.range(2), f"{tmp_path}/out").count() == 2
    (tmp_path / "odd [name]").mkdir()
    user_files = [tmp_path / folder / "notes.txt" for folder in ("out", "odd [name]")]
    for user_file in user_files:
        user_file.write_text("keep me")
    for existing_path in (
        tmp_path,
        user_files[0],
        user_files[0].parent,
        user_files[1].parent,
    ):
        with pytest.raises(InvalidInputError):
            write_table(spark.range(1), str(existing_path))
    assert [user_file.read_text() for user_file in user_files] == ["keep me"] * 2


def test_append_metrics_preserves_existing_rows(spark, tmp_path):
    append_metrics(spark, f"{tmp_path}/log.csv", "first", {"train_accuracy": 0.5})
    log_df = append_metrics(
        spark, f"{tmp_path}/log.csv", "second", {"cv_accuracy_mean": 0.25}
    )
    assert collect_tuples(log_df, "model", "cv_accuracy_mean", "train_accuracy") == [
        ("first", None, 0.5),
        ("second", 0.25, None),
    ]


def test_batch_writes_are_idempotent_and_merged_on_read(spark, tmp_path):
    assert TOTALS.read(spark, str(tmp_path)).isEmpty()
    TOTALS.write(table(spark, COUNT_SCHEMA), str(tmp_path), 7)
    assert TOTALS.read(spark, str(tmp_path)).isEmpty()
    for batch_id in (0, 0, "named", 1, "named", 0):
        TOTALS.write(
            table(spark, COUNT_SCHEMA, ("a", 1), ("a", 1), (None, 5)),
            str(tmp_path),
            batch_id,
        )
    assert collect_tuples(TOTALS.read(spark, str(tmp_path))) == [(None, 15), ("a", 6)]
    assert collect_tuples(TOTALS.read(spark, str(tmp_path), "named")) == [
        (None, 5),
        ("a", 2),
    ]


@pytest.mark.parametrize("batch", [0, 1])
def test_failed_batch_write_leaves_table_unchanged(spark, tmp_path, batch):
    batch_table = BatchTable("rows", COUNT_SCHEMA)
    batch_table.write(table(spark, COUNT_SCHEMA, ("a", 1)), str(tmp_path), 0)
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'a' AS key", "if(id < 3, id, raise_error('stopped')) AS n"
    )
    with pytest.raises(Exception, match="stopped"):
        batch_table.write(failing_df, str(tmp_path), batch)
    assert collect_tuples(batch_table.read(spark, str(tmp_path))) == [("a", 1)]
    batch_table.write(table(spark, COUNT_SCHEMA, ("a", 10)), str(tmp_path), 1)
    assert collect_tuples(batch_table.read(spark, str(tmp_path))) == [
        ("a", 1),
        ("a", 10),
    ]


@pytest.mark.parametrize("n_rows", [0, 100])
def test_write_observed_collects_metrics_without_extra_jobs(spark, tmp_path, n_rows):
    metrics = [
        F.count("*").alias("n"),
        F.count_if(F.col("id") % 3 == 0).alias("thirds"),
        F.max("id").alias("last"),
    ]
    spark.sparkContext.setJobGroup(str(tmp_path), "observed write")
    written_df, observed_df = write_observed(
        spark.range(n_rows), f"{tmp_path}/out", *metrics
    )
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))) <= 1
    assert collect_records(observed_df) == collect_records(written_df.agg(*metrics))
