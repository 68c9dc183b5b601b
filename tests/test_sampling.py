from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.jobs import training_sets
from newsloom.operators import sampling, training
from newsloom.queries import classification, collection, encoders
from tests.helpers import collect_records, read_report, stored, table, collect_tuples


def labelled(spark, class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return table(spark, "row_id bigint, label int", *enumerate(labels))


def counts(df, *columns):
    return Counter(collect_tuples(df, *columns))


def test_capped_split_allocates_test_rows_by_largest_remainder(spark):
    split_df = sampling.capped_split(
        labelled(spark, [3952, 5336, 1858, 3706, 4805, 2945]), 5000
    )
    sizes = counts(split_df, "split", "label")
    assert [sizes["test", label] for label in range(6)] == [
        593,
        750,
        278,
        556,
        721,
        442,
    ]
    assert sizes["train", 1] == 4250


def test_held_out_quotas_avoid_floating_point_errors():
    assert sampling.held_out_quotas({0: 100}, 0.07) == {0: 7}
    assert sampling.held_out_quotas({2: 1, 1: 1, 0: 1}, 0.15) == {0: 1, 1: 0, 2: 0}
    assert sampling.held_out_quotas({}, 0.15) == {}
    with pytest.raises(InvalidInputError):
        sampling.held_out_quotas({0: 1}, 15)


def test_stratified_split_numbers_rows_from_one_per_split_and_label(spark):
    split_df = sampling.stratified_split(labelled(spark, [900, 99, 1]), 0.15, 0.2)
    sizes = counts(split_df, "split", "label")
    assert [sizes[split, 0] for split in ("test", "validation", "train")] == [
        135,
        153,
        612,
    ]
    expected = [
        (*group_key, number)
        for group_key, size in sizes.items()
        for number in range(1, size + 1)
    ]
    assert collect_tuples(split_df, "split", "label", "draw_no") == sorted(expected)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.cap_per_class(df, 400),
        lambda df: sampling.stratified_split(df).filter("split = 'test'"),
        lambda df: sampling.sample_rows(df, 400, "rank"),
    ],
    ids=["cap", "split", "rows"],
)
def test_sampling_is_uniform_and_independent_of_partitioning(spark, draw):
    df = labelled(spark, [4000])
    sampled_rows = collect_tuples(draw(df), "row_id")
    assert sampled_rows == collect_tuples(
        draw(df.orderBy(F.desc("row_id")).repartition(7)), "row_id"
    )
    for bucket_size in Counter(row_id // 1000 for (row_id,) in sampled_rows).values():
        assert bucket_size == pytest.approx(len(sampled_rows) / 4, rel=0.3)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([5, 5, 5], [3, 3, 3]), ([90, 9, 1], [9, 1, 0]), ([2, 1, 0], [2, 1, 0])],
)
def test_proportional_sample_allocates_by_class_size_then_label(spark, sizes, expected):
    sample_counts = counts(
        sampling.proportional_sample(labelled(spark, sizes), "label", 10), "label"
    )
    assert [sample_counts[label,] for label in range(3)] == expected


def test_small_classes_fill_the_first_folds(spark):
    folds = [
        fold
        for _, fold in collect_tuples(
            sampling.stratified_folds(labelled(spark, [7, 2])), "row_id", "fold"
        )
    ]
    assert folds == [1, 1, 2, 2, 3, 4, 5, 1, 2]


def test_sample_per_month_selects_one_article_per_group(spark, data_dir):
    groups = {}
    for row in stored(data_dir, "regional_articles"):
        group_key = tuple(row[name] for name in sampling.MONTH_KEYS)
        if row["source"] == "search" and None not in group_key:
            groups.setdefault(group_key, []).append(
                (row["row_id"], row["title"], row["url"])
            )
    sampled_rows = collect_tuples(collection.sample_per_month(spark, data_dir))
    assert [row[:5] for row in sampled_rows] == sorted(
        (*group_key, len(articles)) for group_key, articles in groups.items()
    )
    assert all(row[5:] in groups[row[:4]] for row in sampled_rows)


def test_classes_below_cap_are_not_downsampled(spark, data_dir):
    valid_rows = [
        row for row in stored(data_dir, "manual_labels") if row["label"] in range(6)
    ]
    sizes = Counter(row["label"] for row in valid_rows)
    sampled_rows = collect_tuples(
        classification.cap_per_class(spark, data_dir),
        "line_id",
        "label",
        "class_size",
        "text",
    )
    assert sampled_rows == sorted(
        (row["line_id"], row["label"], sizes[row["label"]], row["text"] or "")
        for row in valid_rows
    )


@pytest.mark.parametrize(
    ("query", "text_col", "english_only"),
    [
        (encoders.prepare_training_set, "description", False),
        (encoders.prepare_english_training_set, "title", True),
    ],
)
def test_training_sets_contain_each_labelled_article_once(
    spark, data_dir, query, text_col, english_only
):
    expected = [
        (row["row_id"], row["label"], row[text_col] or "")
        for row in stored(data_dir, "world_articles")
        if row["label"] in range(6)
        and (
            not english_only or str(row["language"]).lower() in ("en", "eng", "english")
        )
    ]
    prepared_df = query(spark, data_dir)
    assert collect_tuples(prepared_df, "row_id", "label", "text") == sorted(expected)
    assert counts(prepared_df, "split")["test",] == -(-15 * len(expected) // 100)


def test_labelled_examples_uses_first_populated_label_and_text_columns(spark):
    schema = "row_id int, topic_id int, label int, description string, title string"
    articles_df = table(
        spark,
        schema,
        (1, None, 2, None, "kept"),
        (2, None, 9, "unlabelled", None),
        (3, None, 0, None, None),
    )
    assert collect_tuples(training.labelled_examples(articles_df)) == [
        (1, "kept", 2),
        (3, "", 0),
    ]
    for column, role in (("label", "label"), ("title", "text")):
        with pytest.raises(InvalidInputError, match=f"No usable {role}"):
            training.labelled_examples(articles_df.drop(column))


def test_text_column_with_mostly_urls_is_rejected(spark):
    def make_texts_df(n_urls):
        return table(
            spark,
            "text string",
            *[("www.a.example",)] * n_urls,
            *[(None,)] * (10 - n_urls),
        )

    training.validate_text_column(make_texts_df(8), "text")
    with pytest.raises(InvalidInputError, match="90%"):
        training.validate_text_column(make_texts_df(9), "text")


def test_english_training_set_reports_filter_counts_and_requires_english_articles(
    spark, tiny, tmp_path
):
    prepared_df = training_sets.prepare_english_training_set(
        spark, tiny.path("world_articles"), str(tmp_path), cap=5
    )
    assert len(collect_records(prepared_df)) == 30
    assert spark.read.parquet(f"{tmp_path}/examples.parquet/split=test").count() == 5
    (filter_counts,) = read_report(spark, tmp_path, "language_filter")
    assert sum(map(int, filter_counts.values())) == tiny.table("world_articles").count()
    tiny.table("world_articles").filter("language = 'fr'").write.parquet(
        f"{tmp_path}/french"
    )
    with pytest.raises(InvalidInputError, match="No English"):
        training_sets.prepare_english_training_set(
            spark, f"{tmp_path}/french", str(tmp_path)
        )
