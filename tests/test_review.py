from collections import Counter

import pytest

from newsloom.errors import InvalidInputError
from newsloom.jobs import reviews as jobs
from newsloom.jobs.multilingual import read_manual_examples
from newsloom.operators import review
from newsloom.queries import review as queries
from newsloom.queries import sql
from newsloom.sources.tables import write_sheet, write_table
from tests.helpers import collect_records, read_report, run_sql, table, collect_tuples

REVIEW_SHEET_SCHEMA = "review_id bigint, id string, corrected_topic string"


@pytest.fixture
def predictions(spark):
    """Return 300 predictions with increasing confidence; every sixth has a null old label (a disagreement)."""
    rows = [
        (n, n % 2, "ab"[n % 2], n / 300, [n / 300, 0.0], None if n % 6 == 0 else n % 2)
        for n in range(300)
    ]
    base_schema = "row_id int, prediction int, predicted_label_name string, confidence double, probs array<double>"
    return table(spark, f"{base_schema}, old_label int", *rows)


@pytest.mark.parametrize("strategy", review.STRATEGIES)
def test_disagreements_fill_first_third_of_queue(predictions, strategy):
    queue = collect_tuples(
        review.review_queue(predictions, 100, strategy), "rank", "reason", "row_id"
    )
    assert queue[:33] == [
        (rank + 1, "disagreement", 294 - 6 * rank) for rank in range(33)
    ]
    remaining_ids = [row_id for _, _, row_id in queue[33:]]
    if strategy == "random_stratified":
        assert Counter(row_id % 2 for row_id in remaining_ids) == {
            0: 67 * 117 // 267,
            1: 67 * 150 // 267,
        }
        assert len({row_id for _, _, row_id in queue}) == len(queue)
    else:
        assert remaining_ids == list(range(67))


def test_skip_unlabelled_excludes_null_old_labels_from_disagreements(predictions):
    assert set(
        collect_tuples(
            review.review_queue(predictions, 30, skip_unlabelled=True), "reason"
        )
    ) == {("low_confidence",)}


def test_unknown_strategy_raises(predictions):
    with pytest.raises(InvalidInputError, match="strategy"):
        review.review_queue(predictions, strategy="newest")


def test_stratified_queue_allocates_slots_by_topic_size(spark, data_dir):
    predictions_by_id = {
        row["row_id"]: row
        for row in run_sql(
            data_dir, sql.load_statement("stored_predictions")
        ).to_pylist()
    }
    sizes = Counter(row["predicted_label_name"] for row in predictions_by_id.values())
    expected_slots = [
        (name, size)
        for name, size in sorted(sizes.items())
        for _ in range(max(1, 100 * size // len(predictions_by_id)))
    ]
    queue = collect_records(
        queries.review_queue_stratified(spark, data_dir).orderBy("rank")
    )
    assert [(row["label_name"], row["class_size"]) for row in queue] == expected_slots[
        :100
    ]
    for row in queue:
        prediction = predictions_by_id.pop(row["row_id"])
        assert (row["label_name"], row["confidence"]) == (
            prediction["predicted_label_name"],
            prediction["confidence"],
        )


def test_stored_assignments_keep_latest_valid_correction(spark, taxonomy, tmp_path):
    ids = ["007", "007", "7", None, "8"]
    initial_df = table(
        spark,
        "row_id int, id string, topic_id int",
        *[(row_id, article_id, 1) for row_id, article_id in enumerate(ids)],
    )
    first_reviews_df = table(
        spark,
        REVIEW_SHEET_SCHEMA,
        (2, "007", "5.0"),
        (1, "007", "2"),
        (3, "007", " "),
        (4, "007", "7"),
        (5, None, "3"),
        (6, "x", "3"),
    )

    def update(reviews_df):
        return [
            topic
            for _, topic in collect_tuples(
                jobs.update_assignments(
                    initial_df, reviews_df, taxonomy, str(tmp_path)
                ),
                "row_id",
                "topic_id",
            )
        ]

    assert update(first_reviews_df) == update(first_reviews_df) == [5, 5, 1, 1, 1]
    assert [
        row["review_id"] for row in read_report(spark, tmp_path, "invalid_corrections")
    ] == [4]
    assert update(table(spark, REVIEW_SHEET_SCHEMA, (7, "8", "0"))) == [5, 5, 1, 1, 0]


def test_upserts_assignments_and_reapplies_earlier_corrections(
    spark, taxonomy, tmp_path
):
    def update(rows, *reviews):
        assignments_df = table(spark, "row_id int, id string, topic_id int", *rows)
        updated_df = jobs.update_assignments(
            assignments_df,
            table(spark, REVIEW_SHEET_SCHEMA, *reviews),
            taxonomy,
            str(tmp_path),
        )
        return collect_tuples(updated_df, "row_id", "topic_id")

    assert update([(1, "a", 0), (2, "b", 0)], (1, "a", "5")) == [(1, 5), (2, 0)]
    assert update([(2, "b", 1), (3, "a", 2), (4, "c", 2)]) == [
        (1, 5),
        (2, 1),
        (3, 5),
        (4, 2),
    ]
    with pytest.raises(InvalidInputError, match="'row_id': 1"):
        update([(1, "other", 0)])


def test_review_sheet_keyed_by_url_round_trips_corrections(
    spark, taxonomy, tiny, tmp_path
):
    assignments_path = f"{tmp_path}/assigned"
    sheet_path = tmp_path / "sheet.csv"
    schema = (
        "row_id bigint, url string, topic_id int, topic_label string, topic_conf double"
    )
    rows = [
        (row_id, f"https://a.example/{row_id}", 0, "Economy", 0.5) for row_id in (1, 2)
    ]
    assignments_df = write_table(table(spark, schema, *rows), assignments_path)
    write_sheet(
        review.topic_review_sheet(
            review.sample_for_review(assignments_df), ["words"], "url"
        ),
        str(sheet_path),
        "review_id",
    )
    lines = sheet_path.read_text().splitlines(keepends=True)
    sheet_path.write_text(
        "".join(
            line.replace('"",""', '"4",""') if "example/2" in line else line
            for line in lines
        )
    )
    corrected_df = jobs.apply_corrections(
        spark,
        assignments_path,
        str(sheet_path),
        tiny.path("topics"),
        str(tmp_path),
        "url",
    )
    assert collect_tuples(corrected_df, "row_id", "topic_id") == [(1, 0), (2, 4)]


def test_merge_adds_new_manual_labels_and_rejects_conflicts(spark, tmp_path):
    def merge(*rows):
        write_table(
            table(spark, "line_id bigint, text string, label int", *rows),
            f"{tmp_path}/manual",
        )
        return collect_tuples(
            jobs.merge_reviews(
                spark, f"{tmp_path}/manual", str(queue_path), str(tmp_path)
            ),
            "text",
            "label",
        )

    queue_path = tmp_path / "queue.csv"
    queue_path.write_text("title,description,manual_label\nOil,found,1\n")
    assert merge((1, "a", 0)) == [("Oil found", 1), ("a", 0)]
    assert (
        merge((1, "a", 0), (2, "b", 3))
        == merge((2, "b", 3))
        == [("Oil found", 1), ("a", 0), ("b", 3)]
    )
    with pytest.raises(InvalidInputError, match="'example_id': 2"):
        merge((2, "b", 4))


def test_merge_reviews_is_idempotent(spark, small, tmp_path):
    def merge():
        return collect_tuples(
            jobs.merge_reviews(
                spark, small.path("manual_labels"), small.path("reviews"), str(tmp_path)
            )
        )

    assert merge() == merge()
    assert all(
        row["manual_label"].strip()
        for row in read_report(spark, tmp_path, "invalid_labels")
    )


def test_spreadsheet_edited_queue_is_merged_into_next_training_set(
    spark, tiny, tmp_path
):
    queue_path = tmp_path / "queue.csv"
    queue_path.write_text(
        "rank,title,description,manual_label\n1,Oil,found,1.0\n2,Unsure,,\n"
    )
    for _ in range(2):
        jobs.merge_reviews(
            spark, tiny.path("manual_labels"), str(queue_path), str(tmp_path)
        )
    examples = collect_tuples(
        read_manual_examples(spark, f"{tmp_path}/manual_set"), "text", "label"
    )
    assert Counter(examples) == Counter(
        [
            *collect_tuples(tiny.table("manual_labels"), "text", "label"),
            ("Oil found", 1),
        ]
    )
