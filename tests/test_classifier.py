import re
import statistics
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from newsloom.errors import InvalidInputError
from newsloom.jobs import multilingual, retraining
from newsloom.jobs.english import label_english
from newsloom.queries import classification as queries
from newsloom.sources.tables import read_table, write_table
from tests import plain
from tests.helpers import (
    Stop,
    assert_same_rows,
    collect_records,
    read_report,
    stored,
    table,
    collect_tuples,
)
from tests.plain import ExactClassifier

EXAMPLE_SCHEMA = "text string, label int"


def load_corpus_texts(data_dir):
    articles = stored(data_dir, "regional_articles")
    return {
        row["row_id"]: plain.normalize(plain.article_text(row), row["language"])
        for row in articles
    }


def typed(raw_label):
    match = re.fullmatch(r"([0-5])(\.[0-9]+)?", (raw_label or "").strip())
    return int(match[1]) if match else None


def accuracy(model, examples):
    return np.mean(
        model.predict([row["text"] for row in examples])
        == [row["label"] for row in examples]
    )


def assert_near_optimum(reference, texts, predictions):
    """Assert that the (row_id, label, confidence) predictions match the reference model within tolerance."""
    assert [row_id for row_id, _, _ in predictions] == sorted(texts)
    expected_probs = reference.probabilities(
        [texts[row_id] for row_id, _, _ in predictions]
    )
    for (_, label, confidence), probabilities in zip(
        predictions, expected_probs, strict=True
    ):
        assert confidence == pytest.approx(probabilities.max(), abs=0.005)
        assert (
            probabilities[list(reference.labels).index(label)]
            > probabilities.max() - 0.01
        )


def get_table_paths(catalog, *names):
    return [catalog.path(name) for name in names]


def test_training_set_combines_manual_and_confident_keyword_labels(spark, data_dir):
    assert_same_rows(
        collect_records(queries.training_union(spark, data_dir)),
        plain.training_union(data_dir),
    )


def test_saved_model_matches_reference_model(spark, small):
    reference = ExactClassifier(
        [row for row in plain.training_union(small.folder) if row["origin"] == "manual"]
    )
    classified_df = queries.classify_with_saved_model(spark, small.folder)
    assert_near_optimum(
        reference,
        load_corpus_texts(small.folder),
        collect_tuples(
            classified_df, "row_id", "predicted_label_id", "prediction_confidence"
        ),
    )


def test_multilingual_labels_fall_back_to_keywords(spark, small, tmp_path):
    inputs = get_table_paths(small, "regional_articles", "manual_labels", "topics")
    labelled_df = multilingual.label_multilingual(spark, *inputs, str(tmp_path))
    reference = ExactClassifier(plain.training_union(small.folder))
    assert_near_optimum(
        reference,
        load_corpus_texts(small.folder),
        collect_tuples(labelled_df, "row_id", "model_label_id", "model_confidence"),
    )
    topics = stored(small.folder, "topics")
    for row in collect_records(labelled_df):
        scores = plain.keyword_scores(row, topics)
        expected = (row["model_label_id"], row["model_confidence"], "ml_model")
        if row["model_confidence"] < 0.5 and max(scores):
            expected = (
                scores.index(max(scores)),
                max(scores) / (sum(scores) + 1e-6),
                "keyword_fallback",
            )
        assert (
            row["predicted_label_id"],
            row["prediction_confidence"],
            row["prediction_source"],
        ) == expected

    review_queue = collect_records(read_table(spark, f"{tmp_path}/review_queue.csv"))
    assert [row["reason"] for row in review_queue] == ["disagreement"] * 33 + [
        "low_confidence"
    ] * 67
    (log_entry,) = collect_records(read_table(spark, f"{tmp_path}/run_log.csv"))
    assert (
        log_entry["cv_accuracy_mean"] is None
        and float(log_entry["train_accuracy"]) > 0.9
    )
    assert read_report(spark, tmp_path, "manual_agreement") and read_report(
        spark, tmp_path, "keyword_agreement"
    )


def test_training_report_matches_reference_predictions(spark, tiny):
    examples = plain.training_union(tiny.folder)
    labels, is_manual = (
        np.array(values)
        for values in zip(
            *[(row["label"], row["origin"] == "manual") for row in examples]
        )
    )
    predicted = ExactClassifier(examples).predict([row["text"] for row in examples])
    *class_rows, macro, weighted = collect_records(
        queries.classifier_training_report(spark, tiny.folder).orderBy("scope")
    )
    for label, row in enumerate(class_rows):
        label_mask = labels == label
        pred_mask = predicted == label
        assert (row["scope"], row["support"], row["n_manual"]) == (
            str(label),
            label_mask.sum(),
            (label_mask & is_manual).sum(),
        )
        expected_counts = [
            pred_mask.sum(),
            (label_mask & pred_mask).sum(),
            (label_mask & is_manual & ~pred_mask).sum(),
        ]
        assert [
            row["n_predicted"],
            row["n_correct"],
            row["n_manual_wrong"],
        ] == pytest.approx(expected_counts, abs=1)
        assert row["f1"] == pytest.approx(
            2 * row["n_correct"] / (row["support"] + row["n_predicted"])
        )
    assert macro["precision"] == pytest.approx(
        np.mean([row["n_correct"] / row["n_predicted"] for row in class_rows])
    )
    assert weighted["recall"] == pytest.approx(weighted["n_correct"] / len(examples))
    assert macro["n_manual"] == weighted["n_manual"] == is_manual.sum()


def test_relabelling_keeps_both_labels_and_reports_first_disagreements(
    spark, tiny, tmp_path
):
    inputs = get_table_paths(tiny, "regional_articles", "manual_labels", "topics")
    articles = collect_records(
        multilingual.label_multilingual(spark, *inputs, str(tmp_path)).orderBy("row_id")
    )
    comparison_df = multilingual.report_relabelling(
        spark, f"{tmp_path}/labelled.parquet", inputs[-1], str(tmp_path)
    )
    topics = stored(tiny.folder, "topics")
    mismatch_ids = []
    for article, row in zip(
        articles, collect_records(comparison_df.orderBy("row_id")), strict=True
    ):
        scores = plain.keyword_scores(article, topics)
        confidence = max(scores) / max(sum(scores), 1)
        old = (
            (topics[scores.index(max(scores))]["label_name"], confidence)
            if confidence >= 0.3
            else ("Unclassified", 0)
        )
        new = (
            article["predicted_label_name"],
            article["prediction_confidence"],
            article["prediction_source"],
        )
        mismatch_ids += [article["row_id"]] * (old[0] != new[0])
        rank = (
            len(mismatch_ids) if old[0] != new[0] and len(mismatch_ids) <= 10 else None
        )
        assert tuple(row.values()) == (
            article["row_id"],
            *old,
            *new,
            old[0] == new[0],
            rank,
        )
    assert [
        row["row_id"] for row in read_report(spark, tmp_path, "disagreements")
    ] == mismatch_ids[:10]
    assert int(
        read_report(spark, tmp_path, "relabelling_agreement")[0]["n_mismatches"]
    ) == len(mismatch_ids)
    sources = [
        row
        for row in read_report(spark, tmp_path, "prediction_sources")
        if row["threshold_pct"] == "50"
    ]
    totals = {
        row["prediction_source"]: int(row["n_articles"])
        for row in sources
        if row["topic_scope"] == "all"
    }
    assert totals == Counter(row["prediction_source"] for row in articles) | Counter(
        all=len(articles)
    )


def test_manual_labels_require_text_and_label_columns(spark, tiny, tmp_path):
    with pytest.raises(InvalidInputError, match="text.*label"):
        multilingual.label_multilingual(
            spark,
            *get_table_paths(tiny, "regional_articles", "reviews", "topics"),
            str(tmp_path),
        )


def test_cross_validation_matches_reference_models_and_is_logged(spark, tiny, tmp_path):
    inputs = get_table_paths(tiny, "regional_articles", "manual_labels", "topics")
    *folds, mean, stddev = collect_records(
        multilingual.cross_validate_classifier(spark, *inputs, str(tmp_path))
    )
    examples = sorted(
        plain.training_union(tiny.folder),
        key=lambda row: (row["origin"] != "manual", row["example_id"]),
    )
    splits_by_label = [
        np.array_split([row for row in examples if row["label"] == label], 5)
        for label in range(6)
    ]
    for index, fold in enumerate(folds):
        held_out = [row for splits in splits_by_label for row in splits[index]]
        reference = ExactClassifier([row for row in examples if row not in held_out])
        assert fold["n_test"] == len(held_out)
        assert fold["accuracy"] == pytest.approx(
            accuracy(reference, held_out), abs=1.5 / len(held_out)
        )
    assert mean["f1_weighted"] == pytest.approx(
        statistics.mean(fold["f1_weighted"] for fold in folds)
    )
    assert stddev["accuracy"] == pytest.approx(
        np.std([fold["accuracy"] for fold in folds])
    )
    (log_entry,) = collect_records(read_table(spark, f"{tmp_path}/run_log.csv"))
    assert (
        None not in log_entry.values()
        and float(log_entry["cv_precision_std"]) == stddev["precision_weighted"]
    )


def test_keyword_threshold_sweep_matches_reference_models(spark, tiny):
    for row in collect_records(queries.keyword_threshold_sweep(spark, tiny.folder)):
        examples = plain.training_union(tiny.folder, row["threshold_pct"])
        manual = [example for example in examples if example["origin"] == "manual"]
        reference = ExactClassifier(examples)
        assert (row["n_manual"], row["n_keyword"]) == (
            len(manual),
            len(examples) - len(manual),
        )
        assert row["train_accuracy"] == pytest.approx(
            accuracy(reference, examples), abs=1.5 / len(examples)
        )
        assert row["manual_agreement"] == pytest.approx(
            accuracy(reference, manual), abs=1.5 / len(manual)
        )


def test_retraining_resumes_after_failure_and_matches_reference_models(
    spark, tiny, tmp_path, monkeypatch
):
    run_cycle = retraining._run_cycle
    started_cycles = []

    def fail_once_in_cycle_two(inputs, base_examples, reviews, cycle, output_dir):
        started_cycles.append(cycle)
        if cycle == 2 and started_cycles.count(2) == 1:
            raise Stop
        run_cycle(inputs, base_examples, reviews, cycle, output_dir)

    monkeypatch.setattr(retraining, "_run_cycle", fail_once_in_cycle_two)
    inputs = get_table_paths(
        tiny, "regional_articles", "manual_labels", "reviews", "topics"
    )
    with pytest.raises(Stop):
        retraining.retrain_on_reviews(spark, *inputs, str(tmp_path))
    cycles = collect_records(
        retraining.retrain_on_reviews(spark, *inputs, str(tmp_path)).orderBy(
            "review_round"
        )
    )
    assert sorted(started_cycles) == [0, 1, 2, 2, 3]

    base_examples = plain.training_union(tiny.folder)
    texts = list(load_corpus_texts(tiny.folder).values())
    prev_labels = None
    for cycle_index, cycle in enumerate(cycles):
        reviewed = [
            {
                "text": plain.normalize(plain.article_text(row), row["language_code"]),
                "label": typed(row["manual_label"]),
            }
            for row in stored(tiny.folder, "reviews")
            if row["review_round"] <= cycle_index
            and typed(row["manual_label"]) is not None
        ]
        expected_probs = ExactClassifier(base_examples + reviewed).probabilities(texts)
        assert (cycle["n_reviewed"], cycle["n_examples"]) == (
            len(reviewed),
            len(base_examples + reviewed),
        )
        assert cycle["mean_confidence"] == pytest.approx(
            expected_probs.max(axis=1).mean(), abs=0.002
        )
        assert cycle["n_doubtful"] == pytest.approx(
            (expected_probs.max(axis=1) < 0.5).sum(), abs=3
        )
        labels = expected_probs.argmax(axis=1)
        assert cycle["n_changed"] == (
            None
            if prev_labels is None
            else pytest.approx((labels != prev_labels).sum(), abs=3)
        )
        assert (
            read_table(
                spark, f"{tmp_path}/cycle-{cycle_index}/review_queue.csv"
            ).count()
            == 100
        )
        prev_labels = labels

    late_df = table(
        spark,
        "review_id bigint, review_round int, title string, manual_label string",
        (-1, 3, "late", "2"),
    )
    inputs[2] = f"{tmp_path}/more-reviews"
    write_table(
        tiny.table("reviews").unionByName(late_df, allowMissingColumns=True), inputs[2]
    )
    rerun_counts = collect_tuples(
        retraining.retrain_on_reviews(spark, *inputs, str(tmp_path)), "n_reviewed"
    )
    assert started_cycles[5:] == [3] and rerun_counts == [
        (cycle["n_reviewed"] + (cycle is cycles[3]),) for cycle in cycles
    ]


def test_english_labelling_trains_on_reviews_and_confident_keywords(
    spark, tiny, tmp_path
):
    inputs = get_table_paths(tiny, "world_articles", "topics", "languages")
    labelled_df = label_english(spark, *inputs, str(tmp_path), tiny.path("reviews"))
    rows = collect_records(labelled_df)
    examples = [
        {"text": plain.article_text(row), "label": row["keyword_label_id"]}
        for row in rows
        if row["keyword_confidence"] >= 0.6
    ]
    for review in stored(tiny.folder, "reviews"):
        if review["shown_label"] in range(6):
            correction = typed(review["corrected_topic"])
            examples.append(
                {
                    "text": review["title"] or "",
                    "label": (
                        review["shown_label"] if correction is None else correction
                    ),
                }
            )
    reference = ExactClassifier(examples, tiny.languages().stop_words["en"])
    predictions = collect_tuples(
        labelled_df, "row_id", "ml_predicted_label_id", "ml_prediction_confidence"
    )
    assert_near_optimum(
        reference, {row["row_id"]: plain.article_text(row) for row in rows}, predictions
    )
    assert all(
        (row["labels_match"] is None) == (row["keyword_label_name"] == "Unclassified")
        for row in rows
    )
    assert len(read_report(spark, tmp_path, "cross_validation")) == 7
    mismatch_ids = sorted(row["row_id"] for row in rows if row["labels_match"] is False)
    assert [
        row["row_id"] for row in read_report(spark, tmp_path, "disagreements")
    ] == mismatch_ids[:5]


@pytest.mark.parametrize("reviews", ["absent", "manual_labels"])
def test_english_labelling_returns_keyword_labels_without_reviews(
    spark, tiny, tmp_path, reviews
):
    labelled_df = label_english(
        spark,
        *get_table_paths(tiny, "world_articles", "topics", "languages"),
        str(tmp_path),
        tiny.path(reviews),
    )
    assert labelled_df.columns[-1] == "keyword_hits"
    assert {path.name for path in tmp_path.iterdir()} == {
        "keyword_labelled.parquet",
        "reports",
    }
