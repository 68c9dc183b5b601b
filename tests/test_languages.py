from collections import Counter

import numpy as np
import pytest

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.jobs import languages as jobs
from newsloom.models.language import fit_language_detector
from newsloom.operators import languages
from newsloom.queries.languages import (
    annotate_languages,
    detect_language_learned,
    language_confidence_histogram,
)
from newsloom.sources.lookups import Languages
from newsloom.sources.tables import read_table
from tests.helpers import collect_records, read_report, stored, table, collect_tuples

LANGUAGES = Languages({"en": "English", "unknown": "Unknown"})
DETECTIONS = {
    "short": ("unknown", 0.0, "Unknown"),
    "\u3000 a the b c \xa0\n": ("unknown", 0.0, "Unknown"),
    "😀" * 9: ("unknown", 0.0, "Unknown"),
    "a the b  c": ("en", 0.85, "English"),
    "news OF the day": ("en", 0.85, "English"),
    "prix de la vie": ("fr", 0.85, "FR"),
    "x de de de el los x": ("es", 0.85, "ES"),
    "The market fell\tin the": ("unknown", 0.85, "Unknown"),
    "news of the \u0645": ("ar", 0.85, "AR"),
    None: ("unknown", 0.0, "Unknown"),
}


def test_detects_language_from_marker_words_and_script(spark):
    annotated_df = languages.annotate_language(
        table(spark, "title string", *[(text,) for text in DETECTIONS]), LANGUAGES
    )
    assert {
        title: tuple(detection) for title, *detection in annotated_df.collect()
    } == DETECTIONS


def test_learned_detector_agrees_with_declared_languages(spark, data_dir):
    training_counts = Counter(
        row["language_code"] for row in stored(data_dir, "manual_labels") if row["text"]
    )
    del training_counts["unknown"], training_counts[None]
    declared = {
        row["row_id"]: row["language"] for row in stored(data_dir, "regional_articles")
    }
    detected = collect_records(detect_language_learned(spark, data_dir))
    assert len(detected) == len(declared)
    for row in detected:
        if row["too_short"]:
            assert (row["language_code"], row["language_confidence"]) == ("unknown", 0)
        else:
            assert (
                row["language_code"] in training_counts
                and 0 < row["language_confidence"] <= 1
            )
    eval_rows = [
        row
        for row in detected
        if not row["too_short"] and training_counts[declared[row["row_id"]]] >= 10
    ]
    assert sum(
        row["language_code"] == declared[row["row_id"]] for row in eval_rows
    ) > 0.95 * len(eval_rows)


def test_fit_language_detector_requires_labelled_texts(spark):
    invalid_df = table(
        spark,
        "text string, language_code string",
        ("", "en"),
        ("abc", None),
        ("abc", "unknown"),
    )
    with pytest.raises(InvalidInputError):
        fit_language_detector(invalid_df)


def test_english_filters(spark):
    declared_df = table(
        spark,
        "language string",
        *[(code,) for code in ("EN", "en-GB", "English", " en", "fr", None)],
    )
    assert collect_tuples(languages.filter_english(declared_df)) == [
        ("EN",),
        ("English",),
        ("en-GB",),
    ]
    assert collect_tuples(languages.filter_english(declared_df, "exact")) == [
        ("EN",),
        ("English",),
    ]
    detected_df = table(
        spark, "language string, language_code string", ("fr", "en"), ("en", "fr")
    )
    assert collect_tuples(languages.filter_english(detected_df, "exact")) == [
        ("fr", "en")
    ]
    assert (
        languages.filter_english(table(spark, "title string", ("x",)), "exact").count()
        == 1
    )


def test_strict_english_requires_minimum_letter_ratio_and_word_count(spark):
    texts = [
        "Oil prices rise",
        "Oil up",
        "12 34 56",
        "ab cd ef éééé",
        "ab cd ef ééééé",
        "",
    ]
    english_df = languages.strict_english(
        table(spark, "text string", *[(text,) for text in texts]), "text"
    )
    assert collect_tuples(english_df) == [
        ("Oil prices rise", 1.0, 3),
        ("ab cd ef éééé", 0.6, 3),
    ]


def test_language_stats_round_half_to_even(spark):
    rows = [("A", 0.85)] + [("B", 0.85)] + [("B", 0.0)] * 3 + [("C", 0.85)] * 795
    stats_df = languages.language_stats(
        table(spark, "language_name string, language_confidence double", *rows)
    )
    assert collect_tuples(stats_df) == [
        ("A", 1, 0.12, 0.85, 3),
        ("B", 4, 0.5, 0.212, 2),
        ("C", 795, 99.38, 0.85, 1),
    ]


def test_annotation_job_reads_first_existing_input_and_recommends_model(
    spark, tiny, tmp_path
):
    missing_path = str(tmp_path / "missing.csv")
    annotated_df = jobs.annotate_languages(
        spark,
        [missing_path, tiny.path("regional_articles")],
        tiny.path("languages"),
        str(tmp_path),
    )
    assert annotated_df.columns[:-3] == tiny.table("regional_articles").columns
    assert [
        row["recommended"] for row in read_report(spark, tmp_path, "model_coverage")
    ].count("true") == 1
    samples_df = languages.sample_by_language(annotated_df, 2, "French")
    assert collect_tuples(samples_df, "language_code", "rank") == [("fr", 1), ("fr", 2)]
    with pytest.raises(MissingInputError):
        jobs.annotate_languages(
            spark, [missing_path], tiny.path("languages"), str(tmp_path)
        )


def test_export_is_idempotent_and_partitions_are_independently_readable(
    spark, tiny, tmp_path
):
    for _ in range(2):
        exported_df = jobs.export_by_language(
            spark, tiny.path("regional_articles"), tiny.path("languages"), str(tmp_path)
        )
    french_df = read_table(spark, f"{tmp_path}/by_language.csv/code=fr")
    assert collect_tuples(french_df) == collect_tuples(
        exported_df.filter("code = 'fr'").drop("code")
    )
    assert 0 < french_df.count() == french_df.select("row_id").distinct().count()
    assert not (tmp_path / "by_language.csv/code=unknown").exists()


def test_confidence_histogram_matches_numpy_for_both_detectors(spark, tiny):
    histogram_df = language_confidence_histogram(spark, tiny.folder)
    rows = collect_tuples(
        histogram_df, "detector", "bin", "bin_low", "bin_high", "n", "mean_confidence"
    )
    for name, detect in (
        ("learned", detect_language_learned),
        ("markers", annotate_languages),
    ):
        confidences = np.array(
            collect_tuples(detect(spark, tiny.folder), "language_confidence")
        )
        counts, edges = np.histogram(confidences, 30)
        expected = np.column_stack(
            [range(30), edges[:-1], edges[1:], counts, [confidences.mean()] * 30]
        )
        assert np.allclose([row[1:] for row in rows if row[0] == name], expected)
