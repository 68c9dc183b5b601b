import math

import numpy as np
import pytest

from newsloom.operators import confidence, evaluation
from newsloom.queries import sql
from newsloom.queries.confidence import approx_confidence_quantiles
from tests.helpers import run_sql, table, collect_tuples

# A worked example: counts of true classes (rows) by predicted classes (columns).
CONFUSION_MATRIX = np.array(
    [
        [503, 27, 6, 9, 13, 35],
        [24, 598, 3, 43, 50, 32],
        [4, 19, 228, 7, 5, 15],
        [19, 44, 9, 423, 45, 16],
        [17, 34, 4, 58, 601, 7],
        [33, 40, 10, 24, 8, 327],
    ]
)


def make_predictions_df(spark, *confidences):
    return table(
        spark,
        "row_id int, prediction int, confidence double",
        *[(index, 0, value) for index, value in enumerate(confidences)],
    )


def test_metrics_match_known_confusion_matrix(spark):
    predictions_df = table(
        spark,
        "label int, prediction int",
        *[cell for cell in np.ndindex(6, 6) for _ in range(CONFUSION_MATRIX[cell])],
    )
    expected = (3340, 0.802395, 0.802765, 0.802395, 0.802465)
    assert tuple(evaluation.weighted_metrics(predictions_df).first()) == pytest.approx(
        expected, abs=1e-6
    )
    rates = np.array(
        collect_tuples(
            evaluation.confusion_rates(evaluation.confusion_matrix(predictions_df))
        )
    )[:, 1:]
    assert rates == pytest.approx(
        CONFUSION_MATRIX / CONFUSION_MATRIX.sum(axis=1, keepdims=True)
    )


def test_macro_average_includes_predicted_class_with_zero_support(spark):
    actual = collect_tuples(
        evaluation.class_report(
            table(spark, "label int, prediction int", (0, 0), (0, 3))
        )
    )
    assert actual == [
        ("0", 1.0, 0.5, 2 / 3, 2, None),
        ("3", 0.0, 0.0, 0.0, 0, None),
        ("macro", 0.5, 0.25, 1 / 3, 2, 0.5),
        ("weighted", 1.0, 0.5, 2 / 3, 2, 0.5),
    ]


def test_only_complete_finite_vectors_are_decoded(spark):
    invalid_scores = [
        None,
        [],
        [1.0] * 3,
        *[[1.0, value] for value in (None, math.nan, math.inf, -math.inf)],
    ]
    scores_df = table(
        spark,
        "scores array<float>",
        *[(scores,) for scores in (*invalid_scores, [3e38, 3e38], [-3e38, 3e38])],
    )
    decoded_df = confidence.decode_scores(scores_df, "scores", logits=True, n_classes=2)
    assert collect_tuples(decoded_df, "prediction", "confidence", "probs") == [
        (0, 0.5, [0.5, 0.5]),
        (1, 1.0, [0.0, 1.0]),
    ]


def test_roc_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=60)
    scores = rng.integers(8, size=(60, 3)) / 8
    predictions_df = table(
        spark,
        "label int, probs array<double>",
        *zip(labels.tolist(), scores.tolist(), strict=True),
    )
    is_positive = labels[:, None] == np.arange(3)

    def get_expected_auc(class_ids):
        y_score = scores[:, class_ids]
        y_true = is_positive[:, class_ids]
        return pytest.approx(
            (np.sign(y_score[y_true][:, None] - y_score[~y_true]).mean() + 1) / 2
        )

    expected = {
        "0": get_expected_auc([0]),
        "1": get_expected_auc([1]),
        "2": None,
        "micro": get_expected_auc([0, 1, 2]),
    }
    assert (
        dict(collect_tuples(evaluation.roc_auc(predictions_df, 3), "scope", "auc"))
        == expected
    )


def test_confidence_bands_and_crosstab_bin_boundary_values_differently(spark):
    boundary_df = make_predictions_df(spark, 0.0, 0.4, 0.6, 0.8, 1.5)
    assert dict(
        collect_tuples(confidence.confidence_bands(boundary_df), "band", "n")
    ) == {
        "low": 1,
        "medium": 1,
        "high": 2,
        "very_high": 1,
    }
    assert collect_tuples(confidence.topic_band_crosstab(boundary_df)) == [
        (0, 1, 1, 1, 0)
    ]


def test_histogram_range_expands_when_all_values_are_equal(spark):
    assert collect_tuples(
        confidence.confidence_histogram(make_predictions_df(spark, 0.5, 0.5), 2)
    ) == [
        (0, 0.0, 0.5, 0),
        (1, 0.5, 1.0, 2),
    ]


def test_box_plot_whiskers_do_not_fall_inside_interquartile_range(spark):
    assert collect_tuples(
        confidence.confidence_quartiles(make_predictions_df(spark, 0.0, 0.0, 0.0, 1.0))
    ) == [
        (0, 4, 0.0, 0.0, 0.25, 0.0, 0.25, 1),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    predictions = run_sql(
        data_dir, sql.load_statement("stored_predictions")
    ).to_pylist()
    estimates = collect_tuples(approx_confidence_quantiles(spark, data_dir))
    assert len(estimates) == 30
    for label, percentile, n, estimate in estimates:
        confidences = sorted(
            row["confidence"] for row in predictions if row["prediction"] == label
        )
        ranks = [
            rank for rank, value in enumerate(confidences, start=1) if value == estimate
        ]
        assert (
            n == len(confidences)
            and min(abs(rank - percentile * n / 100) for rank in ranks) <= n / 1000 + 1
        )
