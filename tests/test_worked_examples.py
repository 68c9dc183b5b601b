"""Test reports on a small synthetic dataset against hand-calculated expected values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import StructType

from newsloom.queries import all_queries
from newsloom.sources.schemas import SCHEMAS
from tests.helpers import table, collect_tuples

COLLECTED_AT = datetime(2024, 6, 1, tzinfo=UTC)
TOPICS = [
    (
        0,
        "Economy",
        [{"lang": "en", "keyword": "bank"}, {"lang": "en", "keyword": "loan"}],
    ),
    (1, "Energy", [{"lang": "en", "keyword": "oil"}, {"lang": "fr", "keyword": "gaz"}]),
]
# Each entry lists the table's populated columns, followed by its rows.
TABLES = {
    "topics": ("label label_name keywords", *TOPICS),
    "regional_articles": (
        "row_id source country topic year month title url domain language",
        (1, "search", "A", "t", 2020, 1, "bank", "u1", "a.example", "en"),
        (2, "search", "A", "t", 2020, 1, "oil", "u1", "a.example", "en"),
        (3, "search", "A", "t", 2020, 2, "gaz", "u2", "a.example", "fr"),
        (4, "search", "A", "t", 2022, 2, "bank", "u3", "a.example", "en"),
        (5, "search", "B", "t", None, None, "weather", None, "b.example", "sw"),
        (6, "wire", "B", None, None, None, None, "u1", None, None),
    ),
    "world_articles": (
        "row_id source language title description published year collected_at label",
        (1, "x", "en", "bank loan oil", "www.a.example", None, 2019, None, 0),
        (2, "x", "en", "bank oil", None, "2021-03-04", None, None, 0),
        (3, "y", "en", "oil", "last year", "soon", None, COLLECTED_AT, 1),
        (4, "z", "EN", "rain", "abc", None, None, COLLECTED_AT, 1),
    ),
    "past_link_checks": ("url ok", ("u1", "no"), ("u1", "Yes"), ("u2", "1.0")),
    "collector_settings": (
        "kind name value",
        *[
            ("default_year", "x", "2001"),
            ("default_year", "y", "20x1"),
            ("country", "A", None),
            ("topic", "t", None),
        ],
    ),
    "search_responses": (
        "response_id country topic month_start status body",
        *[(1, "A", "t", date(2025, 8, 1), 429, None)] * 2,
        (2, "A", "t", date(2025, 9, 1), None, None),
        (3, "A", "t", date(2025, 9, 1), 200, '{"articles": []}'),
        (4, "A", "t", date(2025, 10, 1), 200, '{"articles": [{}]}'),
    ),
    "manual_labels": ("line_id text label", (1, "a", 0), (2, "bé b", 0), (3, "c", 9)),
    "model_outputs": (
        "row_id probs logits",
        (1, [0.9, 0.1, 0, 0, 0, 0], [0, -999, -999, -999, -999, -999]),
        (2, [0.4, 0.6, 0, 0, 0, 0], [-999, 0, 0, -999, -999, -999]),
        (3, [0.4, 0.6, 0, 0, 0, 0], [-999, 0, 0, 0, 0, -999]),
        (4, [0.2, 0.8, 0, 0, 0, 0], [0, 0, 0, 0, 0, -999]),
    ),
}
EXPECTED = {
    # Article 4 has a duplicate title, 5 is imputed with its source's median year, and 6 has neither title nor year.
    "topic_trends": [
        ("regional", 2020, "Economy", 1, 4, 0.25),
        ("regional", 2020, "Energy", 2, 4, 0.5),
        ("regional", 2020, "Unclassified", 1, 4, 0.25),
        ("world", 2019, "Economy", 1, 1, 1),
        ("world", 2021, "Economy", 1, 1, 1),
        ("world", 2023, "Energy", 1, 1, 1),
        ("world", 2024, "Unclassified", 1, 1, 1),
    ],
    "compare_corpora": [
        ("language", "EN", 0, 0, 1, 25),
        ("language", "en", 3, 60, 3, 75),
        ("language", "fr", 1, 20, 0, 0),
        ("language", "sw", 1, 20, 0, 0),
        ("source", "search", 5, 500 / 6, 0, 0),
        ("source", "wire", 1, 100 / 6, 0, 0),
        *[
            ("source", name, 0, 0, n, 25 * n)
            for name, n in (("x", 2), ("y", 1), ("z", 1))
        ],
        *[
            ("topic", name, 2, 100 / 3, n, 25 * n)
            for name, n in (("Economy", 2), ("Energy", 1), ("Unclassified", 1))
        ],
        ("year", "2019", 0, 0, 1, 25),
        ("year", "2020", 4, 80, 0, 0),
        ("year", "2021", 0, 0, 1, 25),
        ("year", "2022", 1, 20, 0, 0),
        ("year", "2023", 0, 0, 1, 25),
        ("year", "2024", 0, 0, 1, 25),
    ],
    "corpus_summary": [
        ("regional", 6, 2020, 2022, 500 / 6, 2, 3, 2),
        ("world", 4, 2019, 2024, 100, 3, 2, 2),
    ],
    "yearly_coverage": [(1, 1, 2, 2, 2, 1, 3, 0), (3, 1, 2, 2, 2, 1, 3, 0)],
    "monthly_quota_audit": [(3, 4 / 3, 2, 1, ["A|t|2020|1|2"])],
    "reachability_by_domain": [
        ("a.example", 4, 3, 2, 1, 1, 50),
        ("b.example", 1, 0, 0, 0, 1, 0),
    ],
    "year_evidence_by_source": [
        ("regional", "search", 5, 4, 0, 0, 5, 0),
        ("regional", "wire", 1, 0, 0, 0, 0, 0),
        ("world", "x", 2, 1, 1, 0, 2, 0),
        ("world", "y", 1, 0, 0, 1, 1, 1),
        ("world", "z", 1, 0, 0, 0, 1, 1),
    ],
    "fill_default_years": [
        (1, "x", 2019, False),
        (2, "x", 2001, True),
        (3, "y", None, False),
        (4, "z", None, False),
    ],
    "language_profile": [
        (6, ["en", "fr", "sw"], [3, 1, 1], 50, "multilingual", ["sw"])
    ],
    # The three classified headlines have confidences of 2/3, 1/2 and 1.
    "keyword_summary": [(4, 3, 1, 75, 13 / 18, 2, 1, 0)],
    "training_mix": [
        ("all", "0", 4, 400 / 6, 0.75),
        ("all", "1", 2, 200 / 6, 1.5),
        ("all", "all", 6, 100, None),
        ("keyword", "0", 2, 200 / 6, None),
        ("keyword", "1", 2, 200 / 6, None),
        ("keyword", "all", 4, 400 / 6, None),
        ("manual", "0", 2, 200 / 6, None),
        ("manual", "all", 2, 200 / 6, None),
    ],
    "training_input_check": [
        *[
            (name, False, 0, False, None, None, None, None)
            for name in ("combined_text", "content")
        ],
        ("description", True, 3, True, 0.25, False, 6.25, 6),
        *[
            (name, False, 0, False, None, None, None, None)
            for name in ("processed_text", "text")
        ],
        ("title", True, 4, False, 0, False, 7, 6),
    ],
    # The logits give confidences of 1, 1/2, 1/4 and 1/5; the first and third predictions are correct.
    "confidence_by_correctness": [
        ("all", 4, 0.4875, 0.375),
        ("correct", 2, 0.625, 0.625),
        ("wrong", 2, 0.35, 0.35),
    ],
    "clean_articles": [
        (1, "search", "A", "bank", "u1", None, 4),
        (2, "search", "A", "oil", "u1", None, 3),
        (3, "search", "A", "gaz", "u2", None, 3),
        (5, "search", "B", "weather", None, None, 7),
    ],
    "distinct_urls": [("", 5, 1), ("u1", 1, 3), ("u2", 3, 1), ("u3", 4, 1)],
    "dropped_articles": [
        (3, "gaz", None, "u2", "broken"),
        (4, "bank", None, "u3", "unchecked"),
        (5, "weather", None, None, "unchecked"),
    ],
    "source_median_year": [("regional", "search", 2020), ("world", "x", 2019)],
    "topic_year_comparison": [
        *[
            ("Economy", 2019, 0, 0, 1, 1),
            ("Economy", 2020, 1, 0.25, 0, 0),
            ("Economy", 2021, 0, 0, 1, 1),
        ],
        *[("Energy", 2020, 2, 0.5, 0, 0), ("Energy", 2023, 0, 0, 1, 1)],
        *[("Unclassified", 2020, 1, 0.25, 0, 0), ("Unclassified", 2024, 0, 0, 1, 1)],
    ],
    "search_topic_distribution": [("t", 5, 100)],
    "top_languages": [("en", 3, 1), ("fr", 1, 2), ("sw", 1, 3)],
    "text_length_stats": [(0, 2, 2.5, 2.5)],
    # The probabilities predict 0, 1, 1 and 1 with confidences of 0.9, 0.6, 0.6 and 0.8.
    "confidence_summary": [
        ("0", 1, 25, 0.9, 0.9, None, 0.9, 0.9),
        ("1", 3, 75, 2 / 3, 0.6, (1 / 75) ** 0.5, 0.6, 0.8),
        ("all", 4, 100, 0.725, 0.7, 0.15, 0.6, 0.9),
    ],
    "confidence_by_topic": [
        ("Economy", 1, 0.9, None, 1),
        ("Energy", 3, 2 / 3, (1 / 75) ** 0.5, 2),
    ],
    "threshold_curve": [
        (step, step / 20, n, 25 * n)
        for step, n in enumerate([4] * 13 + [2] * 4 + [1, 1, 0, 0])
    ],
    # The keyword labels are 0, 0 (by tie-break), 1 and null.
    "align_labellings": [
        (1, 0, 0.9, 0, 2 / 3, True),
        (2, 1, 0.6, 0, 0.5, False),
        (3, 1, 0.6, 1, 1, True),
        (4, 1, 0.8, None, 0, False),
    ],
    "disputed_articles": [(2, "bank oil", None, 1, 0.6, 0, 0.5)],
    "label_agreement": [
        ("keyword_all", 4, 2, 2, 0.5),
        ("keyword_classified", 3, 2, 1, 2 / 3),
        ("stored_label", 4, 3, 1, 0.75),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    for name, (populated_columns, *rows) in TABLES.items():
        columns = StructType.fromDDL(SCHEMAS[name]).names
        padded_rows = [
            list(
                map(dict(zip(populated_columns.split(), row, strict=True)).get, columns)
            )
            for row in rows
        ]
        table(spark, SCHEMAS[name], *padded_rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda query_name: all_queries()[query_name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(run, name):
    assert collect_tuples(run(name)) == [
        tuple(map(pytest.approx, row)) for row in EXPECTED[name]
    ]


def test_roc_curve_groups_tied_scores_into_one_point(run):
    points = collect_tuples(run("roc_points").filter("scope IN ('0', '2')"))
    assert points[:3] == [
        ("0", 0.2, 2, 2, 1, 1),
        ("0", 0.4, 2, 1, 1, 0.5),
        ("0", 0.9, 1, 0, 0.5, 0),
    ]
    assert points[3:] == [("2", 0, 0, 4, None, 1)]


def test_ranks_correct_and_incorrect_predictions_by_descending_confidence(run):
    ranked = collect_tuples(
        run("best_and_worst_predictions"), "correct", "rank", "row_id"
    )
    assert ranked == [(False, 1, 2), (False, 2, 4), (True, 1, 1), (True, 2, 3)]
