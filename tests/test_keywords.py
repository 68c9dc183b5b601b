import pytest
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.operators import keywords
from newsloom.sources.lookups import Taxonomy
from newsloom.sources.schemas import SCHEMAS
from tests.helpers import apply_column_function, table, collect_tuples


def articles(spark, *rows):
    return table(
        spark,
        "row_id int, title string, language string",
        *[(index, *row) for index, row in enumerate(rows)],
    )


def scores(df):
    return [
        topic_scores
        for _, topic_scores in collect_tuples(df, "row_id", keywords.SCORES_COL)
    ]


def test_scores_count_each_listed_keyword_by_substring_match(spark, taxonomy):
    df = articles(
        spark,
        ("OIL oil soil, opec", "en"),
        ("Party clinic", None),
        (None, "en"),
        ("x" * 50_000 + "army", "xx"),
    )
    assert scores(keywords.keyword_scores(df, taxonomy)) == [
        [0, 1, 0, 0, 0, 0],
        [0, 0, 0, 2, 1, 1],
        [0, 0, 0, 0, 0, 0],
        [0, 0, 1, 0, 0, 0],
    ]


def test_english_fallback_applies_per_topic(spark, taxonomy):
    df = articles(spark, ("MARCHÉ petrole oil army", "fr"))
    assert scores(keywords.keyword_scores(df, taxonomy)) == [[1, 0, 1, 0, 0, 0]]


def test_whole_words_option_ignores_substring_matches(spark, taxonomy):
    df = articles(spark, ("party, soil and oil_", "en"))
    assert scores(keywords.keyword_scores(df, taxonomy, whole_words=True)) == [
        [0, 0, 0, 0, 1, 0]
    ]


def test_label_requires_minimum_share_of_keyword_hits(spark, taxonomy):
    df = articles(
        spark,
        ("party", "fr"),
        ("interest\xa0\nrate", "en"),
        ("bank oil army school", "en"),
        ("", "en"),
    )
    labelled_df = keywords.label_by_english_keywords(df, taxonomy).drop(
        "title", "language"
    )
    assert collect_tuples(labelled_df) == [
        (0, 4, "Politics", 0.5, 1),
        (1, 0, "Economy", 1.0, 1),
        (2, None, "Unclassified", 0.0, 0),
        (3, None, "Unclassified", 0.0, 0),
    ]


def test_keyword_fallback_overrides_only_low_confidence_predictions(spark, taxonomy):
    df = table(
        spark,
        "row_id int, title string, model_confidence double",
        *[
            (0, "oil", 0.5),
            (1, "nothing", 0.49),
            (2, "oil", 0.49),
            (3, "oil army bank", 0.49),
        ],
    )
    predictions_df = keywords.keyword_fallback(
        keywords.keyword_scores(df, taxonomy).withColumn("model_label_id", F.lit(9)),
        taxonomy,
    )
    assert collect_tuples(
        predictions_df,
        "row_id",
        "predicted_label_name",
        "prediction_confidence",
        "prediction_source",
    ) == [
        (0, None, 0.5, "ml_model"),
        (1, None, 0.49, "ml_model"),
        (2, "Energy", pytest.approx(1 / 1.000001, abs=1e-12), "keyword_fallback"),
        (3, "Economy", pytest.approx(1 / 3.000001, abs=1e-12), "keyword_fallback"),
    ]


def test_taxonomy_tolerates_non_contiguous_labels_and_invalid_entries(spark):
    entries = [None, ("en", None), ("en", ""), (None, "oil"), ("en", "army")]
    sparse_taxonomy = Taxonomy.from_table(
        table(spark, SCHEMAS["topics"], (7, "Seven", entries), (2, "Two", []))
    )
    labelled_df = keywords.label_by_own_keywords(
        articles(spark, ("oil army", None), ("oil", None)), sparse_taxonomy
    )
    assert collect_tuples(
        labelled_df, "row_id", "predicted_label_id", "keyword_hits"
    ) == [(0, 7, 1), (1, None, 0)]
    assert apply_column_function(spark, sparse_taxonomy.label_of, ["Seven", "Six"]) == [
        7,
        None,
    ]


def test_empty_taxonomy_leaves_articles_unclassified(spark):
    labelled_df = keywords.label_by_own_keywords(
        articles(spark, ("oil", "en")), Taxonomy({})
    )
    assert collect_tuples(labelled_df, "predicted_label_name") == [("Unclassified",)]


def test_rejects_oversized_lexicon(tiny, monkeypatch):
    monkeypatch.setattr("newsloom.sources.lookups.MAX_WORD_LIST_BYTES", 1000)
    with pytest.raises(InvalidInputError, match="topics is larger"):
        tiny.taxonomy()
