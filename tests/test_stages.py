import json
from datetime import date

import numpy as np
import pytest
from newsloom.operators.languages import annotate_language
from newsloom.queries import classification as queries
from newsloom.sources.tables import read_table, write_table
from tests import plain
from tests.helpers import collect_records, stored, table, collect_tuples
from tests.plain import ExactClassifier
from tests.test_classifier import assert_near_optimum
from tests.test_collection import all_articles

ARTICLE_SCHEMA = "row_id int, title string, language_code string, label int"
# Synthetic headlines. The last two classes differ only in word order.
HEADLINES = {1: "Pétrole cher", 2: "army beats party", 4: "party beats army"}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (title, "fr" if label == 1 else "en", label)
        for label, title in HEADLINES.items()
        for _ in range(8)
    ]
    return table(
        spark,
        ARTICLE_SCHEMA,
        *[
            (row_id, *row)
            for row_id, row in enumerate([*rows, ("no label", None, None)])
        ]
    )


def test_new_article_labels_match_exact_reference_classifier(spark, tiny):
    known_titles = {
        None,
        *(row["title"] for row in stored(tiny.folder, "regional_articles")),
    }
    new_articles = {
        row["title"]: row
        for row in reversed(all_articles(tiny.folder))
        if row["title"] not in known_titles
    }
    texts_df = table(
        spark,
        "title string, description string",
        *[(title, new_articles[title]["description"]) for title in new_articles]
    )
    languages = dict(
        collect_tuples(
            annotate_language(texts_df, tiny.languages()), "title", "language_code"
        )
    )
    labelled_df = queries.label_new_articles(spark, tiny.folder)
    topics = stored(tiny.folder, "topics")
    assert_near_optimum(
        ExactClassifier(plain.training_union(tiny.folder)),
        {
            title: plain.normalize(plain.article_text(row), languages[title])
            for title, row in new_articles.items()
        },
        collect_tuples(labelled_df, "title", "model_label_id", "model_confidence"),
    )
    for row in collect_records(labelled_df):
        source_article = new_articles[row["title"]] | dict.fromkeys(
            ["language", "language_code"], languages[row["title"]]
        )
        assert all(
            row[name] == source_article[name]
            for name in ("source", "payload_id", "position", "year", "language_code")
        )
        scores = plain.keyword_scores(source_article, topics)
        uses_keyword_fallback = row["model_confidence"] < 0.5 and max(scores) > 0
        assert row["predicted_label_id"] == (
            np.argmax(scores) if uses_keyword_fallback else row["model_label_id"]
        )
