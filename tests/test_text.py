import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsloom.functions import text
from newsloom.functions.labels import typed_label
from newsloom.functions.urls import url_host
from newsloom.queries import languages as queries
from tests import plain
from tests.helpers import apply_column_function, stored, table, collect_tuples

# Edge cases for text handling: accents, ligatures, combining marks, unusual whitespace and an emoji.
EDGE_CASE_CHARS = "aZ9_ &;\t\n\x85\xa0\u2003\u3000ÉñßœİΣ\ufb01\xb2\xa8\u0301\u0649\u064e\u0652\u4e2d\ud55c\U0001f600"


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=40, max_size=60))
def test_normalize_text_matches_standard_library(spark, texts):
    rows = [
        (value, language)
        for value in [*texts, None]
        for language in ("en", "pt", "ar", "de", None)
    ]
    df = table(spark, "text string, language string", *rows)
    normalized_df = df.withColumn(
        "result", text.normalize_text(F.col("text"), F.col("language"))
    )
    for value, language, result in normalized_df.collect():
        assert result == plain.normalize(value, language)


def test_normalizes_all_articles(spark, data_dir):
    expected = [
        (
            row["row_id"],
            row["language"],
            plain.normalize(plain.article_text(row), row["language"]),
        )
        for row in stored(data_dir, "regional_articles")
    ]
    assert collect_tuples(queries.normalize_text(spark, data_dir)) == sorted(expected)


def test_unescapes_html_in_all_articles(spark, data_dir):
    expected = []
    for row in stored(data_dir, "world_articles"):
        texts = [row["title"], row["description"]]
        decoded = [value and html.unescape(value) for value in texts]
        expected.append((row["row_id"], *decoded, decoded != texts))
    assert collect_tuples(queries.unescape_html(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.unescape_html,
            {
                "&amp;amp;": "&amp;",
                "R&D &zzz;": "R&D &zzz;",
                "&nbsp;&copy &#x41;&#66;": "\xa0© AB",
                f"&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
                "a&#1;b&#x7f;c&#xFFFE;": "a\x01b\x7fc\ufffe",
                "&#0;&#xD800;&#x110000;&#128;&#;&#x;&notit;": "\ufffd\ufffd\ufffd€&#;&#x;¬it;",
                "": "",
                None: None,
            },
        ),
        (
            text.trim_space,
            {"\xa0 a\u2003b\n": "a\u2003b", "\u200b": "\u200b", " ": "", None: None},
        ),
        (text.has_content, {"\u3000\t": False, "": False, None: False, " . ": True}),
        (
            lambda value: text.snippet(value, 2, "..."),
            {"😀😀": "😀😀", "😀😀😀": "😀😀...", None: ""},
        ),
        (
            typed_label,
            {"3": 3, "\xa02 ": 2, "5.0": 5, "4.9": 4}
            | dict.fromkeys(["5.", "6", "03", "-1", "?", "", "\u0663", "9" * 30, None]),
        ),
        (
            url_host,
            {
                "HTTP://A.example:80/x": "a.example:80",
                "x://h?y://z": "h",
                "www.a.example": "",
                None: "",
            },
        ),
    ],
    ids=["entities", "trim", "content", "snippet", "typed label", "host"],
)
def test_column_functions_handle_edge_cases(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_combine_text_keeps_separator_unless_nulls_are_skipped(spark):
    df = table(spark, "a string, b string", ("x", None))
    combined_df = df.select(
        text.combine_text("a", "b"), text.combine_text("a", "b", skip_nulls=True)
    )
    assert tuple(combined_df.first()) == ("x ", "x")
