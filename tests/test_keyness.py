import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from newsloom.errors import InvalidInputError
from newsloom.jobs.terms import compare_terms
from newsloom.models.features import CLASSIFIER_VECTORIZER
from newsloom.models.keyness import distinctive_terms
from newsloom.plans import frequent
from newsloom.sources.tables import write_table
from tests.helpers import (
    collect_records,
    read_report,
    session_settings,
    table,
    collect_tuples,
)

WORD_VECTORIZER = replace(CLASSIFIER_VECTORIZER, pairs=False)


def make_titles_df(spark, texts):
    return table(spark, "title string", *zip(texts))


def test_keyness_statistics_match_hand_computed_values(spark):
    corpora = {
        "a": make_titles_df(spark, ["oil oil oil oil", "oil war war art"]),
        "b": make_titles_df(spark, ["war war", ""]),
    }
    oil, war = collect_tuples(
        distinctive_terms(corpora, one_in=4, vectorizer=WORD_VECTORIZER)
    )
    assert oil[:5] == ("oil", 5, 0, 625_000, 0) and war[:5] == (
        "war",
        2,
        2,
        250_000,
        1_000_000,
    )
    assert oil[5:] == pytest.approx(
        (math.log(55 / 7), math.log(55 / 7) / math.sqrt(24 / 11))
    )
    assert war[5:] == pytest.approx(
        (math.log(1 / 13), math.log(1 / 13) / math.sqrt(0.8))
    )


def test_lossy_summary_retains_all_frequent_terms_and_final_counts_are_exact(spark):
    rng = np.random.default_rng(0)
    texts = [
        [" ".join(f"w{word}" for word in rng.zipf(1.3, 20) + shift) for _ in range(300)]
        for shift in (0, 3)
    ]
    counts_a, counts_b = (Counter(" ".join(titles).split()) for titles in texts)
    counts = [(term, counts_a[term], counts_b[term]) for term in counts_a | counts_b]
    corpora = {name: make_titles_df(spark, titles) for name, titles in zip("ab", texts)}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        summary = frequent.possibly_common(corpora["a"], WORD_VECTORIZER.tally, 100)
        actual = collect_tuples(
            distinctive_terms(corpora, 100, WORD_VECTORIZER), "term", "n_a", "n_b"
        )
    assert summary.error > 0 and len(summary.terms) < len(counts_a) / 20
    assert actual == sorted(row for row in counts if 100 * max(row[1:]) >= 300 * 20)


def test_empty_corpus_has_null_rates(spark):
    empty_df = make_titles_df(spark, [])
    non_empty_df = make_titles_df(spark, ["oil"])
    (row,) = collect_records(distinctive_terms({"a": empty_df, "b": non_empty_df}))
    assert (row["term"], row["a_per_million"], row["b_per_million"]) == (
        "oil",
        None,
        1e6,
    )
    assert distinctive_terms({"a": empty_df, "b": empty_df}).isEmpty()
    with pytest.raises(InvalidInputError, match="two corpora"):
        distinctive_terms({"a": non_empty_df})


def test_compare_terms_reports_distinctive_terms_per_corpus(spark, tmp_path):
    write_table(
        make_titles_df(spark, ["Maize", "maize", "Port", "news", None]),
        f"{tmp_path}/regional",
    )
    write_table(
        make_titles_df(spark, ["Summit", "summit", "summit", "news"]),
        f"{tmp_path}/world",
    )
    compare_terms(spark, f"{tmp_path}/regional", f"{tmp_path}/world", str(tmp_path))
    assert [
        row["term"] for row in read_report(spark, tmp_path, "typical_of_regional")
    ] == ["maize", "port"]
    assert [
        row["term"] for row in read_report(spark, tmp_path, "typical_of_world")
    ] == ["summit"]
