import logging
from collections import Counter

import numpy as np
import pytest

from newsloom.errors import InvalidInputError
from newsloom.jobs.terms import shortlist_terms
from newsloom.models import features
from newsloom.models.features import Vectorizer
from newsloom.plans import frequent
from newsloom.queries import classification as queries
from newsloom.queries import sql
from tests.helpers import collect_records, run_sql, session_settings, table

WORD_VECTORIZER = Vectorizer(max_features=20, max_df=0.8)


def make_skewed_texts(seed, n_texts=1_000):
    return [
        " ".join(f"w{word_id}" for word_id in word_ids)
        for word_ids in np.random.default_rng(seed).zipf(1.3, (n_texts, 20))
    ]


def make_texts_df(spark, texts):
    return table(spark, "text string", *zip(texts))


def fit_vocabulary_brute_force(texts, vectorizer):
    term_counts = Counter(word for text in texts for word in text.split())
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    eligible_terms = [
        word
        for word in doc_freq
        if vectorizer.min_df <= doc_freq[word] <= vectorizer.max_df * len(texts)
    ]
    top_terms = sorted(eligible_terms, key=lambda word: (-term_counts[word], word))[
        : vectorizer.max_features
    ]
    return [(word, doc_freq[word]) for word in top_terms]


def fit_document_frequencies(spark, texts, vectorizer=WORD_VECTORIZER):
    vocabulary = vectorizer.fit(make_texts_df(spark, texts), "text")
    return list(zip(vocabulary.terms, vocabulary.df, strict=True))


def test_merged_summaries_bound_all_counts_regardless_of_input_order(spark):
    partitions = [
        make_skewed_texts(0),
        sorted(make_skewed_texts(1), key=len),
        ["late " * 30] * 3,
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        first_df, second_df, third_df = (
            frequent.summarise(make_texts_df(spark, texts), WORD_VECTORIZER.tally, 300)
            for texts in partitions
        )
        top_k = frequent.leaders(
            frequent.merge_summaries(third_df.union(first_df).union(second_df)), 10_000
        )
    exact_counts = Counter(
        word for texts in partitions for text in texts for word in text.split()
    )
    bounds_by_term = {
        row["term"]: (row["occurrences"], row["at_most"])
        for row in top_k.terms.to_pylist()
    }
    assert (
        top_k.n_total == exact_counts.total()
        and 0 < top_k.error <= exact_counts.total() / 300
    )
    assert len(bounds_by_term) < len(exact_counts) / 10
    for word, count in exact_counts.items():
        lower_bound, upper_bound = bounds_by_term.get(word, (0, top_k.error))
        assert lower_bound <= count <= upper_bound <= lower_bound + top_k.error


@pytest.mark.parametrize("resolution", [None, 5_000])
def test_task_over_term_limit_flushes_counts_and_preserves_error_bounds(
    spark, monkeypatch, resolution
):
    texts = make_skewed_texts(3)
    merge_summaries = frequent.merge_summaries
    monkeypatch.setattr(frequent, "_MAX_HELD_TERMS", 300)
    monkeypatch.setattr(frequent, "merge_summaries", lambda df: df)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        partial_counts_df = frequent.summarise(
            make_texts_df(spark, texts).coalesce(1), WORD_VECTORIZER.tally, resolution
        )
        assert partial_counts_df.filter("term = 'w1'").count() > 5
        top_k = frequent.leaders(merge_summaries(partial_counts_df), 10_000)
    exact_counts = Counter(word for text in texts for word in text.split())
    bounds_by_term = {
        row["term"]: (row["occurrences"], row["at_most"])
        for row in top_k.terms.to_pylist()
    }
    assert (top_k.n_total, top_k.error) == (20_000, 4 if resolution else 0)
    for word, count in exact_counts.items():
        lower_bound, upper_bound = bounds_by_term.get(word, (0, top_k.error))
        assert lower_bound <= count <= upper_bound <= lower_bound + top_k.error


def test_vocabulary_fit_succeeds_on_first_attempt_for_typical_text(
    spark, caplog, monkeypatch
):
    recount, recount_sizes = Vectorizer.recount, []
    monkeypatch.setattr(
        Vectorizer,
        "recount",
        lambda *args: recount_sizes.append(len(args[2])) or recount(*args),
    )
    texts = make_skewed_texts(2, 2_000)
    with caplog.at_level(logging.INFO, "newsloom"):
        assert fit_document_frequencies(spark, texts) == fit_vocabulary_brute_force(
            texts, WORD_VECTORIZER
        )
    assert recount_sizes == [40] and "widening" not in caplog.text


@pytest.mark.parametrize("attempts", [((1, 2), (10**6, 2)), ((1, 2), (2, 2))])
def test_candidate_search_widens_when_counts_tie_within_error_bound(
    spark, caplog, monkeypatch, attempts
):
    monkeypatch.setattr(features, "_ATTEMPTS", attempts)
    texts = [
        f"all w{i % 400} w{(7 * i + 1) % 400} {'often' * (i % 3 == 0)}"
        for i in range(1_200)
    ]
    with caplog.at_level(logging.INFO, "newsloom"):
        assert fit_document_frequencies(spark, texts) == fit_vocabulary_brute_force(
            texts, WORD_VECTORIZER
        )
    assert "widening" in caplog.text


def test_near_ties_are_recounted_without_increasing_resolution(
    spark, caplog, monkeypatch
):
    summarise, resolutions = frequent.summarise, set()
    monkeypatch.setattr(
        frequent,
        "summarise",
        lambda *args: resolutions.add(args[2]) or summarise(*args),
    )
    texts = [f"w{i // 20} " * 20 for i in range(2_000)]
    with caplog.at_level(logging.INFO, "newsloom"):
        assert fit_document_frequencies(spark, texts) == fit_vocabulary_brute_force(
            texts, WORD_VECTORIZER
        )
    assert "widening" in caplog.text and resolutions == {1_000}


def test_ineligible_frequent_terms_do_not_displace_eligible_terms(spark):
    texts = [
        " ".join([f"only{i}"] * 50 + ["everywhere", f"pair{i // 2}"])
        for i in range(100)
    ]
    vectorizer = Vectorizer(max_features=2, max_df=0.8)
    assert fit_document_frequencies(spark, texts, vectorizer) == [
        ("pair0", 2),
        ("pair1", 2),
    ]
    assert (
        fit_document_frequencies(spark, [])
        == fit_document_frequencies(spark, ["", "x"])
        == []
    )
    with pytest.raises(InvalidInputError):
        frequent.summarise(make_texts_df(spark, texts), WORD_VECTORIZER.tally, 0)


def assert_within_bounds(shortlist, data_dir, n_terms, resolution):
    totals = run_sql(data_dir, sql.load_statement("exact_term_totals")).to_pylist()
    for scope in ("regional", "world", "all"):
        exact_counts = Counter(
            {row["term"]: row["n"] for row in totals if row["scope"] == scope}
        )
        rows = sorted(
            (row for row in shortlist if row["scope"] == scope),
            key=lambda row: row["rank"],
        )
        n_total = exact_counts.total()
        max_error = exact_counts.total() / resolution
        assert [row["rank"] for row in rows] == list(
            range(1, min(n_terms, len(exact_counts)) + 1)
        )
        assert rows == sorted(rows, key=lambda row: (-row["approx_count"], row["term"]))
        for row in rows:
            assert (
                row["n_total"] == n_total
                and 0
                <= exact_counts.pop(row["term"]) - row["approx_count"]
                <= max_error
            )
        assert (
            max(exact_counts.values(), default=0)
            <= rows[-1]["approx_count"] + max_error
        )


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    assert_within_bounds(
        collect_records(queries.approx_frequent_terms(spark, data_dir)),
        data_dir,
        10_000,
        500_000,
    )


def test_low_resolution_shortlist_returns_n_terms_within_error_bounds(
    spark, small, tmp_path
):
    corpus_paths = small.path("regional_articles"), small.path("world_articles")
    shortlist = collect_records(
        shortlist_terms(
            spark, *corpus_paths, str(tmp_path), n_terms=500, resolution=1_000
        )
    )
    assert min(row["max_error"] for row in shortlist) > 0
    assert_within_bounds(shortlist, small.folder, 500, 1_000)
