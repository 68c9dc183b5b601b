import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.jobs import topics as jobs
from newsloom.models.features import Vectorizer, build_term_matrix
from newsloom.models.storage import load_model, save_model
from newsloom.models.topics import TopicModel, TopicTrainer
from newsloom.operators.naming import optimal_label_assignment
from newsloom.queries import sql
from newsloom.queries import topics as queries
from newsloom.sources.tables import read_table
from tests.helpers import (
    measure_peak_memory,
    collect_records,
    read_report,
    run_sql,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def discovery(spark, small, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("topics"))
    input_paths = [
        small.path(name) for name in ("world_articles", "languages", "topics")
    ]
    return output_dir, collect_records(
        jobs.discover_topics(
            spark, *input_paths, f"{output_dir}/model.json", output_dir
        )
    )


def test_builds_bigrams_per_document_after_stop_word_removal(spark):
    texts = ["Oil, the x PRICE", "oil price e\u0301té_2", None, "price", "rare"]
    documents_df = table(spark, "row_id int, text string", *enumerate(texts)).coalesce(
        1
    )
    vocabulary = Vectorizer(
        max_features=4, max_df=0.4, min_df=1, pairs=True, stop_words=["the"]
    ).fit(documents_df, "text")
    assert list(zip(vocabulary.terms, vocabulary.df, strict=True)) == [
        ("oil", 2),
        ("oil price", 2),
        ("price té_2", 1),
        ("rare", 1),
    ]


def test_single_pass_matches_reference_variational_update(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["aa", "bb", "cc", "dd", "ee"], rng.integers(7)))
        for _ in range(30)
    ]
    documents_df = table(spark, "row_id int, text string", *enumerate(texts))
    initial, fitted = (
        TopicTrainer(n_topics=3, passes=passes).fit(documents_df, "text")
        for passes in (0, 1)
    )
    digamma = np.vectorize(
        lambda x: (math.lgamma(x + 1e-6) - math.lgamma(x - 1e-6)) / 2e-6
    )
    log_topics = digamma(initial.topic_terms) - digamma(
        initial.topic_terms.sum(axis=1, keepdims=True)
    )

    def compute_expected_counts(gamma, counts):
        joint = np.exp(digamma(gamma)[:, None] + log_topics)
        return counts * joint / joint.sum(axis=0)

    expected_topic_terms = np.full_like(log_topics, 1 / 3)
    for text in texts:
        counts, gamma = np.array(
            [text.split().count(term) for term in initial.vocabulary.terms]
        ), np.ones(3)
        for _ in range(100):
            gamma, previous_gamma = (
                1 / 3 + compute_expected_counts(gamma, counts).sum(axis=1),
                gamma,
            )
            if np.abs(gamma - previous_gamma).mean() < 1e-3:
                break
        expected_topic_terms += compute_expected_counts(gamma, counts)
    assert fitted.topic_terms == pytest.approx(expected_topic_terms, abs=1e-4)
    shuffled_df = documents_df.orderBy(F.desc("row_id")).repartition(3)
    assert (
        TopicTrainer(n_topics=3, passes=1).fit(shuffled_df, "text").topic_terms
        == fitted.topic_terms
    ).all()


def test_batch_inference_bounds_memory_and_matches_per_document_inference():
    rng = np.random.default_rng(0)
    model = TopicModel(None, rng.gamma(0.1, 100, (18, 2_000)) + 1 / 18)
    doc_ids = np.repeat(np.arange(5_000), [0, 1, 9_000, *rng.integers(80, size=4_997)])
    term_ids = rng.integers(2_000, size=len(doc_ids))
    counts = build_term_matrix(5_000, doc_ids, term_ids)
    assert measure_peak_memory(model.shares, counts) < 16 * 2**20
    topic_probs = model.shares(counts)
    for doc_id in (0, 1, 2, 3, 4_999):
        doc_terms = term_ids[doc_ids == doc_id]
        assert (
            model.shares(build_term_matrix(1, np.zeros(len(doc_terms), int), doc_terms))
            == topic_probs[doc_id]
        ).all()


def test_documents_without_terms_get_uniform_topic_distribution(spark):
    documents_df = table(spark, "text string", ("lonely",), (None,))
    assigned_df = (
        TopicTrainer(passes=1).fit(documents_df, "text").assign(documents_df, "text")
    )
    assert collect_tuples(assigned_df.drop("text")) == [([1 / 6] * 6, 0, 1 / 6)] * 2


def test_discovered_topic_purity_exceeds_majority_baseline(discovery):
    _, rows = discovery
    for row in rows:
        topic_probs = row["topic_probs"]
        assert sum(topic_probs) == pytest.approx(1) and (
            row["topic_id"],
            row["topic_conf"],
        ) == (
            np.argmax(topic_probs),
            max(topic_probs),
        )
    pair_counts = Counter(
        (row["topic_id"], row["label"]) for row in rows if row["label"] in range(6)
    )
    topic_majority_count = sum(
        max(pair_counts[topic, label] for label in range(6)) for topic in range(6)
    )
    overall_majority_count = max(
        sum(pair_counts[topic, label] for topic in range(6)) for label in range(6)
    )
    assert (topic_majority_count - overall_majority_count) / pair_counts.total() > 0.2


def test_discovery_exports_top_words_and_review_sheet(spark, small, discovery):
    output_dir, rows = discovery
    top_words = load_model(spark, TopicModel, f"{output_dir}/model.json").top_words()
    assert collect_tuples(read_table(spark, f"{output_dir}/top_words.csv")) == list(
        enumerate(top_words)
    )
    assert not set(", ".join(top_words).split(", ")) & set(
        small.languages().all_stop_words()
    )

    review_rows = collect_records(queries.topic_review_sheet(spark, small.folder))
    articles_by_row_id = {row["row_id"]: row for row in rows}
    assert sorted(review["review_id"] for review in review_rows) == list(range(1, 201))
    for review in review_rows:
        article = articles_by_row_id.pop(review["row_id"])
        assert (review["title"], review["topic_conf"]) == (
            article["title"] or "",
            article["topic_conf"],
        )
        assert (review["top_words_for_topic"], review["corrected_topic"]) == (
            top_words[article["topic_id"]],
            "",
        )
    assert read_table(spark, f"{output_dir}/review_sheet.csv").count() == 200
    assert len(read_report(spark, output_dir, "confidence_extremes")) == 20


def test_top_words_are_sorted_by_descending_weight(spark, tiny):
    rows = collect_tuples(queries.topic_top_words(spark, tiny.folder))
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(6) for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))


@pytest.mark.parametrize("reviews", ["reviews", "absent", "manual_labels"])
def test_reassignment_reproduces_scores_and_applies_corrections(
    spark, small, discovery, tmp_path, reviews
):
    output_dir, rows = discovery
    input_paths = (
        small.path("world_articles"),
        small.path("topics"),
        f"{output_dir}/model.json",
    )
    assigned_df = jobs.assign_corrected_topics(
        spark, *input_paths, str(tmp_path), small.path(reviews)
    )
    corrections = {}
    if reviews == "reviews":
        latest_corrections = run_sql(
            small.folder, sql.load_statement("stream_corrections")
        ).to_pylist()
        corrections = {row["id"]: row["topic_id"] for row in latest_corrections}
        assert {"?", "7"} <= {
            row["corrected_topic"]
            for row in read_report(spark, tmp_path, "invalid_corrections")
        }
    expected = [
        (
            row["row_id"],
            row["topic_id"],
            row["topic_conf"],
            corrections.get(row["id"], row["topic_id"]),
        )
        for row in rows
    ]
    assert collect_tuples(
        assigned_df, "row_id", "model_topic_id", "topic_conf", "topic_id"
    ) == sorted(expected)


def test_applies_corrections_from_review_sheet_edited_in_place(
    spark, small, discovery, tmp_path
):
    model_path = f"{discovery[0]}/model.json"
    articles_path = small.path("world_articles")
    english_df = jobs.EnglishSelection().read(spark, articles_path)
    sheet_df = jobs.write_review_sheet(
        english_df,
        load_model(spark, TopicModel, model_path),
        small.taxonomy(),
        str(tmp_path),
    )
    sheet_path = tmp_path / "review_sheet.csv"
    sheet_path.write_bytes(
        sheet_path.read_bytes().replace(b',"",""\n', b",4.0,checked\n")
    )
    assigned_df = jobs.assign_corrected_topics(
        spark,
        articles_path,
        small.path("topics"),
        model_path,
        str(tmp_path),
        str(sheet_path),
    )
    corrected_df = assigned_df.filter("corrected_topic IS NOT NULL")
    assert set(collect_tuples(corrected_df, "id", "topic_id")) == {
        (article_id, 4)
        for (article_id,) in collect_tuples(sheet_df, "id")
        if article_id
    }


def test_selection_fails_without_columns_or_english_rows(spark, tiny, tmp_path):
    with pytest.raises(InvalidInputError, match="'id'"):
        jobs.EnglishSelection().read(spark, tiny.path("regional_articles"))
    with pytest.raises(InvalidInputError, match="No English"):
        jobs.EnglishSelection("title", strict_english=True, english_min_words=999).read(
            spark, tiny.path("world_articles")
        )
    with pytest.raises(MissingInputError, match="No saved model"):
        jobs.assign_corrected_topics(
            spark,
            tiny.path("world_articles"),
            tiny.path("topics"),
            f"{tmp_path}/no.json",
            str(tmp_path),
        )


def test_topic_discovery_is_deterministic(spark, tiny):
    discovered = collect_tuples(
        queries.discover_topics(spark, tiny.folder), "row_id", "topic_id", "topic_conf"
    )
    reassigned = collect_tuples(
        queries.assign_corrected_topics(spark, tiny.folder),
        "row_id",
        "model_topic_id",
        "topic_conf",
    )
    assert discovered == reassigned


def find_assignment_brute_force(counts):
    return max(
        permutations(range(len(counts))),
        key=lambda labels: sum(row[label] for row, label in zip(counts, labels)),
    )


@pytest.mark.parametrize("seed", range(12))
def test_label_assignment_is_optimal_and_breaks_ties_lexicographically(seed):
    counts = (
        np.random.default_rng(seed)
        .integers(1 + seed, size=(6 - seed % 3,) * 2)
        .tolist()
    )
    assert tuple(optimal_label_assignment(counts)) == find_assignment_brute_force(
        counts
    )


def test_topic_names_are_derived_from_reviews_and_persist_across_runs(
    spark, small, discovery, tmp_path
):
    (output_dir, discovered), model_path = discovery, f"{tmp_path}/model.json"
    save_model(
        spark, load_model(spark, TopicModel, f"{output_dir}/model.json"), model_path
    )
    articles_path, reviews_path, topics_path = map(
        small.path, ("world_articles", "reviews", "topics")
    )
    contingency_rows = collect_tuples(
        jobs.name_topics(
            spark, articles_path, reviews_path, topics_path, model_path, str(tmp_path)
        )
    )

    latest_corrections = run_sql(
        small.folder, sql.load_statement("stream_corrections")
    ).to_pylist()
    corrections = {row["id"]: row["topic_id"] for row in latest_corrections}
    counts = np.zeros((6, 6), int)
    for row in discovered:
        if row["id"] in corrections:
            counts[row["topic_id"], corrections[row["id"]]] += 1
    labels = find_assignment_brute_force(counts)
    names = small.taxonomy().names
    assert contingency_rows == collect_tuples(
        queries.name_discovered_topics(spark, small.folder)
    ) and labels != tuple(range(6))
    assert contingency_rows == [
        (topic, label, names[label], n, counts[:, label].sum(), labels[topic] == label)
        for (topic, label), n in np.ndenumerate(counts)
    ]

    expected = sorted(
        (row["row_id"], row["topic_id"], names[labels[row["topic_id"]]])
        for row in discovered
    )
    reassigned_df = jobs.assign_corrected_topics(
        spark, articles_path, topics_path, model_path, str(tmp_path)
    )
    for assigned_df in (read_table(spark, f"{tmp_path}/named.parquet"), reassigned_df):
        assert (
            collect_tuples(assigned_df, "row_id", "model_topic_id", "topic_label")
            == expected
        )
    topic_name_rows = collect_tuples(
        read_table(spark, f"{tmp_path}/topic_names.csv"),
        "model_topic_id",
        "label",
        "top_words",
    )
    assert topic_name_rows == list(
        zip(
            range(6),
            labels,
            load_model(spark, TopicModel, model_path).top_words(),
            strict=True,
        )
    )
