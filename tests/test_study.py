from collections import Counter

import pytest

from newsloom.jobs.study import run_topic_study
from newsloom.queries import sql
from newsloom.queries.topics import assign_corrected_topics
from newsloom.sources.catalog import CORPORA
from newsloom.sources.tables import read_table
from tests import plain
from tests.helpers import collect_records, read_report, run_sql, stored, collect_tuples
from tests.test_classifier import assert_near_optimum

INPUT_TABLES = (
    "regional_articles",
    "world_articles",
    "past_link_checks",
    "manual_labels",
    "reviews",
    "topics",
    "languages",
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="module")
def study(spark, tiny, output):
    return run_topic_study(spark, *map(tiny.path, INPUT_TABLES), output)


def test_regional_articles_are_labelled_using_detected_language(tiny, study):
    reference_rows = run_sql(
        tiny.folder, sql.load_statement("finish_regional_corpus")
    ).to_pylist()
    regional_df = study.filter("corpus = 'regional'")
    expected_years = sorted(
        (row["row_id"], row["year"], row["year_method"]) for row in reference_rows
    )
    assert (
        collect_tuples(regional_df, "row_id", "year", "year_method") == expected_years
    )

    raw_by_id = {row["row_id"]: row for row in stored(tiny.folder, "regional_articles")}
    topics = stored(tiny.folder, "topics")
    examples = [
        row for row in plain.training_union(tiny.folder) if row["origin"] == "manual"
    ]
    texts = {}
    for article in (
        raw_by_id[row["row_id"]] | {"language": row["language_code"]}
        for row in reference_rows
    ):
        text = texts[article["row_id"]] = plain.normalize(
            plain.article_text(article), article["language"]
        )
        scores = plain.keyword_scores(article, topics)
        if 2 * max(scores) >= sum(scores) > 0:
            examples.append({"text": text, "label": scores.index(max(scores))})
    predictions = collect_tuples(
        regional_df, "row_id", "model_topic_id", "model_confidence"
    )
    assert_near_optimum(plain.ExactClassifier(examples), texts, predictions)


def test_world_corpus_applies_corrections_and_infers_years_from_english_subset(
    spark, tiny, study
):
    world_df = study.filter("corpus = 'world'")
    assignments_df = assign_corrected_topics(spark, tiny.folder)
    expected_df = assignments_df.selectExpr(
        "row_id", "topic_id", "nvl2(corrected_topic, 'review', 'topic_model')"
    )
    assert collect_tuples(
        world_df, "row_id", "topic_id", "label_source"
    ) == collect_tuples(expected_df)
    english_subquery = "(FROM world_articles WHERE lower(language) LIKE 'en%')"
    reference_rows = run_sql(
        tiny.folder,
        sql.load_statement("infer_years").replace("world_articles", english_subquery),
    ).to_pylist()
    expected_years = sorted(
        tuple(row.values()) for row in reference_rows if row["corpus"] == "world"
    )
    assert (
        collect_tuples(world_df, "corpus", "row_id", "year", "year_method")
        == expected_years
    )


def test_writes_final_corpora_and_comparison_reports(spark, tiny, study, output):
    for name in CORPORA:
        assert set(tiny.table(f"{name}_articles").columns) < set(
            read_table(spark, f"{output}/{name}.parquet").columns
        )
    expected_counts = Counter(
        (row["corpus"], row["topic_label"], row["year"])
        for row in collect_records(study.dropna(subset="year"))
    )
    trends = read_report(spark, output, "topic_trends")
    reported_counts = {
        (name, row["topic"], row["year"]): int(row[f"{name}_count"])
        for row in trends
        for name in CORPORA
    }
    assert +Counter(reported_counts) == expected_counts
    assert len(read_report(spark, output, "corpus_summary")) == 2 and read_report(
        spark, output, "distributions"
    )
