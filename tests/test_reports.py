"""Test that report jobs run on arbitrary paths match the equivalent queries on the standard tables."""

import pytest

from newsloom.jobs import reports
from newsloom.operators.keywords import label_by_own_keywords
from newsloom.operators.years import infer_year
from newsloom.queries import sql
from newsloom.queries.keywords import keyword_labels
from newsloom.sources.tables import write_table
from tests.helpers import read_report, run_sql


def get_sql_values(catalog, name, key_col, value_col):
    return {
        row[key_col]: row[value_col]
        for row in run_sql(catalog.folder, sql.load_statement(name)).to_pylist()
    }


def read_report_values(spark, output_dir, name, key_col, value_col):
    return {
        row[key_col]: float(row[value_col])
        for row in read_report(spark, output_dir, name)
    }


def test_collection_job_writes_audit_reports(spark, tiny, tmp_path):
    reports.report_collection(spark, tiny.path("regional_articles"), str(tmp_path))
    expected = get_sql_values(tiny, "collection_report", "name", "n_articles")
    assert (
        read_report_values(spark, tmp_path, "collection", "name", "n_articles")
        == expected
    )
    assert len(read_report(spark, tmp_path, "monthly_quota")) == 1 and read_report(
        spark, tmp_path, "yearly_coverage"
    )


def test_confidence_report_excludes_unclassified_articles(spark, tiny, tmp_path):
    labelled_df = write_table(
        keyword_labels(spark, tiny.folder), f"{tmp_path}/labelled.csv"
    )
    reports.report_confidence(spark, f"{tmp_path}/labelled.csv", str(tmp_path), bins=30)
    histogram = read_report_values(spark, tmp_path, "confidence_histogram", "bin", "n")
    assert (
        len(histogram) == 30
        and sum(histogram.values()) == labelled_df.filter("keyword_hits > 0").count()
    )


def test_stored_logits_are_evaluated(spark, tiny, tmp_path):
    inputs = tiny.path("world_articles"), tiny.path("model_outputs")
    reports.evaluate_scores(spark, *inputs, str(tmp_path), "logits", logits=True)
    for name, metric in (("roc_auc", "auc"), ("class_report", "f1")):
        assert read_report_values(
            spark, tmp_path, name, "scope", metric
        ) == pytest.approx(get_sql_values(tiny, name, "scope", metric))


def test_corpus_comparison_matches_reference_sql(spark, tiny, tmp_path):
    for name, with_year_df in tiny.each_corpus(infer_year).items():
        write_table(
            label_by_own_keywords(with_year_df, tiny.taxonomy()), f"{tmp_path}/{name}"
        )
    reports.compare_corpora(
        spark, f"{tmp_path}/regional", f"{tmp_path}/world", str(tmp_path)
    )
    expected = get_sql_values(tiny, "corpus_summary", "corpus", "n_languages")
    assert (
        read_report_values(spark, tmp_path, "corpus_summary", "corpus", "n_languages")
        == expected
    )
    assert len(read_report(spark, tmp_path, "distributions")) == len(
        run_sql(tiny.folder, sql.load_statement("compare_corpora"))
    )
