"""Find the most frequent and the most distinctive unigrams and bigrams in each corpus."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.models import keyness
from newsloom.models.features import CLASSIFIER_VECTORIZER, lowercase_text
from newsloom.operators.cleaning import article_text
from newsloom.plans import frequent
from newsloom.plans.ranking import top_rows
from newsloom.plans.sizing import create_local_frame, ensure_parallelism
from newsloom.plans.staging import run_concurrently
from newsloom.sources.files import Paths
from newsloom.sources.tables import read_articles, write_reports, write_table

_TOP_TERMS_SCHEMA = "scope string, rank int, term string, approx_count bigint, n_total bigint, max_error bigint"


def shortlist_terms(
    spark: SparkSession,
    regional: Paths,
    world: Paths,
    output: str,
    n_terms: int = 10_000,
    resolution: int = 500_000,
) -> DataFrame:
    """Estimate the most frequent unigrams and bigrams, per corpus and overall, in a single pass.

    `approx_count` never overestimates, and underestimates by at most `max_error`, which is bounded by
    `n_total / resolution` for each scope. Per-corpus summaries are saved under `summaries`, so that
    `merge_summaries` can combine them with those of later collections. Writes `shortlist.parquet`.
    """

    def write_summary(name: str, articles: Paths) -> DataFrame:
        summary = frequent.summarise(
            _read_lowercase_texts(spark, articles),
            CLASSIFIER_VECTORIZER.tally,
            resolution,
            min_listed=n_terms,
        )
        return write_table(summary, f"{output}/summaries/{name}.parquet")

    corpora = {"regional": regional, "world": world}
    summaries = dict(
        zip(
            corpora,
            run_concurrently(
                spark, [partial(write_summary, *corpus) for corpus in corpora.items()]
            ),
        )
    )
    summaries["all"] = frequent.merge_summaries(
        reduce(DataFrame.union, summaries.values())
    )
    return write_table(
        _build_top_terms(spark, summaries, n_terms), f"{output}/shortlist.parquet"
    )


def compare_terms(
    spark: SparkSession,
    regional: Paths,
    world: Paths,
    output: str,
    one_in: int = 10_000,
    n_reported: int = 50,
) -> DataFrame:
    """Find each corpus's distinctive unigrams and bigrams, and those a model trained on the other would miss.

    Writes `distinctive_terms.parquet` with exact statistics for every term with a relative frequency of at
    least `1 / one_in` in either corpus, and reports the top `n_reported` terms per corpus by z-score.
    """
    corpora = {
        "regional": _read_lowercase_texts(spark, regional),
        "world": _read_lowercase_texts(spark, world),
    }
    stored_df = write_table(
        keyness.distinctive_terms(corpora, one_in),
        f"{output}/distinctive_terms.parquet",
    )
    reports = {
        f"typical_of_{name}": partial(
            top_rows,
            stored_df.filter(z_score > 0),
            [z_score.desc(), "term"],
            n_reported,
        )
        for name, z_score in zip(
            corpora, (F.col("z_score"), -F.col("z_score")), strict=True
        )
    }
    write_reports(spark, output, reports)
    return stored_df


def _read_lowercase_texts(spark: SparkSession, articles: Paths) -> DataFrame:
    corpus = ensure_parallelism(read_articles(spark, articles, ["title"]))
    return corpus.select(lowercase_text(article_text(corpus)))


def _build_top_terms(
    spark: SparkSession, summaries: Mapping[str, DataFrame], n_terms: int
) -> DataFrame:
    top_terms = run_concurrently(
        spark,
        [
            partial(frequent.leaders, summary, n_terms, "occurrences")
            for summary in summaries.values()
        ],
    )
    rows = [
        (scope, rank, row["term"], row["occurrences"], top.n_total, top.error)
        for scope, top in zip(summaries, top_terms, strict=True)
        for rank, row in enumerate(top.terms.to_pylist(), start=1)
    ]
    return create_local_frame(spark, rows, _TOP_TERMS_SCHEMA)
