"""Prepare balanced train and test sets for a text encoder."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.operators.languages import filter_english
from newsloom.operators.sampling import SEED, TEST_FRACTION, capped_split
from newsloom.operators.training import labelled_examples, text_length_stats
from newsloom.operators.trends import value_distribution
from newsloom.sources.files import Paths
from newsloom.sources.tables import read_articles, write_reports, write_table

CLASS_CAP = 5_000
ENGLISH_CLASS_CAP = 3_000


def prepare_training_set(
    spark: SparkSession,
    articles: Paths,
    output: str,
    cap: int = CLASS_CAP,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Validate a labelled corpus, cap each class and create a stratified train/test split.

    Uses the first populated label and text columns. The job fails if there are none, or
    if the texts are mostly URLs. Writes `examples.parquet`, partitioned by `split`.
    """
    examples = labelled_examples(read_articles(spark, articles))
    return _write_train_test_split(examples, output, cap, test_share, seed, {})


def prepare_english_training_set(
    spark: SparkSession,
    articles: Paths,
    output: str,
    cap: int = ENGLISH_CLASS_CAP,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Build the headline training set from English articles only. Fails if there are none."""
    corpus = read_articles(spark, articles, ["title"])
    english_df = filter_english(corpus, "exact")
    n_english = english_df.count()
    if not n_english:
        raise InvalidInputError("No English article remains")

    def build_filter_report() -> DataFrame:
        return corpus.agg(
            F.lit(n_english).alias("n_kept"),
            (F.count("*") - n_english).alias("n_removed"),
        )

    examples = labelled_examples(english_df, text_col="title")
    return _write_train_test_split(
        examples,
        output,
        cap,
        test_share,
        seed,
        {"language_filter": build_filter_report},
    )


def _write_train_test_split(
    examples: DataFrame,
    output: str,
    cap: int,
    test_share: float,
    seed: int,
    extra_reports: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    split_df = capped_split(examples, cap, test_share, seed=seed)
    stored_df = write_table(
        split_df, f"{output}/examples.parquet", partition_by="split"
    )
    common_reports = {
        "text_lengths": partial(text_length_stats, examples),
        "label_distribution": partial(value_distribution, stored_df, "label"),
    }
    write_reports(examples.sparkSession, output, {**common_reports, **extra_reports})
    return stored_df
