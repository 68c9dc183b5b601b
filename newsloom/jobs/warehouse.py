"""Store a corpus and its labels as bucketed warehouse tables, and export full articles without shuffling text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.operators import links
from newsloom.operators.evaluation import align_labellings
from newsloom.sources.files import Paths
from newsloom.sources.tables import read_articles, read_table, write_table
from newsloom.sources.warehouse import (
    get_bucket_count,
    filter_bucketed_articles,
    read_warehouse_table,
    write_bucketed_table,
)

LABELLING_COLUMNS = ("row_id", "predicted_label_id", "prediction_confidence")


def store_in_warehouse(
    spark: SparkSession,
    source: Paths,
    table: str,
    like: str | None = None,
    n_buckets: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Copy a corpus or its labels into a new warehouse table, bucketed and sorted by `row_id`.

    For labels, set `like` to the corpus table so that the bucket counts match. Files are written to
    `location` (default: the warehouse directory), and other jobs read them as `table:<name>`. The table
    is visible to later sessions only with a persistent catalog such as a Hive metastore.
    """
    if (
        like is not None
        and (n_buckets := get_bucket_count(read_warehouse_table(spark, like))) is None
    ):
        raise InvalidInputError(f"The warehouse table {like} is not bucketed by row_id")
    return write_bucketed_table(
        read_articles(spark, source), table, n_buckets, location
    )


def export_disputed_articles(
    spark: SparkSession,
    articles: Paths,
    labelling: str,
    old_labelling: str,
    output: str,
) -> DataFrame:
    """Write the full articles on which two labelling runs disagree, with both labels, to `disputed.parquet`.

    Articles left unlabelled by either run are excluded. No shuffle is needed if all three inputs are
    warehouse tables with the same bucketing.
    """

    def read_labels(path: str, *column_names: str) -> DataFrame:
        labels_df = read_table(spark, path, LABELLING_COLUMNS).select(
            *LABELLING_COLUMNS
        )
        return labels_df.filter(F.col("predicted_label_id").isNotNull()).toDF(
            "row_id", *column_names
        )

    new_df = read_labels(labelling, "prediction", "confidence")
    old_df = read_labels(old_labelling, "old_label", "old_confidence")
    aligned_df = align_labellings(new_df, old_df, "old_label")
    disputed_df = aligned_df.filter(
        F.col("old_label").isNotNull() & ~F.col("labels_match")
    ).drop("labels_match")
    corpus = read_articles(spark, articles).drop(*disputed_df.drop("row_id").columns)
    return write_table(
        filter_bucketed_articles(corpus, disputed_df), f"{output}/disputed.parquet"
    )


def export_dropped_articles(
    spark: SparkSession, articles: Paths, results: str, output: str
) -> DataFrame:
    """Write the full articles dropped by the link filter, with their `link_state`, to `dropped.parquet`.

    Their text may be the only remaining copy. If `articles` is a warehouse table, only ids and URLs are shuffled.
    """
    corpus = read_articles(spark, articles, ["url"]).drop("link_state")
    link_states = links.with_link_state(
        corpus.select("row_id", "url"), read_table(spark, results, ["url"])
    )
    dropped_df = filter_bucketed_articles(
        corpus, link_states.filter(F.col("link_state") != links.REACHABLE)
    )
    return write_table(dropped_df, f"{output}/dropped.parquet")
