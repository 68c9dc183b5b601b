"""Merge completed review sheets and queues into stored assignments and training sets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.operators import review, training
from newsloom.plans.staging import materialize, run_concurrently
from newsloom.plans.upsert import Upsert
from newsloom.sources import files
from newsloom.sources.batches import write_batch
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Taxonomy
from newsloom.sources.tables import (
    has_part_files,
    read_articles,
    read_table,
    write_reports,
    write_table,
)

_LATEST_BATCH_UPSERT = Upsert(["row_id"], order=["batch"], latest=True)


def apply_corrections(
    spark: SparkSession,
    assignments: Paths,
    reviews: str,
    topics: str,
    output: str,
    id_col: str = "id",
) -> DataFrame:
    """Merge corrections from completed topic review sheets into the `assignments` table."""
    assignments_df = read_articles(spark, assignments, [id_col, "topic_id"])
    reviews_df = read_articles(
        spark, reviews, [id_col, "corrected_topic"], id_col="review_id"
    )
    return update_assignments(
        assignments_df, reviews_df, Taxonomy.read(spark, topics), output, id_col
    )


def update_assignments(
    assignments_df: DataFrame,
    reviews: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    id_col: str = "id",
) -> DataFrame:
    """Upsert `assignments_df` into the stored assignments, apply corrections and report invalid ones.

    Existing rows are updated, and previous corrections also apply to new rows. Fails if an existing
    `row_id` arrives with a different id. Changed rows are appended to `updates` as one batch, and
    `assignments` is rebuilt from that log, so an interrupted run loses no data and a rerun recovers.
    """
    spark = assignments_df.sparkSession
    updates_path = f"{output}/updates"
    assignments_df = assignments_df.withColumn("_stored_correction", F.lit(-1))
    if n_batches := files.count_names(spark, updates_path, "batch=*"):
        stored_df = _LATEST_BATCH_UPSERT.combine(
            spark.read.parquet(updates_path, mergeSchema=True)
        ).drop("batch")
        _validate_matches_stored(
            stored_df, assignments_df, ["row_id"], [id_col], "assignments"
        )
        previous_corrections = stored_df.select(
            id_col, "corrected_topic", F.lit(0).alias("review_id")
        )
        unmatched_df = stored_df.join(assignments_df, "row_id", "left_anti").withColumn(
            "_stored_correction", F.col("corrected_topic")
        )
        updated_df = review.apply_corrections(
            assignments_df, previous_corrections, taxonomy, id_col
        )
        assignments_df = updated_df.unionByName(unmatched_df, allowMissingColumns=True)
    corrected_df = materialize(
        review.apply_corrections(assignments_df, reviews, taxonomy, id_col), "corrected"
    )
    changed_df = corrected_df.filter(
        ~F.equal_null("corrected_topic", "_stored_correction")
    )
    write_batch(changed_df.drop("_stored_correction"), updates_path, n_batches)
    reports = {
        "invalid_corrections": partial(
            review.invalid_entries, reviews, "corrected_topic"
        )
    }
    write_assignments = partial(
        write_table, corrected_df.drop("_stored_correction"), f"{output}/assignments"
    )
    return run_concurrently(
        spark, [write_assignments, partial(write_reports, spark, output, reports)]
    )[0]


def merge_reviews(
    spark: SparkSession, manual_labels: str, reviews: str, output: str
) -> DataFrame:
    """Append labelled rows from completed review queues to the `manual_set` table and report invalid ones.

    Rows of `manual_labels` missing from the table are also appended; the job fails if one conflicts with
    the stored row for its key. Queue rows whose `review_id` was already merged are skipped. If the queue
    has no `review_id` column, rows are identified by a content hash.
    """
    reviews_df = read_table(spark, reviews, ["manual_label"])
    if "review_id" not in reviews_df.columns:
        reviews_df = reviews_df.withColumn("review_id", F.xxhash64("*"))
    path = f"{output}/manual_set"
    join_keys = ["origin", "example_id"]
    manual_df = read_table(spark, manual_labels)
    if not set(join_keys) <= set(manual_df.columns):
        manual_df = training.manual_examples(
            read_articles(spark, manual_labels, id_col="line_id")
        )
    merged_df = review.merge_reviews(manual_df, reviews_df)
    if has_part_files(spark, path):
        stored_df = read_table(spark, path)
        _validate_matches_stored(
            stored_df,
            manual_df,
            join_keys,
            ["text", "language_code", "label"],
            "manual labels",
        )
        merged_df = merged_df.join(stored_df, join_keys, "left_anti").to(
            stored_df.schema
        )
    reports = {
        "invalid_labels": partial(review.invalid_entries, reviews_df, "manual_label")
    }
    append_examples = partial(write_table, merged_df, path, append=True)
    return run_concurrently(
        spark, [append_examples, partial(write_reports, spark, output, reports)]
    )[0]


def _validate_matches_stored(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    join_keys: list[str],
    columns: Sequence[str],
    dataset_name: str,
) -> None:
    row_hash = F.xxhash64(*[F.col(name).cast("string") for name in columns])
    joined_df = stored_df.select(*join_keys, row_hash.alias("stored")).join(
        incoming_df.select(*join_keys, row_hash.alias("given")), join_keys
    )
    if (
        conflict := joined_df.filter(F.col("stored") != F.col("given"))
        .select(*join_keys)
        .first()
    ):
        raise InvalidInputError(
            f"The {dataset_name} differ from the stored ones at {conflict.asDict()}; new rows need new ids"
        )
