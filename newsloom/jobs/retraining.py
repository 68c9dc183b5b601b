"""Active learning loop: merge completed reviews, retrain, relabel and build the next review queue."""

from functools import partial, reduce
from hashlib import sha256
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.jobs.multilingual import LabellingInputs
from newsloom.models.classifier import ClassifierTrainer
from newsloom.models.storage import save_model
from newsloom.operators import review, training
from newsloom.operators.keywords import FALLBACK_THRESHOLD
from newsloom.operators.training import KEYWORD_THRESHOLD, REVIEW
from newsloom.plans.sizing import collect_small
from newsloom.plans.staging import run_fits
from newsloom.sources import files
from newsloom.sources.files import Paths
from newsloom.sources.tables import (
    read_articles,
    read_with_schema,
    write_sheet,
    write_table,
)

_PREDICTIONS_SCHEMA = "row_id bigint, prediction int, confidence double"
_SIZES_SCHEMA = "review_round int, n_reviewed bigint, n_examples bigint"


def retrain_on_reviews(
    spark: SparkSession,
    articles: Paths,
    manual_labels: str,
    reviews: str,
    topics: str,
    output: str,
    keyword_threshold: float = KEYWORD_THRESHOLD,
    language_col: str = "language",
) -> DataFrame:
    """Train a baseline without reviews, retrain after each `review_round`, and compare the cycles.

    Cycle N writes its extended manual set, model, predictions and next review queue to `cycle-N`. Each
    cycle rebuilds its manual set from the inputs, so reviews are never duplicated. A rerun recomputes
    only the cycles that are incomplete or whose inputs have changed, e.g. due to a late-arriving review.
    """
    inputs = LabellingInputs.read(spark, articles, manual_labels, topics, language_col)
    reviews_df = read_articles(
        spark, reviews, ["review_round", "manual_label"], id_col="review_id"
    )
    digests = _compute_input_digests(inputs, reviews_df, keyword_threshold)
    folders = {cycle: f"{output}/cycle-{cycle}" for cycle in digests}
    marker_paths = {
        cycle: f"{folder}/finished_inputs.txt" for cycle, folder in folders.items()
    }

    def is_up_to_date(cycle: int) -> bool:
        return (
            files.exists(spark, marker_paths[cycle])
            and files.read_text(spark, marker_paths[cycle]) == digests[cycle]
        )

    if stale_cycles := list(filterfalse(is_up_to_date, digests)):
        base = ClassifierTrainer().store(inputs.training_set(keyword_threshold))

        def refresh_cycle(cycle: int) -> None:
            files.write_text(spark, marker_paths[cycle], "")
            _run_cycle(inputs, base, reviews_df, cycle, folders[cycle])
            files.write_text(spark, marker_paths[cycle], digests[cycle])

        run_fits(base, [partial(refresh_cycle, cycle) for cycle in stale_cycles])

    ordered_folders = list(folders.values())
    summaries = [
        _build_cycle_summary(spark, folder, previous)
        for folder, previous in zip(
            ordered_folders, [None, *ordered_folders], strict=False
        )
    ]
    return reduce(DataFrame.unionByName, summaries)


def _compute_input_digests(
    inputs: LabellingInputs, returned: DataFrame, threshold: float
) -> dict[int, str]:
    """Return a digest of each cycle's inputs, sorted by cycle. Digests are independent of row order."""
    checksum = F.sum(F.xxhash64("*").cast("decimal(38)"))
    table_checksums = [
        df.agg(checksum).first()[0] for df in (inputs.corpus, inputs.manual)
    ]
    review_checksums = collect_small(
        returned.filter("review_round > 0").groupBy("review_round").agg(checksum),
        "review cycles",
    )
    hasher = sha256(
        repr(
            (table_checksums, inputs.taxonomy, inputs.language_col, threshold)
        ).encode()
    )
    digests = {}
    for cycle, review_checksum in [(0, None), *sorted(review_checksums)]:
        hasher.update(repr(review_checksum).encode())
        digests[cycle] = hasher.hexdigest()
    return digests


def _run_cycle(
    inputs: LabellingInputs,
    base: DataFrame,
    returned: DataFrame,
    cycle: int,
    folder: str,
) -> None:
    spark = base.sparkSession
    trainer = ClassifierTrainer()
    reviews = returned.filter(F.col("review_round").between(1, cycle))
    manual_df = write_table(
        review.merge_reviews(inputs.manual, reviews), f"{folder}/manual.parquet"
    )
    reviewed_examples = trainer.store(
        training.training_union(manual_df.filter(F.col("origin") == REVIEW))
    )
    examples = base.unionByName(reviewed_examples, allowMissingColumns=True)
    model = trainer.fit(examples)
    save_model(spark, model, f"{folder}/model.json")

    scored_df = inputs.predict(model).select("row_id", "prediction", "confidence")
    predictions = write_table(scored_df, f"{folder}/predictions.parquet")
    queue = review.review_queue(
        predictions.withColumn(
            "predicted_label_name", inputs.taxonomy.name_of("prediction")
        )
    )
    write_sheet(
        review.queue_sheet(queue, inputs.corpus, inputs.language_col),
        f"{folder}/review_queue.csv",
        "rank",
    )

    sizes = examples.agg(
        F.lit(cycle).alias("review_round"),
        F.count_if(F.col("origin") == REVIEW).alias("n_reviewed"),
        F.count("*").alias("n_examples"),
    )
    write_table(sizes, f"{folder}/sizes.parquet")


def _build_cycle_summary(
    spark: SparkSession, folder: str, earlier_folder: str | None
) -> DataFrame:
    predictions = read_with_schema(
        spark, f"{folder}/predictions.parquet", _PREDICTIONS_SCHEMA
    )
    n_changed = F.lit(None).cast("bigint")
    if earlier_folder:
        previous_df = read_with_schema(
            spark, f"{earlier_folder}/predictions.parquet", _PREDICTIONS_SCHEMA
        )
        predictions = predictions.join(
            previous_df.select("row_id", F.col("prediction").alias("earlier")),
            "row_id",
            "left",
        )
        n_changed = F.count_if(F.col("prediction") != F.col("earlier"))
    metrics = predictions.agg(
        F.avg("confidence").alias("mean_confidence"),
        F.count_if(F.col("confidence") < FALLBACK_THRESHOLD).alias("n_doubtful"),
        n_changed.alias("n_changed"),
    )
    sizes = (
        read_with_schema(spark, f"{folder}/sizes.parquet", _SIZES_SCHEMA)
        .select(F.struct("*"))
        .scalar()
    )
    return metrics.withColumn("sizes", sizes).select("sizes.*", *metrics.columns)
