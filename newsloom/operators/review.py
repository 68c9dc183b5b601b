"""Select articles for manual review and apply the reviewers' corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.labels import N_CLASSES, is_valid_label, typed_label
from newsloom.functions.literals import literal
from newsloom.functions.scores import top_margin
from newsloom.functions.text import has_content, or_empty
from newsloom.operators.cleaning import article_text
from newsloom.operators.sampling import SEED, proportional_sample, sample_rows
from newsloom.operators.training import REVIEW
from newsloom.plans.joins import skew_aware_join, join_details
from newsloom.plans.ranking import top_rows
from newsloom.plans.upsert import Upsert
from newsloom.sources.lookups import Taxonomy
from newsloom.sources.schemas import optional_column

QUEUE_SIZE = 100
SHEET_SIZE = 200
# Maps each queue selection strategy to the `reason` recorded on its rows.
STRATEGIES = {
    "lowest_confidence": "low_confidence",
    "uncertainty_sampling": "small_margin",
    "random_stratified": "random",
}
CORRECTION_UPSERT = Upsert(
    ["id"], sums=["n_corrections"], order=["review_id"], latest=True
)


def top_disagreements(
    predictions: DataFrame, n: int, *, by_confidence: bool = True
) -> DataFrame:
    """Return the top `n` predictions that differ from `old_label`, by descending confidence or by row ID."""
    disagreements = predictions.filter(
        ~F.col("prediction").eqNullSafe(F.col("old_label"))
    )
    return top_rows(
        disagreements,
        [F.desc("confidence"), "row_id"] if by_confidence else ["row_id"],
        n,
    )


def compare_keyword_and_final_labels(
    labelled: DataFrame, n_reported: int = 10
) -> DataFrame:
    """Return each article's keyword and final labels, both confidences and a `labels_match` flag.

    `report_rank` ranks the first `n_reported` mismatches by row ID. Unclassified articles count as mismatches.
    """
    comparison = labelled.select(
        "row_id",
        F.col("old_label_name").alias("old_label"),
        "old_confidence",
        F.col("predicted_label_name").alias("new_label"),
        F.col("prediction_confidence").alias("new_confidence"),
        "prediction_source",
        (F.col("old_label_name") == F.col("predicted_label_name"))
        .eqNullSafe(True)
        .alias("labels_match"),
    )
    mismatches = top_rows(
        comparison.filter(~F.col("labels_match")).select("row_id"),
        ["row_id"],
        n_reported,
        "report_rank",
    )
    return comparison.join(F.broadcast(mismatches), "row_id", "left")


def smallest_margin(predictions: DataFrame, n: int) -> DataFrame:
    """Return the `n` predictions with the smallest gap between their top two probabilities, added as `margin`."""
    return top_rows(
        predictions.withColumn("margin", top_margin(F.col("probs"))),
        ["margin", "row_id"],
        n,
    )


def exclude_selected(predictions: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the predictions whose `row_id` is not in `selected`."""
    return predictions.join(selected.select("row_id"), "row_id", "left_anti")


def validate_strategy(strategy: str) -> None:
    """Raise `InvalidInputError` if `strategy` is not in `STRATEGIES`."""
    if strategy not in STRATEGIES:
        raise InvalidInputError(
            f"Unknown selection strategy {strategy!r}; choose among {list(STRATEGIES)}"
        )


def review_queue(
    predictions: DataFrame,
    n: int = QUEUE_SIZE,
    strategy: str = "lowest_confidence",
    *,
    include_disagreements: bool = True,
    skip_unlabelled: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Build a ranked review queue of up to `n` predictions, with a `reason` and blank reviewer columns.

    If `include_disagreements` is set and `old_label` exists, the most confident disagreements fill up to a
    third of the queue. A null `old_label` counts as a disagreement unless `skip_unlabelled` is set.
    The strategy fills the rest of the queue from the remaining rows.
    """
    validate_strategy(strategy)
    disagreements = None
    if include_disagreements and "old_label" in predictions.columns:
        comparable = (
            predictions.dropna(subset=["old_label"]) if skip_unlabelled else predictions
        )
        disagreements = top_disagreements(comparable, n // 3).withColumn(
            "reason", F.lit("disagreement")
        )
        # At most n // 3 rows are broadcast.
        predictions = exclude_selected(predictions, F.broadcast(disagreements))

    if strategy == "lowest_confidence":
        queue = top_rows(predictions, ["confidence", "row_id"], n)
    elif strategy == "uncertainty_sampling":
        queue = smallest_margin(predictions, n)
    else:
        sample_size = n if disagreements is None else n - disagreements.count()
        classified = predictions.dropna(subset=["predicted_label_name"])
        queue = proportional_sample(
            classified,
            "prediction",
            sample_size,
            name_col="predicted_label_name",
            seed=seed,
        )
    queue = queue.withColumn("reason", F.lit(STRATEGIES[strategy]))

    if disagreements is not None:
        combined = disagreements.unionByName(queue, allowMissingColumns=True)
        queue = top_rows(combined, [F.col("reason") != "disagreement", "rank"], n)
    return queue.withColumns({"manual_label": F.lit(""), "review_notes": F.lit("")})


def queue_sheet(
    queue: DataFrame, articles: DataFrame, language_col: str = "language"
) -> DataFrame:
    """Format a `review_queue` for reviewers: add each article's text and URL, with the blank columns last."""
    details = articles.select(
        "row_id",
        optional_column(articles, language_col).alias("language_code"),
        *[
            optional_column(articles, name).alias(name)
            for name in ("title", "description", "url")
        ],
    )
    review_cols = queue.drop("rank", "reason", "row_id", "probs").columns
    return join_details(queue, details).select(
        "rank", "reason", *details.columns, *review_cols
    )


def sample_for_review(
    articles: DataFrame, n: int = SHEET_SIZE, *, seed: int = SEED
) -> DataFrame:
    """Sample `n` articles uniformly at random and number them in `review_id`."""
    return join_details(
        sample_rows(articles.select("row_id"), n, "review_id", seed=seed), articles
    )


def topic_review_sheet(
    sampled: DataFrame, top_words: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Build a review sheet with each sampled article's topic, that topic's `top_words` and blank reviewer columns."""
    return sampled.select(
        "review_id",
        *dict.fromkeys(["row_id", id_col]),
        or_empty(optional_column(sampled, "title")).alias("title"),
        "topic_id",
        "topic_label",
        "topic_conf",
        F.get(literal(list(top_words), "array<string>"), "topic_id").alias(
            "top_words_for_topic"
        ),
        F.lit("").alias("corrected_topic"),
        F.lit("").alias("notes"),
    )


def invalid_entries(
    reviews: DataFrame, column: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the rows where `column` is non-blank but is not a valid class ID."""
    raw_label = F.col(column).cast("string")
    return reviews.filter(
        has_content(raw_label) & typed_label(raw_label, n_classes).isNull()
    )


def valid_corrections(
    reviews: DataFrame, id_col: str = "id", n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the review rows with an `id` and a valid `corrected_topic`, as input for `CORRECTION_UPSERT`."""
    corrections = reviews.select(
        F.col(id_col).cast("string").alias("id"),
        "review_id",
        typed_label(F.col("corrected_topic"), n_classes).alias("corrected_topic"),
        F.lit(1).cast("bigint").alias("n_corrections"),
    )
    return corrections.dropna(subset=["id", "corrected_topic"])


def with_corrections(
    articles: DataFrame,
    reviews: DataFrame | None,
    id_col: str = "id",
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Set `corrected_topic` to each article's latest valid correction, falling back to its existing value or null."""
    correction = optional_column(articles, "corrected_topic", "int")
    if reviews is not None and "corrected_topic" in reviews.columns:
        latest = CORRECTION_UPSERT.combine(
            valid_corrections(reviews, id_col, n_classes)
        )
        updates = latest.select(
            F.col("id").alias("_id"), F.col("corrected_topic").alias("_verdict")
        )
        articles = skew_aware_join(
            articles.withColumn("_id", F.col(id_col).cast("string")), updates, "_id"
        )
        correction = F.coalesce("_verdict", correction)
    return articles.withColumn("corrected_topic", correction).drop("_id", "_verdict")


def apply_corrections(
    articles: DataFrame,
    reviews: DataFrame | None,
    taxonomy: Taxonomy,
    id_col: str = "id",
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Overwrite `topic_id` with each article's latest valid correction, also stored in `corrected_topic`.

    IDs are compared as strings, confidence is unchanged and `topic_label` is looked up again. No new
    corrections are applied if `reviews` is None or has no `corrected_topic` column. Corrections from an
    earlier call are preserved unless these reviews override them.
    """
    topic = F.coalesce("corrected_topic", "topic_id")
    corrected = with_corrections(articles, reviews, id_col, n_classes)
    return corrected.withColumns(
        {"topic_id": topic, "topic_label": taxonomy.name_of(topic)}
    )


def queue_examples(reviews: DataFrame) -> DataFrame:
    """Convert reviewed queue rows with a valid `manual_label` to training examples."""
    examples = reviews.select(
        F.lit(REVIEW).alias("origin"),
        F.col("review_id").alias("example_id"),
        article_text(reviews).alias("text"),
        optional_column(reviews, "language_code").alias("language_code"),
        typed_label(F.col("manual_label")).alias("label"),
    )
    return examples.filter(F.col("label").isNotNull())


def sheet_examples(reviews: DataFrame, label_col: str = "shown_label") -> DataFrame:
    """Convert reviewed topic sheet rows to training examples, using the title as text and applying any correction."""
    return reviews.filter(is_valid_label(F.col(label_col))).select(
        F.lit(REVIEW).alias("origin"),
        F.col("review_id").alias("example_id"),
        F.col("title").alias("text"),
        F.coalesce(
            typed_label(optional_column(reviews, "corrected_topic")), label_col
        ).alias("label"),
    )


def merge_reviews(examples: DataFrame, reviews: DataFrame) -> DataFrame:
    """Append labelled queue rows to `examples`, skipping those that were already merged."""
    existing_ids = examples.filter(F.col("origin") == REVIEW).select("example_id")
    return examples.unionByName(
        queue_examples(reviews).join(existing_ids, "example_id", "left_anti")
    )
