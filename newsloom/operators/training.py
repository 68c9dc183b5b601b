"""Build and validate training sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.labels import is_valid_label
from newsloom.functions.shares import percentage
from newsloom.functions.text import normalize_text, or_empty
from newsloom.functions.urls import looks_like_url
from newsloom.operators.cleaning import article_text
from newsloom.plans.quantiles import median_from_counts
from newsloom.plans.sizing import create_local_frame
from newsloom.sources.schemas import optional_column, require_columns

MANUAL = "manual"
KEYWORD = "keyword"
REVIEW = "review"
KEYWORD_THRESHOLD = 0.5
MAX_URL_SHARE = 0.8
# Candidate label and text column names, in order of preference.
LABEL_CANDIDATES = ("topic_id", "predicted_label_id", "label", "topic", "category")
TEXT_CANDIDATES = (
    "combined_text",
    "processed_text",
    "text",
    "description",
    "title",
    "content",
)


def manual_examples(manual: DataFrame) -> DataFrame:
    """Convert manually labelled rows to examples with `origin`, `example_id`, `text`, `language_code` and `label`."""
    return require_columns(manual, ["text", "label"], "The manual labels").select(
        F.lit(MANUAL).alias("origin"),
        F.col("line_id").alias("example_id"),
        "text",
        optional_column(manual, "language_code").alias("language_code"),
        "label",
    )


def confident_labels(
    labelled: DataFrame, threshold: float = KEYWORD_THRESHOLD
) -> DataFrame:
    """Return the classified articles whose confidence is at least `threshold`."""
    return labelled.filter(
        F.col("predicted_label_id").isNotNull()
        & (F.col("prediction_confidence") >= threshold)
    )


def keyword_examples(
    labelled: DataFrame,
    threshold: float = KEYWORD_THRESHOLD,
    language_col: str = "language",
) -> DataFrame:
    """Convert keyword-labelled articles that meet `threshold` to examples, each with its `keyword_confidence`."""
    return confident_labels(labelled, threshold).select(
        F.lit(KEYWORD).alias("origin"),
        F.col("row_id").alias("example_id"),
        article_text(labelled).alias("text"),
        optional_column(labelled, language_col).alias("language_code"),
        F.col("predicted_label_id").alias("label"),
        F.col("prediction_confidence").alias("keyword_confidence"),
    )


def union_examples(manual: DataFrame, weak: DataFrame | None = None) -> DataFrame:
    """Union manual examples that have a valid label with weakly labelled ones, without weighting or deduplication."""
    examples = manual.filter(is_valid_label(F.col("label")))
    return (
        examples
        if weak is None
        else examples.unionByName(weak, allowMissingColumns=True)
    )


def training_union(
    manual: DataFrame, weak: DataFrame | None = None, *, normalize: bool = True
) -> DataFrame:
    """Return `union_examples` with the text prepared for vocabulary building.

    Text is normalized by language if `normalize` is set; otherwise only nulls are replaced, with ''.
    """
    examples = union_examples(manual, weak)
    text = (
        normalize_text(F.col("text"), F.col("language_code"))
        if normalize
        else or_empty("text")
    )
    return examples.withColumn("text", text).drop("language_code")


def training_mix(examples: DataFrame) -> DataFrame:
    """Return counts and percentages by origin and label, with "all" subtotals and balanced class weights."""
    # Pre-aggregate so that the cube's 4x row expansion applies to a few groups rather than every example.
    group_counts = examples.groupBy(
        "origin", F.col("label").cast("string").alias("label")
    ).count()
    counts = (
        group_counts.cube("origin", "label")
        .agg(F.sum("count").alias("n_examples"))
        .fillna("all")
    )
    n_examples = F.col("n_examples")
    global_window = Window.partitionBy()
    is_label_total = (F.col("origin") == "all") & (F.col("label") != "all")
    total = F.max(n_examples).over(global_window)
    n_labels = F.sum(is_label_total.cast("int")).over(global_window)
    return counts.withColumns(
        {
            "pct": percentage(n_examples, total),
            "class_weight": F.when(is_label_total, total / (n_labels * n_examples)),
        }
    )


def resolve_column(
    frame: DataFrame, candidates: Sequence[str], role: str, require_values: bool = True
) -> str:
    """Return the first candidate column that exists and, if `require_values` is set, has a non-null value."""
    for name in candidates:
        if name in frame.columns and not (
            require_values and frame.filter(F.col(name).isNotNull()).isEmpty()
        ):
            return name
    raise InvalidInputError(
        f"No usable {role} column; expected one of {list(candidates)} among {frame.columns}"
    )


def validate_text_column(
    frame: DataFrame, text_col: str, max_url_share: float = MAX_URL_SHARE
) -> None:
    """Raise `InvalidInputError` if the fraction of URL-like values in `text_col` exceeds `max_url_share`."""
    url_share = frame.agg(F.avg(looks_like_url(text_col).cast("int"))).first()[0]
    if url_share is not None and url_share > max_url_share:
        raise InvalidInputError(
            f"{url_share:.0%} of the values in {text_col!r} are URLs, not article text"
        )


def labelled_examples(
    articles: DataFrame, text_col: str | None = None, label_col: str | None = None
) -> DataFrame:
    """Return `row_id`, `text` and `label` for the articles with a valid label.

    Unspecified columns are resolved from the candidate lists. A text column resolved this way is also validated.
    """
    label = F.col(
        label_col or resolve_column(articles, LABEL_CANDIDATES, "label")
    ).try_cast("int")
    labelled = articles.filter(is_valid_label(label))
    if text_col is None:
        text_col = resolve_column(labelled, TEXT_CANDIDATES, "text")
        validate_text_column(labelled, text_col)
    return labelled.select(
        "row_id", or_empty(text_col).alias("text"), label.alias("label")
    )


def _length_stats() -> list[Column]:
    mean = F.sum(F.col("length") * F.col("count")) / F.sum("count")
    return [
        mean.alias("mean_length"),
        median_from_counts("length").alias("median_length"),
    ]


def text_length_stats(
    frame: DataFrame, text_col: str = "text", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the text count and the mean and median length in code points, treating null as ''."""
    histogram = frame.groupBy(*by, F.length(or_empty(text_col)).alias("length")).count()
    return histogram.groupBy(*by).agg(
        F.zeroifnull(F.sum("count")).alias("n_texts"), *_length_stats()
    )


def profile_text_columns(
    frame: DataFrame,
    candidates: Sequence[str] = TEXT_CANDIDATES,
    max_url_share: float = MAX_URL_SHARE,
) -> DataFrame:
    """Report whether each candidate text column exists and would be chosen or rejected, with length statistics."""
    present_cols = [name for name in candidates if name in frame.columns]
    map_args = [expr for name in present_cols for expr in (F.lit(name), F.col(name))]
    texts = frame.select(
        F.explode(F.create_map(*map_args).cast("map<string, string>")).alias(
            "candidate", "text"
        )
    )
    column_stats = (
        texts.groupBy("candidate", F.length(or_empty("text")).alias("length"))
        .agg(
            F.count("*").alias("count"),
            F.count("text").alias("n_values"),
            F.count_if(looks_like_url("text")).alias("n_urls"),
        )
        .groupBy("candidate")
        .agg(
            F.sum("n_values").alias("n_values"),
            (F.sum("n_urls") / F.sum("count")).alias("url_share"),
            *_length_stats(),
        )
    )
    column_metadata = create_local_frame(
        frame.sparkSession,
        [
            (name, preference, name in present_cols)
            for preference, name in enumerate(candidates)
        ],
        "candidate string, preference int, present boolean",
    )
    first_usable = F.min(F.when(F.col("n_values") > 0, F.col("preference"))).over(
        Window.partitionBy()
    )
    return column_metadata.join(column_stats, "candidate", "left").select(
        "candidate",
        "present",
        F.zeroifnull("n_values").alias("n_values"),
        F.col("preference").eqNullSafe(first_usable).alias("chosen"),
        "url_share",
        (F.col("url_share") > max_url_share).alias("rejected"),
        "mean_length",
        "median_length",
    )
