"""Discover topics in English articles and reassign them with reviewer corrections."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.text import TEXT_COLUMNS, snippet
from newsloom.models.features import TOPIC_VECTORIZER
from newsloom.models.storage import load_model, save_model
from newsloom.models.topics import TopicModel, TopicTrainer
from newsloom.operators import confidence, naming, review
from newsloom.operators.cleaning import article_text
from newsloom.operators.languages import filter_english, strict_english
from newsloom.operators.sampling import SEED
from newsloom.operators.trends import value_distribution
from newsloom.plans.sizing import create_local_frame, ensure_parallelism
from newsloom.plans.staging import materialize, run_concurrently
from newsloom.sources import files
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Languages, Taxonomy
from newsloom.sources.schemas import optional_column
from newsloom.sources.tables import (
    read_articles,
    write_reports,
    write_sheet,
    write_table,
)

TEXT_SOURCES = {
    "combined": TEXT_COLUMNS,
    "title": ("title",),
    "description": ("description",),
}
REPORTED_THRESHOLDS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
MODEL_TEXT_COLUMN = "_model_text"
_PAIR_SCHEMA = "model_topic_id int, label int, label_name string"


@dataclass(frozen=True)
class EnglishSelection:
    """Settings for selecting the articles and text columns used as topic model input."""

    text_source: str = "combined"
    language_col: str = "language"
    id_col: str = "id"
    strict_english: bool = False
    english_threshold: float = 0.6
    english_min_words: int = 3

    def read(self, spark: SparkSession, articles: Paths) -> DataFrame:
        """Read the selected articles with their text in `MODEL_TEXT_COLUMN`. Fails if there are none."""
        if self.text_source not in TEXT_SOURCES:
            raise InvalidInputError(
                f"Unknown text source {self.text_source!r}; choose among {list(TEXT_SOURCES)}"
            )
        text_cols = TEXT_SOURCES[self.text_source]
        corpus = read_articles(
            spark, articles, [self.id_col, self.language_col, *text_cols]
        )
        with_text_df = corpus.withColumn(
            MODEL_TEXT_COLUMN, article_text(corpus, text_cols)
        )
        english_df = filter_english(with_text_df, "prefix", self.language_col)
        if self.strict_english:
            filtered_df = strict_english(
                english_df,
                MODEL_TEXT_COLUMN,
                self.english_threshold,
                self.english_min_words,
            )
            english_df = filtered_df.drop("ascii_ratio", "ascii_words")
        if english_df.isEmpty():
            raise InvalidInputError("No English article remains")
        return ensure_parallelism(english_df)


def fit_topics(
    english: DataFrame, languages: Languages, n_topics: int = 6, seed: int = SEED
) -> TopicModel:
    """Fit a topic model to the selected articles, excluding the stop words of every language."""
    vectorizer = replace(TOPIC_VECTORIZER, stop_words=languages.all_stop_words())
    return TopicTrainer(vectorizer, n_topics, seed=seed).fit(english, MODEL_TEXT_COLUMN)


def assign_topics(
    english: DataFrame, model: TopicModel, taxonomy: Taxonomy
) -> DataFrame:
    """Add topic proportions, the dominant `model_topic_id`, and its label as `topic_id` and `topic_label`."""
    label = model.label_of("topic_id")
    topic_cols = {
        "model_topic_id": F.col("topic_id"),
        "topic_id": label,
        "topic_label": taxonomy.name_of(label),
    }
    return (
        model.assign(english, MODEL_TEXT_COLUMN)
        .withColumns(topic_cols)
        .drop(MODEL_TEXT_COLUMN)
    )


def write_top_words(spark: SparkSession, model: TopicModel, output: str) -> None:
    """Write `top_words.csv` with one row of terms per topic."""
    top_words_df = create_local_frame(
        spark, enumerate(model.top_words()), "topic_id int, top_words string"
    )
    write_sheet(top_words_df, f"{output}/top_words.csv", "topic_id")


def write_review_sheet(
    english: DataFrame,
    model: TopicModel,
    taxonomy: Taxonomy,
    output: str,
    id_col: str = "id",
    seed: int = SEED,
) -> DataFrame:
    """Write and return `review_sheet.csv`. Articles are drawn first, so only those drawn are scored."""
    sample_df = assign_topics(
        review.sample_for_review(english, seed=seed), model, taxonomy
    )
    sheet = review.topic_review_sheet(sample_df, model.top_words(), id_col)
    return write_sheet(sheet, f"{output}/review_sheet.csv", "review_id")


def discover_topics(
    spark: SparkSession,
    articles: Paths,
    languages: str,
    topics: str,
    model: str,
    output: str,
    selection: EnglishSelection = EnglishSelection(),
    n_topics: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a topic model; write its assignments, top words, a review sheet and reports."""
    english_df = selection.read(spark, articles)
    taxonomy = Taxonomy.read(spark, topics)
    topic_model = fit_topics(
        english_df, Languages.read(spark, languages), n_topics, seed
    )
    assignments_df, *_ = run_concurrently(
        spark,
        [
            partial(
                write_table,
                assign_topics(english_df, topic_model, taxonomy),
                f"{output}/discovered.parquet",
            ),
            partial(save_model, spark, topic_model, model),
            partial(write_top_words, spark, topic_model, output),
            partial(
                write_review_sheet,
                english_df,
                topic_model,
                taxonomy,
                output,
                selection.id_col,
                seed,
            ),
        ],
    )
    write_reports(spark, output, _build_confidence_reports(assignments_df))
    return assignments_df


def name_topics(
    spark: SparkSession,
    articles: Paths,
    reviews: str,
    topics: str,
    model: str,
    output: str,
    selection: EnglishSelection = EnglishSelection(),
) -> DataFrame:
    """Map a saved model's topics one-to-one to the labels that reviewers gave their articles.

    The mapping is saved with the model and used by later runs; the topics themselves are unchanged. Writes
    each topic's name and top words to `topic_names.csv`, and every selected article with its topic label
    to `named.parquet`. Returns reviewed article counts per topic and label, with mapped pairs flagged `chosen`.
    """
    topic_model = load_model(spark, TopicModel, model)
    taxonomy = Taxonomy.read(spark, topics)
    n_topics = len(topic_model.topic_terms)
    id_col = selection.id_col
    reviews_df = read_articles(
        spark, reviews, [id_col, "corrected_topic"], id_col="review_id"
    )
    english_df = selection.read(spark, articles)
    # Score only the reviewed articles to derive the mapping; score all articles once it is known.
    with_corrections_df = review.with_corrections(
        english_df.select(*{"row_id", id_col, MODEL_TEXT_COLUMN}),
        reviews_df,
        id_col,
        n_topics,
    )
    scored_df = topic_model.assign(
        ensure_parallelism(
            materialize(
                with_corrections_df.dropna(subset=["corrected_topic"]), "reviewed"
            )
        ),
        MODEL_TEXT_COLUMN,
    )
    counts = naming.topic_label_counts(
        scored_df, "topic_id", "corrected_topic", n_topics
    )
    labelled_model = replace(
        topic_model, labels=naming.optimal_label_assignment(counts)
    )

    topic_rows = [
        (
            topic,
            label,
            taxonomy.names.get(label),
            counts[topic][label],
            sum(counts[topic]),
            words,
        )
        for topic, (label, words) in enumerate(
            zip(labelled_model.labels, labelled_model.top_words(), strict=True)
        )
    ]
    sheet = create_local_frame(
        spark,
        topic_rows,
        f"{_PAIR_SCHEMA}, n_agreeing bigint, n_reviewed bigint, top_words string",
    )
    write_tasks = [
        partial(
            write_table,
            assign_topics(english_df, labelled_model, taxonomy),
            f"{output}/named.parquet",
        ),
        partial(write_sheet, sheet, f"{output}/topic_names.csv", "model_topic_id"),
        partial(save_model, spark, labelled_model, model),
    ]
    run_concurrently(spark, write_tasks)
    contingency_rows = [
        (
            topic,
            label,
            taxonomy.names.get(label),
            n,
            sum(topic_counts[label] for topic_counts in counts),
            labelled_model.labels[topic] == label,
        )
        for topic, row in enumerate(counts)
        for label, n in enumerate(row)
    ]
    return create_local_frame(
        spark,
        contingency_rows,
        f"{_PAIR_SCHEMA}, n bigint, n_label bigint, chosen boolean",
    )


def assign_corrected_topics(
    spark: SparkSession,
    articles: Paths,
    topics: str,
    model: str,
    output: str,
    reviews: str | None = None,
    selection: EnglishSelection = EnglishSelection(),
) -> DataFrame:
    """Assign topics with a saved model, apply corrections from completed review sheets and write the result.

    No corrections are applied if the review file is missing or has no `corrected_topic` column. Entries
    that are not a valid topic id are reported instead of applied.
    """
    topic_model = load_model(spark, TopicModel, model)
    n_topics = len(topic_model.topic_terms)
    taxonomy = Taxonomy.read(spark, topics)
    reviews_df = None
    if reviews and files.exists(spark, reviews):
        reviews_df = read_articles(spark, reviews, id_col="review_id")

    assignments_df = assign_topics(
        selection.read(spark, articles), topic_model, taxonomy
    )
    corrected_df = review.apply_corrections(
        assignments_df, reviews_df, taxonomy, selection.id_col, n_topics
    )
    stored_df = write_table(corrected_df, f"{output}/assignments.parquet")
    reports = {
        "topic_distribution": partial(value_distribution, stored_df, "topic_label"),
        **_build_confidence_reports(stored_df),
    }
    if reviews_df is not None and "corrected_topic" in reviews_df.columns:
        reports["invalid_corrections"] = partial(
            review.invalid_entries, reviews_df, "corrected_topic", n_topics
        )
    write_reports(spark, output, reports)
    return stored_df


def _build_confidence_reports(
    assignments_df: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    predictions = assignments_df.select(
        "row_id",
        "topic_label",
        F.col("topic_id").alias("prediction"),
        F.col("topic_conf").alias("confidence"),
        snippet(optional_column(assignments_df, "title"), 70, "...").alias("snippet"),
    )
    return {
        "confidence_summary": partial(confidence.confidence_summary, predictions),
        "confidence_thresholds": partial(
            confidence.threshold_curve, predictions, REPORTED_THRESHOLDS
        ),
        "confidence_extremes": partial(confidence.confidence_extremes, predictions),
    }
