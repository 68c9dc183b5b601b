"""Label articles using per-topic keyword lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.keywords import DEFAULT_LANGUAGE, keyword_counts
from newsloom.functions.labels import UNCLASSIFIED
from newsloom.functions.literals import literal
from newsloom.functions.scores import argmax
from newsloom.functions.shares import percentage
from newsloom.functions.text import TEXT_COLUMNS, collapse_whitespace
from newsloom.operators.cleaning import article_text
from newsloom.sources.lookups import Taxonomy
from newsloom.sources.schemas import optional_column

MIN_CONFIDENCE = 0.3
FALLBACK_THRESHOLD = 0.5
# Added to the denominator of the fallback confidence, which puts a two-way tie just below 0.5.
FALLBACK_EPSILON = 1e-6
SCORES_COL = "keyword_scores"


def keyword_scores(
    articles: DataFrame,
    taxonomy: Taxonomy,
    language_col: str = "language",
    text_cols: Sequence[str] = TEXT_COLUMNS,
    *,
    whole_words: bool = False,
) -> DataFrame:
    """Add `keyword_scores`: the number of matching keywords per topic, in the article's language.

    Keywords match as substrings of the lower-cased text unless `whole_words` is set.
    """
    text = F.lower(article_text(articles, text_cols))
    language = optional_column(articles, language_col)
    return articles.withColumn(
        SCORES_COL, keyword_counts(text, language, taxonomy.lexicon(), whole_words)
    )


def english_keyword_scores(
    articles: DataFrame,
    taxonomy: Taxonomy,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    *,
    whole_words: bool = False,
) -> DataFrame:
    """Add `keyword_scores` using only the English keywords, after collapsing whitespace in the text."""
    text = collapse_whitespace(F.lower(article_text(articles, text_cols)))
    lexicon = {DEFAULT_LANGUAGE: taxonomy.keywords_in(DEFAULT_LANGUAGE)}
    return articles.withColumn(
        SCORES_COL, keyword_counts(text, F.lit(DEFAULT_LANGUAGE), lexicon, whole_words)
    )


def explode_keyword_scores(scored: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Explode keyword scores to long format: one row per `row_id` and `label`, with its `score`."""
    exploded = scored.select(
        "row_id", F.posexplode(SCORES_COL).alias("position", "score")
    )
    return exploded.select(
        "row_id", _label_at(F.col("position"), taxonomy).alias("label"), "score"
    )


def _label_at(position: Column, taxonomy: Taxonomy) -> Column:
    return F.get(literal(taxonomy.labels, "array<int>"), position)


def _best_topic(taxonomy: Taxonomy) -> tuple[Column, Column, Column]:
    """Return the top-scoring label (the lowest label on a tie), its score, and the sum of all scores."""
    scores = F.col(SCORES_COL)
    total = sum(
        (scores[position] for position in range(len(taxonomy.labels))), F.lit(0)
    )
    return _label_at(argmax(scores), taxonomy), F.array_max(scores), total


def confident_topic(taxonomy: Taxonomy, min_confidence: float) -> Column:
    """Return the top label by `keyword_scores` if its share of all hits is at least `min_confidence`, else null."""
    label, hits, total = _best_topic(taxonomy)
    return F.when(F.try_divide(hits, total) >= min_confidence, label)


def keyword_label(
    scored: DataFrame, taxonomy: Taxonomy, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Predict a label from `keyword_scores`, using the top score's share of all hits as the confidence.

    An article without hits, or below `min_confidence`, is "Unclassified" with a null id.
    """
    label, hits, total = _best_topic(taxonomy)
    confidence = F.try_divide(hits, total)
    is_classified = confidence >= min_confidence
    return scored.withColumns(
        {
            "predicted_label_id": F.when(is_classified, label),
            "predicted_label_name": F.when(
                is_classified, taxonomy.name_of(label)
            ).otherwise(UNCLASSIFIED),
            "prediction_confidence": F.when(is_classified, confidence).otherwise(0.0),
            "keyword_hits": F.when(is_classified, hits).otherwise(0),
        }
    )


def label_by_english_keywords(
    articles: DataFrame, taxonomy: Taxonomy, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Apply `english_keyword_scores`, then `keyword_label`. Also supports streaming DataFrames."""
    return keyword_label(
        english_keyword_scores(articles, taxonomy), taxonomy, min_confidence
    ).drop(SCORES_COL)


def label_by_own_keywords(
    articles: DataFrame,
    taxonomy: Taxonomy,
    language_col: str = "language",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Apply `keyword_scores` in each article's language, then `keyword_label`."""
    return keyword_label(
        keyword_scores(articles, taxonomy, language_col), taxonomy, min_confidence
    ).drop(SCORES_COL)


def keyword_fallback(
    scored: DataFrame,
    taxonomy: Taxonomy,
    threshold: Column | float = FALLBACK_THRESHOLD,
) -> DataFrame:
    """Override `model_label_id` with the top `keyword_scores` label where `model_confidence` is below `threshold`.

    A single hit is enough, even if the keyword confidence is lower than the model's. `prediction_source`
    records which of the two produced the label.
    """
    label, hits, total = _best_topic(taxonomy)
    use_fallback = (F.col("model_confidence") < threshold) & (hits > 0)
    final_label = F.when(use_fallback, label).otherwise(F.col("model_label_id"))
    confidence = F.when(use_fallback, hits / (total + FALLBACK_EPSILON)).otherwise(
        F.col("model_confidence")
    )
    return scored.withColumns(
        {
            "predicted_label_id": final_label,
            "predicted_label_name": taxonomy.name_of(final_label),
            "prediction_confidence": confidence,
            "prediction_source": F.when(use_fallback, "keyword_fallback").otherwise(
                "ml_model"
            ),
        }
    )


def prediction_sources(
    scored: DataFrame, taxonomy: Taxonomy, threshold_pcts: Sequence[int] = (40, 50)
) -> DataFrame:
    """Summarize `keyword_fallback` by threshold, prediction source and final label, with "all" subtotals.

    `n_doubtful` counts the predictions below the threshold, and `n_overruled` those whose label changes.
    """
    with_thresholds = scored.withColumn(
        "threshold_pct", F.explode(literal(list(threshold_pcts), "array<int>"))
    )
    threshold = F.col("threshold_pct") / 100
    final_label = F.col("predicted_label_id")
    stats = (
        keyword_fallback(with_thresholds, taxonomy, threshold)
        .groupBy("threshold_pct", "prediction_source", final_label)
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("model_confidence") < threshold).alias("doubtful"),
            F.count_if(final_label != F.col("model_label_id")).alias("overruled"),
            F.sum("prediction_confidence").alias("total"),
            F.min("prediction_confidence").alias("least"),
        )
    )
    for name, value in (
        ("prediction_source", F.col("prediction_source")),
        ("label", final_label.cast("string")),
    ):
        stats = stats.withColumn(name, F.explode(F.array(value, F.lit("all"))))
    return stats.groupBy("threshold_pct", "prediction_source", "label").agg(
        F.sum("n").alias("n_articles"),
        percentage(
            F.sum("n"), F.max(F.sum("n")).over(Window.partitionBy("threshold_pct"))
        ).alias("pct"),
        F.sum("doubtful").alias("n_doubtful"),
        F.sum("overruled").alias("n_overruled"),
        (F.sum("total") / F.sum("n")).alias("mean_confidence"),
        F.min("least").alias("min_confidence"),
    )


def keyword_summary(labelled: DataFrame) -> DataFrame:
    """Summarize keyword classification coverage and confidence in one row."""
    is_classified = F.col("predicted_label_id").isNotNull()
    confidence = F.when(is_classified, F.col("prediction_confidence"))
    return labelled.agg(
        F.count("*").alias("n_articles"),
        F.count_if(is_classified).alias("n_classified"),
        F.count_if(~is_classified).alias("n_unclassified"),
        percentage(F.count_if(is_classified), F.count("*")).alias("classified_pct"),
        F.avg(confidence).alias("mean_confidence"),
        F.count_if(confidence > 0.6).alias("n_high"),
        F.count_if(confidence.between(0.4, 0.6)).alias("n_medium"),
        F.count_if(confidence < 0.4).alias("n_low"),
    )
