"""Input table schemas, and column validation that runs before any processing."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError

SCHEMAS = {
    "search_responses": (
        "response_id bigint, country string, topic string, month_start date, status int, body string, "
        "fetched_at timestamp"
    ),
    "feed_fetches": "fetch_id bigint, feed_name string, status int, body string, fetched_at timestamp",
    "regional_articles": (
        "row_id bigint, source string, source_name string, country string, topic string, year int, "
        "month int, title string, description string, url string, published_at string, domain string, "
        "language string, tone double, collected_at timestamp"
    ),
    "world_articles": (
        "row_id bigint, id string, source string, language string, title string, description string, "
        "url string, published string, year int, collected_at timestamp, label int"
    ),
    "url_replies": (
        "url string, location string, head_status int, head_error string, get_status int, get_error string"
    ),
    "past_link_checks": "url string, status int, ok string, final_url string, error string, elapsed double",
    "manual_labels": "line_id bigint, text string, language_code string, label int",
    "reviews": (
        "review_id bigint, review_round int, id string, language_code string, title string, "
        "description string, shown_label int, corrected_topic string, manual_label string, notes string"
    ),
    "model_outputs": "row_id bigint, probs array<double>, logits array<float>, embedding array<float>",
    "topics": "label bigint, label_name string, keywords array<struct<lang: string, keyword: string>>",
    "languages": "code string, name string, stop_words array<string>, models array<string>",
    "collector_settings": "kind string, name string, value string",
}

# Data types of non-string columns, applied by column name in any CSV file.
COLUMN_TYPES = {
    **dict.fromkeys(
        (
            "row_id",
            "line_id",
            "review_id",
            "example_id",
            "response_id",
            "fetch_id",
            "payload_id",
        ),
        "bigint",
    ),
    **dict.fromkeys(
        ("year", "month", "position", "title_length", "review_round", "keyword_hits"),
        "int",
    ),
    **dict.fromkeys(("status", "head_status", "get_status"), "int"),
    **dict.fromkeys(
        ("label", "shown_label", "old_label", "topic_id", "model_topic_id"), "int"
    ),
    **dict.fromkeys(
        (
            "predicted_label_id",
            "ml_predicted_label_id",
            "keyword_label_id",
            "model_label_id",
        ),
        "int",
    ),
    **dict.fromkeys(
        (
            "tone",
            "elapsed",
            "topic_conf",
            "confidence",
            "old_confidence",
            "language_confidence",
        ),
        "double",
    ),
    **dict.fromkeys(
        (
            "prediction_confidence",
            "ml_prediction_confidence",
            "keyword_confidence",
            "model_confidence",
        ),
        "double",
    ),
    **dict.fromkeys(("collected_at", "fetched_at"), "timestamp"),
    **dict.fromkeys(("probs", "topic_probs"), "array<double>"),
    **dict.fromkeys(("logits", "embedding"), "array<float>"),
    **dict.fromkeys(("stop_words", "models"), "array<string>"),
    "keywords": "array<struct<lang: string, keyword: string>>",
    "keyword_scores": "array<int>",
    "month_start": "date",
}


def require_columns(
    df: DataFrame, required: Iterable[str], description: str = "The input"
) -> DataFrame:
    """Return `df` unchanged, or raise `InvalidInputError` if any required column is missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise InvalidInputError(
            f"{description} lacks the columns {missing}; it has {df.columns}"
        )
    return df


def optional_column(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the named column if `df` has it, otherwise a null literal of type `data_type`."""
    return F.col(name) if name in df.columns else F.lit(None).cast(data_type)
