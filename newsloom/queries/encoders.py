"""Queries for text encoder input preparation, classifier head training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.labels import is_valid_label
from newsloom.functions.text import or_empty
from newsloom.jobs import encoders as jobs
from newsloom.jobs import training_sets
from newsloom.models import inference, tokens
from newsloom.operators.training import profile_text_columns
from newsloom.plans.sizing import ensure_parallelism
from newsloom.plans.staging import work_folder
from newsloom.sources.catalog import Catalog

# Subword vocabulary file under TOKENIZER_DIR, and its start-of-text and end-of-text token IDs.
TOKENIZER_FILE = "word_bpe_49k.json"
START_ID, END_ID = 49406, 49407


def _select_split_columns(df: DataFrame) -> DataFrame:
    return df.select("label", "split", F.col("draw_no").cast("int"), "row_id", "text")


def training_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which text column of the labelled world articles training would use, and whether it is suitable."""
    return profile_text_columns(
        Catalog(spark, data_dir)
        .table("world_articles")
        .filter(is_valid_label(F.col("label")))
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the labelled world articles per class and split them into train and test sets."""
    articles_path = Catalog(spark, data_dir).path("world_articles")
    return _select_split_columns(
        training_sets.prepare_training_set(
            spark, articles_path, work_folder(spark, "training-set")
        )
    )


def prepare_english_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the labelled English headlines per class and split them into train and test sets."""
    articles_path = Catalog(spark, data_dir).path("world_articles")
    return _select_split_columns(
        training_sets.prepare_english_training_set(
            spark, articles_path, work_folder(spark, "headlines")
        )
    )


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each world article's description into fixed-length subword IDs with an attention mask."""
    tokenizer_uri = tokens.tokenizer_path(TOKENIZER_FILE).as_uri()
    articles = Catalog(spark, data_dir).texts("world_articles")
    encoded = tokens.encode_tokens(
        articles,
        "description",
        tokenizer_uri,
        start_id=START_ID,
        end_id=END_ID,
        by_word=True,
    )
    return encoded.select("row_id", "input_ids", "attention_mask", "n_tokens")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each world headline using batch inference with the keyword scorer."""
    catalog = Catalog(spark, data_dir)
    taxonomy = catalog.taxonomy()
    headlines = catalog.table("world_articles").select(
        "row_id", or_empty("title").alias("text")
    )
    return inference.score_texts(
        ensure_parallelism(headlines),
        "text",
        inference.keyword_scorer(taxonomy),
        taxonomy,
    )


def score_long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each world article's full description by pooling keyword scores across overlapping token windows."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "long-texts")
    tokenizer_uri = tokens.tokenizer_path(TOKENIZER_FILE).as_uri()
    scored = jobs.score_long_articles(
        spark,
        table_path("world_articles"),
        table_path("topics"),
        tokenizer_uri,
        output_dir,
        text_cols=["description"],
        by_word=True,
    )
    return scored.select(
        "row_id",
        "n_tokens",
        "n_windows",
        "predicted_label_id",
        "confidence",
        "first_window_label_id",
    )


def train_encoder_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier head on stored embeddings and return its predictions for the labelled world articles."""
    table_path = Catalog(spark, data_dir).path
    output_dir = work_folder(spark, "encoder-head")
    predictions = jobs.train_encoder_head(
        spark, table_path("world_articles"), table_path("model_outputs"), output_dir
    )
    return predictions.select(
        "row_id",
        "label",
        "split",
        F.col("prediction").alias("predicted_label"),
        "confidence",
    )
