"""Jobs for training, held-out error analysis and inference with encoder-based topic classifiers."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.labels import is_valid_label
from newsloom.functions.scores import is_finite_vector
from newsloom.functions.text import TEXT_COLUMNS
from newsloom.models import windows
from newsloom.models.head import EMBEDDING_SIZE, train_head
from newsloom.models.inference import onnx_scorer, score_texts
from newsloom.models.storage import save_model
from newsloom.models.tokens import MAX_LENGTH, exceeds_length, subword_ids
from newsloom.operators import evaluation
from newsloom.operators.cleaning import article_text
from newsloom.operators.sampling import SEED, TEST_FRACTION, stratified_split
from newsloom.plans.sizing import ensure_parallelism
from newsloom.plans.staging import materialize
from newsloom.sources import files
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Taxonomy
from newsloom.sources.schemas import optional_column
from newsloom.sources.tables import (
    read_articles,
    read_table,
    write_observed,
    write_reports,
    write_table,
)

VALIDATION_FRACTION = 0.15


def train_encoder_head(
    spark: SparkSession,
    articles: Paths,
    embeddings: str,
    output: str,
    topics: str | None = None,
    embedding_size: int = EMBEDDING_SIZE,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier on precomputed embeddings, select it on the validation set and evaluate on the test set.

    Writes `model.json`, `predictions.parquet` and an error analysis of the test set, which includes
    class names if `topics` is given.
    """
    corpus = read_articles(spark, articles, ["label"])
    vectors = read_table(spark, embeddings, ["row_id", "embedding"]).select(
        "row_id", "embedding"
    )
    labels = corpus.filter(is_valid_label(F.col("label"))).select("row_id", "label")
    examples = vectors.filter(
        is_finite_vector(F.col("embedding"), embedding_size)
    ).join(labels, "row_id")
    splits = materialize(
        stratified_split(examples, test_share, VALIDATION_FRACTION, seed=seed).drop(
            "draw_no"
        ),
        "split",
    )

    head = train_head(
        _filter_split(splits, "train"),
        _filter_split(splits, "validation"),
        embedding_size,
    )
    save_model(spark, head, f"{output}/model.json")
    predictions = write_table(
        head.predict(splits).drop("embedding"), f"{output}/predictions.parquet"
    )
    texts = corpus.select(
        "row_id", optional_column(corpus, "description").alias("text")
    )
    taxonomy = Taxonomy.read(spark, topics) if topics else Taxonomy.numbered()
    _write_error_analysis(_filter_split(predictions, "test"), texts, taxonomy, output)
    return predictions


def score_articles(
    spark: SparkSession,
    articles: Paths,
    topics: str,
    model: str,
    tokenizer: str,
    output: str,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    max_length: int = MAX_LENGTH,
    batch_size: int = 32,
) -> DataFrame:
    """Label a corpus with an ONNX encoder and write the result to `scored.parquet`.

    Model input is limited to `max_length` tokens; the `truncated` column flags longer articles.
    """
    corpus = ensure_parallelism(read_articles(spark, articles, text_cols))
    load_scorer = onnx_scorer(
        spark, files.find_first_existing_path(spark, model), tokenizer, max_length
    )
    text = article_text(corpus, text_cols, skip_nulls=True)
    scored = score_texts(
        corpus, text, load_scorer, Taxonomy.read(spark, topics), batch_size=batch_size
    )
    flagged = scored.withColumn(
        "truncated", exceeds_length(spark, text, tokenizer, max_length)
    )
    return write_table(flagged, f"{output}/scored.parquet")


def score_long_articles(
    spark: SparkSession,
    articles: Paths,
    topics: str,
    tokenizer: str,
    output: str,
    model: Callable[[], windows.WindowScorer] | str | None = None,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    windowing: windows.WindowConfig = windows.WindowConfig(),
    batch_size: int = 32,
    by_word: bool = False,
) -> DataFrame:
    """Label articles of any length by mean-pooling the logits of overlapping token windows.

    `model` is the path to an ONNX encoder or a callable that loads a window scorer. If omitted, windows
    are scored with the topics' English keywords. `by_word` is passed to `subword_ids`. Writes each `row_id`
    and its label to `window_scores.parquet`, and reports how often that label differs from the first window's.
    """
    corpus = ensure_parallelism(read_articles(spark, articles, text_cols))
    taxonomy = Taxonomy.read(spark, topics)
    if isinstance(model, str):
        model = windows.onnx_window_scorer(
            spark, files.find_first_existing_path(spark, model), tokenizer
        )
    load_scorer = model or windows.keyword_window_scorer(spark, taxonomy, tokenizer)
    ids = subword_ids(
        spark, article_text(corpus, text_cols, skip_nulls=True), tokenizer, by_word
    )
    pooled = windows.pool_windows(
        windows.score_windows(
            windowing.cut(corpus, ids), load_scorer, batch_size=batch_size
        )
    )
    label = F.col("predicted_label_id")
    predictions, metrics = write_observed(
        pooled.withColumn("predicted_label_name", taxonomy.name_of(label)),
        f"{output}/window_scores.parquet",
        F.count("*").alias("n_articles"),
        F.count_if(F.col("n_windows") > 1).alias("n_long"),
        F.count_if(label != F.col("first_window_label_id")).alias("n_decided_later"),
    )
    write_reports(spark, output, {"long_articles": lambda: metrics})
    return predictions


def _filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(F.col("split") == split)


def _write_error_analysis(
    test_df: DataFrame, texts: DataFrame, taxonomy: Taxonomy, output: str
) -> None:
    reports = {
        "class_report": partial(evaluation.class_report, test_df),
        "confusion_matrix": lambda: evaluation.confusion_rates(
            evaluation.confusion_matrix(test_df)
        ),
        "prediction_analysis": partial(
            evaluation.prediction_analysis,
            test_df.join(texts, "row_id"),
            taxonomy,
            "text",
        ),
    }
    write_reports(test_df.sparkSession, output, reports)
