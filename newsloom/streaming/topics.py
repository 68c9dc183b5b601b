"""Streaming jobs that label incoming articles and ingest corrections from review sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.dates import utc_date
from newsloom.operators import review
from newsloom.operators.keywords import label_by_english_keywords
from newsloom.plans.sizing import ensure_parallelism
from newsloom.plans.upsert import Upsert
from newsloom.sources.batches import BatchTable
from newsloom.sources.lookups import Taxonomy
from newsloom.sources.schemas import SCHEMAS
from newsloom.streaming.runner import TriggerConfig, read_stream, run_stream

LABELLED = BatchTable(
    "labelled",
    f"{SCHEMAS['world_articles']}, predicted_label_id int, predicted_label_name string, "
    "prediction_confidence double, keyword_hits int",
)
DAILY = BatchTable(
    "daily",
    "day date, predicted_label_name string, n_articles bigint, total_confidence double",
    Upsert(["day", "predicted_label_name"], sums=["n_articles", "total_confidence"]),
)
CORRECTIONS = BatchTable(
    "corrections",
    "id string, review_id bigint, corrected_topic int, n_corrections bigint",
    review.CORRECTION_UPSERT,
)
INVALID = BatchTable("invalid", SCHEMAS["reviews"])


def count_topics(
    spark: SparkSession,
    articles: str,
    topics: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append keyword-labelled articles to the `labelled` table and upsert per-topic counts into `daily`.

    Late-arriving articles are counted under their collection date. Articles without one are stored but not counted.
    """
    taxonomy = Taxonomy.read(spark, topics)

    def write_batch(batch_df: DataFrame, output_dir: str, batch_id: int) -> None:
        LABELLED.write(
            label_by_english_keywords(ensure_parallelism(batch_df), taxonomy),
            output_dir,
            batch_id,
        )
        labelled_df = LABELLED.read(spark, output_dir, batch_id)
        metrics = labelled_df.filter(F.col("collected_at").isNotNull()).select(
            utc_date("collected_at").alias("day"),
            "predicted_label_name",
            F.lit(1).alias("n_articles"),
            F.col("prediction_confidence").alias("total_confidence"),
        )
        DAILY.write(metrics, output_dir, batch_id)

    run_stream(
        read_stream(spark, articles, SCHEMAS["world_articles"], pace),
        write_batch,
        output,
        pace,
    )
    mean_confidence = F.col("total_confidence") / F.col("n_articles")
    return (
        DAILY.read(spark, output)
        .withColumn("mean_confidence", mean_confidence)
        .drop("total_confidence")
    )


def take_corrections(
    spark: SparkSession,
    reviews: str,
    topics: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest valid correction for each article ID into the `corrections` table.

    Rows whose correction is not a valid topic ID are quarantined in the `invalid` table.
    """
    taxonomy = Taxonomy.read(spark, topics)

    def write_batch(batch_df: DataFrame, output_dir: str, batch_id: int) -> None:
        CORRECTIONS.write(review.valid_corrections(batch_df), output_dir, batch_id)
        INVALID.write(
            review.invalid_entries(batch_df, "corrected_topic"), output_dir, batch_id
        )

    run_stream(
        read_stream(spark, reviews, SCHEMAS["reviews"], pace), write_batch, output, pace
    )
    return CORRECTIONS.read(spark, output).select(
        "id",
        "review_id",
        F.col("corrected_topic").alias("topic_id"),
        taxonomy.name_of("corrected_topic").alias("topic_label"),
        "n_corrections",
    )
