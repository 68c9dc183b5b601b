"""End-to-end study pipeline: label two raw corpora, infer publication years and compare the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.jobs import reports
from newsloom.jobs import topics as topic_jobs
from newsloom.jobs.corpus import finish_corpus
from newsloom.jobs.multilingual import label_multilingual
from newsloom.models.storage import save_model
from newsloom.operators.trends import stack_corpora
from newsloom.operators.years import infer_year
from newsloom.plans.staging import run_concurrently
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Languages
from newsloom.sources.tables import write_table

_SHARED_COLUMNS = (
    *("row_id", "year", "year_method", "model_topic_id", "model_confidence"),
    *("topic_id", "topic_label", "confidence", "label_source"),
)
_CLASSIFIER_COLUMNS = {
    "model_label_id": "model_topic_id",
    "predicted_label_id": "topic_id",
    "predicted_label_name": "topic_label",
    "prediction_confidence": "confidence",
    "prediction_source": "label_source",
}


def run_topic_study(
    spark: SparkSession,
    regional: Paths,
    world: Paths,
    link_results: str,
    manual_labels: str,
    reviews: str,
    topics: str,
    languages: str,
    output: str,
    more_date_spellings: bool = False,
) -> DataFrame:
    """Assign topics and publication years to both corpora, then compare them.

    Regional articles are processed as in `finish-corpus` and labelled by a classifier trained on them,
    using their detected languages. English world articles are labelled by a topic model and corrected
    from completed review sheets. Intermediate outputs and models are written to the `regional` and `world`
    folders, and the final corpora to `regional.parquet` and `world.parquet`. Returns the year and topic
    of every article.
    """

    def process_regional() -> DataFrame:
        folder = f"{output}/regional"
        finish_corpus(
            spark,
            regional,
            link_results,
            languages,
            topics,
            folder,
            more_date_spellings=more_date_spellings,
        )
        labelled_df = label_multilingual(
            spark,
            f"{folder}/finished.parquet",
            manual_labels,
            topics,
            f"{folder}/labels",
            language_col="language_code",
        )
        return write_table(
            labelled_df.withColumnsRenamed(_CLASSIFIER_COLUMNS), f"{folder}.parquet"
        )

    def process_world() -> DataFrame:
        folder = f"{output}/world"
        model_path = f"{output}/world/model.json"
        english_df = topic_jobs.EnglishSelection().read(spark, world)
        save_model(
            spark,
            topic_jobs.fit_topics(english_df, Languages.read(spark, languages)),
            model_path,
        )
        assignments_df = topic_jobs.assign_corrected_topics(
            spark, world, topics, model_path, folder, reviews
        )
        label_source = F.when(F.col("corrected_topic").isNotNull(), "review").otherwise(
            "topic_model"
        )
        labelled_df = assignments_df.withColumns(
            {"model_confidence": F.col("topic_conf"), "label_source": label_source}
        )
        dated_df = infer_year(
            labelled_df, "published", more_spellings=more_date_spellings
        )
        return write_table(
            dated_df.withColumnRenamed("topic_conf", "confidence"), f"{folder}.parquet"
        )

    corpora = dict(
        zip(
            ("regional", "world"),
            run_concurrently(spark, [process_regional, process_world]),
            strict=True,
        )
    )
    reports.compare_corpora(
        spark, f"{output}/regional.parquet", f"{output}/world.parquet", output
    )
    return stack_corpora(
        {name: corpus.select(*_SHARED_COLUMNS) for name, corpus in corpora.items()}
    )
