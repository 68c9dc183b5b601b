"""Queries that read full articles from bucketed warehouse tables. The tables are session-scoped."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import warehouse as jobs
from newsloom.operators.confidence import decode_scores
from newsloom.operators.keywords import label_by_english_keywords
from newsloom.plans.sizing import estimated_task_count
from newsloom.plans.staging import run_concurrently, work_folder
from newsloom.sources.catalog import Catalog
from newsloom.sources.warehouse import TABLE_PREFIX, write_bucketed_table


def _write_cobucketed_tables(
    output_dir: str, corpus: DataFrame, *label_dfs: DataFrame
) -> list[str]:
    def write_table(df: DataFrame) -> str:
        table_name = f"newsloom_{uuid.uuid4().hex}"
        write_bucketed_table(
            df, table_name, estimated_task_count(corpus), f"{output_dir}/{table_name}"
        )
        return TABLE_PREFIX + table_name

    return run_concurrently(
        corpus.sparkSession, [partial(write_table, df) for df in (corpus, *label_dfs)]
    )


def disputed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the world articles whose stored classifier prediction and keyword label differ, with their text."""
    catalog = Catalog(spark, data_dir)
    output_dir = work_folder(spark, "disputed")
    predictions = decode_scores(catalog.table("model_outputs"), "probs").select(
        "row_id", "prediction", "confidence"
    )
    keyword_labels = label_by_english_keywords(
        catalog.texts("world_articles"), catalog.taxonomy()
    )
    label_dfs = predictions.toDF(*jobs.LABELLING_COLUMNS), keyword_labels.select(
        *jobs.LABELLING_COLUMNS
    )
    tables = _write_cobucketed_tables(
        output_dir, catalog.table("world_articles"), *label_dfs
    )
    disagreements = jobs.export_disputed_articles(spark, *tables, output_dir)
    return disagreements.select(
        "row_id",
        "title",
        "description",
        "prediction",
        "confidence",
        "old_label",
        "old_confidence",
    )


def dropped_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional articles dropped by the link filter, with their text and link state (broken or unchecked)."""
    catalog = Catalog(spark, data_dir)
    output_dir = work_folder(spark, "dropped")
    (articles_table,) = _write_cobucketed_tables(
        output_dir, catalog.table("regional_articles")
    )
    dropped = jobs.export_dropped_articles(
        spark, articles_table, catalog.path("past_link_checks"), output_dir
    )
    return dropped.select("row_id", "title", "description", "url", "link_state")
