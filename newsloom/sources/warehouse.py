"""Warehouse tables bucketed and sorted by `row_id` for shuffle-free joins.

A corpus is repeatedly filtered and joined with new labels, which are much smaller than its text.
Bucketing it once avoids reshuffling the text. The bucket key is always `row_id` because it is unique:
bucketing by URL or title would skew a third of the corpus into one bucket. Joins on those columns use
only the IDs and the join key, and the result is joined back to the text (see `filter_bucketed_articles`).

Every job accepts `table:<name>` in place of a path to read a warehouse table.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.plans.sizing import estimated_task_count
from newsloom.sources.schemas import require_columns

TABLE_PREFIX = "table:"
BUCKET_KEY = "row_id"


def read_warehouse_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table from the session catalog, raising if it does not exist. `TABLE_PREFIX` is optional."""
    table_name = table_name.removeprefix(TABLE_PREFIX)
    if not spark.catalog.tableExists(table_name):
        raise MissingInputError(f"There is no warehouse table {table_name}")
    return spark.table(table_name)


def get_bucket_count(frame: DataFrame) -> int | None:
    """Return the bucket count if `frame` reads a single table bucketed by `row_id`, otherwise None."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    if (
        leaves.size() != 1
        or leaves.head().nodeName() != "LogicalRelation"
        or leaves.head().catalogTable().isEmpty()
    ):
        return None
    bucket_spec = leaves.head().catalogTable().get().bucketSpec()
    is_bucketed_by_id = (
        bucket_spec.isDefined()
        and bucket_spec.get().bucketColumnNames().mkString(",") == BUCKET_KEY
    )
    return bucket_spec.get().numBuckets() if is_bucketed_by_id else None


def write_bucketed_table(
    frame: DataFrame,
    table_name: str,
    n_buckets: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Create and return a table with one sorted file per bucket, at `path` or in the warehouse directory.

    Tables with equal bucket counts join without a shuffle. The default count is based on the input size.
    """
    spark = frame.sparkSession
    table_name = table_name.removeprefix(TABLE_PREFIX)
    if spark.catalog.tableExists(table_name):
        raise InvalidInputError(
            f"The warehouse table {table_name} exists already; choose another name"
        )
    n_buckets = n_buckets or estimated_task_count(frame)
    # Repartitioning uses the same hash as bucketing, so each task writes one bucket, not a small file per bucket.
    repartitioned_df = require_columns(frame, [BUCKET_KEY]).repartition(
        n_buckets, BUCKET_KEY
    )
    writer = (
        repartitioned_df.write.format("parquet")
        .bucketBy(n_buckets, BUCKET_KEY)
        .sortBy(BUCKET_KEY)
    )
    (writer.option("path", path) if path else writer).saveAsTable(table_name)
    return spark.table(table_name)


def filter_bucketed_articles(articles: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Keep the bucketed articles that match `filter_df` and add its extra columns. Only `filter_df` is shuffled."""
    extra_cols = [name for name in filter_df.columns if name not in articles.columns]
    joined_df = articles.join(filter_df.select(BUCKET_KEY, *extra_cols), BUCKET_KEY)
    return joined_df.select(*[f"`{name}`" for name in articles.columns + extra_cols])
