"""Table readers and writers. Paths ending in `.csv` use CSV; all other paths use Parquet."""

import io
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial

import pyarrow.csv
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from newsloom.errors import InvalidInputError
from newsloom.functions.dates import parse_date
from newsloom.plans.sizing import (
    create_local_frame,
    collect_small_arrow,
    max_partition_bytes,
)
from newsloom.plans.staging import materialize, run_concurrently
from newsloom.sources import files
from newsloom.sources.files import Paths
from newsloom.sources.large_csv import read_in_parallel
from newsloom.sources.schemas import COLUMN_TYPES, require_columns
from newsloom.sources.warehouse import TABLE_PREFIX, read_warehouse_table

logger = logging.getLogger(__name__)

# RFC 4180 quoting, with whitespace preserved and timestamps at microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Matches everything Spark writes to an output directory: part files, partition directories and marker files.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"
_LINE_NUMBER_COL = "_line_number"


def is_csv(path: str) -> bool:
    """Return whether the path is a CSV file, a CSV directory or a partition of a CSV directory."""
    return re.search(r"\.csv(/[^/]+=[^/]*)*/*$", path, re.IGNORECASE) is not None


def read_table(
    spark: SparkSession, candidate_paths: Paths, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read the first existing candidate path, raising if none exists or a required column is missing.

    A single candidate of the form `table:<name>` is read as a warehouse table.
    """
    frame = _read(spark, candidate_paths, required_cols)
    return frame.drop(_LINE_NUMBER_COL) if _LINE_NUMBER_COL in frame.columns else frame


def read_articles(
    spark: SparkSession,
    candidate_paths: Paths,
    required_cols: Iterable[str] = (),
    id_col: str = "row_id",
) -> DataFrame:
    """Read a table, generating row IDs in read order if `id_col` is missing.

    IDs that depend on the input partitioning are materialized to keep them stable.
    """
    frame = _read(spark, candidate_paths, required_cols)
    if id_col in frame.columns:
        return frame.drop(_LINE_NUMBER_COL)
    if _LINE_NUMBER_COL in frame.columns:
        return frame.withColumnRenamed(_LINE_NUMBER_COL, id_col)
    return materialize(
        frame.select(F.monotonically_increasing_id().alias(id_col), "*"), "numbered"
    )


def _read(
    spark: SparkSession, candidate_paths: Paths, required_cols: Iterable[str]
) -> DataFrame:
    match [candidate_paths] if isinstance(candidate_paths, str) else candidate_paths:
        case [table_name] if table_name.startswith(TABLE_PREFIX):
            return require_columns(
                read_warehouse_table(spark, table_name), required_cols, table_name
            )
    path = files.find_first_existing_path(spark, candidate_paths)
    if is_csv(path):
        return _read_csv(spark, path, required_cols)
    return require_columns(spark.read.parquet(path), required_cols, path)


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table with an explicit schema, skipping schema inference."""
    reader = spark.read.schema(schema)
    return (
        reader.options(**CSV_OPTIONS).csv(path)
        if is_csv(path)
        else reader.parquet(path)
    )


def _read_csv(
    spark: SparkSession, path: str, required_cols: Iterable[str]
) -> DataFrame:
    options, raw_df = CSV_OPTIONS, spark.read.options(**CSV_OPTIONS).csv(path)
    if raw_df.columns and raw_df.columns[-1].endswith("\r"):
        options = CSV_OPTIONS | {"lineSep": "\r\n"}
        raw_df = spark.read.options(**options).csv(path)
    require_columns(raw_df, required_cols, path)
    if files.is_file(spark, path) and files.get_file_size(
        spark, path
    ) > max_partition_bytes(spark):
        if (
            parallel_df := read_in_parallel(
                spark, path, raw_df.columns, options, _LINE_NUMBER_COL
            )
        ) is None:
            logger.warning(
                "%s breaks the rules of CSV quoting, so one task has to read all of it",
                path,
            )
        raw_df = raw_df if parallel_df is None else parallel_df
    casts = {
        name: _cast_csv_column(F.col(name), COLUMN_TYPES[name])
        for name in raw_df.columns
        if name in COLUMN_TYPES
    }
    return raw_df.withColumns(casts)


def _cast_csv_column(column: Column, data_type: str) -> Column:
    if data_type.startswith("array"):
        return F.from_json(column, data_type)
    if data_type == "timestamp":
        return parse_date(column)
    if data_type in ("int", "bigint"):
        # Spreadsheets and pandas write integers as "5.0" when the column contains nulls.
        column = F.regexp_replace(column, r"\.0*$", "")
    return column.try_cast(data_type)


def write_table(
    frame: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Write a table and read it back, overwriting any previous output unless `append` is set.

    Paths containing anything other than Spark output are rejected, so a typo cannot delete unrelated files.
    """
    spark = frame.sparkSession
    _validate_output_path(spark, path)
    nested_types = {}
    if is_csv(path):
        nested_types = {
            field.name: field.dataType
            for field in frame.schema
            if not isinstance(field.dataType, AtomicType)
        }
    serialized_df = frame.withColumns({name: F.to_json(name) for name in nested_types})
    writer = serialized_df.write.mode("append" if append else "overwrite").option(
        "partitionOverwriteMode", "static"
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if is_csv(path):
        writer.options(**CSV_OPTIONS, quoteAll=True).csv(path)
    else:
        writer.parquet(path)
    logger.info("Wrote %s", path)
    written_df = read_with_schema(spark, path, serialized_df.schema)
    return written_df.withColumns(
        {name: F.from_json(name, data_type) for name, data_type in nested_types.items()}
    )


def write_observed(
    frame: DataFrame, path: str, *figures: Column, append: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Call `write_table` and return its result along with one row of aggregate metrics observed during the write."""
    observation = Observation()
    written_df = write_table(frame.observe(observation, *figures), path, append=append)
    return written_df, create_local_frame(
        frame.sparkSession, [list(observation.get.values())], frame.agg(*figures).schema
    )


def has_part_files(spark: SparkSession, path: str) -> bool:
    """Return whether any part files have been written to the table directory."""
    return files.count_names(spark, path, "part-*") > 0


def _validate_output_path(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        return
    if files.is_file(spark, path) or files.count_names(spark, path) > files.count_names(
        spark, path, _SPARK_OUTPUT_GLOB
    ):
        raise InvalidInputError(
            f"{path} holds something other than an earlier output; choose another path"
        )


def write_sheet(frame: DataFrame, path: str, order: str) -> DataFrame:
    """Write a small DataFrame to a single CSV file for manual review or editing. The caller must limit its size.

    The rows are computed once and returned without a CSV round trip, which preserves empty strings.
    """
    arrow_table = collect_small_arrow(frame, "lines in a sheet").sort_by(order)
    buffer = io.BytesIO()
    pyarrow.csv.write_csv(arrow_table, buffer)
    files.write_text(frame.sparkSession, path, buffer.getvalue().decode())
    logger.info("Wrote %s", path)
    return frame.sparkSession.createDataFrame(arrow_table, frame.schema)


def write_reports(
    spark: SparkSession, output: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute reports concurrently and write each to `<output>/reports/<name>.csv`."""

    def write_report(name: str) -> None:
        write_table(reports[name](), f"{output}/reports/{name}.csv")

    run_concurrently(spark, [partial(write_report, name) for name in reports])
