"""Read a large CSV file with multiline fields in parallel.

Spark reads such a file in a single task, because a task that starts mid-file cannot tell whether it is
inside a quoted field. That depends only on how many preceding lines have an odd number of quotes, so
this module reads the file as text, counts those lines per split, and derives each line's quote state
from a prefix sum over the splits. Most lines are complete records; only fragments of multiline records
are shuffled for reassembly. Spark's CSV parser then parses the records.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.plans.joins import skew_aware_join
from newsloom.plans.staging import materialize

# An RFC 4180 record: each field is either quoted, with inner quotes doubled, or contains no quotes.
# `from_csv` treats U+FFFF as the end of a record, so files containing it also fall back to the default reader.
_FIELD_PATTERN = r'(?:(?:"[^"\x{FFFF}]*+")++|[^",\x{FFFF}]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def read_in_parallel(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    options: Mapping[str, object],
    line_number_col: str,
) -> DataFrame | None:
    """Read the records after the header as string columns, preceded by `line_number_col`, ascending in file order.

    `path` is a file, or a folder of part files split at any line boundary, even inside a quoted field. Parts are
    ordered by the first number in their names (unnumbered parts first), then by name.

    Returns None if the file violates the quoting rules. Quote parity is unreliable in that case, and only
    a sequential read reproduces Spark's lenient parsing.
    """
    lines = _read_numbered_lines(spark, path)
    line = F.col("line")
    n_odd_before = F.col("n_odd") - F.col("is_odd")
    starts_in_quotes = n_odd_before % 2 == 1
    ends_in_quotes = F.col("n_odd") % 2 == 1
    balanced_line = F.concat(
        *(
            F.when(starts_in_quotes, '"').otherwise(""),
            line,
            F.when(ends_in_quotes, '"').otherwise(""),
        )
    )
    is_blank_header = (F.col("number") == 0) & line.isin("", "\r")
    if not lines.filter(
        ~balanced_line.rlike(_RECORD_PATTERN)
        | (F.col("all_odd") % 2 == 1)
        | is_blank_header
    ).isEmpty():
        return None

    is_fragment = starts_in_quotes | ends_in_quotes
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "line")))["line"], "\n"
    )
    reassembled = (
        lines.filter(is_fragment)
        .groupBy(F.shiftright(n_odd_before, 1))
        .agg(F.min("number"), record_text)
    )
    records = (
        lines.filter(~is_fragment)
        .select("number", "line")
        .union(reassembled.drop(reassembled.columns[0]))
    )
    if options["lineSep"] == "\r\n":
        records = records.withColumn("line", F.regexp_replace(line, r"\r\z", ""))
    schema = ", ".join(f"field{index} string" for index in range(len(columns)))
    fields = F.from_csv(
        line,
        schema,
        {name: str(value) for name, value in options.items() if name != "lineSep"},
    )
    parsed = records.filter((F.col("number") > 0) & (line != "")).select(
        F.col("number") - 1, F.inline(F.array(fields))
    )
    return parsed.toDF(line_number_col, *columns)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `number` and quote parity.

    `is_odd` flags lines with an odd number of quotes; `n_odd` is its running sum and `all_odd` its file total.
    """
    line = F.col("value")
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    raw_lines = spark.read.text(path, lineSep="\n").select(
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        line.alias("line"),
        (n_quotes % 2).alias("is_odd"),
    )
    lines = materialize(
        raw_lines.withColumn("n_odd", _running_sum("is_odd")), "csv-lines"
    )

    # Neither counter resets between splits in a task, so rebase both on their values at each split's first line.
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("n_lines"),
        F.sum("is_odd").alias("own_odd"),
        F.min("number").alias("first_number"),
        F.min(F.col("n_odd") - F.col("is_odd")).alias("first_odd"),
    )
    part_number = F.regexp_extract("split.file_name", r"\d+", 0).try_cast("bigint")
    preceding_window = Window.orderBy(part_number, "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = split_stats.select(
        "split",
        (
            F.zeroifnull(F.sum("n_lines").over(preceding_window))
            - F.col("first_number")
        ).alias("more_lines"),
        (
            F.zeroifnull(F.sum("own_odd").over(preceding_window)) - F.col("first_odd")
        ).alias("more_odd"),
        F.sum("own_odd").over(Window.partitionBy()).alias("all_odd"),
    )
    global_counters = {
        "number": F.col("number") + F.col("more_lines"),
        "n_odd": F.col("n_odd") + F.col("more_odd"),
    }
    return skew_aware_join(
        lines, materialize(offsets, "csv-splits"), "split", "inner", id_col="number"
    ).withColumns(global_counters)


def _running_sum(column: str) -> Column:
    @F.arrow_udf("bigint")
    def task_running_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for values in map(pa.Array.to_numpy, batches):
            yield pa.array(total + np.cumsum(values, dtype=np.int64))
            total += int(values.sum())

    return task_running_sum.asNondeterministic()(column)
