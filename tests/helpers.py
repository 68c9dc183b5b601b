"""Test helpers for building small DataFrames and comparing results."""

import io
import itertools
import math
import tracemalloc
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from newsloom.plans.sizing import create_local_frame
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.tables import read_table


def table(spark, schema, *rows):
    return create_local_frame(spark, rows, schema)


def collect_records(frame):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def collect_tuples(frame, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        (tuple(row.values()) for row in collect_records(selected_df)), key=_order
    )


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    frame = spark.createDataFrame(
        list(enumerate(values)), f"index int, value {data_type}"
    )
    return [
        value
        for _, value in collect_tuples(
            frame.select("index", function(frame["value"]).alias("result"))
        )
    ]


def stored(data_dir, table_name):
    """Read the rows of a sample table without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_report(spark, output_dir, name):
    """Read the rows of a report written by a job."""
    return collect_records(read_table(spark, f"{output_dir}/reports/{name}.csv"))


def get_physical_plan(frame):
    """Return the physical plan as a string."""
    with session_settings(
        frame.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        with redirect_stdout(io.StringIO()) as stdout:
            frame.explain()
    return stdout.getvalue()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{Path(data_dir) / table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows, ignoring order and floating-point rounding."""
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted(rows, key=lambda row: _order(_row_sort_key(row)))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} differs from {expected_row}"


def _row_sort_key(row):
    return sorted(
        (row[name] for name in sorted(row)), key=lambda value: isinstance(value, float)
    )


def _order(values):
    return [(value is not None, type(value).__name__, value) for value in values]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def measure_peak_memory(function, *args):
    """Return the peak memory allocated by Python and NumPy during a call, in bytes."""
    tracemalloc.start()
    try:
        function(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


class Stop(Exception):
    """Raised to simulate process termination."""


def fail_on_nth_call(function, n):
    """Wrap `function` so that the nth call raises `Stop` instead of running it."""
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise Stop
        return function(*args, **kwargs)

    return wrapper


@contextmanager
def session_settings(spark, settings):
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
