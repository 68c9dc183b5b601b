from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.plans import ranking, sizing, staging
from newsloom.plans.arrays import sum_over_tasks
from newsloom.plans.joins import skew_aware_join
from newsloom.plans.quantiles import exact_quantiles
from newsloom.sources.tables import read_table, write_table
from tests.helpers import session_settings, table, collect_tuples

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 1000
    )
    return spark.range(N_ROWS).select(
        F.col("id").alias("row_id"),
        key.alias("key"),
        (F.hash("id") % 5000).alias("value"),
    )


def get_max_partition_rows(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return max(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, without_broadcasts, how):
    lookup_df = spark.range(0, 1000, 3).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    joined_df = skew_aware_join(skewed, lookup_df, "key", how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed.join(lookup_df, "key", how), *joined_df.columns
    )


def test_hot_key_is_spread_across_partitions(spark, skewed, without_broadcasts):
    lookup_df = spark.range(1000).select(F.col("id").alias("key"))
    assert get_max_partition_rows(skewed.join(lookup_df, "key", "left")) > N_ROWS / 2
    assert (
        get_max_partition_rows(skew_aware_join(skewed, lookup_df, "key")) < N_ROWS * 0.4
    )


def test_bucketed_row_numbers_match_single_window_with_less_skew(skewed):
    df = skewed.withColumn("group", F.col("row_id") % 10 == 0)
    numbered_df = ranking.with_row_number(
        df, ["group"], ["value", "row_id"], ranking.range_bucket(df, "value")
    )
    window = Window.partitionBy("group")
    expected_df = df.select(
        "row_id",
        F.row_number().over(window.orderBy("value", "row_id")),
        F.count("*").over(window),
    )
    assert collect_tuples(
        numbered_df, "row_id", "position", "position_total"
    ) == collect_tuples(expected_df)
    assert get_max_partition_rows(numbered_df.filter("position > 0")) < N_ROWS * 0.6


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(1)
    samples = {
        "smooth": rng.normal(size=1001),
        "tied": rng.integers(3, size=500) / 3,
        "one": [2.0],
        "two": [0.0, 1.0],
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "odd": 0.6789,
        "highest": 1.0,
    }
    quantiles_df = exact_quantiles(
        table(spark, "name string, value double", *rows, ("one", None)),
        ["name"],
        "value",
        probabilities,
    )
    assert {name: values for name, *values in quantiles_df.collect()} == {
        name: pytest.approx(
            np.quantile(values, list(probabilities.values())), abs=1e-12
        )
        for name, values in samples.items()
    }


@pytest.mark.parametrize("n", [20, 1500])
def test_multi_stage_top_n_matches_order_by_limit(skewed, monkeypatch, n):
    monkeypatch.setattr(ranking, "_MAX_MERGED_ROWS", 50)
    order = [F.desc("value"), "row_id"]
    assert (
        ranking.top_n_rows(skewed, order, n).collect()
        == skewed.orderBy(*order).limit(n).collect()
    )


def test_first_per_key_does_not_mix_values_across_rows(spark):
    df = table(
        spark,
        "`odd.name` string, key string, id int",
        ("late", "a", 2),
        (None, "a", 1),
        ("x", None, 4),
        ("y", None, 3),
    )
    assert collect_tuples(
        ranking.first_per_key(df, ["key"], ["id"], F.count("*").alias("n"))
    ) == [
        (None, "a", 1, 2),
        ("y", None, 3, 2),
    ]


@pytest.mark.parametrize("arrays_per_sum", [1000, 2])
def test_arrays_are_summed_over_all_tasks(spark, monkeypatch, arrays_per_sum):
    monkeypatch.setattr("newsloom.plans.arrays._MAX_ARRAYS_PER_SUM", arrays_per_sum)

    def count_per_bin(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 6000, minlength=6000)
                for batch in batches
            ),
            np.zeros(6000),
        )

    assert (
        sum_over_tasks(spark.range(18_000, numPartitions=5), count_per_bin, (2, 3000))
        == 3
    ).all()
    assert (sum_over_tasks(spark.range(0), count_per_bin, (2, 3000)) == 0).all()


def test_collect_small_raises_above_max_rows(spark):
    with pytest.raises(InvalidInputError, match="at most 5 classes"):
        sizing.collect_small(spark.range(6), "classes", max_rows=5)


def test_materialize_local_preserves_timestamps(spark):
    timestamps_df = spark.range(2).select(F.timestamp_micros("id").alias("instant"))
    assert collect_tuples(
        sizing.materialize_local(timestamps_df, "instants")
    ) == collect_tuples(timestamps_df)


def test_single_large_csv_file_is_repartitioned(spark, tmp_path):
    write_table(
        spark.range(40_000, numPartitions=1).select(F.sha2(F.hex("id"), 256)),
        f"{tmp_path}/large.csv",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        df = read_table(spark, f"{tmp_path}/large.csv")
        assert sizing.saturates_cluster(df) and get_max_partition_rows(df) == 40_000
        assert get_max_partition_rows(sizing.ensure_parallelism(df)) < 2_000


def test_only_inputs_with_few_splits_are_repartitioned(spark):
    medium_df = spark.range(1_000_000, numPartitions=1)
    large_df = spark.range(10**12)
    assert (
        sizing.ensure_parallelism(medium_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert sizing.ensure_parallelism(large_df) is large_df


def test_repartition_evenly_balances_partitions_and_skips_small_inputs(spark):
    n_cores = spark.sparkContext.defaultParallelism
    small_df = spark.range(10)
    balanced_df = sizing.repartition_evenly(
        spark.range(n_cores * 100_000, numPartitions=n_cores + 1).filter(
            F.col("id") < n_cores * 100
        )
    )
    assert (
        get_max_partition_rows(balanced_df) == 100
        and sizing.repartition_evenly(small_df) is small_df
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = staging.materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_non_local_master_requires_checkpoint_dir():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert staging.shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        staging.shared_folder(make_fake_session("yarn"))
