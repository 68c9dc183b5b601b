"""Joins between a large, possibly skewed table and a lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.plans.sizing import (
    collect_small,
    fits_broadcast,
    input_bytes,
    materialize_local,
    num_shuffle_partitions,
    create_local_frame,
)

# Limits each salted key to a quarter of the average number of rows per task.
_SALTS_PER_TASK = 4
# Enough input for a few hundred sampled rows per task even if every row is a long article.
_SAMPLED_BYTES_PER_TASK = 4 * 1024 * 1024
_MIN_HOT_SAMPLES = 50


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    id_col: str = "row_id",
) -> DataFrame:
    """Join `df` to `lookup` on `key` without sending all rows of a hot key to one task.

    The lookup table is broadcast if it fits the threshold. Otherwise hot keys are salted with a hash
    of `id_col`, and the matching lookup row is replicated for each salt. AQE skew join handling
    cannot be relied on here: it skips joins whose other side ends in an aggregate.
    `how` must be inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup):
        joined = df.join(F.broadcast(lookup), key, how)
    else:
        joined = _salted_join(df, lookup, key, how, id_col)
    added_cols = [name for name in joined.columns if name not in df.columns]
    return joined.select(*[f"`{name}`" for name in df.columns + added_cols])


def join_details(
    selected: DataFrame, details: DataFrame, key: str = "row_id"
) -> DataFrame:
    """Enrich a few selected rows from a large table, broadcasting them to avoid shuffling that table.

    Selecting rows on narrow columns and fetching the text afterwards keeps the text out of earlier sorts and joins.
    """
    return F.broadcast(materialize_local(selected, "picked rows")).join(details, key)


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, id_col: str
) -> DataFrame:
    hot_keys = _hot_keys(df, key)
    if hot_keys is None:
        return df.join(lookup, key, how)

    # Equal keys of different types hash differently, so cast both sides to the sampled key's type.
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))

    def with_salt_count(join_side: DataFrame) -> DataFrame:
        joined = join_side.join(
            F.broadcast(hot_keys), key_hash == F.col("_key_hash"), "left"
        )
        return joined.fillna({"_salts": 1}).drop("_key_hash")

    salted = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(id_col), F.col("_salts"))
    )
    replicated = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the hashes and salt counts of any hot keys, collected once so that both join sides agree.

    Salts are allocated in proportion to row counts, so the total number of salts bounds the number of hot keys.
    """
    n_partitions = num_shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0, n_partitions * _SAMPLED_BYTES_PER_TASK / max(1, input_bytes(df))
    )
    counts = (
        df.select(F.xxhash64(key).alias("_key_hash"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    key_fraction = F.try_divide("count", counts.agg(F.sum("count")).scalar())
    salt_counts = counts.withColumn(
        "_salts", F.ceil(key_fraction * (_SALTS_PER_TASK * n_partitions))
    )
    hot_keys = salt_counts.filter(
        (F.col("_salts") > 1) & (F.col("count") >= _MIN_HOT_SAMPLES)
    ).drop("count")
    hot_key_rows = collect_small(
        hot_keys, "hot keys", 2 * _SALTS_PER_TASK * n_partitions
    )
    return (
        create_local_frame(df.sparkSession, hot_key_rows, hot_keys.schema)
        if hot_key_rows
        else None
    )
