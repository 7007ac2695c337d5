"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from homeward.operators.sizing import Measured, materialize_with_size
from homeward.runtime import materialize, get_shuffle_partitions

# A hot key is split into salt buckets this many times smaller than an average task's input.
_SKEW_BUCKETS_PER_TASK = 8


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an equi-join in which null keys match each other, keeping the key columns of ``left_df``."""
    right_key_names = {key: f"_right_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_key_names.items()
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_key_names), condition, how
    ).drop(*right_key_names.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per join key, using null-safe equality.

    The lookup is materialized and broadcast if it is small enough. Otherwise both sides are shuffled, and rows
    with hot keys are salted with a hash of their partition id and ``salt_cols``, so even identical rows can be
    distributed across tasks. The salt is deterministic, so a retried task sends each row to the same partition.
    """
    lookup = materialize_with_size(lookup)
    if lookup.fits_broadcast:
        return null_safe_join(df, broadcast(lookup.rows), join_keys, how)

    hot_keys_df = broadcast(_find_hot_keys(df, join_keys))
    num_buckets = coalesce("_shares", lit(1))
    salt = pmod(xxhash64(spark_partition_id(), *salt_cols), num_buckets)
    salted_df = null_safe_join(df, hot_keys_df, join_keys, "left").withColumn(
        "_salt", salt
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_lookup_df = null_safe_join(
        lookup.rows, hot_keys_df, join_keys, "left"
    ).withColumn("_salt", all_salts)
    return null_safe_join(
        salted_df, replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt", "_shares")


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than fit in one salt bucket, and the number of buckets each needs.

    There are fewer hot keys than buckets, so the partition count bounds the result size regardless of the data.
    """
    key_counts_df = materialize(df.groupBy(*join_keys).agg(count("*").alias("_rows")))
    total_rows = key_counts_df.agg(F.sum("_rows")).first()[0] or 1
    bucket_size = ceil(
        total_rows / (_SKEW_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    return key_counts_df.filter(f"_rows > {bucket_size}").selectExpr(
        *join_keys, f"ceil(_rows / {bucket_size}) AS _shares"
    )
