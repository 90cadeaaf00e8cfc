"""Skew-resistant joins that keep tasks balanced even when one key has a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabreg.runtime import fits_broadcast, write_through

SALT = "_salt"

# Salting a key into buckets smaller than this costs more than it saves.
_MIN_SHARE_ROWS = 64


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Materialize `lookup_df`, then use a broadcast join if it fits or `salted_join` otherwise."""
    materialized_df = write_through(lookup_df)
    if fits_broadcast(materialized_df):
        return df.join(broadcast(materialized_df), list(on), how)
    return salted_join(df, materialized_df, on, salt_source, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_source: Column,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `df` to balance tasks."""
    salted_df, replicated_df = salt_hot_keys(df, lookup_df, on, salt_source, counts)
    return salted_df.join(replicated_df, [*on, SALT], how).drop(SALT)


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_source: Column,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add the join key `SALT` to both sides to split keys larger than an average partition.

    A hot key's rows are bucketed by the hash of `salt_source`, and its `lookup_df` rows are
    replicated for each salt. There are fewer hot keys than shuffle partitions, which bounds the
    size of the broadcast key list. Pass `counts`, a table of keys with their row `count`, to skip
    the counting pass.
    """
    counts = df.groupBy(*on).count() if counts is None else counts
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = counts.agg(
        greatest(F.sum("count") / num_partitions, lit(_MIN_SHARE_ROWS))
    ).scalar()
    hot_keys = broadcast(
        counts.filter(col("count") > rows_per_salt).select(
            *on, ceil(col("count") / rows_per_salt).cast("int").alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, list(on), "left")
            .withColumn(SALT, salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(xxhash64(salt_source), num_salts).cast("int"))
    return salted_df, add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
