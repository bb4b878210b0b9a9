"""An equi-join that handles data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from foliolake.runtime import can_broadcast, create_local_df

# Size each salt bucket at 1/N of an average partition, since several buckets can hash to the same partition.
SPLITS_PER_PARTITION = 8


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[Row]:
    """Collect the hash and salt bucket count of each key that fills at least two buckets.

    The number of such keys is at most half the total bucket count.
    """
    total_buckets = SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.groupBy(key_hash.alias("key")).count()
    row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    return (
        key_counts.select("key", floor(row_fraction * total_buckets).alias("pieces"))
        .filter("pieces > 1")
        .collect()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup``.

    A small enough lookup is left for Spark to broadcast. Otherwise, one scan of the join keys detects the
    hot keys. Their rows are salted using the ``spread_by`` column, which must vary within a key, and only
    their lookup rows are replicated to every salt bucket. The salt is a hash, so task retries are deterministic.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    keys = list(keys)
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    if can_broadcast(lookup) or not (hot_keys := _find_hot_keys(df, key_hash)):
        return df.join(lookup, keys, how)

    hot_keys_df = broadcast(
        create_local_df(df.sparkSession, hot_keys, "_hash bigint, _pieces bigint")
    )
    n_buckets = coalesce("_pieces", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, key_hash == col("_hash"), "left")
            .withColumn("_salt", salt)
            .drop("_hash", "_pieces")
        )

    row_salt = pmod(xxhash64(spread_by), n_buckets)
    exploded_salts = explode(sequence(lit(0), n_buckets - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup, exploded_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )
