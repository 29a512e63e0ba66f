"""Helpers for joining a large, possibly skewed DataFrame to one of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tianguis.functions import bitsets
from tianguis.sources.scratch import checkpoint_rows
from tianguis.sources.sizing import repartition_by_keys, cluster_within_partitions
from tianguis.sources.tables import hash_bucket

MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row overhead in a broadcast table, excluding the values.
ROW_OVERHEAD_BYTES = 48
# Number of salt buckets per key in a lookup join.
SHARES = 8
# Bloom filter size in words. Gives a 2% false positive rate at three million keys.
FILTER_WORDS = 2**19


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialise and measure a join side, and add a broadcast hint only if it is small.

    Spark cannot predict that a filter or aggregate of a large table is small, and would shuffle
    the other side before finding out. A side that is too large falls back to a sort-merge join,
    where adaptive query execution (AQE) splits skewed keys.
    """
    rows = checkpoint_rows(rows)
    return broadcast(rows) if _is_broadcastable(rows) else rows.hint("merge")


def filter_by_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` is in the single column of ``keys_df``. Both must be integers.

    If ``keys_df`` is too large to broadcast, a fixed-size Bloom filter is broadcast instead, and
    only the rows that pass it are shuffled for the exact semi join.
    """
    keys_df = checkpoint_rows(keys_df.toDF("sought"))
    lookup_key = col("sought")
    if _is_broadcastable(keys_df):
        return rows.join(broadcast(keys_df), key == lookup_key, "semi")
    word, bits = _bloom_filter_entry(lookup_key)
    bloom_df = keys_df.groupBy(word.alias("filter_word")).agg(
        bit_or(bits).alias("filter_bits")
    )
    word, bits = _bloom_filter_entry(key)
    might_contain = (word == col("filter_word")) & (
        bits.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    candidates = rows.join(broadcast(bloom_df), might_contain, "semi")
    return candidates.join(keys_df.hint("merge"), key == lookup_key, "semi")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    bounded: bool = False,
) -> DataFrame:
    """Left join to a lookup table while keeping tasks small.

    A small lookup table is broadcast, which preserves the partitioning of ``rows``. Otherwise both
    sides are repartitioned into partitions sized by row count. AQE would coalesce those by byte
    size, so it is bypassed, and skew is handled by salting each key on the ``salt_by`` columns.
    Rows from a ``bounded`` scan are sorted before the shuffle.
    """
    lookup_df = checkpoint_rows(lookup_df)
    if _is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), "left")
    n_rows = rows.count() + SHARES * lookup_df.count()
    salted_keys = [*keys, "share"]
    rows = cluster_within_partitions(rows, keys) if bounded else rows
    rows = rows.withColumn("share", hash_bucket(salt_by, SHARES))
    lookup_df = lookup_df.withColumn("share", explode(lit(list(range(SHARES)))))
    rows, lookup_df = (
        repartition_by_keys(side, salted_keys, n_rows) for side in (rows, lookup_df)
    )
    return rows.join(lookup_df.hint("shuffle_hash"), salted_keys, "left").drop("share")


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, so that Spark can still split skewed keys.

    AQE only splits a skewed join when both sides come directly from a shuffle. Reusing the
    aggregate's partitioning would send all rows of a key to one task, so it is repartitioned.
    """
    return rows.join(agg_df.repartition(xxhash64(*keys)), list(keys), how)


def _is_broadcastable(rows: DataFrame) -> bool:
    row_bytes = octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def _bloom_filter_entry(key: Column) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    key = key.cast("bigint")
    bit1, bit2, bit3 = (
        bitsets.of(pmod(F.hash(key, lit(seed)), 63)) for seed in range(3)
    )
    return pmod(xxhash64(key), FILTER_WORDS), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
