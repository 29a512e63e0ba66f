"""Fuzzy join that finds all name pairs within edit distance two, without a cross join.

Each name is split into segments. Two edits affect at most two segments, so masking the right two
leaves the same text in both names. That text is the blocking key for the join. It retains most of
the name, so a common prefix such as "Ciudad" does not create a large bucket, and the number of keys
per name is bounded regardless of its length.

Many names can still share a key, such as numbered names. The masked segments of a match must also
be within two edits, so they are split and masked recursively until the bucket is small enough.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    sequence,
    substr,
    xxhash64,
)

from tianguis.operators.joins import join_aggregate
from tianguis.sources.scratch import drop_materialised, materialise

MAX_EDITS = 2
MAX_PIECES = 12
MAX_BUCKET_SIZE = 64

# Possible length changes, in characters, of the two masked segments.
_LENGTH_DELTAS = [
    (first, second)
    for first, second in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS
]


def fuzzy_join_names(
    left: DataFrame,
    left_name_col: str,
    right: DataFrame,
    right_name_col: str,
    on: Sequence[str],
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the distinct pairs that match on ``on`` and whose names are within two edits.

    Matching is case-insensitive, and the Levenshtein distance is added as ``distance``. The left
    side generates more keys per row, so it should be the smaller one. ``max_bucket`` only affects
    performance, not the result.
    """
    candidates = find_candidate_pairs(
        left, left_name_col, right, right_name_col, on, max_bucket
    )
    distance = levenshtein(lower(left_name_col), lower(right_name_col), MAX_EDITS)
    return candidates.withColumn("distance", distance).filter(col("distance") >= 0)


def find_candidate_pairs(
    left: DataFrame,
    left_name_col: str,
    right: DataFrame,
    right_name_col: str,
    on: Sequence[str],
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the distinct pairs that share a blocking key, a superset of those within two edits.

    A key has at most ``max_bucket`` right-side rows, unless they differ in only two characters.
    """
    join_keys = ["_key", *on]
    probe_df = left.withColumns({"_key": lit(0), "_text": lower(left_name_col)})
    index_df = right.withColumns({"_key": lit(0), "_text": lower(right_name_col)})

    def join_buckets(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast.
        return (
            probe_df.drop("_text")
            .join(index_df.drop("_text").hint("merge"), join_keys)
            .drop("_key")
        )

    candidate_dfs = []
    while True:
        probe_df, index_df = _build_blocking_keys(
            probe_df, _LENGTH_DELTAS
        ), _build_blocking_keys(index_df, [(0, 0)])
        bucket_sizes = (
            index_df.filter(F.length("_text") > MAX_EDITS).groupBy(*join_keys).count()
        )
        hot_keys = materialise(bucket_sizes.filter(col("count") > max_bucket))
        if hot_keys.isEmpty():
            drop_materialised(hot_keys)
            return reduce(
                DataFrame.unionByName, candidate_dfs, join_buckets(probe_df, index_df)
            ).distinct()
        candidate_dfs.append(
            join_buckets(
                probe_df.join(hot_keys, join_keys, "anti"),
                index_df.join(hot_keys, join_keys, "anti"),
            )
        )
        probe_df = materialise(probe_df.join(hot_keys, join_keys, "semi"))
        index_df = materialise(
            join_aggregate(
                index_df, probe_df.select(*join_keys).distinct(), join_keys, "semi"
            )
        )


def _build_blocking_keys(
    df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate one row per pair of masked segments ``i`` and ``j`` and pair of length deltas.

    The unmasked text is hashed into ``_key``, and the two masked segments become the new ``_text``.
    """
    text = col("_text")
    length = col("_length")
    n_segments = col("_pieces")
    i = col("_i")
    j = col("_j")
    i_delta = col("_growth")[0]
    j_delta = col("_growth")[1]

    def segment_start(index: Column) -> Column:
        return (index.cast("long") * length / n_segments).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text, start + 1, end - start)

    i_start = segment_start(i)
    i_end = segment_start(i + 1) + i_delta
    j_start = segment_start(j) + i_delta
    j_end = segment_start(j + 1) + i_delta + j_delta
    unmasked = (
        slice_text(lit(0), i_start),
        slice_text(i_end, j_start),
        slice_text(j_end, F.length(text)),
    )
    masked = concat(slice_text(i_start, i_end), slice_text(j_start, j_end))
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)
        .withColumn("_growth", explode(lit([list(deltas) for deltas in length_deltas])))
        .withColumn("_length", F.length(text) - i_delta - j_delta)
        .filter(length >= 0)
        .withColumn("_pieces", greatest(lit(2), least(length, lit(MAX_PIECES))))
        .withColumn("_i", explode(sequence(lit(0), n_segments - 2)))
        .withColumn("_j", explode(sequence(i + 1, n_segments - 1)))
        .withColumns(
            {"_key": xxhash64("_key", length, i, j, *unmasked), "_text": masked}
        )
        .select(*df.columns)
    )
