"""Bin-pack documents into fixed-capacity sequences, splitting only those that exceed the capacity.

A sequence fits at most two chunks longer than a third of its capacity, so these are paired first,
using a greedy matching that minimises the number of unpaired chunks. The rest are placed best-fit
decreasing: longest first, each into the bin with the least free space that fits it.

Chunks of equal length are interchangeable, so the plan for the whole corpus is built from a length
histogram and its size depends only on the capacity. Each chunk's placement is then looked up by
its length and its rank among chunks of that length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
)

from tianguis.llm.frames import with_exclusive_prefix_sum
from tianguis.llm.tasks import BroadcastModel, map_slices
from tianguis.llm.tokenizing import Vocabulary, tokenise_documents
from tianguis.sources.scratch import materialise

SEQUENCE_CAPACITY = 2048


class PlacementRun(NamedTuple):
    """A run of consecutive bins, each with ``per_bin`` equal-length chunks starting at ``offset``."""

    length: int
    per_bin: int
    first_bin: int
    n_bins: int
    offset: int


def tokenise_into_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenise each row into chunks of ``capacity`` tokens. Only the first chunk may be shorter.

    Returns a materialised DataFrame of ``doc_id``, ``piece``, ``start``, ``length``, ``ids``
    (packed as ``vocabulary.dtype``) and a unique ``piece_key``. Null or empty text yields only
    ``end_id``. Duplicate rows and rows with a null id get their own chunks like any other row.
    """
    n_tokens = col("n_tokens")
    chunk_index = col("piece")
    bytes_per_token = vocabulary.dtype.itemsize
    last_chunk_index = floor((n_tokens - 1) / capacity)
    end = n_tokens - (last_chunk_index - chunk_index) * capacity
    start = greatest(end - capacity, lit(0))
    ids = substring(
        "ids",
        (start * bytes_per_token + 1).cast("int"),
        ((end - start) * bytes_per_token).cast("int"),
    )
    chunks = tokenise_documents(docs, vocabulary, end_id).withColumn(
        "piece", explode(sequence(lit(0), last_chunk_index.cast("int")))
    )
    return materialise(
        chunks.select(
            *("doc_id", "piece", start.alias("start"), (end - start).alias("length")),
            ids.alias("ids"),
            monotonically_increasing_id().alias("piece_key"),
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row from ``tokenise_into_chunks``.

    Both are contiguous from 0. ``piece_key`` is dropped and other columns are passed through.
    Chunks of equal length are placed in ``doc_id`` and ``piece`` order, so the result is
    deterministic. Empty input returns no rows.
    """
    chunk_lengths = chunks.select("piece_key", "doc_id", "piece", "length")
    length_counts = dict(chunk_lengths.groupBy("length").count().take(capacity + 1))
    plan = np.array(sorted(plan_bins(length_counts, capacity)), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    broadcast_plan = BroadcastModel(chunks.sparkSession, plan)

    def lookup_placements(batch: pa.RecordBatch) -> list:
        length = batch["length"].to_numpy()
        rank = batch["rank"].to_numpy()
        return [
            batch["piece_key"],
            *_compute_placements(PlacementRun(*broadcast_plan.get().T), length, rank),
        ]

    order_cols = ["doc_id", "piece", "piece_key"]
    ranked = with_exclusive_prefix_sum(
        chunk_lengths, "rank", lit(1), ["length"], order_cols
    )
    placements = map_slices(
        ranked, lookup_placements, "piece_key bigint, sequence_id bigint, offset bigint"
    )
    return chunks.join(placements.hint("shuffle_hash"), "piece_key").drop("piece_key")


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunk = struct("offset", "doc_id", "length", "ids")
    grouped = packed_chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Build a bin-packing plan from the number of chunks of each length."""
    if not all(0 < length <= capacity for length in length_counts):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    bins = _BinRanges(capacity)
    _pair_large_chunks(
        {size: n for size, n in length_counts.items() if 3 * size > capacity}, bins
    )
    for length in sorted(
        (size for size in length_counts if 3 * size <= capacity), reverse=True
    ):
        _best_fit_small_chunks(length, length_counts[length], bins)
    return bins.runs


class _BinRanges:
    """Tracks open bins as ranges of consecutive bins with the same free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: list[PlacementRun] = []
        self._opened = 0
        self._ranges: list[tuple[int, int, int]] = []

    def open(self, n_bins: int) -> tuple[int, int, int]:
        """Allocate a range of empty bins and return its free space, first bin and bin count."""
        self._opened += n_bins
        return self.capacity, self._opened - n_bins, n_bins

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the range with the least free space that fits ``length``, or return None."""
        index = bisect_left(self._ranges, (length,))
        return self._ranges.pop(index) if index < len(self._ranges) else None

    def fill(
        self,
        free_space: int,
        first_bin: int,
        n_bins: int,
        *chunk_groups: tuple[int, int],
    ) -> None:
        """Add each ``(length, count)`` group to every bin, and reinsert the range unless full."""
        if not n_bins:
            return
        for length, per_bin in chunk_groups:
            self.runs.append(
                PlacementRun(
                    length, per_bin, first_bin, n_bins, self.capacity - free_space
                )
            )
            free_space -= length * per_bin
        if free_space:
            insort(self._ranges, (free_space, first_bin, n_bins))


def _pair_large_chunks(remaining_counts: dict[int, int], bins: _BinRanges) -> None:
    """Repeatedly open a bin for the longest remaining chunk and the longest that fits with it."""
    lengths = sorted(remaining_counts)
    while lengths:
        longest = lengths[-1]
        candidates = lengths if remaining_counts[longest] > 1 else lengths[:-1]
        bin_contents = [
            longest,
            *candidates[: bisect_right(candidates, bins.capacity - longest)][-1:],
        ]
        n_bins = min(
            remaining_counts[length] // bin_contents.count(length)
            for length in bin_contents
        )
        bins.fill(*bins.open(n_bins), *((length, 1) for length in bin_contents))
        for length in bin_contents:
            remaining_counts[length] -= n_bins
            if not remaining_counts[length]:
                lengths.remove(length)


def _best_fit_small_chunks(length: int, count: int, bins: _BinRanges) -> None:
    """Place equal-length chunks in bulk, since a bin stays the best fit until no more fit in it."""
    while count:
        best_fit = bins.take_tightest(length)
        free_space, first_bin, n_bins = best_fit or bins.open(
            -(-count // (bins.capacity // length))
        )
        per_bin = free_space // length
        n_full = min(n_bins, count // per_bin)
        bins.fill(free_space, first_bin, n_full, (length, per_bin))
        count -= n_full * per_bin
        n_used = n_full
        if count and n_full < n_bins:
            bins.fill(free_space, first_bin + n_full, 1, (length, count))
            count, n_used = 0, n_full + 1
        bins.fill(free_space, first_bin + n_used, n_bins - n_used)


def _compute_placements(
    plan: PlacementRun, length: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin and offset. The fields of ``plan`` are arrays sorted by length."""
    run_sizes = plan.per_bin * plan.n_bins
    run_starts = np.cumsum(run_sizes) - run_sizes
    global_rank = run_starts[np.searchsorted(plan.length, length)] + rank
    run_index = np.searchsorted(run_starts, global_rank, side="right") - 1
    bin_index, chunk_index = np.divmod(
        global_rank - run_starts[run_index], plan.per_bin[run_index]
    )
    return (
        plan.first_bin[run_index] + bin_index,
        plan.offset[run_index] + chunk_index * length,
    )
