"""Mix sources according to target weights by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into fixed-size blocks. Every output shard
samples how many blocks to take from each source. These samples define the source's numbered slots,
a pseudorandom permutation maps each slot to a block, and blocks are joined to documents on the
block index. Each epoch of a source has its own permutation, so no block repeats within an epoch.

Weights, targets and samples are all DataFrames, so there can be as many sources as documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tianguis.llm.arrays import GOLDEN_RATIO_64, mix64
from tianguis.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_key,
    row_key,
    sanitised_text,
    with_exclusive_prefix_sum,
)
from tianguis.operators.joins import broadcast_if_small
from tianguis.sources.literals import create_literal_df
from tianguis.sources.scratch import drop_materialised, materialise

BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
FEISTEL_ROUNDS = 6

Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix. Holds metadata only, not document text.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``
    and ``taken``. ``spans`` maps document ranges to output blocks: ``length`` words beginning at
    word ``start`` are placed at ``offset`` in the block identified by ``shard`` and ``position``.
    """

    documents: DataFrame
    spans: DataFrame

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return each block's ``shard``, ``position``, ``source`` and space-joined ``text``."""
        span = struct("shard", "position", "offset", "start", "length")
        spans_by_row = self.spans.groupBy("key", "row").agg(
            collect_list(span).alias("spans")
        )
        sampled_docs = deduplicate_by_key(docs, row_key("source")).join(
            spans_by_row, "key"
        )
        sampled_docs = sampled_docs.select("doc.source", "doc.text", "spans")
        sampled_docs = sampled_docs.withColumn(
            "words", regexp_extract_all(sanitised_text(), lit(WORD_PATTERN), 0)
        )
        span_words = F.slice(
            "words", col("start").cast("int") + 1, col("length").cast("int")
        )
        passage = struct("offset", array_join(span_words, " ").alias("text"))
        return (
            sampled_docs.select("source", "words", inline("spans"))
            .select("shard", "position", "source", passage.alias("passage"))
            .groupBy("shard", "position", "source")
            .agg(
                array_join(sort_array(collect_list("passage"))["text"], " ").alias(
                    "text"
                )
            )
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return whole documents, each repeated once per span that contains its middle word."""
        midpoint_offset = _integer_divide(col("size"), lit(2)) - col("start")
        repeat_counts = (
            self.spans.filter(midpoint_offset.between(0, col("length") - 1))
            .groupBy("key")
            .count()
        )
        sampled_docs = deduplicate_by_key(docs, row_key("source")).join(
            repeat_counts, "key"
        )
        return sampled_docs.select("doc", explode(sequence(lit(1), "count"))).select(
            "doc.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that allocates ``budget`` times the total word count across sources by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Each source meets its target to the nearest word. The same rows and seed produce the same mix.

    ``weights`` is a mapping, or a DataFrame of ``source`` and ``weight`` in which duplicate sources
    are summed. Weights are rounded to twelve decimal places. A null source is weighted like any
    other, and a source without a weight is not sampled. Null text counts as zero words. Duplicate
    rows and rows with a null id are treated like any other row.
    """
    word_count = regexp_count(sanitised_text(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialise(
        docs.select(
            *(
                row_key("source"),
                col("source").cast("string"),
                word_count.alias("size"),
            ),
            monotonically_increasing_id().alias("row"),
        )
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = doc_sizes.withColumn("of", struct("source"))
    source_sizes = doc_sizes.groupBy("of").agg(F.sum("size").alias("source_size"))
    source_weights = materialise(
        source_sizes.join(_build_weight_table(docs, weights), "of", "left")
    )
    source_targets = with_targets(source_weights, budget, max_epochs)
    sources = broadcast_if_small(_with_slots(source_targets, block_words))
    drop_materialised(source_weights)
    doc_stats = doc_sizes.join(sources, "of")

    slots = _assign_slots_to_shards(sources.filter("n_slots > 0"), shard_blocks, seed)
    spans = _build_spans(
        doc_stats, _assign_blocks_to_slots(slots, block_words, seed), block_words
    )
    sampled_word_counts = spans.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = doc_stats.join(sampled_word_counts, "row", "left").fillna(
        0, ["target", "taken"]
    )
    return MixPlan(
        documents.select("key.doc_id", "size", "source_size", "target", "taken"), spans
    )


def with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column that splits ``budget`` times the total ``source_size`` by ``weight``.

    Any excess over a source's cap is redistributed to sources still below theirs. Each iteration
    is one aggregation and one Newton step, so the iteration count is logarithmic in the sizes.
    """
    size = col("source_size")
    weight = zeroifnull("weight")
    total_words, min_weight = sources.agg(
        zeroifnull(F.sum(size)), F.min(weight)
    ).first()
    if min_weight and min_weight < 0:
        raise ValueError("Weights must not be negative")
    cap = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        share = weight.cast("double") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(share >= cap, size))),
            F.sum(when(share < cap, weight)),
        ).first()
        remaining_words = budget * total_words - max_epochs * capped_words
        if (
            not uncapped_weight
            or remaining_words / float(uncapped_weight) <= words_per_weight
        ):
            return sources.withColumn("target", least(share, cap))
        words_per_weight = remaining_words / float(uncapped_weight)


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each index. Larger indices are unchanged.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range
    (Black and Rogaway, 2002), so the permutation is never materialised.
    """
    values, sizes, keys = (
        column.astype(np.uint64) for column in (indices, sizes, keys)
    )
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = key + GOLDEN_RATIO_64
            left, right = right, left ^ (mix64(right + mix64(key)) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _build_weight_table(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return one weight per source, as a decimal so that sums do not depend on row order."""
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_literal_df(
            docs.sparkSession, "source string, weight double", weight_rows
        )
    source_key = struct(col("source").cast("string").alias("source")).alias("of")
    return weights.groupBy(source_key).agg(
        F.sum(col("weight").cast("decimal(28, 12)")).alias("weight")
    )


def _with_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and ``n_slots``, the number of blocks needed to meet it.

    Each epoch ends with the source's partial block, if any. Slots are numbered consecutively across
    sources, and ``stream``, the number of the first slot, identifies each source that has slots.
    """
    source_size = greatest("source_size", lit(1))
    quota = col("quota")
    block_size = lit(block_words)
    full_epoch_slots = _integer_divide(quota, source_size) * _count_blocks(
        source_size, block_size
    )
    slot_counts = sources.withColumn("quota", rint("target").cast("bigint")).withColumn(
        "n_slots", full_epoch_slots + _count_blocks(quota % source_size, block_size)
    )
    return with_exclusive_prefix_sum(
        slot_counts.drop("weight"), "stream", col("n_slots"), [], ["of"]
    )


def _sample_shard_counts(
    streams: DataFrame, n_streams: int, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return multinomial counts ``n`` for each full ``shard`` by sampling uniformly from all slots.

    Each sample is mapped to its ``stream`` with a guide table (Chen and Asau, 1974). The table has
    about one cell per source, so a sample joins to at most two sources on average, even with skew.
    """
    cell_width = lit(max(n_slots // max(n_streams, 1), 1))
    last_slot = expr("stream + n_slots - 1")
    cells = sequence(
        _integer_divide(col("stream"), cell_width),
        _integer_divide(last_slot, cell_width),
    )
    guide_table = streams.select(
        "stream", last_slot.alias("last"), explode(cells).alias("cell")
    )
    random_slot = pmod(xxhash64(lit(seed), "id"), lit(max(n_slots, 1)))
    samples = streams.sparkSession.range(n_slots - n_slots % shard_blocks).select(
        _integer_divide(col("id"), lit(shard_blocks)).alias("shard"),
        random_slot.alias("lot"),
    )
    return (
        samples.withColumn("cell", _integer_divide(col("lot"), cell_width))
        .join(broadcast_if_small(guide_table), "cell")
        .filter(col("lot").between(col("stream"), col("last")))
        .groupBy("shard", "stream")
        .agg(count("*").alias("n"))
    )


def _assign_slots_to_shards(
    streams: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each source's numbered slots to a ``shard`` and a ``position`` within it.

    Shards sample independently, so a source's sample count differs from its slot count by about the
    square root of that count. Excess samples are dropped, and unsampled slots go to a few overflow
    shards at the end.
    """
    n_streams, total_slots = streams.agg(
        count("*"), zeroifnull(F.sum("n_slots"))
    ).first()
    n_shards = total_slots // shard_blocks
    n_overflow_shards = 1 + ceil(sqrt(total_slots * n_streams)) // (2 * shard_blocks)
    shard_counts = _sample_shard_counts(
        streams, n_streams, total_slots, shard_blocks, seed
    )
    overflow_counts = streams.select(
        lit(n_shards).alias("shard"), "stream", col("n_slots").alias("n")
    )
    shard_counts = with_exclusive_prefix_sum(
        shard_counts.unionByName(overflow_counts),
        "lowest",
        col("n"),
        ["stream"],
        ["shard"],
    )
    last_slot = least(col("lowest") + col("n"), "n_slots") - 1
    slots = (
        shard_counts.join(streams, "stream")
        .filter(col("lowest") <= last_slot)
        .withColumn("slot", explode(sequence("lowest", last_slot)))
    )
    slot_hash = xxhash64(lit(seed), "stream", "slot")
    overflow_offset = when(
        col("shard") == n_shards, pmod(slot_hash, n_overflow_shards)
    ).otherwise(0)
    shard_window = Window.partitionBy("shard").orderBy(slot_hash, "stream", "slot")
    slots = slots.withColumn("shard", col("shard") + overflow_offset)
    return slots.withColumn("position", row_number().over(shard_window) - 1)


def _assign_blocks_to_slots(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a ``block`` and ``wanted``, the words to take from it to meet the target."""

    @arrow_udf("bigint")
    def permute_indices_udf(
        indices: pa.Array, sizes: pa.Array, keys: pa.Array
    ) -> pa.Array:
        return pa.array(
            permute_indices(indices.to_numpy(), sizes.to_numpy(), keys.to_numpy())
        )

    source_size = col("source_size")
    block_size = lit(block_words)
    n_blocks = _count_blocks(source_size, block_size)
    epoch = _integer_divide(col("slot"), n_blocks)
    index = col("slot") % n_blocks
    block = permute_indices_udf(
        index,
        _integer_divide(source_size, block_size),
        xxhash64(lit(seed), "stream", epoch),
    )
    words_needed = least(
        block_size, col("quota") - epoch * source_size - index * block_size
    )
    return slots.select(
        *(
            "shard",
            "position",
            "stream",
            epoch.alias("epoch"),
            words_needed.alias("wanted"),
        ),
        # Make the column non-nullable so the join's null filter does not evaluate the UDF again.
        coalesce(block, lit(-1)).alias("block"),
    )


def _build_spans(
    doc_stats: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    eligible_docs = doc_stats.filter("size > 0 AND n_slots > 0").select(
        "stream", "key", "row", "size"
    )
    doc_offsets = with_exclusive_prefix_sum(
        eligible_docs, "at", col("size"), ["stream"], ["key", "row"]
    )
    doc_start = col("at")
    block_size = lit(block_words)
    overlapping_blocks = sequence(
        _integer_divide(doc_start, block_size),
        _integer_divide(doc_start + col("size") - 1, block_size),
    )
    block_start = col("block") * block_size
    start = greatest(doc_start, block_start)
    end = least(doc_start + col("size"), block_start + col("wanted"))
    return (
        doc_offsets.withColumn("block", explode(overlapping_blocks))
        .join(blocks, ["stream", "block"])
        .filter(end > start)
        .select(
            *("shard", "position", "epoch", (start - block_start).alias("offset")),
            *(
                "key.doc_id",
                (start - doc_start).alias("start"),
                (end - start).alias("length"),
            ),
            *("key", "row", "size"),
        )
    )


def _count_blocks(n_words: Column, block_size: Column) -> Column:
    return _integer_divide(n_words + block_size - 1, block_size)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
