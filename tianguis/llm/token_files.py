"""Read and write token ids, ranked by frequency and encoded in one to four bytes each.

The encoding is Stream VByte (Lemire, Kurz and Rupp, 2018). The byte lengths of four integers share
a control byte, stored separately from the data so a lookup table can decode a whole stream at once.
A dataset is a directory of three Parquet tables, so Spark commits the files on any file system:

    ranks/      rank, token_id, count: the most frequent id has rank 0
    documents/  one file per shard, sorted by doc_id: doc_id, shard, offset, n_tokens, control,
                data; a document's last group of four is padded with rank 0
    shards/     shard, start, n_tokens: written last, so a dataset without it is incomplete
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tianguis.llm import arrays
from tianguis.llm.tasks import map_slices
from tianguis.llm.tokenizing import Vocabulary, tokenise_documents
from tianguis.operators.joins import broadcast_if_small
from tianguis.sources.scratch import drop_materialised, materialise

SHARD_TOKENS = 2**24

_DOCUMENTS_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint, control binary, data binary"
_CONTROL_BIT_SHIFTS = np.arange(0, 8, 2)
# For each control byte, a mask of which of its four little-endian integers' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> _CONTROL_BIT_SHIFTS[:, None]) % 4
).reshape(256, 16)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    tokens_per_shard: int = SHARD_TOKENS,
) -> None:
    """Tokenise each document, append ``end_id`` and write the ids to the new directory ``path``.

    Tokens are ranked by corpus frequency, with ties broken by the smaller token id. Null text is
    treated as empty, and duplicate rows are kept. Documents are sorted by ``doc_id``, nulls first,
    and then by their tokens. Empty input produces empty tables.
    """
    spark, dtype = docs.sparkSession, vocabulary.dtype
    tokens = materialise(tokenise_documents(docs, vocabulary, end_id))
    counts = _count_token_frequencies(tokens, vocabulary.size, dtype)
    rank_to_id = np.argsort(-counts, kind="stable")
    ranks = {
        "rank": np.arange(len(counts)),
        "token_id": rank_to_id,
        "count": counts[rank_to_id],
    }
    spark.createDataFrame(pa.table(ranks)).filter("count > 0").write.parquet(
        f"{path}/ranks"
    )
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    # Each task attempt gets its own copy of this counter and writes a single shard.
    tokens_written = 0

    def encode(batch: pa.RecordBatch) -> list:
        nonlocal tokens_written
        ids, lengths = arrays.unpack_numbers(batch["ids"], dtype)
        offsets = tokens_written + arrays.lengths_to_offsets(lengths)
        tokens_written = offsets[-1]
        control, data = encode_stream_vbyte(id_to_rank.take(ids), lengths)
        return [batch["doc_id"], batch["shard"], offsets[:-1], lengths, control, data]

    n_shards = max(1, -(-int(counts.sum()) // tokens_per_shard))
    ordered = tokens.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    sharded = ordered.select("doc_id", "ids", spark_partition_id().alias("shard"))
    encoded = map_slices(sharded, encode, _DOCUMENTS_SCHEMA, "ids")
    encoded.write.parquet(f"{path}/documents", compression="zstd")
    drop_materialised(tokens)

    sizes = (
        _read_encoded_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    sizes.select("shard", start.alias("start"), "n_tokens").write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are packed as little-endian unsigned 32-bit integers, readable by ``numpy.frombuffer``.
    """
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")

    def decode(batch: pa.RecordBatch) -> list:
        lengths = batch["n_tokens"].to_numpy()
        ids = rank_to_id.take(
            decode_stream_vbyte(batch["control"], batch["data"], lengths)
        )
        return [*batch.columns[:4], arrays.pack_numbers(ids, lengths)]

    schema = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids binary"
    shards = broadcast_if_small(
        spark.read.parquet(f"{path}/shards").select("shard", "start")
    )
    docs = map_slices(
        _read_encoded_documents(spark, path), decode, schema, "data"
    ).join(shards, "shard")
    start = col("start") + col("offset")
    return docs.select("doc_id", start.alias("start"), "n_tokens", "ids")


def encode_stream_vbyte(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode each sequence of 32-bit integers and return its control bytes and data bytes."""
    n_groups = -(-lengths // 4)
    padded = np.zeros(4 * n_groups.sum(), "<u4")
    padded[_non_padding_mask(lengths)] = values
    length_codes = sum((padded >= 256**n).view(np.uint8) for n in (1, 2, 3))
    control = sum(
        length_codes[i::4] << int(shift) for i, shift in enumerate(_CONTROL_BIT_SHIFTS)
    )
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    n_bytes = arrays.segment_sums(
        _STORED_BYTE_MASKS.sum(axis=1).take(control), n_groups
    )
    return arrays.pack_numbers(control, n_groups), arrays.pack_numbers(data, n_bytes)


def decode_stream_vbyte(
    control: pa.Array, data: pa.Array, lengths: np.ndarray
) -> np.ndarray:
    """Decode the output of ``encode_stream_vbyte`` into a flat array of integers."""
    is_stored = _STORED_BYTE_MASKS.take(arrays.unpack_bytes(control)[0], axis=0).ravel()
    padded = np.zeros(len(is_stored), np.uint8)
    padded[np.flatnonzero(is_stored)] = arrays.unpack_bytes(data)[0]
    return padded.view("<u4")[_non_padding_mask(lengths)]


def _non_padding_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the real values when each sequence is padded to a multiple of four."""
    run_lengths = np.column_stack([lengths, -lengths % 4]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _read_encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")


def _count_token_frequencies(
    tokens: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id. Each task pre-aggregates to one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, _ = arrays.unpack_numbers(batch["ids"], dtype)
            for start in range(0, len(ids), 2**20):
                totals += np.bincount(ids[start : start + 2**20], minlength=vocab_size)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "token_id bigint, n bigint"
    )
    total_counts = (
        partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[total_counts["token_id"].to_numpy()] = total_counts["n"].to_numpy()
    return counts
