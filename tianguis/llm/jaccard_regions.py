"""First level of the Jaccard join: small regions that together cover every matching pair.

Unrelated documents are all at distance 1 from each other, so a few sampled pivots cannot partition
a corpus: every document would fall in every window. This level instead uses all passages in the
corpus as pivots, where a passage is a set of shingles that occur in the same documents. A document
is assigned to its rarest passage. Its window, or prefix, extends through the next rarest for as
long as the remainder is still within the distance threshold of the whole document, because a
matching document cannot be missing more than that. Two matching documents are therefore grouped
under the rarest passage they share. This is the prefix filtering bound (Chaudhuri, Ganti and
Kaushik, 2006).

A document that shares no passage in its prefix with another text gets no region. A sample of the
shingles is usually enough to prove this, so a prefilter runs first and only the remaining texts are
shuffled. Documents are identified by ``tag``, the hash of their text, so exact duplicates count
once.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    octet_length,
    sort_array,
    zeroifnull,
)

from tianguis.llm import arrays
from tianguis.llm.shingles import (
    Sets,
    SimilarityConfig,
    find_shared_passages,
    compute_shingle_sets,
)
from tianguis.llm.tasks import BroadcastModel, map_groups, map_slices
from tianguis.operators.joins import join_aggregate
from tianguis.sources.scratch import materialise

# Target number of shingle postings per bucket.
BUCKET_SHINGLES = 2**21
# A shingle found in at least this many documents of one slice may be too common to index.
# At most MAX_COMMON shingles are treated as common.
COMMON_IN_SLICE = 3
MAX_COMMON = 2**20
# Prefilter sampling rate, as a multiple of the fraction of shingles that a match may be missing.
SCREENED_RADII = 2.2

# Header for a document's shingles in a bucket: its tag, required overlap and shingle count.
_HEADER = np.dtype([("tag", "<i8"), ("need", "<i4"), ("count", "<i4")])
_FILTER_BITS = 22


class CorpusStats(NamedTuple):
    """Per-row ``doc_id``, ``tag`` and ``n_shingles``, the shingle total, and common shingles."""

    sizes: DataFrame
    n_shingles: int
    common: "Shared[_CommonShingles]"


class _ShingleFilter(NamedTuple):
    """Mask of shingles to index (``gathered``) and indices always in the prefix (``certain``)."""

    gathered: np.ndarray
    certain: np.ndarray


def compute_corpus_stats(texts: DataFrame, width: int) -> CorpusStats:
    """Compute shingle counts and common shingles in one pass, without shuffling the texts."""

    def compute_batch_stats(batch: pa.RecordBatch) -> list:
        _, sets, inverse_indices = _build_distinct_shingle_sets(batch, width)
        sorted_shingles = np.sort(sets.elements)
        starts, counts = arrays.runs(sorted_shingles)
        is_common = counts >= COMMON_IN_SLICE
        n_docs = len(batch)
        n_common = np.count_nonzero(is_common)
        return [
            np.repeat([True, False], [n_docs, n_common]),
            pa.concat_arrays([batch["doc_id"], pa.nulls(n_common, pa.int64())]),
            np.concatenate(
                [
                    batch["tag"].to_numpy(),
                    sorted_shingles[starts[is_common]].view(np.int64),
                ]
            ),
            np.concatenate([sets.sizes[inverse_indices], counts[is_common]]),
        ]

    schema = "is_doc boolean, doc_id bigint, hash bigint, n bigint"
    batch_stats = materialise(map_slices(texts, compute_batch_stats, schema, "text"))
    totals = dict(batch_stats.groupBy("is_doc").sum("n").collect())
    common_counts = (
        batch_stats.filter("NOT is_doc").groupBy("hash").agg(F.sum("n").alias("n"))
    )
    sizes = batch_stats.filter("is_doc").selectExpr(
        "doc_id", "hash AS tag", "n AS n_shingles"
    )
    common_counts = common_counts.filter(
        col("n") >= totals.get(False, 0) / MAX_COMMON
    ).toArrow()
    shingles_by_frequency = common_counts.sort_by(
        [("n", "ascending"), ("hash", "ascending")]
    )["hash"].to_numpy()
    common_shingles = BroadcastModel(
        texts.sparkSession, _CommonShingles(shingles_by_frequency.view(np.uint64))
    )
    return CorpusStats(sizes, totals.get(True, 0), common_shingles)


def filter_candidate_texts(
    texts: DataFrame, corpus_stats: CorpusStats, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``tag`` of every text except those with too many unique shingles to match."""
    common_shingles = corpus_stats.common
    sample_cutoff = SCREENED_RADII * similarity.radius * 2**16

    def select_shingles(sets: Sets) -> _ShingleFilter:
        is_indexed = sets.elements.astype(np.uint16) < sample_cutoff
        is_indexed[common_shingles.get().find(sets.elements)[0]] = False
        is_inconclusive = _min_required_overlap(sets, is_indexed, similarity) <= 0
        start_offsets = arrays.lengths_to_offsets(sets.sizes)[:-1]
        return _ShingleFilter(
            is_indexed, start_offsets[is_inconclusive & (sets.sizes > 0)]
        )

    estimated_postings = corpus_stats.n_shingles * min(sample_cutoff / 2**16, 1)
    passages = _find_passages_per_text(
        texts, select_shingles, similarity, estimated_postings
    )
    overlaps = passages.groupBy("tag", "need").agg(F.sum("length").alias("length"))
    return overlaps.filter("length >= need").select("tag")


def first_regions(
    texts: DataFrame, corpus_stats: CorpusStats, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``regions`` of each ``tag`` that has any. Matching texts share at least one.

    A region's id is the minimum tag for a passage, and passages with the same minimum tag are
    merged. A near-duplicate cluster that shares hundreds of passages therefore has few regions.
    """
    common_shingles = corpus_stats.common

    def select_shingles(sets: Sets) -> _ShingleFilter:
        common_indices, ranks = common_shingles.get().find(sets.elements)
        is_indexed = np.ones(len(sets.elements), bool)
        is_indexed[common_indices] = False
        doc_indices = arrays.segment_ids(sets.sizes)[common_indices]
        position_in_doc = arrays.concat_ranges(0, arrays.runs(doc_indices)[1])
        in_prefix = (
            position_in_doc
            <= -_min_required_overlap(sets, is_indexed, similarity)[doc_indices]
        )
        return _ShingleFilter(
            is_indexed, common_indices[np.lexsort((ranks, doc_indices))][in_prefix]
        )

    # Each word takes at least two bytes, including its separator.
    estimated_postings = (
        texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0] / 2
    )
    passages = _find_passages_per_text(
        texts, select_shingles, similarity, estimated_postings
    )
    by_frequency_desc = Window.partitionBy("tag").orderBy(
        desc("n_holders"), desc("passage")
    )
    prefixes = materialise(
        passages.repartition("tag")
        .groupBy("tag", "need", "n_holders", "passage")
        .agg(F.sum("length").alias("length"))
        .withColumn("from_here", F.sum("length").over(by_frequency_desc))
        .filter("from_here >= need")
        .select("tag", "passage")
    )
    passage_regions = prefixes.groupBy("passage").agg(
        F.min("tag").alias("region"), F.max("tag").alias("last")
    )
    assignments = join_aggregate(
        prefixes, passage_regions.filter("region != last"), ["passage"]
    )
    return assignments.groupBy("tag").agg(
        sort_array(collect_set("region")).alias("regions")
    )


class _CommonShingles:
    """Lookup of frequent shingles, which are excluded from the inverted index.

    They sort last in every document, in ascending order of frequency.
    """

    def __init__(self, shingles_by_frequency: np.ndarray):
        self._ranks = np.argsort(shingles_by_frequency)
        self._sorted = shingles_by_frequency[self._ranks]
        self._possible = np.zeros(2**_FILTER_BITS, bool)
        self._possible[self._sorted >> (64 - _FILTER_BITS)] = True

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the common shingles in ``shingles``, and their frequency ranks."""
        high_bits = (shingles >> (64 - _FILTER_BITS)).view(np.int64)
        candidate_indices = np.flatnonzero(self._possible.take(high_bits))
        sorted_indices = np.searchsorted(self._sorted[:-1], shingles[candidate_indices])
        is_common = self._sorted[sorted_indices] == shingles[candidate_indices]
        return candidate_indices[is_common], self._ranks[sorted_indices[is_common]]


def _build_distinct_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, Sets, np.ndarray]:
    """Return the distinct texts' tags and shingle sets, and each row's index into them."""
    tags = batch["tag"].to_numpy()
    tags, first_indices, inverse_indices = np.unique(
        tags, return_index=True, return_inverse=True
    )
    return (
        tags,
        compute_shingle_sets(batch["text"].take(first_indices), width),
        inverse_indices,
    )


def _min_required_overlap(
    sets: Sets, is_indexed: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return how many of each set's indexed shingles a matching set must also contain."""
    return similarity.least_overlap(sets.sizes) - arrays.segment_sums(
        ~is_indexed, sets.sizes
    )


def _find_passages_per_text(
    texts: DataFrame,
    select_shingles: Callable[[Sets], _ShingleFilter],
    similarity: SimilarityConfig,
    estimated_postings: float,
) -> DataFrame:
    """Return each text's shared passages, with per-bucket ``length`` and required overlap ``need``."""
    n_tasks = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_tasks, int(estimated_postings / BUCKET_SHINGLES))

    def build_batch_postings(batch: pa.RecordBatch) -> list:
        tags, sets, _ = _build_distinct_shingle_sets(batch, similarity.width)
        return _build_postings(tags, sets, select_shingles(sets), similarity, n_buckets)

    schema = "bucket int, headers binary, shingles binary"
    postings = map_slices(
        texts.select("tag", "text"), build_batch_postings, schema, "text"
    )
    schema = "tag bigint, need int, passage bigint, n_holders int, length int"
    return map_groups(postings.groupBy("bucket"), _find_passages_in_bucket, schema)


def _build_postings(
    tags: np.ndarray,
    sets: Sets,
    shingle_filter: _ShingleFilter,
    similarity: SimilarityConfig,
    n_buckets: int,
) -> list:
    """Pack the postings into one row per bucket, truncating shingle hashes to 32 bits.

    Collisions only lengthen prefixes. The ``certain`` shingles pass straight through, in a negative
    bucket derived from their document's tag.
    """
    indices = np.concatenate(
        [shingle_filter.certain, np.flatnonzero(shingle_filter.gathered)]
    )
    hashes = sets.elements[indices]
    doc_indices = arrays.segment_ids(sets.sizes)[indices]
    buckets = (((hashes >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)
    passthrough = slice(len(shingle_filter.certain))
    buckets[passthrough] = -1 - tags[doc_indices[passthrough]] % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(-n_buckets)), kind="stable")
    buckets = buckets[order]
    doc_indices = doc_indices[order]
    min_overlap = _min_required_overlap(sets, shingle_filter.gathered, similarity)

    starts, counts = arrays.runs(buckets, doc_indices)
    headers = np.rec.fromarrays(
        [tags[doc_indices[starts]], min_overlap[doc_indices[starts]], counts], _HEADER
    )
    bucket_starts, n_headers = arrays.runs(buckets[starts])
    shingles = hashes[order].astype(np.uint32)
    return [
        buckets[starts[bucket_starts]],
        arrays.pack_numbers(headers, n_headers),
        arrays.pack_numbers(shingles, arrays.segment_sums(counts, n_headers)),
    ]


def _find_passages_in_bucket(bucket: pa.RecordBatch) -> list:
    """Return each document's shared passages and their shingle counts within this bucket."""
    headers, _ = arrays.unpack_numbers(bucket["headers"], _HEADER)
    shingles, _ = arrays.unpack_numbers(bucket["shingles"], "<u4")
    is_first = np.zeros(len(headers), bool)
    is_first[np.unique(headers["tag"], return_index=True)[1]] = True
    shingles = shingles[np.repeat(is_first, headers["count"])]
    headers = headers[is_first]
    tags = headers["tag"].copy()
    min_overlap = headers["need"]
    doc_indices = arrays.segment_ids(headers["count"])
    if bucket["bucket"][0].as_py() < 0:
        zeros = np.zeros(len(doc_indices), np.int32)
        return [tags[doc_indices], min_overlap[doc_indices], shingles, zeros, zeros]
    passages = find_shared_passages(shingles, doc_indices, tags.view(np.uint64))
    passage_ids = passages.passage.view(np.int64)
    return [
        tags[passages.holder],
        min_overlap[passages.holder],
        passage_ids,
        passages.n_holders,
        passages.length,
    ]
