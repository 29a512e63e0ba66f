"""Exact top-k inner product search with the No Random Access algorithm (Fagin, Lotem and Naor, 2001).

Each candidate block is indexed as one list per dimension, sorted by descending magnitude to support
query components of either sign. The lists are scanned sequentially. Scanned entries give each
candidate a partial score, and the last values scanned bound the remainder. A query terminates once
no other candidate can reach its top k, and exact scores are computed only for those remaining.

Every query block is paired with every candidate block, and each pair emits up to k rows per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tianguis.llm import arrays
from tianguis.llm.tasks import map_groups
from tianguis.llm.vectors import is_finite, select_vectors
from tianguis.sources.scratch import materialise

BLOCK_SIZE = 4096
# Number of queries batched into one scan of the sorted lists.
STRIP_SIZE = 128

_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs must hold integer vectors, as produced by ``vectors.quantise_embeddings``. Ties are
    broken by the smaller id, and a query never matches its own id. If there are fewer than ``k``
    candidates, all are returned.

    Rows with a null id, vector or component are dropped. For duplicate ids, the greatest vector is
    kept. Shorter vectors are zero-padded, and scores are clipped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    inputs = [materialise(_deduplicate_by_id(df)) for df in (queries, candidates)]
    n_rows, n_columns = (max(1, -(-df.count() // block_size)) for df in inputs)
    id_hash = xxhash64("vec_id")
    query_df = inputs[0].withColumns({"asks": lit(True), "row": pmod(id_hash, n_rows)})
    query_df = query_df.withColumn(
        "column", explode(sequence(lit(0), lit(n_columns - 1)))
    )
    candidate_df = inputs[1].withColumns(
        {"asks": lit(False), "column": pmod(id_hash, n_columns)}
    )
    candidate_df = candidate_df.withColumn(
        "row", explode(sequence(lit(0), lit(n_rows - 1)))
    )

    def search_tile(tile: pa.RecordBatch) -> list:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        vectors = arrays.to_padded_matrix(tile["embedding"])
        query_rows = pc.indices_nonzero(tile["asks"]).to_numpy()
        candidate_ids = np.delete(ids, query_rows)
        index = SortedLists(np.delete(vectors, query_rows, axis=0))
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(query_rows) if len(candidate_ids) else 0, STRIP_SIZE):
            batch = query_rows[start : start + STRIP_SIZE]
            query_idx, candidate_idx, scores = index.best(
                vectors[batch], ids[batch, None] == candidate_ids, k
            )
            results.append(
                np.stack([ids[batch][query_idx], candidate_ids[candidate_idx], scores])
            )
        return list(np.hstack(results))

    tiles = query_df.unionByName(candidate_df).groupBy("row", "column")
    local_top_k = map_groups(
        tiles, search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """An index over a candidate block, with one list per dimension in descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._holders = np.argsort(
            -np.abs(vectors.astype(float)), axis=0, kind="stable"
        )
        self._values = np.take_along_axis(vectors, self._holders, axis=0).astype(float)

    def best(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, candidate indices and scores of the top k non-excluded matches."""
        fits_int64 = self._reach(queries).max() < 2**62
        results = []
        for _, query_idx, candidate_idx in self.contenders(queries, excluded, k):
            scores = np.empty(len(query_idx), np.int64)
            for start, count in zip(*arrays.runs(query_idx)):
                span = slice(start, start + count)
                vectors = self._vectors[candidate_idx[span]].astype(
                    np.int64 if fits_int64 else object
                )
                exact_scores = vectors @ queries[query_idx[start]].astype(vectors.dtype)
                scores[span] = np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max)
            order = np.lexsort((candidate_idx, ~scores, query_idx))
            order = order[arrays.concat_ranges(0, arrays.runs(query_idx)[1]) < k]
            results.append((query_idx[order], candidate_idx[order], scores[order]))
        return tuple(np.concatenate(column) for column in zip(*results))

    def contenders(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan the lists until every query terminates.

        Yields each scan depth with the query and candidate indices of the unpruned pairs, for the
        queries that terminate at that depth.
        """
        n, n_lists = self._values.shape
        weights = queries.astype(float)
        active = np.arange(len(queries))
        # float64 is exact for integers up to 2**53. Beyond that, widen the bounds for rounding error.
        score_bound = self._reach(queries)
        tolerance = np.where(score_bound < 2**52, 0, score_bound * n_lists * 2.0**-50)
        partial_scores = np.where(excluded, -np.inf, 0.0)
        unseen, depth = np.ones((n, n_lists)), 0
        while len(active):
            scan_range = slice(depth, depth := depth + (n - depth + 1) // 2)
            entries = np.zeros((n, n_lists))
            np.put_along_axis(
                entries, self._holders[scan_range], self._values[scan_range], axis=0
            )
            np.put_along_axis(unseen, self._holders[scan_range], 0, axis=0)
            unseen_bound = np.abs(self._values[depth - 1]) * (depth < n)

            partial_scores += weights @ entries.T
            margin = (np.abs(weights) * unseen_bound) @ unseen.T + tolerance[
                active, None
            ]
            lower = partial_scores - margin
            upper = partial_scores + margin
            lower.partition(max(n - k, 0), axis=1)
            threshold = np.maximum(lower[:, max(n - k, 0)], np.finfo(float).min)
            unpruned = upper >= threshold[:, None]
            done = (np.count_nonzero(unpruned, axis=1) <= k) | (
                np.abs(weights) @ unseen_bound == 0
            )
            query_idx, candidate_idx = np.nonzero(unpruned[done])
            yield depth, active[done][query_idx], candidate_idx
            if done.any():
                active = active[~done]
                weights = weights[~done]
                partial_scores = partial_scores[~done]

    def _reach(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the magnitude of each query's scores and partial sums."""
        return np.abs(queries.astype(float)) @ np.abs(self._values[0])


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    valid_df = select_vectors(vectors).filter(
        col("vec_id").isNotNull() & is_finite("embedding")
    )
    return valid_df.groupBy("vec_id").agg(
        F.max("embedding").cast("array<bigint>").alias("embedding")
    )
