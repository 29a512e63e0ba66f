"""Near-duplicate vector detection using binary quantization with error bounds.

Vectors are quantized with RaBitQ (Gao and Long, 2024): a code holds the signs of a randomly rotated
unit vector, and the inner product of that vector with its signs is a correction factor. This gives
an unbiased estimate of cosine similarity and a bound on its error. Only pairs whose upper bound
reaches the threshold are verified exactly, and only their full vectors are shuffled to the tiles.

Codes are grouped into buckets (``cells``) by random-hyperplane LSH (Charikar, 2002). Labels with
more vectors get more hyperplanes, and enough independent bands to keep the false negative
probability below ``miss_rate``. Oversized buckets are compared in tiles, never truncated.
"""

from math import acos, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    exists,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tianguis.llm import arrays
from tianguis.llm.frames import replicate_to_tiles
from tianguis.llm.tasks import map_groups, map_slices
from tianguis.llm.vectors import is_finite, select_vectors
from tianguis.operators.components import find_connected_components
from tianguis.operators.joins import broadcast_if_small, join_aggregate
from tianguis.sources.scratch import drop_materialised, materialise

LSH_BUCKET_SIZE = 1024
MISS_RATE = 1e-6

_CODES_SCHEMA = """node bigint, vec_id bigint, space bigint, code binary, factor float, probe binary,
    step float, cells array<bigint>"""
_BLOCK_ROWS = 256


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = MISS_RATE,
    cell_size: int = LSH_BUCKET_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Match vectors of the same ``label`` and dimension with cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). Every match is verified in double precision. LSH bucketing and error-bound pruning
    each miss a true match with a probability of at most ``miss_rate``.

    A row matches nothing if its id or label is null, or its ``embedding`` is null, zero or has a
    non-finite element. Identical vectors, including duplicate rows, match without being compared.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite("embedding")
        & exists("embedding", lambda component: component != 0)
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows = select_vectors(embeddings, "label").withColumn(
        "digest", when(is_valid, digest)
    )
    unique_vectors = materialise(
        rows.filter(is_valid)
        .groupBy("digest", xxhash64("label", size("embedding")).alias("space"))
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    codes = materialise(
        _encode_vectors(unique_vectors, threshold, miss_rate, cell_size, seed)
    )
    matches = materialise(
        _verify_candidate_pairs(
            _assign_tiles(codes, cell_size), unique_vectors, threshold, miss_rate
        )
    )
    drop_materialised(codes)

    rows = materialise(rows.select("vec_id", "digest"))
    group_key = struct(col("root").alias("high"), lit(0).cast("bigint").alias("low"))
    groups = rows.dropna().union(matches.select("vec_id", group_key))
    roots = find_connected_components(groups, "vec_id", "digest")
    node_link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("found"))
    link_counts = unique_vectors.join(node_link_counts, "node", "left").select(
        "digest", (zeroifnull("found") + col("copies") - 1).alias("n_links")
    )
    return (
        join_aggregate(rows, link_counts, ["digest"], "left")
        .join(roots, "vec_id", "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def encode(unit_vectors: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Return each unit vector's binary code, correction factor, probe and quantization step.

    A cosine estimate combines the code of one vector with the probe of the other. A probe is the
    rotated vector quantized to int8, using stochastic rounding to avoid bias.
    """
    rng = np.random.default_rng([seed, 0])
    n_bits = 64 * ceil(unit_vectors.shape[1] / 64)
    basis, upper_triangular = np.linalg.qr(
        rng.standard_normal((n_bits, unit_vectors.shape[1]))
    )
    rotated = unit_vectors @ (basis * np.sign(np.diag(upper_triangular))).T
    factors = np.abs(rotated).sum(axis=1) / sqrt(n_bits)
    steps = np.abs(rotated).max(axis=1) / 126
    probes = np.floor(rotated / steps[:, None] + rng.random(n_bits)).astype(np.int8)
    return np.packbits(rotated > 0, axis=1), factors, probes, steps


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, probes: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return an unbiased cosine similarity estimate for every (code, probe) pair."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    estimates = signs @ probes.astype(np.float32).T
    estimates *= steps
    estimates /= factors[:, None] * sqrt(signs.shape[1])
    return estimates


def _encode_vectors(
    vectors: DataFrame, threshold: float, miss_rate: float, cell_size: int, seed: int
) -> DataFrame:
    n_planes = greatest(F.ceil(log2(count("*") / cell_size)), lit(0))
    plane_counts = vectors.groupBy("space").agg(n_planes.alias("n_planes"))

    def encode_batch(batch: pa.RecordBatch) -> list:
        batch = batch.sort_by([("width", "ascending"), ("n_planes", "ascending")])
        runs = arrays.runs(batch["width"].to_numpy(), batch["n_planes"].to_numpy())
        encoded_runs = [
            encode_run(batch.slice(start, length)) for start, length in zip(*runs)
        ]
        return [pa.concat_arrays(column) for column in zip(*encoded_runs)]

    def encode_run(batch: pa.RecordBatch) -> list:
        unit_vectors = _to_unit_vectors(batch["embedding"])
        codes, factors, probes, steps = encode(unit_vectors, seed)
        buckets = _compute_lsh_buckets(
            unit_vectors, batch["n_planes"][0].as_py(), threshold, miss_rate, seed
        )
        return [
            *(batch["node"], batch["vec_id"], batch["space"]),
            *(
                _matrix_to_binary_column(codes),
                pa.array(factors),
                _matrix_to_binary_column(probes),
                pa.array(steps),
            ),
            pa.ListArray.from_arrays(
                np.arange(len(buckets) + 1) * buckets.shape[1], buckets.ravel()
            ),
        ]

    rows = vectors.join(broadcast_if_small(plane_counts), "space").select(
        "node",
        "vec_id",
        "space",
        "embedding",
        "n_planes",
        size("embedding").alias("width"),
    )
    return map_slices(rows, encode_batch, _CODES_SCHEMA)


def _compute_lsh_buckets(
    unit_vectors: np.ndarray,
    n_planes: int,
    threshold: float,
    miss_rate: float,
    seed: int,
) -> np.ndarray:
    """Return each vector's LSH bucket in each band."""
    collision_prob = (1 - acos(threshold) / pi) ** n_planes
    n_bands = ceil(log(miss_rate) / log(1 - collision_prob)) if n_planes else 1
    rng = np.random.default_rng([seed, 1])
    bit_weights = 2 ** np.arange(n_planes)
    bands = rng.standard_normal((n_bands, unit_vectors.shape[1], n_planes))
    return np.column_stack(
        [(unit_vectors @ planes > 0) @ bit_weights for planes in bands]
    )


def _assign_tiles(codes: DataFrame, cell_size: int) -> DataFrame:
    bucketed = codes.select("*", posexplode("cells").alias("band", "cell"))
    bucketed = bucketed.withColumn("cell", struct("space", "band", "cell"))
    oversized_buckets = (
        bucketed.groupBy("cell").count().filter(col("count") > 2 * cell_size)
    )
    n_parts = coalesce(F.ceil(col("count") / cell_size), lit(1))
    bucketed = bucketed.join(broadcast_if_small(oversized_buckets), "cell", "left")
    tiled = replicate_to_tiles(
        bucketed.withColumn("part", pmod(xxhash64("node"), n_parts)), n_parts
    )
    return tiled.withColumn("cell", col("cell.cell")).drop("count")


def _verify_candidate_pairs(
    tiled: DataFrame, vectors: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return each matched vector's ``n_links`` and component ``root`` within each tile."""

    def filter_candidates(tile: pa.RecordBatch) -> list:
        tile = tile.sort_by([("vec_id", "ascending"), ("node", "ascending")])
        pairs = _find_candidate_pairs(tile, threshold, miss_rate)
        return tile.filter(pairs.any(axis=0) | pairs.any(axis=1)).columns

    def verify_tile(tile: pa.RecordBatch) -> list:
        tile = tile.sort_by([("vec_id", "ascending"), ("node", "ascending")])
        adjacency = _find_candidate_pairs(tile, threshold, miss_rate)
        unit_vectors = _to_unit_vectors(tile["embedding"])
        for start in range(0, len(tile), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            neighbours = np.flatnonzero(adjacency[block].any(axis=0))
            adjacency[block, neighbours] &= (
                unit_vectors[block] @ unit_vectors[neighbours].T >= threshold
            )
        adjacency = adjacency | adjacency.T
        ids = tile["vec_id"].to_numpy()
        n_links = np.einsum("ij,j->i", adjacency, tile["copies"])
        columns = (
            tile["node"].to_numpy(),
            ids,
            ids[arrays.label_components(adjacency)],
            n_links,
        )
        return [column[n_links > 0] for column in columns]

    tile_keys = ["space", "band", "cell", "tile"]
    candidates = map_groups(tiled.groupBy(*tile_keys), filter_candidates, tiled.schema)
    candidate_vectors = candidates.join(
        vectors.select("node", "copies", "embedding"), "node"
    )
    schema = "node bigint, vec_id bigint, root bigint, n_links bigint"
    return map_groups(candidate_vectors.groupBy(*tile_keys), verify_tile, schema)


def _find_candidate_pairs(
    tile: pa.RecordBatch, threshold: float, miss_rate: float
) -> np.ndarray:
    """Return a mask of pairs whose codes allow a match, excluding those another tile handles."""
    codes, probes = (
        arrays.unpack_numbers(tile[name], dtype)[0].reshape(len(tile), -1)
        for name, dtype in (("code", "u1"), ("probe", "i1"))
    )
    factors = tile["factor"].to_numpy()
    steps = tile["step"].to_numpy()
    # A code's error comes only from the component of the other vector orthogonal to the encoded
    # one, which is small for a match. That error and the probe's rounding error are sub-Gaussian.
    variance = (1 - factors**2) * (1 - threshold**2) / (
        probes.shape[1] - 1
    ) + steps.max() ** 2 / 4
    margins = np.sqrt(2 * log(1 / miss_rate) * variance) / factors
    pairs = np.triu(
        estimate_cosines(codes, factors, probes, steps) >= threshold - margins[:, None],
        1,
    )

    parts = tile["part"].to_numpy()
    exclusion_keys = list(
        arrays.to_padded_matrix(tile["cells"]).T[: tile["band"][0].as_py()]
    )
    if parts[0] != tile["partner"][0].as_py():
        exclusion_keys.append(parts)
    candidate_rows = np.flatnonzero(pairs.any(axis=1))
    for keys in exclusion_keys:
        pairs[candidate_rows] &= keys[candidate_rows, None] != keys
    return pairs


def _to_unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = arrays.to_padded_matrix(column).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    return arrays.pack_numbers(matrix, np.full(len(matrix), matrix.shape[1]))
