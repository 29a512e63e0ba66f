"""Exact k-nearest-neighbour search for low-dimensional points.

Space is partitioned into cells of bounded size by recursively splitting oversized cells at the
quartiles of their highest-variance axis. A point's own cell gives an upper bound on the distance to
its neighbours. Only cells within that radius are searched, so the work scales linearly with the
number of points.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    first,
    get,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from tianguis.operators.joins import join_aggregate
from tianguis.sources.scratch import checkpoint_rows, materialise, replace_materialised

CELL_SIZE = 2048
QUARTILES = [0.25, 0.5, 0.75]
# Query batch size, chosen so that the distance matrix for one cell fits in the CPU cache.
QUERIES_PER_STEP = 32
VISITORS_PER_TASK = 100_000
# Pads the search radius to absorb floating-point error in the distances.
RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point, given a unique ``id`` and a ``vector``.

    Returns ``id``, ``rank``, ``neighbour`` and ``distance``. Ties in distance are broken
    arbitrarily.
    """
    n_nearest = k + 1
    if cell_size < n_nearest:
        raise ValueError("A cell must have room for a point and its neighbours")
    points = materialise(points.select("id", "vector"))
    # Duplicate vectors are queried only once, and k + 1 copies are enough to answer any query.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = points.withColumn("copy", duplicate_rank).filter(
        col("copy") <= n_nearest
    )
    candidates, levels = _assign_cells(candidates, dimensions, cell_size)

    queries = candidates.filter(col("copy") == 1).select("cell", "vector", "radius")
    if levels:
        has_enough_matches = count("*") == n_nearest
        radius = when(
            has_enough_matches, F.max("distance") * RADIUS_TOLERANCE_FACTOR
        ).otherwise(first("radius"))
        same_cell_matches = _search_cells(queries, candidates, n_nearest)
        queries = same_cell_matches.groupBy("vector").agg(
            radius.alias("radius"), lit("").alias("cell")
        )
    for splits in levels:
        queries = _route_to_child_cells(queries, splits, col("radius")).select(
            "cell", "vector", "radius"
        )

    distance_rank = row_number().over(
        Window.partitionBy("vector").orderBy("distance", "neighbour")
    )
    nearest = (
        _search_cells(queries, candidates, n_nearest)
        .withColumn("closeness", distance_rank)
        .filter(col("closeness") <= n_nearest)
        .groupBy("vector")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
    )
    neighbours = F.slice(F.filter("nearest", lambda x: x.neighbour != col("id")), 1, k)
    return (
        join_aggregate(points, nearest, ["vector"])
        .select("id", posexplode(neighbours).alias("index", "found"))
        .select(
            "id", (col("index") + 1).alias("rank"), "found.neighbour", "found.distance"
        )
    )


def _assign_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with a ``cell`` and an upper-bound ``radius``, and each level's splits."""
    assigned = points.withColumns({"cell": lit(""), "radius": lit(float("inf"))})
    levels = []
    while (
        not assigned.groupBy("cell").count().filter(col("count") > cell_size).isEmpty()
    ):
        splits = materialise(_compute_splits(assigned, dimensions, cell_size))
        levels.append(splits)
        # An oversized cell already holds enough neighbours, so its diagonal bounds the radius.
        routed = _route_to_child_cells(assigned, splits, lit(0.0))
        routed = routed.withColumn(
            "radius", least("radius", col("diagonal") * RADIUS_TOLERANCE_FACTOR)
        )
        routed = routed.select(*assigned.columns)
        assigned = (
            replace_materialised(assigned, routed)
            if len(levels) > 1
            else materialise(routed)
        )
    return assigned, levels


def _compute_splits(points: DataFrame, dimensions: int, cell_size: int) -> DataFrame:
    """Compute the split ``axis``, split points (``cuts``) and ``diagonal`` of oversized cells."""
    coordinates = [col("vector")[axis] for axis in range(dimensions)]
    axis_stats = [
        struct(
            (F.max(x) > F.min(x)).alias("varies"),
            var_pop(x).alias("variance"),
            lit(axis).alias("axis"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
            percentile_approx(x, QUARTILES, 100).alias("quartiles"),
        )
        for axis, x in enumerate(coordinates)
    ]
    diagonal = sqrt(sum((F.max(x) - F.min(x)) ** 2 for x in coordinates))
    cell_stats = points.groupBy("cell").agg(
        count("*").alias("size"),
        array_max(array(*axis_stats)).alias("widest"),
        diagonal.alias("diagonal"),
    )
    # Splitting at the maximum separates no points, so fall back to the minimum, which always does.
    widest = col("widest")
    cuts = transform(
        widest.quartiles, lambda q: when(q < widest.high, q).otherwise(widest.low)
    )
    return cell_stats.filter(col("size") > cell_size).select(
        "cell", "widest.axis", array_distinct(cuts).alias("cuts"), "diagonal"
    )


def _route_to_child_cells(
    points: DataFrame, splits: DataFrame, radius: Column
) -> DataFrame:
    """Route each point in a split cell to every child cell within ``radius`` of it."""
    coordinate = get("vector", col("axis"))

    def get_child_index(value: Column) -> Column:
        return array_size(F.filter("cuts", lambda cut: cut < value))

    child_indices = sequence(
        get_child_index(coordinate - radius), get_child_index(coordinate + radius)
    )
    return (
        points.join(splits, "cell", "left")
        .withColumn("part", explode_outer(child_indices))
        .withColumn("cell", concat_ws("", "cell", col("part").cast("string")))
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, n_nearest: int
) -> DataFrame:
    """For each query point, find the nearest candidates in its cell and within its radius.

    A cell with many queries is salted across several tasks, with its candidates replicated to each.
    """

    def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_idx, candidate_idx, distance = _find_closest_pairs(
            query_table, candidate_table, n_nearest
        )
        pairs = query_table.select(["vector", "radius"]).take(query_idx)
        pairs = pairs.append_column(
            "neighbour", candidate_table["id"].take(candidate_idx)
        )
        return pairs.append_column("distance", pa.array(distance))

    schema = StructType(queries.select("vector", "radius").schema.fields)
    schema.add("neighbour", candidates.schema["id"].dataType).add(
        "distance", DoubleType()
    )
    queries = checkpoint_rows(queries)
    group_keys = ["cell", "shift"]
    salt_counts = queries.groupBy("cell").agg(
        ceil(count("*") / VISITORS_PER_TASK).alias("shifts")
    )
    salted_queries = join_aggregate(queries, salt_counts, ["cell"])
    salted_queries = salted_queries.withColumn(
        "shift", pmod(xxhash64("vector"), "shifts")
    )
    replicas = candidates.join(salt_counts, "cell")
    replicas = replicas.withColumn(
        "shift", explode(sequence(lit(0), col("shifts") - 1))
    )
    replicas = replicas.select(
        *(col(name).alias(name) for name in (*group_keys, "vector", "id"))
    )
    return (
        salted_queries.groupBy(*group_keys)
        .cogroup(replicas.groupBy(*group_keys))
        .applyInArrow(search_group, schema)
    )


def _find_closest_pairs(
    queries: pa.Table, candidates: pa.Table, n_nearest: int
) -> list[np.ndarray]:
    """Return query indices, candidate indices and distances of the nearest pairs within radius."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        axes = list(
            zip(_to_axis_major_array(queries), _to_axis_major_array(candidates))
        )
        radii = queries["radius"].to_numpy()
        for start in range(0, len(queries), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            sq_distances = sum(
                (query_coords[batch, None] - candidate_coords) ** 2
                for query_coords, candidate_coords in axes
            )
            nearest_idx = np.argpartition(
                sq_distances, min(n_nearest, len(candidates)) - 1
            )[:, :n_nearest]
            distances = np.sqrt(np.take_along_axis(sq_distances, nearest_idx, axis=1))
            in_radius = distances <= radii[batch, None]
            results.append(
                (
                    start + in_radius.nonzero()[0],
                    nearest_idx[in_radius],
                    distances[in_radius],
                )
            )
    return [np.concatenate(chunks) for chunks in zip(*results)]


def _to_axis_major_array(points: pa.Table) -> np.ndarray:
    return (
        points["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(points), -1)
        .T.copy()
    )
