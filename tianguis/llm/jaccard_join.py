"""Exact similarity join of documents in the metric space of their shingle sets.

Pivots partition the documents into Voronoi regions. The triangle inequality bounds a window along
each boundary. Documents in that window are replicated across it, and each region is then joined
recursively (Jacox and Samet, 2008; Silva and Reed, 2012). ``jaccard_regions`` builds the first
level. Deeper levels use documents as pivots: Spark splits a region until it fits in a task, and the
task continues locally. Oversized regions that pivots cannot split are joined in tiles, never
truncated.

Each region member has ``marks``. Pairs that share a mark are skipped, as they are compared in
another region.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tianguis.llm import arrays, shingles
from tianguis.llm.frames import (
    deduplicate_by_key,
    row_key,
    sanitised_text,
    replicate_to_tiles,
)
from tianguis.llm.jaccard_regions import (
    compute_corpus_stats,
    first_regions,
    filter_candidate_texts,
)
from tianguis.llm.shingles import (
    Sets,
    SimilarityConfig,
    find_similar_pairs,
    compute_shingle_sets,
    assign_voronoi_regions,
)
from tianguis.llm.tasks import map_groups
from tianguis.operators.components import find_connected_components
from tianguis.operators.joins import broadcast_if_small, join_aggregate
from tianguis.sources.scratch import drop_materialised, noting_stored, materialise

# Maximum bytes of text that a task joins at once. Each document adds a fixed overhead, which also
# bounds the number of documents.
MAX_LOAD = 2**23
LOAD_PER_DOC = 2**12


def find_similar_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    max_load: int = MAX_LOAD,
) -> DataFrame:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per input row: ``doc_id``, ``tag`` (the text hash), ``n_shingles`` and
    ``component_id`` (the smallest id in its connected component). The result is exact, barring
    64-bit hash collisions.

    ``count_links`` adds ``n_links``, the number of other rows matched directly. This requires
    checking every pair in a near-duplicate cluster, whereas a few pivots are usually enough to
    determine its component.

    A text that is null or has no words matches nothing. Neither does a row with a null id, whose
    component is null. Duplicate rows count as copies, and rows with the same id share a component.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    similarity = SimilarityConfig(width, Fraction(threshold).limit_denominator(10**6))
    rows = docs.select(row_key(), sanitised_text()).select("key.*", "text")
    corpus_stats = compute_corpus_stats(rows, width)
    rows = rows.filter(col("doc_id").isNotNull())
    with noting_stored() as intermediates:
        texts = materialise(
            _deduplicate_texts(
                rows, filter_candidate_texts(rows, corpus_stats, similarity)
            )
        )
        members = _build_region_members(
            first_regions(texts, corpus_stats, similarity), texts, count_links
        )
        leaves, cores = _split_oversized_regions(
            members, texts, similarity, max_load, not count_links
        )
    matches = materialise(_joined(leaves, texts, similarity))

    valid_docs = corpus_stats.sizes.filter("doc_id IS NOT NULL AND n_shingles > 0")
    groups = [
        valid_docs.select("doc_id", struct("tag", "n_shingles").alias("group")),
        matches.select("doc_id", _make_group_key("root", -1)),
        *(core.select("doc_id", _make_group_key("region", -2)) for core in cores),
    ]
    roots = find_connected_components(
        reduce(DataFrame.union, groups), "doc_id", "group"
    )
    drop_materialised(*intermediates)
    doc_stats = (
        _with_link_counts(corpus_stats.sizes, valid_docs, matches)
        if count_links
        else corpus_stats.sizes
    )
    with_roots = doc_stats.join(roots, "doc_id", "left")
    return with_roots.withColumn("component_id", coalesce("root", "doc_id")).drop(
        "root"
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each ``find_similar_documents`` component.

    All columns are preserved, and duplicate rows are kept once. Rows with a null id or no words
    match nothing and are kept.
    """
    representatives = find_similar_documents(docs, width, threshold).filter(
        "doc_id <=> component_id"
    )
    keys = representatives.select(struct("doc_id", "tag").alias("key")).distinct()
    return deduplicate_by_key(docs, row_key()).join(keys, "key").select("doc.*")


def _deduplicate_texts(rows: DataFrame, candidate_tags: DataFrame) -> DataFrame:
    """Return one row per candidate text, with its minimum id, ``copies`` count and ``load``."""
    return (
        rows.join(broadcast_if_small(candidate_tags), "tag", "semi")
        .groupBy("tag", "text")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("load", octet_length("text").cast("bigint") + LOAD_PER_DOC)
    )


def _build_region_members(
    assignments: DataFrame, texts: DataFrame, deduplicate_pairs: bool
) -> DataFrame:
    """Return one row per (text, region).

    ``deduplicate_pairs`` marks each row with the text's earlier regions, so that a pair is
    compared only once.
    """
    members = assignments.join(texts.select("tag", "load"), "tag").select(
        "tag", "load", "regions", posexplode("regions").alias("nth", "region")
    )
    earlier_regions = F.slice("regions", 1, col("nth") if deduplicate_pairs else lit(0))
    return members.select("region", "tag", "load", earlier_regions.alias("marks"))


def _make_group_key(name: str, kind: int) -> Column:
    """Build a key with the same type as the exact-duplicate group keys, but never equal to one."""
    return struct(col(name).alias("tag"), lit(kind).cast("bigint").alias("n_shingles"))


def _split_oversized_regions(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    max_load: int,
    use_cores: bool,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return leaf regions that each fit in a task, and the connected cores found by splitting."""
    leaves, cores = [], []
    while True:
        members = materialise(members)
        oversized_regions = materialise(
            members.groupBy("region")
            .agg(F.sum("load").alias("total"), count("*").alias("size"))
            .filter((col("total") > max_load) & (col("size") > 2))
        )
        if oversized_regions.isEmpty():
            return reduce(DataFrame.unionByName, leaves, members), cores
        leaves.append(members.join(oversized_regions, "region", "anti"))
        assignments = _assign_to_pivots(
            members.join(oversized_regions, "region"), texts, similarity, max_load
        )
        assignments = materialise(
            assignments.withColumn("core", col("core") & lit(use_cores))
        )
        cores.append(assignments.filter("core"))

        replicated = assignments.withColumn("pivot", explode("pivots"))
        load_shares = replicated.groupBy("region", "pivot").agg(
            F.sum(expr("load / total")).alias("share")
        )
        split_costs = load_shares.groupBy("region").agg(
            F.sum(F.pow("share", 2)).alias("pairs")
        )
        splittable_regions = materialise(
            split_costs.filter(col("pairs") <= shingles.MAX_SPLIT_COST_RATIO)
        )
        leaves.append(
            _build_region_tiles(
                assignments.join(splittable_regions, "region", "anti"), max_load
            )
        )
        if splittable_regions.isEmpty():
            return reduce(DataFrame.unionByName, leaves), cores
        members = _assign_subregions(
            replicated.join(splittable_regions, "region", "semi"),
            by="pivot",
            mark=when(col("pivot") != col("home"), xxhash64("region", lit("guest"))),
        )


def _assign_to_pivots(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, max_load: int
) -> DataFrame:
    """Assign members to their region's pivots by distance, one partition at a time."""
    members = members.withColumn(
        "n_parts", _required_partition_count(col("total"), col("size"), max_load)
    )
    sampling_window = Window.partitionBy("region").orderBy(xxhash64("region", "tag"))
    pivots = members.withColumn("nth", row_number().over(sampling_window))
    # Pivots are replicated to every partition, so use fewer when the documents are very large.
    within_budget = col("nth") <= greatest(col("size") / col("n_parts"), lit(2))
    pivots = pivots.filter(col("nth") <= shingles.MAX_PIVOTS).filter(within_budget)
    pivots = pivots.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    partitioned = members.withColumns({"nth": lit(0), "part": pmod("tag", "n_parts")})
    rows = partitioned.unionByName(pivots).join(
        texts.select("tag", "doc_id", "text"), "tag"
    )
    passthrough_cols = ["region", "tag", "load", "total", "doc_id", "marks"]

    def assign_partition(batch: pa.RecordBatch) -> list:
        member_rows = batch.filter(pc.field("nth") == 0)
        pivot_rows = batch.filter(pc.field("nth") > 0).sort_by("nth")
        sets, pivot_sets = (
            compute_shingle_sets(subset["text"], similarity.width)
            for subset in (member_rows, pivot_rows)
        )
        home_pivot, in_region, is_core = assign_voronoi_regions(
            sets, pivot_sets, similarity
        )
        offsets = arrays.lengths_to_offsets(in_region.sum(axis=1))
        regions = pa.LargeListArray.from_arrays(offsets, np.nonzero(in_region)[1])
        return [
            *member_rows.select(passthrough_cols).columns,
            home_pivot,
            regions,
            is_core,
        ]

    schema = """region bigint, tag bigint, load bigint, total bigint, doc_id bigint,
        marks array<bigint>, home int, pivots array<int>, core boolean"""
    return map_groups(rows.groupBy("region", "part"), assign_partition, schema)


def _build_region_tiles(members: DataFrame, max_load: int) -> DataFrame:
    """Pair each region's partitions into tiles, skipping core-core pairs (already connected)."""

    def count_partitions(condition: Column) -> Column:
        return _required_partition_count(
            F.sum(when(condition, col("load")).otherwise(0)),
            count_if(condition),
            max_load,
        )

    is_core = col("core")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    partition_counts = members.groupBy("region").agg(
        count_partitions(~is_core).alias("n_outer"),
        count_partitions(is_core).alias("n_inner"),
    )
    members = join_aggregate(
        members, partition_counts.filter(n_outer > 0), ["region"]
    ).withColumn(
        "part",
        when(is_core, n_outer + pmod("tag", n_inner)).otherwise(pmod("tag", n_outer)),
    )
    tiled = replicate_to_tiles(
        members, when(is_core, n_outer).otherwise(n_outer + n_inner)
    )
    partition_mark = when(col("part") != col("partner"), xxhash64("region", "part"))
    return _assign_subregions(tiled, by="tile", mark=partition_mark)


def _required_partition_count(load: Column, size: Column, max_load: int) -> Column:
    """Return the number of partitions needed for any two of them to fit in one task."""
    return least(ceil(2 * load / max_load), size)


def _assign_subregions(members: DataFrame, by: str, mark: Column) -> DataFrame:
    marks = array_compact(array_append("marks", mark))
    region = xxhash64("region", by)
    return members.select(region.alias("region"), "tag", "load", marks.alias("marks"))


def _joined(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Self-join each region and return its matched members' ``n_links`` and component ``root``."""

    def join_region(region: pa.RecordBatch) -> list:
        candidate_mask = ~np.eye(len(region), dtype=bool)
        marks = Sets(*arrays.flatten_list_column(region["marks"]))
        if len(marks.elements):
            candidate_mask &= marks.overlaps() == 0
        adjacency = find_similar_pairs(
            compute_shingle_sets(region["text"], similarity.width),
            candidate_mask,
            similarity,
        )
        ids = region["doc_id"].to_numpy()
        copies = region["copies"].to_numpy()
        n_links = np.einsum("ij,j->i", adjacency, copies)
        columns = (
            region["tag"].to_numpy(),
            ids,
            ids[arrays.label_components(adjacency)],
            n_links,
        )
        return [column[n_links > 0] for column in columns]

    rows = members.drop("load").join(texts.drop("load"), "tag")
    schema = "tag bigint, doc_id bigint, root bigint, n_links bigint"
    return map_groups(rows.groupBy("region"), join_region, schema)


def _with_link_counts(
    doc_stats: DataFrame, valid_docs: DataFrame, matches: DataFrame
) -> DataFrame:
    partial_counts = valid_docs.select("tag", lit(1).alias("n_links")).union(
        matches.select("tag", "n_links")
    )
    link_counts = partial_counts.groupBy("tag").agg(
        (F.sum("n_links") - 1).alias("n_links")
    )
    n_links = zeroifnull(when(col("doc_id").isNotNull(), col("n_links")))
    return join_aggregate(doc_stats, link_counts, ["tag"], "left").withColumn(
        "n_links", n_links
    )
