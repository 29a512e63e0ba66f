"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    reference_connected_components,
    documents,
    apply_random_edits,
    generate_random_words,
    build_shingle_set,
)
from tests.support import assert_matches_sql, assert_same_rows
from tianguis.llm import jaccard_join, jaccard_regions, queries, queries_sql, shingles
from tianguis.llm.jaccard_join import LOAD_PER_DOC, MAX_LOAD, find_similar_documents
from tianguis.llm.shingles import (
    SimilarityConfig,
    find_similar_pairs,
    compute_shingle_sets,
)


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate near-duplicates: a dense cluster, a chain, shared boilerplate and borderline pairs."""
    rng = Random(seed)
    original = generate_random_words(rng, 120)
    boilerplate = generate_random_words(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(70)]
    chain = generate_random_words(rng, 400)
    texts += [chain[start : start + 80] for start in range(0, 320, 4)]
    texts += [
        boilerplate + generate_random_words(rng, rng.randrange(14)) for _ in range(30)
    ]
    for width, n_common, n_extra in (4, 17, 3), (4, 16, 3), (5, 16, 4), (5, 15, 4):
        words = generate_random_words(rng, n_common + n_extra + width - 1)
        texts += [words, words[:-n_extra]]
    texts += [generate_random_words(rng, rng.randrange(40)) for _ in range(20)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def meets_jaccard_threshold(left: set, right: set, threshold: float) -> bool:
    return bool(left) and 100 * len(left & right) >= round(100 * threshold) * len(
        left | right
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aAbéÉ\0 \t\n\x1c\xa0", max_size=30), min_size=1),
    st.integers(1, 4),
)
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashed_sets = compute_shingle_sets(pa.array(texts), width)
    reference_sets = [build_shingle_set(t, width) for t in texts]
    overlaps = hashed_sets.overlaps()
    np.fill_diagonal(overlaps, hashed_sets.sizes)
    assert overlaps.tolist() == [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]


@pytest.mark.parametrize("seed", range(3))
def test_in_task_pivots_find_all_links_and_prune_most_pairs(seed, monkeypatch):
    texts = [text for text in generate_near_duplicate_texts(seed) if text]
    compared_sizes = []
    original_overlaps = shingles.Sets.overlaps
    monkeypatch.setattr(
        shingles.Sets,
        "overlaps",
        lambda sets: compared_sizes.append(len(sets.sizes)) or original_overlaps(sets),
    )
    candidate_mask = ~np.eye(len(texts), dtype=bool)
    reference_sets = [build_shingle_set(text, 4) for text in texts]
    links = find_similar_pairs(
        compute_shingle_sets(pa.array(texts), 4),
        candidate_mask,
        SimilarityConfig(4, Fraction(85, 100)),
    )
    expected = np.array(
        [
            [meets_jaccard_threshold(left, right, 0.85) for right in reference_sets]
            for left in reference_sets
        ]
    )
    assert (links == expected & candidate_mask).all()
    assert sum(n * n for n in compared_sizes) < candidate_mask.size / 2


@pytest.mark.parametrize(
    ("width", "threshold", "count_links", "max_load", "common_in_slice"),
    [
        (4, 0.85, False, MAX_LOAD, 3),
        (5, 0.8, True, MAX_LOAD, 1000),
        (4, 0.85, False, 12 * LOAD_PER_DOC, 1000),
        (5, 0.8, True, 12 * LOAD_PER_DOC, 3),
    ],
)
def test_join_matches_brute_force(
    spark, monkeypatch, width, threshold, count_links, max_load, common_in_slice
):
    monkeypatch.setattr(jaccard_regions, "COMMON_IN_SLICE", common_in_slice)
    long_doc_words = generate_random_words(Random(0), 30_000)
    edge_cases = [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a " * 50,
    ]
    texts = dict(
        enumerate(
            [
                *generate_near_duplicate_texts(7),
                *edge_cases,
                " ".join(long_doc_words),
                " ".join(long_doc_words[9:]),
            ],
            -3,
        )
    )
    shingle_sets = {
        doc_id: build_shingle_set(text, width) for doc_id, text in texts.items()
    }
    components = reference_connected_components(
        list(shingle_sets),
        lambda a, b: meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ),
    )

    docs = documents(spark, [*texts.items(), (None, "one two")])
    result_df = find_similar_documents(docs, width, threshold, count_links, max_load)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), *components[doc_id][::-1])
        for doc_id in shingle_sets
    ]
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    expected_rows = [row[: len(columns)] for row in [*expected, (None, 1, None, 0)]]
    assert_same_rows(result_df.select(*columns), expected_rows)


def test_skewed_region_is_split_by_pivots_without_double_counting_links(
    spark, monkeypatch
):
    def assign_single_region(texts_df, *_):
        return texts_df.selectExpr("tag", "array(0L) AS regions").distinct()

    def record_region_sizes(members_df, *args):
        region_sizes.extend(
            row["count"] for row in members_df.groupBy("region").count().collect()
        )
        return original_join(members_df, *args)

    region_sizes = []
    original_join = jaccard_join._joined
    monkeypatch.setattr(jaccard_join, "first_regions", assign_single_region)
    monkeypatch.setattr(jaccard_join, "_joined", record_region_sizes)
    texts = dict(enumerate(filter(None, generate_near_duplicate_texts(3))))
    shingle_sets = {
        doc_id: build_shingle_set(text, 4) for doc_id, text in texts.items()
    }
    components = reference_connected_components(
        list(shingle_sets),
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 0.85),
    )

    result_df = find_similar_documents(
        documents(spark, texts.items()), 4, 0.85, True, 60 * LOAD_PER_DOC
    )
    expected = [(doc_id, *components[doc_id]) for doc_id in shingle_sets]
    assert_same_rows(result_df.select("doc_id", "n_links", "component_id"), expected)
    # Tiling alone, with two blocks per tile, would need nearly 2 * len(texts) ** 2 comparisons.
    assert (
        max(region_sizes) <= 60 and sum(n * n for n in region_sizes) < len(texts) ** 2
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A B C"),
        (1, "A B C"),
        (3, None),
        (4, None),
        (None, "a b c"),
    ]
    docs = documents(spark, rows)
    deduped_df = jaccard_join.remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[2:])


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.jaccard_join(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.JACCARD_JOIN, medium_dir)
