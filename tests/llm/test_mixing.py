"""Tests for source mixing: per-source targets, permutations and block contents."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if

from tests.llm.support import documents, split_words
from tests.support import assert_same_rows, read_input, to_tuples
from tianguis.llm import mixing, queries
from tianguis.operators import joins
from tianguis.sources.literals import create_literal_df

WEIGHTS = {"hot": 1, "b": 3, None: 2, "tiny": 5, "blank": 1, "absent": 1}


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping sources at two epochs and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget, uncapped = (
            budget - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            s: remaining_budget * weights[s] / sum(weights[o] for o in uncapped)
            for s in uncapped
        }
        newly_capped = {s: 2.0 * sizes[s] for s in uncapped if shares[s] > 2 * sizes[s]}
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def corpus() -> list[tuple]:
    """Build a corpus in which each word encodes its document id and position."""
    rng = Random(2)
    sources = ["hot"] * 60 + ["b"] * 25 + [None] * 20 + ["unweighted"] * 5
    sizes = [3000, *(rng.randrange(90) for _ in sources[1:])]
    rows = [
        (doc_id, "\n ".join(f"{doc_id}:{position}" for position in range(size)), source)
        for doc_id, (size, source) in enumerate(zip(sizes, sources))
    ]
    return [*rows, (200, "200:0 200:1", "tiny"), (201, None, "blank"), (202, "", "hot")]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, corpus(), "source")


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.mix_sources(
        docs, WEIGHTS, budget=0.6, block_words=16, shard_blocks=40
    )


@settings(database=None, deadline=None)
@given(st.integers(1, 700), st.integers(-(2**63), 2**63 - 1))
def test_every_key_produces_a_permutation(n, key):
    permuted = mixing.permute_indices(
        np.arange(n + 1), np.full(n + 1, n), np.full(n + 1, key)
    )
    assert sorted(permuted[:-1]) == list(range(n)) and permuted[-1] == n
    assert n < 100 or abs(np.corrcoef(np.arange(n + 1), permuted)[0, 1]) < 0.5


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(1, 5))), st.integers(0, 900))
def test_targets_match_iterative_redistribution(spark, sources, n_words):
    sizes, weights = (
        dict(enumerate(source[field] for source in sources)) for field in (0, 1)
    )
    rows = [(name, *source) for name, source in enumerate(sources)]
    sources_df = create_literal_df(
        spark, "name int, source_size bigint, weight int", rows
    ).coalesce(1)
    targets_df = mixing.with_targets(
        sources_df, n_words / max(sum(sizes.values()), 1), max_epochs=2
    )
    targets = dict(targets_df.select("name", "target").collect())
    assert targets == pytest.approx(reference_targets(sizes, weights, n_words))


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_sources(docs, {"hot": 2, "b": -1})


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    rows = [(n, "word " * 4000, source) for n, source in enumerate("abbb")]
    docs = documents(spark, rows, "source")
    weight_rows = [("a", 1), ("b", 1), ("b", 2), ("b", None)]
    weights_df = create_literal_df(spark, "source string, weight int", weight_rows)
    spans_df = mixing.mix_sources(
        docs, weights_df, block_words=1, shard_blocks=40
    ).spans
    counts_df = (
        spans_df.filter("shard < 360")
        .groupBy("shard")
        .agg(count_if(col("doc_id") == 0))
    )
    first_source_counts = np.array([n for _, n in counts_df.collect()])
    assert first_source_counts.mean() == pytest.approx(40 / 4, rel=0.05)
    assert first_source_counts.var() == pytest.approx(40 * 3 / 16, rel=0.25)


def test_handles_thousands_of_sources_and_a_hot_key_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    # The last two names sort differently by code point than by UTF-16 code unit.
    names = [*(f"host{n}" for n in range(3000)), "", "\uffee", "\U0001f600"]
    rng = Random(3)
    sources = [*names, None, *["host7"] * 1500]
    rows = [
        (n, "word " * rng.randrange(400), source) for n, source in enumerate(sources)
    ]
    sizes, sampled_by_source = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(zip([*sorted(names), None], cycle([3, 1, 2])))
    targets = reference_targets(sizes, weights, 1.5 * sizes.total())

    mixed_rows = queries.build_default_mix(
        documents(spark, rows, "source")
    ).documents.collect()
    for row in mixed_rows:
        assert row.target == pytest.approx(targets[sources[row.doc_id]])
        assert row.taken <= 2 * row.size
        sampled_by_source[sources[row.doc_id]] += row.taken
    assert len(mixed_rows) == len(rows) and sampled_by_source == pytest.approx(
        targets, abs=0.5
    )


def test_blocks_match_mix_plan_and_meet_targets(docs, mix):
    sizes = Counter()
    for _, text, source in corpus():
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes, WEIGHTS, 0.6 * sizes.total())

    blocks = to_tuples(mix.blocks(docs))
    word_counts = defaultdict(Counter)
    for _, _, source, text in blocks:
        word_counts[source].update(text.split())
    for source, target in targets.items():
        assert word_counts[source].total() == round(target)
        assert all(
            abs(n - target / sizes[source]) < 1 for n in word_counts[source].values()
        )
    assert sum(len(text.split()) != 16 for *_, text in blocks) <= 2 * len(word_counts)

    sampled_by_doc = Counter(
        int(w.split(":")[0])
        for counts in word_counts.values()
        for w in counts.elements()
    )
    expected = [
        (
            doc_id,
            len(split_words(text)),
            sizes[source],
            targets.get(source, 0.0),
            sampled_by_doc[doc_id],
        )
        for doc_id, text, source in corpus()
    ]
    assert_same_rows(mix.documents, expected)

    first_shard = sorted(block[1:3] for block in blocks if block[0] == 0)
    assert [position for position, _ in first_shard] == list(range(40))
    assert {source for _, source in first_shard} >= {"hot", "b", None}


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_spans(plan: mixing.MixPlan) -> set:
        return set(to_tuples(plan.spans.drop("key", "row")))

    def mix_repartitioned(seed: int) -> mixing.MixPlan:
        return mixing.mix_sources(docs.repartition(5), WEIGHTS, 0.6, 2, 16, 40, seed)

    assert (
        collect_spans(mix_repartitioned(0))
        == collect_spans(mix)
        != collect_spans(mix_repartitioned(1))
    )


def test_whole_documents_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (None, "d", "s"), (None, "e f", None)]
    docs = documents(spark, [*rows, (2, None, "s")], "source")
    mixed_df = mixing.mix_sources(docs, {"s": 1, None: 1}, budget=9).whole_documents(
        docs
    )
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows * 2)


def test_query_matches_reference_targets(spark, medium_dir):
    docs_by_id = {doc["doc_id"]: doc for doc in read_input(medium_dir, "documents")}
    sizes = Counter()
    for doc in docs_by_id.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5 * sizes.total()
    )

    sampled_by_source = Counter()
    for row in queries.source_mix(spark, medium_dir).collect():
        doc = docs_by_id.pop(row.doc_id)
        expected = (
            len(split_words(doc["text"])),
            sizes[doc["source"]],
            targets[doc["source"]],
        )
        assert row[1:4] == pytest.approx(expected) and row.taken <= 2 * row.size
        sampled_by_source[doc["source"]] += row.taken
    assert not docs_by_id and sampled_by_source == pytest.approx(targets, abs=0.5)
