"""Test fuzzy name matching against brute force, and connected components. Typos are synthetic."""

import random

import pytest

from tests.support import assert_same_rows
from tianguis.operators.components import find_connected_components
from tianguis.operators.fuzzy import (
    MAX_BUCKET_SIZE,
    find_candidate_pairs,
    fuzzy_join_names,
)
from tianguis.sources.literals import create_literal_df


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left.lower(), start=1):
        row = [i]
        for j, b in enumerate(right.lower(), start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("max_bucket", [MAX_BUCKET_SIZE, 0])
def test_fuzzy_join_finds_every_pair_within_two_edits(spark, max_bucket):
    rng = random.Random(3)
    alphabet = "abAñ \N{EAR OF MAIZE}"
    lengths = [*range(16), 23, 24, 25, 60]
    catalog_names = {"".join(rng.choices(alphabet, k=length)) for length in lengths * 3}

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    reported_names = {
        add_typos(name) for name in sorted(catalog_names) for _ in range(8)
    }
    matches_df = fuzzy_join_names(
        create_literal_df(
            spark, "reported string", [[name] for name in reported_names]
        ),
        "reported",
        create_literal_df(spark, "listed string", [[name] for name in catalog_names]),
        "listed",
        on=[],
        max_bucket=max_bucket,
    )
    distances = [
        (a, b, edit_distance(a, b)) for a in reported_names for b in catalog_names
    ]
    assert_same_rows(matches_df, [pair for pair in distances if pair[2] <= 2])


def test_blocking_prunes_candidates_with_a_long_common_prefix(spark):
    rng = random.Random(5)
    prefix = "unidad habitacional " * 6
    codes = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(300)
    ]
    pairs = [(prefix + code[:3] + code[4:] + "x", prefix + code) for code in codes]
    names_df = create_literal_df(spark, "reported string, listed string", pairs)
    join_args = (
        names_df.select("reported"),
        "reported",
        names_df.select("listed"),
        "listed",
    )
    assert_same_rows(find_candidate_pairs(*join_args, on=[]), pairs)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain_nodes = random.Random(4).sample(range(300), 300)
    chain_rows = [
        (node, key) for key in range(299) for node in chain_nodes[key : key + 2]
    ]
    star_rows = [(node, -1) for node in range(1000, 3000)]
    memberships_df = create_literal_df(
        spark, "node int, key int", [*chain_rows, *star_rows, (5000, -2)]
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 3000)
    ]
    assert_same_rows(find_connected_components(memberships_df, "node", "key"), expected)
