"""Tests for pairwise and graph operators against brute force, including the code paths for large inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from gradeloom.operators import similarity
from gradeloom.operators.gram import ONE, TILE_ITEMS, collect_basket, pair_sums
from gradeloom.operators.graph import (
    HOPS_PER_CONSOLIDATION,
    connected_components,
    nearest_sources,
)
from gradeloom.operators.linear import solve_fixed_point
from tests.support import assert_same_rows, find_connected_components


def test_pair_sums_across_multiple_tiles(spark):
    rng = random.Random(4)
    baskets = [rng.sample(range(-5, 2 * TILE_ITEMS), 12) for _ in range(150)]
    pair_counts = Counter(pair for items in baskets for pair in product(items, items))
    entries = [(row, item) for row, items in enumerate(baskets) for item in items]
    df = spark.createDataFrame(entries, "row int, item int")
    baskets_df = (
        df.groupBy("row")
        .agg(collect_basket("item", half=df.item / 2).alias("items"))
        .coalesce(1)
    )
    sums_df = pair_sums(baskets_df, "items", "items", halves=("half", ONE))
    assert_same_rows(
        sums_df,
        [
            (left, right, count, count * left / 2)
            for (left, right), count in pair_counts.items()
        ],
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(5).sample(range(-20, 40), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 901),
        (900, 901),
    ]
    df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    assert_same_rows(connected_components(df), find_connected_components(edges).items())


def test_nearest_sources_visits_all_reachable_nodes(spark):
    max_distance = HOPS_PER_CONSOLIDATION + 1
    last_node = 2 * max_distance
    memberships = [
        (node + offset, node) for node in range(last_node) for offset in (0, 1)
    ] + [(99, 99)]
    members_df = spark.createDataFrame(memberships, "node long, class long")
    result_df = nearest_sources(
        members_df,
        "node",
        ["class"],
        spark.createDataFrame([(0,), (last_node,)], "node long"),
    )
    assert_same_rows(
        result_df,
        [
            (node, *min((node, 0), (last_node - node, last_node)))
            for node in range(last_node + 1)
        ],
    )


@pytest.mark.parametrize("direct_nodes", [3, 2])
def test_solves_fixed_point_directly_or_iteratively(spark, direct_nodes):
    constants_df = spark.createDataFrame(
        [(1, 0.998), (2, 1.999), (3, 3.0)], "node long, constant double"
    )
    edges_df = spark.createDataFrame(
        [(1, 2, 0.001), (2, 1, 0.001)], "source long, target long, weight double"
    )
    assert_same_rows(
        solve_fixed_point(constants_df, edges_df, direct_nodes),
        [(1, 1.0), (2, 2.0), (3, 3.0)],
    )


@pytest.mark.parametrize(
    ("threshold", "array_tokens"), [(Fraction(3, 5), 100), (Fraction(1, 3), 6)]
)
def test_find_similar_sets_matches_brute_force(
    spark, monkeypatch, threshold, array_tokens
):
    monkeypatch.setattr(similarity, "SETS_PER_BLOCK", 7)
    rng = random.Random(6)
    sets = [{0, *rng.sample(range(14), rng.randrange(10))} for _ in range(70)]
    sets += sets[:5] * 2
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if len(left & right) >= threshold * len(left | right)
    ]
    rows = [(set_id, word) for set_id, words in enumerate(sets) for word in words]
    members_df = spark.createDataFrame(rows, "owner long, word long")
    result_df = similarity.find_similar_sets(
        members_df, "owner", ["word"], threshold, max_array_tokens=array_tokens
    )
    assert_same_rows(result_df, expected)
