"""Tests for the graph operators against brute-force reference results."""

import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest
from hypothesis import settings
from pyspark.sql.functions import col, explode, lit

from tests.builders import at_hour, make_df
from wattloom.operators.graphs import connected_components, link_by_two_shared_tags

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(10, 210), 200)
    edges_df = make_df(spark, [*zip(nodes, nodes[1:]), (2, 1), (1, 2)], "a int, b int")
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        nodes, 10
    ) | {1: 1, 2: 1}


@pytest.mark.parametrize("seed", [0, 1])
def test_items_are_grouped_by_two_shared_tags(spark, seed):
    rng = random.Random(seed)
    tags = defaultdict(
        set,
        {
            item: set(rng.sample(range(1, 70), rng.choice([1, 2, 4])))
            for item in range(60)
        },
    )
    for item in range(0, 60, 3):
        tags[item].add(0)
    tags[60] = set(range(1, 20))
    for item in (70, 71, 72):
        tags[item] = {100, 101}

    expected = {}
    for left, right in combinations(tags, 2):
        if len(tags[left] & tags[right]) >= 2:
            merged_components = {
                expected.setdefault(left, left),
                expected.setdefault(right, right),
            }
            expected = {
                item: (
                    min(merged_components)
                    if component in merged_components
                    else component
                )
                for item, component in expected.items()
            }

    tagged_df = make_df(
        spark,
        [(item, tag) for item in tags for tag in tags[item]] * 2,
        "item int, tag int",
    )
    assert len(set(expected.values())) > 2
    assert (
        dict(connected_components(link_by_two_shared_tags(tagged_df)).collect())
        == expected
    )


def test_edge_count_is_linear_when_all_items_share_tags(spark):
    tagged_df = spark.range(20_000).select(
        col("id").alias("item"), explode(lit([1, 2])).alias("tag")
    )
    assert link_by_two_shared_tags(tagged_df).count() == 19_999
