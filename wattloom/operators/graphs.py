"""Graph algorithms built from joins and aggregations: linking items by shared tags, and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from wattloom.operators.skew import with_group_totals
from wattloom.sources.scratch import materialize


def link_by_two_shared_tags(item_tags: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect exactly the items linked, directly or transitively, by two distinct shared tags.

    Two items that share two tags form a 4-cycle in the bipartite item-tag graph. Each cycle is found from its
    highest-degree node by following two-hop paths through lower-degree nodes (Chiba and Nishizeki, 1985).
    A tag shared by a million items therefore produces a million short paths instead of one per pair of items.

    Args:
        item_tags: DataFrame with non-null ``item`` and ``tag`` columns.
    """
    item_type, tag_type = (item_tags.schema[name].dataType for name in ("item", "tag"))
    item_node = struct("item", lit(None).cast(tag_type).alias("tag"))
    tag_node = struct(lit(None).cast(item_type).alias("item"), "tag")
    distinct_pairs = materialize(item_tags.select("item", "tag").distinct())
    edges = (
        with_group_totals(distinct_pairs, ["tag"], "item", "tag_degree")
        .filter("tag_degree > 1")
        .transform(with_group_totals, ["item"], "tag", "item_degree")
        .filter("item_degree > 1")
        .select(
            struct(col("item_degree").alias("degree"), item_node.alias("node")).alias(
                "a"
            ),
            struct(col("tag_degree").alias("degree"), tag_node.alias("node")).alias(
                "b"
            ),
        )
    )

    symmetric_edges = _symmetrize_edges(materialize(edges))
    two_hop_paths = (
        symmetric_edges.toDF("top", "middle")
        .filter("middle < top")
        .join(symmetric_edges.toDF("middle", "end"), "middle")
        .filter("end < top")
        .select(*(col(name).node.alias(name) for name in ("top", "middle", "end")))
    )
    cycles = with_group_totals(two_hop_paths, ["top", "end"], "middle").filter(
        "size > 1"
    )

    # If the endpoints are items, link them directly. If they are tags, link each middle item to the smallest one.
    links = cycles.select(
        coalesce("top.item", "middle.item"), coalesce("end.item", "lowest.item")
    )
    return links.toDF("a", "b").filter("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component. Edges ``(a, b)`` must not be self-loops.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star centred
    on its smallest node. This takes a logarithmic number of iterations even on long chains, and the edge count
    never grows. Each iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    edges = materialize(
        edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = with_group_totals(_symmetrize_edges(edges), ["a"], "b").filter(
        "b > a"
    )
    return larger_neighbours.select("b", least("a", "lowest")).toDF("a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return (
        with_group_totals(edges, ["a"], "b")
        .select(source_node, "lowest")
        .toDF("a", "b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("degree"), F.min("b").alias("lowest"))
    )
    return nodes.filter("lowest < a AND degree > 1").isEmpty()
