"""Weighted PageRank over a graph that may contain very large cliques.

Cliques are never expanded into edges, since the edge count is quadratic in their size. Each gets a
virtual node (`pool`) instead, which sums its members' contributions and sends the total to every
member. A negative-weight self-loop on each member cancels that member's own contribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from tillhouse.operators.graphs import symmetrize_edges
from tillhouse.sources.files import materialize


def page_rank(
    edges: DataFrame, cliques: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its number of `neighbours` and PageRank `score`. Scores sum to 1.

    `edges` lists each undirected edge once, as `node`, `other` and `weight`. Each row of `cliques`
    has a unique non-negative `clique` ID and adds 1 to the weight between any two of its `nodes`.
    """
    direct_edges = symmetrize_edges(materialize(edges), "weight")
    # Compute the size before the explode, or every member row would carry a copy of its clique.
    virtual_nodes = cliques.withColumns(
        {"pool": -1 - col("clique"), "weight": size("nodes") - 1}
    )
    memberships = virtual_nodes.select("pool", "weight", explode("nodes").alias("node"))
    nodes = materialize(_index_nodes(direct_edges, memberships))
    members = materialize(
        memberships.join(nodes, "node").select("pool", "id", "strength", "ties")
    )
    transitions = materialize(_index_edges(direct_edges, members, nodes))
    has_cliques = not members.isEmpty()

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("id", lit(uniform_score).alias("score"))
    for _ in range(iterations):
        flows = transitions.join(scores, "id").groupBy("target")
        flows = flows.agg(F.sum(col("score") * col("share")).alias("flow"))
        if has_cliques:
            flows = _distribute_clique_flows(flows, members)
        score = (1 - damping) * uniform_score + damping * col("flow")
        # Materialize: Spark can't split a skewed join if one side is an aggregate on the join key.
        scores = materialize(
            flows.select(col("target").alias("id"), score.alias("score"))
        )

    if has_cliques:
        nodes = nodes.join(
            _count_clique_member_neighbours(transitions, members), "id", "left"
        )
        nodes = nodes.withColumn("neighbours", coalesce("all_neighbours", "neighbours"))
    return nodes.join(scores, "id").select("node", "neighbours", "score")


def _index_nodes(direct_edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each node's `id`, weighted degree and number of edges and cliques (`ties`).

    IDs are consecutive within a partition. `neighbours` is summed over edges and cliques, so it
    overcounts where a clique overlaps an edge or another clique.
    """
    neighbour_count = when(isnull("pool"), 1).otherwise(col("weight"))
    return (
        direct_edges.unionByName(memberships, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("strength"),
            count("*").alias("ties"),
            F.sum(neighbour_count).alias("neighbours"),
        )
        .hint("rebalance")
        .withColumn("id", monotonically_increasing_id())
    )


def _index_edges(
    direct_edges: DataFrame, members: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the score `share` each `id` sends to a `target`. Virtual nodes have negative IDs."""
    strength = col("strength")
    targets = nodes.select(col("node").alias("other"), col("id").alias("target"))
    return (
        direct_edges.join(nodes, "node")
        .join(targets, "other")
        .select("id", "target", (col("weight") / strength).alias("share"))
        .union(members.select("id", "pool", 1 / strength))
        .union(members.select("id", "id", -1 / strength))
    )


def _distribute_clique_flows(flows: DataFrame, members: DataFrame) -> DataFrame:
    """Propagate each virtual node's incoming flow to all members of its clique."""
    return (
        flows.join(members, col("target") == col("pool"), "left")
        .groupBy(coalesce("id", "target").alias("target"))
        .agg(F.sum("flow").alias("flow"))
    )


def _count_clique_member_neighbours(
    transitions: DataFrame, members: DataFrame
) -> DataFrame:
    """Count distinct neighbours by bitmap union, for clique members with other edges or cliques."""

    def build_bitmaps(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
        bits = bitmap_construct_agg(bitmap_bit_position(id_col)).alias("bits")
        return df.groupBy(group_col, bitmap_bucket_number(id_col).alias("bucket")).agg(
            bits
        )

    overlapping = members.filter(col("ties") > 1)
    member_edges = transitions.filter(col("target") >= 0).join(
        overlapping, "id", "left_semi"
    )
    return (
        overlapping.join(materialize(build_bitmaps(members, "pool", "id")), "pool")
        .select("id", "bucket", "bits")
        .unionByName(build_bitmaps(member_edges, "id", "target"))
        .groupBy("id", "bucket")
        .agg(bitmap_count(bitmap_or_agg("bits")).alias("reached"))
        .groupBy("id")
        .agg((F.sum("reached") - 1).alias("all_neighbours"))
    )
