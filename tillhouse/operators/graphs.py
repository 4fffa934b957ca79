"""Connected components, implemented as joins and aggregations over an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from tillhouse.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` has the columns `node` and `other`. Roots get no row of their own. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which roughly halve path lengths in each iteration.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each edge in both directions, preserving `extra_cols`."""
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward, backward)), *extra_cols)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller, and deduplicate."""
    return (
        edges.filter(col("node") != col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").select(
        "node", coalesce("smallest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    star_edges = edges.join(_min_neighbours(edges), "node").select(
        explode(array("node", "other")).alias("node"), col("smallest").alias("other")
    )
    return _canonicalize_edges(star_edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour.

    Materialized, as Spark can't split a skewed join if one side is an aggregate on the join key.
    """
    return materialize(edges.groupBy("node").agg(F.min("other").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("other") < col("node")).alias("leaf"),
        )
        .filter(col("leaf") & (col("degree") > 1))
        .isEmpty()
    )
