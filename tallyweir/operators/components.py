"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyweir.operators.folds import min_fold
from tallyweir.operators.joins import with_group_aggregates
from tallyweir.storage import checkpoint_df


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add `least` to each (`node`, `peer`) edge: the minimum of the node and all its neighbors."""
    return with_group_aggregates(
        edges, ["node"], {"least": min_fold("least(node, peer)")}, spread_by="peer"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = edges.union(edges.select("peer", "node"))
    return (
        _with_min_neighbor(symmetric_edges)
        .filter("peer > node")
        .selectExpr("peer AS node", "least AS peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    edge_exprs = ["if(peer = least, node, peer) AS node", "least AS peer"]
    return _with_min_neighbor(edges).selectExpr(*edge_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, peer, 0) AS (id, up)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("up"), count("*").alias("degree")
    )
    return degrees.filter("up > 0 AND degree > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `id` to its `component`, identified by the minimum id in that component.

    The minimum id itself gets no row. `pairs` is an edge list with columns `one` and `other`. The
    number of iterations grows with the logarithm of the component size, not with its diameter.
    """
    directed_edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS peer"
    )
    edges = directed_edges.filter("node <> peer")
    while not _is_star_forest(edges):
        edges = checkpoint_df(_small_star(checkpoint_df(_large_star(edges))))
    return edges.toDF("id", "component")
