"""Compute connected components by alternating small-star and large-star steps.

The steps are from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and the number of iterations is roughly logarithmic in the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import all_not_null, stack_rows
from visadocket.operators.joins import Lookup
from visadocket.workspace import materialize


def link_by_shared_key(members: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Return edges ``a``, ``b`` that connect all nodes with the same non-null key.

    Each node is linked only to the smallest node for its key, so the edge count is linear rather
    than quadratic in the number of nodes that share a key.
    """
    min_nodes = (
        members.filter(all_not_null(key_col))
        .groupBy(key_col)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("greatest"))
        .filter(F.col("b") < F.col("greatest"))
        .drop("greatest")
    )
    return (
        Lookup(min_nodes)
        .join(members, [key_col])
        .select(F.col(node_col).alias("a"), "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``a``, ``b`` to ``root``, the smallest node in its component.

    Roots have no row of their own; use a left join and ``coalesce`` to label every node.
    """
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        directed_edges = materialize(directed_edges.distinct(), "components")
        unconverged = Lookup(_find_unconverged_nodes(directed_edges))
        if unconverged.is_empty:
            return directed_edges
        directed_edges = _large_star(
            _small_star(directed_edges, unconverged), unconverged
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their minimum neighbour."""
    return (
        edges.select(
            stack_rows(("node", "root"), ("root", F.lit(None))).alias(
                "pivot", "smaller"
            )
        )
        .groupBy("pivot")
        .agg(F.min("smaller").alias("least_neighbour"), F.count("*").alias("degree"))
        .filter(all_not_null("least_neighbour") & (F.col("degree") > 1))
        .drop("degree")
    )


def _small_star(edges: DataFrame, unconverged: Lookup) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least_neighbour")
    return unconverged.join(edges.withColumn("pivot", node), ["pivot"], "left").select(
        F.when(root > min_neighbour, root).otherwise(node).alias("node"),
        F.coalesce(min_neighbour, root).alias("root"),
    )


def _large_star(edges: DataFrame, unconverged: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = unconverged.join(
        edges.withColumn("pivot", F.col("root")), ["pivot"], "left"
    )
    return joined.select("node", F.coalesce("least_neighbour", "root").alias("root"))
