"""Weighted PageRank by power iteration, without collecting scores to the driver.

Each iteration propagates scores only along edges. The rank mass lost to teleportation and dangling
nodes is a single scalar, which the next iteration redistributes uniformly across all nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import stack_rows
from visadocket.operators.joins import Lookup
from visadocket.workspace import materialize


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``score`` and total ``inbound`` and ``outbound`` weights.

    Scores sum to 1.

    Args:
        edges: ``source``, ``target`` and a positive ``weight``, with one row per pair so that the
            node count bounds each node's in- and out-degree. Node IDs are non-empty strings.
        damping: The probability of following an edge rather than teleporting.
        tolerance: Convergence threshold on the approximate maximum relative change in any score.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1: {damping}")
    edges = materialize(edges, "edges")
    scores = Lookup(
        _aggregate_node_weights(edges).withColumn("received", F.lit(0.0)),
        size=F.count("*"),
    )
    num_nodes = max(scores.figures["size"], 1)
    base_score, delta = 1 / num_nodes, 1.0
    while delta > tolerance:
        scores = _run_iteration(edges, scores, base_score, damping)
        base_score = (1 - scores.figures["passed"]) / num_nodes
        delta = scores.figures["change"]
    score = (F.col("received") + base_score).alias("score")
    return scores.table.select("node", score, "inbound", "outbound")


def _aggregate_node_weights(edges: DataFrame) -> DataFrame:
    endpoints = stack_rows(
        ("source", F.lit(None), "weight"), ("target", "weight", F.lit(None))
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in ("inbound", "outbound"))
    return (
        edges.select(endpoints.alias("node", "inbound", "outbound"))
        .groupBy("node")
        .agg(*totals)
    )


def _run_iteration(
    edges: DataFrame, scores: Lookup, base_score: float, damping: float
) -> Lookup:
    """Compute each node's next ``received`` rank mass, which excludes the uniform base score."""
    received = F.col("received")
    contribution = (
        damping * (received + base_score) * F.col("weight") / F.col("outbound")
    )
    links = scores.join(edges.withColumnRenamed("source", "node"), ["node"])
    updates = links.select(
        F.col("target").alias("node"), contribution.alias("received")
    ).unionByName(
        scores.table.drop("before").withColumnRenamed("received", "before"),
        allowMissingColumns=True,
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in updates.columns[1:])
    return Lookup(
        updates.groupBy("node").agg(*totals),
        passed=F.zeroifnull(F.sum(received)),
        change=F.zeroifnull(
            F.max(F.abs(received - F.col("before")) / (received + base_score))
        ),
    )
