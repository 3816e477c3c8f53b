"""Find approximate nearest neighbours of sparse count vectors (profiles) in linear time.

Each item starts with a few candidates that have a high weight on one of its features or share a
hash signature of the whole profile. NN-Descent then refines the lists through neighbours of
neighbours until total similarity converges (Dong, Charikar and Li, "Efficient K-Nearest Neighbor
Graph Construction for Generic Similarity Measures", 2011).

An optional last pass guarantees quality using the prefix bound of Anastasiu and Karypis, "L2AP"
(2014). Features are ordered from rare to common; if f is the first that two profiles share, their
cosine is at most the product of their suffix norms starting at f. This pass scales superlinearly.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions.columns import stack_rows
from visadocket.operators.joins import Lookup, salted_join
from visadocket.operators.ranking import top_per_group
from visadocket.session import session_defaults
from visadocket.workspace import materialize, materialize_with_metrics

_NUM_SIGNATURES = 6
_NORM_LEVELS = 8
_PROBES_PER_SLICE = 2_000
_WEIGHTS_PER_TASK = 250_000

# Lets a join on item and feature reuse the partitioning by item, avoiding another shuffle.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _Profiles(NamedTuple):
    """Unit vectors in long (row per weight) and packed (row per item) form, and a task count."""

    weights: DataFrame
    packed: DataFrame
    tasks: int


def nearest_neighbours(
    counts: DataFrame, k: int, quality: float | None = None, min_gain: float = 0.005
) -> DataFrame:
    """Return up to ``k`` rows per ``item``, with ``neighbour`` and exact cosine ``similarity``.

    Args:
        counts: One row per ``item`` and ``feature``, with a positive ``count``.
        k: The maximum number of neighbours per item.
        quality: If given, each returned similarity is at least this fraction of the true one at
            its rank. A value of 1 gives exact results.
        min_gain: Refinement stops once a pass raises total similarity by less than this fraction.
    """
    if quality is not None and not 0 < quality <= 1:
        raise ValueError(f"quality must be above 0 and at most 1: {quality}")
    profiles = _build_profiles(materialize(counts, "counts"))
    weights = profiles.weights

    def update_graph(
        graph: DataFrame | None, pairs: DataFrame
    ) -> tuple[DataFrame, float]:
        top_k = _top_k_neighbours(_cosines(pairs, profiles), k).withColumn(
            "is_new", F.lit(True)
        )
        if graph is not None:
            grouped = (
                graph.withColumn("is_new", F.lit(False))
                .union(top_k)
                .groupBy("item", "neighbour")
            )
            top_k = _top_k_neighbours(
                grouped.agg(*(F.min(name).alias(name) for name in top_k.columns[2:])), k
            )
        with session_defaults(counts.sparkSession, _COPARTITION_JOIN_SETTINGS):
            top_k, metrics = materialize_with_metrics(
                top_k, "neighbours", total=F.sum("similarity")
            )
        return top_k, metrics["total"] or 0.0

    (graph, total), previous_total = (
        update_graph(None, _generate_candidate_pairs(weights, k)),
        0.0,
    )
    while total > previous_total * (1 + min_gain):
        previous_total = total
        graph, total = update_graph(graph, _neighbours_of_neighbours(graph, weights, k))
    if quality is not None:
        threshold = F.when(F.count("*") == k, F.min("similarity") / quality).alias(
            "bar"
        )
        graph, _ = update_graph(
            graph,
            _candidates_above_threshold(weights, graph.groupBy("item").agg(threshold)),
        )
    return graph.drop("is_new")


def _build_profiles(counts: DataFrame) -> _Profiles:
    weights, metrics = materialize_with_metrics(
        _normalize_weights(counts), "weights", total=F.count("*")
    )
    terms = F.sort_array(F.collect_list(F.struct("weight", "feature"))).alias("terms")
    packed = (
        weights.groupBy("item")
        .agg(terms)
        .select("item", "terms.feature", "terms.weight")
    )
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, metrics["total"] // _WEIGHTS_PER_TASK)
    return _Profiles(weights, materialize(packed, "profiles"), num_tasks)


def _normalize_weights(counts: DataFrame) -> DataFrame:
    """L2-normalize each profile, adding its ``size`` and each feature's suffix norm (``tail``)."""
    feature_frequencies = counts.groupBy("feature").agg(F.count("*").alias("items"))
    window = Window.partitionBy("item")
    sum_sq = F.sum(F.pow("count", 2))
    total_sq = sum_sq.over(window)
    suffix_sq = sum_sq.over(window.orderBy(F.desc("items"), "feature"))
    with_frequencies = Lookup(feature_frequencies).join(counts, ["feature"])
    return with_frequencies.select(
        "item",
        "feature",
        F.count("*").over(window).alias("size"),
        (F.col("count") / F.sqrt(total_sq)).alias("weight"),
        F.sqrt(suffix_sq / total_sq).alias("tail"),
    )


def _generate_candidate_pairs(weights: DataFrame, k: int) -> DataFrame:
    """Pair each item with the ``k`` highest-weighted others per feature, and one per signature."""
    features = weights.select("item", "size", F.xxhash64("feature"), "weight")
    buckets = _compute_signatures(weights).withColumn("places", F.lit(2))
    buckets = buckets.union(features.withColumn("places", F.lit(k + 1)))
    top_items = top_per_group(
        buckets, ["interest"], [F.desc("strength"), "item"], k + 1
    )
    top_items = top_items.filter(F.col("list_rank") <= F.col("places"))
    candidates = top_items.select("interest", "item", "size").toDF(
        "interest", "neighbour", "other_size"
    )
    return Lookup(candidates).join(buckets, ["interest"])


def _compute_signatures(weights: DataFrame) -> DataFrame:
    """Compute weighted MinHash signatures from samples of two and three features per profile.

    A feature's random value is the same in all profiles, so similar ones tend to share signatures.
    """
    uniform = (F.pmod(F.xxhash64("draw", "feature"), 2**30) + 0.5) / 2**30
    order = [-F.ln(uniform) / F.pow("weight", 2), "feature"]
    running_window = Window.partitionBy("item", "draw").orderBy("list_rank")
    draws = weights.withColumn("draw", F.explode(F.lit(list(range(_NUM_SIGNATURES)))))
    return (
        top_per_group(draws, ["item", "draw"], order, 3)
        .withColumn("interest", F.bit_xor(F.xxhash64("feature")).over(running_window))
        .withColumn("strength", F.sqrt(F.sum(F.pow("weight", 2)).over(running_window)))
        .filter(F.col("list_rank") > 1)
        .groupBy("item", "size", "interest")
        .agg(F.max("strength").alias("strength"))
    )


def _neighbours_of_neighbours(
    graph: DataFrame, weights: DataFrame, k: int
) -> DataFrame:
    """Return new pairs among each item's ``k`` neighbours and top ``k`` reverse neighbours."""
    reverse_graph = _top_k_neighbours(
        graph.toDF("neighbour", "item", "similarity", "is_new"), k
    )
    sizes = weights.select(F.col("item").alias("neighbour"), "size").distinct()
    neighbourhoods = (
        Lookup(sizes)
        .join(graph.unionByName(reverse_graph), ["neighbour"])
        .groupBy("item")
        .agg(F.collect_set(F.struct("neighbour", "size", "is_new")).alias("circle"))
    )
    return (
        neighbourhoods.select(
            "circle", F.inline("circle").alias("item", "size", "is_new")
        )
        .select(
            "*", F.inline("circle").alias("neighbour", "other_size", "other_is_new")
        )
        .filter("is_new OR other_is_new")
    )


def _candidates_above_threshold(weights: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return all pairs whose cosine may exceed the item's threshold (0 until it has k neighbours).

    The candidate's bucketed suffix norm is part of the join key, so pairs far below the threshold
    are never generated.
    """
    suffix_norm = F.col("tail")
    threshold = F.zeroifnull("bar")
    max_level = F.lit(_NORM_LEVELS - 1)
    candidates = weights.select(
        "feature",
        F.least((suffix_norm * _NORM_LEVELS).cast("int"), max_level).alias("level"),
        F.col("item").alias("neighbour"),
        F.col("size").alias("other_size"),
        suffix_norm.alias("other_tail"),
    )
    levels = F.sequence((threshold / suffix_norm * _NORM_LEVELS).cast("int"), max_level)
    probes = weights.join(thresholds, "item", "left").filter(suffix_norm > threshold)
    probes = probes.withColumn("level", F.explode(levels))
    join_keys = ["feature", "level"]
    pairs = salted_join(
        probes, candidates, join_keys, "inner", _PROBES_PER_SLICE, spread_by="item"
    )
    return pairs.filter(suffix_norm * F.col("other_tail") > threshold)


def _cosines(pairs: DataFrame, profiles: _Profiles) -> DataFrame:
    """Compute the cosine similarity of each pair and emit it in both directions.

    The shorter profile probes the longer, so a pair's cost is bounded by the shorter one and no
    join key has more rows than there are items. It is shuffled to the longer one's partition as one
    row, then exploded, multiplied and summed locally, so dot product terms are never shuffled.
    """
    neighbour_key = F.struct(
        F.col("other_size").alias("size"), F.col("neighbour").alias("item")
    )
    sort_keys = (F.struct("size", "item"), neighbour_key)
    distinct_pairs = (
        pairs.filter(F.col("item") != F.col("neighbour"))
        .select(
            F.least(*sort_keys)["item"].alias("shorter"),
            F.greatest(*sort_keys)["item"].alias("item"),
        )
        .distinct()
    )
    packed = profiles.packed.toDF("shorter", "features", "weights").hint("merge")
    terms = (
        distinct_pairs.join(packed, "shorter")
        .repartition(profiles.tasks, "item")
        .select("shorter", "item", F.inline(F.arrays_zip("features", "weights")))
        .toDF("shorter", "item", "feature", "other_weight")
    )
    longer_weights = profiles.weights.repartition(profiles.tasks, "item").hint(
        "shuffle_hash"
    )
    dot_product = F.sum(F.col("weight") * F.col("other_weight"))
    symmetric_pairs = stack_rows(("shorter", "item"), ("item", "shorter")).alias(
        "item", "neighbour"
    )
    return (
        terms.join(longer_weights, ["feature", "item"])
        .groupBy("shorter", "item")
        .agg(F.least(dot_product, F.lit(1.0)).alias("similarity"))
        .select(symmetric_pairs, "similarity")
    )


def _top_k_neighbours(similarities: DataFrame, k: int) -> DataFrame:
    order = [F.desc("similarity"), "neighbour"]
    return top_per_group(similarities, ["item"], order, k).drop("list_rank")
