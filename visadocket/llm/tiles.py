"""Blocked self-join on shared buckets that never materializes candidate pairs as rows.

Items that share buckets are grouped into *blocks* of bounded size. A *tile* is a pair of blocks
and contains the items of each block that share a bucket with the other. Every candidate pair is
therefore compared in exactly one tile, however many buckets it shares, and a skewed bucket is
spread over many tiles. A task compares a tile's items and emits only each item's link count and
the root of its connected component within the tile.

A large group of near-duplicates would still need a quadratic number of comparisons. However, by the
triangle inequality, all items within half the distance threshold of one centre are linked to each
other. This *core* of a group is found in one pass, and its members are counted as linked without
pairwise comparison.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.operators.components import connected_components
from visadocket.operators.joins import Lookup, merge_summaries
from visadocket.operators.ranking import top_per_group
from visadocket.workspace import materialize

TILE_KEYS = ["low_block", "high_block"]
LINKS_SCHEMA = "node long, n_links long, root long"
BLOCKS_PER_LIST = 2**14

# Members sampled to compute an oversized group's centre. Any centre produces the same links.
_NUM_REPRESENTATIVES = 7
_NO_CORE = 0


class DeduplicatedItems:
    """Rows of ``id``, ``digest`` and content columns, deduplicated by content.

    ``distinct`` holds each distinct content, with its minimum id as ``node`` and its id count as
    ``copies``. Rows with the same id collapse into one member, which keeps the content with the
    maximum digest. Members with a null id or digest are never linked.
    """

    def __init__(self, df: DataFrame) -> None:
        content = F.struct(df.drop("id", "digest").columns).alias("content")
        members = (
            df.groupBy("id")
            .agg(
                F.max(F.struct("digest", content)).alias("best"),
                F.count("*").alias("rows"),
            )
            .select("id", "best.*", "rows")
        )
        materialized = materialize(members, "members")
        distinct = (
            materialized.dropna(subset=["id", "digest"])
            .groupBy("digest")
            .agg(
                F.min("id").alias("node"),
                F.count("*").alias("copies"),
                F.first("content").alias("content"),
            )
            .select("digest", "node", "copies", "content.*")
        )
        self.members = materialized.drop("content")
        self.distinct = materialize(distinct, "distinct")

    def linked(self, links: DataFrame) -> DataFrame:
        """Return the members with ``n_links`` and ``component``, given ``LINKS_SCHEMA`` rows."""
        links = materialize(links, "links")
        edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
        link_stats = merge_summaries(
            ["node"],
            self.distinct.select("node", "digest", "copies"),
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            connected_components(edges),
        ).select(
            "digest",
            (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
            F.coalesce("root", "node").alias("component"),
        )
        joined = Lookup(link_stats.filter(F.col("n_links") > 0)).join(
            self.members, ["digest"], "left"
        )
        is_linked = F.col("id").isNotNull() & F.col("n_links").isNotNull()
        return joined.withColumns(
            {
                "n_links": F.when(is_linked, F.col("n_links")).otherwise(0),
                "component": F.when(is_linked, F.col("component")).otherwise(
                    F.col("id")
                ),
            }
        )


def seat_in_tiles(
    items: DataFrame,
    with_content: Callable[[DataFrame], DataFrame],
    is_in_core: Callable[[pa.Table, np.ndarray], np.ndarray],
    blocks_per_list: int = BLOCKS_PER_LIST,
) -> tuple[DataFrame, DataFrame]:
    """Assign each item to the tiles in which it must be compared.

    Args:
        items: Rows of ``node``, ``copies``, a ``buckets`` array and ``load``, the fraction of a
            block's capacity that the item uses.
        with_content: Adds the columns that ``is_in_core`` needs to rows keyed by ``node``.
        is_in_core: Takes a table of items and a mask of its representatives. Returns a mask of the
            items within half the distance threshold of a centre, which must depend only on the
            representatives.
        blocks_per_list: Approximate maximum number of a bucket's blocks collected into one row.
            Does not affect the result.

    Returns:
        The tile assignments (``node``, ``block`` and ``TILE_KEYS``) and the links within cores
        (``LINKS_SCHEMA``).
    """
    postings, max_bucket_size = _build_anchored_postings(items)
    postings = postings.withColumn("core", F.lit(_NO_CORE))
    oversized = _find_oversized_groups(postings)
    core_links = postings.select("node", F.lit(0).alias("n_links"), "anchor").limit(0)
    if not oversized.is_empty:
        assignments = with_content(_split_oversized_groups(postings, oversized))

        def select_core_members(block: pa.Table) -> pa.Table:
            is_representative = block["is_witness"].to_numpy()
            members = block.filter(
                is_in_core(block, is_representative) & ~is_representative
            )
            return members.select(["node", "copies", "anchor"])

        schema = "node long, copies long, anchor long"
        members = assignments.groupBy("block").applyInArrow(select_core_members, schema)
        cores = Lookup(members.withColumn("core", F.xxhash64("anchor").bitwiseOR(1)))
        with_cores = cores.join(postings.drop("core"), members.columns, "left")
        postings = materialize(with_cores.fillna({"core": _NO_CORE}), "postings")
        oversized = _find_oversized_groups(postings)
        core_links = _intra_core_links(cores.table)
    blocked = oversized.join(postings, ["anchor", "core"], "left").withColumn(
        "block", _block_id()
    )
    assignments = _assign_candidate_blocks(
        blocked, slices=1 + max_bucket_size // blocks_per_list
    )
    return assignments, core_links.toDF("node", "n_links", "root")


def _build_anchored_postings(items: DataFrame) -> tuple[DataFrame, int]:
    """Return one posting per item and shared bucket, and the size of the largest bucket.

    An item's ``anchor`` is the minimum node across its buckets. Items with the same anchor tend to
    share their other buckets too, so they are assigned to the same block.
    """
    postings = items.select(
        "node", "copies", "load", F.explode("buckets").alias("bucket")
    )
    shared_buckets = Lookup(
        postings.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("size"))
        .filter(F.col("size") > 1),
        largest=F.zeroifnull(F.max("size")),
    )
    node_window = Window.partitionBy("node")
    anchor_columns = {
        "anchor": F.min("anchor").over(node_window),
        "is_first": F.row_number().over(node_window.orderBy("bucket")) == 1,
    }
    postings = (
        shared_buckets.join(postings, ["bucket"])
        .drop("size")
        .withColumns(anchor_columns)
    )
    return materialize(postings, "postings"), shared_buckets.figures["largest"]


def _find_oversized_groups(postings: DataFrame) -> Lookup:
    """Return the groups that need more than one block, with the block count as ``blocks``."""
    num_blocks = (
        F.ceil(F.sum(F.col("load").cast("decimal(20, 9)"))).cast("long").alias("blocks")
    )
    groups = postings.filter("is_first").groupBy("anchor", "core").agg(num_blocks)
    return Lookup(groups.filter(F.col("blocks") > 1))


def _block_id() -> Column:
    return F.xxhash64(
        "anchor", "core", F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    )


def _split_oversized_groups(postings: DataFrame, oversized: Lookup) -> DataFrame:
    """Split each oversized group into blocks and replicate its representatives to every block."""
    members = oversized.join(postings.filter("is_first"), ["anchor", "core"])
    members = members.select("node", "copies", "anchor", _block_id().alias("block"))
    representatives = top_per_group(
        members, ["anchor"], [F.xxhash64("node")], _NUM_REPRESENTATIVES
    )
    blocks = members.select("anchor", "block").distinct()
    replicas = Lookup(representatives.select("node", "copies", "anchor")).join(
        blocks, ["anchor"]
    )
    assignments = members.withColumn("is_witness", F.lit(False))
    return materialize(
        assignments.unionByName(replicas.withColumn("is_witness", F.lit(True))),
        "crowds",
    )


def _intra_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    members = Lookup(totals).join(cores, ["core"])
    return members.select("node", F.col("total") - F.col("copies"), "root")


def _assign_candidate_blocks(postings: DataFrame, slices: int) -> DataFrame:
    """Pair each node with every block it shares a bucket with, excluding blocks of its own core.

    Each bucket's block list is split into ``slices`` to bound the row size for skewed buckets. A
    block maps to the same slice in every bucket, so candidates can be deduplicated per slice.
    """
    core = F.col("core")
    block_lists = postings.groupBy(
        "bucket", F.pmod("block", slices).alias("slice")
    ).agg(F.sort_array(F.collect_set(F.struct("block", "core"))).alias("visitors"))
    cores = Lookup(
        postings.filter(core != _NO_CORE).select("bucket", "core").distinct()
    )
    outside_core = F.filter(
        "visitors", lambda entry: (core == _NO_CORE) | (entry.core != core)
    )
    candidate_blocks = (
        cores.join(block_lists, ["bucket"])
        .unionByName(block_lists.withColumn("core", F.lit(_NO_CORE)))
        .select("bucket", "core", "slice", outside_core["block"].alias("others"))
        .filter(F.size("others") > 0)
    )
    return (
        Lookup(candidate_blocks)
        .join(postings, ["bucket", "core"])
        .groupBy("node", "block", "slice")
        .agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
        .select("node", "block", F.explode("others").alias("other"))
        .select(
            "node",
            "block",
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
        )
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair once."""
    block_ids = tile["block"].to_numpy()
    low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    return left, right, (left[:, None] < right) | (low != high)


def summarize_links(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Aggregate the links between tile rows ``src[i]`` and ``dst[i]`` into ``LINKS_SCHEMA`` rows.

    Each copy of a linked item counts as one link.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes.copy()
    while (roots[dst] < roots[src]).any():
        np.minimum.at(roots, src, roots[dst])
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": n_links[is_linked],
            "root": roots[is_linked],
        }
    )
