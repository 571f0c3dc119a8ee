"""Connected components from an edge table or from a pairwise predicate within groups."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    columns_to_numpy,
    run_offsets,
    rebatch_by_group,
)
from minutetally.llm.frames import ScratchStore, partition_count

LINKS = "node BIGINT, parent BIGINT"

# Maps two arrays of row indices to a mask of matching pairs. Equal left indices are contiguous.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a predicate from a payload column and tile offsets. Pairs never cross a tile boundary.
PairPredicateFactory = Callable[[pa.Array, np.ndarray], PairPredicate]
# Selects a vertex cover from complete groups: at least one endpoint of every matching pair.
CandidateFilter = Callable[[DataFrame], DataFrame]

LINKS_PER_TASK = 500_000
BLOCK_BYTES = 8 << 20
# Minimum size assumed for a payload, which also caps the number of members per block.
_MEMBER_BYTES = 8 << 10
_TILE = ["group", "lot", "block"]


def connected_components(edges: DataFrame, store: ScratchStore) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the smallest node) as ``parent``.

    Each iteration contracts every partition's edges into stars and uses a join to point each edge
    at its grandparent (pointer jumping), until the stars are disjoint. A task emits at most one
    parent per node, which limits skew from high-degree nodes.
    """
    edges = store(edges.select("node", "parent").distinct())
    num_partitions = partition_count(edges.count(), LINKS_PER_TASK)
    forest = store(
        edges.repartition(num_partitions).mapInArrow(_contract_to_stars, LINKS),
        heavy=True,
    )
    while _has_overlapping_stars(forest):
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        joined = forest.join(store(grandparents), "parent", "left")
        edges = joined.select("node", F.coalesce("above", "parent").alias("parent"))
        forest = store(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_to_stars, LINKS
            ),
            heavy=True,
        )
    return forest


def _contract_to_stars(batches: Batches) -> Batches:
    edges = [np.stack(columns_to_numpy(batch, "node", "parent")) for batch in batches]
    if not edges:
        return
    nodes, edges = np.unique_inverse(np.hstack(edges))
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _has_overlapping_stars(forest: DataFrame) -> bool:
    """Return whether any node has multiple parents, or both a parent and children."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    flagged = endpoints.groupBy("node").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("joint")
    )
    return flagged.filter("joint").count() > 0


def find_spanning_edges(
    members: DataFrame,
    tester: PairPredicateFactory,
    store: ScratchStore,
    cover: CandidateFilter | None = None,
) -> DataFrame:
    """Return a sparse edge set with the same connectivity as all matching pairs within groups.

    ``members`` is a materialized table of ``group``, ``node`` and ``payload``. Members that are
    already connected are not compared, so a group of similar members takes linear time.

    Large groups are split into size-bounded blocks, with one randomly chosen leader replicated to
    every block. A second pass compares the members still disconnected from the leader against the
    other blocks, or uses the ``cover`` members instead if there are fewer. Both strategies
    preserve connectivity.
    """
    leader = F.min_by("node", F.xxhash64("group", "node")).alias("leader")
    group_stats = members.groupBy("group").agg(_block_count().alias("blocks"), leader)
    large_groups = store(group_stats.filter("blocks > 1"))
    annotated = members.join(large_groups, "group", "left").fillna(1, "blocks")
    annotated = annotated.withColumn("leads", F.col("node").eqNullSafe(F.col("leader")))

    def assign_tiles(
        df: DataFrame, lot_ids: Column, block_ids: Column, is_probe: Column
    ) -> DataFrame:
        exploded = df.withColumn("lot", F.explode(lot_ids)).withColumn(
            "block", F.explode(block_ids)
        )
        return exploded.select(
            *_TILE, "node", "payload", "leads", "settled", is_probe.alias("seeks")
        )

    def find_edges(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition(*_TILE).sortWithinPartitions(
            *_TILE, F.desc("leads"), "node"
        )
        edges = sorted_df.mapInArrow(
            partial(_connect_tiles, tester), f"group BIGINT, {LINKS}"
        )
        return store(edges, heavy=True)

    assigned_blocks = F.when(F.col("leads"), _all_block_ids("blocks")).otherwise(
        _hashed_block_ids("blocks")
    )
    initial = annotated.withColumn("settled", F.lit(False))
    local_edges = find_edges(
        assign_tiles(initial, F.array(F.lit(0)), assigned_blocks, F.lit(True))
    )
    if large_groups.isEmpty():
        return local_edges

    connected = local_edges.withColumnRenamed("parent", "leader").withColumn(
        "settled", F.lit(True)
    )
    large_group_members = annotated.filter("blocks > 1").join(
        connected, ["group", "node", "leader"], "left"
    )
    large_group_members = store(
        large_group_members.withColumn("settled", F.ifnull("settled", "leads"))
    )
    large_group_members = _plan_visits(large_group_members, cover, store)
    build_side = assign_tiles(
        large_group_members, _all_block_ids("lots"), assigned_blocks, F.col("covered")
    )
    probe_side = assign_tiles(
        large_group_members.filter("visits"),
        _hashed_block_ids("lots"),
        _all_block_ids("blocks"),
        F.lit(True),
    )
    return local_edges.unionByName(find_edges(build_side.unionByName(probe_side)))


def _plan_visits(
    crowd: DataFrame, cover: CandidateFilter | None, store: ScratchStore
) -> DataFrame:
    """Plan the cross-block comparisons, dropping groups that need none.

    Adds ``visits`` (the member is replicated to every block), ``lots`` (the number of buckets the
    replicated members are hashed into) and ``covered`` (they come from the vertex cover).
    """
    is_disconnected = ~F.col("settled")
    lot_counts = store(
        crowd.filter(is_disconnected).groupBy("group").agg(_block_count().alias("lots"))
    )
    expensive_groups = lot_counts.filter("lots > 1")
    if cover is None or expensive_groups.isEmpty():
        return crowd.join(lot_counts, "group").withColumns(
            {"visits": is_disconnected, "covered": F.lit(False)}
        )

    cover_members = store(cover(crowd.join(expensive_groups, "group", "left_semi")))
    cover_sizes = cover_members.groupBy("group").agg(_block_count().alias("filled"))
    use_cover = (F.col("lots") > 1) & (F.zeroifnull("filled") < F.col("lots"))
    min_lots = F.when(use_cover, F.col("filled")).otherwise(F.col("lots")).alias("lots")
    plans = lot_counts.join(cover_sizes, "group", "left").select(
        "group", min_lots, use_cover.alias("covered")
    )
    cover_flags = cover_members.select("group", "node", F.lit(True).alias("is_end"))
    return (
        crowd.join(store(plans.dropna()), "group")
        .join(cover_flags, ["group", "node"], "left")
        .withColumn(
            "visits",
            F.when(F.col("covered"), F.isnotnull("is_end")).otherwise(is_disconnected),
        )
    )


def _block_count() -> Column:
    """Return an aggregate expression for the number of blocks a group's members require."""
    return F.ceil(
        F.sum(F.greatest(F.length("payload"), F.lit(_MEMBER_BYTES))) / BLOCK_BYTES
    )


def _hashed_block_ids(count: str) -> Column:
    return F.array(F.pmod(F.xxhash64("node"), count))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _connect_tiles(tester: PairPredicateFactory, batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, *_TILE):
        offsets = run_offsets(*columns_to_numpy(batch, *_TILE))
        tile_starts = np.repeat(offsets[:-1], np.diff(offsets))
        groups, nodes, is_connected, is_probe = columns_to_numpy(
            batch, "group", "node", "settled", "seeks"
        )
        parents = nodes[
            _find_tile_roots(
                tile_starts, is_connected, is_probe, tester(batch["payload"], offsets)
            )
        ]
        is_new = (parents != nodes) & ~is_connected
        yield pa.record_batch(
            {"group": groups[is_new], "node": nodes[is_new], "parent": parents[is_new]}
        )


def _find_tile_roots(
    tile_starts: np.ndarray,
    is_connected: np.ndarray,
    is_probe: np.ndarray,
    predicate: PairPredicate,
) -> np.ndarray:
    """Return the index of the first row in each row's component, vectorized across tiles.

    ``tile_starts`` maps each row to the first row of its tile, and ``is_connected`` rows start in
    that row's component. Each iteration compares one ``is_probe`` row per tile with the rows outside
    its component. Rows connected to the first row skip probing, since the others will probe them.
    """
    indices = np.arange(len(tile_starts))
    roots = np.where(is_connected, tile_starts, indices)
    active = indices
    probed = np.zeros(len(tile_starts), bool)
    while True:
        is_eligible = (roots[active] != tile_starts[active]) | (
            active == tile_starts[active]
        )
        pending = active[is_probe[active] & ~probed[active] & is_eligible]
        if not len(pending):
            return roots
        probes = pending[run_offsets(tile_starts[pending])[:-1]]
        probed[probes] = True
        probe_by_tile = np.full(len(tile_starts), -1)
        probe_by_tile[tile_starts[probes]] = probes
        active = active[probe_by_tile[tile_starts[active]] >= 0]
        left = probe_by_tile[tile_starts[active]]
        untested = ~probed[active] & (roots[active] != roots[left])
        left, right = left[untested], active[untested]
        matches = predicate(left, right)
        left_roots = roots[left[matches]]
        right_roots = roots[right[matches]]
        merged = indices.copy()
        np.minimum.at(merged, left_roots, right_roots)
        merged[right_roots] = merged[left_roots]
        roots[active] = merged[roots[active]]
