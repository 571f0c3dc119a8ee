"""Approximate nearest neighbours by inner product, using greedy search on an NN-descent graph.

Graph construction and search both iterate over bounded-size shards and compute inner products with
NumPy. Construction sends vectors to the shards that need them; search sends queries to the vectors.
Either would shuffle many times the table size in one pass, so shards and queries are processed in
waves, and each scratch table is deleted once the next is written. This keeps disk usage
proportional to the table size.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011).
"""

import logging
from collections import defaultdict
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    columns_to_numpy,
    concat_ranges,
    run_offsets,
)
from minutetally.llm.frames import (
    RollingCheckpoint,
    ScratchStore,
    partition_count,
    workspace,
)
from minutetally.llm.parcels import (
    to_shard_table,
    apply_by_shard,
    partition_rows,
    serialize_rows,
    unpack,
    deserialize_rows,
)
from minutetally.llm.words import mix64
from minutetally.storage import materialize

_GUESTS = "shard INT, guests BINARY"
_EDGES = "shard INT, edges BINARY"
_LINKS = "shard INT, links BINARY"
# Per-query search state: up to ``width`` nearest nodes so far, and the frontier left to expand.
_BEAMS = (
    "query_id BIGINT, vector ARRAY<DOUBLE>, width INT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>, "
    "frontier ARRAY<BIGINT>"
)
_OFFERS = "query_id BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"

# Per-shard limits on bytes fetched and ids referenced, including duplicate ids.
SHARD_BYTES = 128 << 20
_SHARD_IDS = 1_000_000
# Bytes exchanged between a query and a graph shard over a full search, per beam slot.
_PLACE_BYTES = 32
_BLOCK_PAIRS = 1 << 18
_HELD_PAIRS = 1 << 20
_SEED_GROUP = 2048
_ENTRY_NODES = 16
# Tolerance for treating inner products as tied, relative to the product of the two norms.
_ROUNDING = 1e-12

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index over all valid rows.

    ``nodes`` has one row per distinct ``vector``, with ``node`` (its smallest id) and ``links``
    (forward and reverse neighbours, plus one long-range link). ``members`` maps each ``vec_id`` to
    its ``node``.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    dimension: int
    degree: int


class _Edges(NamedTuple):
    sources: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    fresh: np.ndarray

    def take(self, places: np.ndarray) -> "_Edges":
        return _Edges(*(column[places] for column in self))

    def reversed(self) -> "_Edges":
        return self._replace(sources=self.targets, targets=self.sources)


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per ``vec_id`` from the ``embedding`` column.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. If several remaining rows share an id, the greatest vector is kept.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = rows.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("vector"))


def build_graph(
    rows: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.2,
    max_steps: int = 20,
) -> NeighbourGraph:
    """Build a graph of the approximate ``degree`` nearest neighbours of each valid vector.

    Input is filtered by ``select_valid_vectors``. Each node starts with its nearest neighbours from
    two random groups. Every iteration then compares each node's neighbours pairwise (a local join),
    until the fraction of new edges is at most ``convergence_threshold``.
    Duplicate vectors share one node, and shorter vectors are treated as zero-padded.
    """
    with workspace(
        rows, "descent"
    ) as store, RollingCheckpoint() as checkpoint_nodes, RollingCheckpoint() as checkpoint_lists:
        with RollingCheckpoint() as checkpoint_vectors:
            vectors = checkpoint_vectors(
                select_valid_vectors(rows).coalesce(store.tasks)
            )
            nodes = vectors.groupBy("vector").agg(F.min("vec_id").alias("node"))
            nodes = checkpoint_nodes(nodes.coalesce(store.tasks))
            members = vectors.join(nodes, "vector").drop("vector")
            members = materialize(members.coalesce(store.tasks), "graph-members")
        max_length = F.zeroifnull(F.max(F.size("vector")))
        size, dimension = nodes.agg(F.count("*"), max_length).first()
        shards = _shard_count(nodes, 2 * degree * size, size, 8 * dimension + 16)
        fetch_bytes = (4 * dimension + 16) * min(size * shards, 2 * degree * size)
        wave_size = partition_count(
            shards, partition_count(fetch_bytes, _wave_byte_budget(size, dimension))
        )
        descent = _NNDescent(
            degree, dimension, shards, max(wave_size // _cores(rows), 1) * _cores(rows)
        )

        num_groups = max(
            partition_count(size, _SEED_GROUP), min(shards, size // (2 * degree))
        )
        knn_lists = checkpoint_lists(descent.first_lists(nodes, num_groups))
        shard_vectors = checkpoint_nodes(descent.guests(nodes))
        for _ in range(max_steps):
            knn_lists = descent.step(knn_lists, shard_vectors, checkpoint_lists)
            if (
                knn_lists.agg(F.sum("new")).first()[0] or 0
            ) <= convergence_threshold * size * degree:
                break
        adjacency = checkpoint_lists(
            descent.linked(knn_lists, shard_vectors, dict(nodes.dtypes)["vector"])
        )
        checkpoint_nodes.close()
        links = F.when(
            F.size("ids") > 0, F.array_union("ids", F.array(_next_in_ring()))
        )
        graph = adjacency.select(
            "node", "vector", links.otherwise(F.col("ids")).alias("links")
        )
        graph = materialize(graph.coalesce(store.tasks), "graph")
    return NeighbourGraph(graph, members, size, dimension, degree)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 192,
    min_recall: float = 0.93,
    probes: int = 128,
) -> DataFrame:
    """Find the ``k`` nearest rows for each valid query, excluding the query's own id.

    Queries are filtered by ``select_valid_vectors``. Beam search keeps the ``beam`` nearest nodes
    seen and expands each newly added node until the beam stops changing. It starts from a few fixed
    entry nodes, plus the query's own vector if that is in the graph.

    The beam width is tuned on ``probes`` randomly sampled queries, checked by brute force against
    all nodes. While their recall is below ``min_recall``, they resume with double the width. The
    remaining queries then do the same, so larger or harder datasets cost time rather than recall.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the double-precision inner
    product). Ties go to the smaller id. If fewer than ``k`` other rows exist, all are returned.
    """
    width = beam = max(beam, k + 1)
    with workspace(graph.nodes, "search") as store:
        search = _Search.on(graph, store)
        initial_beams = store(_init_beams(graph, select_valid_vectors(queries), beam))
        sample = store(initial_beams.orderBy(F.xxhash64("query_id")).limit(probes))
        sample = search.walk(sample, width, keep=width)
        while (
            width < graph.size
            and (recall := _estimate_recall(graph, sample, k, probes)) < min_recall
        ):
            _log.info(
                "recall is %.3f with a beam of %d, which is doubled", recall, width
            )
            width *= 2
            widened = sample.withColumns(
                {"width": F.lit(width), "frontier": F.col("ids")}
            )
            sample = search.walk(widened, width, keep=width)
        remaining = store(initial_beams.join(sample, "query_id", "left_anti"))
        beams = sample.unionByName(search.walk(remaining, width, keep=k + 1))
        return materialize(_rank_neighbours(beams, graph, k, store), "neighbours")


def _next_in_ring() -> Column:
    """Return each node's successor in a random per-shard ring, to escape isolated clusters."""
    window = Window.partitionBy("shard").orderBy(F.xxhash64("node"), "node")
    return F.coalesce(F.lead("node").over(window), F.first("node").over(window))


def _estimate_recall(
    graph: NeighbourGraph, beams: DataFrame, k: int, probes: int
) -> float:
    """Estimate recall from a sample of at most ``probes`` beams.

    Each partition counts how many of its nodes outscore each result. A result in the top ``k + 1``,
    which may include the query itself, is a miss if more than ``k`` nodes outscore it in total.
    """
    top_scores = F.slice("scores", 1, k + 1).alias("scores")
    sample = (
        beams.orderBy(F.xxhash64("query_id"))
        .limit(probes)
        .select("vector", top_scores)
        .toArrow()
    )
    if not len(sample):
        return 1.0
    queries = _to_padded_matrix(sample["vector"], graph.dimension)
    scores = _to_padded_matrix(sample["scores"], k + 1)
    scores[
        np.arange(k + 1) >= pc.list_value_length(sample["scores"]).to_numpy()[:, None]
    ] = -np.inf
    count_fn = partial(_count_nearer, queries, scores)
    counts = graph.nodes.select("vector").mapInArrow(
        count_fn, "place BIGINT, nearer BIGINT"
    )
    misses = (
        counts.groupBy("place")
        .agg(F.sum("nearer").alias("nearer"))
        .filter(f"nearer > {k}")
    )
    return 1 - misses.count() / (len(sample) * k)


def _count_nearer(queries: np.ndarray, found: np.ndarray, batches: Batches) -> Batches:
    counts = np.zeros(found.shape, np.int64)
    norms = np.linalg.norm(queries, axis=1)
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], queries.shape[1])
        scores = queries @ vectors.T - _ROUNDING * np.outer(
            norms, np.linalg.norm(vectors, axis=1)
        )
        for rank, thresholds in enumerate(found.T):
            counts[:, rank] += (scores > thresholds[:, None]).sum(axis=1)
    yield pa.record_batch({"place": np.arange(counts.size), "nearer": counts.ravel()})


def _shard_count(rows: DataFrame, ids: int, num_nodes: int, row_bytes: int) -> int:
    """Return the shard count needed to fetch ``ids`` node references, including duplicates."""
    max_rows = SHARD_BYTES // row_bytes
    # Duplicate ids are fetched only once, so a shard never fetches more than ``num_nodes`` rows.
    ids_per_shard = _SHARD_IDS if num_nodes <= max_rows else min(max_rows, _SHARD_IDS)
    return max(partition_count(ids, ids_per_shard), 2 * _cores(rows))


def _cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _wave_byte_budget(size: int, dimension: int) -> int:
    """Return a wave's shuffle budget: about twice the vector data, and at least ``SHARD_BYTES``."""
    return max(SHARD_BYTES, size * (8 * dimension + 16))


def _shard_id(column: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(shards)).cast("int")


def _node_shards(nodes: np.ndarray, shards: int) -> np.ndarray:
    """Return the id of the shard that owns each node."""
    return (mix64(nodes.view(np.uint64)) % shards).astype(np.min_scalar_type(shards))


def _route_vectors(shards: int, batches: Batches) -> Batches:
    """Partition nodes and their vectors by shard, serialized into the ``guests`` column."""
    for batch in batches:
        rows = pa.table(batch).select(["node", "vector"])
        yield from partition_rows(
            "guests", _node_shards(*columns_to_numpy(rows, "node"), shards), rows
        ).to_batches()


def _merge_shard_vectors(rows: pa.Table) -> pa.Table:
    """Merge a shard's vectors into a single ``guests`` blob, sorted by node."""
    shard_vectors = deserialize_rows(rows["guests"]).sort_by("node")
    return to_shard_table(
        "guests", rows["shard"][:1].to_numpy(), [serialize_rows(shard_vectors, None)]
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, kind: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix, truncating or zero-padding each row to ``width``."""
    if (pc.list_value_length(lists).to_numpy() == width).all():
        return np.array(pc.list_flatten(lists).to_numpy(), kind).reshape(
            len(lists), width
        )
    values, row_indices = flatten_lists(pc.list_slice(lists, 0, width))
    matrix = np.zeros((len(lists), width), kind)
    matrix[
        np.arange(width) < np.bincount(row_indices, minlength=len(lists))[:, None]
    ] = values
    return matrix


def _to_row_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row."""
    values = pc.list_flatten(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    return [values[start:stop] for start, stop in pairwise(sizes_to_offsets(sizes))]


def _to_list_column(rows: list[np.ndarray], kind: type) -> pa.Array:
    values = np.concatenate([np.empty(0, kind), *rows])
    return to_list_array(values, sizes_to_offsets([len(row) for row in rows]))


def _top_k_edges(parts: list[_Edges], limit: int) -> _Edges:
    """Keep the top ``limit`` distinct targets per source.

    A deduplicated edge is ``fresh`` only if all of its duplicates are.
    """
    edges = _Edges(*map(np.concatenate, zip(*parts)))
    table = pa.table(edges._asdict()).group_by(
        ["sources", "targets"], use_threads=False
    )
    table = table.aggregate([("scores", "max"), ("fresh", "all")])
    sort_keys = [
        ("sources", "ascending"),
        ("scores_max", "descending"),
        ("targets", "ascending"),
    ]
    table = table.sort_by(sort_keys)
    edges = _Edges(
        *columns_to_numpy(table, "sources", "targets", "scores_max", "fresh_all")
    )
    return edges.take(concat_ranges(0, np.diff(run_offsets(edges.sources))) < limit)


def _to_edges(rows: pa.Table) -> _Edges:
    return _Edges(*columns_to_numpy(rows, *_Edges._fields))


def _deserialize_edges(blobs: pa.ChunkedArray) -> _Edges:
    """Deserialize edges, returning an empty result if all blobs are null."""
    if blobs.null_count == len(blobs):
        return _Edges(
            *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, bool))
        )
    return _to_edges(deserialize_rows(blobs))


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent on tables with one row per shard. ``wave`` shards fetch vectors at a time.

    The ``lists`` column holds a shard's k-NN lists as edges, which are ``fresh`` until they have
    been through an iteration. ``bars`` holds the score a candidate must exceed to enter each list.
    ``circles`` holds each node's neighbourhood: its neighbours and its nearest reverse neighbours.
    Neighbourhoods are truncated both before and after every shuffle to limit skew from hub nodes.
    """

    degree: int
    dimension: int
    shards: int
    wave: int

    def guests(self, nodes: DataFrame) -> DataFrame:
        """Group node vectors into one row per shard."""
        routed = nodes.mapInArrow(partial(_route_vectors, self.shards), _GUESTS)
        return apply_by_shard([routed], _merge_shard_vectors, _GUESTS, self.wave)

    def first_lists(self, nodes: DataFrame, num_groups: int) -> DataFrame:
        """Initialize the k-NN lists from two random partitionings into ``num_groups`` groups."""
        group_ids = [
            F.pmod(F.xxhash64("node", F.lit(n)), F.lit(num_groups)) + n * num_groups
            for n in (0, 1)
        ]
        assigned = nodes.withColumn(
            "shard", F.explode(F.array(group_ids).cast("array<int>"))
        )
        seed_edges = apply_by_shard([assigned], self._seed, _EDGES, self.wave)
        return self._merged([seed_edges], aged=False)

    def step(
        self,
        knn_lists: DataFrame,
        shard_vectors: DataFrame,
        checkpoint_lists: RollingCheckpoint,
    ) -> DataFrame:
        """Run a local join on every neighbourhood and return the updated k-NN lists."""
        list_bytes = knn_lists.agg(F.sum(F.length("lists"))).first()[0] or 0
        with RollingCheckpoint() as checkpoint_neighbourhoods, ExitStack() as pending:
            bidirectional = knn_lists.select("lists").mapInArrow(
                self._both_ways, _EDGES
            )
            neighbourhoods = apply_by_shard(
                [bidirectional], self._encircle, "shard INT, circles BINARY", self.wave
            )
            neighbourhoods, candidates, pending_bytes, aged = (
                checkpoint_neighbourhoods(neighbourhoods),
                [],
                0,
                True,
            )
            for start in range(0, self.shards, self.wave):
                wave_rows = neighbourhoods.filter(
                    F.col("shard").between(start, start + self.wave - 1)
                )
                checkpoint_candidates = pending.enter_context(RollingCheckpoint())
                candidates.append(
                    checkpoint_candidates(
                        self._proposals(wave_rows, shard_vectors, knn_lists)
                    )
                )
                pending_bytes += (
                    candidates[-1].agg(F.sum(F.length("edges"))).first()[0] or 0
                )
                # A merge rewrites all lists, so buffer candidates until they reach half that size.
                if 2 * pending_bytes >= list_bytes or start + self.wave >= self.shards:
                    edges = [*candidates, knn_lists.select("shard", "lists")]
                    knn_lists = checkpoint_lists(self._merged(edges, aged))
                    pending.close()
                    candidates, pending_bytes, aged = [], 0, False
        return knn_lists

    def linked(
        self, knn_lists: DataFrame, shard_vectors: DataFrame, vector_type: str
    ) -> DataFrame:
        """Return one row per ``node`` with its ``shard``, ``vector`` and neighbourhood ``ids``."""
        bidirectional = knn_lists.select("lists").mapInArrow(self._both_ways, _EDGES)
        schema = f"shard INT, node BIGINT, vector {vector_type}, ids ARRAY<BIGINT>"
        return apply_by_shard(
            [bidirectional, shard_vectors], self._link, schema, self.wave
        )

    def _proposals(
        self, neighbourhoods: DataFrame, shard_vectors: DataFrame, knn_lists: DataFrame
    ) -> DataFrame:
        requests = neighbourhoods.mapInArrow(
            self._invite, "shard INT, asks BINARY, asker INT"
        )
        lookup_inputs = [requests, shard_vectors, knn_lists.select("shard", "bars")]
        fetched = apply_by_shard(
            lookup_inputs, self._attend, "shard INT, invited BINARY", self.wave
        )
        return apply_by_shard(
            [neighbourhoods, fetched], self._introduce, _EDGES, self.wave
        )

    def _merged(self, tables: list[DataFrame], aged: bool) -> DataFrame:
        schema = "shard INT, lists BINARY, bars BINARY, new BIGINT"
        return apply_by_shard(tables, partial(self._merge, aged), schema, self.wave)

    def _sent(self, edges: _Edges) -> pa.Table:
        """Serialize edges, partitioned by the shard of their source node."""
        return partition_rows(
            "edges", _node_shards(edges.sources, self.shards), pa.table(edges._asdict())
        )

    def _seed(self, group: pa.Table) -> pa.Table:
        """Find each node's nearest neighbours within its random group."""
        (nodes,), vectors = columns_to_numpy(group, "node"), _to_padded_matrix(
            group["vector"], self.dimension
        )
        distances = -vectors @ vectors.T
        np.fill_diagonal(distances, np.inf)
        k = min(self.degree, len(nodes) - 1)
        rows = np.repeat(np.arange(len(nodes)), k)
        nearest = np.argpartition(distances, k, axis=1)[:, :k].ravel()
        is_fresh = np.ones(len(rows), bool)
        return self._sent(
            _Edges(nodes[rows], nodes[nearest], -distances[rows, nearest], is_fresh)
        )

    def _both_ways(self, batches: Batches) -> Batches:
        """Emit partial neighbourhoods from the forward and reverse edges of each shard's lists."""
        for batch in batches:
            for blob in batch["lists"]:
                edges = _to_edges(unpack(blob))
                neighbourhoods = _top_k_edges(
                    [edges, edges.reversed()], 2 * self.degree
                )
                yield from self._sent(neighbourhoods).to_batches()

    def _circles(self, rows: pa.Table) -> _Edges:
        return _top_k_edges([_deserialize_edges(rows["edges"])], 2 * self.degree)

    def _encircle(self, rows: pa.Table) -> pa.Table:
        """Merge a shard's neighbourhoods into a single blob."""
        neighbourhoods = pa.table(self._circles(rows)._asdict()).drop_columns("scores")
        return to_shard_table(
            "circles", rows["shard"][:1].to_numpy(), [serialize_rows(neighbourhoods)]
        )

    def _invite(self, batches: Batches) -> Batches:
        """Request each distinct node in a shard's neighbourhoods from the shard that owns it."""
        for batch in batches:
            for requester, blob in zip(batch["shard"], batch["circles"]):
                nodes = _unique_ids(*columns_to_numpy(unpack(blob), "targets"))
                requests = partition_rows(
                    "asks", _node_shards(nodes, self.shards), pa.table({"node": nodes})
                )
                yield from requests.append_column(
                    "asker", pa.repeat(requester, len(requests))
                ).to_batches()

    def _attend(self, rows: pa.Table) -> pa.Table:
        """Respond to each request with the nodes' ``vector`` and score threshold (``worst``)."""
        requests = rows.select(["asker", "asks"]).drop_null()
        if not len(requests):
            return to_shard_table("invited", [], [])
        shard_vectors = deserialize_rows(rows["guests"])
        thresholds = deserialize_rows(rows["bars"])
        (vector_ids,), (threshold_ids,), blobs = (
            columns_to_numpy(shard_vectors, "node"),
            columns_to_numpy(thresholds, "node"),
            [],
        )
        for request in requests["asks"]:
            (nodes,) = columns_to_numpy(unpack(request), "node")
            min_scores = thresholds["worst"].take(np.searchsorted(threshold_ids, nodes))
            response = shard_vectors.take(
                np.searchsorted(vector_ids, nodes)
            ).append_column("worst", min_scores)
            blobs.append(serialize_rows(response, None))
        return to_shard_table("invited", *columns_to_numpy(requests, "asker"), blobs)

    def _introduce(self, rows: pa.Table) -> pa.Table:
        """Run the local join: score neighbour pairs with a fresh member and emit top candidates."""
        neighbourhoods = deserialize_rows(rows["circles"])
        fetched = deserialize_rows(rows["invited"])
        sources, targets, is_fresh = columns_to_numpy(
            neighbourhoods, "sources", "targets", "fresh"
        )
        nodes, min_scores = columns_to_numpy(fetched, "node", "worst")
        vectors = _to_padded_matrix(fetched["vector"], self.dimension)
        valid_mask = np.arange(2 * self.degree) < np.diff(run_offsets(sources))[:, None]
        members = np.zeros(valid_mask.shape, np.int32)
        fresh_mask = np.zeros_like(valid_mask)
        members[valid_mask], fresh_mask[valid_mask] = (
            pc.index_in(targets, fetched["node"]),
            is_fresh,
        )

        candidates = []
        block_size = max(
            1, _BLOCK_PAIRS // (2 * self.degree * max(2 * self.degree, self.dimension))
        )
        for start in range(0, len(members), block_size):
            indices, valid, fresh = (
                part[start : start + block_size]
                for part in (members, valid_mask, fresh_mask)
            )
            block = vectors[indices]
            scores = block @ block.transpose(0, 2, 1)
            is_candidate = (
                scores > np.where(valid, min_scores[indices], np.inf)[:, :, None]
            )
            is_candidate &= valid[:, None, :] & (fresh[:, :, None] | fresh[:, None, :])
            is_candidate &= ~np.eye(2 * self.degree, dtype=bool)
            block_rows, left, right = np.unravel_index(
                np.flatnonzero(is_candidate), is_candidate.shape
            )
            endpoints = (
                nodes[indices[block_rows, left]],
                nodes[indices[block_rows, right]],
            )
            candidates.append(
                _Edges(*endpoints, scores[is_candidate], np.ones(len(block_rows), bool))
            )
            if sum(len(part.fresh) for part in candidates[1:]) > max(
                _HELD_PAIRS, len(candidates[0].fresh)
            ):
                candidates = [_top_k_edges(candidates, self.degree)]
        return self._sent(_top_k_edges(candidates, self.degree))

    def _merge(self, aged: bool, rows: pa.Table) -> pa.Table:
        """Merge edges into a shard's k-NN lists. If ``aged``, clear ``fresh`` on existing edges."""
        parts = [_deserialize_edges(rows["edges"])]
        if "lists" in rows.column_names:
            existing = _deserialize_edges(rows["lists"])
            parts.append(existing._replace(fresh=existing.fresh & (not aged)))
        edges = _top_k_edges(parts, self.degree)
        offsets = run_offsets(edges.sources)
        min_scores = np.where(
            np.diff(offsets) == self.degree, edges.scores[offsets[1:] - 1], -np.inf
        )
        thresholds = pa.table(
            {"node": edges.sources[offsets[:-1]], "worst": min_scores}
        )
        columns = (
            [serialize_rows(pa.table(edges._asdict()))],
            [serialize_rows(thresholds)],
            [int(edges.fresh.sum())],
        )
        return pa.table(
            [rows["shard"][:1], *columns], ["shard", "lists", "bars", "new"]
        )

    def _link(self, rows: pa.Table) -> pa.Table:
        shard_vectors = deserialize_rows(rows["guests"])
        neighbourhoods = self._circles(rows)
        ends = np.searchsorted(
            neighbourhoods.sources,
            *columns_to_numpy(shard_vectors, "node"),
            side="right",
        )
        ids = to_list_array(neighbourhoods.targets, np.append(0, ends))
        shard = pa.repeat(rows["shard"][0], len(shard_vectors))
        return shard_vectors.add_column(0, "shard", shard).append_column("ids", ids)


@dataclass(frozen=True)
class _Search:
    """A graph partitioned for beam search: each shard holds its nodes and their incoming edges.

    A shard can determine locally which of its nodes a query visits next, so node vectors never need
    to be shuffled to the queries.
    """

    table: DataFrame
    shards: int
    dimension: int
    wave_bytes: int
    store: ScratchStore

    @classmethod
    def on(cls, graph: NeighbourGraph, store: ScratchStore) -> "_Search":
        """Partition a graph into shards small enough to leave most task memory for queries."""
        min_shards = partition_count(
            graph.size * (4 * graph.dimension + 8 * graph.degree), SHARD_BYTES // 4
        )
        shards = max(min_shards, min(_cores(graph.nodes), graph.size // _SEED_GROUP))
        routed = [
            graph.nodes.drop("links").mapInArrow(
                partial(_route_vectors, shards), _GUESTS
            ),
            graph.nodes.drop("vector").mapInArrow(
                partial(_route_edges, shards), _LINKS
            ),
        ]
        table = apply_by_shard(
            routed, _build_shard_index, f"{_GUESTS}, links BINARY", shards
        )
        wave_bytes = _wave_byte_budget(graph.size, graph.dimension)
        return cls(store(table, heavy=True), shards, graph.dimension, wave_bytes, store)

    def walk(self, initial_beams: DataFrame, widest: int, keep: int) -> DataFrame:
        """Advance beams until they converge at width ``widest``; return the top ``keep`` of each.

        Each iteration starts another wave of queries.
        """
        shuffle_bytes = (
            initial_beams.count()
            * self.shards
            * (_PLACE_BYTES * widest + 64 * self.dimension)
        )
        num_waves = partition_count(
            shuffle_bytes, min(self.wave_bytes, self.shards * SHARD_BYTES)
        )
        wave_id = F.pmod(F.xxhash64("query_id", F.lit("wave")), F.lit(num_waves))
        beams, step = initial_beams.filter(wave_id == 0), 0
        with RollingCheckpoint() as checkpoint_beams:
            while (step := step + 1) < num_waves or not beams.filter(
                _has_frontier()
            ).isEmpty():
                advanced = self._advanced(beams.filter(_has_frontier()), widest, keep)
                idle = beams.filter(~_has_frontier()).unionByName(
                    initial_beams.filter(wave_id == step)
                )
                beams = checkpoint_beams(
                    advanced.unionByName(idle.coalesce(self.shards))
                )
            return self.store(beams)

    def _advanced(self, beams: DataFrame, widest: int, keep: int) -> DataFrame:
        requests = beams.select(
            "query_id",
            "vector",
            "width",
            "frontier",
            (F.size("ids") == 0).alias("starting"),
            F.ifnull(F.get("scores", F.col("width") - 1), F.lit(-np.inf)).alias("bar"),
            F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1))).alias("shard"),
        )
        candidates = apply_by_shard(
            [requests, self.table],
            partial(_score_candidates, self.dimension),
            _OFFERS,
            self.shards,
        )
        shard = _shard_id("query_id", self.shards)
        sharded = [df.withColumn("shard", shard) for df in (beams, candidates)]
        return apply_by_shard(
            sharded, partial(_advance_beams, widest, keep), _BEAMS, self.shards
        )


def _has_frontier() -> Column:
    return F.size("frontier") > 0


def _route_edges(shards: int, batches: Batches) -> Batches:
    """Serialize edges, partitioned by the shard of their target node."""
    for batch in batches:
        targets, row_indices = flatten_lists(batch["links"])
        links = pa.table(
            {"source": batch["node"].to_numpy()[row_indices], "target": targets}
        )
        yield from partition_rows(
            "links", _node_shards(targets, shards), links
        ).to_batches()


def _build_shard_index(rows: pa.Table) -> pa.Table:
    """Sort a shard's nodes and map each ``source`` to its targets' local indices (``places``)."""
    merged = _merge_shard_vectors(rows)
    sources = indices = np.empty(0, np.int64)
    if rows["links"].null_count < len(rows):
        links = deserialize_rows(rows["links"]).combine_chunks().sort_by("source")
        nodes = deserialize_rows(merged["guests"])["node"]
        sources = links["source"].to_numpy()
        indices = pc.index_in(links["target"], nodes).to_numpy()
    offsets = run_offsets(sources)
    links = pa.table(
        {"source": sources[offsets[:-1]], "places": to_list_array(indices, offsets)}
    )
    return merged.append_column("links", pa.array([serialize_rows(links)]))


def _init_beams(graph: NeighbourGraph, queries: DataFrame, width: int) -> DataFrame:
    """Create an empty beam per query, with the entry nodes as its frontier."""
    entry_nodes = (
        graph.nodes.select("node").orderBy(F.xxhash64("node")).take(_ENTRY_NODES)
    )
    start_ids = F.array("node", *(F.lit(row.node).cast("long") for row in entry_nodes))
    return queries.join(graph.nodes, "vector", "left").select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").cast("array<double>"),
        F.lit(width).alias("width"),
        F.array().cast("array<bigint>").alias("ids"),
        F.array().cast("array<double>").alias("scores"),
        F.array_distinct(F.array_compact(start_ids)).alias("frontier"),
    )


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of the top ``limit`` scores, highest first. Ties go to the smaller id."""
    threshold = np.partition(scores, -limit)[-limit] if len(scores) > limit else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.lexsort((ids[indices], -scores[indices]))[:limit]]


def _score_candidates(dimension: int, rows: pa.Table) -> pa.Table:
    """Score each frontier's neighbours in this shard and return those that could enter its beam."""
    requests = rows.drop_columns(["guests", "links"]).drop_null()
    ids = []
    candidate_scores = []
    if len(requests) < len(rows):
        shard_vectors = deserialize_rows(rows["guests"])
        links = deserialize_rows(rows["links"])
        (nodes,), vectors = columns_to_numpy(shard_vectors, "node"), _to_padded_matrix(
            shard_vectors["vector"], dimension
        )
        targets = pc.list_flatten(links["places"]).to_numpy()
        # Append an empty list as a sentinel for nodes with no edge into this shard.
        sizes = np.append(pc.list_value_length(links["places"]).to_numpy(), 0)
        offsets = sizes_to_offsets(sizes)
        frontier_ids = pc.list_flatten(requests["frontier"])
        sources = (
            pc.index_in(frontier_ids, links["source"]).fill_null(len(links)).to_numpy()
        )
        local_indices = (
            pc.index_in(frontier_ids, shard_vectors["node"]).fill_null(-1).to_numpy()
        )
        spans = pairwise(
            sizes_to_offsets(pc.list_value_length(requests["frontier"]).to_numpy())
        )
        queries = _to_padded_matrix(requests["vector"], dimension), *columns_to_numpy(
            requests, "width", "bar", "starting"
        )
        for (start, stop), query, width, threshold, is_first_step in zip(
            spans, *queries
        ):
            if is_first_step:
                indices = local_indices[start:stop][local_indices[start:stop] >= 0]
            else:
                frontier = sources[start:stop]
                indices = _unique_ids(
                    targets[concat_ranges(offsets[frontier], sizes[frontier])]
                )
            scores = vectors.take(indices, axis=0) @ query
            selected = np.flatnonzero(scores >= threshold)
            if len(selected) > width:
                selected = selected[
                    _top_k_indices(nodes[indices[selected]], scores[selected], width)
                ]
            ids.append(nodes[indices[selected]])
            candidate_scores.append(scores[selected])
    columns = _to_list_column(ids, np.int64), _to_list_column(
        candidate_scores, np.float64
    )
    return pa.table(
        [requests["query_id"][: len(ids)], *columns], ["query_id", "ids", "scores"]
    )


def _advance_beams(widest: int, keep: int, rows: pa.Table) -> pa.Table:
    """Merge the top candidates into each beam, using newly added nodes as the next frontier.

    A beam with no new nodes doubles its width, or finishes if it has reached ``widest``.
    """
    beams = rows.filter(rows["width"].is_valid())
    candidates = rows.select(["query_id", "ids", "scores"]).filter(
        rows["width"].is_null()
    )
    by_query = defaultdict(list)
    for query_id, *shard_result in zip(
        candidates["query_id"].to_pylist(),
        _to_row_arrays(candidates["ids"]),
        _to_row_arrays(candidates["scores"]),
    ):
        by_query[query_id].append(shard_result)
    updated = []
    current_beams = zip(_to_row_arrays(beams["ids"]), _to_row_arrays(beams["scores"]))
    for query_id, width, beam in zip(
        *columns_to_numpy(beams, "query_id", "width"), current_beams
    ):
        ids, scores = map(np.concatenate, zip(beam, *by_query[query_id]))
        ids, indices = np.unique(ids, return_index=True)
        top_k = _top_k_indices(ids, scores[indices], width)
        ids = ids[top_k]
        scores = scores[indices[top_k]]
        is_new = indices[top_k] >= len(beam[0])
        if is_new.any():
            updated.append((width, ids, scores, ids[is_new]))
        elif width < widest:
            updated.append((2 * width, ids, scores, ids))
        else:
            updated.append((width, ids[:keep], scores[:keep], ids[:0]))
    widths, *lists = zip(*updated)
    columns = map(_to_list_column, lists, (np.int64, np.float64, np.int64))
    names = ["query_id", "vector", "width", "ids", "scores", "frontier"]
    return pa.table(
        [beams["query_id"], beams["vector"], np.int32(widths), *columns], names
    )


def _unique_ids(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids)
    return ids[run_offsets(ids)[:-1]]


def _rank_neighbours(
    beams: DataFrame, graph: NeighbourGraph, k: int, store: ScratchStore
) -> DataFrame:
    """Expand nodes to their member rows and return the top ``k`` per query.

    Only the first ``k + 1`` nodes per beam and rows per node can appear in the result.
    """
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = store(
        graph.members.withColumn("place", member_rank).filter(F.col("place") <= k + 1)
    )
    nearest = F.inline(F.slice(F.arrays_zip("ids", "scores"), 1, k + 1))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        beams.select("query_id", nearest)
        .toDF("query_id", "node", "score")
        .join(members, "node")
        .filter("vec_id != query_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
