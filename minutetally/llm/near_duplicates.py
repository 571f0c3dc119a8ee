"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Join nodes with similar signatures to form candidate groups.
3. Verify pairs in each group against the full shingle sets, then compute connected components.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    segment_ids,
    run_offsets,
    slice_batches,
)
from minutetally.llm.components import (
    PairPredicate,
    connected_components,
    find_spanning_edges,
)
from minutetally.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    ScratchStore,
    broadcast_if_small,
    select_keyed_text,
    doc_join_condition,
    exclude_documents,
    workspace,
)
from minutetally.llm.words import (
    NON_WHITESPACE_PATTERN,
    mix64,
    shingle_sets,
    split_words,
)
from minutetally.storage import materialize

_SKETCH_SCHEMA = f"{DOC_KEY_SCHEMA}, n_shingles BIGINT, digest BINARY, signature BINARY"


@dataclass(frozen=True)
class MultiIndex:
    """Computes signatures of ``chunks * symbols`` 8-bit MinHash values and their join keys.

    The Hamming distance between two signatures is the number of values that differ. Within
    ``radius``, at least one chunk has at most ``errors`` mismatches, so both signatures share the
    key that omits those positions. Many pairs beyond the radius also share a key, and are kept if
    their distance is at most ``tolerance``.

    With the defaults, the false negative rate at Jaccard similarity 0.8 is below one in a million.
    For a lower threshold, use fewer symbols per chunk and a larger tolerance.
    """

    chunks: int = 16
    symbols: int = 6
    errors: int = 1
    tolerance: int = 40

    def __post_init__(self) -> None:
        if self.errors >= self.symbols or self.tolerance < self.radius:
            raise ValueError(
                "errors must be fewer than symbols, and tolerance at least the radius"
            )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.chunks * self.symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per set delimited by ``offsets``. Empty sets get all zeros."""
        multipliers = (
            mix64(np.arange(1, self.length + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.length), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                values * multiplier, offsets[non_empty]
            )
        # Mix before truncating: the raw low bits would distinguish only 256 single-shingle texts.
        return mix64(min_hashes).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's join keys, one per chunk and set of omitted positions."""
        subsets = np.array(
            list(combinations(range(self.symbols), self.symbols - self.errors))
        )
        positions = np.vstack(
            [subsets + chunk * self.symbols for chunk in range(self.chunks)]
        )
        keys = mix64(np.arange(1, len(positions) + 1, dtype=np.uint64))
        for column in positions.T:
            keys = mix64(keys + signatures[:, column])
        return keys.view(np.int64)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode a binary column of signatures into a matrix."""
        return flatten_bytes(signatures)[0].reshape(-1, self.length)

    def closeness(self, signatures: pa.Array, _tiles: np.ndarray) -> PairPredicate:
        """Return a predicate matching row pairs with a Hamming distance within ``tolerance``."""
        matrix = self.unpack(signatures)
        return (
            lambda left, right: (matrix[left] != matrix[right]).sum(axis=1)
            <= self.tolerance
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text of fewer than
    ``shingle_words`` words becomes a single shingle. Long texts are not truncated.

    Returns one row per input row: ``doc_id``, ``version``, ``n_shingles``, ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether ``doc_id`` is that id).

    Documents with no words, null text or a null id are never matched and always kept. Duplicate
    rows get identical results. Extra columns are ignored, and empty input gives an empty result.
    """
    texts = select_keyed_text(docs)
    with workspace(docs, "near-duplicates") as store:
        sketch_fn = partial(_compute_sketches, shingle_words, index)
        sketches = store(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA), heavy=True)
        nodes = store(_build_nodes(sketches.filter(_is_eligible())))
        candidate_groups = hamming_components(
            nodes.select("node", "signature"), index, store
        )

        doc_keys = store(
            candidate_groups.join(nodes, "node").select("group", "node", *DOC_KEY)
        )
        candidates = texts.join(broadcast_if_small(doc_keys), DOC_KEY).select(
            "group", "node", "text"
        )
        candidates = candidates.distinct().coalesce(store.tasks)
        sets = candidates.mapInArrow(
            partial(_attach_shingle_sets, shingle_words),
            "group BIGINT, node BIGINT, payload BINARY",
        )
        cutoff = Fraction(threshold).limit_denominator(10**6)
        is_similar = partial(_make_jaccard_predicate, cutoff)
        prefilter = partial(_filter_by_shared_shingles, cutoff)
        components = connected_components(
            find_spanning_edges(store(sets), is_similar, store, prefilter), store
        )
        return materialize(
            _label_duplicates(sketches, nodes, components), "near-duplicates"
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the original rows that ``find_near_duplicates`` marks as ``kept``.

    Rows with the same id and text are deduplicated to a single row.
    """
    labels = find_near_duplicates(docs, **options).filter(F.col("doc_id").isNotNull())
    counts = labels.groupBy(*DOC_KEY, "kept").count()
    duplicates = materialize(counts.filter("NOT kept OR count > 1"), "surplus-copies")
    repeated_keys = broadcast_if_small(duplicates.filter("kept").select(*DOC_KEY))
    repeated_docs = docs.join(
        repeated_keys, doc_join_condition(docs, repeated_keys), "left_semi"
    )
    return exclude_documents(docs, duplicates).union(
        repeated_docs.dropDuplicates(["doc_id", "text"])
    )


def hamming_components(
    signatures: DataFrame, index: MultiIndex, store: ScratchStore
) -> DataFrame:
    """Assign a component id, ``group``, to each ``node`` with a close ``signature`` match."""
    keyed = signatures.mapInArrow(
        partial(_compute_join_keys, index), "node BIGINT, keys ARRAY<BIGINT>"
    )
    entries = keyed.select("node", F.explode("keys").alias("group"))
    shared_keys = store(
        entries.groupBy("group").count().filter("count > 1").select("group")
    )
    buckets = store(entries.join(shared_keys.hint("shuffle_hash"), "group"))

    # Similar signatures share most of their keys, so deduplicate buckets with identical members.
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"sum_{seed}")
        for seed in (0, 1)
    ]
    fingerprints = buckets.groupBy("group").agg(*checksums)
    unique_buckets = fingerprints.groupBy("sum_0", "sum_1").agg(
        F.min("group").alias("group")
    )
    members = buckets.join(unique_buckets, "group", "left_semi").join(
        signatures, "node"
    )
    members = store(members.withColumnRenamed("signature", "payload"))

    components = connected_components(
        find_spanning_edges(members, index.closeness, store), store
    )
    roots = components.select(F.col("parent").alias("node"), "parent").distinct()
    return components.unionByName(roots).withColumnRenamed("parent", "group")


def _is_eligible() -> Column:
    return (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()


def _shingle_texts(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NON_WHITESPACE_PATTERN)
    return shingle_sets(words, words.hashes(), shingle_words)


def _compute_sketches(
    shingle_words: int, index: MultiIndex, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text"):
        shingles, offsets = _shingle_texts(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(part) for part in np.split(shingles, offsets[1:-1])
        ]
        signatures = index.sign(shingles, offsets).ravel()
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY},
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "signature": to_binary_array(
                    signatures, np.arange(len(offsets)) * index.length
                ),
            }
        )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Keep the first document per distinct shingle set, with node ids in document id order."""
    first_docs = sketches.groupBy("digest").agg(
        F.min(F.struct(*DOC_KEY, "signature")).alias("first")
    )
    ordered = first_docs.select("digest", "first.*").orderBy(*DOC_KEY)
    return ordered.withColumn("node", F.monotonically_increasing_id())


def _compute_join_keys(index: MultiIndex, batches: Batches) -> Batches:
    for batch in batches:
        keys = index.keys(index.unpack(batch["signature"]))
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        yield pa.record_batch(
            {"node": batch["node"], "keys": to_list_array(keys.ravel(), offsets)}
        )


def _attach_shingle_sets(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        sets = to_binary_array(*_shingle_texts(batch["text"], shingle_words))
        yield batch.select(["group", "node"]).append_column("payload", sets)


def _build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmap, with one bit per shingle that occurs in multiple sets."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    bit_positions = np.cumsum(counts > 1)
    is_shared = counts[inverse] > 1
    words, bits = np.divmod(bit_positions[inverse[is_shared]], 64)
    bitmaps = np.zeros((len(sizes), bit_positions[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (segment_ids(sizes)[is_shared], words), 1 << bits.astype(np.uint64)
    )
    return bitmaps


def _make_jaccard_predicate(
    least: Fraction, sets: pa.Array, tiles: np.ndarray
) -> PairPredicate:
    """Return a predicate matching set pairs whose exact Jaccard similarity is >= ``least``."""
    data, offsets = flatten_bytes(sets)
    sizes = np.diff(offsets) // 8
    bitmaps = [
        _build_bitmaps(
            data[offsets[start] : offsets[stop]].view(np.uint64), sizes[start:stop]
        )
        for start, stop in pairwise(tiles)
    ]

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        runs = run_offsets(left)
        tile_indices = np.searchsorted(tiles, left[runs[:-1]], "right") - 1
        for (start, stop), tile in zip(pairwise(runs), tile_indices):
            rows, tile_start = bitmaps[tile], tiles[tile]
            intersection = (
                rows[left[start] - tile_start] & rows[right[start:stop] - tile_start]
            )
            overlap[start:stop] = np.bitwise_count(intersection).sum(axis=1)
        return least.denominator * overlap >= least.numerator * (
            sizes[left] + sizes[right] - overlap
        )

    return is_similar


def _filter_by_shared_shingles(least: Fraction, members: DataFrame) -> DataFrame:
    """Keep members with a low fraction of shingles that are unique within their group.

    Matching sets differ in at most ``(1 - least) / (1 + least)`` of their combined size, so at
    least one of them has no more than that fraction of unique shingles. Templated pages with their
    own distinct content fail this filter and need no comparison with each other, however numerous.
    """
    join_keys = ["group", "node"]
    schema = "group BIGINT, node BIGINT, shingles ARRAY<BIGINT>"
    unique_counts = (
        members.select(*join_keys, "payload")
        .mapInArrow(_decode_shingle_sets, schema)
        .select(*join_keys, F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy(join_keys)
        .agg(F.count("*").alias("own"))
    )
    max_fraction = (1 - least) / (1 + least)
    size = (F.length("payload") / 8).cast("long")
    within_limit = (
        F.zeroifnull("own") * max_fraction.denominator <= size * max_fraction.numerator
    )
    return members.join(unique_counts, join_keys, "left").filter(within_limit)


def _decode_shingle_sets(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["payload"])
        shingles = to_list_array(data.view(np.int64), offsets // 8)
        yield batch.drop_columns("payload").append_column("shingles", shingles)


def _label_duplicates(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    roots = nodes.select(
        F.col("node").alias("root"), F.col("doc_id").alias("component_id")
    )
    component_ids = (
        nodes.join(components, "node", "left")
        .select("digest", F.coalesce("parent", "node").alias("root"))
        .join(roots, "root")
    )
    columns = [*DOC_KEY, "n_shingles", "component_id"]
    eligible = (
        sketches.filter(_is_eligible()).join(component_ids, "digest").select(columns)
    )
    ineligible = sketches.filter(~_is_eligible()).withColumn(
        "component_id", F.col("doc_id")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return eligible.union(ineligible.select(columns)).withColumn("kept", is_canonical)
