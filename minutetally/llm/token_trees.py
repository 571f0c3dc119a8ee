"""Count tokens and update the counts incrementally, without re-encoding whole documents on edits.

Each document has a segment tree whose leaves are short runs of pre-tokens. The tree is stored as
two arrays in heap order, holding the character and token counts of each subtree, so the root holds
the document totals. An edit finds the affected leaves, re-encodes only their text, and updates
their ancestors' sums.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from minutetally.llm.tokenizer import ENCODED_SLICE_BYTES, EncodedTexts, Encoder

TREE_SCHEMA = "doc_id BIGINT, text STRING, n_tokens BIGINT, char_sums ARRAY<INT>, token_sums ARRAY<INT>"
EDITS_TYPE = "ARRAY<STRUCT<position: BIGINT, removed: BIGINT, inserted: STRING>>"

# Pre-tokens per leaf. Edits may grow a leaf to twice this size before the tree needs more leaves.
_LEAF_SIZE = 16


def build_trees(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode each full text once and return one ``TREE_SCHEMA`` row per row of ``docs``.

    Null text becomes empty and has no tokens, and invalid UTF-8 bytes become U+FFFD. Duplicate
    rows and rows with a null id are counted like any other. Extra columns are ignored.
    """
    text = F.ifnull(F.make_valid_utf8("text"), F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    return texts.mapInArrow(partial(_build_tree_batches, encoder), TREE_SCHEMA)


def with_edits(trees: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a log of ``doc_id``, ``edit_no`` and the ``EDITS_TYPE`` fields.

    Edits are sorted by ``edit_no``, with the other fields as tiebreakers. They apply to every row
    with a matching ``doc_id``.
    """
    entry = F.struct("edit_no", "position", "removed", "inserted")
    sorted_entries = F.sort_array(F.collect_list(entry))
    edits = F.transform(sorted_entries, lambda edit: edit.dropFields("edit_no")).alias(
        "edits"
    )
    return trees.drop("edits").join(
        edit_log.groupBy("doc_id").agg(edits), "doc_id", "left"
    )


def apply_edits(trees: DataFrame, encoder: Encoder) -> DataFrame:
    """Apply each row's ``edits`` in order and return updated ``TREE_SCHEMA`` rows with metrics.

    The metrics are ``token_change`` and ``n_reencoded``, the number of characters re-encoded.

    An edit replaces ``removed`` characters at ``position`` with ``inserted``. Positions are
    zero-based and refer to the text after the previous edit. Ranges are clipped to the text. A null
    edit or position is a no-op, and other nulls remove or insert nothing. No shuffle is required.
    """
    columns = [
        "doc_id",
        "text",
        "char_sums",
        "token_sums",
        F.col("edits").cast(EDITS_TYPE),
    ]
    schema = f"{TREE_SCHEMA}, token_change BIGINT, n_reencoded BIGINT"
    return trees.select(columns).mapInArrow(
        partial(_apply_batch_edits, encoder), schema
    )


def _build_leaves(
    encoded: EncodedTexts, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-leaf character and token counts as two rows, and the leaf count of each text."""
    leaf_counts = -(-np.diff(encoded.bounds) // leaf_size)
    leaf_starts = encoded.bounds[segment_ids(leaf_counts)] + leaf_size * concat_ranges(
        0, leaf_counts
    )
    bounds = np.append(leaf_starts, encoded.bounds[-1])
    continuations = np.flatnonzero(encoded.data & 0xC0 == 0x80)
    char_offsets = encoded.byte_cuts[bounds] - np.searchsorted(
        continuations, encoded.byte_cuts[bounds]
    )
    return np.diff([char_offsets, encoded.id_cuts[bounds]]), leaf_counts


def _build_segment_trees(
    leaves: np.ndarray, leaf_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each text's segment tree bottom-up; return all node sums and the per-tree bounds."""
    widths = 1 << np.ceil(np.log2(np.maximum(leaf_counts, 1))).astype(np.int64)
    bounds = sizes_to_offsets(2 * widths)
    sums = np.zeros((2, bounds[-1]), np.int32)
    bases = bounds[:-1]
    sums[:, concat_ranges(bases + widths, leaf_counts)] = leaves
    while (widths := widths // 2).any():
        base = np.repeat(bases, widths)
        nodes = concat_ranges(widths, widths)
        sums[:, base + nodes] = (
            sums[:, base + 2 * nodes] + sums[:, base + 2 * nodes + 1]
        )
    return sums, bounds


def _build_tree_batches(encoder: Encoder, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", ENCODED_SLICE_BYTES):
        sums, bounds = _build_segment_trees(
            *_build_leaves(encoder.encode(batch["text"]), _LEAF_SIZE)
        )
        yield _to_tree_batch(batch["doc_id"], batch["text"], sums, bounds)


def _to_tree_batch(
    doc_ids: pa.Array, texts: pa.Array, sums: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "n_tokens": sums[1, bounds[:-1] + 1].astype(np.int64),
            "char_sums": to_list_array(sums[0], bounds),
            "token_sums": to_list_array(sums[1], bounds),
        }
    )


@dataclass
class _Document:
    """A text and its segment tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    text: str
    sums: np.ndarray
    reencoded: int = 0

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position``, and the leaf's start offset."""
        char_sums, node, start = self.sums[0], 1, 0
        while 2 * node < len(char_sums):
            node *= 2
            if position >= start + char_sums.item(node):
                node, start = node + 1, start + char_sums.item(node)
        return node, start

    def replace(
        self, position: int, removed: int | None, inserted: str | None
    ) -> tuple[range, str]:
        """Apply an edit to the text; return the invalidated leaves and their new text.

        These leaves include the character on each side of the edit, so their outer pre-token
        boundaries remain valid.
        """
        old_text, inserted = self.text, inserted or ""
        start = min(max(position, 0), len(old_text))
        stop = min(start + max(removed or 0, 0), len(old_text))
        first_leaf, left = self.leaf_at(max(start - 1, 0))
        last_leaf, right = self.leaf_at(max(min(stop, len(old_text) - 1), 0))
        self.text = old_text[:start] + inserted + old_text[stop:]
        region = (
            old_text[left:start]
            + inserted
            + old_text[stop : right + self.sums.item(0, last_leaf)]
        )
        self.reencoded += len(region)
        return range(first_leaf, last_leaf + 1), region

    def refill(self, stale_range: range, leaves: np.ndarray) -> None:
        """Replace the stale leaves with new ones and update their ancestors' sums."""
        sums = self.sums
        start = stale_range.start
        stop = stale_range.stop
        if leaves.shape[1] > len(stale_range):
            leaves = np.hstack(
                [sums[:, sums.shape[1] // 2 : start], leaves, sums[:, stop:]]
            )
            leaves = leaves[:, leaves[0] > 0]
            self.sums, _ = _build_segment_trees(leaves, np.array([leaves.shape[1]]))
            return
        sums[:, start:stop] = 0
        sums[:, start : start + leaves.shape[1]] = leaves
        char_sums, token_sums = sums
        while start > 1:
            start, stop = start // 2, (stop + 1) // 2
            for node in range(start, stop):
                char_sums[node] = char_sums[2 * node] + char_sums[2 * node + 1]
                token_sums[node] = token_sums[2 * node] + token_sums[2 * node + 1]


def _apply_batch_edits(encoder: Encoder, batches: Batches) -> Batches:
    """Apply edits in rounds of one per document, so the edited regions can be batch-encoded."""
    for batch in slice_batches(batches, "text", ENCODED_SLICE_BYTES):
        sums = np.stack(
            [batch[name].flatten().to_numpy() for name in ("char_sums", "token_sums")]
        )
        offsets = sizes_to_offsets(batch["char_sums"].value_lengths().to_numpy())[1:-1]
        docs = list(
            map(_Document, batch["text"].to_pylist(), np.split(sums, offsets, axis=1))
        )
        tokens_before = np.array([doc.sums[1, 1] for doc in docs])
        pending = [
            (
                doc,
                [edit for edit in edits or [] if edit and edit["position"] is not None],
            )
            for doc, edits in zip(docs, batch["edits"].to_pylist())
        ]
        for edit_index in count():
            pending = [
                (doc, edits) for doc, edits in pending if edit_index < len(edits)
            ]
            if not pending:
                break
            stale_ranges, regions = zip(
                *(doc.replace(**edits[edit_index]) for doc, edits in pending)
            )
            leaves, leaf_counts = _build_leaves(
                encoder.encode(pa.array(regions)), 2 * _LEAF_SIZE
            )
            bounds = sizes_to_offsets(leaf_counts).tolist()
            for (doc, _), stale_range, start, stop in zip(
                pending, stale_ranges, bounds, bounds[1:]
            ):
                doc.refill(stale_range, leaves[:, start:stop])
        result = _to_tree_batch(
            batch["doc_id"],
            pa.array([doc.text for doc in docs]),
            np.hstack([doc.sums for doc in docs]),
            sizes_to_offsets([doc.sums.shape[1] for doc in docs]),
        )
        result = result.append_column(
            "token_change", pa.array(result["n_tokens"].to_numpy() - tokens_before)
        )
        yield result.append_column(
            "n_reencoded", pa.array([doc.reencoded for doc in docs])
        )
