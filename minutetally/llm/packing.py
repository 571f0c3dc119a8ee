"""Tokenize documents and pack them into training sequences, splitting only oversized documents."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from minutetally.llm.frames import SMALL_BATCH_CONF
from minutetally.llm.packing_plan import Lot, plan_packing
from minutetally.llm.tokenizer import ENCODED_SLICE_BYTES, Encoder
from minutetally.plans.running import with_running_aggregates
from minutetally.session import configured, get_shuffle_partitions
from minutetally.storage import materialize

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "stop_rank",
    "times",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns one row per piece:
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (token IDs encoded as little-endian uint32).

    Null or empty text yields only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Duplicate
    rows and rows with a null ID are processed normally. Extra columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_encode_and_split, encoder, capacity, end_id), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    num_groups: int = 160,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming to minimize the sequence count.

    Pieces longer than ``small_fraction`` of the capacity are split into ``num_groups`` equal-count
    groups, with lengths rounded up to the group maximum. The mix of bin configurations is optimized
    for the rounded lengths and then filled with the actual pieces. The rest are placed by best fit.

    Only the ``length`` histogram (at most ``capacity`` rows) is collected to the driver. Pieces of
    equal length, including duplicates, are ranked in salted blocks and get one slot each. All input
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    overwritten. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("serial"),
    )
    with configured(spark, SMALL_BATCH_CONF):
        rows = materialize(rows, "pieces")
    is_valid_length = F.col("length").between(1, capacity)
    histogram = dict(
        rows.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    lots = plan_packing(histogram, capacity, num_groups, int(capacity * small_fraction))

    salt = F.pmod(F.xxhash64("serial"), F.lit(get_shuffle_partitions(spark)))
    ranked = with_running_aggregates(
        rows, ["length"], ["serial"], salt, {"rank": (F.sum, F.lit(1))}
    )
    # Safe to broadcast: each length splits at most a few lots, so capacity bounds the slot count.
    slots = F.broadcast(spark.createDataFrame(_build_slot_table(lots)))
    return (
        ranked.fillna(0, "rank")
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    encoder: Encoder, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", ENCODED_SLICE_BYTES):
        encoded = encoder.encode(batch["text"])
        doc_offsets = encoded.id_cuts[encoded.bounds]
        token_counts = np.diff(doc_offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        stops = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        lengths = np.minimum(stops, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": stops - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    np.insert(encoded.ids, doc_offsets[1:], end_id),
                    sizes_to_offsets(lengths),
                ),
            }
        )


def _build_slot_table(lots: list[Lot]) -> pa.Table:
    """Build the lookup table that maps piece length and rank range to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lot in lots:
        offset = 0
        for length, per_sequence in lot.contents:
            first_rank = next_rank[length]
            next_rank[length] += lot.count * per_sequence
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += lot.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
