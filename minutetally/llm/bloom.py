"""A blocked Bloom filter: each key sets one bit in each of the eight words of a single cache line.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.llm.batches import columns_to_numpy
from minutetally.llm.frames import partition_count

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# Six bits of the hash select one of a word's 64 bits.
_BIT_INDEX_WIDTH = 6


def build_bloom_filter(
    hashes: DataFrame, bits_per_key: int = 16, max_bytes: int = 32 << 20
) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of 64-bit hashes.

    The filter size scales with the key count, up to ``max_bytes``. Beyond that, extra keys only
    raise the false positive rate. Matches need an exact check, but there are no false negatives.
    """
    keys = hashes.toDF("key")
    target_blocks = partition_count(keys.count() * bits_per_key, 8 * _BLOCK_BYTES)
    # An odd block count makes the block index depend on every bit of the hash.
    num_blocks = min(target_blocks, max_bytes // _BLOCK_BYTES - 1) | 1
    word_aggs = [
        F.expr(
            f"bit_or(shiftleft(1L, int((key >> {_BIT_INDEX_WIDTH * word}) & 63))) AS word_{word}"
        )
        for word in range(_WORDS_PER_BLOCK)
    ]
    populated_blocks = (
        keys.groupBy(F.pmod("key", F.lit(num_blocks)).alias("block"))
        .agg(*word_aggs)
        .toArrow()
    )
    block_indices, *word_columns = columns_to_numpy(
        populated_blocks, *populated_blocks.column_names
    )
    blocks = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
    blocks[block_indices] = np.column_stack(word_columns)
    return hashes.sparkSession.sparkContext.broadcast(blocks)


def probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the filter."""
    hashes = hashes.view(np.int64)
    indices = np.arange(len(hashes))
    block_offsets = hashes % len(blocks) * _WORDS_PER_BLOCK
    for word in range(_WORDS_PER_BLOCK):
        bits = blocks.ravel()[block_offsets + word] >> (
            (hashes >> _BIT_INDEX_WIDTH * word) & 63
        )
        matches = np.flatnonzero((bits & 1).astype(bool))
        indices = indices[matches]
        block_offsets = block_offsets[matches]
        hashes = hashes[matches]
    return indices
