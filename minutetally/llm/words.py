"""Vectorized tokenization, word hashing and shingle hashing for text columns."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from minutetally.llm.batches import sizes_to_offsets, concat_ranges

# Word patterns, applied after ASCII lowercasing. All non-ASCII characters are word characters.
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

_LANE_BYTES = 8
_LONG_SPAN_BYTES = 128
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """A batch of tokenized texts. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.stops - self.starts)


def split_words(texts: pa.Array, word_pattern: str) -> Words:
    """Lowercase ASCII letters and tokenize into runs of the ``word_pattern`` character class."""
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    joined = b" ".join([b"", *encoded, b""]).lower()
    lookup_table = bytes(bool(re.match(word_pattern, chr(byte))) for byte in range(256))
    word_mask = np.frombuffer(joined.translate(lookup_table), bool)
    starts, stops = (
        (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(np.frombuffer(joined, np.uint8), starts, stops, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, vectorized across spans in eight-byte steps."""
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = sizes.astype(np.uint64) * _GOLDEN
    spans = np.arange(len(starts))
    offsets = starts
    remaining = np.minimum(sizes, _LONG_SPAN_BYTES)
    state = hashes
    while len(spans):
        state = mix64(
            state ^ (lanes[offsets] & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)])
        )
        active = np.flatnonzero(remaining > _LANE_BYTES)
        if len(active) < len(spans):
            hashes[spans] = state
            spans = spans[active]
            offsets = offsets[active]
            remaining = remaining[active]
            state = state[active]
        offsets = offsets + _LANE_BYTES
        remaining = remaining - _LANE_BYTES
    for span in np.flatnonzero(sizes > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` words. Callers must drop shingles that span text boundaries."""
    num_shingles = max(len(hashes) - width + 1, 0)
    shingles = hashes[:num_shingles]
    for offset in range(1, width):
        shingles = mix64(shingles * _GOLDEN + hashes[offset : offset + num_shingles])
    return shingles


def deduplicate_segments(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment delimited by ``bounds``; return values and new bounds."""
    values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices[:-1]], np.searchsorted(unique_indices, bounds)


def shingle_sets(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the offsets delimiting the texts.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    counts = words.counts
    text_starts = words.bounds[:-1]
    shingles = np.zeros_like(hashes)
    full_shingles = shingle_hashes(hashes, width)
    shingles[: len(full_shingles)] = full_shingles
    for num_words in range(1, width):
        short_starts = text_starts[counts == num_words]
        short_hashes = hashes[(short_starts[:, None] + np.arange(num_words)).ravel()]
        shingles[short_starts] = shingle_hashes(short_hashes, num_words)[::num_words]
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return deduplicate_segments(
        shingles[concat_ranges(text_starts, sizes)], sizes_to_offsets(sizes)
    )
