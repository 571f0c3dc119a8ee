"""Compute language-independent numeric features of text."""

import string

import numpy as np
import pyarrow as pa

from minutetally.llm.batches import flatten_bytes, segment_ids
from minutetally.llm.words import (
    NON_WHITESPACE_PATTERN,
    deduplicate_segments,
    shingle_sets,
    span_hashes,
    split_words,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": bytes(set(string.punctuation.encode()) - set(b".,;:!?")),
}

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "shortness",
    "log_word_bytes",
    "log_line_words",
    "short_words",
    "distinct_words",
    "distinct_trigrams",
    "distinct_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of finite ``STATISTIC_NAMES`` values per full text, treating null as empty."""
    data, bounds = flatten_bytes(texts)
    sizes = np.diff(bounds)
    byte_counts = [
        np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])
    ]
    byte_freqs = np.array(byte_counts) / np.maximum(sizes, 1)[:, None]

    words = split_words(texts, NON_WHITESPACE_PATTERN)
    word_counts, hashes = words.counts, words.hashes()
    per_word = 1 / np.maximum(word_counts, 1)
    short_words = np.bincount(
        segment_ids(word_counts), words.stops - words.starts <= 3, len(word_counts)
    )
    distinct_words, distinct_trigrams = (
        np.diff(shingle_sets(words, hashes, width)[1]) for width in (1, 3)
    )

    line_offsets = np.union1d(bounds, np.flatnonzero(data == ord("\n")) + 1)
    line_bounds = np.searchsorted(line_offsets, bounds)
    line_counts = np.maximum(np.diff(line_bounds), 1)
    line_hashes = span_hashes(data, line_offsets[:-1], np.diff(line_offsets))
    distinct_lines = np.diff(deduplicate_segments(line_hashes, line_bounds)[1])

    # The square root puts rare and common byte classes on a comparable scale.
    features = {
        name: np.sqrt(byte_freqs[:, list(byte_values)].sum(axis=1))
        for name, byte_values in _BYTE_CLASSES.items()
    }
    features |= {
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        "log_words": np.log1p(word_counts),
        "shortness": 1 / np.sqrt(word_counts + 1),
        "log_word_bytes": np.log1p(sizes * per_word),
        "log_line_words": np.log1p(word_counts / line_counts),
        "short_words": short_words * per_word,
        "distinct_words": distinct_words * per_word,
        "distinct_trigrams": distinct_trigrams / np.maximum(word_counts - 2, 1),
        "distinct_lines": distinct_lines / line_counts,
    }
    return np.column_stack([features[name] for name in STATISTIC_NAMES])
