"""Prefix-free parsing of byte strings, and suffix sorting from the resulting dictionary and parse.

A *trigger* is a byte window whose minimum rolling hash is at its first or last position. This
depends only on the window's contents, so duplicate passages are parsed identically at any offset.
Unlike a hash-modulo test, it also bounds the gap between triggers on any input. A *phrase* runs
from just after the start of one trigger to the end of the next. No phrase suffix that contains the
whole trigger is a proper prefix of another, so corpus suffixes are ordered by their phrase
suffixes, with ties broken by the parse suffixes that follow.

See Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019), and for the triggers Edgar,
"Syncmers Are More Sensitive than Minimizers for Selecting Conserved k-mers" (2021).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from minutetally.llm.batches import sizes_to_offsets, segment_ids, concat_ranges

# The rolling hash reads this many bytes as a little-endian integer and multiplies it by a constant.
_HASH_WINDOW_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class PhraseContexts(NamedTuple):
    """Phrases, each extended with enough of the following parse to sort its suffixes.

    Each context spans ``starts`` to ``stops``; ``leads`` is the byte offset of its trigger in it.
    """

    starts: np.ndarray
    leads: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser that guarantees a trigger in any ``depth`` bytes and sorts suffixes to that depth."""

    depth: int

    def __post_init__(self) -> None:
        if not 2 * _HASH_WINDOW_BYTES <= self.depth < 1 << 16:
            raise ValueError(
                f"the length of a match must be from {2 * _HASH_WINDOW_BYTES} to 65,535 bytes"
            )

    @property
    def trigger_bytes(self) -> int:
        """The trigger length in bytes."""
        return (self.depth + _HASH_WINDOW_BYTES + 1) // 2

    @property
    def max_gap(self) -> int:
        """The maximum distance between consecutive triggers. The average is half of this."""
        return self.trigger_bytes - _HASH_WINDOW_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each trigger."""
        if len(data) < self.trigger_bytes:
            return np.zeros(0, np.int64)
        hashes = (
            np.ndarray(len(data) - _HASH_WINDOW_BYTES + 1, "<u4", data, strides=(1,))
            * _HASH_MULTIPLIER
        )
        window_min, window_size = hashes, 1
        while window_size <= self.max_gap:
            step = min(window_size, self.max_gap + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (hashes[: len(window_min)] == window_min)
            | (hashes[self.max_gap :] == window_min)
        )

    def parse(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, PhraseContexts]:
        """Parse the texts delimited by ``text_offsets`` into phrase contexts.

        Returns the text index of each context, and the contexts. Every ``depth``-byte window of a
        text falls in exactly one context.
        """
        triggers = self.triggers(data)
        text_idx = segment_ids(np.diff(np.searchsorted(triggers, text_offsets)))
        starts = np.maximum(
            np.concatenate([[0], triggers + 1])[:-1], text_offsets[text_idx]
        )
        stops = np.minimum(triggers + self.depth, text_offsets[text_idx + 1])
        valid = stops - starts >= self.depth
        return text_idx[valid], PhraseContexts(
            starts[valid], (triggers - starts)[valid], stops[valid]
        )

    def suffix_order(
        self, data: np.ndarray, contexts: PhraseContexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes that start in the phrases; return their context indices and offsets."""
        starts, trigger_offsets, stops = contexts
        lengths = trigger_offsets + self.trigger_bytes
        phrases = to_fixed_width_strings(data, starts, lengths)
        _, unique_idx, phrase_ids = np.unique(
            phrases, return_index=True, return_inverse=True
        )

        suffix_counts = trigger_offsets[unique_idx] + 1
        entry_idx = unique_idx[segment_ids(suffix_counts)]
        suffix_offsets = concat_ranges(0, suffix_counts)
        dictionary_ranks = _rank_suffixes(
            data,
            starts[entry_idx] + suffix_offsets,
            lengths[entry_idx] - suffix_offsets,
        )
        parse_ranks = _rank_suffixes(
            data, starts + trigger_offsets, stops - starts - trigger_offsets
        )

        window_counts = stops - starts - self.depth + 1
        context_idx = segment_ids(window_counts)
        offsets = concat_ranges(0, window_counts)
        phrase_suffix_ranks = dictionary_ranks[
            sizes_to_offsets(suffix_counts)[phrase_ids[context_idx]] + offsets
        ]
        order = np.argsort(phrase_suffix_ranks * len(starts) + parse_ranks[context_idx])
        return context_idx[order], offsets[order]


def to_fixed_width_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Extract spans of ``data`` as zero-padded, fixed-width byte strings."""
    width = int(np.max(lengths, initial=1))
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    windows *= np.arange(width, dtype=np.uint16) < np.array(lengths, np.uint16).reshape(
        -1, 1
    )
    return windows.view(f"S{width}").ravel()


def _rank_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each suffix's dense rank (the inverse suffix array); equal suffixes share a rank."""
    return np.unique(
        to_fixed_width_strings(data, starts, lengths), return_inverse=True
    )[1]
