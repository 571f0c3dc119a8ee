"""Batch-encode texts with a byte-level BPE tokenizer, encoding each distinct pre-token once.

Such a tokenizer first splits text with a regex that has no lookbehind, and never merges across a
split. The regex always splits before whitespace that follows non-whitespace, and between an ASCII
letter and ASCII punctuation. This module calls the segments between those boundaries pre-tokens;
encoding them individually gives exactly the same token ids as encoding the whole text.
"""

import json
import os
import string
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from minutetally.llm.batches import to_binary_array, sizes_to_offsets, flatten_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger slices benefit more from pre-token deduplication.
ENCODED_SLICE_BYTES = 5 << 20

_CACHE_BYTES = 6 << 20
_PRETOKENS_PER_TEXT = 128
_TEXTS_PER_CALL = 64

_OTHER, _LETTER, _MARK, _SPACE = range(4)
_BYTE_CLASSES = {
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    # Exclude "|" because it delimits special tokens, which must not be split.
    **dict.fromkeys(string.punctuation.replace("|", "").encode(), _MARK),
    **dict.fromkeys(string.whitespace.encode(), _SPACE),
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))


class EncodedTexts(NamedTuple):
    """Encoded texts, where text ``i`` spans pre-tokens ``bounds[i]`` up to ``bounds[i + 1]``.

    Pre-token ``j`` begins at ``byte_cuts[j]`` in ``data`` and at ``id_cuts[j]`` in ``ids``.
    """

    bounds: np.ndarray
    data: np.ndarray
    byte_cuts: np.ndarray
    ids: np.ndarray
    id_cuts: np.ndarray


class Encoder(NamedTuple):
    """A broadcast tokenizer. Each Python worker keeps a bounded pre-token cache across tasks."""

    shared: Broadcast

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode valid UTF-8 without adding special tokens. Null is treated as empty."""
        data, bounds = flatten_bytes(texts)
        byte_offsets = _pretoken_offsets(data, bounds)
        ids, id_offsets = flatten_bytes(
            self._look_up(to_binary_array(data, byte_offsets))
        )
        text_bounds = np.searchsorted(byte_offsets, bounds)
        return EncodedTexts(
            text_bounds,
            data,
            byte_offsets,
            ids.view(TOKEN_ID_DTYPE),
            id_offsets // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, pretokens: pa.Array) -> pa.Array:
        tokenizer, token_lengths, cache = self.shared.value
        # Frequent pre-tokens are cached first, so a short input only checks a prefix of the cache.
        cached, cached_ids = (column[: 2 * len(pretokens)] for column in cache)
        dict_encoded = pa.concat_arrays([cached, pretokens]).dictionary_encode()
        new_ids = _encode_pretokens(
            tokenizer, token_lengths, dict_encoded.dictionary[len(cached) :]
        )
        ids = pa.concat_arrays([cached_ids, new_ids])
        if len(ids) > len(cache[0]) and dict_encoded.dictionary.nbytes <= _CACHE_BYTES:
            cache[:] = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[len(cached) :])


def load_encoder(spark: SparkSession, path: str | None = None) -> Encoder:
    """Load a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    The tokenizer is broadcast, so executors do not need the file. A special token that appears
    literally in a text is encoded as its own id.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder()
    added_bytes = {id_: token.content.encode() for id_, token in added_tokens.items()}
    pretokenizer_config = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    if (
        tokenizer.normalizer
        or pretokenizer_config.get("type") != "ByteLevel"
        or pretokenizer_config.get("add_prefix_space")
        or not pretokenizer_config.get("use_regex", True)
        or any(
            len(_pretoken_offsets(*flatten_bytes(pa.array([token])))) > 2
            for token in added_bytes.values()
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers with the standard split can be used"
        )
    # A byte-level vocabulary represents each byte as one character.
    length_by_id = {id_: len(token) for token, id_ in tokenizer.get_vocab().items()}
    length_by_id.update({id_: len(token) for id_, token in added_bytes.items()})
    token_lengths = np.zeros(max(length_by_id) + 1, np.int64)
    token_lengths[list(length_by_id)] = list(length_by_id.values())
    cache = [pa.array([], pa.binary())] * 2
    return Encoder(spark.sparkContext.broadcast((tokenizer, token_lengths, cache)))


def _pretoken_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return pre-token starts and the final end. Splits depend only on the adjacent characters."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE) | (after == _MARK) & (
        before == _LETTER
    )
    # Non-ASCII whitespace has lead byte C2, E1, E2 or E3. Never split after such a character.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _encode_pretokens(
    tokenizer: Tokenizer, token_lengths: np.ndarray, pretokens: pa.Array
) -> pa.Array:
    """Return the token ids of each pre-token, packed as bytes.

    Adjacent pre-tokens are concatenated wherever the tokenizer would split them again. The
    resulting ids are mapped back to pre-tokens using the byte length of each token.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    data, bounds = flatten_bytes(pretokens)
    split_mask = ~np.isin(bounds, _pretoken_offsets(data, bounds[:0]), kind="table")
    split_mask[::_PRETOKENS_PER_TEXT] = split_mask[-1] = True
    buffer = data.tobytes()
    texts = [
        buffer[start:stop].decode()
        for start, stop in pairwise(bounds[split_mask].tolist())
    ]
    id_lists = (
        encoding.ids
        for batch in batched(texts, _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
    return to_binary_array(
        ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), bounds)
    )
