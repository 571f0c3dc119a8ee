"""Brute-force reference implementations that compute the operators' expected results."""

import re
import string
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _tokenize(text, pattern):
    return tuple(re.findall(pattern, (text or "").translate(_LOWER)))


def find_consecutive_runs(positions):
    """Return the maximal runs of consecutive integers as half-open (start, stop) ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, stops))


def contamination(docs, items, ngram_size=10):
    """Yield (ID, word count, matched word positions, matched item IDs) for each document."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = _tokenize(text, pattern)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = _tokenize(text, pattern)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ids
        yield doc_id, len(words), matched_positions, matched_item_ids - {None}


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicates(docs, shingle_size):
    """Yield (ID, distinct shingle count, smallest ID in its component) for each document."""
    shingles = []
    for _, text in docs:
        words = _tokenize(text, r"[^\x20\x09-\x0D]+")
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append({hash(words[start : start + shingle_size]) for start in starts})
    nodes = [
        (doc[0], i) for i, doc in enumerate(docs) if doc[0] is not None and shingles[i]
    ]

    def meets_jaccard_threshold(left, right):
        sizes = sorted([len(left), len(right)])
        return 5 * sizes[0] >= 4 * sizes[1] and 5 * len(left & right) >= 4 * len(
            left | right
        )

    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if meets_jaccard_threshold(shingles[a[1]], shingles[b[1]])
    ]
    roots = connected_components(nodes, edges)
    for i, (doc_id, _) in enumerate(docs):
        yield doc_id, len(shingles[i]), roots.get((doc_id, i), (doc_id,))[0]


def find_repeated_spans(docs, min_length=50):
    """Yield (ID, byte count, removed spans, remaining bytes) for each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_span = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_span.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_docs:
        duplicate_offsets = set()
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_by_span[data[start : start + min_length]] < doc_id:
                duplicate_offsets.update(range(start, start + min_length))
        deduplicated = bytes(
            byte for i, byte in enumerate(data) if i not in duplicate_offsets
        )
        yield doc_id, len(data), find_consecutive_runs(duplicate_offsets), deduplicated
