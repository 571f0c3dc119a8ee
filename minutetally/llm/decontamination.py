"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

A *probe* is a window of consecutive words from a benchmark item, represented as a set of
(shingle, offset) pairs. A document span that contains ``needed`` of a probe's ``size`` shingles
must contain at least one of any ``size - needed + 1`` of them. Only that many, the rarest in the
corpus, are used as join keys, so a common phrase generates no candidates however often it occurs.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    extract_spans,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from minutetally.llm.bloom import build_bloom_filter, probe_bloom_filter
from minutetally.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    ascii_lower,
    select_keyed_text,
    exclude_documents,
    workspace,
)
from minutetally.llm.words import (
    ALPHANUMERIC_PATTERN,
    Words,
    shingle_hashes,
    split_words,
)
from minutetally.storage import materialize

# Almost all corpus shingles are misses, which a sparse filter rejects on the first word it checks.
_BLOOM_BITS_PER_KEY = 128
_SHINGLE_SCHEMA = (
    "probe STRING, width BIGINT, size BIGINT, offset BIGINT, shingle BIGINT"
)
_CANDIDATE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, n_words BIGINT, shingle BIGINT, position BIGINT, lead BIGINT, "
    "context BINARY"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find the word spans in each document that match a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each sliding
    window of ``window`` words in an item is a probe; a shorter item is a single probe. A probe
    matches a document span of the same length if at least a ``containment`` fraction of its
    shingles appear at the same offsets. 1.0 requires an exact match; less allows substitutions.

    Returns one row per row of ``docs``: ``doc_id``, ``version``, ``n_words``, ``spans`` (maximal
    runs of matched words, as zero-based ``start`` and ``stop``), ``n_hit`` and sorted ``item_ids``.

    Null and empty texts have no words and never match; long texts are not truncated. Duplicate
    documents and documents with a null id each get their own row. Duplicate items count once.
    Items with a null id still match but are omitted from ``item_ids``. Extra columns are ignored,
    and an empty ``items`` produces no matches.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    texts = select_keyed_text(docs)
    with workspace(docs, "contamination") as store:
        probes = store(_build_probes(items, window))
        shingle_fn = partial(_shingle_probes, shingle_words)
        shingles = store(probes.select("probe").mapInArrow(shingle_fn, _SHINGLE_SCHEMA))
        widths = sorted(
            row.width for row in shingles.select("width").distinct().collect()
        )

        shingle_bloom = build_bloom_filter(
            shingles.select("shingle"), _BLOOM_BITS_PER_KEY
        )
        partial_counts = texts.select("text").mapInArrow(
            partial(_count_shingles, shingle_bloom, widths),
            "shingle BIGINT, uses BIGINT",
        )
        prefixes = store(
            _select_prefix_shingles(shingles, partial_counts, containment).join(
                probes, "probe"
            )
        )

        prefix_bloom = build_bloom_filter(
            prefixes.select("shingle"), _BLOOM_BITS_PER_KEY
        )
        candidate_fn = partial(_find_candidates, prefix_bloom, widths, window)
        candidates = store(
            texts.mapInArrow(candidate_fn, _CANDIDATE_SCHEMA), heavy=True
        )
        matches = _merge_matches_by_document(_verify_candidates(candidates, prefixes))
        doc_lengths = candidates.filter(F.col("shingle").isNull()).select(
            *DOC_KEY, "n_words"
        )
        return materialize(_join_matches(doc_lengths, matches), "contamination")


def drop_contaminated(docs: DataFrame, items: DataFrame, **kwargs: float) -> DataFrame:
    """Drop the documents that ``find_contamination`` matches and return the rest unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, items, **kwargs).filter("n_hit > 0")
    )


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(ALPHANUMERIC_PATTERN), 0)


def _build_probes(items: DataFrame, window: int) -> DataFrame:
    """Return each distinct probe as a space-joined string, with the ids of items containing it."""
    tokenized = items.select("item_id", _extract_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    probes = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    return (
        tokenized.select("item_id", F.explode(probes).alias("probe"))
        .groupBy("probe")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _shingle_probes(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "probe"):
        words = split_words(batch["probe"], ALPHANUMERIC_PATTERN)
        hashes = words.hashes()
        widths = np.minimum(words.counts, shingle_words)
        for width in np.unique(widths):
            sizes = np.where(widths == width, words.counts - width + 1, 0)
            rows = segment_ids(sizes)
            offsets = concat_ranges(0, sizes)
            shingles = shingle_hashes(hashes, width)[words.bounds[rows] + offsets]
            yield pa.record_batch(
                {
                    "probe": batch["probe"].take(rows),
                    "width": widths[rows],
                    "size": sizes[rows],
                    "offset": offsets,
                    "shingle": shingles.view(np.int64),
                }
            )


def _filter_shingles(
    bloom: Broadcast, widths: list[int], words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width, yield the rows, word positions and hashes of the Bloom filter hits."""
    hashes = words.hashes()
    for width in widths:
        shingles = shingle_hashes(hashes, width).view(np.int64)
        positions = probe_bloom_filter(bloom.value, shingles)
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = positions + width <= words.bounds[rows + 1]
        yield rows[in_bounds], positions[in_bounds], shingles[positions[in_bounds]]


def _count_shingles(bloom: Broadcast, widths: list[int], batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        for _, _, shingles in _filter_shingles(
            bloom, widths, split_words(batch["text"], ALPHANUMERIC_PATTERN)
        ):
            yield pa.record_batch(list(np.unique_counts(shingles)), ["shingle", "uses"])


def _select_prefix_shingles(
    shingles: DataFrame, partial_counts: DataFrame, containment: float
) -> DataFrame:
    """Select each probe's rarest shingles, then drop those that never occur in the corpus."""
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    by_frequency = Window.partitionBy("probe").orderBy(
        F.asc_nulls_first("uses"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn(
            "needed", F.ceil(F.col("size") * F.lit(containment).cast("decimal(10,9)"))
        )
        .withColumn("place", F.row_number().over(by_frequency))
        .filter("place <= size - needed + 1 AND uses > 0")
        .drop("place", "uses")
    )


def _find_candidates(
    bloom: Broadcast, widths: list[int], window: int, batches: Batches
) -> Batches:
    """Yield one row per document with a null shingle, plus one per candidate prefix shingle.

    A candidate's ``context`` holds every word a probe could span at that position, and ``lead`` is
    the number of those words that precede the shingle.
    """
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"], ALPHANUMERIC_PATTERN)
        doc_cols = {
            **{name: batch[name] for name in DOC_KEY},
            "n_words": pa.array(words.counts),
        }
        null_cols = dict.fromkeys(
            ["shingle", "position", "lead"], pa.nulls(len(batch), pa.int64())
        )
        yield pa.record_batch(
            {**doc_cols, **null_cols, "context": pa.nulls(len(batch), pa.binary())}
        )
        for rows, positions, shingles in _filter_shingles(bloom, widths, words):
            first = np.maximum(positions - window + 1, words.bounds[rows])
            last = np.minimum(positions + window, words.bounds[rows + 1]) - 1
            starts = words.starts[first]
            sizes = words.stops[last] - words.starts[first]
            shingle_cols = {
                "shingle": shingles,
                "position": positions - words.bounds[rows],
                "lead": positions - first,
            }
            candidates = pa.record_batch(
                {name: doc_cols[name].take(rows) for name in doc_cols} | shingle_cols
            )
            for chunk, contexts in extract_spans(words.data, starts, sizes):
                yield candidates[chunk].append_column("context", contexts)


def _verify_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles, check document bounds, and verify against the actual words."""

    def matches_at(offset: Column) -> Column:
        context_offset = F.col("lead") - F.col("offset") + offset
        return F.slice("nearby", context_offset, "width") == F.slice(
            "wanted", offset, "width"
        )

    length = F.col("size") + F.col("width") - 1
    start = F.col("position") - F.col("offset")
    overlap = F.size(
        F.filter(F.sequence(F.lit(1), F.col("size").cast("int")), matches_at)
    )
    # Only slice the words when the document is long enough on both sides of the shingle.
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    return (
        candidates.withColumn("nearby", _extract_words(F.col("context").cast("string")))
        .join(prefixes.withColumn("wanted", F.split("probe", " ")), "shingle")
        .filter(F.when(in_bounds, overlap >= F.col("needed")))
        .select(
            *DOC_KEY, start.alias("start"), (start + length).alias("stop"), "item_ids"
        )
    )


def _merge_matches_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into maximal word spans."""
    grouped = matches.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    endpoints = grouped.withColumns(
        {name: F.sort_array(f"hits.{name}") for name in ("start", "stop")}
    )

    def has_gap_before(index: Column) -> Column:
        return F.ifnull(F.get("start", index) > F.get("stop", index - 1), F.lit(True))

    starts = F.filter("start", lambda _, index: has_gap_before(index))
    stops = F.filter("stop", lambda _, index: has_gap_before(index + 1))
    spans = F.zip_with(
        starts, stops, lambda a, b: F.struct(a.alias("start"), b.alias("stop"))
    )
    return endpoints.select(
        F.struct(*DOC_KEY).alias("key"), spans.alias("spans"), "item_ids"
    )


def _join_matches(doc_lengths: DataFrame, matches: DataFrame) -> DataFrame:
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return (
        doc_lengths.withColumn("key", F.struct(*DOC_KEY))
        .join(matches, "key", "left")
        .withColumns(
            {name: F.ifnull(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(*DOC_KEY, "n_words", "spans", n_hit.alias("n_hit"), "item_ids")
    )
