"""Deduplicate substrings that also occur in an earlier document, using prefix-free parsing.

Equal substrings begin with the same phrase suffix and therefore share a trigger. This lets the
corpus suffix order be sharded by trigger, with each shard sorted independently and only as needed:

1. *The parse* is sorted by fingerprint, without the text. A phrase that occurs in an earlier
   document with the same continuation is a full duplicate, and one whose trigger occurs in no other
   document is not a duplicate. This resolves the interior of every long duplicate and nearly all
   unique text.
2. *The remaining phrases*, at the boundaries of duplicates, are fetched as bytes. The suffix arrays
   of their dictionary and parse combine into corpus suffix order, where equal strings are adjacent.
3. A skewed trigger that does not fit in one batch is split across batches, and the unmatched
   substrings from each are compared in a final pass.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    to_binary_array,
    extract_spans,
    flatten_bytes,
    flatten_lists,
    chunk_by_size,
    to_list_array,
    columns_to_numpy,
    aggregate_over_runs,
    segment_ids,
    run_offsets,
    slice_batches,
    rebatch_by_group,
)
from minutetally.llm.frames import DOC_KEY, let, partition_count, workspace
from minutetally.llm.prefix_free import (
    PhraseContexts,
    PrefixFreeParser,
    to_fixed_width_strings,
)
from minutetally.llm.words import mix64, span_hashes
from minutetally.storage import materialize

# Number of phrases a task sorts at once, both before and after the shuffle.
SHARD_PHRASES = 500_000

_OPEN, _REPEATED, _CONTESTED = range(3)
_PHRASE = np.dtype(
    [
        ("trigger", "<u4"),
        ("context", "<u8"),
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("lead", "<u2"),
        ("state", "u1"),
    ]
)
_KEY = "doc_id BIGINT, version INT"
_SPANS = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def find_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Find bytes covered by a ``min_bytes`` substring that occurs in a document with a smaller id.

    The full, unmodified input texts are compared as UTF-8. Matches never cross document boundaries.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``spans`` (the maximal duplicate
    ranges, as zero-based ``start`` and ``stop``) and ``kept`` (the remaining bytes, concatenated).

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and repetition within a single text is kept. Rows with a null id are excluded from matching.
    Extra columns are ignored, and empty input produces an empty result.
    """
    return _with_repeated_spans(docs.select("doc_id", "text"), min_bytes).select(
        "row.doc_id",
        F.length(_utf8_bytes("row.text")).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(_utf8_bytes("row.text"), whole_characters=False)
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text`` and drop fully duplicated documents.

    Partially covered characters are kept so the text remains valid UTF-8. Other columns, and texts
    without duplicates (including null and empty ones), are returned unchanged.
    """
    deduplicated_text = _remove_spans(
        F.col("row.text").cast("binary"), whole_characters=True
    )
    text = F.when(F.size("spans") > 0, deduplicated_text).otherwise(F.col("row.text"))
    is_full_duplicate = F.exists(
        "spans", lambda span: span["stop"] - span["start"] == F.col("n_bytes")
    )
    return (
        _with_repeated_spans(docs, min_bytes)
        .filter(~is_full_duplicate)
        .withColumn("row", F.col("row").withField("text", text))
        .select("row.*")
    )


def _utf8_bytes(text: str) -> Column:
    return F.ifnull(F.col(text).cast("binary"), F.lit(b""))


def _compact_doc_key() -> list[Column]:
    """Return the document key, with a 32-bit version hash because every phrase stores a copy."""
    return [F.col("doc_id").cast("long"), F.hash("text").alias("version")]


def _with_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``n_bytes`` and duplicate ``spans``."""
    texts = docs.select(*_compact_doc_key(), _utf8_bytes("text").alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    repeated_spans = _find_repeated_spans(texts, PrefixFreeParser(min_bytes))
    rows = docs.select(
        *_compact_doc_key(),
        F.struct("*").alias("row"),
        F.octet_length("text").alias("n_bytes"),
    )
    clipped_spans = F.transform(
        "spans", lambda span: span.withField("stop", F.least(span["stop"], "n_bytes"))
    )
    joined = rows.join(repeated_spans.hint("shuffle_hash"), DOC_KEY, "left")
    return joined.select(
        "row", "n_bytes", F.ifnull(clipped_spans, F.array()).alias("spans")
    )


def _find_repeated_spans(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return ``spans`` for documents with duplicates. The last span may extend past the text."""
    with workspace(texts, "repeats") as store:
        classified = store(_parse_and_classify(texts, parser), heavy=True)
        contexts = store(_unresolved_contexts(texts, classified, parser), heavy=True)
        compared = store(_compare_in_corpus_order(contexts, parser), heavy=True)
        min_doc_id = F.min("doc_id").over(Window.partitionBy("open"))
        unresolved = compared.filter("open IS NOT NULL").withColumn(
            "earliest", min_doc_id
        )
        stop = F.col("start") + F.col("lead") + parser.depth
        columns = [*DOC_KEY, "start", "stop"]
        spans = (
            compared.filter("open IS NULL")
            .select(columns)
            .union(unresolved.filter("doc_id > earliest").select(columns))
            .union(
                classified.filter("repeated").withColumn("stop", stop).select(columns)
            )
            .repartition(*DOC_KEY)
            .sortWithinPartitions(*DOC_KEY)
        )
        return materialize(
            spans.mapInArrow(_merge_spans, f"{_KEY}, spans {_SPANS}"), "repeats"
        )


def _parse_and_classify(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return phrases that are full duplicates (``repeated``) or need a byte-level comparison."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = partition_count(2 * total_bytes / parser.max_gap, SHARD_PHRASES)
    return (
        texts.mapInArrow(
            partial(_parse_and_partition, parser, shards),
            "shard BIGINT, phrases BINARY",
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_classify_shards, f"{_KEY}, start INT, lead INT, repeated BOOLEAN")
    )


def _unresolved_contexts(
    texts: DataFrame, classified: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    start_and_lead = F.col("start").cast("long") * parser.max_gap + F.col("lead")
    offsets = (
        classified.filter("NOT repeated")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(start_and_lead).alias("cuts"))
    )
    schema = f"{_KEY}, start INT, lead INT, trigger BIGINT, context BINARY"
    texts_with_offsets = texts.join(offsets.hint("shuffle_hash"), DOC_KEY)
    return texts_with_offsets.mapInArrow(partial(_extract_contexts, parser), schema)


def _compare_in_corpus_order(
    contexts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    return (
        contexts.repartitionByRange("trigger", *DOC_KEY)
        .sortWithinPartitions("trigger")
        .mapInArrow(
            partial(_compare_suffixes, parser),
            f"{_KEY}, start BIGINT, stop BIGINT, open BINARY",
        )
    )


def _parse_and_partition(
    parser: PrefixFreeParser, shards: int, batches: Batches
) -> Batches:
    """Parse the texts and partition their phrases into shards, packing many phrases per row."""
    parsed = (
        _fingerprint_phrases(parser, batch) for batch in slice_batches(batches, "text")
    )
    for chunk in chunk_by_size(parsed, lambda part: len(part[0]), SHARD_PHRASES):
        phrases, shard_keys = _map_side_combine(*map(np.concatenate, zip(*chunk)))
        shard_ids = (shard_keys % shards).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        bounds = run_offsets(shard_ids[order])
        # Transpose by byte position so the mostly zero high bytes compress well.
        phrase_bytes = (
            phrases.view(np.uint8).reshape(-1, _PHRASE.itemsize).take(order, axis=0)
        )
        packed = [
            phrase_bytes[start:stop].T.tobytes()
            for start, stop in zip(bounds, bounds[1:])
        ]
        shard = shard_ids[order[bounds[:-1]]].astype(np.int64)
        yield pa.record_batch(
            {"shard": shard, "phrases": pa.array(packed, pa.binary())}
        )


def _fingerprint_phrases(
    parser: PrefixFreeParser, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's phrase records and shard keys (the high 32 bits of each trigger hash)."""
    data, bounds = flatten_bytes(batch["text"])
    rows, (starts, leads, stops) = parser.parse(data, bounds)
    triggers = span_hashes(
        data, starts + leads, np.full(len(rows), parser.trigger_bytes)
    )
    phrases = np.zeros(len(rows), _PHRASE)
    phrases["trigger"], phrases["context"] = triggers, span_hashes(
        data, starts, stops - starts
    )
    phrases["doc_id"], phrases["version"] = (
        key[rows] for key in columns_to_numpy(batch, *DOC_KEY)
    )
    phrases["start"], phrases["lead"] = starts - bounds[rows], leads
    return phrases, triggers >> 32


def _classify_phrases(phrases: np.ndarray) -> np.ndarray:
    """Classify each phrase as open, repeated or contested, based only on the given phrases."""
    keys = phrases["trigger"].astype(np.uint64) << 32 | phrases["context"] >> 32
    order = np.argsort(keys)
    group_sizes = np.diff(run_offsets(keys[order] >> 32))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    triggers, contexts, ids = (
        phrases[name][order] for name in ("trigger", "context", "doc_id")
    )
    by_trigger = run_offsets(triggers)
    by_context = run_offsets(triggers, contexts)
    repeated = ids > aggregate_over_runs(np.minimum, ids, by_context)
    is_candidate = ~repeated & (ids > aggregate_over_runs(np.minimum, ids, by_trigger))
    contested = aggregate_over_runs(
        np.logical_or, is_candidate | (phrases["start"][order] < 0), by_trigger
    )
    states = np.zeros(len(phrases), np.uint8)
    states[order] = np.select([repeated, contested], [_REPEATED, _CONTESTED], _OPEN)
    return states


def _map_side_combine(
    phrases: np.ndarray, shard_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Classify phrases before the shuffle to avoid skew from frequent triggers.

    Phrases classified here are spread across all shards. Each contested trigger sends a sentinel
    record (negative start) to its own shard, so phrases with that trigger are contested there too.
    """
    phrases["state"] = _classify_phrases(phrases)
    contested = np.flatnonzero(phrases["state"] == _CONTESTED)
    triggers = np.unique(shard_keys[contested] << 32 | phrases["trigger"][contested])
    sentinels = np.zeros(len(triggers), _PHRASE)
    sentinels["trigger"], sentinels["start"] = triggers, -1
    classified = np.flatnonzero(phrases["state"])
    shard_keys[classified] = mix64(phrases["doc_id"][classified].view(np.uint64))
    return np.concatenate([phrases, sentinels]), np.concatenate(
        [shard_keys, triggers >> 32]
    )


def _classify_shards(batches: Batches) -> Batches:
    """Yield the phrases that are repeated or contested (need a byte-level comparison)."""
    for batch in rebatch_by_group(batches, "shard"):
        bounds = run_offsets(*columns_to_numpy(batch, "shard"))
        for start, stop in zip(bounds, bounds[1:]):
            data, offsets = flatten_bytes(batch["phrases"][start:stop])
            byte_planes = [
                part.reshape(_PHRASE.itemsize, -1)
                for part in np.split(data, offsets[1:-1])
            ]
            phrases = np.hstack(byte_planes).T.copy().view(_PHRASE).ravel()
            unclassified = np.flatnonzero(phrases["state"] == _OPEN)
            phrases["state"][unclassified] = _classify_phrases(
                phrases.take(unclassified)
            )
            phrases = phrases.compress(
                (phrases["state"] != _OPEN) & (phrases["start"] >= 0)
            )
            phrases = phrases.take(np.argsort(phrases["doc_id"], kind="stable"))
            yield pa.record_batch(
                {
                    **{name: phrases[name].copy() for name in (*DOC_KEY, "start")},
                    "lead": phrases["lead"].astype(np.int32),
                    "repeated": phrases["state"] == _REPEATED,
                }
            )


def _extract_contexts(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """Extract the context bytes of each contested phrase from its text."""
    for batch in slice_batches(batches, "text"):
        data, bounds = flatten_bytes(batch["text"])
        packed_offsets, rows = flatten_lists(batch["cuts"])
        starts, leads = (
            part.astype(np.int32) for part in np.divmod(packed_offsets, parser.max_gap)
        )
        positions = bounds[rows] + starts
        sizes = np.minimum(leads + parser.depth, bounds[rows + 1] - positions)
        triggers = span_hashes(
            data, positions + leads, np.full(len(rows), parser.trigger_bytes)
        )
        columns = {"start": starts, "lead": leads, "trigger": triggers.view(np.int64)}
        phrases = pa.record_batch(
            {name: batch[name].take(rows) for name in DOC_KEY} | columns
        )
        for row_slice, contexts in extract_spans(data, positions, sizes):
            yield phrases[row_slice].append_column("context", contexts)


def _compare_suffixes(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """Sort each batch's suffixes in corpus order and yield spans found in an earlier document.

    The first and last trigger of a batch may continue in another batch, so their unmatched
    substrings are also yielded, with their bytes in ``open``.
    """
    for batch in slice_batches(batches, "context", (32 << 20) // parser.depth):
        data, bounds = flatten_bytes(batch["context"])
        ids, versions = columns_to_numpy(batch, *DOC_KEY)
        starts, leads, triggers = columns_to_numpy(batch, "start", "lead", "trigger")
        rows, offsets = parser.suffix_order(
            data, PhraseContexts(bounds[:-1], leads, bounds[1:])
        )
        positions = bounds[rows] + offsets
        substrings = to_fixed_width_strings(data, positions, parser.depth)
        repeated = ids[rows] > aggregate_over_runs(
            np.minimum, ids[rows], run_offsets(substrings)
        )
        unresolved = ~repeated & np.isin(triggers, triggers[[0, -1]])[rows]

        matches = np.sort(positions[repeated])
        runs = run_offsets(matches - np.arange(len(matches)))
        run_starts = np.concatenate([matches[runs[:-1]], positions[unresolved]])
        run_lengths = np.concatenate(
            [np.diff(runs), np.ones(unresolved.sum(), np.int64)]
        )
        span_rows = np.searchsorted(bounds, run_starts, "right") - 1
        span_starts = starts[span_rows] + run_starts - bounds[span_rows]
        unresolved_bytes = to_binary_array(
            substrings[unresolved], np.arange(unresolved.sum() + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": ids[span_rows],
                "version": versions[span_rows],
                "start": span_starts,
                "stop": span_starts + run_lengths - 1 + parser.depth,
                "open": pa.concat_arrays(
                    [pa.nulls(len(runs) - 1, pa.binary()), unresolved_bytes]
                ),
            }
        )


def _merge_spans(batches: Batches) -> Batches:
    """Merge each document's overlapping or adjacent spans."""
    for batch in rebatch_by_group(batches, *DOC_KEY):
        ids, versions, starts, stops = columns_to_numpy(
            batch, *DOC_KEY, "start", "stop"
        )
        bounds = run_offsets(ids, versions)
        # Shift each document into a disjoint offset range so all can be merged in one pass.
        bases = segment_ids(np.diff(bounds)) << 32
        starts = np.sort(bases + starts)
        stops = np.sort(bases + stops)
        gaps = np.flatnonzero(starts[1:] > stops[:-1])
        start_indices = np.append(0, gaps + 1)
        stop_indices = np.append(gaps, len(stops) - 1)
        endpoints = [(starts - bases)[start_indices], (stops - bases)[stop_indices]]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        keys = batch.select(DOC_KEY).take(bounds[:-1])
        yield keys.append_column(
            "spans", to_list_array(spans, np.searchsorted(start_indices, bounds))
        )


def _remove_spans(text: Column, whole_characters: bool) -> Column:
    """Remove the ranges in the ``spans`` column from ``text``. The string may be invalid UTF-8."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _align_to_char_boundary(data, start, -1)
                stop = _align_to_char_boundary(data, stop, 1)
            return F.substring(data, start + 1, stop - start).cast("string")

        starts = F.array_prepend("spans.stop", 0)
        stops = F.array_append("spans.start", F.length(data))
        return F.array_join(F.zip_with(starts, stops, extract_segment), "")

    return let(text, concat_segments)


def _align_to_char_boundary(data: Column, place: Column, step: int) -> Column:
    """Move a byte offset inside a UTF-8 character to its start (``step`` -1) or its end (1)."""

    def boundary_or_null(offset: Column) -> Column:
        is_continuation = F.substring(data, offset + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        return F.when((offset == 0) | ~is_continuation, offset)

    return F.coalesce(
        *(boundary_or_null(place + step * distance) for distance in range(4)), place
    )
