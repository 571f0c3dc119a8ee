import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutetally.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from minutetally.llm.packing_plan import best_fit, plan_packing
from minutetally.llm.queries import packed_pieces
from minutetally.llm.tables import read_table
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
)


def expected_pieces(docs, encode_whole, capacity):
    for doc_id, text in docs:
        token_ids = [*encode_whole(text), 0]
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for piece_idx, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_idx, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def check_and_count_sequences(packed_df, capacity):
    """Assert that pieces are contiguous and fit within ``capacity``; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_sequences(plan):
    return sum(bin_group.count for bin_group in plan)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 20) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_assigns_every_piece_exactly_once(histogram, n_groups):
    packed_counts = Counter()
    for bin_group in plan_packing(histogram, 100, n_groups, 20):
        assert (
            0
            < sum(length * count for length, count in bin_group.contents)
            == 100 - bin_group.free
            <= 100
        )
        for length, count in bin_group.contents:
            packed_counts[length] += count * bin_group.count
    assert packed_counts == histogram


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert count_sequences(best_fit([], histogram, 1000)) == 11_000
    assert count_sequences(plan_packing(histogram, 1000, 50, 200)) == 9000


def test_edge_case_documents_round_trip_through_packing(spark, encoder, encode_whole):
    rng = random.Random(1)
    docs = [(doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(100)]
    docs += [(200 + count, " a" * count) for count in (62, 63, 64, 127, 128)]
    docs += [(1000 + i, "one length for a third of all") for i in range(900)]
    docs += make_edge_case_documents(rng, random_text(rng, 5))
    pieces = split_into_pieces(table(spark, docs), encoder, 64)
    packed_df = pack_pieces(
        pieces.selectExpr("*", "7 AS rank", "8 AS row", "'x' AS offset"), 64
    )
    expected = sort_rows(expected_pieces(docs, encode_whole, 64))
    assert (
        collect_tuples(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert set(collect_tuples(packed_df, "rank", "row")) == {(7, 8)}

    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == check_and_count_sequences(packed_df, 64)
    for sequence_id, offset, token_ids in collect_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_empty_table_and_oversized_piece(spark, encoder):
    assert pack_pieces(split_into_pieces(table(spark, []), encoder)).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_pieces(spark.createDataFrame([(2049,)], "length BIGINT"))


def test_query_is_exact_and_within_one_sequence_of_optimal(
    spark, sample_dir, encode_whole
):
    docs = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    pieces = list(expected_pieces(docs, encode_whole, 2048))
    packed_df = packed_pieces(spark, sample_dir)
    assert collect_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows((*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces)
    assert (
        check_and_count_sequences(packed_df, 2048)
        < sum(piece[3] for piece in pieces) / 2048 + 2
    )
