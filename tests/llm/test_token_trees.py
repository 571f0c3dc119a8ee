import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutetally.llm.token_trees import apply_edits, build_trees, with_edits
from minutetally.llm.tokenizer import load_encoder
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
)

EDIT_LOG_SCHEMA = (
    "doc_id BIGINT, edit_no INT, position INT, removed INT, inserted STRING"
)

# Fragments that exercise error-prone boundaries in the pre-tokenizer split pattern.
EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x0b\x0c\x1c\x00\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    *"  |'s|'|ll|'l|the|A|7|2024|.|?!|_|é|©|語|あ|😀".split("|"),
    "|",
    "<|endoftext|>",
]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")


@settings(deadline=None, max_examples=400)
@given(st.lists(st.none() | st.lists(FRAGMENTS).map("".join)))
def test_pre_token_encoding_matches_full_text_encoding(encoder, encode_whole, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    boundaries = encoded.id_cuts[encoded.bounds]
    actual = [
        encoded.ids[start:stop].tolist()
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    assert actual == [encode_whole(text) for text in texts]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def apply_text_edits(text, edits):
    text = text or ""
    for position, removed, inserted in edits:
        if position is not None:
            start = max(position, 0)
            text = (
                text[:start] + (inserted or "") + text[start + max(removed or 0, 0) :]
            )
    return text


def test_incremental_token_counts_match_full_reencoding(spark, encoder, encode_whole):
    rng = random.Random(1)

    def sample_fragments(count):
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=count))

    def make_random_edit():
        position = rng.choice([None, -5, 0, 10**6, *rng.sample(range(600), 12)])
        removed = rng.choice([None, -1, 0, 1, 1, 3, 40, 700])
        inserted = rng.choice(
            [None, "", sample_fragments(1), sample_fragments(4), random_text(rng, 150)]
        )
        return position, removed, inserted

    docs = [(doc_id, sample_fragments(doc_id * 3)) for doc_id in range(150)]
    docs += make_edge_case_documents(rng, random_text(rng, 50))
    edits = {
        doc_id: [make_random_edit() for _ in range(rng.randrange(12))]
        for doc_id, _ in docs
        if doc_id
    }
    edit_log = [
        (doc_id, edit_no, *edit)
        for doc_id, doc_edits in edits.items()
        for edit_no, edit in enumerate(doc_edits)
    ]

    trees = with_edits(
        build_trees(table(spark, docs), encoder),
        table(spark, edit_log, EDIT_LOG_SCHEMA),
    )
    result = collect_tuples(
        apply_edits(trees, encoder), "doc_id", "text", "n_tokens", "token_change"
    )
    edited_docs = [
        (doc_id, text, apply_text_edits(text, edits.get(doc_id, [])))
        for doc_id, text in docs
    ]
    assert result == sort_rows(
        (
            doc_id,
            new_text,
            len(encode_whole(new_text)),
            len(encode_whole(new_text)) - len(encode_whole(old_text)),
        )
        for doc_id, old_text, new_text in edited_docs
    )


def test_edit_reencodes_only_nearby_text_and_maintains_segment_tree_sums(
    spark, encoder
):
    trees = build_trees(
        table(spark, [(1, random_text(random.Random(2), 20_000))]), encoder
    )
    edit_log = table(spark, [(1, 0, 50_000, 5, "new words")], EDIT_LOG_SCHEMA)
    row = apply_edits(with_edits(trees, edit_log), encoder).first()
    assert row.n_reencoded < 400 and row.char_sums[1] == len(row.text)
    for sums in (row.char_sums, row.token_sums):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_empty_tables(spark, encoder):
    trees = with_edits(
        build_trees(table(spark, []), encoder), table(spark, [], EDIT_LOG_SCHEMA)
    )
    assert apply_edits(trees, encoder).collect() == []
