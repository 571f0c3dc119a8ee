import hashlib
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from minutetally.llm import repeats
from minutetally.llm.batches import flatten_bytes
from minutetally.llm.prefix_free import PrefixFreeParser
from minutetally.llm.queries import repeated_passages
from minutetally.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_random_words,
    sort_rows,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
)


def actual_repeats(spark, docs, min_length=50):
    rows = repeats.find_repeats(table(spark, docs), min_length).collect()
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in rows
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff" * 5])).map(b"".join)
    ),
    st.integers(8, 21),
)
def test_prefix_free_parse_yields_sorted_corpus_suffixes(texts, depth):
    parser = PrefixFreeParser(depth)
    data, bounds = flatten_bytes(pa.array(texts, pa.binary()))
    _, contexts = parser.parse(data, bounds)
    rows, offsets = parser.suffix_order(data, contexts)
    assert [
        data[start : start + depth].tobytes()
        for start in contexts.starts[rows] + offsets
    ] == sorted(
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    )


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    base_text = random_text(rng, 150)
    digits = "".join(rng.choices("0123456789", k=300))
    docs = [
        *(
            (doc_id, replace_random_words(rng, base_text, doc_id))
            for doc_id in range(1, 20)
        ),
        (30, digits),
        *(
            (100 + start, f"<{digits[start : start + 49 + start % 2]}>")
            for start in range(0, 250, 7)
        ),
        (400, "ab" * 500),
        (401, "ba" * 25),
        (402, "x" * 49),
        (403, "x" * 50),
        (404, "\x00" * 50),
        *make_edge_case_documents(rng, random_text(rng, 40)),
    ]
    assert actual_repeats(spark, docs) == sort_rows(
        brute_force.find_repeated_spans(docs)
    )


def test_detects_frequent_passages_across_shards_and_batches(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(repeats, "SHARD_PHRASES", 500)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(2)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    passages = [random_text(rng, 12), "0123456789abcdefghi", ""]
    docs = [
        (doc_id, make_noise() + rng.choice(passages) + make_noise())
        for doc_id in range(600)
    ]
    rng.shuffle(docs)
    assert actual_repeats(spark, docs, 20) == sort_rows(
        brute_force.find_repeated_spans(docs, 20)
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    # In UTF-8, the leading accented letters share their last byte and the trailing ones their first.
    rows = [
        (1, f"é{passage}é"),
        (2, f"ũ{passage}è"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    docs = table(spark, rows)
    deduplicated_df = repeats.remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "ũè"),
        *rows[3:],
    ]


def test_empty_table(spark):
    assert actual_repeats(spark, []) == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_tuples(repeated_passages(spark, sample_dir), "*") == sort_rows(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.find_repeated_spans(docs)
    )
