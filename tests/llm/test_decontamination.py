import hashlib
import random

import pytest

from minutetally.llm.decontamination import drop_contaminated, find_contamination
from minutetally.llm.queries import benchmark_overlap
from minutetally.llm.tables import TABLE_SCHEMAS, read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
    words,
)

BENCHMARK_SCHEMA = TABLE_SCHEMAS["benchmark"]


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    first, second, null_id_words = (words(rng, count) for count in (40, 25, 12))
    items = [
        (1, " ".join(first)),
        (1, " ".join(first)),
        (10, " ".join(second + first[:11])),
        (2, "Solitary"),
        (3, "two WORDS"),
        (4, "la la la la"),
        (5, None),
        (6, "?!"),
        (None, " ".join(null_id_words)),
    ]
    docs = [
        (1, " ".join(first)),
        (2, " ".join(first[:9])),
        (3, " ".join(first[9:18])),
        (
            4,
            f"{random_text(rng, 5)}: {', '.join(second[3:15])}! {random_text(rng, 9)} {' '.join(first[30:])}",
        ),
        (5, "SOLITARY two-words, solitary_x la la la la la two"),
        (6, "words la la la"),
        (7, "\n".join(null_id_words)),
        (8, " ".join(reversed(first))),
        *make_edge_case_documents(rng, " ".join(first[5:20])),
    ]
    actual = find_contamination(
        table(spark, docs), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in actual
    ) == sort_rows(
        (
            doc_id,
            n_words,
            len(hit_positions),
            brute_force.find_consecutive_runs(hit_positions),
            sorted(item_ids),
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force.contamination(
            docs, items
        )
    )


def test_lower_containment_tolerates_one_replaced_word_at_any_position(spark):
    item_words = [f"word{i}" for i in range(10)]

    def replace_words_at(*positions):
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )

    single_edit_docs = [(i, replace_words_at(i)) for i in range(10)]
    docs = table(spark, [*single_edit_docs, (10, replace_words_at(3, 6))])
    clean_df = drop_contaminated(
        docs, table(spark, [(1, replace_words_at())], BENCHMARK_SCHEMA), containment=0.6
    )
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id") == [(10,)]


def test_empty_tables_and_invalid_containment(spark):
    docs = table(spark, [(1, "some text")])
    items = table(spark, [(1, "some text")], BENCHMARK_SCHEMA)
    assert collect_tuples(
        find_contamination(docs, items.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert find_contamination(docs.limit(0), items).collect() == []
    with pytest.raises(ValueError, match="containment"):
        find_contamination(docs, items, containment=0)


def test_query_matches_brute_force(spark, sample_dir):
    docs = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = collect_tuples(
        read_table(spark, sample_dir, "benchmark"), "item_id", "text"
    )

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    assert collect_tuples(benchmark_overlap(spark, sample_dir), "*") == sort_rows(
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hash_item_ids(item_ids),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force.contamination(
            docs, items
        )
    )
