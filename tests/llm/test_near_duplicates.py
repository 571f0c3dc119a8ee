import random

import numpy as np
import pytest

from minutetally.llm import components
from minutetally.llm.frames import workspace
from minutetally.llm.near_duplicates import (
    MultiIndex,
    drop_near_duplicates,
    find_near_duplicates,
)
from minutetally.llm.queries import near_duplicate_groups
from minutetally.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_random_words,
    sort_rows,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
    words,
)


def expected_near_duplicates(docs, shingle_size):
    return sort_rows(
        (*row, row[0] == row[2])
        for row in brute_force.near_duplicates(docs, shingle_size)
    )


def actual_near_duplicates(spark, docs, shingle_size):
    result = find_near_duplicates(table(spark, docs), shingle_size)
    return collect_tuples(result, "doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=8, symbols=7, errors=2)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(1)
    signatures = rng.integers(0, 256, (300, index.length), np.uint8)
    perturbed = signatures.copy()
    for row in perturbed:
        # Worst case: all chunks but one exceed the per-chunk error limit by one.
        matching_chunk_idx = rng.integers(index.chunks)
        for chunk_idx, chunk in enumerate(row.reshape(index.chunks, -1)):
            chunk[
                rng.choice(
                    index.symbols,
                    index.errors + (chunk_idx != matching_chunk_idx),
                    replace=False,
                )
            ] ^= 1
    assert ((signatures != perturbed).sum(axis=1) == index.radius).all()
    assert (index.keys(signatures) == index.keys(perturbed)).any(axis=1).all()


def test_signature_values_differ_independently_at_the_jaccard_distance():
    index, n_pairs = MultiIndex(), 5000
    shingles = np.random.default_rng(2).integers(0, 2**64, (n_pairs, 100), np.uint64)
    bounds = np.arange(n_pairs + 1)
    left, right = (
        index.sign(shingles[:, start : start + 90].ravel(), 90 * bounds)
        for start in (0, 10)
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(index.length * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(index.length * 0.2 * 0.8, rel=0.08)
    assert len(np.unique(index.sign(shingles[:, 0], bounds), axis=0)) == n_pairs


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 200)
    unique_words = [f"w{i}" for i in range(104)]
    docs = [
        *(
            (doc_id, replace_random_words(rng, base_text, doc_id % 7))
            for doc_id in range(40)
        ),
        (50, " ".join(unique_words)),
        (51, " ".join(unique_words[:84])),
        (52, " ".join(unique_words[21:])),
        (60, "Short  ONE"),
        (61, "short\tone"),
        (62, "É"),
        (63, "é"),
        *make_edge_case_documents(rng, base_text),
    ]
    result = actual_near_duplicates(spark, docs, 5)
    assert result == expected_near_duplicates(docs, 5)
    assert (51, 80, 50, False) in result and (52, 79, 52, True) in result


def test_splitting_large_clusters_and_chains_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_BYTES", 200_000)
    rng = random.Random(3)
    dense_base = random_text(rng, 150)
    sparse_base = random_text(rng, 100)
    chain_words = words(rng, 700)
    texts = [
        *(replace_random_words(rng, dense_base, 2) for _ in range(120)),
        *(
            replace_random_words(rng, sparse_base, rng.randint(2, 6))
            for _ in range(120)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)),
    ]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert actual_near_duplicates(spark, docs, 2) == expected_near_duplicates(docs, 2)


@pytest.mark.parametrize("twins", [0, 4])
def test_avoids_all_pairs_comparison_of_templated_pages(spark, monkeypatch, twins):
    monkeypatch.setattr(components, "BLOCK_BYTES", 200_000)
    original_plan_visits = components._plan_visits
    visit_counts = []

    def spy_plan_visits(*args):
        plan_df = original_plan_visits(*args)
        visit_counts.append(plan_df.filter("visits").count())
        return plan_df

    monkeypatch.setattr(components, "_plan_visits", spy_plan_visits)
    rng = random.Random(6)
    template = [f"t{i}" for i in range(161)]

    def make_page(page_id, n_unique_words):
        return " ".join(template + [f"p{page_id}w{i}" for i in range(n_unique_words)])

    # Two pages are near-duplicates if they have at most 40 non-template words combined.
    texts = [make_page(page_id, 21 + page_id % 8) for page_id in range(200)]
    texts += [make_page(page_id, 30) for page_id in range(twins)] + [
        make_page(200, 19)
    ] * bool(twins)
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = actual_near_duplicates(spark, docs, 2)
    assert result == expected_near_duplicates(docs, 2)
    assert sum(not is_kept for *_, is_kept in result) == (25 + twins if twins else 0)
    assert visit_counts[-1] == 2 * twins + bool(twins)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    nodes = random.Random(4).sample(range(10_000), 500)
    edges = [*zip(nodes[:200], nodes[1:201]), *((20_000, node) for node in nodes[250:])]
    edges_df = spark.createDataFrame(edges, components.LINKS)
    with workspace(edges_df, "test") as store:
        result = dict(components.connected_components(edges_df, store).collect())
    roots = brute_force.connected_components([*nodes, 20_000], edges)
    assert result == {node: root for node, root in roots.items() if node != root}


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(random.Random(5), 50)
    docs = table(
        spark,
        [(3, text), (3, text), (4, text + " more"), (5, ""), (6, ""), (None, text)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [(3,), (5,), (6,), (None,)]


def test_empty_table(spark):
    assert actual_near_duplicates(spark, [], 5) == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_tuples(
        near_duplicate_groups(spark, sample_dir), "*"
    ) == expected_near_duplicates(docs, 2)
