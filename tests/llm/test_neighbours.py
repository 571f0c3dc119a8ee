import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from functools import partial

import numpy as np
import pytest

from minutetally.llm import neighbours
from minutetally.llm.queries import nearest_neighbours
from minutetally.llm.tables import TABLE_SCHEMAS, read_table
from tests.llm.corpus import table, collect_tuples

EMBEDDINGS_SCHEMA = TABLE_SCHEMAS["embeddings"]


def compute_recall(result, vectors, queries, k):
    """Validate ranks and scores, and return recall against the exact ``k`` nearest neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = sorted(collect_tuples(result, "query_id", "rank", "vec_id", "score"))
    hits = 0
    expected_ranks = [
        (query_id, rank + 1) for query_id in sorted(queries) for rank in range(k)
    ]
    assert [row[:2] for row in rows] == expected_ranks
    for query_id, vector in queries.items():
        retrieved = [
            (-score, vec_id)
            for row_query_id, _, vec_id, score in rows
            if row_query_id == query_id
        ]
        assert retrieved == sorted(retrieved)
        exact_scores = [-np.dot(vectors[vec_id], vector) for _, vec_id in retrieved]
        assert [score for score, _ in retrieved] == pytest.approx(
            exact_scores, abs=1e-12
        )
        ranked_ids = ids[np.lexsort((ids, -(matrix * vector).sum(axis=1)))]
        hits += len(
            {vec_id for _, vec_id in retrieved}
            & set(ranked_ids[ranked_ids != query_id][:k])
        )
    return hits / len(rows)


def get_scratch_file_sizes(spark):
    """Return the size in bytes of each shuffle file and scratch table file in a local session."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for root_dir in [
        spark.conf.get("spark.checkpoint.dir"),
        *disk_block_manager.localDirsString(),
    ]:
        for dirpath, _, filenames in os.walk(root_dir):
            for filename in filenames:
                with suppress(FileNotFoundError):
                    sizes[dirpath, filename] = os.path.getsize(
                        os.path.join(dirpath, filename)
                    )
    return sizes


def measure_peak_disk_usage(spark, func):
    """Run ``func`` and return its result and the peak observed size of its scratch files in bytes."""
    existing_files = get_scratch_file_sizes(spark)
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(func)
        while wait([future], 0.05).not_done:
            new_sizes = (
                size
                for file, size in get_scratch_file_sizes(spark).items()
                if file not in existing_files
            )
            peak_bytes = max(peak_bytes, sum(new_sizes))
    return future.result(), peak_bytes


def test_recall_with_varying_norms_duplicate_vectors_and_unindexed_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 1 << 20)
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(3030, 12)) * rng.uniform(0.5, 2, (3030, 1))).astype(
        np.float32
    )
    matrix[:3000:3] = matrix[0] * 2
    rows = list(enumerate(matrix.tolist()))
    vectors = dict(rows[:3000])
    queries = dict(rows[:3000:50] + rows[3000:])
    graph = neighbours.build_graph(
        table(spark, rows[:3000], EMBEDDINGS_SCHEMA), degree=16
    )
    assert graph.members.count() == 3000 and graph.size == 2001
    result = neighbours.search_graph(
        graph, table(spark, list(queries.items()), EMBEDDINGS_SCHEMA), k=10
    )
    assert compute_recall(result, vectors, queries, 10) >= 0.95


def test_beam_width_increases_until_min_recall_is_met(spark):
    matrix = np.random.default_rng(2).normal(size=(1540, 24)).astype(np.float32)
    rows = list(enumerate(matrix.tolist()))
    vectors = dict(rows[:1500])
    queries = dict(rows[1500:])
    graph = neighbours.build_graph(
        table(spark, rows[:1500], EMBEDDINGS_SCHEMA), degree=6
    )
    search = partial(
        neighbours.search_graph,
        graph,
        table(spark, rows[1500:], EMBEDDINGS_SCHEMA),
        10,
        11,
    )
    assert compute_recall(search(min_recall=0), vectors, queries, 10) < 0.9
    assert compute_recall(search(min_recall=0.9), vectors, queries, 10) >= 0.9


def test_unindexed_queries_reach_isolated_clusters(spark):
    rng = np.random.default_rng(3)
    centroids = np.eye(60)[np.arange(1260) % 60]
    rows = list(
        enumerate(
            (centroids + rng.normal(0, 0.01, (1260, 60))).astype(np.float32).tolist()
        )
    )
    graph = neighbours.build_graph(
        table(spark, rows[:1200], EMBEDDINGS_SCHEMA), degree=8
    )
    result = neighbours.search_graph(
        graph, table(spark, rows[1200:], EMBEDDINGS_SCHEMA), k=5
    )
    assert compute_recall(result, dict(rows[:1200]), dict(rows[1200:]), 5) >= 0.9


def test_batching_bounds_disk_usage_without_changing_results(
    spark, monkeypatch, configure
):
    # With few partitions, copies of a vector are adjacent and compression masks their disk usage.
    configure({"spark.sql.shuffle.partitions": "200"})
    matrix = np.random.default_rng(4).normal(size=(1000, 512)).astype(np.float32)
    embeddings_df = table(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    search = partial(
        neighbours.search_graph,
        queries=embeddings_df.filter("vec_id < 200"),
        k=5,
        beam=48,
    )
    max_bytes = 8 * matrix.nbytes + (spark.sparkContext.defaultParallelism << 21)
    with monkeypatch.context() as patch:
        patch.setattr(neighbours, "SHARD_BYTES", 3 << 20)
        graph, peak_bytes = measure_peak_disk_usage(
            spark, lambda: neighbours.build_graph(embeddings_df, 24, max_steps=1)
        )
        assert peak_bytes <= max_bytes
        batched_df, peak_bytes = measure_peak_disk_usage(
            spark, lambda: search(graph, min_recall=0, probes=8)
        )
        assert peak_bytes <= max_bytes
    unbatched_df = search(graph, min_recall=0, probes=200)
    columns = ["query_id", "rank", "vec_id"]
    assert batched_df.count() == 1000
    assert sorted(collect_tuples(batched_df, *columns)) == sorted(
        collect_tuples(unbatched_df, *columns)
    )


def test_handles_duplicate_and_invalid_embeddings(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 5.0]),
        (2, [-4.0, 5.0]),
        (3, [1.0]),
        (4, [-2.0, 0.0]),
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [float("nan"), 1.0]),
        (10, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    queries = embeddings_df.filter("vec_id NOT IN (2, 3, 4)")
    result = neighbours.search_graph(neighbours.build_graph(embeddings_df), queries)
    assert collect_tuples(result, "*") == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    graph = neighbours.build_graph(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert (
        neighbours.search_graph(
            graph, table(spark, [(1, [1.0, 2.0])], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


def test_query_recall(spark, sample_dir):
    vectors = dict(
        collect_tuples(
            read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert (
        compute_recall(nearest_neighbours(spark, sample_dir), vectors, queries, 20)
        >= 0.95
    )
