import random
import zlib

import numpy as np

from minutetally.llm import quality
from minutetally.llm.queries import quality_scores, training_labels
from minutetally.llm.tables import read_table
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 2), atol=0.03
    )


def test_isotonic_regression_pools_violators():
    bins = np.array([[0.1, 0, 1], [0.2, 1, 1], [0.9, 1, 3], [0.8, 1, 1]])
    knots, values = quality.fit_isotonic(bins)
    np.testing.assert_allclose([knots, values], [[0.1, 0.275, 0.8], [0, 0.5, 1]])


def test_scores_edge_cases_consistently_regardless_of_training_partitioning(
    spark, monkeypatch
):
    rng = random.Random(2)
    docs = [
        (n, random_text(rng, 80).replace(" ", " " if n % 4 else "$$$ "))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    docs += make_edge_case_documents(rng, docs[1][1])
    input_dfs = table(spark, docs), table(spark, labels, LABELS_SCHEMA)
    scores = collect_tuples(
        quality.score_quality(*input_dfs), "doc_id", "version", "score"
    )
    assert [row[0] for row in scores] == [row[0] for row in sort_rows(docs)]
    assert all(0 <= score <= 1 for *_, score in scores)
    scores_by_id = {doc_id: round(score, 9) for doc_id, _, score in scores}
    assert (
        scores_by_id[9001] == scores_by_id[9002]
        and scores_by_id[9006] == scores_by_id[1]
    )
    assert all((scores_by_id[n] > 0.5) == (n % 4 > 0) for n in range(200))

    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 25)
    filtered_df = quality.filter_by_quality(*input_dfs, 0.5)
    assert filtered_df.columns == input_dfs[0].columns
    assert collect_tuples(filtered_df, "doc_id") == sort_rows(
        row[:1] for row in scores if row[2] >= 0.5
    )


def test_empty_tables(spark):
    docs = table(spark, [(1, "text")])
    labels = table(spark, [(1, 0)], LABELS_SCHEMA)
    assert collect_tuples(quality.score_quality(docs, labels.limit(0)), "score") == [
        (0.5,)
    ]
    assert quality.score_quality(docs.limit(0), labels).collect() == []


def test_query_predicts_held_out_labels(spark, sample_dir):
    labels = dict(
        collect_tuples(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    rows = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    training_ids = {
        doc_id
        for (doc_id,) in collect_tuples(training_labels(spark, sample_dir), "doc_id")
    }
    assert training_ids == set(labels) - {row.doc_id for row in held_out_rows}
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.92
    )
