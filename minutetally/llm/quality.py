"""Score document quality using kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel, reducing training to a fixed-size linear
system that can be summed across partitions. Isotonic regression then calibrates ridge scores into
probabilities. It is fitted on leave-one-out scores, so both steps can use every label without
leaking labels into the calibration.

See Rahimi and Recht, "Random Features for Large-Scale Kernel Machines" (2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.llm.batches import (
    Batches,
    flatten_lists,
    to_list_array,
    columns_to_numpy,
    slice_batches,
)
from minutetally.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    partition_count,
    exclude_documents,
    workspace,
)
from minutetally.llm.text_statistics import STATISTIC_NAMES, text_statistics
from minutetally.storage import materialize

_EXAMPLES_PER_TASK = 20_000
_BLOCK_ROWS = 2048
# Floor on the standard deviation, so noise in a near-constant statistic cannot inflate distances.
_MIN_SPREAD = 0.1
# Number of calibration bins per unit of ridge score.
_BINS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, count: int) -> "FourierFeatures":
        """Sample ``count`` features for a Gaussian kernel with one length scale per statistic."""
        rng = np.random.default_rng(0)
        frequencies = (
            rng.standard_normal((len(length_scales), count)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve mapping ascending score ``knots`` to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Score each ``compute_document_statistics`` row with its probability of good quality."""

        def score_batches(batches: Batches) -> Batches:
            for block, design in _design_matrices(self.features, batches):
                scores = np.interp(
                    design @ self.weights, self.knots, self.probabilities
                )
                yield block.select(DOC_KEY).append_column("score", pa.array(scores))

        return doc_stats.mapInArrow(score_batches, f"{DOC_KEY_SCHEMA}, score DOUBLE")


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version`` and the ``statistics`` of the full text for each row."""
    return select_keyed_text(docs).mapInArrow(
        _compute_batch_statistics, f"{DOC_KEY_SCHEMA}, statistics ARRAY<FLOAT>"
    )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 6.0,
    ridge: float = 1.0,
) -> QualityModel:
    """Fit a model on documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    ``bandwidth`` is the kernel width, in standard deviations of each statistic over all documents.
    Labels are mean-centered, so a text far from all training examples is scored as average.
    Multiple labels per ID are averaged and nulls are ignored. With no labels, every score is 0.5.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES))
    ]
    stddevs = np.array(
        [
            max(stddev or 0, _MIN_SPREAD)
            for stddev in doc_stats.agg(*stddev_exprs).first()
        ]
    )
    features = FourierFeatures.draw(bandwidth * stddevs, n_features)
    with workspace(doc_stats, "quality") as store:
        examples = store(
            doc_stats.join(labels_by_doc.agg(F.avg("quality").alias("label")), "doc_id")
        )
        num_examples, label_mean = examples.agg(F.count("*"), F.avg("label")).first()
        if not num_examples:
            return QualityModel(
                features, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
            )
        examples = examples.withColumn("target", F.col("label") - label_mean)
        examples = examples.repartition(
            partition_count(num_examples, _EXAMPLES_PER_TASK)
        )
        equations = _normal_equations(examples, features)
        # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked a JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
        inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        weights = inverse @ equations[:, -1]
        score_leave_one_out = partial(_leave_one_out_scores, features, inverse, weights)
        bins = (
            examples.mapInArrow(score_leave_one_out, "score DOUBLE, label DOUBLE")
            .groupBy(F.floor(F.col("score") * _BINS).alias("bin"))
            .agg(F.sum("score"), F.sum("label"), F.count("*"))
        )
        return QualityModel(
            features, weights, *fit_isotonic(np.array(sorted(bins.collect()))[:, 1:])
        )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params: float) -> DataFrame:
    """Train on ``labels`` and return ``doc_id``, ``version`` and ``score`` per row of ``docs``.

    The score depends only on the text, so identical texts get the same score. Null text is treated
    as empty, and long text is not truncated. Duplicate rows and rows with a null ID are scored
    normally. Extra columns are ignored, and empty input returns an empty result.
    """
    doc_stats = materialize(compute_document_statistics(docs), "statistics")
    return fit_quality(doc_stats, labels, **fit_params).score(doc_stats)


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Return the documents whose ``score_quality`` score is at least ``threshold``, unmodified."""
    rejected = score_quality(docs, labels).filter(F.col("score") < threshold)
    return exclude_documents(docs, materialize(rejected, "rejected"))


def fit_isotonic(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression using the pool adjacent violators algorithm.

    ``bins`` holds (score sum, label sum, count) rows in ascending score order. Returns the mean
    score and mean label of each pool.
    """
    pools = []
    for pool in bins:
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _compute_batch_statistics(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        values = text_statistics(batch["text"]).astype(np.float32).ravel()
        statistics = to_list_array(
            values, np.arange(len(batch) + 1) * len(STATISTIC_NAMES)
        )
        yield batch.select(DOC_KEY).append_column("statistics", statistics)


def _design_matrices(
    features: FourierFeatures, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block of rows with its design matrix."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            yield block, features(
                flatten_lists(block["statistics"])[0].reshape(len(block), -1)
            )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` over all examples, with ``X.T @ y`` as a final column."""
    n_features = len(features.phases)

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros((n_features, n_features + 1))
        for block, design in _design_matrices(features, batches):
            total += design.T @ np.column_stack(
                [design, *columns_to_numpy(block, "target")]
            )
        sums = to_list_array(
            total.ravel(), np.arange(n_features + 1) * (n_features + 1)
        )
        yield pa.record_batch({"equation": np.arange(n_features), "sums": sums})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_features + 1)
        for batch in batches:
            total += flatten_lists(batch["sums"])[0].reshape(len(batch), -1).sum(axis=0)
        yield pa.record_batch({"equation": batch["equation"][:1], "sums": [total]})

    schema = "equation BIGINT, sums ARRAY<DOUBLE>"
    partial_sums = examples.mapInArrow(sum_partition, schema)
    equations = partial_sums.groupBy("equation").applyInArrow(
        merge_partial_sums, schema
    )
    return flatten_lists(equations.toArrow().sort_by("equation")["sums"])[0].reshape(
        n_features, -1
    )


def _leave_one_out_scores(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Batches,
) -> Batches:
    """Compute each example's leave-one-out ridge prediction in closed form."""
    for block, design in _design_matrices(features, batches):
        labels, targets = columns_to_numpy(block, "label", "target")
        leverage = ((design @ inverse) * design).sum(axis=1)
        scores = (design @ weights - leverage * targets) / (1 - leverage)
        yield pa.record_batch({"score": np.clip(scores, -2, 2), "label": labels})
