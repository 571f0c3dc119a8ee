"""Find licence notices with a trained paragraph classifier, using built-in expressions only.

A multinomial logistic regression on word unigrams and bigrams gives each paragraph a probability
for every family and for ``unknown``. A prediction is *confirmed* if the paragraph also contains
most of one of that family's templates. The model is embedded in the query plan as a literal, so a
scan is a single projection with no shuffle or Python UDF.
"""

import json
from dataclasses import dataclass
from itertools import compress, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally.llm.frames import let
from minutetally.llm.licence_notices import UNKNOWN, generate_examples, templates

PARAGRAPH_BREAK = r"[\r\n]+"

# English stop words, which carry no information about the licence.
_STOP_WORDS = (
    "a an and are as at be for in is it of on or that the this to was with".split()
)
# Corpus paragraphs matching this pattern may be notices, so they cannot be used as negatives.
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|domain|permi|proprietary|under|terms|spdx|\bcc|©"
)
_HASH_BUCKETS = 1024


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights and templates for ``families``, the first of which is ``unknown``."""

    families: list[str]
    intercepts: list[float]
    # Hash table from n-gram to weights, which avoids scanning the vocabulary on each lookup.
    buckets: list[dict[str, list[float]]]
    templates: list[list[list[str]]]


def fit_licence_model(docs: DataFrame, max_negatives: int = 2000) -> LicenceModel:
    """Train on the built-in notices and up to ``max_negatives`` paragraphs sampled from ``docs``.

    The sampled paragraphs are examples of ordinary text for the ``unknown`` class. A fifth of all
    examples is held out to calibrate a temperature and an offset for that class.
    """
    spark = docs.sparkSession
    notices = _featurize_examples(spark, list(generate_examples()))
    vocabulary = sorted({ngram for _, ngrams in notices for ngram in ngrams})
    families = [UNKNOWN, *sorted({family for family, _ in notices} - {UNKNOWN})]
    examples = notices + [
        (UNKNOWN, ngrams) for ngrams in _sample_negatives(docs, max_negatives)
    ]

    feature_index = {ngram: index for index, ngram in enumerate(vocabulary, 1)}
    features = [
        [0, *(feature_index[ngram] for ngram in ngrams if ngram in feature_index)]
        for _, ngrams in examples
    ]
    targets = np.eye(len(families))[[families.index(family) for family, _ in examples]]
    train_mask = np.arange(len(examples)) % 5 > 0
    weights = _fit_logistic_regression(
        list(compress(features, train_mask)),
        targets[train_mask],
        len(feature_index) + 1,
    )
    holdout_logits = np.array([weights[row].sum(axis=0) for row in features[::5]])
    scale, offset = _calibrate(holdout_logits, targets[::5])
    weights *= scale
    weights[0, 0] += offset

    buckets = [{} for _ in range(_HASH_BUCKETS)]
    vocabulary_df = spark.range(1).select(
        F.explode(_nested_literal(vocabulary, "ARRAY<STRING>")).alias("gram")
    )
    for ngram, bucket in vocabulary_df.select(
        "gram", _hash_bucket(F.col("gram"))
    ).collect():
        if weights[feature_index[ngram]].any():
            buckets[bucket][ngram] = weights[feature_index[ngram]].round(3).tolist()
    template_ngrams = _featurize_examples(spark, list(templates()))
    by_family = [
        [ngrams for label, ngrams in template_ngrams if label == family]
        for family in families
    ]
    return LicenceModel(families, weights[0].tolist(), buckets, by_family)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.8,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Classify every paragraph of every document and return one row per row of ``docs``.

    ``notices`` lists the paragraphs where a family's probability exceeds 0.5: ``paragraph``
    (zero-based), ``family``, ``probability``, ``similarity`` (the highest fraction of a template's
    n-grams found in the paragraph) and ``confirmed`` (similarity is at least ``min_similarity``).
    ``licences`` holds the sorted confirmed families. ``licence`` is the most probable of them, with
    ties going to the later paragraph, or ``unknown`` if there are none, as for null and empty texts.

    Duplicate rows and rows with a null id are scanned normally. Extra columns are ignored.
    """

    def detect_notice(paragraph: Column, index: Column) -> Column:
        def build_notice(ngrams: Column, prediction: Column) -> Column:
            family_templates = F.get(
                _nested_literal(model.templates, "ARRAY<ARRAY<ARRAY<STRING>>>"),
                prediction["number"],
            )
            similarities = F.transform(
                family_templates,
                lambda template: F.size(F.array_intersect(template, ngrams))
                / F.size(template),
            )
            notice = F.struct(
                index.alias("paragraph"),
                F.get(F.lit(model.families), prediction["number"]).alias("family"),
                prediction["probability"].alias("probability"),
                F.array_max(similarities).alias("similarity"),
            )
            return F.when(
                (prediction["number"] > 0) & (prediction["probability"] > 0.5), notice
            )

        def classify(ngrams: Column) -> Column:
            return let(
                _predict_family(model, ngrams),
                lambda prediction: build_notice(ngrams, prediction),
            )

        return let(_extract_ngrams(paragraph), classify)

    def add_confirmed_flag(notice: Column) -> Column:
        return notice.withField("confirmed", notice["similarity"] >= min_similarity)

    predicted = F.array_compact(
        F.transform(_split_paragraphs(paragraph_break), detect_notice)
    )
    # The explode stops the optimizer from inlining the classification at every reference.
    notices = F.explode(F.array(F.transform(predicted, add_confirmed_flag)))
    scanned = docs.select("doc_id", notices.alias("notices"))
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    top_notice = F.array_max(
        F.transform(
            confirmed,
            lambda notice: F.struct(notice["probability"], notice.alias("found")),
        )
    )
    return scanned.select(
        "doc_id",
        F.ifnull(top_notice["found"]["family"], F.lit(UNKNOWN)).alias("licence"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("licences"),
        "notices",
    )


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _split_paragraphs(paragraph_break: str) -> Column:
    return F.split(F.ifnull("text", F.lit("")), paragraph_break)


def _extract_ngrams(paragraph: Column) -> Column:
    """Extract distinct unigrams and bigrams from a paragraph's ASCII words, excluding stop words."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
        )
        return F.array_union(words, bigrams)

    def normalize(word: Column) -> Column:
        return F.replace(F.lower(word), F.lit("licence"), F.lit("license"))

    words = F.transform(
        F.regexp_extract_all(paragraph, F.lit("[0-9A-Za-z]+"), 0), normalize
    )
    return let(F.filter(words, lambda word: ~word.isin(_STOP_WORDS)), add_bigrams)


def _hash_bucket(ngram: Column) -> Column:
    return F.pmod(F.hash(ngram), F.lit(_HASH_BUCKETS))


def _predict_family(model: LicenceModel, ngrams: Column) -> Column:
    """Return the index (``number``) and ``probability`` of the family with the highest logit."""
    buckets = _nested_literal(model.buckets, "ARRAY<MAP<STRING, ARRAY<DOUBLE>>>")
    weights = F.transform(
        ngrams,
        lambda ngram: F.try_element_at(F.get(buckets, _hash_bucket(ngram)), ngram),
    )
    logits_expr = F.aggregate(
        F.array_compact(weights),
        _nested_literal(model.intercepts, "ARRAY<DOUBLE>"),
        lambda acc, x: F.zip_with(acc, x, lambda left, right: left + right),
    )

    def build_prediction(logits: Column, max_logit: Column) -> Column:
        sum_exp = F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        index = (F.array_position(logits, max_logit) - 1).cast("int")
        return F.struct(index.alias("number"), (1 / sum_exp).alias("probability"))

    return let(
        logits_expr,
        lambda logits: let(
            F.array_max(logits), lambda max_logit: build_prediction(logits, max_logit)
        ),
    )


def _featurize_examples(
    spark: SparkSession, examples: list[tuple[str, str]]
) -> list[tuple[str, list]]:
    """Convert each example's text to n-grams with the same expression used for inference."""
    pair = F.explode(_nested_literal(examples, "ARRAY<ARRAY<STRING>>"))
    pairs = spark.range(1).select(pair.alias("pair"))
    return pairs.select(F.col("pair")[0], _extract_ngrams(F.col("pair")[1])).collect()


def _sample_negatives(docs: DataFrame, max_negatives: int) -> list[list[str]]:
    """Return the n-grams of hash-sampled paragraphs without legal terms, at most one per document."""
    texts = docs.select(
        F.xxhash64("text").alias("draw"),
        _split_paragraphs(PARAGRAPH_BREAK).alias("all"),
    )
    paragraph = F.get("all", F.pmod("draw", F.size("all")).cast("int"))
    sampled = (
        texts.select("draw", paragraph.alias("paragraph"))
        .orderBy("draw")
        .limit(max_negatives)
    )
    negatives = sampled.filter(~F.col("paragraph").rlike(_LEGAL_TERMS_PATTERN))
    return [
        ngrams
        for (ngrams,) in negatives.select(_extract_ngrams(F.col("paragraph"))).collect()
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: list[list[int]],
    targets: np.ndarray,
    num_features: int,
    penalty: float = 0.02,
    steps: int = 200,
) -> np.ndarray:
    """Minimise log loss plus an L1 ``penalty`` by proximal AdaGrad.

    ``features`` is a sparse binary matrix, with each row given as its nonzero column indices.
    """
    columns = np.concatenate(features)
    rows = np.repeat(np.arange(len(features)), [len(row) for row in features])
    by_column = np.argsort(columns, kind="stable")
    active_columns, column_starts = np.unique(columns[by_column], return_index=True)
    row_starts = np.unique(rows, return_index=True)[1]
    weights, gradient, sum_squared_grad = np.zeros((3, num_features, targets.shape[1]))
    for _ in range(steps):
        errors = _softmax(np.add.reduceat(weights[columns], row_starts)) - targets
        gradient[active_columns] = np.add.reduceat(
            errors[rows[by_column]], column_starts
        )
        sum_squared_grad += gradient**2
        learning_rates = 1 / np.sqrt(sum_squared_grad + 1)
        weights -= learning_rates * gradient
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - learning_rates * penalty, 0
        )
    return weights


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search for the logit scale and ``unknown`` class offset that minimise log loss."""

    def log_loss(params: tuple[float, float]) -> float:
        adjusted = logits * params[0]
        adjusted[:, 0] += params[1]
        return -np.log((_softmax(adjusted) * targets).sum(axis=1) + 1e-12).sum()

    return min(product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=log_loss)
