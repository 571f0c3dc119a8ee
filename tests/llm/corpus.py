"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
version row spans kept node group payload signature digest n_bytes n_words score features shard
block rank serial key start count tree host path rule verdict words item_ids a.b
""".split()

_SYLLABLES = [
    "an",
    "ber",
    "ción",
    "do",
    "é",
    "fu",
    "gü",
    "ho",
    "il",
    "ja",
    "ko",
    "lu",
    "語",
    "ß",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, some containing two- and three-byte UTF-8 characters."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words separated by spaces."""
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_documents(rng: random.Random, text: str) -> list[tuple]:
    """Build null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "x" * 30_000),
        (9005, random_text(rng, 20_000) + " " + text),
        (9006, text),
        (9006, text),
        (9007, text.upper()),
        (9007, random_text(rng, 30)),
        (9008, "\x00" * 80 + "\xa0\N{LINE SEPARATOR} 😀"),
        (None, text),
        (None, None),
        (-9009, random_text(rng, 1)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
