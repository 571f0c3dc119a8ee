"""Queries that run each operator with production settings on a full table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally.llm.capture_index import add_visit_numbers, index_archives
from minutetally.llm.decontamination import find_contamination
from minutetally.llm.licences import fit_licence_model, scan_licences
from minutetally.llm.near_duplicates import find_near_duplicates
from minutetally.llm.neighbours import build_graph, search_graph
from minutetally.llm.packing import split_into_pieces, pack_pieces
from minutetally.llm.quality import score_quality
from minutetally.llm.repeats import find_repeats
from minutetally.llm.tables import read_table
from minutetally.llm.tokenizer import load_encoder
from minutetally.llm.warc import write_archives
from minutetally.storage import temporary_folder

# Minimum score for a document to be classified as good quality.
QUALITY_THRESHOLD = 0.3


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, along with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams, keeping the first in each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=2).drop("version")


def _is_holdout() -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% of IDs held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_holdout())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours for each ID divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_graph(
        build_graph(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def archived_captures(
    spark: SparkSession,
    data_dir: str,
    crawled_at: datetime = datetime(2024, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Write the pages to WARC archives, build a merged index from them, and return its captures."""
    pages = read_table(spark, data_dir, "pages").withColumn(
        "fetched_at", F.lit(crawled_at)
    )
    with temporary_folder(spark, "crawl") as tmp_dir:
        write_archives(pages, f"{tmp_dir}/archives")
        index = index_archives(spark, f"{tmp_dir}/archives")
    return add_visit_numbers(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "visit",
    )


ARCHIVED_CAPTURES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN original END AS refers_to
FROM grouped
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document and hash the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(docs, load_encoder(docs.sparkSession))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))
