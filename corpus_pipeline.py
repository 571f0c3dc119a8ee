"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables. All stages except the last preserve the columns of
``docs``, including extra ones. Every stage handles null, empty and very long texts, duplicate rows,
null ids and empty tables as described in its docstring.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally.llm.decontamination import drop_contaminated
from minutetally.llm.near_duplicates import drop_near_duplicates
from minutetally.llm.quality import filter_by_quality
from minutetally.llm.queries import QUALITY_THRESHOLD, packing_layout, training_labels
from minutetally.llm.repeats import remove_repeats
from minutetally.llm.tables import read_table
from minutetally.session import build_session
from minutetally.storage import materialize, temporary_folder, write_once, write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Null text scores as empty; without labels, all rows are kept."""
    return filter_by_quality(docs, training_labels(spark, sf_dir), QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50+ bytes from all but the first document containing them.

    Documents that lose all their text are dropped. Rows with null or empty text or a null id pass
    through unchanged. ``n_chars`` is recomputed if present.
    """
    deduped_df = remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; keep those with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text yields only the end token."""
    return packing_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to ``folder/<name>``.

    Writes are atomic and stages with existing output are skipped, so a failed run resumes at the
    stage that failed. Use a new folder for each new corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        write_once(
            spark,
            output_path,
            lambda path: write_parquet(stage(spark, docs, sf_dir), path),
        )
        docs = spark.read.parquet(output_path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline in a temporary folder and keep only the final output."""
    with temporary_folder(spark, "pipeline") as folder:
        return materialize(run_pipeline(spark, sf_dir, folder), "layout")


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    args = parser.parse_args(arguments)
    spark = build_session()
    run_pipeline(spark, args.corpus, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
