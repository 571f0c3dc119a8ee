"""Utilities for write-once output and scratch space on the cluster's shared file system.

Output is committed with a single directory rename, so the file system must support atomic
directory renames, as Spark's streaming checkpoints also require. These functions never overwrite
or delete anything except a directory created by the same call.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from minutetally.session import PARQUET_DEFAULTS, configured, get_unset_defaults

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, regardless of its URI scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def _list_entry_names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getPath().getName() for entry in entries if entry.isDirectory() == folders
    ]


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the directories directly inside ``path``."""
    return _list_entry_names(spark, path, folders=True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files directly inside ``path``."""
    return _list_entry_names(spark, path, folders=False)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, hadoop_path = _locate(spark, source)
    if not fs.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def _temporary_path(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` and recursively delete it on exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _locate(spark, path)
        fs.delete(hadoop_path, True)


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> bool:
    """Call ``write_fn`` on a hidden staging directory, then rename that directory to ``path``.

    The commit is atomic for readers. Returns False without making changes if ``path`` exists. If a
    concurrent writer races past the final existence check, its staging directory is moved inside
    ``path`` under its hidden name, which Spark ignores when reading.
    """
    if exists(spark, path):
        return False
    fs, hadoop_path = _locate(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    with _temporary_path(spark, parent, "_attempt") as staging_path:
        write_fn(staging_path)
        if exists(spark, path):
            return False
        move(spark, staging_path, path)
    return True


def write_parquet(df: DataFrame, path: str, **options: str | int) -> None:
    """Write ``df`` to a new Parquet directory, passing ``options`` to ``DataFrameWriter.save``."""
    spark = df.sparkSession
    with configured(spark, get_unset_defaults(spark, PARQUET_DEFAULTS)):
        df.write.save(path, "parquet", **options)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. ``path`` must not exist."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(
        prefix="minutetally-", ignore_cleanup_errors=True
    )


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    return _local_scratch_dir().name


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a new shared scratch directory that is deleted when the ``with`` block exits."""
    with _temporary_path(spark, _scratch_root(spark), name) as path:
        make_folder(spark, path)
        yield path


def application_path(spark: SparkSession, name: str) -> str:
    """Return a new shared scratch path that is deleted when the application exits."""
    scratch_dir = scratch_path(spark, name)
    make_folder(spark, scratch_dir)
    fs, hadoop_path = _locate(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/table"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` at an ``application_path`` and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size stats.
    """
    return write_table(df, application_path(df.sparkSession, name))
