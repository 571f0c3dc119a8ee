"""Shuffle many small rows between shards, serialized as one binary payload per target shard."""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from minutetally.llm.batches import run_offsets


def serialize_rows(table: pa.Table, compression: str | None = "zstd") -> bytes:
    """Serialize a table to a single Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a single Arrow IPC payload into a table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def deserialize_rows(payloads: pa.ChunkedArray) -> pa.Table:
    """Deserialize and concatenate a column's non-null payloads. At least one is required."""
    return pa.concat_tables(unpack(payload) for payload in payloads if payload.is_valid)


def to_shard_table(
    payload_col: str, shard_ids: list[int] | np.ndarray, payloads: list[bytes]
) -> pa.Table:
    """Build a table with a ``shard`` column and a binary column named by ``payload_col``."""
    return pa.table(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            payload_col: pa.array(payloads, pa.binary()),
        }
    )


def partition_rows(
    payload_col: str, shard_ids: np.ndarray, table: pa.Table
) -> pa.Table:
    """Partition rows by shard ID into one payload per non-empty shard (see ``to_shard_table``)."""
    order = np.argsort(shard_ids, kind="stable")
    table, offsets = table.take(order), run_offsets(shard_ids[order])
    payloads = [serialize_rows(table[start:stop]) for start, stop in pairwise(offsets)]
    return to_shard_table(payload_col, shard_ids[order[offsets[:-1]]], payloads)


def apply_by_shard(
    dfs: list[DataFrame],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Union ``dfs``, filling missing columns with null, and apply ``func`` to each ``shard``.

    Shards are assigned to partitions round-robin, because hash partitioning so few keys would
    leave many tasks idle.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    grouped = unioned.repartitionById(num_partitions, "shard").groupBy("shard")
    return grouped.applyInArrow(lambda shard: func(shard), schema)
