"""Index WARC archives by URL and time, using an external merge sort.

Each archive produces one sorted *run* of captures. All runs are range-partitioned on the same
boundaries into partitions of bounded size, and each task merges its slices with a loser tree.

See Knuth, "The Art of Computer Programming", volume 3, section 5.4.1.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from minutetally.llm.batches import Batches, run_offsets
from minutetally.llm.frames import partition_count, workspace
from minutetally.llm.warc import CAPTURE_SCHEMA, read_archive_files, captures_by_archive
from minutetally.plans.running import with_running_aggregates
from minutetally.storage import materialize

CAPTURES_PER_RANGE = 100_000

# Archive and offset break ties, and let a URL with very many captures span partitions.
_ORDER = ["url_key", "fetched_at", "archive", "offset"]
_RUNS = pa.schema([("url_key", pa.string()), *CAPTURE_SCHEMA, ("line", pa.int64())])
_URL = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
)


def url_key(url: str | None) -> str:
    """Return a SURT-style sort key that groups URLs by site, e.g. ``org,example,blog)/a?x=1``."""
    url = (url or "").lower()
    if not (url_match := _URL.match(url)):
        return url
    host, port, path, query = url_match.groups("")
    reversed_host = ",".join(reversed(host.strip(".").split(".")))
    port = "" if port in (":80", ":443") else port
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{query}"


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per level for each item.

    Run ``r`` maps to leaf ``len(runs) + r``. Each internal node stores the run that lost the
    comparison there, so the winning run's next item is only compared along its path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize an index of all captures in a folder of archives, sorted by ``url_key`` and time.

    Returns ``url_key`` and the ``CAPTURE_SCHEMA`` columns, plus ``part`` and ``line``, which encode
    the sort order. Ties are broken by archive position. Captures without a URL get an empty key.
    """
    archives = read_archive_files(spark, folder)
    schema = from_arrow_schema(_RUNS)
    with workspace(archives, "capture-runs") as checkpoint:
        runs = checkpoint(archives.mapInArrow(_build_sorted_runs, schema), heavy=True)
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(
            partition_count(runs.count(), CAPTURES_PER_RANGE), parallelism
        )
        # Shuffles do not preserve row order, so re-sort each run's slice before merging.
        partitioned_df = runs.repartitionByRange(
            num_partitions, *_ORDER
        ).sortWithinPartitions("archive", "line")
        merged_df = partitioned_df.mapInArrow(_merge_range, schema).withColumn(
            "part", F.spark_partition_id()
        )
        return materialize(merged_df, "capture-index")


def add_visit_numbers(index_df: DataFrame) -> DataFrame:
    """Add a ``visit`` column that numbers each URL key's captures chronologically, from 1."""
    aggregates = {"visit": (F.sum, F.lit(1))}
    prior_counts_df = with_running_aggregates(
        index_df, ["url_key"], ["line"], F.col("part"), aggregates
    )
    return prior_counts_df.withColumn("visit", F.zeroifnull("visit") + 1)


def _build_sorted_runs(batches: Batches) -> Batches:
    for captures in captures_by_archive(batches):
        run = [
            entry | {"url_key": url_key(entry["url"]), "payload": None}
            for entry in captures
        ]
        run.sort(key=itemgetter(*_ORDER))
        numbered_entries = [entry | {"line": line} for line, entry in enumerate(run)]
        yield pa.RecordBatch.from_pylist(numbered_entries, _RUNS)


def _merge_range(batches: Batches) -> Batches:
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    micros = captures["fetched_at"].cast(pa.int64())
    sort_keys = captures.select(_ORDER).set_column(
        _ORDER.index("fetched_at"), "fetched_at", micros
    )
    entries = list(zip(*sort_keys.to_pydict().values(), range(len(captures))))
    offsets = run_offsets(captures["archive"].to_numpy())
    merged_entries = merge_runs(
        [entries[start:stop] for start, stop in zip(offsets, offsets[1:])]
    )
    sorted_captures = captures.drop_columns("line").take(
        [entry[-1] for entry in merged_entries]
    )
    yield from sorted_captures.append_column(
        "line", pa.array(np.arange(len(sorted_captures)))
    ).to_batches(10_000)
