"""Count JSON events by type and minute."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from minutetally import schemas
from minutetally.backfill import recount_archive
from minutetally.functions.keys import KEY_SEPARATOR
from minutetally.functions.timestamps import ParseMode
from minutetally.operators.cells import CELL_KEY
from minutetally.operators.deltas import get_latest_writes
from minutetally.queries.catalog import all_queries
from minutetally.session import build_session
from minutetally.sources.cell_store import CellStore
from minutetally.sources.compaction import compact_files
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.export import export_in_key_order
from minutetally.sources.topic import SOURCE_FORMATS, create_topic, read_messages
from minutetally.storage import exists
from minutetally.streaming.alerts import InactivityAlerts, ThresholdAlerts
from minutetally.streaming.bursts import TypeSessionizer
from minutetally.streaming.counting import CountingSettings, open_table, start_counting
from minutetally.streaming.dedup import DistinctCounts
from minutetally.streaming.generator import generate_events
from minutetally.streaming.heavy_types import HeavyHitters
from minutetally.streaming.intake import MessageArchive, Quarantine, ThroughputMonitor
from minutetally.streaming.late import LateEventRouter, RevisionLog
from minutetally.streaming.runs import RunConfig
from minutetally.streaming.windows import ArrivalWindows, Rollups, SlidingCounts

# Streaming jobs that only require a source and an output location.
_STREAM_JOBS = {
    "archive": MessageArchive,
    "arrival-windows": ArrivalWindows,
    "bursts": TypeSessionizer,
    "dedup": DistinctCounts,
    "heavy-types": HeavyHitters,
    "late-routing": LateEventRouter,
    "quarantine": Quarantine,
    "revisions": RevisionLog,
    "rollups": Rollups,
    "silence-alerts": InactivityAlerts,
    "sliding": SlidingCounts,
    "threshold-alerts": ThresholdAlerts,
    "throughput": ThroughputMonitor,
}


def _require_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"table {path} does not exist")
    return path


def _open_existing_table(
    spark: SparkSession, args: argparse.Namespace
) -> CountsTable | CellStore:
    return open_table(spark, _require_path(spark, args.table), args.column_family)


def _key_columns(args: argparse.Namespace) -> list[str]:
    return CELL_KEY if args.column_family else ["row_key"]


def _parse_utc_time(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def _create_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an empty topic folder."""
    create_topic(spark, args.topic)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish random events to a topic folder."""
    if streaming_query := generate_events(
        spark, args.topic, args.count, args.per_second
    ):
        streaming_query.awaitTermination()


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the counting job."""
    settings = CountingSettings(
        source=args.source,
        table=args.table,
        run=RunConfig(args.checkpoint, args.drain, args.flush_interval),
        source_format=args.format,
        source_options=dict(args.option),
        reading=args.reading,
        column_family=args.column_family,
    )
    start_counting(spark, settings).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the other streaming jobs."""
    if args.disorder is not None and args.job != "arrival-windows":
        raise ValueError("--disorder applies to arrival-windows only")
    settings = {} if args.disorder is None else {"disorder_seconds": args.disorder}
    job = _STREAM_JOBS[args.job](spark, args.table, **settings)
    buffers_output = isinstance(job, ArrivalWindows | LateEventRouter)
    if args.close and not (buffers_output and args.drain):
        raise ValueError("--close needs --drain, and arrival-windows or late-routing")
    messages = read_messages(spark, args.source, args.format, **dict(args.option))
    job.start(
        messages, RunConfig(args.checkpoint, args.drain, args.flush_interval)
    ).awaitTermination()
    if args.close:
        job.close()
    elif buffers_output:
        print(
            "the latest minutes are still pending; add --close once the input has ended for good"
        )


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows that a streaming job has produced."""
    job = _STREAM_JOBS[args.job](spark, _require_path(spark, args.table))
    job.read().show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a folder of tables; show its first rows or write it as Parquet."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.target:
        result.write.parquet(args.target)
    else:
        result.show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recount an archive and overwrite the minute buckets it covers."""
    first, last = recount_archive(
        spark, args.archive, args.table, args.format, args.reading
    )
    print(f"replaced {first} through {last}" if first else "the archive is empty")


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a counts table, or cells of a cell store, in key order."""
    _open_existing_table(spark, args).scan().orderBy(*_key_columns(args)).show(
        args.rows, truncate=False
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the row for a given bucket and event type."""
    table = _open_existing_table(spark, args)
    key = f"{args.bucket}{KEY_SEPARATOR}{args.type}"
    key_df = spark.range(1).select(F.lit(key).alias("row_key"))
    (table.lookup(key_df) if args.column_family else table.get(key)).show(
        truncate=False
    )


def _put(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the latest write for each key from a Parquet log into a counts table."""
    writes = spark.read.schema(schemas.DELTAS).parquet(
        _require_path(spark, args.writes)
    )
    CountsTable(spark, _require_path(spark, args.table)).checked().put(
        get_latest_writes(writes)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all rows or current cells of a table as plain Parquet files in key order."""
    export_in_key_order(
        _open_existing_table(spark, args).scan(), args.target, _key_columns(args)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's flushes into a copy; the stopped job can resume on the copy."""
    if args.expire_at and not args.column_family:
        raise ValueError("only a cell store has versions to expire")
    settings = {"cut": args.expire_at} if args.expire_at else {}
    _open_existing_table(spark, args).compact_into(args.target, **settings)


def _merge_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy another job's tables, compacting small files; the stopped job can resume on the copy."""
    if args.bursts:
        TypeSessionizer(spark, _require_path(spark, args.table)).compact_into(
            args.target
        )
    else:
        compact_files(spark, _require_path(spark, args.table), args.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="minutetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    add_command("create-topic", _create_topic, "topic")

    generate = add_command("generate", _generate, "topic")
    generate.add_argument(
        "--count", type=int, default=0, help="how many; 0 means endless"
    )
    generate.add_argument(
        "--per-second", type=int, default=1000, help="the rate when endless"
    )

    count = add_command("count", _count, "source", "table", "checkpoint")
    count.add_argument("--column-family", help="write text cells in this family")
    stream = add_command("stream", _stream, "source", "table", "checkpoint")
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--disorder", type=int, help="seconds that a window waits after its end"
    )
    stream.add_argument(
        "--close", action="store_true", help="publish what is pending, for good"
    )
    show = add_command("show", _show, "table")
    show.add_argument("job", choices=_STREAM_JOBS)
    for subparser in (count, stream):
        subparser.add_argument("--format", choices=SOURCE_FORMATS, default="text")
        subparser.add_argument(
            "--option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option for Spark's stream reader; may be repeated",
        )
        subparser.add_argument("--flush-interval", default=RunConfig.flush_interval)
        subparser.add_argument(
            "--drain", action="store_true", help="stop once the backlog is read"
        )

    backfill = add_command("backfill", _backfill, "archive", "table")
    backfill.add_argument("--format", choices=("json", "parquet"), default="json")

    for subparser in (count, backfill):
        subparser.add_argument(
            "--reading", type=ParseMode, choices=list(ParseMode), default=ParseMode.ISO
        )

    scan = add_command("scan", _scan, "table")
    lookup = add_command("lookup", _lookup, "table", "bucket", "type")
    export = add_command("export", _export, "table", "target")
    compact = add_command("compact", _compact, "table", "target")
    compact.add_argument(
        "--expire-at", type=_parse_utc_time, help="drop versions superseded by then"
    )
    for subparser in (scan, lookup, export, compact):
        subparser.add_argument(
            "--column-family", help="the table is a cell store with this family"
        )
    for subparser in (scan, show):
        subparser.add_argument("--rows", type=int, default=20)
    add_command("put", _put, "table", "writes")
    merge = add_command("merge-files", _merge_files, "table", "target")
    merge.add_argument(
        "--bursts", action="store_true", help="also drop withdrawn bursts"
    )

    query = add_command("query", _query, "data-dir")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("--target", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Missing arguments are reported before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(build_session(), args)
    except (FileExistsError, FileNotFoundError, RuntimeError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
