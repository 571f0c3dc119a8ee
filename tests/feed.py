"""A test harness that simulates a topic with a file source, one batch at a time."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from minutetally import schemas
from minutetally.streaming.runs import RunConfig
from tests.rows import make_arrow_table


def fail(_flush) -> None:
    raise RuntimeError("crash made up for the test")


class StreamHarness:
    def __init__(
        self, spark: SparkSession, base_dir: Path, schema: str = schemas.MESSAGES
    ):
        self.source = base_dir / "source"
        self._schema = schema
        self.source.mkdir(parents=True)
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self.stream = spark.readStream.schema(schema).parquet(str(self.source))

    def send(self, *rows: tuple) -> None:
        """Write the rows to a new Parquet file in the source directory."""
        temp_path = self.source / "_next"
        pq.write_table(make_arrow_table(list(rows), self._schema), temp_path)
        temp_path.rename(self.source / f"{len(list(self.source.iterdir()))}.parquet")

    def run(self, job, *rows: tuple) -> None:
        """Send the rows, if any, and run the job until the source is drained."""
        if rows:
            self.send(*rows)
        job(self.stream, RunConfig(self.checkpoint, drain=True)).awaitTermination()

    def crash(self, job, *rows: tuple) -> None:
        """Send the rows and fail the job after its write but before the checkpoint commit."""
        self.send(*rows)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            job(
                self.stream, RunConfig(self.checkpoint, drain=True, after_flush=fail)
            ).awaitTermination()

    def run_with_crash(self, job, *rows: tuple) -> None:
        """Like ``run``, but crash the job once so that it replays the batch."""
        self.crash(job, *rows)
        self.run(job)
