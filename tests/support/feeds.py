"""Test harness for running a streaming job one input file at a time."""

import itertools
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweir.sources.feeds import END_OF_FEED
from tallyweir.streaming.runs import run_with_retries

EPOCH = datetime(2024, 1, 2, 8, tzinfo=timezone.utc)

_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
        **dict.fromkeys(("line", "stock", "channel"), pa.string()),
    }
)


def at(seconds):
    """Return the timestamp `seconds` after `EPOCH`."""
    return EPOCH + timedelta(seconds=seconds)


def text_lines(folder):
    """Return the lines of all published part files under `folder`, in path order."""
    files = sorted(
        path for path in Path(folder).rglob("part-*") if "_draft" not in str(path)
    )
    return [line for path in files for line in path.read_text("utf-8").split("\n")[:-1]]


class Feed:
    """A file-based test feed that assigns sequence numbers to lines in send order."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.folder.mkdir()
        self._seq = itertools.count(1)
        self._deliveries = itertools.count(1)

    def send(self, *lines, until=None, close=False):
        """Write lines, each a string or `(second, text[, tag])`, as one file and return the rows.

        `until` appends a heartbeat at that second; `close` appends the end-of-feed marker instead.
        """
        rows = []
        for line in lines:
            second, text, tag = (
                (*line, None)[:3] if isinstance(line, tuple) else (0, line, None)
            )
            row = {"seq": next(self._seq), "arrived_at": at(second), "line": text}
            rows.append({**row, "stock": tag, "channel": tag})
        if close or until is not None:
            rows.append({"arrived_at": END_OF_FEED if close else at(until)})
        self.resend(rows)
        return rows

    def resend(self, rows):
        """Write rows unchanged as a new file. Accepts rows as returned by `send` or an Arrow table."""
        staging_path = self.folder / "_draft"
        table = (
            rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, _SCHEMA)
        )
        pq.write_table(table, staging_path)
        staging_path.rename(self.folder / f"delivery-{next(self._deliveries)}.parquet")


class Job:
    """A streaming job that restarts from its checkpoint on each `run`."""

    def __init__(self, spark, folder, start_job, feeds=1, **options):
        self.feeds = [Feed(folder / f"feed-{index}") for index in range(feeds)]
        self.feed = self.feeds[0]
        self.output = folder / "output"
        self._spark = spark
        paths = [*(str(feed.folder) for feed in self.feeds), str(self.output)]
        self.start = lambda: start_job(spark, *paths, **options)

    def run(self):
        """Process all available input, then stop."""
        run_with_retries(self.start, retries=0)

    def table(self, name, *columns):
        """Return the given columns of an output table as sorted tuples."""
        arrow_table = (
            self._spark.read.parquet(str(self.output / name))
            .selectExpr(*columns)
            .toArrow()
        )
        return sorted(tuple(row.values()) for row in arrow_table.to_pylist())

    def lines(self, name):
        """Return the lines of a text output."""
        return text_lines(self.output / name)
