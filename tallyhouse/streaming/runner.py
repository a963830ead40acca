"""Write streams to tables with exactly-once semantics across restarts.

Spark replays an interrupted micro-batch with the same rows and batch ID. Every write uses that ID
as its idempotency token, so a table that has already committed the batch skips the replay.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import side_by_side
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class Sink:
    """A table sink that applies `rows` to each batch, then upserts by `key` or appends if unset."""

    table: Table
    rows: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    key: Sequence[str] = ()

    def write(self, batch_df: DataFrame, token: str) -> None:
        """Write a micro-batch to the table, unless it has already been committed."""
        if self.key:
            self.table.merge(self.rows(batch_df), self.key, token=token)
        else:
            self.table.append(self.rows(batch_df), token)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its checkpoint location and sinks.

    `per_batch` is a batch-only transformation, such as a self-join, that runs once for all sinks.
    Without it, each sink recomputes the batch, so a stateful stream should have only one sink.
    The `receipt` sink is written last, so `per_batch` can use it to look up completed batches.
    """

    stream: DataFrame
    checkpoint: str
    sinks: Sequence[Sink]
    per_batch: Callable[[DataFrame], DataFrame] | None = None
    receipt: Sink | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or else run once over available data."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._write)
            .start()
        )

    def catch_up(self) -> list[DataFrame]:
        """Process all available data and return the contents of each sink's table."""
        self.start().awaitTermination()
        return [self._content(sink) for sink in self.sinks]

    def _content(self, sink: Sink) -> DataFrame:
        if sink.table.exists():
            return sink.table.read()
        empty_df = self.stream.sparkSession.createDataFrame([], self.stream.schema)
        return sink.rows(self.per_batch(empty_df) if self.per_batch else empty_df)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        token = f"batch-{batch_id}"
        sinks = filter(None, [*self.sinks, self.receipt])
        pending = [sink for sink in sinks if not sink.table.was_written_by(token)]
        with ExitStack() as cleanup_stack:
            if self.per_batch or not pending:
                # Evaluate the batch so Spark commits its state, even if every sink already has it.
                df = _materialise(df, cleanup_stack)
            if self.per_batch and pending:
                df = _materialise(self.per_batch(df), cleanup_stack)
            writes = (
                partial(sink.write, df, token)
                for sink in pending
                if sink != self.receipt
            )
            side_by_side(df.sparkSession, writes)
            if self.receipt in pending:
                self.receipt.write(df, token)


def _materialise(df: DataFrame, cleanup_stack: ExitStack) -> DataFrame:
    cleanup_stack.callback(df.unpersist)
    df.persist().count()
    return df
