"""Write streaming micro-batches to idempotent sinks with ``foreachBatch``."""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowwarden.session import starting_stream
from flowwarden.sources import filesystem
from flowwarden.sources.batch_log import BatchId
from flowwarden.sources.tables import write_table

_log = logging.getLogger(__name__)

Store = Callable[[DataFrame, BatchId], None]
_POLL_SECONDS = 1


class Writer(NamedTuple):
    """An unstarted streaming query and its micro-batch handler."""

    stream: DataFrame
    deliver: Store
    checkpoint_dir: str
    output_mode: str

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        writer = self.stream.writeStream.foreachBatch(self._deliver_numbered).trigger(
            **trigger
        )
        with starting_stream(self.stream.sparkSession):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=self.checkpoint_dir
            )

    def _deliver_numbered(self, batch_df: DataFrame, batch_number: int) -> None:
        # The query ID survives restarts but not a checkpoint reset, so a new query's batches aren't treated as retries.
        metadata = filesystem.read_text(
            batch_df.sparkSession, filesystem.join(self.checkpoint_dir, "metadata")
        )
        self.deliver(batch_df, BatchId(json.loads(metadata)["id"], batch_number))
        _log.info("Processed batch %d", batch_number)


class StreamingJob(NamedTuple):
    """A job's unstarted stream writers and a function that reads their output table."""

    writers: list[Writer]
    read: Callable[[], DataFrame]

    @contextmanager
    def running(self, **trigger) -> Iterator[list[StreamingQuery]]:
        """Start the queries from their checkpoints and stop them when the ``with`` block exits."""
        with ExitStack() as stack:
            queries = []
            for writer in self.writers:
                queries.append(writer.start(**trigger))
                stack.callback(_stop, queries[-1])
            yield queries

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._run(availableNow=True)

    def follow(self) -> None:
        """Process input as it arrives, until interrupted or a query fails."""
        self._run(processingTime=f"{_POLL_SECONDS} seconds")

    def _run(self, **trigger) -> None:
        with self.running(**trigger) as queries:
            while queries:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]


def _stop(query: StreamingQuery) -> None:
    # The JVM also receives the interrupt and may have already shut down.
    with suppress(Py4JError, ConnectionError):
        query.stop()


def for_each_batch(
    stream: DataFrame, write_batch: Store, checkpoint_dir: str
) -> Writer:
    """Create a writer that calls ``write_batch`` for each non-empty micro-batch of a stateless stream."""

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if not batch_df.isEmpty():
            write_batch(batch_df, batch)

    return Writer(stream, process_batch, checkpoint_dir, "append")


def for_each_result(
    stream: DataFrame, write_batch: Store, checkpoint_dir: str, output_mode: str
) -> Writer:
    """Create a writer like ``for_each_batch`` for a streaming aggregation.

    Each micro-batch is materialized first, so scoring and state updates run exactly once, even if ``write_batch``
    reads the rows several times or skips them, or an executor is lost during the write.
    """

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with filesystem.ManagedFolder(
            batch_df.sparkSession, checkpoint_dir, "_result"
        ) as staging_dir:
            if not (result := write_table(batch_df, staging_dir)).isEmpty():
                write_batch(result, batch)

    return Writer(stream, process_batch, checkpoint_dir, output_mode)
