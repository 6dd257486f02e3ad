"""Replay historical data through a streaming job to backtest settings or rebuild the job's tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, percentile_approx, size

from flowwarden.sources import filesystem
from flowwarden.sources.filesystem import join
from flowwarden.sources.folders import create_stream_reader, write_files
from flowwarden.streaming.sinks import StreamingJob

_DELIVERY = "delivery"


def assign_quantile_buckets(
    rows: DataFrame, order_by: Column, num_buckets: int
) -> Column:
    """Return a bucket index that splits the rows into approximate quantiles of the numeric ``order_by`` column."""
    (bounds,) = rows.agg(
        percentile_approx(order_by, [(i + 1) / num_buckets for i in range(num_buckets)])
    ).first()
    return size(F.filter(lit(bounds or [0]), lambda bound: bound < order_by))


@dataclass(frozen=True)
class Replay:
    """Stages rows as files and moves them into a streaming input directory one batch at a time."""

    spark: SparkSession
    folder: str

    @property
    def inbox(self) -> str:
        """The input directory, which the job must read recursively."""
        return join(self.folder, "inbox")

    @property
    def state_dir(self) -> str:
        """The directory for state that the job persists between batches."""
        return join(self.folder, "state")

    @property
    def checkpoint_dir(self) -> str:
        """The job's checkpoint directory."""
        return join(self.state_dir, "checkpoint")

    def _lay_out(self, write_fn: Callable[[str], None]) -> None:
        """Stage the input files, unless a previous run in this directory already did."""
        if not filesystem.exists(
            self.spark, pending_dir := join(self.folder, "waiting")
        ):
            with filesystem.drafting(self.spark, pending_dir) as staging_dir:
                filesystem.make_folder(self.spark, staging_dir)
                write_fn(staging_dir)
        filesystem.make_folder(self.spark, self.inbox)

    def of_rows(
        self,
        rows: DataFrame,
        delivery: Column,
        columns: Sequence[str],
        file_format: str,
        **options,
    ) -> None:
        """Stage the selected columns as files. ``delivery`` is an integer column with each row's batch number."""
        staged = rows.select(*columns, delivery.alias(_DELIVERY))
        self._lay_out(
            lambda path: staged.write.save(
                path, file_format, "append", _DELIVERY, **options
            )
        )

    def of_files(self, files: DataFrame, delivery: Column) -> None:
        """Stage each row's ``content`` as a separate file under its percent-encoded ``file_name``."""
        self._lay_out(
            partial(
                write_files,
                files.withColumn("subfolder", concat(lit(f"{_DELIVERY}="), delivery)),
            )
        )

    def stream(
        self, rows: DataFrame, delivery: Column, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Stage the rows as Parquet and return a streaming DataFrame over the input directory."""
        self.of_rows(rows, delivery, columns, "parquet")
        reader = create_stream_reader(self.spark, self.inbox, None).schema(
            rows.select(*columns).schema
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def run(self, job: StreamingJob) -> DataFrame:
        """Run the job on each pending delivery as a separate micro-batch and return its output table."""
        pending = join(self.folder, "waiting")
        delivered = filesystem.list_names(self.spark, self.inbox)
        batches = {
            int(name.removeprefix(f"{_DELIVERY}=")): name
            for name in filesystem.list_names(self.spark, pending)
        }
        with job.running(processingTime="0 seconds") as queries:
            # On restart, finish any interrupted batch first so that it is not combined with the next one.
            for query in queries if delivered else ():
                query.processAllAvailable()
            for batch_number, name in sorted(batches.items()):
                self.deliver(join(pending, name), batch_number)
                for query in queries:
                    query.processAllAvailable()
        return job.read()

    def deliver(self, source_dir: str, batch_number: int) -> None:
        """Atomically move a directory of files into the input directory."""
        filesystem.publish(self.spark, source_dir, join(self.inbox, str(batch_number)))
