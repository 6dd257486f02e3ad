"""Streaming jobs that convert incoming capture files and retain their packets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from flowwarden.conversion import extract_capture_packets, convert
from flowwarden.operators.captures import with_conversion_state
from flowwarden.sources.batch_log import BatchId, BatchLog
from flowwarden.sources.filesystem import join
from flowwarden.sources.folders import percent_decode, with_empty_files
from flowwarden.sources.ring import CaptureRingBuffer
from flowwarden.streaming.sinks import StreamingJob, Writer, for_each_batch

LEDGER_SCHEMA = "file_name string, outcome string, flow_count bigint"


def build_capture_conversion_job(
    captures: DataFrame,
    csv_sizes: DataFrame,
    csv_dir: str,
    ledger_path: str,
    state_dir: str,
    *,
    escaped: bool = False
) -> StreamingJob:
    """Convert each ``stream_folder`` file once and record the outcome in a ledger, preserving completed output.

    Captures with a completed CSV file in ``csv_sizes`` are marked ``skipped``. That listing is snapshotted on the
    first run, so a batch retried after a crash does not treat its own output as pre-existing.
    Set ``escaped`` if the file names are percent-encoded.
    """
    spark = captures.sparkSession
    checkpoint_dir = join(state_dir, "checkpoint")
    initial_snapshot = BatchLog(
        spark, join(state_dir, "csv_files"), "file_name string, byte_count bigint"
    )
    initial_snapshot.append(
        csv_sizes.select("file_name", "byte_count"), BatchId("start")
    )
    ledger = BatchLog(spark, ledger_path, LEDGER_SCHEMA)

    def process_batch(files: DataFrame, batch: BatchId) -> None:
        if ledger.holds(batch):
            return
        files = with_empty_files(files, checkpoint_dir, batch.number)
        if escaped:
            files = files.withColumn("file_name", percent_decode(col("file_name")))
        files = with_conversion_state(files, initial_snapshot.read())
        outcomes = convert(files, csv_dir, keep_finished=True, skip=isnull("reason"))
        ledger.append(outcomes.select("file_name", "outcome", "flow_count"), batch)

    return StreamingJob(
        [Writer(captures, process_batch, checkpoint_dir, "append")], ledger.read
    )


def build_capture_retention_job(
    captures: DataFrame, ring: CaptureRingBuffer, checkpoint_dir: str
) -> StreamingJob:
    """Add the packets of each streamed capture to the ring buffer exactly once."""
    writer = for_each_batch(
        captures,
        lambda files, batch: ring.add(extract_capture_packets(files), batch),
        checkpoint_dir,
    )
    return StreamingJob([writer], ring.read)
