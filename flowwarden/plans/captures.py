"""Filter and retain captured traffic, and decode and convert capture files."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden import conversion
from flowwarden.operators import captures
from flowwarden.operators.csv_files import get_file_sizes
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.pcap import decode_packets, count_frame_outcomes
from flowwarden.sources.ring import CaptureRingBuffer
from flowwarden.sources.tables import read_table, write_table
from flowwarden.workspace import get_persistent_folder, create_run_folder


def capture_ring_buffer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retain the latest chunks of TCP and UDP traffic for the device and its broker, in one folder per chunk.

    The ring buffer bounds storage while keeping the packets around the latest events. Overwrites any previous
    contents of ``capture_ring``, and returns the retained packets with ``chunk_start`` as the first column.
    """
    ring_buffer = CaptureRingBuffer(
        spark,
        get_persistent_folder(spark, "capture_ring", settings.output_dir),
        settings,
    )
    ring_buffer.refill(read_table(spark, data_dir, "packets"))
    return ring_buffer.read()


def fleet_capture_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much network traffic would be captured for each protected device.

    Use it to size sensors and storage. Returns packet, byte and non-empty chunk counts for every device; a shared
    broker's traffic counts towards each of its devices.
    """
    packets = read_table(spark, data_dir, "packets")
    devices = read_table(spark, data_dir, "device_settings")
    return captures.compute_fleet_capture_volumes(
        packets, devices, settings.chunk_seconds
    )


def capture_decode_packets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode the capture files into a table of TCP and UDP packet headers.

    Writes ``decoded_packets``, with one row per file and frame. Non-capture files are skipped, and truncated
    files are read up to the last complete frame.
    """
    packets = decode_packets(read_table(spark, data_dir, "capture_files", spread=True))
    return write_table(
        packets, create_run_folder(spark, "decoded_packets", settings.output_dir)
    )


def capture_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the captured frames that never become flows, by hour and reason, to show gaps in detection coverage."""
    return count_frame_outcomes(
        read_table(spark, data_dir, "capture_files", spread=True)
    )


def pending_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captures whose CSV file is missing or empty, newest first.

    This is the conversion backlog. ``reason`` distinguishes missing from empty files, and ``queue_no`` is the
    capture's position in the queue.
    """
    csv_sizes = get_file_sizes(read_table(spark, data_dir, "csv_files"))
    return captures.build_conversion_queue(
        read_table(spark, data_dir, "capture_files"), csv_sizes
    )


def convert_all_captures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert every capture to a flow CSV file and report each outcome, continuing past failed or empty captures.

    Writes one file of complete flow records per capture to ``csv``, even if it was converted before. The
    report includes flow, packet and byte counts per capture.
    """
    files = read_table(spark, data_dir, "capture_files", spread=True)
    return conversion.convert_all(
        files, get_persistent_folder(spark, "csv", settings.output_dir)
    )


def convert_latest_capture(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the latest capture to a flow CSV file and return its flows, unless that file already exists.

    Designed for polling: once the file exists, the job writes nothing and returns no rows. If the latest capture
    is corrupt, it does not fall back to an older one.
    """
    return conversion.convert_latest(
        read_table(spark, data_dir, "capture_files"),
        get_persistent_folder(spark, "csv", settings.output_dir),
        archived=get_file_sizes(read_table(spark, data_dir, "csv_files")),
    )
