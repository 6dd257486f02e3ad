"""Packet capture filtering and retention, and the queue of capture files pending conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    struct,
    when,
)

from flowwarden.functions.numbers import zero_if_null
from flowwarden.functions.times import period_index, period_start, timestamp_literal
from flowwarden.functions.traffic import TCP, UDP, is_tcp_or_udp
from flowwarden.operators.skew import lookup_join, with_row_number
from flowwarden.workspace import checkpoint

CAPTURE_SUFFIX, CSV_SUFFIX = ".pcap", ".csv"
_VOLUME_COLUMNS = ("packet_count", "tcp_packets", "udp_packets", "byte_count")


def filter_host_traffic(packets: DataFrame, hosts: Sequence[str]) -> DataFrame:
    """Return the TCP and UDP packets sent from or to any of the given hosts."""
    return packets.filter(
        is_tcp_or_udp() & (col("src_ip").isin(*hosts) | col("dst_ip").isin(*hosts))
    )


def retain_latest_chunks(
    packets: DataFrame, chunk_seconds: int, max_chunks: int
) -> DataFrame:
    """Return the packets in the latest non-empty chunks, with ``chunk_start`` as the first column.

    The cutoff is collected first so that the packet scan can skip everything before the oldest retained chunk.
    """
    chunked = packets.select(
        period_start("ts", chunk_seconds).alias("chunk_start"), "*"
    )
    latest_chunks = (
        chunked.select("chunk_start")
        .distinct()
        .orderBy(desc("chunk_start"))
        .limit(max_chunks)
    )
    (cutoff,) = latest_chunks.agg(F.min("chunk_start")).first()
    return chunked.filter(col("ts") >= timestamp_literal(cutoff)) if cutoff else chunked


def compute_fleet_capture_volumes(
    packets: DataFrame, devices: DataFrame, chunk_seconds: int
) -> DataFrame:
    """Count the packets, bytes and non-empty chunks that a filter on each device and its broker would capture.

    A broker serves many devices, so traffic is pre-aggregated per host before joining to devices. Each host's
    chunks are encoded as bitmaps, which can be merged without fanning out to one row per chunk and device.
    """
    has_broker = (col("broker_ip") != "") & (col("broker_ip") != col("device_ip"))
    fleet = devices.select(
        "device_ip", when(has_broker, col("broker_ip")).alias("broker_ip")
    )
    device_hosts = fleet.withColumn(
        "host", explode(array_compact(array("device_ip", "broker_ip")))
    )
    is_device = col("host") == col("device_ip")
    hosts = device_hosts.groupBy("host").agg(
        F.max(when(is_device, col("broker_ip"))).alias("own_broker")
    )

    volume_sums = [F.sum(name).alias(name) for name in _VOLUME_COLUMNS]
    host_packets = packets.filter(is_tcp_or_udp()).withColumn(
        "host", explode(array_distinct(array("src_ip", "dst_ip")))
    )
    per_host = (
        lookup_join(host_packets, hosts, "host")
        .groupBy(
            "host",
            col("own_broker")
            .isin(col("src_ip"), col("dst_ip"))
            .eqNullSafe(True)
            .alias("with_broker"),
            period_index(col("ts"), chunk_seconds).alias("chunk"),
        )
        .agg(
            count("*").alias("packet_count"),
            count_if(col("protocol") == TCP).alias("tcp_packets"),
            count_if(col("protocol") == UDP).alias("udp_packets"),
            F.sum("length").alias("byte_count"),
        )
        .groupBy("host", "with_broker", bitmap_bucket_number("chunk").alias("bucket"))
        .agg(
            *volume_sums,
            bitmap_construct_agg(bitmap_bit_position("chunk")).alias("chunks")
        )
    )
    volumes = collect_list(struct(*per_host.columns[1:])).alias("volumes")
    # Avoid double counting: traffic between a device and its broker is already in the broker's totals.
    per_device = (
        lookup_join(
            device_hosts, checkpoint(per_host.groupBy("host").agg(volumes)), "host"
        )
        .select("device_ip", "host", inline("volumes"))
        .filter(~(is_device & col("with_broker")))
        .groupBy("device_ip", "bucket")
        .agg(*volume_sums, bitmap_count(bitmap_or_agg("chunks")).alias("chunk_count"))
        .groupBy("device_ip")
        .agg(*volume_sums, F.sum("chunk_count").alias("chunk_count"))
    )
    return fleet.join(per_device, "device_ip", "left").select(
        "device_ip",
        *(zero_if_null(name).alias(name) for name in (*_VOLUME_COLUMNS, "chunk_count"))
    )


def filter_capture_files(files: DataFrame) -> DataFrame:
    """Return the files whose suffix marks them as completed captures."""
    return files.filter(col("file_name").endswith(CAPTURE_SUFFIX))


def csv_name(capture_name: Column) -> Column:
    """Derive the CSV file name from a capture file name."""
    return concat(
        left(capture_name, length(capture_name) - len(CAPTURE_SUFFIX)), lit(CSV_SUFFIX)
    )


def with_conversion_state(captures: DataFrame, csv_sizes: DataFrame) -> DataFrame:
    """Add each capture's ``csv_name`` and the ``reason`` its conversion is pending: missing, empty, or null if done.

    ``csv_sizes`` is a listing of the CSV directory with ``file_name`` and ``byte_count`` columns.
    """
    outputs = csv_sizes.select(
        col("file_name").alias("csv_name"),
        zero_if_null("byte_count").alias("csv_bytes"),
    )
    reason = when(col("csv_bytes").isNull(), "missing").when(
        col("csv_bytes") == 0, "empty"
    )
    return (
        filter_capture_files(captures)
        .withColumn("csv_name", csv_name(col("file_name")))
        .join(outputs, "csv_name", "left")
        .select(*captures.columns, "csv_name", reason.alias("reason"))
    )


def build_conversion_queue(captures: DataFrame, csv_sizes: DataFrame) -> DataFrame:
    """Return the captures without a completed CSV file, numbered newest first in ``queue_no``."""
    pending = (
        with_conversion_state(captures, csv_sizes)
        .filter(col("reason").isNotNull())
        .select("file_name", "csv_name", "reason", "modified_at")
    )
    return with_row_number(pending, [], [desc("modified_at"), "file_name"], "queue_no")
