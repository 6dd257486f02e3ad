"""Convert each capture file to a flow CSV file named after it.

The ``captures`` DataFrame has one row per file, with ``file_name``, ``modified_at`` and binary ``content`` columns.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, desc, get, lit, when

from flowwarden.functions.numbers import sum_directions, total
from flowwarden.operators.captures import CAPTURE_SUFFIX, csv_name, filter_capture_files
from flowwarden.operators.flows import build_flow_records
from flowwarden.schema import RECORD_COLUMNS
from flowwarden.sources.folders import is_finished, write_named_files
from flowwarden.sources.pcap import decode_packets, is_capture
from flowwarden.sources.tables import create_literal_table
from flowwarden.workspace import checkpoint

_log = logging.getLogger(__name__)
_FLOW_TOTALS_SCHEMA = (
    "file_name string, src_ip string, src_port int, dst_ip string, dst_port int, protocol int, "
    "timestamp timestamp_ntz, flow_duration double, "
    "tot_fwd_pkts bigint, tot_bwd_pkts bigint, totlen_fwd_pkts bigint, totlen_bwd_pkts bigint"
)
# File status codes, and the outcome reported for each when the file produces no flows.
_UNREADABLE, _READABLE, _SKIPPED = range(3)
_OUTCOMES = ["failed", "empty", "skipped"]
_NO_CAPTURE_MESSAGE = (
    f"the capture folder has no file whose name ends in {CAPTURE_SUFFIX}"
)


def extract_capture_packets(
    captures: DataFrame, status: Column | None = None
) -> DataFrame:
    """Decode packets from completed captures. ``packet_id`` is the frame number within each ``file_name``."""
    return decode_packets(filter_capture_files(captures), status).withColumnRenamed(
        "frame_no", "packet_id"
    )


def extract_flow_records(
    captures: DataFrame, status: Column | None = None
) -> DataFrame:
    """Build one flow record per conversation in each capture, with ``file_name`` as the leading column."""
    return checkpoint(
        build_flow_records(
            extract_capture_packets(captures, status),
            timeout_seconds=None,
            per_file=True,
        )
    )


def _write_records(records: DataFrame, csv_dir: str, keep_finished: bool) -> int:
    lines = records.select(
        csv_name(col("file_name")).alias("file_name"),
        col("first_packet_id").alias("line_no"),
        concat_ws(",", *RECORD_COLUMNS).alias("line"),
    )
    return write_named_files(
        lines,
        csv_dir,
        ",".join(RECORD_COLUMNS),
        keep_finished=keep_finished,
        grouped=True,
    )


def convert(
    captures: DataFrame,
    csv_dir: str,
    *,
    keep_finished: bool,
    skip: Column | None = None,
) -> DataFrame:
    """Convert captures in a single pass over their contents and report the outcome per file.

    The outcome is ``ok``, ``empty``, ``failed`` or ``skipped`` (where ``skip`` is true). No file is written for
    the last three.
    """
    skip = lit(False) if skip is None else skip
    status = (
        when(skip, _SKIPPED)
        .when(is_capture(col("content")), _READABLE)
        .otherwise(_UNREADABLE)
    )
    records = extract_flow_records(
        captures.withColumn("content", when(~skip, col("content"))), status
    )
    is_flow = col("first_packet_id") > 0
    byte_count = sum_directions("totlen_fwd_pkts", "totlen_bwd_pkts")
    _write_records(records.filter(is_flow), csv_dir, keep_finished)
    totals = records.groupBy("file_name").agg(
        F.max(when(~is_flow, byte_count)).alias("status"),
        count_if(is_flow).alias("flow_count"),
        total(when(is_flow, sum_directions("tot_fwd_pkts", "tot_bwd_pkts"))).alias(
            "packet_count"
        ),
        total(when(is_flow, byte_count)).alias("byte_count"),
    )
    has_flows = col("flow_count") > 0
    return totals.select(
        "file_name",
        when(has_flows, "ok")
        .otherwise(get(lit(_OUTCOMES), col("status").cast("int")))
        .alias("outcome"),
        when(has_flows, csv_name(col("file_name"))).alias("csv_name"),
        *totals.columns[2:],
    )


def convert_all(captures: DataFrame, csv_dir: str) -> DataFrame:
    """Convert all captures, including previously converted ones. Raise ``FileNotFoundError`` if there are none."""
    if filter_capture_files(captures).select("file_name").isEmpty():
        raise FileNotFoundError(_NO_CAPTURE_MESSAGE)
    report = checkpoint(convert(captures, csv_dir, keep_finished=False))
    converted_count, capture_count = report.agg(count("csv_name"), count("*")).first()
    _log.info(
        "Converted %d of %d captures into %s", converted_count, capture_count, csv_dir
    )
    return report


def convert_latest(
    captures: DataFrame, csv_dir: str, archived: DataFrame | None = None
) -> DataFrame:
    """Convert the latest capture and return its per-flow totals, or no rows if it already has a completed CSV file.

    ``archived`` lists the ``file_name`` and ``byte_count`` of CSV files stored outside ``csv_dir``.
    """
    sorted_captures = filter_capture_files(captures).orderBy(
        desc("modified_at"), "file_name"
    )
    latest = sorted_captures.select(
        "file_name", csv_name(col("file_name")).alias("csv_name")
    ).first()
    if latest is None:
        raise FileNotFoundError(_NO_CAPTURE_MESSAGE)
    empty_totals = create_literal_table(captures.sparkSession, [], _FLOW_TOTALS_SCHEMA)
    is_completed_csv = (col("file_name") == latest.csv_name) & (col("byte_count") > 0)
    is_archived = (
        archived is not None and not archived.filter(is_completed_csv).isEmpty()
    )
    if is_archived or is_finished(captures.sparkSession, csv_dir, latest.csv_name):
        _log.info("%s has been converted already", latest.file_name)
        return empty_totals

    records = extract_flow_records(
        captures.filter(col("file_name") == latest.file_name)
    )
    if _write_records(records, csv_dir, keep_finished=True):
        _log.info("Converted %s into %s", latest.file_name, latest.csv_name)
    else:
        _log.warning(
            "%s is unreadable or holds no packet; nothing was written", latest.file_name
        )
    return records.select(*empty_totals.columns)
