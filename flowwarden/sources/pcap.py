"""Decode classic pcap files (microsecond timestamps, Ethernet, either byte order) into packet headers.

Records must be scanned sequentially, so a small Arrow helper iterates over each file and extracts the raw
header fields. Frame filtering and field decoding are done in Spark.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    nvl,
    shiftright,
    substring,
    when,
)

from flowwarden.functions.times import (
    HOUR_SECONDS,
    MICROS,
    from_epoch_micros,
    period_start,
)
from flowwarden.functions.traffic import TCP, UDP, is_tcp_or_udp
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_MAGIC, _ETHERNET_LINK = 0xA1B2C3D4, 1
_IPV4_ETHER_TYPE = 0x0800
_IPV6_ETHER_TYPE = 0x86DD
_VLAN_ETHER_TYPES = (0x8100, 0x88A8)
_FILE_HEADER_BYTES, _RECORD_HEADER_BYTES = 24, 16
_ETHERNET_BYTES = 14
_IPV4_BYTES = 20
_TCP_BYTES = 20
_UDP_BYTES = 8
_FRAMES_PER_BATCH = 65_536


def _build_header_dtype(size: int, **fields: tuple[int, str]) -> np.dtype:
    offsets, formats = zip(*fields.values(), strict=True)
    return np.dtype(
        {
            "names": list(fields),
            "offsets": offsets,
            "formats": formats,
            "itemsize": size,
        }
    )


# Offset and type of the fields that are read from a frame and from its TCP or UDP header.
_FRAME_DTYPE = _build_header_dtype(
    _ETHERNET_BYTES + _IPV4_BYTES,
    ether_type=(12, ">u2"),
    version_and_words=(14, "u1"),
    length=(16, ">u2"),
    fragment=(20, ">u2"),
    protocol=(23, "u1"),
    source=(26, ">u4"),
    destination=(30, ">u4"),
)
_TRANSPORT_DTYPE = _build_header_dtype(
    16,
    src_port=(0, ">u2"),
    dst_port=(2, ">u2"),
    tcp_words=(12, "u1"),
    tcp_flags=(13, "u1"),
    win=(14, ">u2"),
)
_RECORD_FIELDS = ("frame_no", "seconds", "micros", "captured")
_FIELDS = (*_RECORD_FIELDS, *_FRAME_DTYPE.names, *_TRANSPORT_DTYPE.names)


def _iter_records(contents: Iterable[bytes]) -> Iterator[tuple[int, ...]]:
    """Yield each file's records, stopping at its first truncated record.

    Each tuple contains the file index, the frame offset in the concatenated contents, and the ``_RECORD_FIELDS``.
    """
    file_offset = 0
    for file_index, content in enumerate(contents):
        unpack_header = struct.Struct(
            ">III" if content.startswith(_MAGIC.to_bytes(4, "big")) else "<III"
        ).unpack_from
        frame_no = 1
        offset = _FILE_HEADER_BYTES
        size = len(content)
        while (frame_offset := offset + _RECORD_HEADER_BYTES) <= size:
            seconds, micros, captured_len = unpack_header(content, offset)
            if (offset := frame_offset + captured_len) <= size:
                yield file_index, file_offset + frame_offset, frame_no, seconds, micros, captured_len
            frame_no += 1
        file_offset += size


def _read(
    data: np.ndarray, offsets: np.ndarray, dtype: np.dtype
) -> dict[str, np.ndarray]:
    """Read the fields of ``dtype`` at each offset. Values are undefined for truncated frames."""
    headers = data.take(offsets[:, None] + np.arange(dtype.itemsize), mode="clip").view(
        dtype
    )[:, 0]
    return {name: headers[name].astype(np.int64) for name in dtype.names}


def _parse_frame_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "status" in batch.column_names:
            zeros = dict.fromkeys(_FIELDS, np.zeros(len(batch), np.int64))
            yield pa.record_batch(
                {"file_name": batch["file_name"], **zeros, "length": batch["status"]}
            )
        contents = batch["content"].to_pylist()
        data = np.frombuffer(b"".join(contents), np.uint8)
        for records in batched(_iter_records(contents), _FRAMES_PER_BATCH):
            file_indices, offsets, *headers = np.array(records).T
            fields = dict(zip(_RECORD_FIELDS, headers, strict=True)) | _read(
                data, offsets, _FRAME_DTYPE
            )
            fields |= _read(
                data,
                offsets + _ETHERNET_BYTES + 4 * (fields["version_and_words"] & 15),
                _TRANSPORT_DTYPE,
            )
            yield pa.record_batch(
                {"file_name": batch["file_name"].take(file_indices), **fields}
            )


def is_capture(content: Column) -> Column:
    """Check whether a file starts with a complete classic pcap header for Ethernet. Never returns null."""
    magic = substring(content, 1, 4)
    link_type = substring(content, _FILE_HEADER_BYTES - 3, 4)
    signatures = [
        struct.pack(f"{byte_order}II", _MAGIC, _ETHERNET_LINK) for byte_order in "<>"
    ]
    return concat(magic, link_type).isin(signatures).eqNullSafe(True)


def _format_ipv4(col_name: str) -> Column:
    return concat_ws(
        ".",
        *(
            shiftright(col_name, bits).bitwiseAND(255).cast("string")
            for bits in (24, 16, 8, 0)
        ),
    )


def _read_frames(captures: DataFrame, status: Column | None = None) -> DataFrame:
    """Return the raw fields of every frame, with a skip reason in ``skipped`` (null for decodable packets)."""
    ether_type = col("ether_type")
    captured_len = col("captured")
    ip_bytes = col("ip_bytes")
    transport_bytes = when(col("protocol") == TCP, _TCP_BYTES).otherwise(_UDP_BYTES)
    skip_reason = (
        when(col("frame_no") == 0, None)
        .when(captured_len < _ETHERNET_BYTES, "cut_short")
        .when(ether_type.isin(*_VLAN_ETHER_TYPES), "vlan")
        .when(ether_type == _IPV6_ETHER_TYPE, "ipv6")
        .when(ether_type != _IPV4_ETHER_TYPE, "not_ip")
        .when(captured_len < _ETHERNET_BYTES + _IPV4_BYTES, "cut_short")
        .when(
            (shiftright("version_and_words", 4) != 4) | (ip_bytes < _IPV4_BYTES),
            "malformed",
        )
        .when(~is_tcp_or_udp(), "other_protocol")
        .when(col("fragment").bitwiseAND(0x1FFF) != 0, "later_fragment")
        .when(captured_len < _ETHERNET_BYTES + ip_bytes + transport_bytes, "cut_short")
    )
    content = (
        when(is_capture(col("content")), col("content")).otherwise(b"").alias("content")
    )
    return (
        captures.select(
            "file_name",
            content,
            *([] if status is None else [status.cast("long").alias("status")]),
        )
        .mapInArrow(
            _parse_frame_batches,
            ", ".join(["file_name string", *(f"{name} long" for name in _FIELDS)]),
        )
        .withColumn("ip_bytes", 4 * col("version_and_words").bitwiseAND(15))
        .withColumns(
            {
                "ts": from_epoch_micros(col("seconds") * MICROS + col("micros")),
                "skipped": skip_reason,
            }
        )
    )


def count_frame_outcomes(captures: DataFrame) -> DataFrame:
    """Count frames per hour and outcome, which is either ``decoded`` or the skip reason."""
    return (
        _read_frames(captures)
        .withColumns(
            {
                "hour_start": period_start("ts", HOUR_SECONDS),
                "outcome": nvl("skipped", lit("decoded")),
            }
        )
        .groupBy("hour_start", "outcome")
        .agg(
            count("*").alias("frame_count"),
            count_distinct("file_name").alias("file_count"),
        )
        .withColumn(
            "frame_share",
            col("frame_count")
            / F.sum("frame_count").over(Window.partitionBy("hour_start")),
        )
    )


def decode_packets(captures: DataFrame, status: Column | None = None) -> DataFrame:
    """Return one row per untagged IPv4 frame that starts a TCP or UDP packet and includes its fixed header.

    ``captures`` must have ``file_name`` and binary ``content`` columns. Unsupported files produce no packets.
    ``frame_no`` counts all records in a file, and ``length`` is the declared size, not the captured size.

    If ``status`` is given, each file also emits a sentinel frame 0 with the status as its ``length``. Its ports are -1,
    so it forms a separate flow, which exposes per-file status without a second scan of the contents.
    """
    is_tcp = col("protocol") == TCP
    header_len = col("ip_bytes") + when(
        is_tcp, 4 * shiftright("tcp_words", 4)
    ).otherwise(_UDP_BYTES)
    packets = _read_frames(captures, status).filter(col("skipped").isNull())
    if status is not None:
        sentinels = {"src_port": -1, "dst_port": -1, "protocol": UDP}
        packets = packets.withColumns(
            {
                name: expr(f"if(frame_no = 0, {v}, {name})")
                for name, v in sentinels.items()
            }
        )
    return packets.select(
        "file_name",
        col("frame_no").cast("int"),
        "ts",
        _format_ipv4("source").alias("src_ip"),
        col("src_port").cast("int"),
        _format_ipv4("destination").alias("dst_ip"),
        col("dst_port").cast("int"),
        col("protocol").cast("int"),
        col("length").cast("int"),
        header_len.cast("int").alias("header_len"),
        (col("length") - header_len).cast("int").alias("payload_len"),
        when(is_tcp, col("tcp_flags")).cast("int").alias("tcp_flags"),
        when(is_tcp, col("win")).cast("int").alias("win"),
    )
