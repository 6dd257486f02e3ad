"""Pcap file builders and a frame-by-frame reference decoder for testing the production decoder. All traffic is synthetic."""

import socket
import struct
from collections.abc import Iterator
from datetime import datetime, timedelta

EPOCH = datetime(1970, 1, 1)


def build_frame(
    source: tuple[str, int],
    destination: tuple[str, int],
    *,
    protocol: int = 6,
    payload: int = 0,
    flags: int = 16,
    ip_options: int = 0,
    tcp_options: int = 0,
    fragment: int = 0,
    ether_type: int = 0x0800,
    cut_at: int = 96,
) -> bytes:
    """Build an Ethernet frame containing an IPv4 packet, truncated to ``cut_at`` bytes."""
    ports = struct.pack(">HH", source[1], destination[1])
    if protocol == 6:
        transport_header = (
            ports
            + struct.pack(">8xBBH4x", (20 + tcp_options) // 4 << 4, flags, 64240)
            + bytes(tcp_options)
        )
    else:
        transport_header = ports + struct.pack(">H2x", 8 + payload)
    total_length = 20 + ip_options + len(transport_header) + payload
    ip_header = struct.pack(
        ">BxH2xHxB2x", 0x40 | (20 + ip_options) // 4, total_length, fragment, protocol
    )
    addresses = socket.inet_aton(source[0]) + socket.inet_aton(destination[0])
    ethernet_header = struct.pack(">12xH", ether_type)
    return (
        ethernet_header
        + ip_header
        + addresses
        + bytes(ip_options)
        + transport_header
        + bytes(payload)
    )[:cut_at]


def build_pcap(
    *records: tuple[datetime, bytes], byte_order: str = "<", link: int = 1
) -> bytes:
    """Build a classic pcap file from ``(timestamp, frame)`` records."""
    global_header = struct.pack(f"{byte_order}IHH8xII", 0xA1B2C3D4, 2, 4, 96, link)
    packed_records = (
        struct.pack(
            f"{byte_order}IIII",
            (ts - EPOCH) // timedelta(seconds=1),
            ts.microsecond,
            len(frame),
            1500,
        )
        + frame
        for ts, frame in records
    )
    return global_header + b"".join(packed_records)


def detect_byte_order(content: bytes | None) -> str | None:
    """Return the byte order of a classic Ethernet pcap file, or ``None`` for any other file."""
    for byte_order in "<>":
        if len(content or b"") >= 24 and struct.unpack_from(
            f"{byte_order}I16xI", content
        ) == (0xA1B2C3D4, 1):
            return byte_order
    return None


def _parse_packet(frame: bytes) -> dict | None:
    if len(frame) < 34 or frame[12:14] != b"\x08\x00" or frame[14] >> 4 != 4:
        return None
    ip_header_len = 4 * (frame[14] & 15)
    protocol = frame[23]
    total_length, fragment = struct.unpack_from(">H2xH", frame, 16)
    transport = frame[14 + ip_header_len :]
    is_tcp = protocol == 6
    if (
        ip_header_len < 20
        or protocol not in (6, 17)
        or fragment & 0x1FFF
        or len(transport) < (20 if is_tcp else 8)
    ):
        return None
    header_len = ip_header_len + (4 * (transport[12] >> 4) if is_tcp else 8)
    return {
        "src_ip": socket.inet_ntoa(frame[26:30]),
        "src_port": int.from_bytes(transport[0:2]),
        "dst_ip": socket.inet_ntoa(frame[30:34]),
        "dst_port": int.from_bytes(transport[2:4]),
        "protocol": protocol,
        "length": total_length,
        "header_len": header_len,
        "payload_len": total_length - header_len,
        "tcp_flags": transport[13] if is_tcp else None,
        "win": int.from_bytes(transport[14:16]) if is_tcp else None,
    }


def decode(content: bytes | None) -> Iterator[dict]:
    """Yield the TCP and UDP packets in a pcap file."""
    byte_order = detect_byte_order(content)
    offset = 24
    frame_no = 0
    while byte_order and offset + 16 <= len(content):
        seconds, micros, captured_len = struct.unpack_from(
            f"{byte_order}III", content, offset
        )
        offset = offset + 16 + captured_len
        frame_no = frame_no + 1
        if offset <= len(content) and (
            packet := _parse_packet(content[offset - captured_len : offset])
        ):
            yield {
                "frame_no": frame_no,
                "ts": EPOCH + timedelta(seconds=seconds, microseconds=micros),
                **packet,
            }


def parse_conversations(content: bytes | None) -> list[list[dict]]:
    """Group a pcap file's packets into bidirectional conversations, each sorted by timestamp."""
    conversations = {}
    for packet in sorted(decode(content), key=lambda packet: packet["ts"]):
        endpoints = frozenset(
            [
                (packet["src_ip"], packet["src_port"]),
                (packet["dst_ip"], packet["dst_port"]),
            ]
        )
        conversations.setdefault((packet["protocol"], endpoints), []).append(packet)
    return list(conversations.values())
