"""Tests for capture decoding, conversion and retention, using a frame-by-frame reference decoder."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from flowwarden import conversion
from flowwarden.plans.captures import (
    capture_decode_packets,
    capture_frame_audit,
    convert_all_captures,
    convert_latest_capture,
)
from flowwarden.plans.replays import stream_capture_conversion
from flowwarden.schema import RECORD_COLUMNS
from flowwarden.settings import Settings
from flowwarden.sources import ring
from flowwarden.sources.batch_log import BatchId
from flowwarden.sources.folders import read_folder, write_named_files
from flowwarden.sources.pcap import decode_packets, count_frame_outcomes
from flowwarden.sources.ring import CaptureRingBuffer
from tests import pcap_files
from tests.interruptions import run_with_restart
from tests.support import (
    ATTACKER,
    BROKER,
    DEVICE,
    assert_same_rows,
    at,
    read_records,
    collect_rows,
    make_input_df,
)

PROBE_FRAME = pcap_files.build_frame((ATTACKER, 1), (DEVICE, 2))


def read_completed_captures(data_dir: str) -> dict[str, dict]:
    """Return the completed captures, keyed by output CSV file name."""
    files = (
        file
        for file in read_records(data_dir, "capture_files")
        if file["file_name"].endswith(".pcap")
    )
    return {file["file_name"].removesuffix(".pcap") + ".csv": file for file in files}


def expected_flows(content: bytes | None) -> list[tuple]:
    flows = []
    for flow_packets in pcap_files.parse_conversations(content):
        first_packet, fwd_lengths, bwd_lengths = flow_packets[0], [], []
        for packet in flow_packets:
            is_forward = all(
                packet[name] == first_packet[name] for name in ("src_ip", "src_port")
            )
            (fwd_lengths if is_forward else bwd_lengths).append(packet["length"])
        flow_key = (
            first_packet[name]
            for name in ("src_ip", "src_port", "dst_ip", "dst_port", "protocol", "ts")
        )
        duration = (flow_packets[-1]["ts"] - first_packet["ts"]).total_seconds()
        flows.append(
            (
                *flow_key,
                duration,
                len(fwd_lengths),
                len(bwd_lengths),
                sum(fwd_lengths),
                sum(bwd_lengths),
            )
        )
    return flows


def read_output_flows(path: Path) -> list[tuple]:
    parsers = {
        "src_ip": str,
        "src_port": int,
        "dst_ip": str,
        "dst_port": int,
        "protocol": int,
    }
    parsers |= {"timestamp": datetime.fromisoformat, "flow_duration": float}
    parsers |= {name: int for name in RECORD_COLUMNS if name.startswith("tot")}
    records = list(csv.DictReader(path.read_text().splitlines()))
    assert all(
        tuple(record) == RECORD_COLUMNS and all(record.values()) for record in records
    )
    return [
        tuple(parse(record[name]) for name, parse in parsers.items())
        for record in records
    ]


def expected_status(content: bytes | None) -> str:
    if not pcap_files.detect_byte_order(content):
        return "failed"
    return "ok" if expected_flows(content) else "empty"


def test_decoded_packets_match_reference_decoder(spark, data_dir):
    expected = [
        (file["file_name"], *packet.values())
        for file in read_records(data_dir, "capture_files")
        for packet in pcap_files.decode(file["content"])
    ]
    assert_same_rows(capture_decode_packets(spark, data_dir), expected)


def test_audit_decoded_counts_match_reference_decoder(spark, sample_dir):
    files = read_records(sample_dir, "capture_files")
    packets = (
        packet for file in files for packet in pcap_files.decode(file["content"])
    )
    hourly_counts = Counter(
        packet["ts"].replace(minute=0, second=0, microsecond=0) for packet in packets
    )
    decoded_df = capture_frame_audit(spark, sample_dir).filter("outcome = 'decoded'")
    assert_same_rows(
        collect_rows(decoded_df, "hour_start", "frame_count"), hourly_counts.items()
    )


def test_audit_reports_reason_for_each_skipped_frame(spark):
    endpoints = (ATTACKER, 1), (DEVICE, 2)
    frames_by_outcome = {
        "decoded": [PROBE_FRAME],
        "vlan": [pcap_files.build_frame(*endpoints, ether_type=0x8100)],
        "ipv6": [pcap_files.build_frame(*endpoints, ether_type=0x86DD)],
        "not_ip": [pcap_files.build_frame(*endpoints, ether_type=0x0806)],
        "malformed": [
            PROBE_FRAME[:14] + first_byte + PROBE_FRAME[15:]
            for first_byte in (b"\x44", b"\x65")
        ],
        "other_protocol": [pcap_files.build_frame(*endpoints, protocol=1)],
        "later_fragment": [pcap_files.build_frame(*endpoints, fragment=1)],
        "cut_short": [PROBE_FRAME[:13], PROBE_FRAME[:33], PROBE_FRAME[:53]],
    }
    content = pcap_files.build_pcap(
        *((at(600), frame) for frames in frames_by_outcome.values() for frame in frames)
    )
    files_df = make_input_df(
        spark,
        "capture_files",
        [{"file_name": name, "content": content} for name in "ab"],
    )
    expected = [
        (at(600), outcome, 2 * len(frames), 2, len(frames) / 11)
        for outcome, frames in frames_by_outcome.items()
    ]
    assert_same_rows(count_frame_outcomes(files_df), expected)


def test_frame_numbers_are_contiguous_in_large_capture(spark):
    content = pcap_files.build_pcap(*[(at(0), PROBE_FRAME)] * 70_000)
    files_df = make_input_df(
        spark, "capture_files", [{"file_name": "long.pcap", "content": content}]
    )
    assert collect_rows(
        decode_packets(files_df).selectExpr("count(DISTINCT frame_no)", "max(frame_no)")
    ) == [(70_000, 70_000)]


def test_convert_all_writes_csv_only_for_captures_with_flows(spark, data_dir, tmp_path):
    report_df = convert_all_captures(
        spark, data_dir, Settings(output_dir=str(tmp_path))
    )
    expected = []
    output_flows = {
        path.name: read_output_flows(path) for path in (tmp_path / "csv").iterdir()
    }
    for csv_name, file in read_completed_captures(data_dir).items():
        content = file["content"]
        flows = expected_flows(content)
        lengths = [packet["length"] for packet in pcap_files.decode(content)]
        totals = len(flows), len(lengths), sum(lengths)
        expected.append(
            (
                file["file_name"],
                expected_status(content),
                csv_name if flows else None,
                *totals,
            )
        )
        if flows:
            assert_same_rows(output_flows.pop(csv_name), flows)
    assert_same_rows(report_df, expected)
    assert not output_flows


def test_stream_converts_pending_captures_and_skips_converted_ones(
    spark, data_dir, tmp_path
):
    completed_csvs = {
        file["file_name"]
        for file in read_records(data_dir, "csv_files")
        if file["content"]
    }
    expected = {}
    for csv_name, file in read_completed_captures(data_dir).items():
        converted = expected_status(file["content"]), len(
            expected_flows(file["content"])
        )
        expected[csv_name] = file["file_name"], *(
            ("skipped", 0) if csv_name in completed_csvs else converted
        )
    ledger = run_with_restart(
        lambda: stream_capture_conversion(
            spark, data_dir, Settings(output_dir=str(tmp_path))
        )
    )
    assert_same_rows(ledger, expected.values())
    converted = {name for name, (_, outcome, _) in expected.items() if outcome == "ok"}
    assert {path.name for path in (tmp_path / "csv").iterdir()} == converted


def test_convert_latest_is_idempotent(spark, sample_dir, tmp_path):
    csv_name, latest_capture = max(
        sorted(read_completed_captures(sample_dir).items()),
        key=lambda item: item[1]["modified_at"],
    )
    settings = Settings(output_dir=str(tmp_path))
    output_path = tmp_path / "csv" / csv_name
    flows = expected_flows(latest_capture["content"])
    expected = [(latest_capture["file_name"], *flow) for flow in flows]
    assert_same_rows(convert_latest_capture(spark, sample_dir, settings), expected)
    assert_same_rows(read_output_flows(output_path), flows)

    original_mtime = output_path.stat().st_mtime_ns
    assert convert_latest_capture(spark, sample_dir, settings).isEmpty()
    assert output_path.stat().st_mtime_ns == original_mtime


def test_convert_latest_does_not_fall_back_when_capture_is_unreadable(
    spark, tmp_path, caplog
):
    files = [
        {
            "file_name": "a.pcap",
            "modified_at": at(0),
            "content": pcap_files.build_pcap((at(0), PROBE_FRAME)),
        },
        {"file_name": "b.pcap", "modified_at": at(10), "content": None},
        {
            "file_name": "c.pcap",
            "modified_at": at(10),
            "content": pcap_files.build_pcap((at(0), PROBE_FRAME)),
        },
    ]
    assert conversion.convert_latest(
        make_input_df(spark, "capture_files", files), str(tmp_path)
    ).isEmpty()
    assert "b.pcap is unreadable" in caplog.text
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("keep_finished", "done"), [(True, "before"), (False, "h\nnew\n")]
)
def test_write_named_files_escapes_names_and_orders_lines(
    spark, tmp_path, keep_finished, done
):
    (tmp_path / "done").write_text("before")
    (tmp_path / "empty").touch()
    lines = [
        ("done", 1, "new"),
        ("empty", 2, "b"),
        ("empty", 1, "a"),
        ("up/../../out", 1, "x"),
    ]
    lines = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    write_named_files(lines, str(tmp_path), "h", keep_finished=keep_finished)
    expected = {"done": done, "empty": "h\na\nb\n", "up%2F..%2F..%2Fout": "h\nx\n"}
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == expected


def test_read_folder_includes_empty_files_and_preserves_names(spark, tmp_path):
    folder = tmp_path / "a b"
    folder.mkdir()
    (folder / "é %20.pcap").write_bytes(b"xy")
    (folder / "empty.pcap").touch()
    listing = collect_rows(
        read_folder(spark, str(folder)), "file_name", "byte_count", "content"
    )
    assert_same_rows(listing, [("é %20.pcap", 2, b"xy"), ("empty.pcap", 0, b"")])


def packets(spark, *seconds: int, **overrides):
    packet = {"protocol": 17, "dst_ip": DEVICE} | overrides
    return make_input_df(
        spark,
        "packets",
        [packet | {"packet_id": second, "ts": at(second)} for second in seconds],
    )


def read_packet_ids(spark, ring_dir: Path) -> list[int]:
    return sorted(
        packet_id
        for (packet_id,) in collect_rows(
            spark.read.parquet(f"{ring_dir}/slot=*"), "packet_id"
        )
    )


def test_ring_buffer_retains_only_latest_chunks(spark, tmp_path):
    def open_buffer() -> CaptureRingBuffer:
        return CaptureRingBuffer(
            spark,
            str(tmp_path),
            Settings(broker_ip=None, chunk_seconds=30, chunks_kept=2),
        )

    (tmp_path / "unrelated").write_text("mine")
    open_buffer().add(packets(spark, 0, 31, 59, 200), BatchId("job", 0))
    assert_same_rows(
        collect_rows(open_buffer().read(), "chunk_start", "packet_id"),
        [(at(30), 31), (at(30), 59), (at(180), 200)],
    )
    excluded_df = packets(spark, 400, dst_ip=BROKER).union(
        packets(spark, 500, protocol=1)
    )
    for _ in range(2):
        open_buffer().add(
            packets(spark, 1, 209, 300).union(excluded_df), BatchId("job", 1)
        )
    assert_same_rows(
        collect_rows(open_buffer().read(), "packet_id"), [(200,), (209,), (300,)]
    )
    assert read_packet_ids(spark, tmp_path) == [200, 209, 300]
    assert {path.name for path in tmp_path.iterdir()} == {
        "slot=0",
        "slot=1",
        "_ring.json",
        "unrelated",
    }
    assert (tmp_path / "unrelated").read_text() == "mine"


def test_refill_removes_chunks_from_previous_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ring, "_PACKETS_PER_FILE", 2)
    for seconds, chunks_kept in (([0, 10, 20, 21, 21, 21, 21], 3), ([30, 40], 1)):
        CaptureRingBuffer(
            spark, str(tmp_path), Settings(chunks_kept=chunks_kept)
        ).refill(packets(spark, *seconds))
    assert read_packet_ids(spark, tmp_path) == [40]


def test_ring_buffer_recovers_from_interrupted_write(spark, tmp_path, monkeypatch):
    def simulate_crash(*_) -> None:
        raise OSError("lost power")

    CaptureRingBuffer(spark, str(tmp_path), Settings()).add(
        packets(spark, 0), BatchId("job", 0)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr(ring, "arrow_uri", simulate_crash)
        CaptureRingBuffer(spark, str(tmp_path), Settings()).add(
            packets(spark, 1, 10), BatchId("job", 1)
        )
    CaptureRingBuffer(spark, str(tmp_path), Settings()).add(
        packets(spark, 1, 10), BatchId("job", 1)
    )
    assert read_packet_ids(spark, tmp_path) == [0, 1, 10]


def test_conversion_reads_each_capture_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    contents = {
        "a.pcap": pcap_files.build_pcap((at(0), PROBE_FRAME)),
        "b.pcap": pcap_files.build_pcap(),
        "c.pcap": None,
    }
    files_df = make_input_df(
        spark,
        "capture_files",
        [{"file_name": name, "content": data} for name, data in contents.items()],
    )
    report_df = conversion.convert(
        files_df.mapInArrow(count_reads, files_df.schema),
        str(tmp_path),
        keep_finished=False,
    )
    assert_same_rows(
        collect_rows(report_df, "outcome"), [("ok",), ("empty",), ("failed",)]
    )
    assert read_count.value == 3
