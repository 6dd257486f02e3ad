"""Small edge-case input tables: exact thresholds and timeouts, ties, duplicates, nulls, extremes and malformed data.

All rows are synthetic, including the corrupted text and files.
"""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from flowwarden.operators.rules import RULES
from flowwarden.schema import (
    CLASSES,
    MEASURES,
    RECORD_COLUMNS,
    STRING_COLUMNS,
    VOTE_MEASURES,
    INTEGER_COLUMNS,
)
from tests.pcap_files import build_pcap, build_frame
from tests.support import ATTACKER, BROKER, DEVICE, at

INT_MAX = 2**31 - 1
TICK = 1e-6
HOSTS = [DEVICE, BROKER, ATTACKER, "10.0.0.7", "10.0.0.10", "fe80::1%eth0"]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_HOSTS = [
    "",
    f"{ATTACKER} ",
    f" {DEVICE}",
    "10.0.0.1\n",
    'a,"b"\\',
    "010.0.0.1",
    "x" * 2700,
    "～",
    "\U0001f600",
]
EDGE_CASE_LABELS = [None, "", "bot", "Benign", "Bot "]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "30/02/2025 10:00:00",
    "8/3/2025 23:50:00",
    "2025-03-08 24:00:00",
    "2025-03-08 23:50:60",
    "2025-13-08 23:50:00",
    "2025-03-08 23:50:00.1234567",
    "2025-03-08 23:50:00\n",
    "2025-03-08 23:50:00 UTC",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for all seven tables, keyed by table name."""
    rng = Random(seed)
    return {
        "packets": _generate_packets(rng),
        "flows": _generate_flows(rng),
        "labeled_flows": _generate_labeled_flows(rng),
        "alert_log": _generate_alert_log(rng),
        "csv_files": _make_file_records(rng, _generate_csv_contents(rng)),
        "capture_files": _make_file_records(rng, _generate_capture_contents()),
        "device_settings": _generate_device_settings(),
    }


def _random_host(rng: Random) -> str | None:
    return rng.choice(HOSTS if rng.random() < 0.8 else [None, *EDGE_CASE_HOSTS])


def _generate_packets(rng: Random) -> list[dict]:
    gaps = [0, 0, TICK, 0.3, 0.9, 0.9, 1, 1, 1, 1 + TICK] * 4 + [
        5 - TICK,
        5,
        5 + TICK,
        60,
        120,
        120 + TICK,
        4000,
    ]
    ids = iter(rng.sample(range(-2000, 2000), 4000))
    packets = []
    for conversation in range(40):
        endpoints = [
            (_random_host(rng), rng.choice([0, 80, 9, 10, 65535, 80, 80, None]))
            for _ in range(2)
        ]
        if conversation % 13 == 0:
            endpoints[1] = endpoints[0]
        protocol = rng.choice([6, 6, 6, 6, 17, 17, 1, None])
        ts = (
            datetime(1969, 12, 31, 23, 59, 50)
            if conversation % 10 == 9
            else at(rng.choice([0, 118, 595]))
        )
        for _ in range(rng.choice([1, 2, 20, 90])):
            ts += timedelta(seconds=rng.choice(gaps))
            if rng.random() < 0.15:
                endpoints.reverse()
            packet = dict(
                zip(
                    ("src_ip", "src_port", "dst_ip", "dst_port"),
                    endpoints[0] + endpoints[1],
                    strict=True,
                )
            )
            packet |= {
                "packet_id": next(ids) * 4 * 10**15,
                "ts": ts if rng.random() < 0.98 else None,
                "protocol": protocol,
                "length": rng.choice(
                    [
                        40,
                        40,
                        52,
                        1500,
                        0,
                        None,
                        INT_MAX if conversation % 7 == 0 else 60,
                    ]
                ),
                "header_len": rng.choice([28, 40, 52, None]),
                "payload_len": rng.choice(
                    [1, 12, 1460, 1460, 1460, INT_MAX, 0, -1, None]
                ),
                "tcp_flags": rng.choice([None, rng.randrange(256), rng.randrange(256)]),
                "win": rng.choice([None, 0, 512, 65535]),
            }
            packets += [packet] * rng.choice([1] * 12 + [2, 5])
    probe = {"src_ip": ATTACKER, "src_port": 4444, "dst_ip": DEVICE, "protocol": 6}
    packets += [
        probe | {"packet_id": next(ids), "ts": at(30 + port / 5), "dst_port": port}
        for port in range(99)
    ]
    packets += [
        probe
        | {"packet_id": next(ids), "ts": at(70), "dst_port": 443, "payload_len": 1}
    ] * 1000
    rng.shuffle(packets)
    return packets


def _make_flow_record(rng: Random, **overrides) -> dict:
    def random_value(name: str) -> float | None:
        if name in INTEGER_COLUMNS:
            return rng.choice([None, 0, 0, 1, 6, 17, 21, 22, 80, 443, 1883, 8080, -3])
        return rng.choice([None, math.nan, 0.0, -0.0, -0.5, 1.25, 3e9, 7e-7])

    record = {
        name: random_value(name)
        for name in RECORD_COLUMNS
        if name not in STRING_COLUMNS
    }
    if rng.random() < 0.05:
        record[rng.choice(["flow_byts_s", "idle_min", "fwd_blk_rate_avg"])] = (
            rng.choice([math.inf, -math.inf])
        )
    return (
        record
        | {"src_ip": _random_host(rng), "dst_ip": _random_host(rng), "pkt_len_var": 0.1}
        | overrides
    )


def _generate_traffic(rng: Random) -> Iterator[dict]:
    """Generate background flows, plus bursts just below, at and just above the rule thresholds."""

    def make_burst(
        start: float,
        size: int,
        *,
        ports: int = 1,
        packets: int = 1,
        seconds: int = 10,
        **overrides,
    ) -> list[dict]:
        defaults = {
            "src_ip": ATTACKER,
            "dst_ip": DEVICE,
            "tot_fwd_pkts": packets,
            "tot_bwd_pkts": None,
            "label": "DDoS",
        }
        return [
            _make_flow_record(
                rng,
                timestamp=at(start + i % seconds),
                dst_port=i % ports or None,
                **defaults | overrides,
            )
            for i in range(size)
        ]

    for _ in range(250):
        seconds = rng.choice([0, 590, 600, 9600, 90_000]) + rng.choice(
            [0, 5, 10 - TICK, 10, 14.5]
        )
        yield _make_flow_record(
            rng, timestamp=at(seconds), label=rng.choice([*CLASSES, *EDGE_CASE_LABELS])
        )
    for window in range(30):
        yield from make_burst(
            20_000 + 10 * window,
            1 + window % 4,
            ports=3,
            packets=window,
            label="BENIGN",
        )
    yield from make_burst(100, 49, ports=49) + make_burst(
        110, 50, ports=50
    ) + make_burst(125, 60, ports=60)
    yield from make_burst(200, 199) + make_burst(210, 200) + make_burst(
        220, 1, packets=999
    ) + make_burst(230, 1, packets=1000)
    yield from make_burst(240, 3, packets=INT_MAX, tot_bwd_pkts=INT_MAX)
    yield from make_burst(250, 4, packets=1000) + make_burst(250, 4, packets=-1000)
    yield from make_burst(1000, 50, ports=50, seconds=50, src_ip="10.0.0.7")
    for source in [None, ATTACKER, *EDGE_CASE_HOSTS]:
        yield from make_burst(260, 1, packets=400, src_ip=source)
        yield from make_burst(9600, 1, packets=2000, src_ip=source, protocol=6)
    for index, label in enumerate(VOTE_MEASURES.values()):
        for size in (1, 2, 4, 5):
            yield from make_burst(
                2000 + 100 * index + 10 * size,
                size,
                label=label,
                dst_ip=rng.choice(HOSTS[:4]),
            )
    yield _make_flow_record(
        rng,
        timestamp=datetime(1969, 12, 31, 23, 59, 55),
        tot_fwd_pkts=5000,
        label="Bot",
    )


def _format_timestamp(rng: Random, ts: datetime) -> str:
    east_ts = ts + timedelta(hours=5.5)
    west_ts = ts - timedelta(hours=0.5)
    variants = [str(ts), f" {ts.isoformat()}Z ", f"{east_ts}+05:30", f"{west_ts}-00:30"]
    return rng.choice(
        variants if ts.microsecond else [*variants, f"{ts:%d/%m/%Y %H:%M:%S}"]
    )


def _assign_ids(rng: Random, records: list[dict], id_column: str) -> list[dict]:
    rng.shuffle(records)
    return [
        record | {id_column: 3 * index - 30} for index, record in enumerate(records)
    ]


def _generate_flows(rng: Random) -> list[dict]:
    flows = []
    for record in _generate_traffic(rng):
        delay = rng.choice([1] * 60 + [-TICK, 0, 20, 70, 600, 600 + TICK, 610, 50_000])
        arrived_at = max(record["timestamp"], at(0)) + timedelta(seconds=delay)
        flows.append(
            record
            | {
                "timestamp": _format_timestamp(rng, record["timestamp"]),
                "arrived_at": arrived_at,
            }
        )
    flows += [
        _make_flow_record(rng, timestamp=text, dst_ip=DEVICE, arrived_at=at(5))
        for text in UNPARSEABLE_TIMESTAMPS
    ]
    duplicates = [
        flow | {"arrived_at": flow["arrived_at"] + timedelta(days=rng.randrange(2))}
        for flow in flows[:60]
    ]
    return _assign_ids(rng, flows + duplicates, "flow_id")


def _generate_labeled_flows(rng: Random) -> list[dict]:
    flows = [
        *_generate_traffic(rng),
        _make_flow_record(rng, timestamp=None, label="Heartbleed"),
    ]
    return _assign_ids(rng, flows + flows[:30], "record_id")


def _generate_alert_log(rng: Random) -> list[dict]:
    chain = [f"172.16.0.{host}" for host in rng.sample(range(200), 60)]
    pairs = [(ATTACKER, DEVICE)] * 120 + [
        *zip(chain, chain[1:], strict=False),
        ("172.17.0.1", "172.17.0.1"),
    ]
    pairs += [
        (rng.choice(HOSTS + EDGE_CASE_HOSTS), rng.choice([*HOSTS, ""]))
        for _ in range(200)
    ]
    range_boundaries = [
        datetime(2025, 3, day) + timedelta(seconds=offset)
        for day in (1, 8)
        for offset in (-10, 0)
    ]
    window_starts = [*range_boundaries, *map(at, (0, 10, 320, 630, 950, 1260))]
    alerts = []
    for source, destination in pairs:
        start = rng.choice(window_starts)
        rule = rng.choice(RULES)
        alert = {
            measure: rng.choice([None, 0, 0, 0, 0, 1, 4, 5, 50, 1000])
            for measure in MEASURES
        }
        alert |= {
            "window_start": start,
            "window_end": start + timedelta(seconds=10),
            "src_ip": source,
            "dst_ip": destination,
            "rule_label_id": rule.label_id,
            "rule_attack_name": rule.name,
            "flow_count": rng.choice([1, 199, 200]),
            "inserted_at": start
            + timedelta(seconds=rng.choice([9.5, 10, 10, 14.5, 25 + TICK, 700])),
        }
        alerts.append(alert)
    return _assign_ids(rng, alerts, "id")


def _generate_csv_contents(rng: Random) -> dict[str, str | None]:
    dirty_values = [
        "",
        "2.0",
        "+7",
        "007",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "-Infinity",
        "inf",
        " 1",
        "1d",
        '"',
        "٣",
    ]
    dirty_values += [str(2**31), "9" * 20]

    def make_row(names: list[str], **overrides: str) -> str:
        defaults = {
            "src_ip": ATTACKER,
            "dst_ip": DEVICE,
            "timestamp": _format_timestamp(rng, at(rng.randrange(20))),
        }
        defaults |= {
            "tot_fwd_pkts": "90",
            "dst_port": str(rng.randrange(200)),
            "idle_std": "0.5",
        }
        normalized_names = [name.lower().replace(" ", "_") for name in names]
        dirty_fields = {
            name: rng.choice(dirty_values)
            for name in normalized_names[:20]
            if rng.random() < 0.1
        }
        return ",".join(
            (defaults | dirty_fields | overrides).get(name, str(index))
            for index, name in enumerate(normalized_names)
        )

    def make_csv(names: list[str], line_sep: str = "\n") -> str:
        return line_sep.join(
            [",".join(names), *(make_row(names) for _ in range(12)), ""]
        )

    columns = list(RECORD_COLUMNS)
    header = ",".join(columns)
    title_case_columns = [
        name.replace("cwr", "cwe").replace("_", " ").title() for name in columns
    ]
    flood_row = make_row(
        columns,
        src_ip="10.0.0.7",
        dst_ip=DEVICE,
        timestamp=str(at(60)),
        tot_fwd_pkts="1000",
    )
    return {
        "A.csv.tmp": make_csv(columns),
        "B.csv": f"n,big,huge,t,mixed,,n\n1,{2**31},{2**63},{at(0)},{at(0)}\nn,big,huge,t,mixed,,n\n-1,1,1,,2,,x,y",
        "plain.csv": make_csv(columns),
        "windows.csv": "\r\n"
        + make_csv(columns, "\r\n\r\n")
        + ",".join(flood_row.split(",")[:12])
        + "\r\n",
        "titled.csv": make_csv(title_case_columns),
        "swapped.csv": make_csv([columns[1], columns[0], *columns[2:]]),
        "short.csv": make_csv(columns[:40]),
        "no_time.csv": make_csv([name for name in columns if name != "timestamp"]),
        "both.csv": make_csv([*columns, "Src IP", "Dst Port", "dst_port", "Label"]),
        "torn.csv": f"{make_csv(columns)}{header}\n \n,,,\n{flood_row},1,2\n{flood_row}{',' * 30_000}\n{flood_row[:60]}",
        "blank_first.csv": f" \n{flood_row}\n",
        "control.csv": f"{header}\n#{flood_row}\n\0{flood_row}\n\r{flood_row}\n",
        "headless.csv": f"{flood_row}\n{flood_row}",
        "header_only.csv": header,
        "blank.csv": "\n\r\n",
        "empty.csv": "",
        "unreadable.csv": None,
        "mixed.csv.tmp": make_csv(columns),
    }


def _generate_capture_contents() -> dict[str, bytes | None]:
    client, server = (ATTACKER, 40000), (DEVICE, 80)
    valid_packets = [
        (at(2), build_frame(server, client, flags=18, tcp_options=12)),
        (at(1.5), build_frame(client, server, flags=2)),
        (at(1.5), build_frame(server, client, flags=255)),
        (at(9), build_frame(client, server, payload=1460, ip_options=8)),
        (at(9), build_frame(client, server, payload=1460, ip_options=8)),
        (at(500), build_frame(client, server)),
        (at(3), build_frame(client, server, protocol=17, payload=30, cut_at=42)),
        (at(4), build_frame(server, server, fragment=0x2000)),
        (at(4), build_frame(("255.255.255.255", 65535), ("0.0.0.0", 0), protocol=17)),
    ]
    skipped_frames = [
        build_frame(client, server, protocol=1),
        build_frame(client, server, fragment=185),
        *(
            build_frame(client, server, ether_type=ether_type)
            for ether_type in (0x0806, 0x8100, 0x86DD)
        ),
        *(build_frame(client, server, cut_at=size) for size in (0, 13, 33, 53)),
        build_frame(client, server, protocol=17, cut_at=41),
        build_frame(client, server, ip_options=40, cut_at=93),
    ]
    skipped_packets = [(at(1), frame) for frame in skipped_frames]
    return {
        "plain.pcap": build_pcap(*valid_packets),
        "mixed.pcap": build_pcap(*skipped_packets, *valid_packets, *skipped_packets),
        "big.pcap.pcap": build_pcap(*valid_packets, byte_order=">"),
        "with space é%20.pcap": build_pcap(*valid_packets[:2]),
        "empty.pcap": build_pcap(*valid_packets)[:-1],
        "unreadable.pcap": build_pcap(*valid_packets[:1]) + bytes(15),
        "header_only.pcap": build_pcap(),
        "noise.pcap": build_pcap(*skipped_packets),
        "other_link.pcap": build_pcap(*valid_packets, link=113),
        "short_header.pcap": build_pcap()[:23],
        "garbage.pcap": b"not a capture, though long enough for one",
        "no_bytes.pcap": b"",
        "lost.pcap": None,
        "open.pcap.tmp": build_pcap(*valid_packets),
        "upper.PCAP": build_pcap(*valid_packets),
    }


def _make_file_records(rng: Random, contents: dict) -> list[dict]:
    return [
        {
            "file_name": name,
            "modified_at": at(10 * rng.randrange(5)),
            "content": content,
        }
        for name, content in contents.items()
    ]


def _generate_device_settings() -> list[dict]:
    return [
        {"device_ip": DEVICE, "broker_ip": BROKER},
        {"device_ip": BROKER, "broker_ip": BROKER, "web_votes": 2, "dos_pkts": 100},
        {"device_ip": ATTACKER, "broker_ip": "", "bot_votes": 0, "hb_votes": 3},
        {
            "device_ip": "10.0.0.7",
            "broker_ip": DEVICE,
            "portscan_ports": 2,
            "dos_flows": -1,
            "infl_votes": 1,
        },
        {"device_ip": "", "broker_ip": None},
        {"device_ip": "10.9.9.9", "broker_ip": "10.9.9.8"},
    ]
