"""Boundary tests for reports, with hand-computed expected rows. ``at(600)`` is midnight."""

from datetime import date

import pytest

from flowwarden.operators.windows import compute_window_measures
from flowwarden.plans.catalog import JOBS
from flowwarden.schema import BENIGN
from tests.support import (
    ATTACKER,
    BROKER,
    DEVICE,
    assert_same_rows,
    at,
    collect_rows,
    write_tables,
)

HOST_PAIR = {"src_ip": ATTACKER, "dst_ip": DEVICE}


@pytest.fixture
def report(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_alert(
    alert_id: int,
    start: int,
    attack_name: str = "Bot",
    flows: int = 1,
    stored: float = 0,
    **overrides
) -> dict:
    timestamps = {
        "window_start": at(start),
        "window_end": at(start + 10),
        "inserted_at": at(stored),
    }
    return (
        HOST_PAIR
        | timestamps
        | {"id": alert_id, "rule_attack_name": attack_name, "flow_count": flows}
        | overrides
    )


def make_flow(second: float, **overrides) -> dict:
    return (
        HOST_PAIR | {"timestamp": str(at(second)), "arrived_at": at(second)} | overrides
    )


def make_labeled_flow(second: float, label: str | None, **overrides) -> dict:
    return HOST_PAIR | {"timestamp": at(second), "label": label} | overrides


def test_incidents_split_on_gaps_over_300_seconds(report):
    alerts = [
        make_alert(1, 300, flows=9),
        make_alert(2, 300, flows=2, pkt_count=5),
        make_alert(3, 610, flows=3),
        make_alert(4, 930),
    ]
    assert_same_rows(
        report(
            "alert_incidents", alert_log=[*alerts, make_alert(5, 700, "PortScan")]
        ).drop(*HOST_PAIR),
        [
            ("Bot", at(300), at(620), 2, 5, 5, 3),
            ("Bot", at(930), at(940), 1, 1, 0, 1),
            ("PortScan", at(700), at(710), 1, 1, 0, 1),
        ],
    )


def test_escalation_compares_with_previous_alert(report):
    alerts = [
        make_alert(1, 0),
        make_alert(2, 0, flows=5, stored=3),
        make_alert(4, 0, "PortScan", 7, 4.5),
        make_alert(9, 0, "Bot", 6, 4),
    ]
    assert_same_rows(
        report(
            "alert_escalations", alert_log=[*alerts, make_alert(3, 10, "Heartbleed")]
        ).drop("window_start", *HOST_PAIR),
        [(4, "PortScan", 2, "Bot", 2, 1.5), (9, "Bot", 4, "PortScan", -1, -0.5)],
    )


def test_latency_percentiles_use_nearest_rank(report):
    alerts = [
        make_alert(alert_id, 10 * alert_id, stored=11 * alert_id + 10)
        for alert_id in range(1, 22)
    ]
    alerts += [make_alert(50, 10, stored=9999), make_alert(51, 600, stored=609.5)]
    expected = [
        (date(2025, 3, 8), 21, 22, 1, 11.0, 20.0, 21.0),
        (date(2025, 3, 9), 1, 1, 0, -0.5, -0.5, -0.5),
    ]
    assert_same_rows(report("alert_latency_report", alert_log=alerts), expected)


def test_flows_are_tagged_at_or_after_alert_insert_time(report):
    alerts = [
        make_alert(1, 0, stored=5),
        make_alert(2, 0, stored=5),
        make_alert(3, 0, stored=4.5),
        make_alert(4, 0, stored=9),
    ]
    flows = [
        make_flow(4, flow_id=1),
        make_flow(5, flow_id=2),
        make_flow(9, flow_id=3, dst_ip=None),
        make_flow(9, flow_id=4, src_ip=None),
    ]
    tagged_df = report("flows_after_alert", alert_log=alerts, flows=flows)
    assert_same_rows(
        collect_rows(tagged_df, "flow_id", "alert_id", "same_target"),
        [(2, 2, True), (3, 4, False)],
    )


def test_slow_scan_requires_50_ports_per_hour_and_fewer_per_window(report):
    def make_scan(src_ip: str, last_second: int, ports: int = 50) -> list[dict]:
        return [
            make_flow(0, src_ip=src_ip, dst_port=port) for port in range(1, ports)
        ] + [make_flow(last_second, src_ip=src_ip)]

    flows = [
        *make_scan("slow", 599),
        *make_scan("fast", 9),
        *make_scan("next hour", 600),
        *make_scan("few", 10, ports=49),
    ]
    assert collect_rows(report("slow_port_scans", flows=flows)) == [
        (at(minutes=-50), "slow", DEVICE, 50, 49, 2, 50)
    ]


def test_distributed_flood_requires_total_but_no_single_source_to_reach_threshold(
    report,
):
    def make_flood(second: int, *packet_counts: int) -> list[dict]:
        return [
            make_flow(second, src_ip=src_ip, tot_bwd_pkts=count)
            for src_ip, count in zip("bB", packet_counts, strict=True)
        ]

    flows = [*make_flood(0, 999, 1), *make_flood(10, 998, 1), *make_flood(20, 1000, 1)]
    assert collect_rows(report("distributed_flood_windows", flows=flows)) == [
        (at(0), at(10), DEVICE, 2, 1000, 2, "B", 1)
    ]


def test_flow_is_late_only_when_allowed_delay_is_exceeded(report):
    flows = [
        make_flow(0, tot_fwd_pkts=999, arrived_at=at(-5)),
        make_flow(9, tot_fwd_pkts=1, arrived_at=at(40)),
    ]
    flows.append(make_flow(1, arrived_at=at(70.000001)))
    expected = [(10, 3, 2, 1, 1, 1), (30, 3, 1, 1, 1, 0), (60, 3, 1, 1, 1, 0)]
    expected += [(delay, 3, 0, 0, 1, 0) for delay in (600, 3600, 21600)]
    assert_same_rows(report("flow_lateness_report", flows=flows), expected)


def test_packet_is_counted_once_per_device_sharing_its_broker(report):
    devices = [
        {"device_ip": ip, "broker_ip": broker}
        for ip, broker in ((DEVICE, BROKER), ("b", BROKER), ("c", ""))
    ]
    packets = [
        {
            "src_ip": DEVICE,
            "dst_ip": BROKER,
            "protocol": 6,
            "length": 10,
            "ts": at(9.999999),
        },
        {"src_ip": None, "dst_ip": DEVICE, "protocol": 17, "ts": at(10)},
        {"src_ip": BROKER, "dst_ip": "", "protocol": 17, "length": 5},
        {"src_ip": "c", "dst_ip": DEVICE, "protocol": 1, "length": 99, "ts": at(50)},
    ]
    assert_same_rows(
        report("fleet_capture_filter", device_settings=devices, packets=packets),
        [(DEVICE, 3, 1, 2, 15, 2), ("b", 2, 1, 1, 15, 1), ("c", 0, 0, 0, 0, 0)],
    )


def test_drift_counts_only_values_strictly_outside_training_range(report):
    training_flows = [
        make_labeled_flow(0, BENIGN, idle_max=value) for value in (0.0, 2.0, 4.0)
    ] + [make_labeled_flow(0, "bot", idle_max=99.0)]
    live_flows = [
        make_flow(0, idle_max=value) for value in (None, 4.0, 13.0, -1.0, float("inf"))
    ]
    drift_df = report(
        "feature_drift", labeled_flows=training_flows, flows=live_flows
    ).filter("feature_name IN ('idle_max', 'idle_min')")
    assert_same_rows(
        drift_df,
        [
            ("idle_max", 2.0, 4.0, 1 / 3, 0.25, 1.0, 2),
            ("idle_min", 0.0, 0.0, 1.0, 1.0, None, 0),
        ],
    )


def test_sweep_rounds_thresholds_up_and_varies_one_at_a_time(report):
    flows = (
        [make_labeled_flow(0, "Bot")] * 3
        + [make_labeled_flow(10, "Bot")] * 10
        + [make_labeled_flow(20, BENIGN, tot_fwd_pkts=1000)]
    )
    sweep_df = report("rule_threshold_sweep", labeled_flows=flows).filter(
        "setting_name = 'bot_votes'"
    )
    expected = [
        (50, 3, 3, 1, 0),
        (100, 5, 2, 1, 1),
        (200, 10, 2, 1, 1),
        (400, 20, 1, 1, 2),
    ]
    assert_same_rows(sweep_df.drop("setting_name"), expected)


def test_detection_time_is_first_attack_flow_after_rule_fires(report):
    flows = [
        make_labeled_flow(second, "Bot")
        for second in (8, 9, 11, 12.5, 12.5, 13, 313, 613.5)
    ]
    flows.append(make_labeled_flow(12, None, tot_fwd_pkts=1000))
    assert_same_rows(
        report("attack_detection_delay", labeled_flows=flows).drop(*HOST_PAIR, "label"),
        [
            (at(8), at(313), 7, at(12.5), "DoS_HighRate", 4.5, 5),
            (at(613.5), at(613.5), 1, None, None, None, None),
        ],
    )


def test_window_measures_cast_strings_and_treat_malformed_values_as_zero(spark):
    # These values are intentionally malformed.
    raw_rows = [("80.0", "17.0", "2.0", "1e1"), ("http", "udp", "many", "")]
    flows_df = spark.createDataFrame(
        [(at(0), ATTACKER, DEVICE, BENIGN, *row) for row in raw_rows],
        "ts timestamp_ntz, src_ip string, dst_ip string, label string, "
        "dst_port string, protocol string, tot_fwd_pkts string, tot_bwd_pkts string",
    )
    measures_df = compute_window_measures(flows_df, 10, "label")
    assert collect_rows(
        measures_df, "pkt_count", "unique_dst_ports", "http_flows", "udp_flows"
    ) == [(12, 2, 1, 1)]
