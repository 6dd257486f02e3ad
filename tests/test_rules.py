"""Tests for window aggregations and prioritized detection rules, using minimal inputs."""

from flowwarden.operators import rules
from flowwarden.operators.normalize import filter_timed_flows
from flowwarden.operators.windows import compute_rate_measures, compute_window_measures
from flowwarden.schema import MEASURES
from flowwarden.settings import Thresholds
from tests.support import assert_same_rows, at, collect_rows, make_input_df

# (measure, default threshold, verdict) for each trigger, in descending priority order.
TRIGGERS = [
    ("heartbleed_votes", 1, (14, "Heartbleed")),
    ("infiltration_votes", 2, (13, "Infiltration")),
    ("web_sql_votes", 5, (12, "Web_Attack_SQL_Injection")),
    ("web_xss_votes", 5, (11, "Web_Attack_XSS")),
    ("web_bf_votes", 5, (10, "Web_Attack_Brute_Force")),
    ("bot_votes", 5, (9, "Bot")),
    ("unique_dst_ports", 50, (2, "PortScan")),
    ("flow_count", 200, (1, "DoS_HighRate")),
    ("pkt_count", 1000, (1, "DoS_HighRate")),
]
VERDICTS = [verdict for _, _, verdict in TRIGGERS]


def verdicts(spark, windows: list[dict], **thresholds: int) -> list[tuple]:
    evaluated_df = rules.evaluate_rules(
        make_input_df(spark, "alert_log", windows), Thresholds(**thresholds)
    )
    return collect_rows(evaluated_df, "rule_label_id", "rule_attack_name")


def test_rule_fires_at_its_threshold(spark):
    assert (
        verdicts(spark, [{measure: threshold} for measure, threshold, _ in TRIGGERS])
        == VERDICTS
    )


def test_no_rule_fires_below_threshold_or_on_nulls(spark):
    below_threshold = {measure: threshold - 1 for measure, threshold, _ in TRIGGERS}
    assert verdicts(spark, [below_threshold, {}]) == [(0, "BENIGN")] * 2


def test_higher_priority_rule_takes_precedence(spark):
    windows = [
        {measure: threshold for measure, threshold, _ in TRIGGERS[start:]}
        for start in range(len(TRIGGERS))
    ]
    assert verdicts(spark, windows) == VERDICTS


def test_thresholds_are_configurable(spark):
    assert verdicts(
        spark, [{"heartbleed_votes": 2, "bot_votes": 1}], hb_votes=3, bot_votes=1
    ) == [(9, "Bot")]


def test_windows_are_start_inclusive_and_treat_nulls_as_zero(spark):
    max_packet_counts = dict.fromkeys(["tot_fwd_pkts", "tot_bwd_pkts"], 2**31 - 1)
    flows = [
        {"timestamp": at(0), "dst_port": 443, "protocol": 17, "label": "Bot"}
        | max_packet_counts,
        {"timestamp": at(5), "dst_port": 0, "tot_bwd_pkts": 2, "label": "bot"},
        {"timestamp": at(9.999999)},
        {"timestamp": at(10), "dst_port": 22},
        {"timestamp": None},
    ]
    first_window = {"flow_count": 3, "pkt_count": 2**32, "unique_dst_ports": 2}
    first_window |= {"http_flows": 1, "udp_flows": 1, "bot_votes": 1}
    second_window = {"flow_count": 1, "unique_dst_ports": 1, "ssh_flows": 1}
    assert_same_rows(
        compute_window_measures(
            filter_timed_flows(make_input_df(spark, "labeled_flows", flows)),
            10,
            "label",
        ),
        [
            (
                at(start),
                at(start + 10),
                None,
                None,
                *(measures.get(name, 0) for name in MEASURES),
            )
            for start, measures in ((0, first_window), (10, second_window))
        ],
    )


def test_flows_are_counted_without_port_protocol_or_packet_columns(spark):
    flows_df = filter_timed_flows(
        make_input_df(spark, "labeled_flows", [{"timestamp": at(0), "tot_fwd_pkts": 5}])
    )
    minimal_df = flows_df.select("ts", "src_ip", "dst_ip", "tot_fwd_pkts", "label")
    assert collect_rows(
        compute_rate_measures(minimal_df, 10),
        "flow_count",
        "pkt_count",
        "unique_dst_ports",
    ) == [(1, 0, 1)]
    assert collect_rows(
        compute_window_measures(minimal_df, 10, "label"), "http_flows", "udp_flows"
    ) == [(0, 0)]
