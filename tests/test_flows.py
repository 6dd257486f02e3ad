"""Tests for flow assembly, using a hand-computed example and reference SQL on random packets with varied timeouts."""

import re
import statistics

import pytest

from flowwarden.operators import flows
from flowwarden.operators.flows import build_flow_records
from flowwarden.plans import sql
from flowwarden.plans.catalog import JOBS
from flowwarden.settings import Settings
from tests import awkward_tables
from tests.support import (
    ATTACKER,
    DEVICE,
    assert_same_rows,
    at,
    run_sql,
    make_input_df,
    write_tables,
)


def test_flow_features_match_hand_computed_values(spark):
    forward = {
        "src_ip": DEVICE,
        "src_port": 5000,
        "dst_ip": ATTACKER,
        "dst_port": 80,
        "win": 100,
    }
    backward = {
        "src_ip": ATTACKER,
        "src_port": 80,
        "dst_ip": DEVICE,
        "dst_port": 5000,
        "win": 200,
    }
    upload_specs = [(second, forward, 100, 24) for second in (18, 19, 20, 21, 22)]
    packet_specs = [
        (16, forward, 0, 2),
        (17, backward, 0, 18),
        *upload_specs,
        (32, backward, 0, 17),
        (152.000001, backward, 0, 4),
    ]
    packets = [
        endpoints
        | {"packet_id": -index, "ts": at(second), "protocol": 6, "tcp_flags": flags}
        | {"length": 40 + payload_len, "header_len": 40, "payload_len": payload_len}
        for index, (second, endpoints, payload_len, flags) in enumerate(packet_specs)
    ]
    first_flow, second_flow = (
        build_flow_records(make_input_df(spark, "packets", packets), 120)
        .orderBy("timestamp")
        .collect()
    )

    expected = {
        "flow_duration": 16,
        "tot_fwd_pkts": 6,
        "totlen_bwd_pkts": 80,
        "flow_byts_s": 820 / 16,
        "pkt_len_std": statistics.pstdev([40] * 3 + [140] * 5),
        "flow_iat_std": statistics.pstdev([1] * 6 + [10]),
        "fwd_iat_max": 2,
        "bwd_iat_min": 15,
        "syn_flag_cnt": 2,
        "fwd_psh_flags": 5,
        "init_bwd_win_byts": 200,
        "active_mean": 3,
        "idle_max": 10,
        "fwd_pkts_b_avg": 5,
        "fwd_blk_rate_avg": 125,
        "bwd_byts_b_avg": 0,
        "subflow_fwd_byts": 370,
    }
    assert {name: first_flow[name] for name in expected} == pytest.approx(expected)
    assert (
        first_flow.src_ip,
        second_flow.src_ip,
        second_flow.first_packet_id,
        second_flow.flow_pkts_s,
    ) == (DEVICE, ATTACKER, -8, 0)


@pytest.mark.parametrize(
    ("name", "timeout"),
    [
        ("packet_flow_records", 1),
        ("packet_flow_records", 60),
        ("packet_flow_assembly", 4000),
        ("stream_packet_flows", 5),
    ],
)
def test_flows_match_reference_sql_with_custom_timeout(spark, tmp_path, name, timeout):
    data_dir = write_tables(
        tmp_path, packets=awkward_tables.generate_tables(seed=timeout + 1)["packets"]
    )
    statement = sql.load_statement(name).replace(
        "INTERVAL 120 SECOND", f"INTERVAL {timeout} SECOND"
    )
    assert_same_rows(
        JOBS[name](spark, data_dir, Settings(flow_timeout_seconds=timeout)),
        run_sql(data_dir, statement),
    )


def test_unskewed_conversations_are_shuffled_once(spark, awkward_dir, capsys):
    JOBS["packet_flow_records"](spark, awkward_dir).explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )


def test_skew_handling_does_not_change_flow_records(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(flows, "_PACKETS_PER_TASK", 40)
    records_df = JOBS["packet_flow_records"](spark, awkward_dir)
    records_df.explain()
    assert "Union" in capsys.readouterr().out
    assert_same_rows(
        records_df, run_sql(awkward_dir, sql.load_statement("packet_flow_records"))
    )
