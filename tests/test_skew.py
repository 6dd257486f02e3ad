"""Tests that skew-resistant operators match their standard equivalents and that query plans do not regress."""

import re
from functools import partial
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from flowwarden.operators import components, skew
from flowwarden.operators.conversations import CONVERSATION_KEY, with_conversation_key
from flowwarden.operators.exposure import trace_exposure, expand_frontier
from flowwarden.operators.flow_features import ALL_FEATURES
from flowwarden.operators.flows import build_flow_records
from flowwarden.operators.skew import with_row_number, salted_join, with_previous_value
from flowwarden.operators.slices import summarise_slices
from flowwarden.plans import sql
from flowwarden.plans.catalog import JOBS
from flowwarden.sources.tables import read_table
from tests.support import (
    ATTACKER,
    DEVICE,
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    make_input_df,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key on half of the rows and long runs of null values."""
    return spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 20 WHEN id % 5 > 0 THEN id % 41 END AS key",
        "if(id % 700 < 90, -id, NULL) AS value",
    )


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_row_number_matches_window_function(skewed, keys):
    window = Window.partitionBy(lit(0), *keys)
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(desc("id"))), count("*").over(window)
    )
    assert_same_rows(
        with_row_number(
            skewed, keys, [desc("id")], "place", count_as="size", ranges=16
        ),
        expected_df,
    )


def test_previous_value_propagates_across_range_partitions(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*", last("value", ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(
        with_previous_value(skewed, ["key"], ["id"], "value", "previous", ranges=16),
        expected_df,
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    hot_key_df = session.range(3000).withColumn("key", expr("id div 3000"))
    joined_df = salted_join(
        hot_key_df,
        hot_key_df.groupBy("key").count(),
        ["key"],
        size="count",
        spread_by="id",
        rows_per_salt=30,
    )
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 1500
    )


def test_salted_join_matches_unsalted_join(skewed):
    key_counts_df = skewed.groupBy("key").count()
    joined_df = salted_join(
        skewed, key_counts_df, ["key"], size="count", spread_by="id", rows_per_salt=30
    )
    assert_same_rows(joined_df, skewed.join(key_counts_df, "key"))


@pytest.mark.parametrize(
    "name",
    ["fleet_rule_alerts", "fleet_capture_filter", "detection_funnel", "alert_rejudge"],
)
def test_job_matches_sql_when_fleet_exceeds_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "salted_join", partial(salted_join, rows_per_salt=10))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        JOBS[name](session, awkward_dir), run_sql(awkward_dir, sql.load_statement(name))
    )


def test_high_volume_conversation_is_aggregated_into_slices(spark):
    packet = {
        "packet_id": 0,
        "ts": at(0),
        "src_ip": ATTACKER,
        "src_port": 1,
        "dst_ip": DEVICE,
        "dst_port": 2,
    }
    packets_df = (
        make_input_df(spark, "packets", [packet | {"protocol": 6, "payload_len": 1}])
        .withColumn("packet_id", explode(sequence(lit(0), lit(59_999))))
        .withColumn("ts", expr("ts + packet_id * INTERVAL '0.001' SECOND"))
    )
    slices_df = summarise_slices(
        with_conversation_key(packets_df), CONVERSATION_KEY, ALL_FEATURES, 120
    )
    assert collect_rows(slices_df, "packets", "bulk_packets") == [(5000, 5000)] * 12


def find_component_roots(edges: list[tuple[str, str]]) -> dict[str, str]:
    component_by_host = {host: {host} for edge in edges for host in edge}
    for src, dst in edges:
        merged = component_by_host[src] | component_by_host[dst]
        component_by_host |= dict.fromkeys(merged, merged)
    return {
        host: min(component)
        for host, component in component_by_host.items()
        if host != min(component)
    }


@pytest.mark.parametrize("with_shortcuts", [True, False])
def test_connected_components_handles_chains_hubs_and_random_edges(
    spark, monkeypatch, with_shortcuts
):
    if not with_shortcuts:
        monkeypatch.setattr(
            components, "_shortcut", lambda edges_df: edges_df.distinct()
        )
    rng = Random(2)
    hosts = [
        f"{rng.choice('a～😀')}{number}" for number in rng.sample(range(10_000), 900)
    ]
    edges = [
        *zip(hosts[:100], hosts[1:101], strict=True),
        *((host, hosts[200]) for host in hosts[200:500]),
    ]
    edges += [tuple(rng.choices(hosts[500:], k=2)) for _ in range(250)]
    rng.shuffle(edges)
    components_df = components.connected_components(
        spark.createDataFrame(edges, "src_ip string, dst_ip string")
    )
    assert_same_rows(components_df, find_component_roots(edges).items())


@pytest.mark.parametrize(("length", "partitions"), [(3000, 3), (8, 8)])
def test_exposure_propagates_only_forward_in_time(spark, length, partitions):
    chain_df = spark.range(length, numPartitions=partitions).selectExpr(
        "id AS flow_id",
        "string(id) AS src_ip",
        "string(id + 1) AS dst_ip",
        f"TIMESTAMP_NTZ '{at(0)}' + if(id = {length - 2}, 0, id div 2) * INTERVAL 1 SECOND AS ts",
    )
    alerts_df = make_input_df(
        spark,
        "alert_log",
        [{"dst_ip": "0", "window_start": at(0), "rule_attack_name": "Infiltration"}],
    )
    expected = [
        ("0", at(0), True),
        *((str(host + 1), at(host // 2), False) for host in range(length - 2)),
    ]
    assert_same_rows(trace_exposure(alerts_df, chain_df), expected)


def test_expand_frontier_filters_contacts_with_inner_join(spark, explain):
    contacts = [("a", "early", 4), ("a", "b", 5), ("c", "d", 9)]
    reached_df = expand_frontier(
        spark.createDataFrame(contacts, "host_ip string, dst_ip string, micros long"),
        spark.createDataFrame([("a", 5)], "host_ip string, since long"),
    )
    assert "Inner" in explain(reached_df)
    assert "Arrow" not in explain(reached_df)
    assert collect_rows(reached_df) == [("b", 5)]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("alerts_by_attack", "EqualTo(rule_attack_name,PortScan)"),
        ("alerts_for_host_pair", f"EqualTo(src_ip,{ATTACKER})"),
        ("alerts_in_time_range", "GreaterThanOrEqual(window_start,2025-03-01"),
        ("victim_feature_vectors", f"EqualTo(dst_ip,{DEVICE})"),
    ],
)
def test_predicate_is_pushed_down_to_scan(spark, empty_dir, explain, name, pushed):
    assert pushed in explain(JOBS[name](spark, empty_dir))


def test_rate_alerts_scan_is_pruned_to_six_columns(spark, empty_dir, explain):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", explain(JOBS["rate_alerts"](spark, empty_dir))
    )
    assert len(read_schema.split(",")) == 6


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flow_time_parse", 0),
        ("csv_header_check", 0),
        ("latest_alerts", 0),
        ("approx_window_ports", 1),
        ("rule_alerts", 2),
        ("flow_size_features", 2),
        ("packet_flow_records", 3),
    ],
)
def test_job_plan_has_one_scan_and_expected_shuffle_count(
    spark, empty_dir, explain, name, shuffles
):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", explain(JOBS[name](spark, empty_dir)), re.MULTILINE
    )
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, shuffles)


def test_per_file_flow_records_require_one_shuffle(spark, empty_dir, explain):
    packets_df = read_table(spark, empty_dir, "packets").withColumn(
        "file_name", col("packet_id").cast("string")
    )
    plan = explain(build_flow_records(packets_df, None, per_file=True))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
