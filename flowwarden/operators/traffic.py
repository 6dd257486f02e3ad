"""Reports on live flows, and detection of attacks that span multiple windows or host pairs.

Unless noted, ``flows`` have an event time ``ts``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    window,
)

from flowwarden.functions.numbers import sum_directions, total
from flowwarden.functions.times import HOUR_SECONDS, period_start, seconds_between
from flowwarden.functions.traffic import service_counts
from flowwarden.operators import rules
from flowwarden.operators.fleet import filter_to_devices, with_device_thresholds
from flowwarden.operators.normalize import filter_timed_flows
from flowwarden.operators.skew import with_row_number, salted_join
from flowwarden.operators.windows import compute_rate_measures, with_port_and_packets
from flowwarden.schema import ALERT_KEY
from flowwarden.settings import Thresholds
from flowwarden.sources.tables import create_literal_table
from flowwarden.workspace import checkpoint


def rate_alerts(
    flows: DataFrame, window_seconds: int, thresholds: Thresholds
) -> DataFrame:
    """Generate port-scan and flood alerts, which do not require a model."""
    return rules.generate_alerts(
        compute_rate_measures(flows, window_seconds), thresholds, rules.RATE_RULES
    )


def compute_service_mix(flows: DataFrame) -> DataFrame:
    """Aggregate traffic totals, distinct sources and flow counts by service, per hour and destination."""
    return (
        flows.filter(col("dst_ip").isNotNull())
        .groupBy(period_start("ts", HOUR_SECONDS).alias("hour_start"), "dst_ip")
        .agg(
            count("*").alias("flow_count"),
            F.sum(sum_directions("tot_fwd_pkts", "tot_bwd_pkts")).alias("pkt_count"),
            F.sum(sum_directions("totlen_fwd_pkts", "totlen_bwd_pkts")).alias(
                "byte_count"
            ),
            count_distinct("src_ip").alias("source_count"),
            *service_counts(("http", "ftp", "ssh", "mqtt", "udp")),
        )
    )


def detect_slow_scans(
    flows: DataFrame, window_seconds: int, port_threshold: int
) -> DataFrame:
    """Find the hours in which a host pair reaches ``port_threshold`` distinct ports, but never within one window."""
    pair_hour_keys = ["hour_start", "src_ip", "dst_ip"]
    probes = (
        with_port_and_packets(flows)
        .withColumn("hour_start", period_start("ts", HOUR_SECONDS))
        .groupBy(
            *pair_hour_keys,
            period_start("ts", window_seconds).alias("window_start"),
            "dst_port",
        )
        .agg(count("*").alias("flows"))
    )
    # Compute per-window and per-port subtotals for each host pair and hour in a single pass.
    subtotals = probes.groupingSets(
        [[*pair_hour_keys, "window_start"], [*pair_hour_keys, "dst_port"]],
        *pair_hour_keys,
        "window_start",
        "dst_port",
    ).agg(count("*").alias("probes"), F.sum("flows").alias("flows"))
    is_window_subtotal = col("window_start").isNotNull()
    return (
        subtotals.groupBy(*pair_hour_keys)
        .agg(
            count("dst_port").alias("unique_dst_ports"),
            F.max(when(is_window_subtotal, col("probes"))).alias("peak_window_ports"),
            count("window_start").alias("window_count"),
            F.sum(when(is_window_subtotal, col("flows"))).alias("flow_count"),
        )
        .filter(
            (col("unique_dst_ports") >= port_threshold)
            & (col("peak_window_ports") < port_threshold)
        )
    )


def detect_distributed_floods(
    flows: DataFrame, window_seconds: int, thresholds: Thresholds
) -> DataFrame:
    """Find the windows in which a destination's combined traffic triggers the flood rule, but no single source does."""
    is_flood = rules.FLOOD.holds(thresholds)
    return (
        compute_rate_measures(flows, window_seconds)
        .groupBy("window_start", "window_end", "dst_ip")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            F.sum("pkt_count").alias("pkt_count"),
            count("*").alias("source_count"),
            min_by("src_ip", struct(-col("flow_count"), "src_ip")).alias("top_src_ip"),
            F.max("flow_count").alias("top_src_flows"),
            bool_or(is_flood).alias("one_source_floods"),
        )
        .filter(is_flood & ~col("one_source_floods"))
        .drop("one_source_floods")
    )


def get_alert_evidence(
    flows: DataFrame, window_seconds: int, thresholds: Thresholds
) -> DataFrame:
    """Return the flows that contributed to each rate alert, numbered within the alert by ``flow_no``."""
    alerts = checkpoint(
        rate_alerts(flows, window_seconds, thresholds).select(
            *ALERT_KEY, "rule_attack_name", "flow_count"
        )
    )
    windowed = with_port_and_packets(flows).withColumn(
        "window_start", period_start("ts", window_seconds)
    )
    evidence = salted_join(
        windowed, alerts, ALERT_KEY, size="flow_count", spread_by="flow_id"
    ).select(
        "flow_id", *ALERT_KEY, "rule_attack_name", "ts", "dst_port", "flow_packets"
    )
    return with_row_number(evidence, ALERT_KEY, ["ts", "flow_id"], "flow_no")


def compute_detection_funnel(
    flows: DataFrame, devices: DataFrame, window_seconds: int, defaults: Thresholds
) -> DataFrame:
    """Report each device's counts at every detection stage, and its window peaks for comparison with its thresholds.

    Expects raw flows, because flows without an event time also count as received.
    """
    received_counts = flows.groupBy(col("dst_ip").alias("device_ip")).agg(
        count("*").alias("flows_received")
    )
    triggers_alert = rules.any_rule_matches(col("limits"), rules.RATE_RULES)
    window_stats = (
        with_device_thresholds(
            compute_rate_measures(
                filter_timed_flows(filter_to_devices(flows, devices)), window_seconds
            ),
            devices,
            defaults,
        )
        .groupBy(col("dst_ip").alias("device_ip"))
        .agg(
            F.sum("flow_count").alias("flows_timed"),
            count("*").alias("window_count"),
            F.max("flow_count").alias("peak_flows"),
            F.max("pkt_count").alias("peak_packets"),
            F.max("unique_dst_ports").alias("peak_ports"),
            count_if(triggers_alert).alias("windows_firing"),
            count_if(triggers_alert & col("src_ip").isNull()).alias(
                "windows_unstorable"
            ),
        )
    )
    report = (
        devices.select("device_ip")
        .join(received_counts, "device_ip", "left")
        .join(window_stats, "device_ip", "left")
    )
    return report.fillna(
        0,
        [
            "flows_received",
            "flows_timed",
            "window_count",
            "windows_firing",
            "windows_unstorable",
        ],
    )


def compute_late_data_loss(
    flows: DataFrame,
    window_seconds: int,
    thresholds: Thresholds,
    delays: Sequence[int] = (10, 30, 60, 600, 3600, 21600),
) -> DataFrame:
    """For each delay, count the flows and rate alerts that would be lost if windows closed that long after their end.

    Each window holds one set of measures per delay, so the flows are read and shuffled only once.
    """
    lateness_seconds = seconds_between(col("window.end"), col("arrived_at"))
    delay_indices = range(len(delays))
    per_port = (
        with_port_and_packets(flows)
        .withColumn("window", window("ts", f"{window_seconds} seconds"))
        .withColumn("overdue", lateness_seconds)
        .groupBy("window", "src_ip", "dst_ip", "dst_port")
        .agg(
            count("*").alias("flows"),
            F.sum("flow_packets").alias("packets"),
            array(*(count_if(col("overdue") <= delay) for delay in delays)).alias(
                "timely_flows"
            ),
            array(
                *(
                    total(when(col("overdue") <= delay, col("flow_packets")))
                    for delay in delays
                )
            ).alias("timely_packets"),
        )
    )
    on_time_measures = (
        struct(
            lit(delays[index]).alias("delay_seconds"),
            F.sum(col("timely_flows")[index]).alias("flow_count"),
            F.sum(col("timely_packets")[index]).alias("pkt_count"),
            count_if(col("timely_flows")[index] > 0).alias("unique_dst_ports"),
        )
        for index in delay_indices
    )
    windows = per_port.groupBy("window", "src_ip", "dst_ip").agg(
        F.sum("flows").alias("flow_count"),
        F.sum("packets").alias("pkt_count"),
        count("*").alias("unique_dst_ports"),
        array(*on_time_measures).alias("timely"),
    )
    triggers_alert = rules.any_rule_matches(thresholds, rules.RATE_RULES)
    late_flows = col("all_flows") - col("flow_count")
    counts = (
        windows.select(
            col("flow_count").alias("all_flows"),
            triggers_alert.alias("alerted"),
            "timely",
        )
        .select("all_flows", "alerted", inline("timely"))
        .groupBy("delay_seconds")
        .agg(
            F.sum("all_flows").alias("flow_count"),
            F.sum(late_flows).alias("late_flows"),
            count_if(late_flows > 0).alias("windows_affected"),
            count_if("alerted").alias("alert_count"),
            count_if(col("alerted") & ~triggers_alert).alias("alerts_lost"),
        )
    )
    all_delays = create_literal_table(
        flows.sparkSession, [(delay,) for delay in delays], "delay_seconds int"
    )
    return all_delays.join(counts, "delay_seconds", "left").fillna(0)
