"""Batch jobs that generate alerts from stored flows and packets and evaluate the detection rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from flowwarden.conversion import extract_flow_records
from flowwarden.functions.times import period_start
from flowwarden.operators import rule_analysis, rules, traffic, windows
from flowwarden.operators.attacks import compute_detection_delays
from flowwarden.operators.fleet import detect_fleet_alerts, filter_to_devices
from flowwarden.operators.flow_features import TOTALS
from flowwarden.operators.flows import assemble_flows
from flowwarden.operators.normalize import drop_null_addresses, filter_timed_flows
from flowwarden.plans.deployment import deployed_classifier
from flowwarden.schema import ALERT_SCHEMA
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.tables import read_table, write_table
from flowwarden.sources.versioned_table import VersionedTable
from flowwarden.workspace import get_persistent_folder, create_run_folder


def _read_valid_flows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the flows eligible for alerting: those with an event time and non-null source and destination IPs."""
    return filter_timed_flows(drop_null_addresses(read_table(spark, data_dir, table)))


def window_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate labelled flows into flow, packet, port, service and label counts per window and host pair.

    These 13 measures are evaluated by the rules and stored with each alert. Null IP addresses are grouped as a
    separate host, and null ports are treated as port 0.
    """
    flows = filter_timed_flows(read_table(spark, data_dir, "labeled_flows"))
    return windows.compute_window_measures(flows, settings.window_seconds, "label")


def rule_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the rules with ground-truth labels as votes, producing the alerts a perfect classifier would raise.

    The first matching rule sets the attack name for each window and host pair. The result uses the alert table's
    columns and covers all destinations.
    """
    flows = _read_valid_flows(spark, data_dir, "labeled_flows")
    return rules.generate_alerts(
        windows.compute_window_measures(flows, settings.window_seconds, "label"),
        settings.thresholds,
    )


def rate_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate port-scan and flood alerts for all destinations in the live flows, without a model.

    Both rules need only counts, so this job reads six columns and is the cheapest way to analyse a large table.
    """
    return traffic.rate_alerts(
        _read_valid_flows(spark, data_dir, "flows"),
        settings.window_seconds,
        settings.thresholds,
    )


def fleet_rule_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the rules to the labelled flows of all protected devices, using per-device thresholds.

    A high-traffic camera and a low-traffic sensor need different thresholds. Null thresholds in ``device_settings``
    fall back to ``settings.thresholds``.
    """
    devices = read_table(spark, data_dir, "device_settings")
    flows = filter_to_devices(
        _read_valid_flows(spark, data_dir, "labeled_flows"), devices
    )
    measures = windows.compute_window_measures(flows, settings.window_seconds, "label")
    return detect_fleet_alerts(measures, devices, settings.thresholds)


def rule_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count alerts, false positives and false negatives when each threshold is halved, doubled or quadrupled.

    Thresholds are varied one at a time. A false positive is an alert whose window contains no attack flow. A false
    negative is a window that contains an attack flow but raises no alert.
    """
    flows = _read_valid_flows(spark, data_dir, "labeled_flows")
    return rule_analysis.sweep_thresholds(
        flows, settings.window_seconds, settings.thresholds
    )


def rule_overlap_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which rules are masked by a higher-priority rule that matches in the same window.

    Each alert has only one attack name, so per-attack counts under-report the ``masked`` attacks. Returns one row
    per (winning rule, matching rule) pair.
    """
    return rule_analysis.compute_rule_overlap(
        rule_alerts(spark, data_dir, settings), settings.thresholds
    )


def rule_coverage_by_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each class's flows by rule verdict to identify attacks that no rule covers.

    Only six classes have a dedicated rule. The others can only be detected by the rate rules; missed classes have a
    large fraction of flows with a ``BENIGN`` verdict.
    """
    flows = _read_valid_flows(spark, data_dir, "labeled_flows")
    return rule_analysis.compute_class_coverage(
        flows, settings.window_seconds, settings.thresholds
    )


def attack_detection_delay(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    gap_seconds: int = 300
) -> DataFrame:
    """Measure the detection delay of each labelled attack, as elapsed time and flow count before a rule first fires.

    Flows are sessionized into attacks by class and host pair; a gap longer than ``gap_seconds`` ends the attack.
    Attacks that never match a rule have a null ``detected_at``, which shows what the thresholds miss.
    """
    flows = filter_timed_flows(
        drop_null_addresses(read_table(spark, data_dir, "labeled_flows"))
    )
    return compute_detection_delays(
        flows, settings.window_seconds, settings.thresholds, gap_seconds
    )


def slow_port_scans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect port scans that reach the threshold over an hour but not in any single window.

    Low-rate scans evade the port-scan rule. Returns one row per hour and host pair, with the distinct port counts
    for the hour and for its peak window.
    """
    flows = _read_valid_flows(spark, data_dir, "flows")
    return traffic.detect_slow_scans(
        flows, settings.window_seconds, settings.thresholds.portscan_ports
    )


def distributed_flood_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect floods that reach a threshold only when a destination's traffic is aggregated across all sources.

    The flood rule evaluates each source independently, so a botnet evades it. Returns one row per window and
    destination, with the top source.
    """
    flows = _read_valid_flows(spark, data_dir, "flows")
    return traffic.detect_distributed_floods(
        flows, settings.window_seconds, settings.thresholds
    )


def alert_evidence_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the flows that contributed to each port-scan and flood alert, for analyst review.

    Each row includes the alert's window and verdict. ``flow_no`` numbers the flows within an alert by event time;
    there is no limit on flows per alert.
    """
    return traffic.get_alert_evidence(
        _read_valid_flows(spark, data_dir, "flows"),
        settings.window_seconds,
        settings.thresholds,
    )


def flow_lateness_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the flows and alerts that would be lost at each candidate watermark delay.

    Returns one row per delay, from ten seconds to six hours. Set ``lateness_seconds`` to a delay at which
    ``alerts_lost`` is acceptable.
    """
    return traffic.compute_late_data_loss(
        _read_valid_flows(spark, data_dir, "flows"),
        settings.window_seconds,
        settings.thresholds,
    )


def detection_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each device's detection funnel: flows received, flows with an event time, peaks and firing windows.

    Start here when debugging a device that gets no alerts. ``windows_unstorable`` counts windows that fire but have
    a null source IP, which the alert table would reject.
    """
    flows = read_table(spark, data_dir, "flows")
    devices = read_table(spark, data_dir, "device_settings")
    return traffic.compute_detection_funnel(
        flows, devices, settings.window_seconds, settings.thresholds
    )


def packets_to_rate_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate port-scan and flood alerts from packets, assigning each flow to a window by its start time.

    Requires neither CSV files nor a model. Writes ``packet_alerts``.
    """
    flows = assemble_flows(
        read_table(spark, data_dir, "packets"), TOTALS, settings.flow_timeout_seconds
    )
    flows = flows.withColumnRenamed("flow_start", "ts")
    alerts = traffic.rate_alerts(flows, settings.window_seconds, settings.thresholds)
    return write_table(
        alerts, create_run_folder(spark, "packet_alerts", settings.output_dir)
    )


def captures_to_model_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the end-to-end pipeline for all destinations: extract flows from captures, classify them and apply the rules.

    Use this to analyse a batch of captures without intermediate CSV files. As in capture conversion, flows are split
    at file boundaries. Writes ``capture_alerts``.
    """
    records = extract_flow_records(
        read_table(spark, data_dir, "capture_files", spread=True)
    )
    scored_flows = deployed_classifier(spark, data_dir, settings).classify(
        filter_timed_flows(records)
    )
    alerts = rules.generate_alerts(
        windows.compute_window_measures(
            scored_flows, settings.window_seconds, "attack_name"
        ),
        settings.thresholds,
    )
    return write_table(
        alerts, create_run_folder(spark, "capture_alerts", settings.output_dir)
    )


def detection_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rerun the model and rules on all devices' stored flows and overwrite the affected daily alert partitions.

    An affected partition that no longer has alerts is cleared. Other partitions are unchanged and are not returned.
    """
    devices = read_table(spark, data_dir, "device_settings")
    flows = filter_timed_flows(
        filter_to_devices(
            drop_null_addresses(read_table(spark, data_dir, "flows", spread=True)),
            devices,
        )
    )
    scored_flows = deployed_classifier(spark, data_dir, settings).classify(flows)
    measures = windows.compute_window_measures(
        scored_flows, settings.window_seconds, "attack_name"
    )

    table_path = get_persistent_folder(spark, "backfilled_alerts", settings.output_dir)
    table = VersionedTable(spark, table_path, ALERT_SCHEMA, "window_start")
    affected_days = table.periods_in(
        flows.select(period_start("ts", settings.window_seconds).alias("window_start"))
    )
    table.replace(
        affected_days, detect_fleet_alerts(measures, devices, settings.thresholds)
    )
    return table.read(affected_days).select(
        to_date("window_start").alias("alert_date"), "*"
    )
