"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from flowwarden.operators import rules, sketches
from flowwarden.operators.fleet import filter_to_devices
from flowwarden.operators.normalize import drop_null_addresses, filter_timed_flows
from flowwarden.operators.windows import compute_rate_measures
from flowwarden.schema import ALERT_KEY
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.tables import read_table, write_table
from flowwarden.workspace import create_run_folder


def approx_window_ports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct port count per window and host pair as the live detector does, and flag port scans.

    Memory per window is bounded regardless of port cardinality. Counts are exact up to 1,024 ports, well above the
    default threshold.
    """
    flows = filter_timed_flows(read_table(spark, data_dir, "flows"))
    measures = compute_rate_measures(
        flows, settings.window_seconds, approximate_ports=True
    )
    is_port_scan = rules.PORT_SCAN.holds(settings.thresholds).alias("is_port_scan")
    return measures.select(*ALERT_KEY, "flow_count", "unique_dst_ports", is_port_scan)


def approx_sources_per_target(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store hourly source and port sketches per destination, and merge them into approximate daily distinct counts.

    Writes ``hourly_summaries``. Use ``sketches.merge_sketches`` to roll them up to any other period without
    rescanning the flows.
    """
    hourly_sketches = sketches.build_hourly_sketches(
        filter_timed_flows(read_table(spark, data_dir, "flows"))
    )
    stored_sketches = write_table(
        hourly_sketches,
        create_run_folder(spark, "hourly_summaries", settings.output_dir),
    )
    return sketches.merge_sketches(
        stored_sketches, to_date("hour_start").alias("flow_date")
    )


def approx_threshold_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the upper quantiles of each device's benign traffic, for threshold tuning.

    Only windows in which all flows are benign are included. Returns one row per device, rate measure and
    ``per_mille``, with the exact maximum.
    """
    flows = filter_timed_flows(
        drop_null_addresses(read_table(spark, data_dir, "labeled_flows"))
    )
    fleet_flows = filter_to_devices(
        flows, read_table(spark, data_dir, "device_settings")
    )
    return sketches.estimate_benign_quantiles(fleet_flows, settings.window_seconds)


def approx_heavy_sources(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter sources by packet count, at any source cardinality.

    Every source with at least ``share`` of all packets is returned with its estimated packet count. Sources well
    below that fraction are excluded.
    """
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "packets"), share)
