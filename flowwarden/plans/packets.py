"""Build flows and their features from packet headers. Flows are keyed by ``first_packet_id``."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators.flow_features import (
    ACTIVITY,
    BULKS_AND_SUBFLOWS,
    FLAGS,
    SIZES,
    TIMING,
    TOTALS,
    Family,
)
from flowwarden.operators.flows import assemble_flows, build_flow_records
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.tables import read_table, write_table
from flowwarden.workspace import create_run_folder


def _compute_features(
    spark: SparkSession, data_dir: str, settings: Settings, family: Family
) -> DataFrame:
    flows = assemble_flows(
        read_table(spark, data_dir, "packets"), family, settings.flow_timeout_seconds
    )
    return flows.select("first_packet_id", *family.columns)


def packet_flow_assembly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize packets into bidirectional flows with endpoints, duration and per-direction packet and byte counts.

    A flow is the TCP or UDP traffic between two (IP address, port) endpoints, ending at an idle gap longer than the
    flow timeout. The sender of the first packet is the flow's source. Writes ``packet_flows``.
    """
    flows = assemble_flows(
        read_table(spark, data_dir, "packets"), TOTALS, settings.flow_timeout_seconds
    )
    return write_table(
        flows, create_run_folder(spark, "packet_flows", settings.output_dir)
    )


def flow_size_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the packet-size, segment and header features of every flow.

    Packet sizes distinguish probes from data transfers. Sizes are IP packet lengths, and standard deviations use the
    population formula. Features are 0 for a direction with no packets.
    """
    return _compute_features(spark, data_dir, settings, SIZES)


def flow_timing_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rates and packet inter-arrival times of every flow.

    Inter-arrival times distinguish floods and slow attacks from normal traffic. They are measured in seconds, overall
    and per direction. Rates are 0 for zero-duration flows.
    """
    return _compute_features(spark, data_dir, settings, TIMING)


def flow_flag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the TCP flag counts and initial window sizes of every flow.

    Flag counts reveal scans and incomplete handshakes. The initial window size comes from the first packet in each
    direction and defaults to 0.
    """
    return _compute_features(spark, data_dir, settings, FLAGS)


def flow_active_idle_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split every flow into active and idle periods at gaps longer than five seconds, and compute their statistics.

    Regular idle periods are typical of botnet beaconing. Durations are in seconds, and an isolated packet is an
    active period of duration 0.
    """
    return _compute_features(spark, data_dir, settings, ACTIVITY)


def flow_bulk_subflow_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every flow's payload, packets and rate per bulk transfer, and its packets and bytes per subflow.

    A bulk transfer is four or more consecutive data packets from the same endpoint, at most one second apart. A
    subflow is an active period.
    """
    return _compute_features(spark, data_dir, settings, BULKS_AND_SUBFLOWS)


def packet_flow_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the complete 82-column record of every flow, ready for the classifier.

    Unlike per-capture conversion, this does not split flows at file boundaries.
    """
    return build_flow_records(
        read_table(spark, data_dir, "packets"), settings.flow_timeout_seconds
    )
