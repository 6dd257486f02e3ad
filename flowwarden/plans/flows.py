"""Clean, archive and aggregate the flow records produced by the extractor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowwarden.functions.times import detect_timestamp_format
from flowwarden.operators import archive, traffic
from flowwarden.operators.normalize import filter_timed_flows
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.quarantine import write_with_quarantine
from flowwarden.sources.tables import read_table
from flowwarden.sources.versioned_table import VersionedTable
from flowwarden.workspace import get_persistent_folder, create_run_folder


def flow_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time and detected timestamp format of each flow with a parseable timestamp.

    Extractors use day-first or year-first formats, with optional fractional seconds and UTC offset. Timestamps are
    converted to UTC. Flows missing from this result are excluded from all windows.
    """
    flows = filter_timed_flows(read_table(spark, data_dir, "flows"))
    return flows.select(
        "flow_id", "ts", detect_timestamp_format(col("timestamp")).alias("time_layout")
    )


def ip_address_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate both IP addresses of each flow, quarantine invalid flows and return the per-flow validation results.

    A malformed address would otherwise be treated as a separate host. Writes ``valid`` and ``quarantine`` under
    ``address_check`` in a single pass. ``quarantine`` is partitioned by ``src_kind`` and ``dst_kind``, which identify
    the invalid address.
    """
    flows = read_table(spark, data_dir, "flows")
    output_path = create_run_folder(spark, "address_check", settings.output_dir)
    return write_with_quarantine(flows, output_path).select(
        "flow_id", "src_kind", "dst_kind", "quarantined"
    )


def flow_archive_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each day's deliveries into a deduplicated flow archive, so that duplicates do not inflate counts.

    Maintains ``flow_archive`` with all record columns, resuming from the previous run. Returns each distinct flow
    with its first and last arrival times and its delivery count.
    """
    deliveries = archive.to_archive_rows(read_table(spark, data_dir, "flows"))
    table = VersionedTable(
        spark,
        get_persistent_folder(spark, "flow_archive", settings.output_dir),
        deliveries.schema,
        "ts",
    )
    table.merge_daily(
        deliveries, "flow_id", "first_arrived_at", archive.merge_deliveries
    )
    return table.read().select(
        "flow_id",
        "ts",
        "src_ip",
        "dst_ip",
        "first_arrived_at",
        "last_arrived_at",
        "deliveries",
    )


def service_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each destination's hourly traffic by service: HTTP, FTP, SSH, MQTT and UDP.

    This provides a baseline for interpreting a device's alerts. UDP is matched by protocol and the others by port,
    so a flow may count towards two services.
    """
    return traffic.compute_service_mix(
        filter_timed_flows(read_table(spark, data_dir, "flows"))
    )
