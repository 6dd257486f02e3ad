"""Store, query and summarise alerts for analysts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, to_date, xxhash64

from flowwarden.operators import alert_log, rules
from flowwarden.operators.campaigns import assign_campaigns
from flowwarden.operators.exposure import trace_exposure
from flowwarden.operators.normalize import filter_timed_flows, filter_to_device
from flowwarden.operators.windows import compute_window_measures
from flowwarden.schema import ALERT_COLUMNS
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.alert_store import AlertStore
from flowwarden.sources.alert_table import open_alert_table, with_embedded_database
from flowwarden.sources.batch_log import BatchId
from flowwarden.sources.days import split_by_day
from flowwarden.sources.flow_csv import QUOTED_FORMAT
from flowwarden.sources.tables import read_table
from flowwarden.sources.versioned_table import VersionedTable
from flowwarden.workspace import checkpoint, get_persistent_folder, create_run_folder


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_log")


def alert_store_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the device's alerts from labelled flows to the alert table in daily batches, and return the table.

    The table is created if it does not exist, and generates ``id`` and ``inserted_at``. Alerts without a source
    are written to its rejects, and exact duplicates of stored alerts are skipped.
    """
    flows = filter_timed_flows(
        filter_to_device(
            read_table(spark, data_dir, "labeled_flows"), settings.device_ip
        )
    )
    settings = replace(settings, state_dir=create_run_folder(spark, "alert_store"))
    table = open_alert_table(spark, with_embedded_database(spark, settings))
    alerts = rules.generate_alerts(
        compute_window_measures(flows, settings.window_seconds, "label"),
        settings.thresholds,
    )
    alerts = checkpoint(
        alerts.subtract(table.read().select(*ALERT_COLUMNS).union(table.rejects.read()))
    )

    # The batch id combines the date and a content hash, so late alerts for an already loaded day form a new batch.
    content_hashes = dict(
        alerts.groupBy(to_date("window_start"))
        .agg(bit_xor(xxhash64(*ALERT_COLUMNS)))
        .collect()
    )
    for day, batch in split_by_day(alerts, "window_start", sorted(content_hashes)):
        table.append(batch, BatchId(f"{day}-{content_hashes[day] % 2**64:016x}"))
    return table.read()


def alert_lookup_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the alert log in daily batches to a store whose lookups prune the days that cannot match.

    Maintains ``alert_lookup_store``, skipping ids that are already stored. Returns its index: the count, ids and
    windows of the alerts per date, attack and host pair. Query the store with ``flowwarden alerts --store``.
    """
    store = AlertStore(
        spark, get_persistent_folder(spark, "alert_lookup_store", settings.output_dir)
    )
    store.append_daily(_log(spark, data_dir))
    return store.directory()


def latest_alerts(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return the most recently stored alerts, to verify that detection is running.

    Recency is determined by the serial id, so a window that was written several times may appear several times.
    """
    return alert_log.get_latest_alerts(_log(spark, data_dir), count)


def alerts_in_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-03-01",
    end: str = "2025-03-08",
) -> DataFrame:
    """Fetch the stored alerts whose windows fall between two UTC timestamps in ISO format.

    A window must fall entirely within the range. Every row that was written for it is returned.
    """
    return alert_log.filter_by_time_range(
        _log(spark, data_dir),
        datetime.fromisoformat(start),
        datetime.fromisoformat(end),
    )


def alerts_by_attack(
    spark: SparkSession, data_dir: str, *, attack: str = "PortScan"
) -> DataFrame:
    """Fetch all stored alerts of one attack type.

    Rows are included even if their window was later reclassified.
    """
    return alert_log.filter_by_attack(_log(spark, data_dir), attack)


def alerts_for_host_pair(
    spark: SparkSession,
    data_dir: str,
    *,
    src_ip: str = "10.0.0.66",
    dst_ip: str = DEFAULTS.device_ip,
) -> DataFrame:
    """Fetch the alert history of one source and destination.

    Direction matters, and every row that was written for a window is returned.
    """
    return alert_log.filter_by_host_pair(_log(spark, data_dir), src_ip, dst_ip)


def current_alerts_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the alert log in daily batches into a table with one current alert per window and host pair.

    Keeps the row with the highest id, and records the number of rows for that key in ``emission_count``. Maintains
    ``current_alerts`` incrementally, resuming where the previous run ended.
    """
    folder = get_persistent_folder(spark, "current_alerts", settings.output_dir)
    table = VersionedTable(
        spark, folder, alert_log.CURRENT_ALERT_SCHEMA, "window_start"
    )
    table.merge_daily(
        _log(spark, data_dir), "id", "inserted_at", alert_log.merge_current
    )
    return table.read()


def alert_report_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current alerts' totals per day, attack and destination as CSV, with subtotals and a grand total.

    Writes ``alert_report``. ``rollup_level`` is the number of grouping columns rolled up in a row, from 0 to 3.
    """
    report = checkpoint(
        alert_log.rollup(alert_log.get_current_alerts(_log(spark, data_dir)))
    )
    report.write.csv(
        create_run_folder(spark, "alert_report", settings.output_dir), **QUOTED_FORMAT
    )
    return report


def top_attackers_per_target(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Rank the sources with the most current alerts against each destination.

    These are the hosts to block first. Each row includes the flow count, the number of attack types and the
    first-seen and last-seen times.
    """
    return alert_log.rank_top_attackers(
        alert_log.get_current_alerts(_log(spark, data_dir)), count
    )


def alert_incidents(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize current alerts into incidents for analyst review.

    An incident covers one attack type on one host pair, and ends after more than ``gap_seconds`` of inactivity.
    """
    return alert_log.group_into_incidents(
        alert_log.get_current_alerts(_log(spark, data_dir)), gap_seconds
    )


def alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alerts whose verdict changed when their window was re-evaluated.

    Use this to notify anyone who acted on the earlier verdict. Each change includes the flows added and the seconds
    elapsed since the previous row.
    """
    return alert_log.find_verdict_changes(_log(spark, data_dir))


def alert_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the latency between an alert's window and its first write, and how often it was rewritten.

    The median, the 95th percentile and the maximum are exact, and show whether the detector is lagging.
    """
    return alert_log.compute_daily_latency(_log(spark, data_dir))


def alert_rejudge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show which current alerts would change or no longer fire under each device's current thresholds.

    Uses the stored measures, so thresholds can be tested without reprocessing the flows. The alert log is not
    modified.
    """
    devices = read_table(spark, data_dir, "device_settings")
    return alert_log.reevaluate_alerts(
        alert_log.get_current_alerts(_log(spark, data_dir)),
        devices,
        settings.thresholds,
    )


def flows_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each live flow whose source had already raised an alert with that source's most recent one.

    This is the traffic that blocking on alerts would have stopped. Only alerts stored as of the flow's event time count.
    """
    return alert_log.tag_with_last_alert(
        filter_timed_flows(read_table(spark, data_dir, "flows")), _log(spark, data_dir)
    )


def attack_campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attackers and targets into campaigns, the connected components of the alert graph.

    Returns each host with its role and its campaign's size. A campaign is identified by its minimum address.
    """
    return assign_campaigns(_log(spark, data_dir))


def infiltration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible lateral movement from infiltrated hosts by following subsequent flows in time order.

    Returns the hosts to investigate after a breach, each with the earliest time at which it could have been
    reached.
    """
    return trace_exposure(
        _log(spark, data_dir), filter_timed_flows(read_table(spark, data_dir, "flows"))
    )
