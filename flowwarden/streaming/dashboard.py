"""Hourly alert totals, updated incrementally from the alert table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowwarden.functions.times import DAY_SECONDS, HOUR_SECONDS
from flowwarden.operators.alert_log import (
    CURRENT_ALERT_SCHEMA,
    compute_hourly_totals,
    merge_current,
)
from flowwarden.sources.batch_log import BatchId
from flowwarden.sources.filesystem import join
from flowwarden.sources.versioned_table import VersionedTable
from flowwarden.streaming.sinks import StreamingJob, for_each_batch


def build_alert_dashboard_job(
    alert_log: DataFrame, path: str, checkpoint_dir: str
) -> StreamingJob:
    """Maintain the current alerts and their totals per hour and attack type from a stream of stored alerts.

    An update can change an alert's attack type, which a running sum cannot retract. Each batch is therefore merged
    into the current alerts first, and the totals for the affected hours are then recomputed.
    """
    spark = alert_log.sparkSession
    alerts = VersionedTable(
        spark,
        join(path, "current_alerts"),
        CURRENT_ALERT_SCHEMA,
        "window_start",
        HOUR_SECONDS,
    )
    totals = VersionedTable(
        spark,
        join(path, "totals"),
        compute_hourly_totals(alert_log).schema,
        "hour_start",
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        hours = alerts.periods_in(batch_df)
        alerts.merge(batch_df, merge_current, batch, hours)
        # Totals have only a few rows per hour, so they are partitioned by day.
        days = {hour * HOUR_SECONDS // DAY_SECONDS for hour in hours}
        unchanged = totals.read(days).filter(
            ~alerts.period_of(col("hour_start")).isin(hours)
        )
        totals.replace(
            days, compute_hourly_totals(alerts.read(hours)).unionByName(unchanged)
        )

    return StreamingJob(
        [for_each_batch(alert_log, process_batch, checkpoint_dir)], totals.read
    )
