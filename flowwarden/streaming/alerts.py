"""Streaming alert jobs that store every update, the latest result or the final result for each window.

Unless noted otherwise, ``flows`` must have an event time ``ts`` and both IP addresses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flowwarden.functions.times import (
    HOUR_SECONDS,
    MICROS,
    from_epoch_micros,
    period_index,
    seconds_between,
)
from flowwarden.operators import rules
from flowwarden.operators.normalize import with_event_time
from flowwarden.operators.traffic import rate_alerts
from flowwarden.operators.windows import (
    compute_rate_measures,
    compute_window_measures,
    with_watermark,
)
from flowwarden.schema import ALERT_KEY, BENIGN
from flowwarden.settings import Settings
from flowwarden.sources.batch_log import BatchLog
from flowwarden.sources.filesystem import join
from flowwarden.sources.versioned_table import VersionedTable
from flowwarden.streaming.sinks import StreamingJob, for_each_batch, for_each_result


def alert_updates(
    flows: DataFrame,
    path: str,
    checkpoint_dir: str,
    settings: Settings,
    batch_seconds: int,
) -> StreamingJob:
    """Append a window's rate alert after each batch that updates the window, based on its running aggregates.

    Each row includes ``batch_start``, the start of the ``batch_seconds`` interval in which its last flow arrived.
    """
    batch_start = from_epoch_micros(
        period_index(F.max("arrived_at"), batch_seconds) * batch_seconds * MICROS
    )
    windows = compute_rate_measures(
        flows, settings.window_seconds, extra=[batch_start.alias("batch_start")]
    )
    alerts = rules.generate_alerts(windows, settings.thresholds, rules.RATE_RULES)
    alerts = alerts.select("batch_start", *alerts.drop("batch_start").columns)
    alert_log = BatchLog(flows.sparkSession, path, alerts.schema)
    return StreamingJob(
        [for_each_result(alerts, alert_log.append, checkpoint_dir, "update")],
        alert_log.read,
    )


def _upsert(stored: DataFrame, verdicts: DataFrame) -> DataFrame:
    unchanged = stored.join(verdicts, list(ALERT_KEY), "left_anti")
    return verdicts.filter(col("rule_attack_name") != BENIGN).unionByName(unchanged)


def upsert_current_alerts(
    flows: DataFrame,
    path: str,
    checkpoint_dir: str,
    settings: Settings,
    *,
    vote: str | None = None,
    slide_seconds: int | None = None,
) -> StreamingJob:
    """Upsert one alert per window and host pair, deleting it if the window becomes benign.

    If ``vote`` names a column with each flow's class, all rules apply; otherwise only the rate rules do.
    Windows overlap if ``slide_seconds`` is less than their length. A batch rewrites only affected hourly partitions.
    """
    # Only a negative packet count can lower a measure, so other benign windows have no existing alert to delete.
    options = {
        "slide_seconds": slide_seconds,
        "extra": [(F.min("flow_packets") < 0).alias("may_have_fallen")],
    }
    if vote:
        windows = compute_window_measures(
            flows, settings.window_seconds, vote, **options
        )
        active_rules = rules.RULES
    else:
        windows = compute_rate_measures(flows, settings.window_seconds, **options)
        active_rules = rules.RATE_RULES
    changes = windows.filter(
        rules.any_rule_matches(settings.thresholds, active_rules)
        | col("may_have_fallen")
    )
    verdicts = rules.evaluate_rules(
        changes.drop("may_have_fallen"), settings.thresholds, active_rules
    )

    table = VersionedTable(
        flows.sparkSession, path, verdicts.schema, "window_start", HOUR_SECONDS
    )
    writer = for_each_result(
        verdicts,
        lambda df, batch: table.merge(df, _upsert, batch),
        checkpoint_dir,
        "update",
    )
    return StreamingJob([writer], table.read)


def _rejection_reason(lateness_seconds: int) -> Column:
    delay = seconds_between(col("ts"), col("arrived_at"))
    return (
        when(delay.isNull(), "no_time")
        .when(col("src_ip").isNull() | col("dst_ip").isNull(), "no_address")
        .when(delay < 0, "early")
        .when(delay > lateness_seconds, "late")
    )


def append_closed_window_alerts(
    flows: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    settings: Settings,
    lateness_seconds: int,
) -> StreamingJob:
    """Append each rate alert once, when its window closes, and evict the window's state. Expects raw flows.

    A flow is accepted if it has an event time and both addresses, and arrived within ``lateness_seconds`` after that
    time. Other flows go to a dead-letter table with the reason in ``refusal``. This prevents clock skew from closing
    windows early, and the watermark never drops a flow as long as flows are read in arrival order.
    """
    spark = flows.sparkSession
    flagged = with_event_time(flows).withColumn(
        "refusal", _rejection_reason(lateness_seconds)
    )
    accepted = flagged.filter("refusal IS NULL")
    rejected = flagged.filter("refusal IS NOT NULL")
    alerts = rate_alerts(
        with_watermark(accepted, lateness_seconds),
        settings.window_seconds,
        settings.thresholds,
    )
    alert_log = BatchLog(spark, join(output_dir, "alerts"), alerts.schema)
    dead_letter_log = BatchLog(spark, join(output_dir, "refused"), rejected.schema)
    writers = [
        for_each_result(
            alerts, alert_log.append, join(checkpoint_dir, "alerts"), "append"
        ),
        for_each_batch(
            rejected, dead_letter_log.append, join(checkpoint_dir, "refused")
        ),
    ]
    return StreamingJob(writers, alert_log.read)
