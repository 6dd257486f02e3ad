"""Queries and reports on the append-only alert table, where the same window may be emitted multiple times."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from flowwarden.functions.numbers import zero_if_null, total
from flowwarden.functions.times import (
    HOUR_SECONDS,
    period_start,
    seconds_between,
    timestamp_literal,
)
from flowwarden.operators import rules
from flowwarden.operators.fleet import with_device_thresholds
from flowwarden.operators.skew import with_row_number, with_previous_value
from flowwarden.schema import ALERT_KEY, STORED_ALERT_SCHEMA
from flowwarden.settings import Thresholds

CURRENT_ALERT_SCHEMA = StructType(
    [
        *STORED_ALERT_SCHEMA,
        StructField("emission_count", LongType()),
        StructField("first_inserted_at", TimestampNTZType()),
    ]
)


def get_latest_alerts(alert_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently stored alerts, newest first."""
    columns = (
        "id",
        "window_start",
        "src_ip",
        "dst_ip",
        "rule_attack_name",
        "flow_count",
        "pkt_count",
    )
    return alert_log.select(*columns).orderBy(desc("id")).limit(limit)


def filter_by_time_range(
    alert_log: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the alerts whose window lies entirely within the range. Either bound may be ``None``."""
    if start:
        alert_log = alert_log.filter(col("window_start") >= timestamp_literal(start))
    return (
        alert_log.filter(col("window_end") <= timestamp_literal(end))
        if end
        else alert_log
    )


def filter_by_attack(alert_log: DataFrame, attack_name: str) -> DataFrame:
    """Return the alerts with the given attack name."""
    return alert_log.filter(col("rule_attack_name") == attack_name)


def filter_by_host_pair(alert_log: DataFrame, src_ip: str, dst_ip: str) -> DataFrame:
    """Return the alerts with the given source and destination."""
    return alert_log.filter((col("src_ip") == src_ip) & (col("dst_ip") == dst_ip))


def get_current_alerts(alert_log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by window and host pair, keeping the highest id. ``extra_aggs`` aggregate over all rows of a key."""
    latest_values = [
        expr(f"max_by({name}, id) AS {name}")
        for name in STORED_ALERT_SCHEMA.names
        if name not in ALERT_KEY
    ]
    alerts = alert_log.groupBy(*ALERT_KEY).agg(*latest_values, *extra_aggs)
    return alerts.select(
        *STORED_ALERT_SCHEMA.names, *alerts.columns[len(STORED_ALERT_SCHEMA) :]
    )


def merge_current(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert new log rows into the current alerts, tracking each alert's emission count."""
    emissions = new_rows.withColumns(
        {"emission_count": lit(1), "first_inserted_at": col("inserted_at")}
    )
    return get_current_alerts(
        stored.unionByName(emissions),
        F.sum("emission_count").alias("emission_count"),
        F.min("first_inserted_at").alias("first_inserted_at"),
    )


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("alert_count"),
        *(total(name).alias(name) for name in ("flow_count", "pkt_count")),
    ]


def compute_hourly_totals(alerts: DataFrame) -> DataFrame:
    """Aggregate alert, flow and packet counts by hour and attack."""
    hour_start = period_start("window_start", HOUR_SECONDS).alias("hour_start")
    return alerts.groupBy(hour_start, "rule_attack_name").agg(*_total_aggregates())


def rollup(alerts: DataFrame) -> DataFrame:
    """Roll up totals by day, attack and destination, from the finest grain (level 0) to the grand total (level 3)."""
    dimensions = ("alert_date", "rule_attack_name", "dst_ip")
    per_source = (
        alerts.withColumn("alert_date", to_date("window_start"))
        .groupBy(*dimensions, "src_ip")
        .agg(*_total_aggregates())
    )
    report = per_source.rollup(*dimensions).agg(
        bit_count(grouping_id()).alias("rollup_level"),
        count_distinct("src_ip").alias("source_count"),
        *(
            F.sum(name).alias(name)
            for name in ("alert_count", "flow_count", "pkt_count")
        ),
    )
    return report.select(
        "rollup_level",
        *dimensions,
        "alert_count",
        "source_count",
        "flow_count",
        "pkt_count",
    )


def rank_top_attackers(alerts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each destination's top sources by alert count, breaking ties by most flows, then lowest address."""
    pairs = alerts.groupBy("dst_ip", "src_ip").agg(
        count("*").alias("alert_count"),
        F.sum("flow_count").alias("flow_count"),
        count_distinct("rule_attack_name").alias("attack_types"),
        F.min("window_start").alias("first_seen"),
        F.max("window_start").alias("last_seen"),
    )
    # Spark also applies the rank limit before the shuffle, so a hot destination key adds only a few rows per task.
    rank_window = Window.partitionBy("dst_ip").orderBy(
        desc("alert_count"), desc("flow_count"), "src_ip"
    )
    rank = row_number().over(rank_window).alias("attacker_rank")
    return pairs.select("dst_ip", "src_ip", rank, *pairs.columns[2:]).filter(
        col("attacker_rank") <= top_n
    )


def _sessionize(
    fragments: DataFrame, partition_columns: list[str], gap_seconds: int
) -> DataFrame:
    ordered_window = Window.partitionBy(*partition_columns).orderBy("incident_start")
    idle_seconds = seconds_between(
        lag("last_end").over(ordered_window), col("incident_start")
    )
    return (
        fragments.withColumn("starts_anew", idle_seconds > gap_seconds)
        .withColumn("run", count_if("starts_anew").over(ordered_window))
        .groupBy(*partition_columns, "run")
        .agg(
            F.min("incident_start").alias("incident_start"),
            F.max("incident_end").alias("incident_end"),
            *(
                F.sum(name).alias(name)
                for name in ("alert_count", "flow_count", "pkt_count")
            ),
            F.max("peak_flows").alias("peak_flows"),
            max_by("last_end", "incident_start").alias("last_end"),
        )
        .drop("run")
    )


def group_into_incidents(alerts: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessionize alerts into incidents per host pair and attack, splitting on gaps longer than ``gap_seconds``.

    Each day is sessionized separately first, so a continuously alerting pair is not sorted in a single task.
    """
    session_key = ["src_ip", "dst_ip", "rule_attack_name"]
    fragments = alerts.select(
        *session_key,
        to_date("window_start").alias("day"),
        col("window_start").alias("incident_start"),
        col("window_end").alias("incident_end"),
        lit(1).alias("alert_count"),
        "flow_count",
        zero_if_null("pkt_count").alias("pkt_count"),
        col("flow_count").alias("peak_flows"),
        col("window_end").alias("last_end"),
    )
    return _sessionize(
        _sessionize(fragments, [*session_key, "day"], gap_seconds),
        session_key,
        gap_seconds,
    ).drop("last_end")


def find_verdict_changes(alert_log: DataFrame) -> DataFrame:
    """Return the rows whose verdict differs from the previous emission for the same window and host pair."""
    emissions = alert_log.select(
        *ALERT_KEY,
        "id",
        struct("id", "rule_attack_name", "flow_count", "inserted_at").alias("now"),
    )
    with_previous = with_previous_value(emissions, ALERT_KEY, ["id"], "now", "before")
    return with_previous.filter(
        col("now.rule_attack_name") != col("before.rule_attack_name")
    ).select(
        "id",
        *ALERT_KEY,
        "now.rule_attack_name",
        col("before.id").alias("previous_id"),
        col("before.rule_attack_name").alias("previous_attack_name"),
        (col("now.flow_count") - col("before.flow_count")).alias("added_flows"),
        seconds_between(col("before.inserted_at"), col("now.inserted_at"))
        .cast("double")
        .alias("seconds_later"),
    )


def compute_daily_latency(alert_log: DataFrame) -> DataFrame:
    """Compute daily emission counts and exact percentiles of the latency from window end to first alert."""
    latency = seconds_between(col("window_end"), col("inserted_at")).cast("double")
    alerts = (
        alert_log.groupBy(*ALERT_KEY)
        .agg(
            F.min("id").alias("id"),
            count("*").alias("emissions"),
            min_by(latency, "id").alias("latency"),
        )
        .select(
            to_date("window_start").alias("alert_date"), "id", "emissions", "latency"
        )
    )
    ranked = with_row_number(
        alerts, ["alert_date"], ["latency", "id"], "place", count_as="alert_count"
    )

    def latency_percentile(percent: int) -> Column:
        return F.min(
            when(col("place") * 100 >= col("alert_count") * percent, col("latency"))
        )

    return ranked.groupBy("alert_date", "alert_count").agg(
        F.sum("emissions").alias("emission_count"),
        count_if(col("emissions") > 1).alias("rewritten_count"),
        latency_percentile(50).alias("median_seconds"),
        latency_percentile(95).alias("p95_seconds"),
        F.max("latency").alias("max_seconds"),
    )


def reevaluate_alerts(
    alerts: DataFrame, devices: DataFrame, defaults: Thresholds
) -> DataFrame:
    """Return the fleet alerts whose verdict would change or clear under their device's current thresholds."""
    label_id, attack_name = rules.build_verdict_columns(col("limits"))
    return (
        with_device_thresholds(alerts, devices, defaults)
        .select(
            "id",
            *ALERT_KEY,
            "rule_attack_name",
            attack_name.alias("new_attack_name"),
            label_id.alias("new_label_id"),
        )
        .filter(col("new_attack_name") != col("rule_attack_name"))
    )


def tag_with_last_alert(flows: DataFrame, alert_log: DataFrame) -> DataFrame:
    """As-of join each timestamped flow to the latest alert stored for its source, dropping unmatched flows.

    Flows and alerts are unioned into one timeline per source, so each flow matches at most one alert.
    """
    alert_struct = struct("id", "rule_attack_name", "inserted_at", "dst_ip").alias(
        "alert"
    )
    alert_events = alert_log.select(
        "src_ip",
        col("inserted_at").alias("ts"),
        lit(False).alias("is_flow"),
        "id",
        alert_struct,
    )
    flow_events = flows.filter(col("src_ip").isNotNull()).select(
        "src_ip", "ts", lit(True).alias("is_flow"), col("flow_id").alias("id"), "dst_ip"
    )
    timeline = alert_events.unionByName(flow_events, allowMissingColumns=True)
    tagged = with_previous_value(
        timeline, ["src_ip"], ["ts", "is_flow", "id"], "alert", "last_alert"
    )
    return tagged.filter(col("is_flow") & col("last_alert").isNotNull()).select(
        col("id").alias("flow_id"),
        "ts",
        "src_ip",
        "dst_ip",
        col("last_alert.id").alias("alert_id"),
        "last_alert.rule_attack_name",
        col("last_alert.inserted_at").alias("alerted_at"),
        col("last_alert.dst_ip").eqNullSafe(col("dst_ip")).alias("same_target"),
    )
