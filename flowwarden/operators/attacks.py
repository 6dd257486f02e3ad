"""Measure detection delay: the time from the start of a labelled attack to the first rule match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lag, struct, when

from flowwarden.functions.times import period_index, seconds_between
from flowwarden.operators import rules
from flowwarden.operators.windows import with_port_and_packets
from flowwarden.schema import ATTACK_CLASSES, VOTE_MEASURES
from flowwarden.settings import Thresholds

_HOST_PAIR_KEY = ("src_ip", "dst_ip")


def _compute_running_verdicts(
    flows: DataFrame, window_seconds: int, thresholds: Thresholds
) -> DataFrame:
    """Aggregate equivalent flows into a ``flows`` count and add the window's running ``verdict``, null while benign."""
    aggregated = (
        with_port_and_packets(flows)
        .groupBy(
            *_HOST_PAIR_KEY,
            period_index(col("ts"), window_seconds).alias("window_no"),
            "ts",
            "label",
            "dst_port",
        )
        .agg(count("*").alias("flows"), F.sum("flow_packets").alias("packets"))
    )
    window = Window.partitionBy(*_HOST_PAIR_KEY, "window_no")
    is_new_port = (
        ~lag("dst_port")
        .over(window.orderBy("dst_port", "ts"))
        .eqNullSafe(col("dst_port"))
    )
    increments = {
        "flow_count": col("flows"),
        "pkt_count": col("packets"),
        "unique_dst_ports": col("new_ports"),
    }
    increments |= {
        measure: when(col("label") == label, col("flows"))
        for measure, label in VOTE_MEASURES.items()
    }
    return (
        aggregated.withColumn("new_ports", is_new_port.cast("int"))
        .withColumns(
            {
                measure: F.sum(increment).over(window.orderBy("ts"))
                for measure, increment in increments.items()
            }
        )
        .withColumn(
            "verdict",
            when(
                rules.any_rule_matches(thresholds),
                rules.build_verdict_columns(thresholds)[1],
            ),
        )
    )


def compute_detection_delays(
    flows: DataFrame, window_seconds: int, thresholds: Thresholds, gap_seconds: int
) -> DataFrame:
    """Return one row per attack: a host pair's timestamped flows of one class, split on gaps over ``gap_seconds``.

    An attack is detected at the first of its own timestamps where the pair's running window totals, across all labels,
    match a rule. Flows are sorted only within a window; attacks are assembled from the partial aggregates.
    """
    fragment_key = [*_HOST_PAIR_KEY, "window_no", "label", "period"]
    detection = when(col("verdict").isNotNull(), struct("ts", "verdict"))
    fragments = (
        _compute_running_verdicts(flows, window_seconds, thresholds)
        .filter(col("label").isin(*ATTACK_CLASSES))
        .withColumn("period", period_index(col("ts"), gap_seconds))
        .withColumn("alarm", F.min(detection).over(Window.partitionBy(*fragment_key)))
        .groupBy(*fragment_key, "alarm")
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.sum("flows").alias("flows"),
            F.sum(
                when(isnull("alarm") | (col("ts") <= col("alarm.ts")), col("flows"))
            ).alias("unnoticed"),
        )
    )
    ordered_window = Window.partitionBy(*_HOST_PAIR_KEY, "label").orderBy("first")
    attack_key = [*_HOST_PAIR_KEY, "label", "attack_no"]
    detected_at = col("first_alarm.ts")
    return (
        fragments.withColumn(
            "after_gap",
            seconds_between(lag("last").over(ordered_window), col("first"))
            > gap_seconds,
        )
        .withColumn("attack_no", count_if("after_gap").over(ordered_window))
        .withColumn("first_alarm", F.min("alarm").over(Window.partitionBy(*attack_key)))
        .groupBy(*attack_key, "first_alarm")
        .agg(
            F.min("first").alias("attack_start"),
            F.max("last").alias("attack_end"),
            F.sum("flows").alias("flow_count"),
            F.sum(when(col("first") <= detected_at, col("unnoticed"))).alias(
                "flows_until_detection"
            ),
        )
        .select(
            *_HOST_PAIR_KEY,
            "label",
            "attack_start",
            "attack_end",
            "flow_count",
            detected_at.alias("detected_at"),
            col("first_alarm.verdict").alias("rule_attack_name"),
            seconds_between(col("attack_start"), detected_at)
            .cast("double")
            .alias("delay_seconds"),
            "flows_until_detection",
        )
    )
