"""Evaluate the rules against labelled traffic. ``flows`` have an event time ``ts`` and a ground-truth ``label``."""

import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from flowwarden.functions.numbers import zero_if_null
from flowwarden.operators import rules
from flowwarden.operators.windows import compute_window_measures
from flowwarden.schema import ATTACK_CLASSES, CLASSES
from flowwarden.settings import Thresholds
from flowwarden.sources.tables import create_literal_table


def sweep_thresholds(
    flows: DataFrame,
    window_seconds: int,
    thresholds: Thresholds,
    percents: Sequence[int] = (50, 100, 200, 400),
) -> DataFrame:
    """Count alerts, false positives and missed attack windows in a single pass, scaling one threshold at a time."""
    defaults = asdict(thresholds)
    trials = [
        (name, percent, math.ceil(default * percent / 100))
        for name, default in defaults.items()
        for percent in percents
    ]
    trial_keys = ("setting_name", "percent_of_default", "threshold")
    exploded_trials = inline(
        array(*(struct(*map(lit, trial)) for trial in trials))
    ).alias(*trial_keys)
    trial_thresholds = struct(
        *(
            when(col("setting_name") == name, col("threshold"))
            .otherwise(default)
            .alias(name)
            for name, default in defaults.items()
        )
    )
    has_attack = count_if(col("label").isin(*ATTACK_CLASSES)) > 0
    is_alert = col("alerted")
    is_attack = col("hostile")
    counts = (
        compute_window_measures(
            flows, window_seconds, "label", extra=[has_attack.alias("hostile")]
        )
        .select("*", exploded_trials)
        .withColumn("alerted", rules.any_rule_matches(trial_thresholds))
        .groupBy(*trial_keys)
        .agg(
            count_if(is_alert).alias("alert_count"),
            count_if(is_alert & ~is_attack).alias("false_alerts"),
            count_if(is_attack & ~is_alert).alias("missed_windows"),
        )
    )
    grid = create_literal_table(
        flows.sparkSession,
        trials,
        "setting_name string, percent_of_default int, threshold int",
    )
    return grid.join(counts, list(trial_keys), "left").select(
        *trial_keys,
        *(zero_if_null(name).alias(name) for name in counts.columns[len(trial_keys) :])
    )


def compute_rule_overlap(alerts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count alerts per winning rule and matching rule, including matches masked by a higher-priority rule."""
    matching_rules = array_compact(
        array(*(when(rule.holds(thresholds), rule.name) for rule in rules.RULES))
    )
    return (
        alerts.withColumnRenamed("rule_attack_name", "winning_rule")
        .withColumn("matching_rule", explode(matching_rules))
        .groupBy(
            "winning_rule",
            "matching_rule",
            (col("winning_rule") != col("matching_rule")).alias("masked"),
        )
        .agg(count("*").alias("window_count"), F.sum("flow_count").alias("flow_count"))
    )


def compute_class_coverage(
    flows: DataFrame, window_seconds: int, thresholds: Thresholds
) -> DataFrame:
    """Count flows by their class and the verdict of their window.

    Per-class flow counts are aggregated in each window to avoid joining the verdicts back to the flows.
    """
    per_class = array(*(count_if(col("label") == name) for name in CLASSES))
    class_counts = map_from_arrays(lit(list(CLASSES)), per_class).alias("class_counts")
    return (
        rules.evaluate_rules(
            compute_window_measures(
                flows, window_seconds, "label", extra=[class_counts]
            ),
            thresholds,
        )
        .select("rule_attack_name", explode("class_counts").alias("label", "flows"))
        .filter(col("flows") > 0)
        .groupBy("label", "rule_attack_name")
        .agg(F.sum("flows").alias("flow_count"), count("*").alias("window_count"))
        .withColumn(
            "flow_share",
            col("flow_count") / F.sum("flow_count").over(Window.partitionBy("label")),
        )
    )
