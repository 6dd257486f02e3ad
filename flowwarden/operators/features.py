"""Statistics on the model's input features: data quality, scaling and drift."""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnan,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from flowwarden.functions.numbers import is_infinite, zero_if_null
from flowwarden.operators.normalize import feature_array, raw_feature_array
from flowwarden.schema import FEATURES
from flowwarden.sources.tables import create_literal_table


class FeatureSummary(NamedTuple):
    """Statistics of one cleaned feature. ``deviation`` is the sample standard deviation, exactly 0 for a constant."""

    row_count: int = 0
    mean: float | None = None
    deviation: float = 0.0
    least: float = float("-inf")
    most: float = float("inf")
    zero_share: float | None = None


def summarise_features(flows: DataFrame) -> list[FeatureSummary]:
    """Summarise each feature in a single pass, matching the model's scaler. The flows must have no infinite values."""
    metrics = Summarizer.metrics("count", "mean", "std", "min", "max", "numNonZeros")
    # Summarizer fails on empty input. Grouping by a constant returns an empty result instead.
    groups = (
        flows.groupBy(lit("all flows"))
        .agg(metrics.summary(array_to_vector(feature_array(flows))))
        .collect()
    )
    if not groups:
        return [FeatureSummary()] * len(FEATURES)
    count, *vectors = groups[0][1]
    return [
        FeatureSummary(
            count,
            mean,
            stddev if minimum < maximum else 0.0,
            minimum,
            maximum,
            (count - non_zeros) / count,
        )
        for mean, stddev, minimum, maximum, non_zeros in zip(
            *(vector.tolist() for vector in vectors), strict=True
        )
    ]


def fit_scaling(flows: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each cleaned feature. Both are 0 for empty input."""
    rows = [
        (
            position + 1,
            FEATURES[position],
            summary.row_count,
            summary.mean or 0.0,
            summary.deviation,
        )
        for position, summary in enumerate(summarise_features(flows))
    ]
    schema = "feature_no int, feature_name string, row_count bigint, mean_value double, std_value double"
    return create_literal_table(flows.sparkSession, rows, schema)


def collect_stddevs(scaling: DataFrame) -> list[float]:
    """Collect the 72 standard deviations from a fitted scaling table, in feature order."""
    return [
        stddev
        for _, stddev in sorted(scaling.select("feature_no", "std_value").collect())
    ]


def _unpivot_features(flows: DataFrame, features: Column) -> DataFrame:
    """Unpivot to one row per flow and feature. Partial aggregation leaves 72 rows per task before the shuffle."""
    return flows.select(features.alias("features")).select(
        posexplode_outer("features").alias("position", "value")
    )


def profile_feature_health(flows: DataFrame) -> DataFrame:
    """Count each raw feature's null, NaN and infinite values, and compute statistics over its finite values."""
    value, finite = col("value"), col("finite")
    counts = {
        "row_count": F.count("*"),
        "null_count": count_if(value.isNull()),
        "nan_count": count_if(isnan(value)),
        "infinite_count": count_if(is_infinite(value)),
        "zero_count": count_if(finite == 0),
        "negative_count": count_if(finite < 0),
    }
    profile = (
        _unpivot_features(flows, raw_feature_array(flows))
        .withColumn("finite", when(~isnan(value) & ~is_infinite(value), value))
        .groupBy((col("position") + 1).alias("feature_no"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            avg(finite).alias("mean_value"),
        )
    )
    features = create_literal_table(
        flows.sparkSession,
        enumerate(FEATURES, 1),
        "feature_no int, feature_name string",
    )
    return features.join(profile, "feature_no", "left").fillna(0, list(counts))


def compute_drift(training_flows: DataFrame, live_flows: DataFrame) -> DataFrame:
    """Compute per-feature drift between the model's training data and the finite live values."""
    summaries = summarise_features(training_flows)
    value = col("value")
    position = col("position")
    training_min = lit([summary.least for summary in summaries])[position]
    training_max = lit([summary.most for summary in summaries])[position]
    live_stats = (
        _unpivot_features(live_flows, raw_feature_array(live_flows))
        .fillna(0.0, ["value"])
        .filter(~is_infinite(value))
        .groupBy("position")
        .agg(
            avg(value).alias("live_mean"),
            avg((value == 0).cast("int")).alias("live_zero_share"),
            count_if(~value.between(training_min, training_max)).alias(
                "out_of_range_count"
            ),
        )
    )
    training_stats = create_literal_table(
        live_flows.sparkSession,
        [
            (
                index,
                FEATURES[index],
                summary.mean,
                summary.zero_share,
                summary.deviation,
            )
            for index, summary in enumerate(summaries)
        ],
        "position int, feature_name string, train_mean double, train_zero_share double, deviation double",
    )
    return training_stats.join(live_stats, "position", "left").select(
        "feature_name",
        "train_mean",
        "live_mean",
        "train_zero_share",
        "live_zero_share",
        try_divide(col("live_mean") - col("train_mean"), "deviation").alias(
            "mean_shift"
        ),
        zero_if_null("out_of_range_count").alias("out_of_range_count"),
    )
