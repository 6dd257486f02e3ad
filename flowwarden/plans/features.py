"""Feature preparation and monitoring jobs for the classifier."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.model.training import filter_trainable_flows
from flowwarden.operators import features
from flowwarden.operators.normalize import (
    feature_array,
    scaled_feature_array,
    filter_timed_flows,
    filter_to_device,
)
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.tables import read_table, write_table
from flowwarden.workspace import create_run_folder


def _read_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trainable_flows(read_table(spark, data_dir, "labeled_flows"))


def victim_feature_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 72-element feature vector for each flow to the protected device that has an event time.

    Null, NaN and missing features are filled with 0, as in the detector. Infinite values are preserved.
    """
    flows = filter_timed_flows(
        filter_to_device(read_table(spark, data_dir, "flows"), settings.device_ip)
    )
    return flows.select(
        "flow_id", "ts", "src_ip", feature_array(flows).alias("features")
    )


def feature_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature of the live flows, reporting how many values are zero-filled or infinite.

    The model accepts these values silently, so a broken extractor would otherwise go unnoticed. Minimum, maximum and
    mean are computed over finite values only.
    """
    return features.profile_feature_health(
        read_table(spark, data_dir, "flows", spread=True)
    )


def feature_scaler_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute and save the standard deviation used to scale each feature.

    The scaler is fitted on all valid training flows; constant features have a standard deviation of 0. Writes
    ``feature_scaling``, with one row per feature.
    """
    scaling = features.fit_scaling(_read_training_flows(spark, data_dir))
    return write_table(
        scaling.coalesce(1),
        create_run_folder(spark, "feature_scaling", settings.output_dir),
    )


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, *, saved_scaling: str | None = None
) -> DataFrame:
    """Scale each live flow's features by the training standard deviations to produce the random forest's input.

    The scaler is refitted unless ``saved_scaling`` points to a directory written by ``feature_scaler_fit``.
    """
    if saved_scaling:
        scaling = spark.read.parquet(saved_scaling)
    else:
        scaling = features.fit_scaling(_read_training_flows(spark, data_dir))
    flows = read_table(spark, data_dir, "flows")
    return flows.select(
        "flow_id",
        scaled_feature_array(flows, features.collect_stddevs(scaling)).alias(
            "features"
        ),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between labelled and live flows to determine whether the model needs retraining.

    ``mean_shift`` is measured in training standard deviations. ``out_of_range_count`` counts live values outside the
    range of the training data.
    """
    return features.compute_drift(
        _read_training_flows(spark, data_dir),
        read_table(spark, data_dir, "flows", spread=True),
    )
