"""Alerting for a device fleet. ``devices`` has one row per protected ``device_ip``, with its broker and thresholds."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from flowwarden.operators import rules
from flowwarden.operators.skew import lookup_join
from flowwarden.settings import Thresholds


def filter_to_devices(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Keep the rows whose destination is one of the devices."""
    return lookup_join(df, devices.select(col("device_ip").alias("dst_ip")), "dst_ip")


def with_device_thresholds(
    windows: DataFrame, devices: DataFrame, defaults: Thresholds
) -> DataFrame:
    """Inner-join windows to their destination device, adding its thresholds as the struct ``limits``.

    Null device thresholds fall back to ``defaults``.
    """
    limits = struct(
        *(
            coalesce(name, lit(default)).alias(name)
            for name, default in asdict(defaults).items()
        )
    )
    return lookup_join(
        windows,
        devices.select(col("device_ip").alias("dst_ip"), limits.alias("limits")),
        "dst_ip",
    )


def detect_fleet_alerts(
    windows: DataFrame, devices: DataFrame, defaults: Thresholds
) -> DataFrame:
    """Generate fleet alerts by evaluating each window against its destination device's thresholds."""
    return rules.generate_alerts(
        with_device_thresholds(windows, devices, defaults), col("limits")
    ).drop("limits")
