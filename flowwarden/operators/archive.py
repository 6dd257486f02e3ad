"""Deduplicated flow archive: one row per distinct flow, regardless of how often it was delivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from flowwarden.operators.normalize import filter_timed_flows
from flowwarden.schema import RECORD_COLUMNS


def to_archive_rows(flows: DataFrame) -> DataFrame:
    """Convert flows that have an event time to archive rows with a delivery count of 1."""
    return filter_timed_flows(flows).select(
        "ts",
        *RECORD_COLUMNS,
        "flow_id",
        col("arrived_at").alias("first_arrived_at"),
        col("arrived_at").alias("last_arrived_at"),
        lit(1).cast("long").alias("deliveries"),
    )


def merge_deliveries(archived: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the archive, deduplicating on all record columns rather than on a hash."""
    return (
        archived.unionByName(deliveries)
        .groupBy("ts", *RECORD_COLUMNS)
        .agg(
            min_by("flow_id", struct("first_arrived_at", "flow_id")).alias("flow_id"),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
