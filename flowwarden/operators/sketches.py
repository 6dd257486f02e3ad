"""Bounded-memory approximate aggregations, for metrics whose exact computation would store every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from flowwarden.functions.times import HOUR_SECONDS, period_start
from flowwarden.operators.windows import compute_rate_measures, with_port_and_packets
from flowwarden.schema import BENIGN, RATE_MEASURES

# Theta sketches keep the 2^12 smallest hashes. They are exact up to 4,096 distinct values, have a standard error
# of 1.6% beyond that, and give the same estimate regardless of input order or duplicates.
_SKETCH_BITS = 12
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with n counters has a count error of at most 3.5/n of the total.
_COUNTERS_PER_HEAVY_SOURCE = 50
_SKETCH_MERGE_GROUPS = 256


def build_hourly_sketches(flows: DataFrame) -> DataFrame:
    """Aggregate timestamped flows by hour and destination into a count and mergeable source and port sketches."""
    # Sketches ignore empty strings, so hash the address to count an empty source like any other.
    source_hash = when(col("src_ip").isNotNull(), xxhash64("src_ip"))
    return (
        with_port_and_packets(flows)
        .filter(col("dst_ip").isNotNull())
        .groupBy(period_start("ts", HOUR_SECONDS).alias("hour_start"), "dst_ip")
        .agg(
            count("*").alias("flow_count"),
            theta_sketch_agg(source_hash, _SKETCH_BITS).alias("sources"),
            theta_sketch_agg("dst_port", _SKETCH_BITS).alias("ports"),
        )
    )


def merge_sketches(hourly_sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate each destination's distinct sources and ports per ``period``, an expression over ``hour_start``."""

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_BITS))

    return hourly_sketches.groupBy(period, "dst_ip").agg(
        F.sum("flow_count").alias("flow_count"),
        count("*").alias("active_hours"),
        estimate_distinct("sources").alias("source_count"),
        estimate_distinct("ports").alias("port_count"),
    )


def estimate_benign_quantiles(
    flows: DataFrame,
    window_seconds: int,
    per_milles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate rate measure quantiles per destination, over windows whose flows are all labelled benign."""
    all_benign = bool_and(col("label").eqNullSafe(BENIGN)).alias("all_benign")
    fractions = [per_mille / 1000 for per_mille in per_milles]
    quantiles = map_from_arrays(
        lit(list(per_milles)), percentile_approx("value", fractions, _QUANTILE_ACCURACY)
    )
    return (
        compute_rate_measures(flows, window_seconds, extra=[all_benign])
        .filter("all_benign")
        .unpivot("dst_ip", list(RATE_MEASURES), "measure_name", "value")
        .groupBy(col("dst_ip").alias("device_ip"), "measure_name")
        .agg(
            count("*").alias("window_count"),
            F.max("value").alias("max_value"),
            quantiles.alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("per_mille", "quantile_value"))
        .select(
            "device_ip",
            "measure_name",
            "per_mille",
            "window_count",
            "max_value",
            "quantile_value",
        )
    )


def find_heavy_hitters(packets: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every source that sent at least ``min_share`` of all packets, and none below 80% of that threshold.

    Each task builds one frequent-items sketch, regardless of source cardinality. The sketches are merged in two
    stages so that no single task reads them all.
    """
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_SOURCE / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        packets.filter(col("src_ip").isNotNull())
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(src_ip, {num_counters}) AS sketch"),
            count("*").alias("packets"),
        )
        .groupBy(lit("all sources"))
        .agg(expr(f"{top_k_sql} AS top"), F.sum("packets").alias("total_packets"))
        .select(inline("top").alias("src_ip", "packet_estimate"), "total_packets")
        .filter(col("packet_estimate") >= 0.9 * min_share * col("total_packets"))
    )
