"""Tests that sketch estimates stay within their error bounds, even when the sketches are at capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import lit, to_date

from flowwarden.operators import sketches
from flowwarden.operators.windows import compute_rate_measures
from flowwarden.plans import estimates
from tests.support import assert_same_rows, collect_rows, run_sql


def make_port_scan_df(spark, num_rows: int, num_partitions: int):
    """Build flows to one host that cycle through 30,000 sources and 20,000 ports, repeating every hour."""
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "TIMESTAMP_NTZ '2025-03-08' + id div 30000 * INTERVAL 1 HOUR AS ts",
        "string(id % 30000) AS src_ip",
        "'target' AS dst_ip",
        "int(id % 20000) AS dst_port",
    )


def test_port_estimates_are_exact_at_low_cardinality(spark, data_dir):
    query = "SELECT * EXCLUDE (window_end, pkt_count), unique_dst_ports >= 50 FROM {{rate_measures}}"
    assert_same_rows(
        estimates.approx_window_ports(spark, data_dir), run_sql(data_dir, query)
    )


def test_high_cardinality_port_estimate_is_accurate_and_ignores_order_and_duplicates(
    spark,
):
    scan_df = make_port_scan_df(spark, 20_000, 1).withColumn("src_ip", lit("scanner"))
    baseline_estimate, shuffled_estimate = (
        compute_rate_measures(flows_df, 10, approximate_ports=True)
        .first()
        .unique_dst_ports
        for flows_df in (scan_df, scan_df.union(scan_df).repartition(7))
    )
    assert baseline_estimate == shuffled_estimate == pytest.approx(20_000, rel=0.1)


def test_daily_estimates_are_exact_at_low_cardinality(spark, data_dir):
    query = """
        SELECT ts::DATE, dst_ip, count(*), count(DISTINCT hour(ts)), count(DISTINCT src_ip), count(DISTINCT dst_port)
        FROM {{windowed_flows}} WHERE dst_ip IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        estimates.approx_sources_per_target(spark, data_dir), run_sql(data_dir, query)
    )


def test_merged_sketches_deduplicate_sources_across_hours(spark):
    hourly_df = sketches.build_hourly_sketches(make_port_scan_df(spark, 120_000, 5))
    daily_row = sketches.merge_sketches(hourly_df, to_date("hour_start")).first()
    assert (daily_row.flow_count, daily_row.active_hours) == (120_000, 4)
    assert (daily_row.source_count, daily_row.port_count) == pytest.approx(
        (30_000, 20_000), rel=0.06
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = """
        WITH normal AS (
            SELECT window_start, src_ip, dst_ip FROM {{windowed_labels}} JOIN device_settings ON dst_ip = device_ip
            GROUP BY ALL HAVING bool_and(label IS NOT DISTINCT FROM 'BENIGN')
        )
        SELECT dst_ip, measure, list(amount ORDER BY amount) FROM {{measure_values}} NATURAL JOIN normal
        WHERE measure IN ('flow_count', 'pkt_count', 'unique_dst_ports') GROUP BY ALL
    """
    exact_values = {
        (device, measure): values
        for device, measure, values in collect_rows(run_sql(data_dir, query))
    }
    quantiles = collect_rows(estimates.approx_threshold_quantiles(spark, data_dir))
    assert len(quantiles) == 4 * len(exact_values) > 0
    for device, measure, per_mille, count, max_value, quantile in quantiles:
        values, rank, tolerance = (
            exact_values[device, measure],
            count * per_mille / 1000,
            1 + count / 1000,
        )
        assert (count, max_value) == (len(values), values[-1])
        assert quantile in values
        assert (
            bisect_left(values, quantile) + 1 - tolerance
            <= rank
            <= bisect_right(values, quantile) + tolerance
        )


def assert_heavy_hitters(actual, exact_counts: dict[str, int], total: int):
    actual = collect_rows(actual)
    assert {
        source for source, count in exact_counts.items() if count >= 0.005 * total
    } <= {source for source, *_ in actual}
    for source, estimate, total_packets in actual:
        assert exact_counts[source] >= 0.004 * total
        assert abs(estimate - exact_counts[source]) <= 0.001 * total
        assert total_packets == total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        collect_rows(
            run_sql(
                data_dir,
                "SELECT src_ip, count(*) FROM packets WHERE src_ip IS NOT NULL GROUP BY ALL",
            )
        )
    )
    assert_heavy_hitters(
        estimates.approx_heavy_sources(spark, data_dir),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_heavy_hitters_are_detected_at_high_cardinality(spark):
    src_ip_expr = """
        CASE WHEN id < 2000 THEN 'early' WHEN id < 3599 THEN 'light' WHEN id >= 300000 THEN 'flood' ELSE string(id) END
    """
    packets_df = spark.range(400_000, numPartitions=3).selectExpr(
        f"{src_ip_expr} AS src_ip"
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(packets_df),
        {"early": 2000, "light": 1599, "flood": 100_000},
        400_000,
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(estimates) if name.startswith("approx_")]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_rows(getattr(estimates, name)(spark, empty_dir)) == []
