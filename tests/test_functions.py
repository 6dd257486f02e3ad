"""Unit tests for column expressions. The malformed values are synthetic."""

import ipaddress
import math
from datetime import datetime, timedelta, timezone
from random import Random

from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType

from flowwarden.functions import times
from flowwarden.functions.addresses import address_kind
from flowwarden.functions.cells import (
    CELL_TYPES,
    cell_type_rank,
    lines,
    normalize_column_name,
    parse_cell,
)
from flowwarden.functions.traffic import class_id, class_name
from tests.awkward_tables import EDGE_CASE_HOSTS, UNPARSEABLE_TIMESTAMPS


def assert_expression_results(
    spark, expression, expected: dict, data_type: str = "string"
):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    assert (
        dict(input_df.select("value", expression(col("value"))).collect()) == expected
    )


def test_event_time_parses_both_formats_as_utc(spark):
    valid_timestamps = {
        "03/07/2017 10:00:01": datetime(2017, 7, 3, 10, 0, 1),
        "  29/02/2024 00:00:00 ": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2017-07-03T10:00:03.5Z": datetime(2017, 7, 3, 10, 0, 3, 500_000),
        "2017-07-03 00:00:00.000001+05:30": datetime(2017, 7, 2, 18, 30, 0, 1),
        "2017-07-03T23:45:00-00:30": datetime(2017, 7, 4, 0, 15),
    }
    assert_expression_results(
        spark,
        times.event_time,
        valid_timestamps | dict.fromkeys(UNPARSEABLE_TIMESTAMPS),
    )


def test_period_index_is_start_inclusive_and_floors_before_epoch(spark):
    epoch = datetime(1970, 1, 1)
    periods = {-10.000001: -2, -10: -1, -0.000001: -1, 0: 0, 9.999999: 0, 10: 1}
    expected = {
        epoch + timedelta(seconds=seconds): period
        for seconds, period in periods.items()
    }
    assert_expression_results(
        spark,
        lambda ts: times.period_index(ts, 10),
        expected | {None: None},
        "timestamp_ntz",
    )


def test_instant_round_trip_preserves_timestamps_across_dst(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
        datetime(9999, 12, 31, 0, 0, 0, 999_999),
    ]
    expected = {ts: ts for ts in timestamps}
    assert_expression_results(
        spark,
        lambda ts: times.from_instant(times.to_instant(ts)),
        expected,
        "timestamp_ntz",
    )


def test_timestamp_literal_converts_to_utc(spark):
    tz_aware = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert_expression_results(
        spark,
        lambda _: times.timestamp_literal(tz_aware),
        {"": datetime(2024, 12, 31, 23)},
    )


def test_address_kind_matches_standard_library(spark):
    def classify_address(address: str) -> str:
        try:
            return f"ipv{ipaddress.ip_address(address).version}"
        except ValueError:
            return "invalid"

    rng = Random(4)
    groups = ["0", "a", "FFFF", "1b", "7", "", "", "12345", "g", "1.2.3.4"]
    octets = ["0", "9", "255", "256", "01", "٣"]
    suffixes = ["", "", "", "%eth0", "%", "%a%b", "/64"]
    addresses = [
        ":".join(rng.choices(groups, k=rng.randint(2, 9))) + rng.choice(suffixes)
        for _ in range(8000)
    ]
    addresses += [
        ".".join(rng.choices(octets, k=rng.randint(3, 5))) for _ in range(1000)
    ]
    expected = {
        address: classify_address(address)
        for address in [*addresses, *EDGE_CASE_HOSTS, "::", "1.2.3.4:80"]
    }
    assert set(expected.values()) == {"ipv4", "ipv6", "invalid"}
    assert_expression_results(spark, address_kind, expected | {None: "missing"})


def test_normalize_column_name_lowercases_only_ascii():
    assert [
        normalize_column_name(name) for name in ("Flow Byts/s", "src_ip", "Ä B")
    ] == ["flow_byts_s", "src_ip", "Ä_b"]


def test_lines_splits_on_lf_or_crlf(spark):
    assert_expression_results(
        spark, lines, {"a\r\n\nb\rc\n \n": ["a", "b\rc", " "], "": [], None: None}
    )


def test_parse_cell_requires_exact_type_match(spark):
    integers = {"+7": 7, "007": 7, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "2.0", " 1", "1\n", "٣", ""]
    )
    doubles = {"1e3": 1000.0, ".5": 0.5, "5.": 5.0, "-Infinity": -math.inf}
    doubles |= dict.fromkeys(["inf", "1d", "0x1", ".", "1e"])
    assert_expression_results(
        spark, lambda cell: parse_cell(cell, IntegerType()), integers
    )
    assert_expression_results(
        spark, lambda cell: parse_cell(cell, DoubleType()), doubles
    )


def test_cell_type_rank_infers_narrowest_type(spark):
    examples = [
        str(2**31 - 1),
        str(2**31),
        str(2**63),
        "2025-03-08 10:00:00",
        "08/03/2025 10:00:00",
    ]
    assert_expression_results(
        spark, cell_type_rank, dict(zip(examples, range(len(CELL_TYPES)), strict=True))
    )


def test_class_id_and_name_mapping_is_bidirectional(spark):
    unknown_classes = dict.fromkeys([16.0, -1.0, math.inf, None], "UNKNOWN")
    assert_expression_results(
        spark,
        class_name,
        {0.0: "BENIGN", 9.0: "Bot", 15.0: "DoS_UDP_Flood"} | unknown_classes,
        "double",
    )
    assert_expression_results(
        spark, class_id, {"BENIGN": 0, "Heartbleed": 14, "bot": None, None: None}
    )
