"""Tests for cleaning flow records and normalizing them to a common schema. The malformed data is synthetic."""

import math
import re

import pytest
from pyspark.sql.types import StructType

from flowwarden.operators import csv_files, normalize
from flowwarden.plans.flows import ip_address_quarantine
from flowwarden.plans.ingest import csv_typed_load
from flowwarden.schema import NARROW_RECORD_SCHEMA
from flowwarden.settings import Settings
from flowwarden.sources.tables import read_table
from tests.support import assert_same_rows, read_records, collect_rows, make_input_df


def test_title_case_columns_take_precedence_except_for_addresses(spark):
    columns = [
        "Src IP",
        "src_ip",
        "dst_port",
        "Dst Port",
        "protocol",
        "Protocol",
        "Flow Byts/s",
    ]
    normalized_df = normalize.normalize_column_names(
        spark.createDataFrame([tuple(range(7))]).toDF(*columns)
    )
    assert normalized_df.first().asDict() == {
        "src_ip": 1,
        "dst_port": 3,
        "protocol": 5,
        "flow_byts_s": 6,
    }


@pytest.mark.parametrize(("cwr_as_cwe", "expected"), [(False, 0.0), (True, 3.0)])
def test_cwr_flag_maps_to_cwe_feature_only_when_enabled(spark, cwr_as_cwe, expected):
    flows_df = normalize.normalize_column_names(
        spark.sql("SELECT 3 AS cwr_flag_count"), cwr_as_cwe=cwr_as_cwe
    )
    assert collect_rows(
        flows_df.select(normalize.feature_columns(flows_df, ["CWE Flag Count"]))
    ) == [(expected,)]


def test_feature_columns_zero_fills_missing_values_and_preserves_infinity(spark):
    values = None, math.nan, -math.inf, "1.5", "junk"
    flows_df = spark.createDataFrame(
        [values], "a int, b double, c double, d string, e string"
    )
    assert collect_rows(
        flows_df.select(normalize.feature_columns(flows_df, "abcdef"))
    ) == [(0.0, 0.0, -math.inf, 1.5, 0.0, 0.0)]


def test_missing_timestamp_error_lists_available_columns(spark):
    with pytest.raises(
        normalize.MissingColumnError, match="lack timestamp; they have id"
    ):
        normalize.filter_timed_flows(spark.range(1))


def test_rejected_files_report_missing_columns(spark):
    contents = {"good": "Timestamp,Src IP,dst_ip", "bad": "Src IP,x\n1,2", "lost": None}
    files_df = make_input_df(
        spark,
        "csv_files",
        [{"file_name": name, "content": text} for name, text in contents.items()],
    )
    assert_same_rows(
        csv_files.find_rejected_files(files_df),
        [
            ("bad", ["timestamp", "dst_ip"], ["Src IP", "x"]),
            ("lost", ["timestamp", "src_ip", "dst_ip"], []),
        ],
    )


def _cast_cell(cell: str, type_name: str):
    if type_name == "integer":
        return (
            int(cell)
            if re.fullmatch("[+-]?[0-9]+", cell) and -(2**31) <= int(cell) < 2**31
            else None
        )
    if type_name == "double":
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity", cell
        )
        return float(cell) if is_number else None
    return cell or None


def test_typed_load_matches_reference_parser(spark, data_dir):
    type_names = [field.dataType.typeName() for field in NARROW_RECORD_SCHEMA]
    expected = []
    for file in read_records(data_dir, "csv_files"):
        lines = [line for line in re.split("\r?\n", file["content"] or "") if line]
        for line_no, line in enumerate(lines[1:], 1):
            cells = line.split(",")
            values = list(map(_cast_cell, cells + [""] * len(type_names), type_names))
            unparsed_count = sum(cell != "" for cell in cells) - sum(
                value is not None for value in values
            )
            expected.append((file["file_name"], line_no, *values, unparsed_count))
    assert_same_rows(csv_typed_load(spark, data_dir), expected)


def test_quarantine_splits_flows_without_modifying_them(spark, awkward_dir, tmp_path):
    checks_df = ip_address_quarantine(
        spark, awkward_dir, Settings(output_dir=str(tmp_path))
    )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/address_check/*/{name}")
        for name in ("valid", "quarantine")
    )
    kind_columns = "src_kind", "dst_kind"
    assert_same_rows(
        collect_rows(quarantined_df, "flow_id", *kind_columns),
        checks_df.filter("quarantined").drop("quarantined"),
    )
    assert_same_rows(
        valid_df.unionByName(quarantined_df.drop(*kind_columns)),
        read_table(spark, awkward_dir, "flows"),
    )
