"""Tests that output tables commit each batch exactly once and recover from partial writes."""

import csv
from dataclasses import replace
from datetime import datetime
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import raise_error

from flowwarden.plans import sql
from flowwarden.plans.alerts import alert_report_rollup, alert_store_append
from flowwarden.plans.catalog import JOBS
from flowwarden.schema import ALERT_COLUMNS, STORED_ALERT_SCHEMA
from flowwarden.settings import ConfigurationError, Settings
from flowwarden.sources.alert_store import AlertStore, AlertFilter
from flowwarden.sources.alert_table import (
    DIALECTS,
    open_alert_table,
    build_table_ddl,
    with_embedded_database,
)
from flowwarden.sources.batch_log import BatchId, BatchLog
from flowwarden.sources.versioned_table import VersionedTable
from tests.support import (
    ATTACKER,
    DEVICE,
    assert_same_rows,
    at,
    read_records,
    collect_rows,
    run_sql,
    make_input_df,
    write_tables,
)

SCHEMA = "ts timestamp_ntz, value int"
JOB_FAILURES = (PySparkException, Py4JJavaError)


def make_daily_df(spark, value: int, *day_offsets: int) -> DataFrame:
    return spark.createDataFrame(
        [(at(days=offset), value) for offset in day_offsets], SCHEMA
    )


def with_task_failure(df: DataFrame) -> DataFrame:
    return df.union(df.withColumn("value", raise_error("a task fails").cast("int")))


def make_alerts_df(spark, *src_ips: str | None, start: int = 0) -> DataFrame:
    alert = {
        "window_start": at(start),
        "window_end": at(start + 10),
        "dst_ip": DEVICE,
        "flow_count": 200,
    }
    alert |= {"rule_label_id": 1, "rule_attack_name": "DoS_HighRate"}
    return make_input_df(
        spark, "alert_log", [alert | {"src_ip": src_ip} for src_ip in src_ips]
    ).select(*ALERT_COLUMNS)


@pytest.fixture(params=["files", "database"])
def alert_settings(request, spark, tmp_path) -> Settings:
    settings = Settings(state_dir=str(tmp_path))
    return (
        with_embedded_database(spark, settings)
        if request.param == "database"
        else settings
    )


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), SCHEMA)
    with pytest.raises(JOB_FAILURES):
        batch_log.append(with_task_failure(make_daily_df(spark, 1, 0)), BatchId("job"))
    assert collect_rows(batch_log.read()) == []
    batch_log.append(make_daily_df(spark, 2, 0), BatchId("job"))
    batch_log.append(make_daily_df(spark, 3, 0), BatchId("job"))
    assert collect_rows(batch_log.read()) == [(at(0), 2)]


def test_versioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "ts")
    table.replace([], make_daily_df(spark, 1, 0, 1, 2))
    with pytest.raises(JOB_FAILURES):
        table.replace(table.periods(), with_task_failure(make_daily_df(spark, 9, 0)))
    table.replace(table.periods()[1:], make_daily_df(spark, 2, 1))
    assert_same_rows(
        VersionedTable(spark, str(tmp_path), SCHEMA, "ts").read(),
        [(at(0), 1), (at(days=1), 2)],
    )


def test_versioned_table_skips_committed_batches_across_runs(spark, tmp_path):
    for value, batch_id in enumerate(
        [
            BatchId("a", 0),
            BatchId("a", 0),
            BatchId("a", 1),
            BatchId("b", 0),
            BatchId("a", 1),
        ]
    ):
        table = VersionedTable(spark, str(tmp_path), SCHEMA, "ts")
        table.merge(
            make_daily_df(spark, value, 0),
            lambda existing_df, new_df: existing_df.union(new_df),
            batch_id,
        )
    assert_same_rows(collect_rows(table.read(), "value"), [(0,), (2,), (3,)])


def test_versioned_table_vacuums_only_files_written_by_same_instance(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA, "ts").replace(
        [], make_daily_df(spark, 0, 0)
    )
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "ts")
    for value in range(4):
        table.replace([], make_daily_df(spark, value, 0))
    assert previous_run_dir.exists()
    assert len(list((tmp_path / "data").iterdir())) == 3


@pytest.mark.parametrize(
    ("name", "source", "arrival"),
    [
        ("flow_archive_merge", "flows", "arrived_at"),
        ("current_alerts_merge", "alert_log", "inserted_at"),
    ],
)
def test_daily_merge_resumes_from_previous_run(
    spark, awkward_dir, tmp_path, name, source, arrival
):
    initial_records = [
        record
        for record in read_records(awkward_dir, source)
        if record[arrival] < at(700)
    ]
    settings = Settings(output_dir=str(tmp_path / "output"))
    for data_dir in (
        write_tables(tmp_path / "so_far", **{source: initial_records}),
        awkward_dir,
        awkward_dir,
    ):
        merged_df = JOBS[name](spark, data_dir, settings)
    assert_same_rows(merged_df, run_sql(awkward_dir, sql.load_statement(name)))


@pytest.mark.parametrize("part", ["lowest ids", "random"])
@pytest.mark.parametrize(
    ("name", "source", "key"),
    [
        ("flow_archive_merge", "flows", "flow_id"),
        ("current_alerts_merge", "alert_log", "id"),
    ],
)
def test_daily_merge_includes_rows_with_tied_or_out_of_order_timestamps(
    spark, awkward_dir, tmp_path, name, source, key, part
):
    records = sorted(read_records(awkward_dir, source), key=lambda record: record[key])
    half = len(records) // 2
    initial_records = (
        records[:half] if part == "lowest ids" else Random(1).sample(records, half)
    )
    settings = Settings(output_dir=str(tmp_path / "output"))
    JOBS[name](
        spark, write_tables(tmp_path / "first", **{source: initial_records}), settings
    )
    assert_same_rows(
        JOBS[name](spark, awkward_dir, settings),
        run_sql(awkward_dir, sql.load_statement(name)),
    )

    files_before = set(tmp_path.rglob("*"))
    JOBS[name](spark, awkward_dir, settings)
    assert set(tmp_path.rglob("*")) == files_before


def test_alert_table_append_is_idempotent_and_quarantines_invalid_alerts(
    spark, alert_settings
):
    first_df = make_alerts_df(spark, ATTACKER, f"{ATTACKER} ", None)
    second_df = make_alerts_df(spark, "o'", start=9600)
    open_alert_table(spark, alert_settings).append(first_df, BatchId("job", 0))
    reopened_table = open_alert_table(spark, alert_settings)
    reopened_table.append(first_df, BatchId("job", 0))
    reopened_table.append(second_df, BatchId("job", 1))

    stored_df = reopened_table.read()
    assert stored_df.schema.simpleString() == STORED_ALERT_SCHEMA.simpleString()
    assert_same_rows(
        collect_rows(stored_df, *ALERT_COLUMNS),
        first_df.union(second_df).filter("src_ip IS NOT NULL"),
    )
    assert collect_rows(
        stored_df.filter("id = 3 AND inserted_at IS NOT NULL"), "src_ip"
    ) == [("o'",)]
    assert_same_rows(reopened_table.rejects.read(), first_df.filter("src_ip IS NULL"))


def test_empty_batch_writes_nothing(spark, alert_settings, tmp_path):
    alert_table = open_alert_table(spark, alert_settings)
    alert_table.append(make_alerts_df(spark), BatchId("job"))
    assert collect_rows(alert_table.read()) == []
    assert not list(tmp_path.glob("ids_alerts*/*"))


def test_database_deduplicates_alerts_from_retried_tasks(spark, tmp_path):
    alert_table = open_alert_table(
        spark, with_embedded_database(spark, Settings(state_dir=str(tmp_path)))
    )
    alert_table.append(make_alerts_df(spark, ATTACKER, ATTACKER), BatchId("job"))
    assert alert_table.read().count() == 1


@pytest.mark.parametrize(
    "wrong", [{"db_url": "jdbc:other:alerts"}, {"db_table": "two words"}]
)
def test_invalid_database_settings_raise_configuration_error(spark, tmp_path, wrong):
    settings = with_embedded_database(spark, Settings(state_dir=str(tmp_path)))
    with pytest.raises(ConfigurationError, match=next(iter(wrong))):
        open_alert_table(spark, replace(settings, **wrong))


def test_postgresql_ddl_includes_constraints_and_lookup_indexes():
    create_table, *indexes = build_table_ddl("alerts", DIALECTS["postgresql"])["alerts"]
    assert "src_ip TEXT NOT NULL" in create_table
    assert "flow_count BIGINT NOT NULL, pkt_count BIGINT," in create_table
    assert len(indexes) == 3


def test_store_appends_new_alerts_to_existing_day(spark, tmp_path):
    def make_flows(*offsets_seconds: int) -> list[dict]:
        flow = {"dst_ip": DEVICE, "label": "Heartbleed"}
        return [
            flow | {"timestamp": at(offset), "src_ip": src_ip}
            for offset in offsets_seconds
            for src_ip in (ATTACKER, None)
        ]

    settings = Settings(output_dir=str(tmp_path / "output"))
    for offsets_seconds in ([0], [0, 10], [0, 10]):
        stored_df = alert_store_append(
            spark,
            write_tables(
                tmp_path / "tables", labeled_flows=make_flows(*offsets_seconds)
            ),
            settings,
        )
    assert_same_rows(
        collect_rows(stored_df, "id", "window_start"), [(1, at(0)), (2, at(10))]
    )
    assert (
        spark.read.parquet(str(tmp_path / "output" / "ids_alerts_rejected")).count()
        == 2
    )


def test_retry_clears_rows_staged_before_crash(spark, tmp_path, monkeypatch):
    def stage_then_fail(writer, *args) -> None:
        original_jdbc(writer, *args)
        raise OSError("lost power")

    settings = with_embedded_database(spark, Settings(state_dir=str(tmp_path)))
    original_jdbc = DataFrameWriter.jdbc
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr(DataFrameWriter, "jdbc", stage_then_fail)
        open_alert_table(spark, settings).append(
            make_alerts_df(spark, ATTACKER), BatchId("job")
        )
    open_alert_table(spark, settings).append(
        make_alerts_df(spark, ATTACKER), BatchId("job")
    )
    assert open_alert_table(spark, settings).read().count() == 1
    jdbc_properties = {"driver": DIALECTS["derby"].jdbc_class}
    assert (
        spark.read.jdbc(
            settings.db_url, "ids_alerts_staging", properties=jdbc_properties
        ).count()
        == 0
    )


def test_lookup_store_and_lookups_match_sql_regardless_of_batching(
    spark, awkward_dir, tmp_path
):
    records = read_records(awkward_dir, "alert_log")
    settings = Settings(output_dir=str(tmp_path))
    initial_dir = write_tables(
        tmp_path / "first", alert_log=Random(1).sample(records, len(records) // 2)
    )
    for data_dir in (initial_dir, awkward_dir, awkward_dir):
        index_df = JOBS["alert_lookup_store"](spark, data_dir, settings)
    assert_same_rows(
        index_df, run_sql(awkward_dir, sql.load_statement("alert_lookup_store"))
    )

    store = AlertStore(spark, str(tmp_path / "alert_lookup_store"))
    filters_by_job = {
        "alerts_in_time_range": AlertFilter(datetime(2025, 3, 1), datetime(2025, 3, 8)),
        "alerts_by_attack": AlertFilter(rule_attack_name="PortScan"),
        "alerts_for_host_pair": AlertFilter(src_ip=ATTACKER, dst_ip=DEVICE),
    }
    for name, alert_filter in filters_by_job.items():
        assert_same_rows(
            store.look_up(alert_filter), run_sql(awkward_dir, sql.load_statement(name))
        )


def test_lookup_prunes_date_partitions(spark, tmp_path):
    alert_table = open_alert_table(spark, Settings(state_dir=str(tmp_path)))
    alert_table.append(
        make_alerts_df(spark, ATTACKER).union(
            make_alerts_df(spark, "other", start=600)
        ),
        BatchId("job"),
    )
    for alert_filter in (AlertFilter(start=at(600)), AlertFilter(src_ip="other")):
        matched_df = alert_table.look_up(alert_filter)
        assert collect_rows(matched_df, "src_ip") == [("other",)]
        assert [path.split("/")[-2] for path in matched_df.inputFiles()] == [
            "alert_date=2025-03-09"
        ]
    assert alert_table.look_up(AlertFilter(rule_attack_name="Bot")).inputFiles() == []


def test_quarantine_result_is_read_from_output_files(spark, awkward_dir, tmp_path):
    checks_df = JOBS["ip_address_quarantine"](
        spark, awkward_dir, Settings(output_dir=str(tmp_path))
    )
    assert {str(tmp_path) in path for path in checks_df.inputFiles()} == {True}


def test_saved_scaler_does_not_require_labeled_flows(spark, awkward_dir, tmp_path):
    JOBS["feature_scaler_fit"](spark, awkward_dir, Settings(output_dir=str(tmp_path)))
    (scaler_path,) = (tmp_path / "feature_scaling").iterdir()
    flows_only_dir = write_tables(
        tmp_path / "tables", flows=read_records(awkward_dir, "flows")
    )
    scaled_df = JOBS["scaled_feature_vectors"](
        spark, flows_only_dir, saved_scaling=str(scaler_path)
    )
    assert_same_rows(
        scaled_df, run_sql(awkward_dir, sql.load_statement("scaled_feature_vectors"))
    )


def test_report_is_exported_as_csv_with_a_header(spark, awkward_dir, tmp_path):
    report_df = alert_report_rollup(
        spark, awkward_dir, Settings(output_dir=str(tmp_path))
    )
    exported_rows = []
    for path in tmp_path.glob("alert_report/*/*.csv"):
        header, *rows = csv.reader(path.read_text().splitlines(keepends=True))
        assert header == report_df.columns
        exported_rows += rows
    assert_same_rows(
        exported_rows,
        [
            ["" if value is None else str(value) for value in row]
            for row in collect_rows(report_df)
        ],
    )
