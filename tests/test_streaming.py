"""Tests for streaming jobs: micro-batch output and exactly-once processing across restarts and crashes."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from flowwarden.operators.normalize import filter_timed_flows
from flowwarden.plans import sql
from flowwarden.plans.catalog import JOBS
from flowwarden.schema import TABLE_SCHEMAS
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources import filesystem
from flowwarden.sources.versioned_table import VersionedTable
from flowwarden.streaming import alerts
from flowwarden.streaming.dashboard import build_alert_dashboard_job
from flowwarden.streaming.packet_flows import build_packet_flows_job
from tests.support import (
    ATTACKER,
    DEVICE,
    assert_same_rows,
    at,
    collect_rows,
    write_table,
    write_tables,
)


class FileStreamHarness:
    """A streaming file source with output and checkpoint paths for the job under test."""

    def __init__(self, spark, base_dir, table_name: str) -> None:
        self._inbox = base_dir / "inbox"
        self._name = table_name
        self._numbers = count()
        self._inbox.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            str(self._inbox)
        )
        self.paths = str(base_dir / "table"), str(base_dir / "checkpoint")

    def deliver(self, job, *records: dict) -> None:
        write_table(self._inbox / f"{next(self._numbers)}.parquet", self._name, records)
        job.catch_up()

    def deliver_and_crash(self, job, *records: dict, after: tuple[object, str]) -> None:
        """Fail the job after a write but before the checkpoint commit, then restart it."""
        original_write = getattr(*after)

        def write_then_fail(*args) -> None:
            original_write(*args)
            raise OSError("lost power")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost power"
        ):
            patch.setattr(*after, write_then_fail)
            self.deliver(job, *records)
        job.catch_up()


def make_flow(
    offset_seconds: float, packet_count: int, arrival: float | None = None, **overrides
) -> dict:
    timestamps = {
        "timestamp": str(at(offset_seconds)),
        "arrived_at": at(offset_seconds if arrival is None else arrival),
    }
    return (
        {"src_ip": ATTACKER, "dst_ip": DEVICE, "tot_fwd_pkts": packet_count}
        | timestamps
        | overrides
    )


def test_alert_updates_emit_only_windows_affected_by_batch(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "flows")
    job = alerts.alert_updates(
        filter_timed_flows(harness.stream), *harness.paths, DEFAULTS, batch_seconds=60
    )
    harness.deliver(job, make_flow(0, 999))
    assert not list((tmp_path / "table").iterdir())
    harness.deliver_and_crash(
        job,
        make_flow(1, 1, arrival=61),
        make_flow(70, 1000),
        after=(filesystem, "publish"),
    )
    harness.deliver(job, make_flow(2, 0, arrival=90_000))
    assert_same_rows(
        collect_rows(job.read(), "batch_start", "window_start", "flow_count"),
        [(at(60), at(0), 2), (at(60), at(70), 1), (at(90_000), at(0), 3)],
    )


def test_upsert_replaces_and_removes_alerts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "flows")
    job = alerts.upsert_current_alerts(
        filter_timed_flows(harness.stream), *harness.paths, DEFAULTS
    )
    harness.deliver(job, make_flow(0, 1000), make_flow(10, 1000), make_flow(20, 1000))
    port_scan_flows = [make_flow(11, 0, dst_port=port) for port in range(50)]
    harness.deliver_and_crash(
        job, make_flow(1, -1), *port_scan_flows, after=(VersionedTable, "replace")
    )
    assert_same_rows(
        collect_rows(job.read(), "window_start", "rule_attack_name", "flow_count"),
        [(at(10), "PortScan", 51), (at(20), "DoS_HighRate", 1)],
    )


def test_window_is_emitted_once_when_it_closes(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "flows")
    job = alerts.append_closed_window_alerts(
        harness.stream, *harness.paths, DEFAULTS, lateness_seconds=600
    )
    harness.deliver(
        job,
        make_flow(0, 1000),
        make_flow(609.999999, 1),
        make_flow(99_999, 1, arrival=5),
        make_flow(0, 1, src_ip=None),
    )
    assert collect_rows(job.read()) == []
    harness.deliver(
        job, make_flow(9.999999, 1, arrival=609.999999), make_flow(610, 1000)
    )
    assert collect_rows(job.read(), "window_start", "pkt_count") == [(at(0), 1001)]
    harness.deliver(
        job, make_flow(5, 1, arrival=700), make_flow(700, 1, timestamp=None)
    )
    assert collect_rows(job.read(), "window_start", "pkt_count") == [(at(0), 1001)]
    rejection_reasons = collect_rows(
        spark.read.parquet(str(tmp_path / "table" / "refused")), "refusal"
    )
    assert sorted(rejection_reasons) == [
        ("early",),
        ("late",),
        ("no_address",),
        ("no_time",),
    ]


def test_late_packet_merges_two_flows_across_hour_boundary(spark, tmp_path):
    def make_packet(
        offset_seconds: int, src_ip: str = ATTACKER, dst_ip: str = DEVICE
    ) -> dict:
        return {
            "ts": at(offset_seconds),
            "src_ip": src_ip,
            "src_port": 1,
            "dst_ip": dst_ip,
            "dst_port": 1,
            "protocol": 6,
        }

    harness = FileStreamHarness(spark, tmp_path, "packets")
    job = build_packet_flows_job(harness.stream, *harness.paths, timeout_seconds=120)
    harness.deliver(job, make_packet(500), make_packet(740), make_packet(20_000))
    assert job.read().count() == 3
    harness.deliver_and_crash(
        job, make_packet(620, DEVICE, ATTACKER), after=(VersionedTable, "replace")
    )
    assert_same_rows(
        collect_rows(
            job.read(), "flow_start", "flow_end", "packet_count", "packets_from_a"
        ),
        [(at(500), at(740), 3, 2), (at(20_000), at(20_000), 1, 1)],
    )


def test_dashboard_reclassifies_updated_alert_and_ignores_stale_version(
    spark, tmp_path
):
    def make_alert(alert_id: int, attack_name: str) -> dict:
        alert_key = {"window_start": at(0), "src_ip": ATTACKER, "dst_ip": DEVICE}
        return alert_key | {
            "id": alert_id,
            "rule_attack_name": attack_name,
            "flow_count": alert_id,
        }

    harness = FileStreamHarness(spark, tmp_path, "alert_log")
    job = build_alert_dashboard_job(harness.stream, *harness.paths)
    harness.deliver(job, make_alert(5, "PortScan"))
    harness.deliver_and_crash(
        job, make_alert(9, "Bot"), after=(VersionedTable, "merge")
    )
    assert collect_rows(job.read()) == [(at(minutes=-50), "Bot", 1, 9, 0)]
    harness.deliver(job, make_alert(7, "Heartbleed"))
    assert collect_rows(job.read()) == [(at(minutes=-50), "Bot", 1, 9, 0)]


def test_late_packet_preserves_other_partitions_and_conversations(spark, tmp_path):
    def make_packet(offset_hours: int, src_port: int, protocol: int = 6) -> dict:
        endpoints = {
            "src_ip": ATTACKER,
            "src_port": src_port,
            "dst_ip": DEVICE,
            "dst_port": 1,
        }
        return endpoints | {"ts": at(hours=offset_hours), "protocol": protocol}

    harness = FileStreamHarness(spark, tmp_path, "packets")
    job = build_packet_flows_job(harness.stream, *harness.paths, timeout_seconds=120)
    harness.deliver(
        job, make_packet(0, 1), make_packet(0, 2), make_packet(1, 1), make_packet(2, 2)
    )
    files_before = set(job.read().inputFiles())
    harness.deliver(job, make_packet(0, 1), make_packet(-5, 1, protocol=1))
    assert (len(files_before), len(files_before & set(job.read().inputFiles()))) == (
        3,
        2,
    )
    assert sorted(collect_rows(job.read(), "packet_count")) == [(1,), (1,), (1,), (2,)]


def test_late_alert_rewrites_only_affected_hourly_partition(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "flows")
    job = alerts.upsert_current_alerts(
        filter_timed_flows(harness.stream), *harness.paths, DEFAULTS
    )
    harness.deliver(
        job, make_flow(600, 1000), make_flow(4200, 1000), make_flow(7800, 1000)
    )
    files_before = set(job.read().inputFiles())
    harness.deliver(job, make_flow(601, 1))
    assert (len(files_before), len(files_before & set(job.read().inputFiles()))) == (
        3,
        2,
    )


def test_replay_uses_fresh_state_when_input_changes(spark, tmp_path):
    for packet_count in (1000, 2000):
        data_dir = write_tables(
            tmp_path / str(packet_count), flows=[make_flow(0, packet_count)]
        )
        updates_df = JOBS["stream_alert_updates"](
            spark, data_dir, Settings(output_dir=str(tmp_path / "output"))
        )
        assert collect_rows(updates_df, "pkt_count") == [(packet_count,)]
