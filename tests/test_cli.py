"""End-to-end CLI tests, from capture files on disk to stored alerts. All traffic is synthetic."""

import os
import time

import pytest

from flowwarden import cli, workspace
from flowwarden.plans.catalog import JOBS
from flowwarden.schema import RECORD_COLUMNS
from tests.pcap_files import build_pcap, build_frame
from tests.support import ATTACKER, DEVICE, at, collect_rows

MONTH_SECONDS = 30 * 24 * 3600


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that works under ``tmp_path``, checks the exit status and returns the output."""
    for setting in ("capture_dir", "csv_dir", "schema_path", "model_path", "state_dir"):
        monkeypatch.setenv(
            f"FLOWWARDEN_{setting.upper()}", str(tmp_path / setting.partition("_")[0])
        )
    monkeypatch.setattr(cli, "build_session", lambda *_: spark.newSession())
    (tmp_path / "capture").mkdir()

    def run_command(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def write_scan(path, second: int, ports: range) -> None:
    path.write_bytes(
        build_pcap(
            *(
                (at(second), build_frame((ATTACKER, 4444), (DEVICE, port), flags=2))
                for port in ports
            )
        )
    )
    os.utime(path, (second + 1, second + 1))


def test_retain_keeps_latest_chunks(run, spark, tmp_path, monkeypatch):
    monkeypatch.setenv("FLOWWARDEN_CHUNKS_KEPT", "1")
    write_scan(tmp_path / "capture" / "old.pcap", 0, range(2))
    write_scan(tmp_path / "capture" / "new.pcap", 15, range(3))
    run("retain", "--once", "--save", tmp_path / "saved")
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "saved")), "chunk_start")
        == [(at(10),)] * 3
    )

    (tmp_path / "capture" / "new.pcap").write_text(
        "decoded before, so never read again"
    )
    write_scan(tmp_path / "capture" / "newer.pcap", 16, range(1))
    run("retain", "--once", "--save", tmp_path / "resumed")
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "resumed")), "chunk_start")
        == [(at(10),)] * 4
    )


def test_old_and_empty_captures_are_processed_exactly_once(run, spark, tmp_path):
    write_scan(tmp_path / "capture" / "today.pcap", MONTH_SECONDS, range(1))
    run("convert-new", "--once")
    write_scan(tmp_path / "capture" / "last month.pcap", 0, range(2))
    run("convert-new", "--once")
    (tmp_path / "capture" / "no+bytes é.pcap").touch()
    for _ in range(2):
        run("convert-new", "--once")
    ledger_df = (
        spark.read.parquet(str(tmp_path / "state" / "conversion_ledger"))
        .orderBy("batch")
        .drop("batch")
    )
    assert collect_rows(ledger_df) == [
        ("today.pcap", "ok", 1),
        ("last month.pcap", "ok", 2),
        ("no+bytes é.pcap", "failed", 0),
    ]


def write_flows(path, *flows: dict, columns=RECORD_COLUMNS, age: int = 0) -> None:
    defaults = {
        "src_ip": ATTACKER,
        "dst_ip": DEVICE,
        "timestamp": at(0),
        "protocol": 17,
        "tot_fwd_pkts": 600,
    }
    lines = [
        columns,
        *([str((defaults | flow).get(name, 0)) for name in columns] for flow in flows),
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(",".join(line) + "\n" for line in lines))
    os.utime(path, (time.time() - age,) * 2)


def test_detect_processes_all_files_without_model_or_schema(
    run, spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.delenv("FLOWWARDEN_MODEL_PATH")
    monkeypatch.delenv("FLOWWARDEN_SCHEMA_PATH")
    write_flows(tmp_path / "csv" / "today.csv", {})
    run("detect", "--once")
    write_flows(tmp_path / "csv" / "old.csv", {}, age=MONTH_SECONDS)
    write_flows(
        tmp_path / "csv" / "swapped.csv",
        {},
        columns=("dst_ip", "src_ip", *RECORD_COLUMNS[2:]),
    )
    for _ in range(2):
        run("detect", "--once")
    run("alerts", "--destination", DEVICE, "--count", 1, "--save", tmp_path / "saved")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "saved")), "flow_count", "pkt_count"
    ) == [(2, 1200)]
    misread_files_df = spark.read.parquet(str(tmp_path / "state" / "misread_files"))
    assert collect_rows(misread_files_df, "file_name", "verdict") == [
        ("swapped.csv", "reordered")
    ]
    assert "swapped.csv" in caplog.text


@pytest.mark.parametrize("command", ["detect", "convert-new", "retain"])
def test_local_state_dir_is_rejected_on_cluster(run, monkeypatch, command):
    monkeypatch.setattr(workspace, "runs_in_one_process", lambda _: False)
    assert "state_dir" in run(command, "--once", status=1)


@pytest.mark.parametrize("command", ["convert-all", "convert-latest", "infer-schema"])
def test_empty_folder_is_reported_without_a_traceback(run, command):
    assert "folder has no file" in run(command, status=1)


def test_run_passes_options_to_job(run, spark, awkward_dir, tmp_path):
    run("run", "latest_alerts", awkward_dir, "--count", 3, "--save", tmp_path / "saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 3


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())
