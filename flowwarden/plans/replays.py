"""Replay entire stored tables through the streaming jobs and return their final output tables.

When ``output_dir`` is set, a replay's files, checkpoint and output table are persisted in a directory keyed by a
fingerprint of its input and settings. Repeating the same call resumes an interrupted replay, while different input
or settings start a new one.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType

from flowwarden.functions.times import HOUR_SECONDS, epoch_micros, period_index
from flowwarden.operators import alert_log
from flowwarden.operators.captures import CAPTURE_SUFFIX, filter_capture_files
from flowwarden.operators.csv_files import get_file_sizes
from flowwarden.operators.normalize import (
    drop_null_addresses,
    filter_timed_flows,
    filter_to_device,
)
from flowwarden.plans.deployment import deployed_model
from flowwarden.schema import (
    ALERT_COLUMNS,
    NARROW_RECORD_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.alert_table import with_embedded_database
from flowwarden.sources.filesystem import fingerprint, join
from flowwarden.sources.flow_csv import QUOTED_FORMAT, read_flows, save_schema
from flowwarden.sources.folders import stream_folder
from flowwarden.sources.tables import read_table
from flowwarden.streaming import alerts
from flowwarden.streaming.captures import build_capture_conversion_job
from flowwarden.streaming.dashboard import build_alert_dashboard_job
from flowwarden.streaming.detector import build_live_detector
from flowwarden.streaming.packet_flows import build_packet_flows_job
from flowwarden.streaming.replay import Replay, assign_quantile_buckets
from flowwarden.workspace import (
    get_persistent_folder,
    create_run_folder,
    scratch_folder,
)

# Flow columns required by the rate rules, and packet columns required for flow assembly.
_RATE_COLUMNS = (
    "timestamp",
    "src_ip",
    "dst_ip",
    "dst_port",
    "tot_fwd_pkts",
    "tot_bwd_pkts",
)
_PACKET_COLUMNS = (
    "ts",
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "protocol",
    "length",
)
# Limit the rows per file because multiline CSV files are not splittable across tasks.
_FLOWS_PER_FILE = 200_000


def _assign_replay_batches(rows: DataFrame, column: str, settings: Settings) -> Column:
    is_timestamp = isinstance(rows.schema[column].dataType, TimestampNTZType)
    return assign_quantile_buckets(
        rows,
        epoch_micros(col(column)) if is_timestamp else col(column),
        settings.replay_batches,
    )


@contextmanager
def _open_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    name: str,
    settings: Settings,
    *options: object,
) -> Iterator[tuple[Replay, str]]:
    """Yield a ``Replay`` for a table in ``data_dir``, along with the job's output path."""
    if settings.output_dir:
        version = fingerprint(
            spark, join(data_dir, f"{table}.parquet"), settings, *options
        )
        base_dir = join(settings.output_dir, name, version)
        yield Replay(spark, join(base_dir, "replay")), join(base_dir, "table")
    else:
        with scratch_folder(spark, "replay") as base_dir:
            yield Replay(spark, base_dir), create_run_folder(spark, name)


def _build_replay_settings(
    replay: Replay, schema: StructType, settings: Settings
) -> Settings:
    """Save the schema and return settings that configure a job to stream the replay's CSV files with it."""
    schema_path = join(replay.state_dir, "flow_schema.json")
    save_schema(replay.spark, schema, schema_path)
    return replace(
        settings,
        csv_dir=replay.inbox,
        schema_path=schema_path,
        state_dir=replay.state_dir,
    )


def live_detection_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the flows through the live detector as CSV files, and return the latest stored alert for each window.

    Uses the same code path as ``flowwarden detect``, so a model or thresholds can be backtested on historical data.
    Alerts are written to ``replay_db_url`` if set, or to a dedicated table otherwise, and never to ``db_url``.
    """
    flows = read_table(spark, data_dir, "flows")
    settings = replace(
        settings,
        csv_dialect="multiline",
        model_path=deployed_model(spark, data_dir, settings),
    )
    with _open_replay(spark, data_dir, "flows", "live_detection", settings) as (
        replay,
        output_path,
    ):
        batch_index = _assign_replay_batches(flows, "arrived_at", settings)
        replay.of_rows(
            flows,
            batch_index,
            RECORD_COLUMNS,
            "csv",
            maxRecordsPerFile=_FLOWS_PER_FILE,
            **QUOTED_FORMAT,
        )
        settings = with_embedded_database(
            spark,
            replace(settings, db_url=settings.replay_db_url, output_dir=output_path),
        )
        stored_alerts = replay.run(
            build_live_detector(
                spark, _build_replay_settings(replay, RECORD_SCHEMA, settings)
            )
        )
    return alert_log.get_current_alerts(stored_alerts).select(*ALERT_COLUMNS)


def stream_csv_rate_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the extractor's raw CSV files and upsert the device's port-scan and flood alerts.

    Fields are mapped by position to the saved narrow schema, and malformed files do not fail the stream. Maintains
    ``csv_rate_alerts``, with one row per window and source.
    """
    files = read_table(spark, data_dir, "csv_files", spread=True)
    settings = replace(settings, csv_pattern="*", csv_dialect="raw", strict_types=True)
    with _open_replay(spark, data_dir, "csv_files", "csv_rate_alerts", settings) as (
        replay,
        output_path,
    ):
        replay.of_rows(
            files,
            _assign_replay_batches(files, "modified_at", settings),
            ["content"],
            "text",
            maxRecordsPerFile=1,
        )
        replay_settings = _build_replay_settings(replay, NARROW_RECORD_SCHEMA, settings)
        flows = filter_timed_flows(
            drop_null_addresses(
                filter_to_device(
                    read_flows(spark, replay_settings, streaming=True),
                    settings.device_ip,
                )
            )
        )
        return replay.run(
            alerts.upsert_current_alerts(
                flows, output_path, replay.checkpoint_dir, settings
            )
        )


def stream_alert_updates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batch_seconds: int = 12 * HOUR_SECONDS,
) -> DataFrame:
    """Append a new version of a window's rate alert, based on running totals, whenever a batch updates that window.

    This shows what consumers of the append-only table saw, and when. Flows are batched by arrival time into intervals
    of ``batch_seconds``, and each row in ``alert_updates`` is tagged with its ``batch_start``.
    """
    flows = read_table(spark, data_dir, "flows")
    batch_index = period_index(col("arrived_at"), batch_seconds)
    with _open_replay(
        spark, data_dir, "flows", "alert_updates", settings, batch_seconds
    ) as (replay, output_path):
        stream = filter_timed_flows(
            drop_null_addresses(
                replay.stream(flows, batch_index, ["arrived_at", *_RATE_COLUMNS])
            )
        )
        return replay.run(
            alerts.alert_updates(
                stream, output_path, replay.checkpoint_dir, settings, batch_seconds
            )
        )


def stream_alert_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the labelled flows and upsert one alert per window and host pair.

    Consumers of ``upserted_alerts`` do not need to deduplicate updated windows. The final table equals ``rule_alerts``.
    """
    flows = read_table(spark, data_dir, "labeled_flows")
    batch_index = _assign_replay_batches(flows, "record_id", settings)
    columns = [*_RATE_COLUMNS, "protocol", "label"]
    with _open_replay(
        spark, data_dir, "labeled_flows", "upserted_alerts", settings
    ) as (replay, output_path):
        stream = filter_timed_flows(
            drop_null_addresses(replay.stream(flows, batch_index, columns))
        )
        return replay.run(
            alerts.upsert_current_alerts(
                stream, output_path, replay.checkpoint_dir, settings, vote="label"
            )
        )


def stream_sliding_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    slide_seconds: int = 5,
) -> DataFrame:
    """Evaluate the rate rules over sliding windows of the flow stream to detect bursts that span a window boundary.

    A window starts every ``slide_seconds``, so one burst may raise several alerts. Maintains ``sliding_alerts``.
    """
    flows = read_table(spark, data_dir, "flows")
    with _open_replay(
        spark, data_dir, "flows", "sliding_alerts", settings, slide_seconds
    ) as (replay, output_path):
        stream = filter_timed_flows(
            drop_null_addresses(
                replay.stream(
                    flows,
                    _assign_replay_batches(flows, "arrived_at", settings),
                    _RATE_COLUMNS,
                )
            )
        )
        job = alerts.upsert_current_alerts(
            stream,
            output_path,
            replay.checkpoint_dir,
            settings,
            slide_seconds=slide_seconds,
        )
        return replay.run(job)


def stream_closed_window_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    lateness_seconds: int = 600,
) -> DataFrame:
    """Emit each rate alert once, when its window closes, and quarantine flows arriving outside the allowed time range.

    Alerts are delayed by ``lateness_seconds``, but state stays bounded. Maintains ``alerts`` and ``refused``, with all
    their columns, under ``closed_windows``. Windows still open when the replay ends are not emitted.
    """
    flows = read_table(spark, data_dir, "flows")
    with _open_replay(
        spark, data_dir, "flows", "closed_windows", settings, lateness_seconds
    ) as (replay, output_path):
        stream = replay.stream(
            flows, _assign_replay_batches(flows, "arrived_at", settings)
        )
        job = alerts.append_closed_window_alerts(
            stream, output_path, replay.checkpoint_dir, settings, lateness_seconds
        )
        return replay.run(job)


def stream_packet_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream packets in capture order and incrementally sessionize them into flows.

    Flows are not split at batch boundaries, and late packets are still merged into their flow. Maintains
    ``streamed_flows``, in which endpoint ``a`` is the one that sorts first by IP address and port.
    """
    packets = read_table(spark, data_dir, "packets")
    with _open_replay(spark, data_dir, "packets", "streamed_flows", settings) as (
        replay,
        output_path,
    ):
        stream = replay.stream(
            packets,
            _assign_replay_batches(packets, "packet_id", settings),
            _PACKET_COLUMNS,
        )
        return replay.run(
            build_packet_flows_job(
                stream,
                output_path,
                replay.checkpoint_dir,
                settings.flow_timeout_seconds,
            )
        )


def stream_capture_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert pending captures, newest first, skipping those already converted, and return the conversion ledger.

    Captures are staged as files to use the same code path as ``flowwarden convert-new``. Output goes to ``csv``, where
    completed files are never overwritten. Each capture's outcome is ``ok``, ``empty``, ``failed`` or ``skipped``.
    """
    captures = filter_capture_files(
        read_table(spark, data_dir, "capture_files", spread=True)
    )
    csv_sizes = get_file_sizes(read_table(spark, data_dir, "csv_files"))
    csv_dir = get_persistent_folder(spark, "csv", settings.output_dir)
    with _open_replay(
        spark, data_dir, "capture_files", "conversion_ledger", settings
    ) as (replay, output_path):
        replay.of_files(
            captures, -_assign_replay_batches(captures, "modified_at", settings)
        )
        stream = stream_folder(spark, replay.inbox, CAPTURE_SUFFIX)
        return replay.run(
            build_capture_conversion_job(
                stream, csv_sizes, csv_dir, output_path, replay.state_dir, escaped=True
            )
        )


def stream_alert_dashboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update hourly totals per attack from the alert log, counting each updated window only once.

    Maintains ``current_alerts`` and ``totals`` under ``dashboard``. If an alert's verdict changes, it moves to the new
    attack's total.
    """
    stored_alerts = read_table(spark, data_dir, "alert_log")
    with _open_replay(spark, data_dir, "alert_log", "dashboard", settings) as (
        replay,
        output_path,
    ):
        stream = replay.stream(
            stored_alerts,
            _assign_replay_batches(stored_alerts, "inserted_at", settings),
        )
        return replay.run(
            build_alert_dashboard_job(stream, output_path, replay.checkpoint_dir)
        )
