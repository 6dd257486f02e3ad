"""Operational CLI commands that run against the configured directories, model and database.

Each command takes ``(spark, settings)`` and returns a report DataFrame. Its keyword arguments become CLI options.
"""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from flowwarden import conversion
from flowwarden.model import evaluation, training
from flowwarden.model.classifier import FlowClassifier
from flowwarden.operators import alert_log, captures, csv_files, inference
from flowwarden.operators.normalize import require_columns, normalize_column_names
from flowwarden.schema import STANDARD_SCHEMA
from flowwarden.session import LARGE_STATE_OPTIONS, set_defaults
from flowwarden.settings import Settings
from flowwarden.sources import filesystem
from flowwarden.sources.alert_store import AlertStore, AlertFilter
from flowwarden.sources.alert_table import open_alert_table
from flowwarden.sources.filesystem import join
from flowwarden.sources.flow_csv import save_schema
from flowwarden.sources.folders import read_folder, read_text_folder, stream_folder
from flowwarden.sources.ring import CaptureRingBuffer
from flowwarden.sources.tables import create_literal_table
from flowwarden.streaming.captures import (
    build_capture_conversion_job,
    build_capture_retention_job,
)
from flowwarden.streaming.detector import build_live_detector
from flowwarden.streaming.sinks import StreamingJob
from flowwarden.workspace import checkpoint, require_shared_storage

_log = logging.getLogger(__name__)
DEFAULT_MODEL_PATH = "model"
DEFAULT_SCHEMA_PATH = "flow_schema.json"


def _require_shared_state(spark: SparkSession, settings: Settings) -> None:
    require_shared_storage(
        spark, state_dir=settings.state_dir, output_dir=settings.output_dir
    )


def _path_if_exists(spark: SparkSession, path: str) -> str | None:
    return path if filesystem.exists(spark, path) else None


def _stream_new_captures(spark: SparkSession, settings: Settings) -> DataFrame:
    return stream_folder(
        spark,
        settings.capture_dir,
        captures.CAPTURE_SUFFIX,
        settings.max_files_per_batch,
    )


def _run(job: StreamingJob, once: bool) -> DataFrame:
    if once:
        job.catch_up()
    else:
        job.follow()
    return job.read()


def retain(spark: SparkSession, settings: Settings, *, once: bool = False) -> DataFrame:
    """Watch the capture directory and retain the latest chunks of device and broker packets in a ring buffer."""
    _require_shared_state(spark, settings)
    ring_buffer = CaptureRingBuffer(
        spark, join(settings.tables_dir, "capture_ring"), settings
    )
    return _run(
        build_capture_retention_job(
            _stream_new_captures(spark, settings),
            ring_buffer,
            join(settings.state_dir, "retention"),
        ),
        once,
    )


def pending(spark: SparkSession, settings: Settings) -> DataFrame:
    """List the captures that have no completed CSV file, newest first."""
    queue = captures.build_conversion_queue(
        read_folder(spark, settings.capture_dir), read_folder(spark, settings.csv_dir)
    )
    return queue.orderBy("queue_no")


def convert_all(spark: SparkSession, settings: Settings) -> DataFrame:
    """Convert every file in the capture directory to a flow CSV file and report the outcome per file."""
    return conversion.convert_all(
        read_folder(spark, settings.capture_dir), settings.csv_dir
    )


def convert_latest(spark: SparkSession, settings: Settings) -> DataFrame:
    """Convert the latest capture to a flow CSV file, unless that file already exists."""
    return conversion.convert_latest(
        read_folder(spark, settings.capture_dir), settings.csv_dir
    )


def convert_new(
    spark: SparkSession, settings: Settings, *, once: bool = False
) -> DataFrame:
    """Watch the capture directory and convert each new file once, newest first."""
    _require_shared_state(spark, settings)
    job = build_capture_conversion_job(
        _stream_new_captures(spark, settings),
        read_folder(spark, settings.csv_dir),
        settings.csv_dir,
        join(settings.tables_dir, "conversion_ledger"),
        join(settings.state_dir, "conversion"),
    )
    return _run(job, once)


def audit(spark: SparkSession, settings: Settings) -> DataFrame:
    """List the files in the CSV directory that are empty, truncated or have misaligned columns."""
    files = read_text_folder(spark, settings.csv_dir)
    report = csv_files.audit_files(files).join(
        csv_files.check_headers(files), "file_name"
    )
    return report.filter(
        "outcome != 'ok' OR ragged_rows > 0 OR verdict NOT IN ('ok', 'renamed')"
    )


def infer_schema(
    spark: SparkSession, settings: Settings, *, all_files: bool = False
) -> DataFrame:
    """Infer the flow schema from the first file (or all files) in the CSV directory and save it for the detector."""
    files = read_text_folder(spark, settings.csv_dir)
    columns, schema = (
        inference.infer_schema_from_all_files(files)
        if all_files
        else inference.infer_schema_from_first_file(files)
    )
    save_schema(spark, schema, settings.schema_path or DEFAULT_SCHEMA_PATH)
    return columns


def write_schema(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write the standard flow schema to an editable file. No sample data is required."""
    save_schema(spark, STANDARD_SCHEMA, settings.schema_path or DEFAULT_SCHEMA_PATH)
    columns = [(field.name, field.dataType.typeName()) for field in STANDARD_SCHEMA]
    return create_literal_table(spark, columns, "column_name string, data_type string")


def train(
    spark: SparkSession,
    settings: Settings,
    labelled: str,
    *,
    csv: bool = False,
    trees: int = training.DEFAULT_SIZE.trees,
    depth: int = training.DEFAULT_SIZE.depth,
) -> DataFrame:
    """Train the detection model on labelled Parquet or CSV flows, holding out one fifth for evaluation."""
    model_path = settings.model_path or DEFAULT_MODEL_PATH
    if filesystem.exists(spark, model_path):
        raise FileExistsError(
            f"there is a model at {model_path} already; set model_path to a new folder"
        )
    flows = normalize_column_names(
        spark.read.csv(labelled, header=True) if csv else spark.read.parquet(labelled)
    )
    require_columns(flows, "label")
    if "record_id" not in flows.columns:
        # Duplicate flows hash to the same ID, which prevents leakage between the training and test sets.
        flows = checkpoint(flows.withColumn("record_id", xxhash64(struct("*"))))
    train_flows, test_flows = training.split_train_test(flows)
    training.train(
        train_flows,
        training.ForestSize(trees, depth),
        partitions=settings.training_partitions,
    ).save(spark, model_path)
    return evaluation.class_metrics(
        FlowClassifier.load(spark, model_path).classify(test_flows)
    )


def detect(spark: SparkSession, settings: Settings, *, once: bool = False) -> DataFrame:
    """Watch the CSV directory, classify the device's inbound flows, and append alerts to the alert table.

    Uses the configured model and schema, falling back to the output of ``train`` and ``infer-schema`` in the
    working directory, and then to the built-in defaults.
    """
    _require_shared_state(spark, settings)
    set_defaults(spark, LARGE_STATE_OPTIONS)
    model_path = settings.model_path or _path_if_exists(spark, DEFAULT_MODEL_PATH)
    schema_path = settings.schema_path or _path_if_exists(spark, DEFAULT_SCHEMA_PATH)
    job = build_live_detector(
        spark, replace(settings, model_path=model_path, schema_path=schema_path)
    )
    _log.info("Watching %s for flows to %s", settings.csv_dir, settings.device_ip)
    return alert_log.get_latest_alerts(_run(job, once))


def alerts(
    spark: SparkSession,
    settings: Settings,
    *,
    count: int = 20,
    attack: str | None = None,
    source: str | None = None,
    destination: str | None = None,
    since: str | None = None,
    until: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Show the latest stored alerts, optionally filtered by attack, source, destination or UTC time range.

    Reads the detector's alert table unless ``store`` points to another alert store directory. A count of 0 returns
    every matching alert with all columns.
    """
    start, end = (
        datetime.fromisoformat(bound) if bound else None for bound in (since, until)
    )
    table = AlertStore(spark, store) if store else open_alert_table(spark, settings)
    matching_alerts = table.look_up(
        AlertFilter(start, end, attack, source, destination)
    )
    return (
        alert_log.get_latest_alerts(matching_alerts, count)
        if count
        else matching_alerts
    )
