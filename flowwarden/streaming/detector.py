"""Live detection: read flow CSV files, classify the flows, aggregate them by window and apply the alert rules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flowwarden.model.bundle import with_bundle
from flowwarden.model.classifier import FlowClassifier
from flowwarden.operators import rules
from flowwarden.operators.normalize import (
    require_columns,
    filter_timed_flows,
    filter_to_device,
)
from flowwarden.operators.windows import compute_window_measures, with_watermark
from flowwarden.settings import Settings
from flowwarden.sources.alert_table import open_alert_table
from flowwarden.sources.batch_log import BatchId, BatchLog
from flowwarden.sources.filesystem import join
from flowwarden.sources.flow_csv import load_schema, misread_files, read_flows
from flowwarden.sources.folders import list_batch_files
from flowwarden.streaming.sinks import StreamingJob, for_each_result

_log = logging.getLogger(__name__)


def detect(
    flows: DataFrame, classifier: FlowClassifier, settings: Settings
) -> DataFrame:
    """Return alerts for the protected device from a batch or streaming DataFrame of flows."""
    require_columns(flows, "timestamp", "src_ip", "dst_ip")
    scored = classifier.classify(
        filter_timed_flows(filter_to_device(flows, settings.device_ip))
    )
    if settings.lateness_seconds is not None:
        scored = with_watermark(scored, settings.lateness_seconds)
    windows = compute_window_measures(
        scored, settings.window_seconds, "attack_name", approximate_ports=True
    )
    return rules.generate_alerts(windows, settings.thresholds)


def build_live_detector(spark: SparkSession, settings: Settings) -> StreamingJob:
    """Watch the CSV directory and append to the alert table, using the bundled model and schema by default.

    By default there is no watermark: each batch appends alerts for the windows it updated, based on their running
    aggregates, and window state is kept indefinitely. With ``lateness_seconds``, each alert is appended once,
    when its window closes, and the window's state is then evicted.

    Columns are mapped by position. Files with mismatched headers trigger a warning and are listed in ``misread_files``.
    """
    settings = with_bundle(spark, settings)
    flows = read_flows(spark, settings, streaming=True)
    schema = load_schema(spark, settings.schema_path)
    classifier = FlowClassifier.load(
        spark, settings.model_path, dictionary_names=settings.dictionary_names
    )
    alerts = detect(flows, classifier, settings)
    output_mode = "update" if settings.lateness_seconds is None else "append"
    table = open_alert_table(spark, settings)
    writer = for_each_result(
        alerts, table.append, join(settings.state_dir, "detector"), output_mode
    )
    mismatch_log = BatchLog(
        spark,
        join(settings.tables_dir, "misread_files"),
        "file_name string, verdict string",
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        writer.deliver(batch_df, batch)
        mismatched_files = misread_files(
            list_batch_files(spark, writer.checkpoint_dir, batch.number), schema
        )
        if example := mismatched_files.first():
            mismatch_log.append(mismatched_files, batch)
            _log.warning(
                "The columns of %s are not those of the schema; see %s",
                example.file_name,
                mismatch_log.path,
            )

    return StreamingJob([writer._replace(deliver=process_batch)], table.read)
