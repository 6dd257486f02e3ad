"""Audit, schema inference and ingestion jobs for the extractor's CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from flowwarden.operators import csv_files, inference
from flowwarden.schema import NARROW_RECORD_SCHEMA
from flowwarden.settings import DEFAULTS, Settings
from flowwarden.sources.filesystem import join
from flowwarden.sources.flow_csv import save_schema
from flowwarden.sources.tables import read_table
from flowwarden.workspace import checkpoint, create_run_folder

_log = logging.getLogger(__name__)


def _schema_path(spark: SparkSession, settings: Settings) -> str:
    return join(
        create_run_folder(spark, "schema", settings.output_dir), "flow_schema.json"
    )


def flow_schema_inference(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer the flow schema from the first CSV file in sort order, and save it as JSON for the detector.

    Returns each column with the narrowest type that fits its values. A single small file can cause floating-point
    columns to be inferred as integers; ``schema_over_all_files`` is safer.
    """
    column_types, schema = inference.infer_schema_from_first_file(
        read_table(spark, data_dir, "csv_files")
    )
    save_schema(spark, schema, _schema_path(spark, settings))
    return column_types


def schema_over_all_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer a merged schema from all CSV files, so that no column type is too narrow, and save it as JSON.

    Columns are matched by normalized name regardless of position. Returns each column name with its type and the
    number of files and values it was inferred from.
    """
    column_types, schema = inference.infer_schema_from_all_files(
        read_table(spark, data_dir, "csv_files", spread=True)
    )
    save_schema(spark, schema, _schema_path(spark, settings))
    return column_types


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the record columns, since positional parsing can misalign values.

    The ``verdict`` is ``ok``, ``renamed`` (harmless), ``reordered``, ``different`` or ``no_header``.
    ``first_mismatch`` identifies the first column that differs.
    """
    return csv_files.check_headers(read_table(spark, data_dir, "csv_files"))


def csv_naming_unify(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize CSV files with any column naming or order into model input, and write a table of rejected files.

    Returns one row per line with a parseable timestamp. Files missing a timestamp or IP address column are recorded
    in ``rejected_files``, with their missing and available columns.
    """
    rejected_files = csv_files.find_rejected_files(
        read_table(spark, data_dir, "csv_files")
    )
    rejected_files.write.parquet(
        create_run_folder(spark, "rejected_files", settings.output_dir)
    )
    return csv_files.unify_files(read_table(spark, data_dir, "csv_files", spread=True))


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line with the narrow schema inferred from a small sample, and count the failed casts."""
    return csv_files.parse_typed_lines(
        read_table(spark, data_dir, "csv_files", spread=True), NARROW_RECORD_SCHEMA
    )


def csv_type_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values silently cast to null by the narrow schema inferred from a small sample.

    Returns one row per numeric column. ``recoverable_cells`` counts numbers that a wider type would have preserved;
    the remaining cast failures are malformed values.
    """
    return csv_files.count_cast_failures(
        read_table(spark, data_dir, "csv_files", spread=True), NARROW_RECORD_SCHEMA
    )


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each CSV file and flag files that are empty, unreadable or malformed.

    ``ragged_rows`` counts lines whose field count differs from the header's. Logs the number of valid files.
    """
    audit = checkpoint(csv_files.audit_files(read_table(spark, data_dir, "csv_files")))
    _log.info(
        "%d of %d CSV files are ok",
        *audit.agg(count_if(col("outcome") == "ok"), count("*")).first()
    )
    return audit
