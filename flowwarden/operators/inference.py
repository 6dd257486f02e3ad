"""Infer column types from flow CSV files, given as rows of ``file_name`` and ``content``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    nullifzero,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from flowwarden.functions.cells import (
    CELL_TYPES,
    cell_type_rank,
    split_cells,
    normalize_header,
)
from flowwarden.functions.numbers import zero_if_null
from flowwarden.operators.captures import CSV_SUFFIX
from flowwarden.operators.csv_files import (
    explode_data_lines,
    explode_non_empty_cells,
    with_header,
)
from flowwarden.schema import RECORD_COLUMNS
from flowwarden.workspace import checkpoint

_WIDEST_NUMERIC_RANK = CELL_TYPES.index("double")


class SchemaInferenceResult(NamedTuple):
    """A report with one row per column, and the schema derived from it."""

    columns: DataFrame
    schema: StructType


def _filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_name").endswith(CSV_SUFFIX))


def _rank_cell_types(files_with_header: DataFrame, *passthrough_cols: str) -> DataFrame:
    lines = explode_data_lines(files_with_header, "header", *passthrough_cols).filter(
        col("line") != col("header")
    )
    return explode_non_empty_cells(lines, *passthrough_cols).withColumn(
        "rank", cell_type_rank(col("cell"))
    )


def _common_type() -> Column:
    """Return the narrowest common type of a group's ranked cells. Mixed timestamps and numbers widen to string."""
    max_rank = F.max("rank")
    is_compatible = (max_rank <= _WIDEST_NUMERIC_RANK) | (max_rank == F.min("rank"))
    return (
        when(is_compatible, get(lit(list(CELL_TYPES)), max_rank))
        .otherwise("string")
        .alias("data_type")
    )


def _type_or_string() -> Column:
    return coalesce("data_type", lit("string")).alias("data_type")


def infer_first_file_column_types(files: DataFrame) -> DataFrame:
    """Infer column names and types from the first CSV file by name. Raise ``FileNotFoundError`` if there is none."""
    (file_name,) = _filter_csv_files(files).agg(F.min("file_name")).first()
    if file_name is None:
        raise FileNotFoundError(
            f"the CSV folder has no file whose name ends in {CSV_SUFFIX}"
        )
    csv_file = with_header(files.filter(col("file_name") == file_name))
    columns = csv_file.select(
        "file_name",
        posexplode(split_cells(col("header"))).alias("position", "column_name"),
    )
    types = _rank_cell_types(csv_file).groupBy("position").agg(_common_type())
    return columns.join(types, "position", "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        _type_or_string(),
        lit(True).alias("is_nullable"),
    )


def infer_merged_column_types(files: DataFrame) -> DataFrame:
    """Infer a common type for each normalized column name across all CSV files, regardless of column position."""
    csv_files = with_header(_filter_csv_files(files)).withColumn(
        "names", normalize_header(col("header"))
    )
    columns = (
        csv_files.select(explode(array_distinct("names")).alias("column_name"))
        .groupBy("column_name")
        .agg(count("*").alias("file_count"))
    )
    types = (
        _rank_cell_types(csv_files, "names")
        .groupBy(get("names", "position").alias("column_name"))
        .agg(
            _common_type(),
            count("*").alias("filled_cells"),
            count_if(col("rank") <= _WIDEST_NUMERIC_RANK).alias("numeric_cells"),
        )
    )
    counts = (
        zero_if_null(name).alias(name) for name in ("filled_cells", "numeric_cells")
    )
    return columns.join(types, "column_name", "left").select(
        "column_name", _type_or_string(), "file_count", *counts
    )


def infer_schema_from_first_file(files: DataFrame) -> SchemaInferenceResult:
    """Infer the schema from the first CSV file by name, preserving its column names and order."""
    columns = checkpoint(infer_first_file_column_types(files)).orderBy("column_no")
    return SchemaInferenceResult(columns, _build_schema(columns))


def infer_schema_from_all_files(files: DataFrame) -> SchemaInferenceResult:
    """Infer a merged schema from all CSV files, with normalized names: record columns in order, then any others."""
    position = nullifzero(array_position(lit(list(RECORD_COLUMNS)), col("column_name")))
    columns = checkpoint(infer_merged_column_types(files)).orderBy(
        position.asc_nulls_last(), "column_name"
    )
    return SchemaInferenceResult(columns, _build_schema(columns))


def _build_schema(columns: DataFrame) -> StructType:
    rows = columns.select("column_name", "data_type").collect()
    types = {name: DataType.fromDDL(name) for name in CELL_TYPES}
    return StructType([StructField(name, types[data_type]) for name, data_type in rows])
