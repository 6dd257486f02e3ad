"""Audit and parse flow CSV files with unreliable headers.

``files`` has one row per file, with its ``file_name`` and its text as ``content``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    nanvl,
    nullif,
    nullifzero,
    octet_length,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, NumericType, StructType

from flowwarden.functions.cells import (
    split_cells,
    extract_header_line,
    is_number,
    lines,
    normalize_column_name,
    normalize_header,
    parse_cell,
)
from flowwarden.functions.evaluation import evaluate_once
from flowwarden.functions.numbers import zero_if_null
from flowwarden.operators.normalize import ADDRESS_COLUMNS, filter_timed_flows
from flowwarden.schema import FEATURES, RECORD_COLUMNS
from flowwarden.sources.tables import create_literal_table

REQUIRED_COLUMNS = ("timestamp", *ADDRESS_COLUMNS)


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, or null if the file has no lines."""
    return files.withColumn("header", extract_header_line(col("content")))


def explode_data_lines(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode files into one row per ``line`` after the header, with a 1-based ``line_no`` and ``keep_columns``."""
    numbered_lines = files.select(
        *keep_columns, posexplode(lines(col("content"))).alias("line_no", "line")
    )
    return numbered_lines.filter(col("line_no") > 0)


def split_lines(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Apply ``explode_data_lines`` and split each line into an array of ``cells``."""
    return explode_data_lines(files, *keep_columns).select(
        *keep_columns, "line_no", evaluate_once(split_cells(col("line"))).alias("cells")
    )


def cast_cells(schema: StructType) -> list[Column]:
    """Cast ``cells`` to the schema's columns by position. Empty, missing or unparseable cells become null."""
    return [
        parse_cell(expr(f"nullif(get(cells, {position}), '')"), field.dataType).alias(
            field.name
        )
        for position, field in enumerate(schema)
    ]


def explode_non_empty_cells(data_lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each ``line`` into one row per non-empty ``cell``, with its 0-based ``position``."""
    return data_lines.select(
        *keep_columns, posexplode(split_cells(col("line"))).alias("position", "cell")
    ).filter("cell != ''")


def get_file_sizes(files: DataFrame) -> DataFrame:
    """Return each file's ``byte_count``, or null if the file is unreadable."""
    return files.select(
        "file_name", octet_length("content").cast("long").alias("byte_count")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's size, data row count, and number of rows whose column count differs from the header's."""
    line_widths = files.select(
        "file_name",
        octet_length("content").cast("long").alias("byte_count"),
        transform(
            lines(coalesce("content", lit(""))), lambda line: size(split_cells(line))
        ).alias("widths"),
    )
    line_count = size("widths")
    outcome = (
        when(col("byte_count").isNull(), "unreadable")
        .when(line_count == 0, "empty")
        .when(line_count == 1, "header_only")
        .otherwise("ok")
    )
    return line_widths.select(
        "file_name",
        outcome.alias("outcome"),
        "byte_count",
        greatest(line_count - 1, lit(0)).cast("long").alias("row_count"),
        size(F.filter("widths", lambda width: width != get("widths", 0)))
        .cast("long")
        .alias("ragged_rows"),
    )


def _coalesce_to_empty_array(header_cells: Column) -> Column:
    return coalesce(header_cells, array().cast("array<string>"))


def check_headers(
    files: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Compare each file's header with the expected columns, to which cells are mapped by position."""
    columns = [
        normalize_column_name(name).replace("cwe_flag_count", "cwr_flag_count")
        for name in columns
    ]
    expected, actual = lit(columns), col("names")
    headers = with_header(files).select(
        "file_name",
        "header",
        transform(
            _coalesce_to_empty_array(normalize_header(col("header"))),
            lambda name: when(name == "cwe_flag_count", "cwr_flag_count").otherwise(
                name
            ),
        ).alias("names"),
    )
    matched_count = size(array_intersect(expected, actual))
    verdict = (
        when(col("header").isNull(), "no_header")
        .when(col("header") == ",".join(columns), "ok")
        .when(actual == expected, "renamed")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("different")
    )
    position_matches = zip_with(
        actual, expected, lambda name, expected_name: name.eqNullSafe(expected_name)
    )
    return headers.select(
        "file_name",
        verdict.alias("verdict"),
        size(actual).alias("column_count"),
        (len(columns) - matched_count).alias("missing_count"),
        (size(actual) - matched_count).alias("extra_count"),
        nullifzero(array_position(position_matches, False))
        .cast("int")
        .alias("first_mismatch"),
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that lack columns required by ``unify_files``, listing their missing and present columns."""
    header = col("header")
    missing = array_except(
        lit(list(REQUIRED_COLUMNS)), _coalesce_to_empty_array(normalize_header(header))
    )
    return (
        with_header(files)
        .select(
            "file_name",
            missing.alias("missing_columns"),
            _coalesce_to_empty_array(split_cells(header)).alias("present_columns"),
        )
        .filter(size("missing_columns") > 0)
    )


def unify_files(files: DataFrame) -> DataFrame:
    """Parse each file by its own header into a common schema of event time, addresses and cleaned features.

    If several columns normalize to the same name, prefer the leftmost in title case, or in lower case for
    addresses. Lines without an event time and files reported by ``find_rejected_files`` are dropped.
    """
    header = col("header")
    preferred_names = zip_with(
        split_cells(header),
        normalize_header(header),
        lambda raw_name, name: when(
            raw_name.rlike("[A-Z]") != name.isin(*ADDRESS_COLUMNS), name
        ),
    )
    # Candidates list the preferred spellings first and all spellings as a fallback, so use the first match.
    position_exprs = (
        f"(array_position(candidates, '{name}') - 1) % (size(candidates) div 2)"
        for name in (*REQUIRED_COLUMNS, *FEATURES)
    )
    files_with_positions = (
        with_header(files)
        .withColumn("candidates", concat(preferred_names, normalize_header(header)))
        .withColumn(
            "positions", expr(f"CAST(array({', '.join(position_exprs)}) AS array<int>)")
        )
    )
    required_count = len(REQUIRED_COLUMNS)
    rows = (
        explode_data_lines(files_with_positions, "file_name", "positions")
        .withColumn(
            "cells",
            when(
                array_min(F.slice("positions", 1, required_count)) >= 0,
                split_cells(col("line")),
            ),
        )
        .withColumns(
            {
                name: get("cells", get("positions", index))
                for index, name in enumerate(REQUIRED_COLUMNS)
            }
        )
    )
    features = transform(
        F.slice("positions", required_count + 1, len(FEATURES)),
        lambda position: nanvl(
            zero_if_null(parse_cell(get("cells", position), DoubleType())), lit(0.0)
        ),
    )
    addresses = (nullif(name, lit("")).alias(name) for name in ADDRESS_COLUMNS)
    return filter_timed_flows(rows).select(
        "file_name", "line_no", "ts", *addresses, features.alias("features")
    )


def parse_typed_lines(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line by mapping its cells to the schema by position, ignoring the file's header.

    ``lost_cells`` counts the non-empty cells that fail to cast or lie beyond the schema's last column.
    """
    non_empty_count = size(array_remove("cells", "")).alias("lost_cells")
    typed_lines = split_lines(files, "file_name").select(
        "file_name", "line_no", *cast_cells(schema), non_empty_count
    )
    non_null_flags = array_remove(
        array(*(isnotnull(name) for name in schema.names)), False
    )
    return typed_lines.withColumn(
        "lost_cells", col("lost_cells") - size(non_null_flags)
    )


def count_cast_failures(files: DataFrame, schema: StructType) -> DataFrame:
    """Count the cells per numeric column that become null when the files are read with a stored schema."""
    numeric_fields = {
        position: field
        for position, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    }
    cell, cast_failed = col("cell"), lit(False)
    for data_type in dict.fromkeys(field.dataType for field in numeric_fields.values()):
        positions = [
            position
            for position, field in numeric_fields.items()
            if field.dataType == data_type
        ]
        cast_failed = when(
            col("position").isin(positions), parse_cell(cell, data_type).isNull()
        ).otherwise(cast_failed)

    counts = (
        explode_non_empty_cells(explode_data_lines(files, "file_name"), "file_name")
        .withColumn("lost", cast_failed)
        .groupBy("position")
        .agg(
            count("*").alias("filled_cells"),
            count_if("lost").alias("lost_cells"),
            count_if(col("lost") & is_number(cell)).alias("recoverable_cells"),
            count_distinct(when(col("lost"), col("file_name"))).alias("files_affected"),
        )
    )
    column_metadata = create_literal_table(
        files.sparkSession,
        [
            (position, field.name, field.dataType.typeName())
            for position, field in numeric_fields.items()
        ],
        "position int, column_name string, stored_type string",
    )
    return column_metadata.join(counts, "position", "left").select(
        "column_name",
        "stored_type",
        *(zero_if_null(name).alias(name) for name in counts.columns[1:]),
    )
