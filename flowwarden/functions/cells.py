"""Parse the flow extractor's CSV dialect: comma-delimited, LF or CRLF line endings, no quoting or trimming."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    get,
    lit,
    replace,
    split,
    translate,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from flowwarden.functions.times import parse_year_first_timestamp

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)
_TITLE_CHARACTERS = string.ascii_uppercase + " /"
_SNAKE_CASE_CHARACTERS = string.ascii_lowercase + "__"

# Candidate types for schema inference, narrowest first. Each numeric type widens the ones before it.
CELL_TYPES = ("integer", "long", "double", "timestamp", "string")


def normalize_column_name(name: str) -> str:
    """Normalize a title-case or snake-case column name to snake case: ``Flow Byts/s`` becomes ``flow_byts_s``."""
    return name.translate(str.maketrans(_TITLE_CHARACTERS, _SNAKE_CASE_CHARACTERS))


def normalize_header(header: Column) -> Column:
    """Split a header line into snake-case column names."""
    return split_cells(translate(header, _TITLE_CHARACTERS, _SNAKE_CASE_CHARACTERS))


def lines(content: Column) -> Column:
    """Split file content into non-empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def extract_header_line(content: Column) -> Column:
    """Return the first non-empty line of a file, or null if there is none."""
    return get(lines(content), 0)


def split_cells(line: Column) -> Column:
    """Split a line into cells on every comma."""
    return split(line, ",")


def is_number(cell: Column) -> Column:
    """Check whether a cell is numeric: integer, decimal or scientific notation, ``NaN`` or infinity."""
    return cell.rlike(_NUMBER_PATTERN)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if invalid. Stricter than a cast: ``2.0`` is not an integer."""
    if isinstance(data_type, IntegralType):
        return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(is_number(cell), cell.try_cast(data_type))
    return cell.try_cast(data_type)


def cell_type_rank(cell: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that can represent a non-empty cell."""
    rank = CELL_TYPES.index
    integral_rank = (
        when(cell.try_cast("int").isNotNull(), rank("integer"))
        .when(cell.try_cast("long").isNotNull(), rank("long"))
        .otherwise(rank("double"))
    )
    return (
        when(cell.rlike(_INTEGER_PATTERN), integral_rank)
        .when(is_number(cell), rank("double"))
        .when(parse_year_first_timestamp(cell).isNotNull(), rank("timestamp"))
        .otherwise(rank("string"))
    )
