"""Helpers for building test tables and comparing query results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flowwarden.plans import sql
from flowwarden.schema import TABLE_SCHEMAS
from flowwarden.settings import DEFAULTS

DEVICE = DEFAULTS.device_ip
BROKER = DEFAULTS.broker_ip
ATTACKER = "10.0.0.66"
START = datetime(2025, 3, 8, 23, 50)


def at(seconds: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from ``START``, which is ten minutes before midnight."""
    return START + timedelta(seconds=seconds, **more)


def _to_arrow_table(table_name: str, records: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name].toNullable())
    )


def make_input_df(
    spark: SparkSession, table_name: str, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), TABLE_SCHEMAS[table_name].toNullable()
    )


def write_table(path: Path, table_name: str, records: Sequence[Mapping]) -> None:
    """Write one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, records), path)


def write_tables(data_dir: Path, **records_by_table: Sequence[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            records_by_table.get(table_name, ()),
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query on the input tables. It can reference the library's SQL statements as ``{{name}}``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        return pa.table(connection.sql(sql.expand_subqueries(statement)))


def collect_rows(
    result: DataFrame | pa.Table | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Collect a result as plain tuples, optionally selecting a subset of its columns."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").collect()
    elif isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names),
            strict=True,
        )
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.4e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _values_match(*pair)
    ]
    assert not mismatches, "got {}\nnot {}".format(*mismatches[0])
    assert len(actual) == len(expected), f"got {len(actual)} rows, not {len(expected)}"
