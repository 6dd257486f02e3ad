"""Read and write Parquet tables, and create DataFrames from literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.session import apply_session_defaults
from flowwarden.sources import filesystem

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) after calling ``apply_session_defaults``.

    Set ``spread`` for jobs with expensive per-row work. The table is then repartitioned, but only if it has too
    few files and row groups to use half the cores.
    """
    apply_session_defaults(spark)
    path = filesystem.join(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if spread:
        num_files, total_bytes = filesystem.get_disk_usage(spark, path)
        if max(num_files, total_bytes / _ROW_GROUP_BYTES) < parallelism / 2:
            return df.repartition(parallelism)
    return df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return table.select(*df.columns) if partition_by else table


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics available to the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
