"""Read capture and CSV directories as DataFrames with one row per file, and write files with explicit names."""

import json
import posixpath
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from flowwarden.functions.times import from_instant
from flowwarden.sources import filesystem
from flowwarden.sources.tables import create_literal_table
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

FILE_SCHEMA = (
    "file_name string, modified_at timestamp_ntz, byte_count bigint, content binary"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_WRITE_BUFFER_BYTES = 1024 * 1024
_HEAD_BYTES = 64 * 1024
_UNSAFE_NAME_PATTERN = re.compile(r"^[._]|[%/:\\*?\[\]{}\x00-\x1f]")
# By default, the file stream source ignores files more than a week older than the latest file.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to access a directory through PyArrow."""
    return _to_arrow_uri(filesystem.qualify_path(spark, folder))


def _to_arrow_uri(uri: str) -> str:
    return quote(uri, safe=string.punctuation).replace("s3a://", "s3://", 1)


def _to_file_rows(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        from_instant(col("modificationTime")).alias("modified_at"),
        col("length").alias("byte_count"),
        "content",
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``FILE_SCHEMA`` row per file, or none for a missing directory. Contents are read only if used."""
    if not filesystem.exists(spark, folder):
        return create_literal_table(spark, [], FILE_SCHEMA)
    # Spark's file scan skips zero-byte files, which are exactly the ones an audit must report.
    list_empty = partial(_list_empty_files, arrow_uri(spark, folder))
    zero_byte_df = spark.range(1, numPartitions=1).mapInArrow(
        list_empty, "file_name string, modified_at timestamp_ntz"
    )
    return _to_file_rows(spark.read.format("binaryFile").load(folder)).unionByName(
        _with_empty_content(zero_byte_df)
    )


def _list_empty_files(
    uri: str, _: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    files = fs.get_file_info(FileSelector(root))
    empty_files = [
        f
        for f in files
        if f.is_file and not f.size and not f.base_name.startswith(("_", "."))
    ]
    if empty_files:
        modified_times = [f.mtime.replace(tzinfo=None) for f in empty_files]
        yield pa.record_batch(
            {
                "file_name": [f.base_name for f in empty_files],
                "modified_at": modified_times,
            }
        )


def _with_empty_content(files: DataFrame) -> DataFrame:
    return files.withColumns({"byte_count": lit(0).cast("long"), "content": lit(b"")})


def is_finished(spark: SparkSession, folder: str, file_name: str) -> bool:
    """Return whether the ``write_named_files`` output for this name exists and is non-empty."""
    fs, root = FileSystem.from_uri(arrow_uri(spark, folder))
    return bool(fs.get_file_info(_build_file_path(root, file_name)).size)


def _build_file_path(root: str, file_name: str) -> str:
    # Escape slashes to prevent path traversal.
    return posixpath.join(root, file_name.replace("/", "%2F"))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_folder``, but decode ``content`` as UTF-8 text."""
    return read_folder(spark, folder).withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def create_stream_reader(
    spark: SparkSession, folder: str, max_files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader with no file age limit, creating the directory if it does not exist."""
    filesystem.make_folder(spark, folder)
    reader = spark.readStream.options(**_UNLIMITED_FILE_AGE_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    suffix: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files with the given suffix as they arrive, latest pending files first. See ``with_empty_files``."""
    options = {
        "pathGlobFilter": f"*{suffix}",
        "latestFirst": True,
        "recursiveFileLookup": True,
    }
    reader = create_stream_reader(spark, folder, max_files_per_batch)
    return _to_file_rows(
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_number: int
) -> DataFrame:
    """Return ``uri``, ``file_name`` and ``modified_at`` for each file in a micro-batch of a single-source stream."""

    def read_next_log_offset(batch: int) -> int:
        if batch < 0:
            return 0
        offset_log = filesystem.read_text(
            spark, filesystem.join(checkpoint_dir, "offsets", str(batch))
        )
        return json.loads(offset_log.splitlines()[-1])["logOffset"] + 1

    log_offsets = range(
        read_next_log_offset(batch_number - 1), read_next_log_offset(batch_number)
    )
    paths = [
        filesystem.join(checkpoint_dir, "sources", "0", f"{offset}{{,.compact}}")
        for offset in log_offsets
    ]
    source_log_df = spark.read.schema("path string, timestamp long, batchId long").json(
        paths
    )
    source_log_df = source_log_df.filter(col("batchId") >= log_offsets.start).distinct()
    return source_log_df.select(
        col("path").alias("uri"),
        percent_decode(substring_index("path", "/", -1)).alias("file_name"),
        from_instant(timestamp_millis("timestamp")).alias("modified_at"),
    )


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name, preserving literal plus signs."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def with_empty_files(
    files: DataFrame, checkpoint_dir: str, batch_number: int
) -> DataFrame:
    """Add zero-byte files to a ``stream_folder`` micro-batch. The stream consumes them but emits no rows for them."""
    batch_files_df = list_batch_files(files.sparkSession, checkpoint_dir, batch_number)
    zero_byte_df = (
        with_heads(batch_files_df)
        .filter(length("head") == 0)
        .select("file_name", "modified_at")
    )
    return files.unionByName(_with_empty_content(zero_byte_df))


def with_heads(files: DataFrame) -> DataFrame:
    """Add a ``head`` column with the first 64 kB of the file at each ``uri``, or null if it no longer exists."""

    def read_head(uri: str) -> bytes | None:
        fs, path = FileSystem.from_uri(_to_arrow_uri(uri))
        with suppress(FileNotFoundError), fs.open_input_stream(path) as stream:
            return stream.read(_HEAD_BYTES)
        return None

    def append_head_column(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(256)
        ):
            yield sub_batch.append_column(
                "head",
                pa.array(map(read_head, sub_batch["uri"].to_pylist()), pa.binary()),
            )

    return files.mapInArrow(
        append_head_column, files.schema.toNullable().add("head", "binary")
    )


def _write_sorted_lines(
    uri: str, header: str, keep_finished: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for file_name, lines in groupby(rows, key=itemgetter(0)):
        path = _build_file_path(root, file_name)
        if keep_finished and fs.get_file_info(path).size:
            continue
        temp_path = posixpath.join(root, f".{uuid.uuid4().hex}.tmp")
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as output:
            output.write(f"{header}\n".encode())
            output.writelines(f"{line}\n".encode() for _, line in lines)
        fs.move(temp_path, path)
        yield pa.record_batch({"file_name": [file_name]})


def write_named_files(
    df: DataFrame,
    folder: str,
    header: str,
    *,
    keep_finished: bool,
    grouped: bool = False,
) -> int:
    """Write each ``line`` to its ``file_name``, ordered by ``line_no``, and return the number of files written.

    Spark's built-in writers generate their own file names, so tasks write these files directly. Each is streamed
    to a hidden temporary file and then renamed, so readers and retried tasks never see a partial file.
    With ``keep_finished``, existing non-empty files are skipped. Set ``grouped`` to avoid a shuffle when each
    file's lines are already in a single partition.
    """
    spark = df.sparkSession
    filesystem.make_folder(spark, folder)
    write_partition = partial(
        _write_sorted_lines, arrow_uri(spark, folder), header, keep_finished
    )
    return (
        (df if grouped else df.repartition("file_name"))
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .mapInArrow(write_partition, "file_name string")
        .count()
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` to a file in its ``subfolder``. Null content produces an empty file.

    Characters in ``file_name`` that a file system or Spark would misread are escaped; ``percent_decode`` restores them.
    """
    uri = arrow_uri(files.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for subfolder, file_name, content in zip(*batch.columns, strict=True):
                fs.create_dir(parent := posixpath.join(root, subfolder.as_py()))
                escaped_name = _UNSAFE_NAME_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}", file_name.as_py()
                )
                with fs.open_output_stream(
                    posixpath.join(parent, escaped_name), compression=None
                ) as output:
                    output.write(content.as_py() or b"")
            yield batch.select(["file_name"])

    files.select("subfolder", "file_name", "content").mapInArrow(
        write_partition, "file_name string"
    ).count()
