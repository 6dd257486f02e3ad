"""Spark configuration defaults for these jobs. None of these options affect results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A detector that retains state for every window outgrows the heap, so store its state on disk with RocksDB.
LARGE_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without Hadoop's native library, the default checkpoint file manager spawns several processes for every
# state file it writes to local disk.
_LOCAL_STATE_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# These can only be set at session startup. The last two keep a streaming query from recompiling the same code for
# every micro-batch and from capturing the call site of every column it builds.
_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    """Set the options that are not already configured on the session and return their keys."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    return missing_keys


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply session defaults tuned for wide rows and many small files."""
    options = {
        # Whole-stage codegen over all flow columns can generate a method above the JVM's 8,000-byte JIT limit,
        # which then runs four times slower. With this limit Spark splits the method instead.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Cap Arrow batch size: 10,000 rows of file contents or text would be buffered in both the JVM and Python.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        # Otherwise Spark launches one task per file in a micro-batch just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(16, spark.sparkContext.defaultParallelism)
        ),
    }
    set_defaults(spark, options)


@contextmanager
def with_defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Like ``set_defaults``, but scoped to the ``with`` block."""
    added_keys = set_defaults(spark, options)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


@contextmanager
def starting_stream(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults within the ``with`` block. A query started inside it retains them afterwards."""
    options = LARGE_STATE_OPTIONS
    if runs_in_one_process(spark):
        # Spark never coalesces state store partitions, and each one writes files in every micro-batch.
        options = _LOCAL_STATE_OPTIONS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    with with_defaults(spark, options):
        yield


def build_session(
    app_name: str, log_level: str = "WARN", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from ``spark-submit`` or ``options``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_OPTIONS, **(options or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(log_level)
    apply_session_defaults(spark)
    return spark
