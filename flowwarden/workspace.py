"""Shared storage for intermediate data and results, so both survive executor loss."""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from flowwarden.session import runs_in_one_process, with_defaults
from flowwarden.settings import ConfigurationError
from flowwarden.sources.filesystem import ManagedFolder, join, qualify_path
from flowwarden.sources.tables import write_table

_log = logging.getLogger(__name__)

# A materialized step's shuffle files are never reread, but Spark would keep them until the next garbage collection.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if folder is None and not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _temporary_folder())
    return folder or sc.getCheckpointDir()


def _temporary_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="flowwarden-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def require_shared_storage(spark: SparkSession, **folders: str | None) -> None:
    """Reject node-local folders on a cluster. An explicit ``file:`` URI is assumed to be a shared mount."""
    for setting, folder in folders.items():
        if folder and not runs_in_one_process(spark) and not folder.startswith("file:"):
            if qualify_path(spark, folder).startswith("file:"):
                raise ConfigurationError(
                    f"{setting} ({folder}) is local to each machine; name a shared folder by URI"
                )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def scratch_folder(spark: SparkSession, name: str) -> ManagedFolder:
    """Return a new folder for intermediate data that is deleted when its ``with`` block exits."""
    return ManagedFolder(spark, get_shared_folder(spark), name)


@contextmanager
def step_store(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes each iteration to a table, truncating lineage and giving Spark accurate sizes."""
    step_counter = count()
    with scratch_folder(spark, "steps") as folder:

        def materialize(rows: DataFrame) -> DataFrame:
            with with_defaults(spark, _SHUFFLE_CLEANUP_OPTIONS):
                return write_table(rows, join(folder, str(next(step_counter))))

        yield materialize


def generate_run_name() -> str:
    """Generate a unique job run name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def create_run_folder(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """Return a unique output folder path for one run."""
    folder = join(parent or get_shared_folder(spark), name, generate_run_name())
    _log.info("Writing to %s", folder)
    return folder


def get_persistent_folder(spark: SparkSession, name: str, parent: str | None) -> str:
    """Return the output folder that later runs resume from. Without a ``parent``, each run gets a new folder."""
    return join(parent, name) if parent else create_run_folder(spark, name)
