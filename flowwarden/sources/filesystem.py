"""File utilities for any file system that the Spark session can access (local, HDFS, object stores)."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

join = posixpath.join


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_path_without_checksum(spark: SparkSession, path: str):
    """Resolve a path, bypassing Hadoop's local checksum files, which would make it reject a manually edited file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (fs.getRawFileSystem() if "getRawFileSystem" in dir(fs) else fs), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes for a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def fingerprint(spark: SparkSession, path: str, *recipe: object) -> str:
    """Hash the file metadata under a path with the processing parameters in ``recipe``. No content is read."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    summary = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr((*summary, *recipe)).encode()).hexdigest()[:24]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a directory, excluding those Spark treats as hidden. Empty if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path_without_checksum(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_path_without_checksum(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not exist yet."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    if not fs.rename(_resolve_path(spark, draft)[1], hadoop_path):
        raise OSError(f"cannot rename {draft} to {path}")


class ManagedFolder:
    """A new, uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()


@contextmanager
def drafting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and publish it as the new directory ``path`` if the block succeeds."""
    with ManagedFolder(
        spark, posixpath.dirname(path.rstrip("/")), "_draft"
    ) as staging_dir:
        yield staging_dir
        publish(spark, staging_dir, path)


def upload(spark: SparkSession, local_folder: Path, path: str) -> None:
    """Copy a local directory to a new path that executors can read. It becomes visible only when complete."""
    with drafting(spark, path) as staging_dir:
        fs, hadoop_path = _resolve_path(spark, staging_dir)
        fs.copyFromLocalFile(
            _resolve_path(spark, f"file://{local_folder.resolve()}")[1], hadoop_path
        )
