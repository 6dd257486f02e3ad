"""An append-only Parquet table with exactly-once batch writes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowwarden.sources import filesystem


class BatchId(NamedTuple):
    """Idempotency key for a batch: the writer's name and its increasing sequence number."""

    writer: str
    number: int = 0

    @property
    def name(self) -> str:
        """The batch id as a string, zero-padded so that a writer's batches sort in sequence order."""
        return f"{self.writer}-{self.number:08d}"


class BatchLog:
    """A table with one ``batch=<writer>-<number>`` partition per batch, readable by any Parquet reader."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self.path = path
        self._schema = schema
        filesystem.make_folder(spark, path)

    def _folder(self, batch_id: BatchId) -> str:
        return filesystem.join(self.path, f"batch={batch_id.name}")

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch has been committed."""
        return filesystem.exists(self._spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append the rows atomically, unless the batch is already committed."""
        if not self.holds(batch_id):
            with filesystem.drafting(
                self._spark, self._folder(batch_id)
            ) as staging_dir:
                df.write.parquet(staging_dir)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._spark.read.schema(self._schema).parquet(self.path).drop("batch")
