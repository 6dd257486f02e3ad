"""A Parquet-backed ring buffer that retains the latest chunks of a device's traffic, one slot per chunk.

New chunks overwrite the files in the slots of evicted chunks, and unused files are rewritten with zero rows.
The buffer tracks its files in a manifest and writes to no others. Changes are staged before any slot is
modified, so an interrupted write can be completed when the buffer is reopened after a crash.
"""

import json
import math
import posixpath
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    format_string,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from flowwarden.functions.times import epoch_micros
from flowwarden.operators.captures import retain_latest_chunks, filter_host_traffic
from flowwarden.schema import PACKET_SCHEMA
from flowwarden.settings import ConfigurationError, Settings
from flowwarden.sources import filesystem
from flowwarden.sources.batch_log import BatchId
from flowwarden.sources.filesystem import ManagedFolder, join
from flowwarden.sources.folders import arrow_uri
from flowwarden.sources.tables import create_literal_table

_PACKETS_PER_FILE = 1_000_000


class CaptureRingBuffer:
    """A ring buffer stored at ``path`` that resumes from any existing state. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings) -> None:
        self._spark = spark
        self._path = path
        self._settings = settings
        self._notes = join(path, "_ring.json")
        self._schema = f"chunk_start timestamp_ntz, {PACKET_SCHEMA.toDDL()}"
        # "chunks" lists the start, slot and packet count of each chunk; "files" lists the active data files.
        self._state = {
            "chunk_seconds": None,
            "chunks": [],
            "files": [],
            "batch": None,
            "unfinished": None,
        }
        if filesystem.exists(spark, self._notes):
            self._state = json.loads(filesystem.read_text(spark, self._notes))
        self._finish()

    def read(self) -> DataFrame:
        """Return the retained packets, with ``chunk_start`` as the first column."""
        return self._read(self._state["files"])

    def add(self, packets: DataFrame, batch: BatchId | None = None) -> None:
        """Add packets and evict expired chunks. Skip the packets if ``batch`` is the last applied batch."""
        self._finish()
        if self._state["chunk_seconds"] not in (None, self._settings.chunk_seconds):
            raise ConfigurationError(
                f"the ring in {self._path} has chunk_seconds of {self._state['chunk_seconds']}"
            )
        if batch is None or self._state["batch"] != list(batch):
            self._take(packets, self._state["chunks"], batch)

    def refill(self, packets: DataFrame) -> None:
        """Overwrite the buffer with the latest chunks of ``packets``."""
        self._take(packets, [], None)

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return create_literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(join(self._path, name) for name in files)
        )

    def _take(
        self,
        packets: DataFrame,
        existing_chunks: list[list[int]],
        batch: BatchId | None,
    ) -> None:
        settings = self._settings
        start = epoch_micros(col("chunk_start")).alias("start")
        captured = (
            filter_host_traffic(packets, settings.capture_hosts)
            .select(*PACKET_SCHEMA.names)
            .dropna(subset="ts")
        )
        captured = retain_latest_chunks(
            captured, settings.chunk_seconds, settings.chunks_kept
        )
        incoming = dict(captured.groupBy(start).count().collect())

        sizes = {chunk: size for chunk, _, size in existing_chunks}
        latest = sorted(sizes.keys() | incoming.keys())[-settings.chunks_kept :]
        sizes = {
            chunk: sizes.get(chunk, 0) + incoming.get(chunk, 0) for chunk in latest
        }
        retained = {chunk: slot for chunk, slot, _ in existing_chunks if chunk in sizes}
        free_slots = (slot for slot in count() if slot not in retained.values())
        slots = {
            chunk: retained[chunk] if chunk in retained else next(free_slots)
            for chunk in latest
        }

        write_plan = [
            (c, slots[c], math.ceil(sizes[c] / _PACKETS_PER_FILE))
            for c in latest
            if c in incoming
        ]
        output_files = [
            f"slot={slot}/part-{part}.parquet"
            for _, slot, parts in write_plan
            for part in range(parts)
        ]
        unchanged_files = self._files_of(
            {slot for chunk, slot in retained.items() if chunk not in incoming}
        )
        existing_packets = self._read(
            self._files_of(
                {slot for chunk, slot in retained.items() if chunk in incoming}
            )
        )

        slot_lookup = broadcast(
            create_literal_table(
                self._spark, write_plan, "start long, slot long, parts long"
            )
        )
        merged = (
            captured.unionByName(existing_packets)
            .select("*", start)
            .join(slot_lookup, "start")
        )
        staging_dir = ManagedFolder(self._spark, self._path, "_draft")
        merged.select(
            *captured.columns, _assign_file_number().alias("file")
        ).write.parquet(staging_dir.path)
        self._note(
            chunk_seconds=settings.chunk_seconds,
            chunks=[[chunk, slots[chunk], sizes[chunk]] for chunk in latest],
            files=[*unchanged_files, *output_files],
            batch=batch and list(batch),
            unfinished=[
                staging_dir.name,
                sorted(
                    {*self._state["files"], *output_files}.difference(unchanged_files)
                ),
            ],
        )
        self._finish()
        staging_dir.remove()

    def _files_of(self, slots: set[int]) -> list[str]:
        return [
            name
            for name in self._state["files"]
            if int(posixpath.dirname(name).removeprefix("slot=")) in slots
        ]

    def _note(self, **updates) -> None:
        self._state |= updates
        filesystem.write_text(self._spark, self._notes, json.dumps(self._state))

    def _finish(self) -> None:
        """Complete any pending write by copying the staged rows to their slot files. This is idempotent."""
        if not self._state["unfinished"]:
            return
        (staging_name, files), uri = self._state["unfinished"], arrow_uri(
            self._spark, self._path
        )

        def write_slot_file(key: pa.Table, rows: pa.Table) -> pa.Table:
            fs, root = FileSystem.from_uri(uri)
            path = posixpath.join(root, key["name"][0].as_py())
            fs.create_dir(posixpath.dirname(path))
            pq.write_table(rows.drop_columns("file"), path, filesystem=fs)
            return key

        target_files = create_literal_table(
            self._spark, zip(files), "name string"
        ).groupBy("name")
        staged = self._spark.read.schema(f"{self._schema}, file string").parquet(
            join(self._path, staging_name)
        )
        target_files.cogroup(staged.groupBy("file")).applyInArrow(
            write_slot_file, "name string"
        ).count()
        self._note(unfinished=None)


def _assign_file_number() -> Column:
    """Distribute a chunk's rows evenly across its files, avoiding skew even for a flood of identical packets."""
    part = pmod(xxhash64(monotonically_increasing_id()), "parts")
    return format_string("slot=%d/part-%d.parquet", "slot", part)
