"""A Bloom filter of bucket keys shared by multiple items, used to avoid shuffling entries in singleton buckets.

Building it shuffles eight bytes per entry: the high bits of its key, and an item fingerprint in the low bits. A byte
between them can encode the item's level, such as its length, if items with distant levels need not be compared.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from flowwarden.llm.arrays import GOLDEN_GAMMA, from_bytes, to_bytes
from flowwarden.llm.sieve import distinct_items
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import step_store

pickle_module_by_value(__name__)

# The filter uses one bit per entry, capped at 16 MB. Beyond that, its false positive rate increases.
FILTER_BITS = 1 << 27
_ITEM_BITS, TOP_LEVEL = 24, 0xFF
_ENTRIES_PER_TASK = 2_000_000
_ENTRIES_PER_CHUNK = 500_000

# Maps a batch of items to their 64-bit keys, with one column per item.
KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class SharedKeyFilter:
    """A single-hash Bloom filter and the approximate number of ``entries`` that pass it."""

    bits: Broadcast
    entries: int

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be shared by multiple items."""
        bits = self.bits.value
        bit_indices = _places(keys, 8 * len(bits))
        return (
            bits.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)


def encode_levels(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Encode each item's level into its keys, clipping levels to the range 0 to ``TOP_LEVEL``."""
    return (
        keys & ~np.uint64(TOP_LEVEL << _ITEM_BITS)
        | np.clip(levels, 0, TOP_LEVEL).astype(np.uint64) << _ITEM_BITS
    )


@contextmanager
def shared_keys(
    items: DataFrame, keys: KeyExtractor, entries: int, reach: int = 0
) -> Iterator[SharedKeyFilter]:
    """Yield a broadcast filter of the keys shared by items with different ``digest`` values.

    ``entries`` is the estimated total entry count. Keys from ``encode_levels`` count as shared only if two of their
    items are at most ``reach`` levels apart.
    """
    sc = items.sparkSession.sparkContext
    entries = max(entries, 1)
    num_partitions = math.ceil(entries / _ENTRIES_PER_TASK)
    bits = np.zeros(
        (num_partitions, math.ceil(min(entries, FILTER_BITS) / num_partitions / 8)),
        np.uint8,
    )
    packed_df = items.mapInArrow(
        partial(_partition_keys, keys, num_partitions),
        "part int, entries binary, dealt long",
    )
    shards_df = packed_df.repartitionById(num_partitions, "part").mapInArrow(
        partial(_mark_shared, *bits.shape, reach), "part int, bits binary, passing long"
    )
    # Materialise the step to release its shuffle data.
    with step_store(items.sparkSession) as store:
        shards = store(shards_df).collect()
    for shard in shards:
        bits[shard.part] = np.frombuffer(shard.bits, np.uint8)
    key_filter = SharedKeyFilter(
        sc.broadcast(bits.ravel()), sum(shard.passing for shard in shards)
    )
    try:
        yield key_filter
    finally:
        key_filter.bits.destroy()


def _places(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each key to an index in ``[0, num_buckets)``, preserving the keys' sort order."""
    return ((keys >> 32) * num_buckets >> 32).view(np.int64)


def _iter_key_chunks(
    keys: KeyExtractor, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for items in distinct_items(batches):
        item_keys = keys(items)
        fingerprints = (
            item_keys ^ items["digest"].to_numpy().view(np.uint64)
        ) * GOLDEN_GAMMA >> 64 - _ITEM_BITS
        buffer.append((item_keys ^ fingerprints).ravel())
        if sum(map(len, buffer)) >= _ENTRIES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _partition_keys(
    keys: KeyExtractor, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition each chunk of entries, keeping only the first and last entry per key and level.

    Those two are enough to detect a shared key, which limits the shuffle volume of hot keys.
    """
    for entries in _iter_key_chunks(keys, batches):
        entries.sort()
        bounds = np.searchsorted(_places(entries, parts), np.arange(parts + 1))
        endpoints = np.ones(len(entries), bool)
        endpoints[1:-1] = entries[:-2] ^ entries[2:] >= 1 << _ITEM_BITS
        endpoints = np.flatnonzero(endpoints)
        packed = to_bytes(
            entries[endpoints], np.diff(np.searchsorted(endpoints, bounds))
        )
        yield pa.record_batch(
            {
                "part": np.arange(parts, dtype=np.int32),
                "entries": packed,
                "dealt": np.diff(bounds),
            }
        )


def _mark_shared(
    parts: int, size: int, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build this partition's ``size``-byte shard of the filter."""
    if not (batches := list(batches)):
        return
    partition_id = batches[0]["part"][:1]
    num_entries = sum(batch["dealt"].to_numpy().sum() for batch in batches)
    entries = np.concatenate(
        [from_bytes(batches.pop()["entries"], np.uint64) for _ in range(len(batches))]
    )
    entries.sort()
    match_indices = np.flatnonzero(np.diff(entries >> _ITEM_BITS) <= reach) + 1
    bits = np.zeros(8 * size, bool)
    bits[
        _places(
            entries[
                match_indices[entries[match_indices] != entries[match_indices - 1]]
            ],
            parts * len(bits),
        )
        % len(bits)
    ] = True
    num_rejected = len(entries) - np.count_nonzero(
        bits.take(
            _places(entries, parts * len(bits)) - partition_id[0].as_py() * len(bits)
        )
    )
    packed = np.packbits(bits, bitorder="little").tobytes()
    yield pa.record_batch(
        {
            "part": partition_id,
            "bits": [packed],
            "passing": [num_entries - num_rejected],
        }
    )
