"""Vectorized pre-filter that drops bucket entries with no candidate match, ahead of row-by-row processing.

Each item produces dozens of entries, and nearly all are in a singleton bucket or match nothing in their bucket. Instead
of shuffling one row per entry, entries are therefore packed into one row per chunk and target partition. The filter has
no false negatives: an entry with a match (a "partner") is never dropped.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from flowwarden.llm.arrays import (
    from_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    is_run_start,
    segment_sums,
    to_bytes,
)
from flowwarden.operators.components import find_component_roots
from flowwarden.tasks import freeze_imports, pickle_module_by_value

pickle_module_by_value(__name__)

# A bucket with more entries than this in one chunk is hot. It is not co-located, and a marker tells tasks to keep all
# of its entries.
_CROWD = 1024
_PART_BYTES, _PARTS_PER_TASK = 8 << 20, 4
_CHUNK_BYTES = 16 << 20
_ROW_BYTES = 1 << 18
_ROWS_PER_BATCH = 4
_ITEMS_AT_ONCE = 2048
_ENTRIES_AT_ONCE = 8192
_TRANSPOSED_AT_ONCE = 2048
# Approximate number of pairs per call to the fast check and the slower check, respectively.
_COMPARED_AT_ONCE, _PAIRS_AT_ONCE = 24_576, 8192
# Maximum number of fast-check results to combine before extracting the candidate pairs.
_TESTS_PER_BATCH = 16

# Columnar entries. The last axis of each array indexes the entries.
Entries = dict[str, np.ndarray]


class CandidateMatcher(Protocol):
    """Assigns items to buckets and decides which entries within a bucket are candidate matches."""

    # The entry fields used by the two checks, in NumPy structured dtype format.
    fields: tuple[tuple, ...]

    def entries(
        self, items: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the item index, 64-bit bucket key and ``fields`` of each entry for a batch of items.

        Fields with one row per item apply to all of that item's entries.
        """

    def likely(self, left: Entries, right: Entries) -> np.ndarray:
        """Run the fast check on all pairs. The last two axes of the columns index the pairs and are broadcast."""

    def possible(
        self, entries: Entries, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Run the slower check on the pairs that passed ``likely``."""


def with_partner(
    items: DataFrame, partners: CandidateMatcher, entries: int
) -> DataFrame:
    """Return the ``bucket`` and ``tag`` of each entry that may have a match. ``entries`` estimates the input count.

    Items may contain duplicates, and their ``digest`` is used as the tag. Buckets with the same items after filtering
    get the same ID. ``partner`` is the minimum tag in the entry's connected component, or null for a hot bucket.

    A row may pack several items. Each column then holds their concatenated bytes, with a fixed width per item.
    """
    parts = math.ceil(max(entries, 1) * entry_bytes(partners) / _PART_BYTES)
    num_tasks = max(
        items.sparkSession.sparkContext.defaultParallelism,
        math.ceil(parts / _PARTS_PER_TASK),
    )
    partition_fn = partial(
        _partition_entries, partners, num_tasks * math.ceil(parts / num_tasks)
    )
    packed = items.mapInArrow(
        partition_fn, "part int, entries binary, marks binary"
    ).repartitionById(num_tasks, "part")
    return packed.mapInArrow(
        partial(_filter_partitions, partners), "bucket long, tag long, partner long"
    )


def entry_bytes(partners: CandidateMatcher) -> int:
    """Return the shuffle size of one entry in bytes."""
    return _entry_dtype(partners).itemsize


def _entry_dtype(partners: CandidateMatcher) -> np.dtype:
    return np.dtype([("tag", "i8"), ("key", "u4"), *partners.fields])


def _explode_items(rows: pa.RecordBatch) -> pa.RecordBatch:
    if pa.types.is_integer(rows["digest"].type):
        return rows
    digests = from_bytes(rows["digest"], np.int64)
    items = {
        name: to_bytes(from_bytes(rows[name], np.uint8).reshape(len(digests), -1))
        for name in rows.schema.names
    }
    return pa.record_batch(items | {"digest": digests})


def distinct_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``digest``, keeping the first occurrence, and yield the items in small batches."""
    for batch in map(_explode_items, batches):
        digests = batch["digest"].to_numpy()
        is_first = np.zeros(len(batch), bool)
        order = np.argsort(digests)
        is_first[
            np.minimum.reduceat(order, np.flatnonzero(is_run_start(digests[order])))
        ] = True
        items = batch.filter(is_first)
        for start in range(0, len(items), _ITEMS_AT_ONCE):
            yield items[start : start + _ITEMS_AT_ONCE]


def _iter_entry_chunks(
    partners: CandidateMatcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield chunks of full 64-bit keys, each key's record index, and the record bytes with the key not yet set."""
    dtype, buffer, num_entries, num_records = _entry_dtype(partners), [], 0, 0
    for items in distinct_items(batches):
        (record_ids, keys, fields), tags = (
            partners.entries(items),
            items["digest"].to_numpy(),
        )
        if not len(keys):
            continue
        if len(fields[0]) != len(items):
            tags = tags[record_ids]
            record_ids = np.arange(len(keys))
        records = np.empty(len(tags), dtype)
        for name, values in zip(dtype.names, [tags, 0, *fields], strict=True):
            records[name] = values
        buffer.append(
            (keys, (record_ids + num_records).astype(np.int32), records.view(np.uint8))
        )
        num_entries = num_entries + len(keys)
        num_records = num_records + len(records)
        if max(num_entries, num_records) * dtype.itemsize >= _CHUNK_BYTES:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, num_entries, num_records = [], 0, 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _find_hot_keys(keys: np.ndarray) -> np.ndarray:
    """Return keys that occur more than ``_CROWD`` times. Counting by the low 16 bits first avoids sorting all keys."""
    low_bits = (keys & 0xFFFF).view(np.int64)
    candidates, counts = np.unique(
        keys[(np.bincount(low_bits) > _CROWD)[low_bits]], return_counts=True
    )
    return candidates[counts > _CROWD]


def _partition_ids(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> 32) * parts >> 32).astype(np.min_scalar_type(parts))


def _partition_entries(
    partners: CandidateMatcher, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition entries by the key's high 32 bits, so only the low 32 are shuffled. Hot keys are salted per chunk."""
    for keys, record_ids, records in _iter_entry_chunks(partners, batches):
        part_ids = _partition_ids(keys, parts)
        hot_keys = _find_hot_keys(keys)
        salted = _partition_ids(mix64(hot_keys + keys.sum()), parts)
        if len(hot_keys):
            is_hot = np.isin(keys, hot_keys)
            part_ids[is_hot] = salted[np.searchsorted(hot_keys, keys[is_hot])]
        marks = np.tile(hot_keys, 2).astype(np.uint32)
        mark_parts = np.concatenate([salted, _partition_ids(hot_keys, parts)])
        yield from _pack_entries(
            records.view(_entry_dtype(partners)),
            record_ids,
            keys.astype(np.uint32),
            part_ids,
        )
        if len(marks):
            yield _rows(mark_parts, [b""] * len(marks), to_bytes(marks))


def _pack_entries(
    records: np.ndarray, record_ids: np.ndarray, keys: np.ndarray, part_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack each partition's entries into binary rows, limiting both row size and batch size."""
    order = np.argsort(part_ids, kind="stable")
    entries_per_row = _ROW_BYTES // records.itemsize
    splits = np.arange(0, len(order), entries_per_row)
    bounds = np.union1d(np.cumsum(np.bincount(part_ids)), splits)
    for first, last in pairwise(
        [*np.searchsorted(bounds, splits[::_ROWS_PER_BATCH]).tolist(), len(bounds) - 1]
    ):
        indices = order[bounds[first] : bounds[last]]
        entries = records.take(record_ids.take(indices))
        parts = part_ids[order[bounds[first:last]]]
        entries["key"] = keys.take(indices)
        yield _rows(
            parts,
            to_bytes(entries, np.diff(bounds[first : last + 1])),
            [b""] * len(parts),
        )


def _rows(
    parts: np.ndarray, entries: pa.Array | list[bytes], marks: pa.Array | list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": parts.astype(np.int32), "entries": entries, "marks": marks}
    )


def _filter_partitions(
    partners: CandidateMatcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    rows_by_part = defaultdict(list)
    for batch in batches:
        for part, entries, marks in zip(
            batch["part"].to_pylist(), batch["entries"], batch["marks"], strict=True
        ):
            rows_by_part[part].append((entries.as_buffer(), marks.as_buffer()))
    for packed in rows_by_part.values():
        entries, marks = map(b"".join, zip(*packed, strict=True))
        yield from _filter_entries(
            partners,
            np.frombuffer(entries, _entry_dtype(partners)),
            np.frombuffer(marks, np.uint32),
        )


def _filter_entries(
    partners: CandidateMatcher, entries: np.ndarray, marks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    keys, indices = _sort_by_bucket(entries)
    if len(marks):
        is_hot = np.isin(keys, marks)
        # A hot bucket spans several partitions, so its ID must not depend on the partition.
        tags = entries["tag"][indices[is_hot]]
        yield _build_candidate_batch(
            keys[is_hot], tags, pa.nulls(len(tags), pa.int64())
        )
        keys, indices = keys[~is_hot], indices[~is_hot]

    sizes = run_lengths(keys)
    buckets = np.flatnonzero(sizes > 1)
    buckets = buckets[
        np.argsort(
            sizes[buckets].astype(np.min_scalar_type(sizes.max(initial=0))),
            kind="stable",
        )[::-1]
    ]
    entries = _gather_columns(
        entries,
        indices[concat_ranges(lengths_to_offsets(sizes)[buckets], sizes[buckets])],
    )
    matched, pairs = _match_entries(partners, entries)

    roots = find_component_roots(
        *(np.cumsum(matched) - 1)[pairs], np.count_nonzero(matched)
    )
    tags = entries["tag"][matched]
    sizes = run_lengths(entries["key"][matched])
    min_tags = tags.copy()
    np.minimum.at(min_tags, roots, tags)
    yield _build_candidate_batch(
        np.repeat(
            segment_sums(mix64(tags.view(np.uint64)), lengths_to_offsets(sizes)), sizes
        ),
        tags,
        min_tags[roots],
    )


def _build_candidate_batch(
    names: np.ndarray, tags: np.ndarray, partners: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"bucket": mix64(names).view(np.int64), "tag": tags, "partner": partners}
    )


def _sort_by_bucket(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their entry indices. Ties sort by low tag bits so adjacent duplicates can be dropped."""
    tags = np.ascontiguousarray(entries["tag"])
    index_mask = (1 << len(entries).bit_length()) - 1
    sort_keys = (
        entries["key"].astype(np.uint64) << 32
        | tags.view(np.uint64) * (index_mask + 1) & 0xFFFFFFFF
    )
    sort_keys |= np.arange(len(entries), dtype=np.uint64)
    sort_keys.sort()
    keys = sort_keys >> 32
    indices = (sort_keys & index_mask).view(np.int64)
    run_starts = np.flatnonzero(is_run_start(keys, tags[indices]))
    return keys[run_starts], indices[run_starts]


def _gather_columns(records: np.ndarray, indices: np.ndarray) -> Entries:
    """Gather the records at ``indices`` into columns, transposing small batches so all fields stay in the CPU cache."""
    dtypes = {name: records.dtype[name] for name in records.dtype.names}
    entries = {
        name: np.empty((*dtype.shape[::-1], len(indices)), dtype.base)
        for name, dtype in dtypes.items()
    }
    for start in range(0, len(indices), _TRANSPOSED_AT_ONCE):
        batch = records.take(indices[start : start + _TRANSPOSED_AT_ONCE])
        for name, column in entries.items():
            column[..., start : start + len(batch)] = batch[name].T
    return entries


def _match_entries(
    partners: CandidateMatcher, entries: Entries
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of matched entries and the pairs found. Entries must be grouped by bucket, largest bucket first."""
    matched = np.zeros(len(entries["key"]), bool)
    matched_pairs = [np.empty((2, 0), int)]
    for pairs in _batch_pairs(_iter_candidate_pairs(partners, entries, matched)):
        pairs = pairs.compress(
            np.equal(*entries["key"][pairs]) & np.not_equal(*entries["tag"][pairs]),
            axis=1,
        )
        matched_pairs.append(pairs.compress(partners.possible(entries, *pairs), axis=1))
        matched[matched_pairs[-1]] = True
    return matched, np.hstack(matched_pairs)


def _batch_pairs(pairs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= _PAIRS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _iter_candidate_pairs(
    partners: CandidateMatcher, entries: Entries, matched: np.ndarray
) -> Iterator[np.ndarray]:
    """Compare each entry with those 1, 2, ... positions ahead, skipping pairs where both are already ``matched``.

    Comparisons cover the rest of the entry's bucket and may run over into the next one.
    """
    sizes = run_lengths(entries["key"])
    bounds = lengths_to_offsets(sizes)
    for first, last in pairwise(
        [
            *np.flatnonzero(is_run_start(bounds[:-1] // _ENTRIES_AT_ONCE)).tolist(),
            len(sizes),
        ]
    ):
        start, end, max_size = int(bounds[first]), int(bounds[last]), int(sizes[first])
        shifted = {
            name: _stack_rotations(column[..., start:end], max_size - 1)
            for name, column in entries.items()
        }
        ends = bounds[
            first + np.searchsorted(-sizes[first:last], -np.arange(max_size))
        ].tolist()
        step = 1
        while step < max_size:
            # In buckets of duplicates nearly all entries match within a few steps, so only compare the remaining ones.
            if (
                2 * np.count_nonzero(unmatched := ~matched[start : ends[step]])
                <= max_size - step
            ):
                yield from _compare_against_all(
                    partners,
                    entries,
                    start + np.flatnonzero(unmatched),
                    slice(start, ends[step]),
                )
                break
            width = ends[step] - start - step
            batch_size = math.ceil(_COMPARED_AT_ONCE / width)
            steps = range(
                step,
                min(2 * step, step + _TESTS_PER_BATCH * batch_size, max_size),
                batch_size,
            )
            left = _slice_entries(shifted, slice(1), width)
            masks = [
                partners.likely(
                    left, _slice_entries(shifted, slice(i, i + batch_size), width)
                )
                for i in steps
            ]
            step_offsets, left_indices = _sparse_nonzero(np.concatenate(masks))
            pairs = start + np.array(
                [left_indices, (left_indices + step + step_offsets) % (end - start)]
            )
            yield pairs.compress(~np.logical_and(*matched[pairs]), axis=1)
            step = steps[-1] + batch_size


def _slice_entries(shifted: Entries, steps: slice, width: int) -> Entries:
    return {name: column[..., steps, :width] for name, column in shifted.items()}


def _compare_against_all(
    partners: CandidateMatcher, entries: Entries, probes: np.ndarray, targets: slice
) -> Iterator[np.ndarray]:
    right = {name: column[..., None, targets] for name, column in entries.items()}
    batch_size = math.ceil(_COMPARED_AT_ONCE / (targets.stop - targets.start))
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        left = {name: column[..., batch, None] for name, column in entries.items()}
        left_indices, right_indices = _sparse_nonzero(partners.likely(left, right))
        yield np.array([batch[left_indices], targets.start + right_indices])


def _sparse_nonzero(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true values. Bit packing skips false values eight at a time."""
    packed = np.packbits(matrix)
    nonzero_bytes = np.flatnonzero(packed > 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return np.divmod(nonzero_bytes[bits >> 3] << 3 | bits & 7, matrix.shape[1])


def _stack_rotations(column: np.ndarray, count: int) -> np.ndarray:
    """Stack the entries rotated by 0, 1, ..., ``count`` positions along a new second-to-last axis."""
    return sliding_window_view(
        np.concatenate([column, column[..., :count]], axis=-1),
        column.shape[-1],
        axis=-1,
    )
