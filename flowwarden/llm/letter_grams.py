"""Character n-gram fingerprints that are robust to typos, even in short lines.

Each line gets a MinHash signature. Lines that match on an LSH band share a bucket, and four bits of each hash form a
sketch used to filter candidate pairs. Longer lines use larger n-grams because they share small ones by chance.
The shortest lines also share a bucket with every line at edit distance 1.
"""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    parent_indices,
)
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum line length of each length class (the last is unbounded), and the n-gram size of each class.
CLASS_LETTERS = (20, 50, 120, 400)
GRAM_LETTERS = (2, 3, 4, 5, 7)
SHORT_CLASSES = 2
BANDS, _BAND_HASHES = 32, 3
_NUM_HASHES = BANDS * _BAND_HASHES
# On average, unrelated lines match on 6 of the 96 hashes, and lines that share half their n-grams match on 36.
_MIN_MATCHING_HASHES = 26
SKETCH_LONGS = _NUM_HASHES // 16
_DENSIFICATION_ATTEMPTS = 32
# Small enough for a batch to stay in the CPU cache during hashing.
_NGRAMS_PER_BATCH = 32_768


def in_length_class(
    lengths: np.ndarray | Column, length_class: int, percent: int
) -> np.ndarray | Column:
    """Test class membership. A line belongs to every class from its own to that of its longest possible match."""
    lower, upper = (0, *CLASS_LETTERS, math.inf)[length_class : length_class + 2]
    return (lengths * 100 > lower * percent) & (lengths <= upper)


def _compute_minhashes(lines: Sequence[str], length_class: int) -> np.ndarray:
    """Compute MinHash signatures for a length class, padding lines so every character is in equally many n-grams."""
    size = GRAM_LETTERS[length_class]
    padding = "\n" * (size - 1)
    counts = np.array([len(line) + size - 1 for line in lines])
    code_points = np.frombuffer(
        padding.join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    minhashes = (
        _k_permutation_minhash
        if length_class < SHORT_CLASSES
        else _one_permutation_minhash
    )(code_points, size, counts)
    return mix64(minhashes + np.arange(_NUM_HASHES, dtype=np.uint64) * GOLDEN_GAMMA)


def _k_permutation_minhash(
    letters: np.ndarray, size: int, counts: np.ndarray
) -> np.ndarray:
    hashes = np.zeros(len(letters) - size + 1, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += letters[offset : offset + len(hashes)]
    hashes, starts = mix64(hashes).astype(np.uint32), lengths_to_offsets(counts)[:-1]
    return np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in odd_multipliers(_NUM_HASHES)
        ]
    )


def _one_permutation_minhash(
    letters: np.ndarray, size: int, counts: np.ndarray
) -> np.ndarray:
    """Compute one-permutation MinHashes, filling empty bins by densification (Shrivastava, 2017)."""
    empty = np.iinfo(np.uint32).max
    multipliers = odd_multipliers(size)
    minhashes = np.full(len(counts) * _NUM_HASHES, empty, np.uint32)
    bin_offsets = np.repeat(
        np.arange(0, len(minhashes), _NUM_HASHES, dtype=np.uint32), counts
    )
    for start in range(0, len(bin_offsets), _NGRAMS_PER_BATCH):
        end = min(start + _NGRAMS_PER_BATCH, len(bin_offsets))
        hashes = letters[start:end] * multipliers[0]
        for offset in range(1, size):
            hashes += letters[start + offset : end + offset]
            hashes *= multipliers[offset]
        hashes ^= hashes >> 15
        hashes *= multipliers[0]
        bins = hashes // (empty // _NUM_HASHES + 1)
        bins += bin_offsets[start:end]
        np.minimum.at(minhashes, bins.astype(np.intp), hashes)

    densified = minhashes.copy()
    empty_indices = np.flatnonzero(minhashes == empty)
    source_bins = (odd_multipliers(_DENSIFICATION_ATTEMPTS * _NUM_HASHES) >> 8).reshape(
        -1, _NUM_HASHES
    ) % _NUM_HASHES
    bins = empty_indices % _NUM_HASHES
    for probe_offsets in source_bins - np.arange(_NUM_HASHES):
        densified[empty_indices] = probed = minhashes.take(
            empty_indices + probe_offsets.take(bins)
        )
        still_empty = np.flatnonzero(probed == empty)
        empty_indices = empty_indices.take(still_empty)
        bins = bins.take(still_empty)
        if not len(empty_indices):
            break
    else:
        densified[empty_indices] = minhashes.reshape(-1, _NUM_HASHES).min(axis=1)[
            empty_indices // _NUM_HASHES
        ]
    return densified.reshape(-1, _NUM_HASHES)


def _hash_bands(hashes: np.ndarray) -> np.ndarray:
    return hashes.reshape(-1, _BAND_HASHES, BANDS).sum(axis=1, dtype=hashes.dtype)


def _single_deletion_keys(line: str) -> list[int]:
    """Hash a line and each of its single-character deletions. Lines at edit distance 1 share at least one key."""
    return sorted(
        {zlib.crc32((line[:i] + line[i + 1 :]).encode()) for i in range(len(line) + 1)}
    )


def band_keys(lines: Sequence[str], length_class: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign short lines in ``length_class`` to buckets, returning parallel arrays of line indices and bucket keys."""
    band_hashes = _hash_bands(_compute_minhashes(lines, length_class))
    deletion_keys, counts = from_list_array(
        pa.array(
            [[] if length_class else _single_deletion_keys(line) for line in lines],
            pa.list_(pa.uint64()),
        )
    )
    line_indices = np.concatenate(
        [parent_indices(np.full(len(lines), BANDS)), parent_indices(counts)]
    )
    return line_indices, np.concatenate([band_hashes.ravel(), mix64(deletion_keys)])


def _pack_sketches(hashes: np.ndarray) -> np.ndarray:
    low_bytes = hashes.astype(np.uint8)
    planes = [
        np.packbits(low_bytes & 1 << bit, bitorder="little").reshape(len(low_bytes), -1)
        for bit in range(4)
    ]
    return np.hstack(
        [plane[:, :8] for plane in planes] + [plane[:, 8:] for plane in planes]
    ).view(np.uint64)


def ngram_fingerprints(
    lines: Sequence[str], length_class: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketches (four MinHash bit planes) and 32-bit band hashes of lines in ``length_class``."""
    hashes = _compute_minhashes(lines, length_class).astype(np.uint32)
    return _pack_sketches(hashes), _hash_bands(hashes)


def sketches_in_all_classes(lines: Sequence[str], percent: int) -> np.ndarray:
    """Return sketches of non-empty lines, indexed ``[line, slot, long]``. A length class always maps to the same slot.

    The slot count is the maximum number of classes a line can belong to. Lines in fewer classes repeat a sketch.
    """
    lengths = np.fromiter(map(len, lines), int, len(lines))
    length_classes = range(len(GRAM_LETTERS))
    num_slots = sum(
        in_length_class(np.array(CLASS_LETTERS), length_class, percent)
        for length_class in length_classes
    ).max()
    sketches = np.zeros((len(lines), num_slots, SKETCH_LONGS), np.uint64)
    has_sketch = np.zeros(len(lines), bool)
    for length_class in length_classes:
        if len(
            indices := np.flatnonzero(in_length_class(lengths, length_class, percent))
        ):
            class_sketches = _pack_sketches(
                _compute_minhashes([lines[i] for i in indices.tolist()], length_class)
            )
            is_new = ~has_sketch[indices]
            sketches[indices[is_new]] = class_sketches[is_new, None]
            sketches[indices, length_class % num_slots], has_sketch[indices] = (
                class_sketches,
                True,
            )
    return sketches


def fingerprint_band_keys(
    sketches: np.ndarray, band_hashes: np.ndarray, bands: range
) -> np.ndarray:
    """Build bucket keys from ``ngram_fingerprints``, one row per given band. Each adds 12 sketch bits to a 32-bit hash."""
    band_ids = np.array(bands, np.uint64)[:, None]
    bits = 0
    for planes in np.ascontiguousarray(sketches.T):
        bits = bits << 1 | planes >> band_ids & (1 << 32 | 1)
    return mix64(
        (band_ids << 12 | (bits >> 26 | bits) & 0xFFF) << 32 | band_hashes.T[bands]
    )


def count_matching_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching hashes in each pair of sketches. Inputs have one sketch per column."""
    head_diff = left[0] ^ right[0]
    tail_diff = left[4] ^ right[4]
    for plane in (1, 2, 3):
        head_diff |= left[plane] ^ right[plane]
    tail_diff |= left[5] ^ right[5]
    tail_diff |= tail_diff << 32
    tail_diff >>= 32
    return _NUM_HASHES - np.bitwise_count(head_diff) - np.bitwise_count(tail_diff)


def sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each pair of sketches meets the matching-hash threshold. Inputs have one sketch per column."""
    return count_matching_hashes(left, right) >= _MIN_MATCHING_HASHES


def lengths_compatible(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Return whether each pair of lengths allows an edit similarity of at least ``percent``."""
    return (
        np.minimum(left, right).astype(int) * 100
        >= np.maximum(left, right).astype(int) * percent
    )
