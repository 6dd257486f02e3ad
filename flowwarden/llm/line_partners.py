"""MinHash LSH bucket entries for line n-grams, each with a payload used to filter out false positives.

Long lines carry their sketch. Shorter lines share many n-grams by chance, so they carry character bit planes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa

from flowwarden.llm.arrays import GOLDEN_GAMMA, from_bytes, mix64, to_bytes
from flowwarden.llm.edit_distance import lcs_lengths, char_bit_planes
from flowwarden.llm.letter_grams import (
    BANDS,
    GRAM_LETTERS,
    SHORT_CLASSES,
    SKETCH_LONGS,
    sketches_match,
    count_matching_hashes,
    band_keys,
    ngram_fingerprints,
    in_length_class,
    lengths_compatible,
    fingerprint_band_keys,
)
from flowwarden.llm.shared_keys import TOP_LEVEL, SharedKeyFilter, encode_levels
from flowwarden.llm.sieve import Entries
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_BITMAP_BITS = 256
# Short lines are only aligned if their n-gram bitmap overlap exceeds chance by this margin.
_MIN_OVERLAP = 0.3
# The (planes, longs) shape of ``char_bit_planes`` for short lines and for the next length class.
_SHORT_PLANES, _MIDDLE_PLANES = (4, 1), (3, 2)
# Pairs with this many matching hashes are rarely false positives, so they skip the LCS filter.
_STRONG_MATCH_THRESHOLD = 56
# Log-scale length levels for the shared-key filter: levels per doubling of line length, and the length at level 0.
_LEVELS_PER_DOUBLING, _LEVEL_LETTERS = 24, 64


def _passes_lcs_filter(
    entries: Entries, left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether each pair's longest common subsequence (LCS) covers at least ``percent`` of the longer line.

    This holds for all similar lines, and still holds after their characters are hashed.
    """
    planes = entries["planes"]
    left_lengths = entries["length"][left]
    right_lengths = entries["length"][right]
    lcs = lcs_lengths(
        planes.take(left, axis=-1),
        left_lengths,
        planes.take(right, axis=-1),
        right_lengths,
    )
    return lcs * 100 >= np.maximum(left_lengths, right_lengths) * percent


@dataclass(frozen=True)
class LongLineMatcher:
    """Buckets lines in length class ``number`` by the given LSH ``bands``, applying the ``shared`` key filter if set."""

    percent: int
    number: int
    bands: range = range(BANDS)
    shared: SharedKeyFilter | None = None

    @property
    def has_letters(self) -> bool:
        return self.number == SHORT_CLASSES

    @property
    def fields(self) -> tuple[tuple, ...]:
        fields = ("length", "i4"), ("sketch", "u8", (SKETCH_LONGS,))
        return (
            (*fields, ("planes", "u8", _MIDDLE_PLANES)) if self.has_letters else fields
        )

    @property
    def _print(self) -> np.dtype:
        return np.dtype([*self.fields, ("bands", "u4", (BANDS,))])

    def prints(self, lines: Sequence[str], lengths: np.ndarray) -> pa.BinaryArray:
        """Serialise the fingerprint used to build each line's entries. It is empty for lines outside the class."""
        in_class = in_length_class(lengths, self.number, self.percent)
        lines = list(compress(lines, in_class.tolist()))
        fingerprints = np.empty(len(lines), self._print)
        if lines:
            fingerprints["length"], (fingerprints["sketch"], fingerprints["bands"]) = (
                lengths[in_class],
                ngram_fingerprints(lines, self.number),
            )
            if self.has_letters:
                fingerprints["planes"] = char_bit_planes(lines, *_MIDDLE_PLANES)
        return to_bytes(fingerprints, in_class)

    @property
    def reach(self) -> int:
        """The maximum level difference between two lines of compatible length."""
        return (
            int(_LEVELS_PER_DOUBLING * math.log2(100 / self.percent)) + 1
            if self.percent > 0
            else TOP_LEVEL
        )

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each line's bucket keys, ordered by band and encoded with the line's length level."""
        fingerprints = from_bytes(batch["prints"], self._print)
        levels = _LEVELS_PER_DOUBLING * np.log2(fingerprints["length"] / _LEVEL_LETTERS)
        return encode_levels(
            fingerprint_band_keys(
                fingerprints["sketch"], fingerprints["bands"], self.bands
            ),
            levels,
        )

    def entries(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        fingerprints = from_bytes(batch["prints"], self._print)
        keys = fingerprint_band_keys(
            fingerprints["sketch"], fingerprints["bands"], self.bands
        ).ravel()
        selected = (
            np.flatnonzero(self.shared.passes(keys)) if self.shared else slice(None)
        )
        line_indices = np.tile(np.arange(len(batch)), len(self.bands))
        return (
            line_indices[selected],
            keys[selected],
            [fingerprints[name] for name, *_ in self.fields],
        )

    def likely(self, left: Entries, right: Entries) -> np.ndarray:
        return sketches_match(left["sketch"], right["sketch"])

    def possible(
        self, entries: Entries, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        is_candidate = lengths_compatible(
            entries["length"][left], entries["length"][right], self.percent
        )
        if self.has_letters:
            match_counts = count_matching_hashes(
                entries["sketch"].take(left, axis=1),
                entries["sketch"].take(right, axis=1),
            )
            needs_lcs_check = is_candidate & (match_counts < _STRONG_MATCH_THRESHOLD)
            is_candidate[needs_lcs_check] = _passes_lcs_filter(
                entries, left[needs_lcs_check], right[needs_lcs_check], self.percent
            )
        return is_candidate


@dataclass(frozen=True)
class ShortLineMatcher:
    """Buckets lines in length class ``number`` by LSH band. The normalised ``form`` must be under 64 characters."""

    percent: int
    number: int

    fields = (
        ("length", "i2"),
        ("planes", "u8", _SHORT_PLANES),
        ("grams", "u8", (_BITMAP_BITS // 64,)),
        ("needed", "u1"),
    )

    def entries(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        lines = batch["form"].to_pylist()
        code_points = np.array(lines, "U64").view(np.uint32).reshape(-1, 64)
        ngram_hashes = np.zeros((len(lines), 64), np.uint64)
        for offset in range(GRAM_LETTERS[self.number]):
            ngram_hashes = ngram_hashes * GOLDEN_GAMMA + np.roll(
                code_points, offset, axis=1
            )
        bits = np.zeros((len(lines), _BITMAP_BITS), bool)
        bits[
            np.nonzero(ngram_hashes)[0],
            mix64(ngram_hashes[ngram_hashes > 0]) % _BITMAP_BITS,
        ] = True
        bit_counts = bits.sum(axis=1)
        required_overlap = bit_counts * (
            _MIN_OVERLAP + (1 - _MIN_OVERLAP) * bit_counts / _BITMAP_BITS
        )
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        fields = (
            np.count_nonzero(code_points, axis=1),
            char_bit_planes(lines, *_SHORT_PLANES),
            bitmaps,
            required_overlap,
        )
        line_indices, keys = band_keys(lines, self.number)
        return (
            line_indices,
            keys,
            [field.take(line_indices, axis=0) for field in fields],
        )

    def likely(self, left: Entries, right: Entries) -> np.ndarray:
        overlap = sum(
            np.bitwise_count(left_bits & right_bits)
            for left_bits, right_bits in zip(left["grams"], right["grams"], strict=True)
        )
        return 2 * overlap >= left["needed"] + right["needed"]

    def possible(
        self, entries: Entries, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return _passes_lcs_filter(entries, left, right, self.percent)
