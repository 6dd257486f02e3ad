"""Heuristic labelling functions for text quality. They are correlated, and each one is noisy and often abstains."""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    sort_unique_lists,
    mix64,
    parent_indices,
    is_run_start,
    segment_sums,
)
from flowwarden.llm.words import TokenizedTexts, is_visible, hash_shingles
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

BAD, SILENT, GOOD = range(3)
# Ratios and means are unreliable for texts with fewer words than this.
MIN_WORDS = 12

# One bit flag per character class. All non-ASCII bytes are treated as caseless letters.
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL, _CASELESS = (
    1 << bit for bit in range(7)
)
_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".!?",
    _PAUSE: ",;:'\"()-",
    0: string.whitespace,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (bit for bit, chars in _CLASS_MEMBERS.items() if chr(byte) in chars),
        _SYMBOL if byte < 128 else _CASELESS,
    )
    for byte in range(256)
)
_LETTER = _LOWER | _UPPER | _CASELESS

# The most common function words (stop words) in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on by "
    "der die das und den von zu mit ist nicht "
    "le la les de des et un une du en "
    "el los las que y del se por con"
)


class LabellingFunction(NamedTuple):
    """Votes ``GOOD`` or ``BAD`` if ``measure`` is in that inclusive range, and otherwise abstains (``SILENT``)."""

    measure: str
    good: tuple[float, float]
    bad: tuple[float, float]


LABELLING_FUNCTIONS = (
    LabellingFunction("plain_words", (0.9, 1), (0, 0.7)),
    LabellingFunction("symbol_words", (0, 0.02), (0.15, 1)),
    LabellingFunction("shouted_words", (0, 0.05), (0.3, 1)),
    LabellingFunction("function_words", (0.12, 1), (0, 0.04)),
    LabellingFunction("word_length", (3.5, 9), (14, math.inf)),
    LabellingFunction("sentence_length", (4, 40), (100, math.inf)),
    LabellingFunction("finished_lines", (0.8, 1), (0, 0.3)),
    LabellingFunction("echoed_words", (0, 0.08), (0.25, 1)),
    LabellingFunction("repeated_lines", (0, 0.05), (0.3, 1)),
    LabellingFunction("repeated_triples", (0, 0.1), (0.3, 1)),
)


class TextFeatures:
    """Word-level features for a batch of texts, and the text-level metrics derived from them."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts(texts, is_visible)
        self.hashes = words.hashes()
        self.owners = parent_indices(words.counts)
        byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
        self.lengths = words.ends - words.starts
        self.kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.last = byte_classes[words.ends - 1]
        self.second_last = byte_classes[words.ends - 2]
        self.echoes = np.zeros(len(self.hashes), np.uint8)
        for lag in (1, 2):
            is_repeat = (self.hashes[lag:] == self.hashes[:-lag]) & (
                self.owners[lag:] == self.owners[:-lag]
            )
            self.echoes[lag:] |= is_repeat * np.uint8(lag)

    def share(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text, returning 0 for texts with no words."""
        return segment_sums(values, self.words.offsets) / np.maximum(
            self.words.counts, 1
        )

    def repeated_triples(self) -> np.ndarray:
        """Return the fraction of word trigrams in each text that duplicate an earlier one."""
        return _duplicate_fraction(*hash_shingles(self.hashes, self.words.offsets, 3))

    def shapes(self) -> np.ndarray:
        """Hash each word's shape: its character classes, its ending, and whether it repeats a nearby word."""
        suffix_classes = self.last.astype(
            np.uint64
        ) << 8 | self.second_last & ~np.uint8(_LETTER)
        return mix64(
            ((suffix_classes << 8 | self.kinds) << 8 | self.echoes) + GOLDEN_GAMMA
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Compute the metrics available to labelling functions. All but counts and lengths are ratios in [0, 1]."""
        words, class_masks = self.words, self.kinds
        newline_positions = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) == ord("\n")
        )
        line_bounds = np.searchsorted(words.starts, np.append(0, newline_positions))
        line_bounds = line_bounds[is_run_start(line_bounds)]
        line_offsets = np.searchsorted(line_bounds, words.offsets)

        is_all_caps = (class_masks & (_UPPER | _LOWER) == _UPPER) & (self.lengths > 2)
        has_trailing_letter = (self.last | self.second_last) & _LETTER > 0
        sentence_counts = segment_sums(self.last == _STOP, words.offsets)
        punctuated_line_counts = segment_sums(
            class_masks[line_bounds[1:] - 1] & _STOP > 0, line_offsets
        )
        return {
            "words": words.counts,
            "plain_words": self.share(
                (class_masks & (_DIGIT | _SYMBOL) == 0)
                & has_trailing_letter
                & ~is_all_caps
            ),
            "symbol_words": self.share(class_masks & _SYMBOL > 0),
            "shouted_words": self.share(is_all_caps),
            "function_words": self.share(
                np.isin(
                    self.hashes,
                    TokenizedTexts(pa.array([_FUNCTION_WORDS]), is_visible).hashes(),
                )
            ),
            "word_length": self.share(self.lengths),
            "sentence_length": words.counts / np.maximum(sentence_counts, 1),
            "finished_lines": punctuated_line_counts
            / np.maximum(np.diff(line_offsets), 1),
            "echoed_words": self.share(self.echoes > 0),
            "repeated_lines": _duplicate_fraction(
                segment_sums(self.hashes, line_bounds), line_offsets
            ),
            "repeated_triples": self.repeated_triples(),
        }


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (counts - np.diff(sort_unique_lists(hashes, offsets)[1])) / np.maximum(
        counts, 1
    )


def compute_votes(
    texts: pa.Array,
    labelling_functions: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
) -> np.ndarray:
    """Return a vote matrix with a row per text and a column per labelling function. All abstain on very short texts."""
    metrics = TextFeatures(texts).measures()

    def in_range(metric: str, low: float, high: float) -> np.ndarray:
        return (
            (low <= metrics[metric])
            & (metrics[metric] <= high)
            & (metrics["words"] >= MIN_WORDS)
        )

    votes = [
        np.select([in_range(name, *bad), in_range(name, *good)], [BAD, GOOD], SILENT)
        for name, good, bad in labelling_functions
    ]
    return np.column_stack(votes).astype(np.int8)
