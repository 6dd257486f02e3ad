"""Vectorized tokenization and word hashing that operate directly on Arrow buffers."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    segment_sums,
)
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_CHUNK_BYTES = 1 << 20
_PADDING = bytes(8)
_INVALID_UTF8_BYTE = 0xFF
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(characters: str, *, beyond_ascii: bool = False) -> bytes:
    """Build an ``in_byte_class`` lookup table for the given ASCII characters and, optionally, all non-ASCII bytes."""
    return bytes(
        chr(byte) in characters if byte < 128 else beyond_ascii for byte in range(256)
    )


def in_byte_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(bytearray(data.translate(table)), bool)


_WHITESPACE = byte_class(string.whitespace)
_ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


class TokenizedTexts:
    """A batch of texts split into words, where a word is a run of bytes for which ``in_word`` is true.

    ``data`` holds the newline-terminated UTF-8 texts and ``bounds`` holds their byte offsets. Word ``n`` is
    ``data[starts[n]:ends[n]]``, and ``offsets`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, in_word: Callable[[bytes], np.ndarray]) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = terminated.buffers()[2][: self.bounds[-1]].to_pybytes()
        self.in_word = in_word(self.data)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + _PADDING, strides=1)
        lengths = self.ends - self.starts
        hashes = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        positions = np.repeat(self.starts[long_words], tail_counts) + 8 * concat_ranges(
            1, tail_counts
        )
        remaining = np.repeat(self.ends[long_words], tail_counts) - positions
        tail_hashes = mix64(
            (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] += segment_sums(tail_hashes, lengths_to_offsets(tail_counts))
        return mix64(hashes)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        buffers = pa.py_buffer(
            lengths_to_offsets(self.ends - self.starts)
        ), pa.py_buffer(word_bytes)
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)

    def joined(self) -> list[str]:
        """Return each text's words joined by single spaces."""
        codes = np.frombuffer(self.data, np.uint8) | ~self.in_word * np.uint8(
            _INVALID_UTF8_BYTE
        )
        codes[self.ends] = ord(" ")
        codes[self.ends[self.offsets[1:][self.counts > 0] - 1]] = _INVALID_UTF8_BYTE
        codes[self.bounds[1:] - 1] = ord("\n")
        return (
            codes.tobytes()
            .replace(bytes([_INVALID_UTF8_BYTE]), b"")
            .decode()
            .split("\n")[:-1]
        )


def is_visible(data: bytes) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return ~in_byte_class(data, _WHITESPACE)


def is_alphanumeric(data: bytes) -> np.ndarray:
    """Return a mask of the bytes that are part of a letter or digit.

    All non-ASCII characters count as alphanumeric except U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F, which
    contain spaces, quotation marks, dashes and other punctuation.
    """
    mask = in_byte_class(data, _ALPHANUMERIC)
    codes = np.frombuffer(data, np.uint8)
    leads = np.flatnonzero((codes == 0xC2) | (codes == 0xE2) | (codes == 0xE3))
    prefixes = codes[leads].astype(np.int32) << 8 | codes[leads + 1]
    two_byte = leads[prefixes < 0xC300]
    three_byte = leads[np.isin(prefixes, (0xE280, 0xE281, 0xE380))]
    mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return mask


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, ignoring differences in case, spacing and punctuation."""
    return TokenizedTexts(pc.utf8_lower(texts), is_alphanumeric)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``size``-word shingle hashes and per-text offsets. A shorter, non-empty text yields a single shingle."""
    word_counts = np.diff(offsets)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    shingles = hashes[starts]
    for step in range(1, size):
        shingles = shingles * GOLDEN_GAMMA + np.where(
            step < text_lengths, hashes.take(starts + step, mode="clip"), 0
        )
    return mix64(shingles), lengths_to_offsets(shingle_counts)


def iter_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices covering about 1 MB of text each, to bound memory use. Individual texts are never split."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns)
    chunk_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // _CHUNK_BYTES)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    text: Column | str = "text",
) -> Column:
    """Apply a vectorized function to a text column in size-limited chunks. Nulls are treated as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitize_utf8(text)
    )
