"""Exact edit similarity of lines, optimized for near-duplicates of any length and large batches of dissimilar pairs."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product
from os.path import commonprefix

import numpy as np

from flowwarden.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, is_run_start
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_CHARS_PER_STEP = 32
# Numbers of words to skip in each line when realigning after a mismatch, smallest first.
_SKIPS = sorted(
    product(range(20), repeat=2), key=lambda skips: (max(skips), -min(skips))
)[1:]
# A block has one character per bit of a uint64. Characters map to symbols below _PADDING, which is a wildcard.
_BLOCK, _PADDING = 64, 63
_BLOCKS_PER_BATCH = 32_768
# Lines of up to this many blocks are batched together. Longer lines are bucketed by length, within a factor of two.
_SMALL_BLOCK_COUNT = 5
# Minimum numbers of pairs at which it is faster to vectorize, and to skip the word-level prefilter, respectively.
_FEWEST_IN_BULK, _FEWEST_WITHOUT_WORDS = 24, 192


def edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    """Compute Levenshtein distance with the bit-vector algorithm of Myers (1999), storing DP columns as big integers.

    Distances never decrease along a diagonal, so this exits early with a value above ``limit`` once the final cell's
    diagonal exceeds it. Each column stores only the band of rows from ``top`` to ``bottom`` around that diagonal,
    which contains every alignment of at most ``limit`` edits.
    """
    if len(left) < len(right):
        left, right = right, left
    char_masks: dict[str, int] = defaultdict(int)
    distance = len_diff = len(left) - len(right)
    slack = int(min(limit, len(left)) - len_diff) // 2
    # vp/vn and hp/hn mark positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp = vn = band_mask = col = top = bottom = top_delta = 0
    while col < len(right) and distance <= limit:
        if (shift := col - slack - top) > _CHARS_PER_STEP + (bottom - top) // 4:
            top_delta += _distance_delta(vp, vn, shift)
            vp = vp >> shift
            vn = vn >> shift
            band_mask = band_mask >> shift
            top = top + shift
            char_masks = defaultdict(
                int,
                {
                    char: rest
                    for char, bits in char_masks.items()
                    if (rest := bits >> shift)
                },
            )
        new_chars = left[bottom : col + _CHARS_PER_STEP + len_diff + slack]
        for pos, char in enumerate(new_chars, bottom - top):
            char_masks[char] |= 1 << pos
        new_bits = (1 << len(new_chars)) - 1 << bottom - top
        vp = vp | new_bits
        band_mask = band_mask | new_bits
        bottom = bottom + len(new_chars)
        for char in right[col : col + _CHARS_PER_STEP]:
            matches = char_masks[char] | vn
            d0 = (((matches & vp) + vp) ^ vp) | matches
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | band_mask ^ (d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
        col = min(col + _CHARS_PER_STEP, len(right))
        distance = col + top_delta + _distance_delta(vp, vn, col + len_diff - top)
    return distance


def _distance_delta(vp: int, vn: int, num_rows: int) -> int:
    """Return the net change in distance over the first ``num_rows`` rows of a DP column."""
    row_mask = (1 << num_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _changed_passages(left: str, right: str) -> Iterator[tuple[str, str]]:
    """Greedily align two lines by word and yield the differing spans, a valid but not always minimal edit script."""
    left_words = [*left.split(" "), None, None]
    right_words = [*right.split(" "), None, None]
    i = 0
    j = 0
    left_end = len(left_words) - 2
    right_end = len(right_words) - 2
    while i < left_end or j < right_end:
        if left_words[i] == right_words[j]:
            i, j = i + 1, j + 1
            continue
        for left_skip, right_skip in _SKIPS:
            next_i, next_j = i + left_skip, j + right_skip
            if (
                next_i <= left_end
                and next_j <= right_end
                and left_words[next_i] == right_words[next_j]
            ):
                if left_words[next_i + 1] == right_words[next_j + 1]:
                    break
        else:
            next_i, next_j = left_end, right_end
        padding = [""] * (next_i == i or next_j == j)
        yield " ".join(left_words[i:next_i] + padding), " ".join(
            right_words[j:next_j] + padding
        )
        i, j = next_i, next_j


def _edit_distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance, based on a word-level alignment."""
    return sum(
        max(len(left_span), len(right_span))
        for left_span, right_span in _changed_passages(left, right)
    )


def are_similar(left: str, right: str, percent: int) -> bool:
    """Return whether ``1 - distance / longer length`` is at least ``percent`` %. Cheap bounds resolve most pairs."""
    max_edits = max(len(left), len(right)) * (100 - percent) // 100
    if abs(len(left) - len(right)) > max_edits:
        return False
    if _edit_distance_upper_bound(left, right) <= max_edits:
        return True
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:][::-1]
    right = right[prefix_len:][::-1]
    suffix_len = len(commonprefix([left, right]))
    return edit_distance(left[suffix_len:], right[suffix_len:], max_edits) <= max_edits


def char_bit_planes(
    lines: Sequence[str], num_planes: int, num_blocks: int
) -> np.ndarray:
    """Hash each character and pack the hashes into bit planes indexed by ``[line, plane, block]``.

    Each uint64 holds one hash bit for each of 64 characters. Lines must fit in ``num_blocks`` blocks.
    """
    code_points = (
        np.array(lines, f"U{64 * num_blocks}")
        .view(np.uint32)
        .reshape(-1, 64 * num_blocks)
    )
    hashes = (code_points * np.uint32(GOLDEN_GAMMA >> 32) >> 32 - num_planes).astype(
        np.uint8
    )
    bits = [
        np.packbits(hashes & 1 << plane, axis=1, bitorder="little")
        for plane in range(num_planes)
    ]
    return np.stack(bits, axis=1).view(np.uint64)


def lcs_lengths(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Compute the longest common subsequence length for many pairs of short lines (Crochemore et al., 2001).

    Lines are passed as transposed ``char_bit_planes`` output: ``left[block, plane, pair]``.
    """
    order = np.argsort(-right_lengths)
    result = np.empty(len(left_lengths), int)
    left = left.take(order, axis=-1)
    right = right.take(order, axis=-1)
    unmatched = ~np.zeros_like(left[:, 0])
    active_counts = np.searchsorted(
        -right_lengths[order], -np.arange(right_lengths.max(initial=0))
    )
    for pos, num_active in enumerate(active_counts.tolist()):
        char_bits = -(right[pos // 64, :, :num_active] >> pos % 64 & 1)
        carries = 0
        for planes, bits in zip(
            left[..., :num_active], unmatched[:, :num_active], strict=True
        ):
            mismatches = bits & np.bitwise_or.reduce(planes ^ char_bits)
            matches = bits ^ mismatches
            total = bits + matches + carries
            carries = (matches | bits & ~total) >> 63
            np.bitwise_or(total, mismatches, out=bits)
    block_lengths = np.clip(
        left_lengths[order] - 64 * np.arange(len(left))[:, None], 0, 64
    ).astype(np.uint64)
    result[order] = np.bitwise_count(~unmatched & (1 << block_lengths) - 1).sum(axis=0)
    return result


def similar_pairs(
    lines: Sequence[str], ones: np.ndarray, others: np.ndarray, percent: int
) -> np.ndarray:
    """Evaluate ``are_similar`` for each pair of line indices in ``ones`` and ``others``, batching pairs by length."""
    lengths = np.fromiter(map(len, lines), int, len(lines))
    similar = np.zeros(len(ones), bool)
    ones, others = np.where(
        lengths[ones] < lengths[others], [others, ones], [ones, others]
    )
    max_edits = lengths[ones] * (100 - percent) // 100
    pairs = np.flatnonzero(lengths[ones] - lengths[others] <= max_edits)
    pairs = pairs[np.argsort(lengths[ones[pairs]] // _BLOCK, kind="stable")]
    blocks = lengths[ones[pairs]] // _BLOCK + 1
    is_batch_start = is_run_start(
        np.frexp((blocks - 1) // _SMALL_BLOCK_COUNT)[1],
        np.cumsum(blocks) // _BLOCKS_PER_BATCH,
    )

    def iter_line_pairs(indices: np.ndarray) -> Iterator[tuple[str, str]]:
        return (
            (lines[i], lines[j])
            for i, j in np.column_stack([ones[indices], others[indices]]).tolist()
        )

    for batch in np.split(pairs, np.flatnonzero(is_batch_start)[1:]):
        if _FEWEST_IN_BULK <= len(batch) < _FEWEST_WITHOUT_WORDS:
            similar[batch] = max_edits[batch] >= [
                _edit_distance_upper_bound(*pair) for pair in iter_line_pairs(batch)
            ]
            batch = batch[~similar[batch]]
        if len(batch) >= _FEWEST_IN_BULK:
            unique_indices, inverse = np.unique(
                [ones[batch], others[batch]], return_inverse=True
            )
            encoded = _EncodedLines([lines[index] for index in unique_indices.tolist()])
            similar[batch] = encoded.within(*inverse, max_edits[batch])
            batch = batch[similar[batch] & ~encoded.exact[inverse].all(axis=0)]
        similar[batch] = [
            are_similar(*pair, percent) for pair in iter_line_pairs(batch)
        ]
    return similar


class _EncodedLines:
    """Lines encoded as blocks of symbols.

    A line is ``exact`` if it contains only the most frequent characters, whose symbols do not collide with each other.
    """

    def __init__(self, lines: Sequence[str]) -> None:
        self._lengths = np.fromiter(map(len, lines), int, len(lines))
        self._starts = lengths_to_offsets(self._lengths // _BLOCK + 1)
        padded = "".join(
            map(str.ljust, lines, (np.diff(self._starts) * _BLOCK).tolist())
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        counts = np.bincount(code_points)
        codes = np.zeros(len(counts), np.uint8)
        used = np.flatnonzero(counts)
        ranks = np.arange(len(used))
        codes[used[np.argsort(-counts[used], kind="stable")]] = ranks % _PADDING + (
            ranks >= _PADDING
        ) * (_PADDING + 1)
        codes = codes.take(code_points)
        self.exact = np.maximum.reduceat(codes, self._starts[:-1] * _BLOCK) < _PADDING
        self._symbols = codes.reshape(-1, _BLOCK) & _PADDING
        is_padding = np.arange(_BLOCK) >= self._lengths[:, None] % _BLOCK
        self._symbols[self._starts[1:] - 1] |= is_padding * np.uint8(_PADDING)

        # Build a position bitmask per symbol and block. Each symbol bit doubles the number of populated rows.
        self._places = np.empty((_PADDING + 1, len(self._symbols)), np.uint64)
        self._places[0] = ~np.uint64(0)
        for bit in (1 << plane for plane in range(_PADDING.bit_length())):
            has_bit = np.packbits(self._symbols & bit, bitorder="little").view(
                np.uint64
            )
            self._places[:bit] ^= np.bitwise_and(
                self._places[:bit], has_bit, out=self._places[bit : 2 * bit]
            )
        self._places[_PADDING] = ~np.uint64(0)

    def within(
        self, ones: np.ndarray, others: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether the edit distance of each pair of encoded lines is at most ``max_edits``.

        Each line in ``ones`` must be at least as long as its counterpart in ``others``. As in ``edit_distance``, a
        pair is pruned once the final cell's diagonal exceeds the limit.
        """
        pairs = np.arange(len(ones))
        within_limit = np.zeros(len(ones), bool)
        len_diff = self._lengths[ones] - self._lengths[others]
        blocks = np.arange(self._lengths.max() // _BLOCK + 2)
        deltas = np.zeros((2, len(blocks), len(pairs)), np.uint64)
        deltas[0], col = ~np.uint64(0), 0
        while len(pairs):
            slack = (max_edits[pairs] - len_diff[pairs]) // 2
            pattern = np.minimum(
                self._starts[ones[pairs]] + blocks[:, None], len(self._symbols) - 1
            )
            text = self._symbols.take(
                self._starts[others[pairs]] + col // _BLOCK, axis=0
            )
            self._read_block(
                deltas,
                pattern,
                text,
                col - int(slack.max()),
                col + int((len_diff[pairs] + slack).max()),
            )
            col += _BLOCK
            row_mask = (
                1
                << np.clip(
                    col + len_diff[pairs] - _BLOCK * blocks[:, None], 0, _BLOCK
                ).astype(np.uint64)
            ) - 1
            increments, decrements = np.bitwise_count(deltas & row_mask).sum(
                axis=1, dtype=int
            )
            within_limit[pairs] = col + increments - decrements <= max_edits[pairs]
            is_active = within_limit[pairs] & (self._lengths[others[pairs]] > col)
            pairs = pairs[is_active]
            deltas = deltas.compress(is_active, axis=-1)
        return within_limit

    def _read_block(
        self,
        deltas: np.ndarray,
        pattern: np.ndarray,
        text: np.ndarray,
        top: int,
        bottom: int,
    ) -> None:
        """Advance the vertical ``deltas[:, block, pair]`` of the ``pattern`` blocks by one block of ``text`` symbols.

        Only the diagonal band is computed: rows ``top`` to ``bottom`` for the first symbol, moving down one row per
        symbol. Blocks are processed as a wavefront, each one step behind the previous block, whose carries it needs.
        """
        rev_offsets = np.multiply(
            text.T[::-1], len(self._symbols), dtype=np.intp, order="C"
        )
        min_block = max(top, 0) // _BLOCK
        max_block = min((bottom + _BLOCK - 1) // _BLOCK, len(pattern) - 1)
        carries = np.zeros((2, len(pattern) + 1, len(text)), np.uint64)
        masks = self._places.ravel()
        for step in range(min_block, max_block + _BLOCK):
            start = max((step + top + 1) // (_BLOCK + 1), step - _BLOCK + 1, min_block)
            end = min((step + bottom) // (_BLOCK + 1), step, max_block) + 1
            vp = deltas[0, start:end]
            vn = deltas[1, start:end]
            carry_in = carries[:, start:end]
            matches = masks.take(
                pattern[start:end]
                + rev_offsets[start - step + _BLOCK - 1 : end - step + _BLOCK - 1]
            )
            matches |= vn
            matches |= carry_in[1]
            d0 = matches & vp
            d0 += vp
            d0 ^= vp
            d0 |= matches
            # Positive horizontal deltas are stored inverted so that the topmost block needs no carry-in.
            horizontal = np.empty_like(carry_in)
            not_hp = np.bitwise_or(d0, vp, out=horizontal[0])
            hn = np.bitwise_and(d0, vp, out=horizontal[1])
            not_hp ^= vn
            carry_out = horizontal >> _BLOCK - 1
            horizontal += horizontal
            horizontal |= carry_in
            carries[:, start], carries[:, start + 1 : end + 1] = 0, carry_out
            overlap = np.bitwise_and(d0, not_hp, out=matches)
            not_hp ^= overlap
            np.bitwise_xor(d0, overlap, out=vn)
            np.bitwise_or(hn, not_hp, out=vp)
