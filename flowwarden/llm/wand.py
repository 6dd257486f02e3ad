"""An inverted index that evaluates batches of threshold queries with block-max WAND (Ding and Suel, 2011).

Entries have integer IDs. All posting lists are split into blocks at the same ID boundaries, and the maximum impact is
stored per list and per block. A query's longest lists, whose maxima sum to less than the threshold, are non-essential
and never scanned. The essential lists identify candidate blocks, and blocks whose maxima cannot reach the threshold are
skipped. In the remaining blocks, cursors advance by WAND's pivot rule with the block maxima as upper bounds. Cursor
updates are vectorized across queries. Every entry that reaches the threshold is returned.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.llm.arrays import (
    lengths_to_offsets,
    positions_in_run,
    concat_ranges,
    is_run_start,
)
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_BLOCKS_AT_ONCE, _COUNTERS = 1 << 17, 1 << 20
# Fraction of the threshold allotted to non-essential lists. Higher values allow fewer blocks to be skipped.
_NON_ESSENTIAL_FRACTION = 0.5
# Treat scores that differ only by floating-point rounding as equal.
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Index of (term hash, entry ID, impact) postings. An entry's score sums its impacts over the query's terms."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_entries: int = 8,
    ) -> None:
        # Assign term IDs in descending order of posting list length.
        hashes, terms, lengths = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        by_length = np.argsort(-lengths, kind="stable")
        self.vocabulary = hashes[by_length]
        terms = np.argsort(by_length)[terms]

        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.block_entries = block_entries
        self.block_count = int(entries.max(initial=0)) // block_entries + 1

        block_starts = np.flatnonzero(
            is_run_start(terms, self.entries // block_entries)
        )
        self.posting_offsets = np.append(block_starts, len(terms))
        self.block_numbers = self.entries[block_starts] // block_entries
        self.block_keys = terms[block_starts] * self.block_count + self.block_numbers
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts)
        self.block_offsets = lengths_to_offsets(np.bincount(terms[block_starts]))
        self.list_maxima = np.maximum.reduceat(
            self.block_maxima, self.block_offsets[:-1]
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if it is not in the vocabulary."""
        return pc.index_in(hashes, pa.array(self.vocabulary)).fill_null(-1).to_numpy()

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Given pairs of query and term IDs, yield every (query, entry, score) that reaches a positive threshold."""
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[is_run_start(pairs)]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        totals = np.cumsum(self.list_maxima[terms])
        prefix_bounds = (
            totals
            - (totals - self.list_maxima[terms])[
                np.arange(len(terms)) - positions_in_run(queries)
            ]
        )
        scan_counts = np.where(
            prefix_bounds < _NON_ESSENTIAL_FRACTION * threshold,
            0,
            np.diff(self.block_offsets)[terms],
        )

        starts = np.flatnonzero(is_run_start(queries))
        for start, end in pairwise(
            [
                *starts[
                    is_run_start(
                        lengths_to_offsets(scan_counts)[starts] // _BLOCKS_AT_ONCE
                    )
                ],
                len(queries),
            ]
        ):
            live = self._live_blocks(
                queries[start:end],
                terms[start:end],
                scan_counts[start:end],
                threshold - _SCORE_TOLERANCE,
            )
            for cell, entry, score in self._wand(*live, threshold - _SCORE_TOLERANCE):
                yield cell // self.block_count, entry, score

    def _live_blocks(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        scan_counts: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and index of each posting block to read. A cell encodes a (query, entry range) pair."""
        base = queries[0]
        non_essential = np.flatnonzero(scan_counts == 0)
        num_queries = queries[-1] - base + 1
        min_scores = threshold - np.bincount(
            queries[non_essential] - base,
            self.list_maxima[terms[non_essential]],
            num_queries,
        )
        blocks = concat_ranges(self.block_offsets[terms], scan_counts)
        query_ids = np.repeat(queries - base, scan_counts)
        cells = query_ids * self.block_count + self.block_numbers[blocks]
        # Counter collisions only loosen the upper bounds, which costs a little time but never drops a result.
        counters = cells & _COUNTERS - 1
        live = np.flatnonzero(
            np.bincount(counters, self.block_maxima[blocks])[counters]
            >= min_scores[query_ids]
        )

        # In non-essential lists, seek directly to the cells that survived pruning.
        live_cells = np.unique(cells[live])
        counts = np.bincount(queries[non_essential] - base, minlength=num_queries)
        cell_queries = live_cells // self.block_count
        extra_cells = np.repeat(live_cells, counts[cell_queries])
        keys = (
            terms[
                non_essential[
                    concat_ranges(
                        lengths_to_offsets(counts)[cell_queries], counts[cell_queries]
                    )
                ]
            ]
            * self.block_count
        )
        keys += extra_cells % self.block_count
        extra_blocks = np.searchsorted(self.block_keys, keys)
        exists = self.block_keys.take(extra_blocks, mode="clip") == keys
        cells = (
            np.concatenate([cells[live], extra_cells[exists]]) + base * self.block_count
        )
        return cells, np.concatenate([blocks[live], extra_blocks[exists]])

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        cursors = self.posting_offsets[blocks]
        while len(cells):
            order = np.argsort(
                cells * self.block_entries + self.entries[cursors] % self.block_entries
            )
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            current_entries = self.entries[cursors]
            is_cell_start = is_run_start(cells)
            cell_starts = np.flatnonzero(is_cell_start)
            cell_indices = np.cumsum(is_cell_start) - 1

            # The pivot is the first cursor at which the cumulative upper bound reaches the threshold.
            bounds = np.concatenate([[0.0], np.cumsum(self.block_maxima[blocks])])
            pivots = np.searchsorted(bounds, bounds[cell_starts] + threshold) - 1
            has_pivot = pivots < np.append(cell_starts[1:], len(cells))
            pivot_entries = current_entries.take(pivots, mode="clip")

            # Score the pivot entry once all preceding cursors have reached it.
            aligned = has_pivot & (current_entries[cell_starts] == pivot_entries)
            scored = aligned[cell_indices] & (
                current_entries == pivot_entries[cell_indices]
            )
            scores = np.bincount(
                cell_indices[scored], self.impacts[cursors[scored]], len(cell_starts)
            )
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(
                cells[cell_starts[hits]].tolist(),
                pivot_entries[hits].tolist(),
                scores[hits].tolist(),
            )

            # Advance preceding cursors to the pivot, and scored cursors past it.
            targets = (pivot_entries + aligned)[cell_indices]
            ends = self.posting_offsets[blocks + 1]
            lagging = np.flatnonzero(
                has_pivot[cell_indices] & (current_entries < targets)
            )
            while len(lagging):
                cursors[lagging] += 1
                lagging = lagging[cursors[lagging] < ends[lagging]]
                lagging = lagging[self.entries[cursors[lagging]] < targets[lagging]]
            active = has_pivot[cell_indices] & (cursors < ends)
            cells = cells[active]
            blocks = blocks[active]
            cursors = cursors[active]
