"""Fuzzy lexicon lookup by intersecting each word's Levenshtein automaton with a trie of terms.

The automaton state is one bitmask per edit count, where bit ``n`` is set if the word's first ``n`` characters can be
edited into the current trie prefix (Wu and Manber, 1992). A branch is pruned as soon as its state is empty.
Traversal is vectorised over batches of words. A term ending in a hyphen is a stem and matches any suffix.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from flowwarden.llm.arrays import parent_indices, concat_ranges
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_TERM_LENGTH = 30
SUFFIX_WILDCARD = "-"
_MAX_EDITS = 2
_EXACT_MATCH_CHARS = 4
_WORDS_PER_BATCH = 2048


def allowed_edits(term: str, word: str) -> int:
    """Return the maximum edit distance at which ``word`` matches ``term``.

    Short terms, stems and first characters must match exactly, or "scam" and "crash" would be flagged as insults.
    Five-character terms allow one edit. Longer terms allow two if the first four characters match.
    """
    if (
        word[:1] != term[:1]
        or len(term) <= _EXACT_MATCH_CHARS
        or term.endswith(SUFFIX_WILDCARD)
    ):
        return 0
    return (
        _MAX_EDITS
        if len(term) > _EXACT_MATCH_CHARS + 1
        and word.startswith(term[:_EXACT_MATCH_CHARS])
        else 1
    )


class LexiconTrie:
    """A trie of distinct terms. Nodes are numbered breadth-first, so each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have from 1 to {MAX_TERM_LENGTH} letters")
        prefixes = {
            term[:length] for term in terms for length in range(len(term) + 1)
        } | {""}
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        parents = [nodes[prefix[:-1]] for prefix in nodes if prefix]
        self._child_offsets = 1 + np.searchsorted(parents, np.arange(len(nodes) + 1))
        self._letters = np.array(
            [ord(prefix[-1]) if prefix else 0 for prefix in nodes], np.uint32
        )
        self._terms = np.full(len(nodes), -1)
        self._terms[[nodes[term] for term in terms]] = np.arange(len(terms))
        self._allowed = np.array([allowed_edits(term, term) for term in terms], int)
        self._depth = max(map(len, terms), default=0)

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return all matches within ``allowed_edits`` as three rows: word index, term index and edit distance."""
        results = [np.empty((3, 0), int)]
        for start in range(0, len(words) if self._depth else 0, _WORDS_PER_BATCH):
            results += (
                matches + [[start], [0], [0]]
                for matches in self._walk(words[start : start + _WORDS_PER_BATCH])
            )
        return np.concatenate(results, axis=1)

    def _walk(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        # Truncating to this width is safe: a word this long can only match a stem anyway.
        width = self._depth + _MAX_EDITS + 1
        padded = np.array(words, f"U{width}")
        chars = padded.view(np.uint32).reshape(-1, width)
        lengths = np.strings.str_len(padded)

        first_chars = self._letters[1 : self._child_offsets[1]]
        word_ids = np.flatnonzero(np.isin(chars[:, 0], first_chars))
        nodes = 1 + np.searchsorted(first_chars, chars[word_ids, 0])
        state = np.repeat([[0b10], [0b111], [0b1111]], len(word_ids), axis=1)
        max_edits = np.full(len(word_ids), _MAX_EDITS)
        for depth in range(1, self._depth + 1):
            terminal = np.flatnonzero(self._terms[nodes] >= 0)
            term_ids = self._terms[nodes[terminal]]
            edits = (~state[:, terminal] >> lengths[word_ids[terminal]] & 1).sum(axis=0)
            yield np.stack([word_ids[terminal], term_ids, edits])[
                :, edits <= np.minimum(max_edits[terminal], self._allowed[term_ids])
            ]

            child_counts = self._child_offsets[nodes + 1] - self._child_offsets[nodes]
            parents = parent_indices(child_counts)
            nodes = concat_ranges(self._child_offsets[nodes], child_counts)
            word_ids, max_edits, node_chars = (
                word_ids[parents],
                max_edits[parents],
                self._letters[nodes],
            )
            band = range(max(depth - _MAX_EDITS, 0), depth + _MAX_EDITS + 1)
            match_mask = sum(
                (chars[word_ids, pos] == node_chars).astype(int) << pos + 1
                for pos in band
            )
            state = state[:, parents]
            wildcards = np.flatnonzero(node_chars == ord(SUFFIX_WILDCARD))
            next_state = _advance_state(state, match_mask)
            next_state[:, wildcards] = _skip_suffix(state[:, wildcards])
            state = next_state & (2 << lengths[word_ids]) - 1
            if depth < _EXACT_MATCH_CHARS:
                max_edits[state[0] == 0] = 1
            active = np.flatnonzero(state[max_edits, np.arange(len(word_ids))])
            word_ids, nodes, max_edits, state = (
                word_ids[active],
                nodes[active],
                max_edits[active],
                state[:, active],
            )
            if not len(active):
                return


def _advance_state(state: np.ndarray, match_mask: np.ndarray) -> np.ndarray:
    """Consume one term character. A match is free, while a deletion, substitution or insertion costs one edit."""
    next_state = state << 1 & match_mask
    for edits in range(1, _MAX_EDITS + 1):
        next_state[edits] |= (
            state[edits - 1] | (state[edits - 1] | next_state[edits - 1]) << 1
        )
    return next_state


def _skip_suffix(state: np.ndarray) -> np.ndarray:
    """Skip one or more characters of the word at no cost by setting every bit above the lowest set bit."""
    return state ^ -state
