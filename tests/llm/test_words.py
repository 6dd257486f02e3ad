"""Tests for vectorised tokenisation, hashing and word matching, checked against scalar reference implementations."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from flowwarden.llm.edit_distance import are_similar, edit_distance
from flowwarden.llm.lexicon import LexiconTrie, allowed_edits
from flowwarden.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    is_visible,
    hash_shingles,
    tokenize_terms,
)
from tests.llm.support import levenshtein


def generate_random_texts(
    count: int, alphabet: str, max_length: int, seed: int = 1
) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_tokens_are_split_on_ascii_whitespace():
    texts = [
        *generate_random_texts(300, "aaaaaaaaabbbbbbé😀\0\xa0 \n\v", 60),
        "",
        " ",
        "x" * 100_000,
    ]
    tokens = TokenizedTexts(pa.array(["skipped", *texts, None])[1:], is_visible)
    expected = [word.decode() for text in texts for word in text.encode().split()]
    assert tokens.strings().to_pylist() == expected
    assert tokens.counts.tolist() == [
        *(len(text.encode().split()) for text in texts),
        0,
    ]
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_terms_ignore_case_spacing_and_punctuation():
    texts = pa.array(["«Ça va» — ÜBER\xa0uns… 4x4, it’s", "?!", ""])
    assert tokenize_terms(texts).joined() == ["ça va über uns 4x4 it s", "", ""]


def test_shingles_respect_text_boundaries_and_token_order():
    tokens = TokenizedTexts(pa.array(["a b c a b", "", "a", "b a", "a b"]), is_visible)
    hashes, offsets = hash_shingles(tokens.hashes(), tokens.offsets, 2)
    long_hashes, empty_hashes, single_hashes, reversed_hashes, pair_hashes = (
        hashes[start:end].tolist() for start, end in pairwise(offsets)
    )
    assert (len(long_hashes), empty_hashes, len(single_hashes)) == (4, [], 1)
    assert long_hashes[0] == long_hashes[3] == pair_hashes[0] != reversed_hashes[0]


def test_chunks_cover_all_rows_without_splitting_any():
    assert list(
        iter_chunk_slices(pa.array(["x" * 700_000] * 3 + ["y" * 3_000_000, None, ""]))
    ) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_edit_similarity_matches_reference_levenshtein():
    for left, right in zip(
        generate_random_texts(1500, "aab", 14),
        generate_random_texts(1500, "aab", 14, seed=2),
        strict=True,
    ):
        distance = levenshtein(left, right)
        assert edit_distance(left, right) == distance
        assert are_similar(left, right, 70) == (
            100 * distance <= 30 * max(len(left), len(right))
        )


def test_trie_matches_exactly_the_terms_within_allowed_edit_distance():
    lexicon = sorted(set(filter(None, generate_random_texts(60, "aaébb", 9))))
    words = generate_random_texts(2500, "aaébb", 13, seed=2)
    expected = [
        (word_index, term_index, distance)
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(lexicon)
        if (distance := levenshtein(word, term)) <= allowed_edits(term, word)
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert (
        sorted(map(tuple, LexiconTrie(lexicon).matches(words).T.tolist())) == expected
    )


def test_trie_matches_stems_as_proper_prefixes():
    stems = sorted(set(filter(None, generate_random_texts(40, "aaébb", 7))))
    words = generate_random_texts(2500, "aaébb", 80, seed=2)
    expected = [
        (word_index, stem_index, 0)
        for word_index, word in enumerate(words)
        for stem_index, stem in enumerate(stems)
        if word.startswith(stem) and word != stem
    ]
    assert (
        sorted(
            map(
                tuple,
                LexiconTrie([f"{stem}-" for stem in stems]).matches(words).T.tolist(),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("lexicon", "words"),
    [([], ["word"]), (["term"], []), (["term"], ["", "term" * 9000])],
)
def test_trie_returns_empty_result_when_nothing_matches(lexicon, words):
    assert LexiconTrie(lexicon).matches(words).size == 0
