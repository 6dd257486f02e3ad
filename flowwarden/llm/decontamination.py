"""Detect benchmark contamination in training documents.

Questions and answers are split into chunks and indexed with BM25. Every passage of every document is used as a query.
Passages overlap by one chunk length, so a leaked chunk is fully contained in at least one passage. Each retrieved
candidate item is then verified by measuring how much of its question and answer appears verbatim in the document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowwarden.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from flowwarden.llm.frames import join_by_id
from flowwarden.llm.wand import BlockMaxIndex
from flowwarden.llm.words import apply_text_udf, tokenize_terms
from flowwarden.operators.skew import lookup_join
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import checkpoint, step_store

pickle_module_by_value(__name__)

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_SHARD_WORDS = 500_000
_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64()}
        | dict.fromkeys(["score", "question_overlap", "answer_overlap"], pa.float64())
    )
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    A passage retrieves a chunk of at most ``piece_words`` words if its BM25 score, normalized by the chunk's
    self-score, is at least ``min_score``. A word in an item overlaps if it is part of an n-gram of ``run_words`` words
    that also occurs in the document. A question or answer matches if its overlap ratio is at least ``min_overlap``.

    An item has leaked if its matching parts have at least ``min_words`` overlapping words (all words, for shorter
    items), or if ``long_run`` consecutive words overlap. The question and answer are also checked as one concatenated
    text. Because an edit breaks every n-gram that spans it, all three texts are also checked by alignment, where the
    overlap is the word count minus the number of substitutions, deletions and insertions in the document.
    """

    piece_words: int = 10
    min_score: float = 0.65
    run_words: int = 4
    min_overlap: float = 0.7
    min_words: int = 8
    long_run: int = 13


def split_items(items: DataFrame) -> DataFrame:
    """Split the ``text`` of benchmark items into ``question`` and ``answer``.

    The answer follows the last "Answer:" or "A:", falling back to the last question mark that is followed by words.
    Any other text is treated as a completion task, with the last third of its words as the answer.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    split_idx = ceil(size(words) * 2 / 3).cast("int")
    parts = array(
        array_join(F.slice(words, 1, split_idx), " "),
        array_join(F.slice(words, split_idx + 1, split_idx), " "),
    )
    for pattern in (r"(?s)^(.*\?)(\s+\S.*)", r"(?s)^(.+)\s(?:(?i:answer)|A):(.*)"):
        extracted_parts = array(
            regexp_extract(text, pattern, 1), regexp_extract(text, pattern, 2)
        )
        parts = when(text.rlike(pattern), extracted_parts).otherwise(parts)
    return items.select("item_id", parts[0].alias("question"), parts[1].alias("answer"))


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    words = tokenize_terms(texts)
    return to_list_array(words.hashes().view(np.int64), words.counts)


def _build_index_entries(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Build one index entry per chunk, with its ``item``, terms and BM25 weights computed over all chunks.

    If the question or answer is too short to identify its item, the two are concatenated before chunking.
    """
    index_separately = least(size("question"), size("answer")) >= rules.min_words
    parts = when(index_separately, array("question", "answer")).otherwise(
        array(concat("question", "answer"))
    )
    part_length = size("part")
    num_chunks = ceil(part_length / rules.piece_words)

    def slice_chunk(chunk_number: Column) -> Column:
        start = floor(part_length * (chunk_number - 1) / num_chunks)
        end = floor(part_length * chunk_number / num_chunks)
        return F.slice("part", (start + 1).cast("int"), (end - start).cast("int"))

    chunks = (
        items.select("item", posexplode(parts).alias("side", "part"))
        .filter(part_length > 0)
        .select(
            "item",
            "side",
            posexplode(transform(sequence(lit(1), num_chunks), slice_chunk)).alias(
                "number", "words"
            ),
        )
    )
    total_chunks, mean_length = chunks.agg(count("*"), avg(size("words"))).first()
    postings = chunks.withColumn("term", explode(array_distinct("words"))).select(
        "item",
        "side",
        "number",
        "term",
        size(F.filter("words", lambda word: word == col("term"))).alias("times"),
        (size("words") / lit(mean_length)).alias("length"),
    )
    idf = log1p((total_chunks - col("count") + 0.5) / (col("count") + 0.5))
    weight = (
        idf
        * col("times")
        * (_K1 + 1)
        / (col("times") + _K1 * (1 - _B + _B * col("length")))
    )
    return (
        lookup_join(postings, checkpoint(postings.groupBy("term").count()), "term")
        .groupBy("item", "side", "number")
        .agg(
            sort_array(collect_list(struct("term", weight.alias("weight")))).alias(
                "postings"
            )
        )
        .select(
            "item",
            col("postings.term").alias("terms"),
            col("postings.weight").alias("weights"),
        )
    )


def _min_substring_edit_distance(words: np.ndarray, document: np.ndarray) -> int:
    """Return the minimum word-level edit distance to any substring of the document (Sellers, 1980)."""
    positions = np.arange(len(document) + 1)
    distances = np.zeros_like(positions)
    for word in words:
        distances[1:] = np.minimum(
            distances[1:] + 1, distances[:-1] + (document != word)
        )
        distances[0] += 1
        distances = np.minimum.accumulate(distances - positions) + positions
    return int(distances.min())


class _IndexShard:
    """BM25 index and word hashes for a bounded subset of benchmark items, shipped to every task."""

    def __init__(self, items: pa.Table, entries: pa.Table, rules: LeakRules) -> None:
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        parts = from_list_array(items["question"]), from_list_array(items["answer"])
        self.parts = [(words, lengths_to_offsets(counts)) for words, counts in parts]
        (hashes, lengths), (weights, _) = from_list_array(
            entries["terms"]
        ), from_list_array(entries["weights"])
        entry_indices = parent_indices(lengths)
        self_scores = np.bincount(entry_indices, weights)
        # Short chunks have high impact scores. Grouping them keeps the block-max bounds of the other blocks low.
        order = np.argsort(self_scores, kind="stable")
        self.item_of = np.searchsorted(
            items["item"].to_numpy(), entries["item"].to_numpy()
        )[order].tolist()
        self.index = BlockMaxIndex(
            hashes,
            np.argsort(order)[entry_indices],
            weights / self_scores[entry_indices],
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = tokenize_terms(texts)
        hashes = words.hashes().view(np.int64)
        best_scores: dict[tuple[int, int], float] = {}
        for doc_idx, item_idx, score in self._retrieve(hashes, words.counts):
            best_scores[doc_idx, item_idx] = max(
                score, best_scores.get((doc_idx, item_idx), 0.0)
            )

        leaks_by_doc: list[list[tuple]] = [[] for _ in range(len(texts))]
        hash_bytes = hashes.tobytes()
        byte_offsets = (words.offsets * hashes.itemsize).tolist()
        for (doc_idx, item_idx), score in best_scores.items():
            if overlaps := self._verify(
                item_idx, hash_bytes[byte_offsets[doc_idx] : byte_offsets[doc_idx + 1]]
            ):
                leaks_by_doc[doc_idx].append(
                    (self.item_ids[item_idx], round(score, 6), *overlaps)
                )
        return pa.array(leaks_by_doc, _LEAKS_ARROW_TYPE)

    def _retrieve(
        self, hashes: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Query the index with each passage and yield ``(document index, item index, score)`` candidates.

        A passage spans two consecutive segments of ``piece_words`` words. A document's last segment does not start
        a passage unless it is the only segment.
        """
        stride = self.rules.piece_words
        term_ids = self.index.term_numbers(hashes)
        passage_counts = np.maximum((word_counts - 1) // stride, 1)
        in_vocab_indices = np.flatnonzero(term_ids >= 0)
        doc_indices = parent_indices(word_counts)[in_vocab_indices]
        segment_indices = concat_ranges(0, word_counts)[in_vocab_indices] // stride
        passage_offsets = lengths_to_offsets(passage_counts)[doc_indices]
        query_ids = passage_offsets + np.stack(
            [
                np.maximum(segment_indices - 1, 0),
                np.minimum(segment_indices, passage_counts[doc_indices] - 1),
            ]
        )
        passage_to_doc = parent_indices(passage_counts).tolist()
        query_terms = np.tile(term_ids[in_vocab_indices], 2)
        for passage_idx, entry_idx, score in self.index.search(
            query_ids.ravel(), query_terms, self.rules.min_score
        ):
            yield passage_to_doc[passage_idx], self.item_of[entry_idx], score

    def _verify(self, item_idx: int, document: bytes) -> list[float | None] | None:
        """Return the question and answer overlap ratios if the item leaked into the document, otherwise ``None``."""
        parts = [
            words[offsets[item_idx] : offsets[item_idx + 1]]
            for words, offsets in self.parts
        ]
        masks = [self._overlapping_words(part, document) for part in parts]
        overlap_count = sum(
            mask.count(1)
            for mask in masks
            if mask.count(1) >= self.rules.min_overlap * len(mask)
        )
        combined_mask = b"".join(masks)
        min_matches = min(self.rules.min_words, len(combined_mask))
        is_leak = (
            overlap_count >= min_matches
            or combined_mask.count(1)
            >= max(min_matches, self.rules.min_overlap * len(combined_mask))
            or b"\1" * self.rules.long_run in combined_mask
            or any(
                self._aligns(words, document, min_matches)
                for words in (*parts, np.concatenate(parts))
            )
        )
        return (
            [mask.count(1) / len(mask) if mask else None for mask in masks]
            if is_leak
            else None
        )

    def _aligns(self, words: np.ndarray, document: bytes, min_matches: int) -> bool:
        """Check whether ``words`` matches a substring of the document within the allowed edit distance."""
        max_edits = len(words) - max(min_matches, self.rules.min_overlap * len(words))
        hashes = np.frombuffer(document, np.int64)
        return (
            np.isin(words, hashes, invert=True).sum() <= max_edits
            and _min_substring_edit_distance(words, hashes) <= max_edits
        )

    def _overlapping_words(self, part: np.ndarray, document: bytes) -> bytearray:
        """Return a mask with 1 for each overlapping word. N-grams are matched as byte strings of word hashes."""
        ngram_size = min(self.rules.run_words, len(part))
        hash_bytes = part.tobytes()
        hash_size = part.itemsize
        mask = bytearray(len(part))
        for start in range(len(part) - ngram_size + 1):
            if (
                hash_bytes[start * hash_size : (start + ngram_size) * hash_size]
                in document
            ):
                mask[start : start + ngram_size] = b"\1" * ngram_size
        return mask


def _iter_shard_leak_columns(
    items: DataFrame, rules: LeakRules, shard_words: int
) -> Iterator[Column]:
    """Yield one column per item shard, listing the items that leaked into ``text``. Always yields at least one."""
    with step_store(items.sparkSession) as materialize:
        parts = (
            apply_text_udf(_hash_terms, "array<long>", name).alias(name)
            for name in ("question", "answer")
        )
        items = items.select(
            col("item_id").cast("long"), "question", "answer"
        ).distinct()
        items = materialize(
            items.select("item_id", *parts).withColumn(
                "item", monotonically_increasing_id()
            )
        )
        entries = materialize(_build_index_entries(items, rules))
        (total_words,) = items.agg(F.sum(size("question") + size("answer"))).first()
        num_shards = math.ceil((total_words or 1) / shard_words)
        for shard_id in range(num_shards):
            in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard_id
            shard = _IndexShard(
                items.filter(in_shard).toArrow().sort_by("item"),
                entries.filter(in_shard).toArrow(),
                rules,
            )
            yield apply_text_udf(shard.leaks, _LEAKS_SCHEMA)


def _find_shard_leaks(docs: DataFrame, leak_col: Column) -> DataFrame:
    return checkpoint(
        docs.select("doc_id", leak_col.alias("leaks")).select("doc_id", inline("leaks"))
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = _SHARD_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id``, ``score`` and both overlap ratios.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. Matching ignores case, whitespace and
    punctuation. ``question_overlap`` and ``answer_overlap`` range from 0 to 1, and are null for a part with no words.

    The corpus is never shuffled. Items are hash-partitioned into shards of about ``shard_words`` words, and the corpus
    is scanned once per shard. BM25 weights are computed over all items, so sharding does not affect results.

    Null or empty texts and items never match. Items are deduplicated, duplicate documents are each reported, and
    null IDs are preserved. Other columns are ignored.
    """
    return reduce(
        DataFrame.union,
        (
            _find_shard_leaks(docs, leak_col)
            for leak_col in _iter_shard_leak_columns(items, rules, shard_words)
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = _SHARD_WORDS,
) -> DataFrame:
    """Drop documents that ``find_leaks`` would flag or that have a null ``doc_id``, preserving all columns.

    The last shard is applied as a filter, so a single-shard benchmark needs no join.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    leak_cols = _iter_shard_leak_columns(items, rules, shard_words)
    clean_docs, last_leak_col = docs, next(leak_cols)
    for leak_col in leak_cols:
        clean_docs = join_by_id(
            clean_docs, _find_shard_leaks(docs, last_leak_col).select("doc_id"), "anti"
        )
        last_leak_col = leak_col
    return clean_docs.filter(size(last_leak_col) == 0)
