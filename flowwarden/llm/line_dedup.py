"""Corpus-wide removal of exact and near-duplicate lines.

Each line is normalised to words of lowercase letters and digits. Lines are matched by edit similarity, with candidate
pairs generated in two independent ways. The first finds 64-bit word SimHashes within a small Hamming distance. Such
fingerprints must match on some of their blocks (Manku et al., 2007), so joining on the blocks finds them all. The
second uses shared character n-grams, which also catches short lines and lines with many changed words. Both kinds of
bucket are prefiltered, so only candidate lines are read again. Only the first occurrence in each connected component
is kept.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from flowwarden.functions.evaluation import evaluate_once
from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
    is_run_start,
    segment_sums,
    to_bytes,
    to_list_array,
)
from flowwarden.llm.edit_distance import similar_pairs
from flowwarden.llm.frames import join_by_id, deduplicate_by_id, unique_column_name
from flowwarden.llm.letter_grams import (
    BANDS,
    CLASS_LETTERS,
    GRAM_LETTERS,
    SHORT_CLASSES,
    SKETCH_LONGS,
    sketches_match,
    in_length_class,
    lengths_compatible,
    sketches_in_all_classes,
)
from flowwarden.llm.line_partners import LongLineMatcher, ShortLineMatcher
from flowwarden.llm.linking import Store, Verifier, linked_groups
from flowwarden.llm.shared_keys import FILTER_BITS, shared_keys
from flowwarden.llm.sieve import Entries, entry_bytes, with_partner
from flowwarden.llm.words import (
    iter_chunk_slices,
    apply_text_udf,
    sanitize_utf8,
    tokenize_terms,
)
from flowwarden.operators.skew import lookup_join, salted_join
from flowwarden.session import with_defaults
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import checkpoint, step_store

pickle_module_by_value(__name__)

_SIMHASH_BITS = 64
# Tasks subdivide buckets locally, so buckets can be large and each line only needs to be shuffled to a few.
_LINES_PER_BUCKET, _TILE_ROWS = 4096, 65_536
# The prefilter compares all pairs within a bucket, so it needs smaller buckets.
_LINES_PER_PREFILTERED_BUCKET = 256
# Together, these columns form the 128-bit key of a normalised line.
_FINGERPRINT_COLUMNS = ("digest", "simhash")
_LONG_CLASSES = range(SHORT_CLASSES, len(GRAM_LETTERS))
_MEMBER_COLUMNS = [
    f"members_{length_class}" for length_class in range(len(GRAM_LETTERS))
]
_TEXT_FIELDS = (
    "lines: array<struct<line: int, first_line: int, digest: long, simhash: long>>",
    "short: array<struct<digest: long, length: long, form: string>>",
    *(f"{name}: long" for name in ("count", *_MEMBER_COLUMNS)),
    *(
        f"{name}_{length_class}: binary"
        for length_class in _LONG_CLASSES
        for name in ("digests", "prints")
    ),
)
_SHORT_LETTERS = CLASS_LETTERS[SHORT_CLASSES - 1]
# Large inputs are prefiltered in multiple passes, a few bands at a time, to limit shuffle disk usage.
_LINES_PER_TURN, _MOST_TURNS = 60_000, 9
# A short line expands to entries 100 times its size, so Spark cannot size these tasks from their input bytes.
_SHORT_LINES_PER_TASK = 25_000
# The fingerprints of one length class are a fraction of each file, so each task reads several files.
_FINGERPRINTS_PER_TASK = 120_000
# Aligning a few pairs takes as many NumPy calls as aligning thousands, so tasks verify lines in large batches.
_VERIFIED_BYTES = 16 << 20
_SPARK_CONF = {
    # Intermediate results are mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    # Use a shuffled hash join to avoid sorting when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# Fingerprints are incompressible and are read many times.
_FINGERPRINT_WRITE_CONF = {"spark.sql.parquet.compression.codec": "uncompressed"}
# Clearing the top exponent bit turns random bits into a float of either sign, with magnitude between 2**-126 and 2.
_VOTE_MASK = np.uint32(0xBFFFFFFF)


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate thresholds. Matching lines have an edit similarity of at least ``percent``.

    Lines with a SimHash Hamming distance of at most ``max_bits`` are compared regardless of their n-gram overlap.
    """

    max_bits: int = 5
    percent: int = 80

    def cell_keys(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Return ``max_bits + 1`` contiguous bit blocks as keys. These cut across the buckets' interleaved blocks."""
        width = min(_SIMHASH_BITS // (self.max_bits + 1), 32)
        return [
            fingerprints >> block * width & (1 << width) - 1
            for block in range(self.max_bits + 1)
        ]

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of fingerprints is within Hamming distance ``max_bits``."""
        return np.bitwise_count(left ^ right) <= self.max_bits

    def verifier(self, lines: pa.Array) -> Verifier:
        """Normalise the lines and return a function that checks pairs of them against the similarity threshold."""
        normalised = [
            line
            for chunk in iter_chunk_slices(lines)
            for line in tokenize_terms(lines[chunk]).joined()
        ]
        return partial(similar_pairs, normalised, percent=self.percent)


@dataclass(frozen=True)
class _CombinedSimilarity:
    """Treats lines as candidates if their SimHashes are close or their n-gram sketches match in any length class."""

    similarity: LineSimilarity

    def sketches(
        self, lines: pa.Array, known_simhashes: np.ndarray | None = None
    ) -> pa.BinaryArray:
        """Serialise each line's SimHash (computed unless given), length and n-gram sketches. Lines must have words."""
        words = tokenize_terms(lines)
        normalised = words.joined()
        simhashes = (
            simhash(words.hashes(), words.offsets)
            if known_simhashes is None
            else known_simhashes
        )
        ngram_sketches = sketches_in_all_classes(
            normalised, self.similarity.percent
        ).reshape(len(normalised), -1)
        return to_bytes(
            np.column_stack(
                [simhashes, list(map(len, normalised)), ngram_sketches.view(np.int64)]
            )
        )

    def cell_keys(self, sketches: np.ndarray) -> list[np.ndarray]:
        """Assign the whole tile to one cell, since similar n-gram sketches are not guaranteed to share a key."""
        return [np.zeros(len(sketches), int)]

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = left.T, right.T
        ngrams_match = np.any(
            [
                sketches_match(left[start:], right[start:])
                for start in range(2, len(left), SKETCH_LONGS)
            ],
            axis=0,
        )
        ngrams_match &= lengths_compatible(left[1], right[1], self.similarity.percent)
        return ngrams_match | self.similarity.close(left[0], right[0])

    def verifier(self, lines: pa.Array) -> Verifier:
        return self.similarity.verifier(lines)


@dataclass(frozen=True)
class _SimHashBlockMatcher:
    """Buckets lines by their masked ``simhash``, once for each of the ``masks``."""

    similarity: LineSimilarity
    masks: list[int]

    fields = (("simhash", "u8"),)

    def entries(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        fingerprints = batch["simhash"].to_numpy().view(np.uint64)
        masks = np.array(self.masks).view(np.uint64)
        line_indices = np.repeat(np.arange(len(batch)), len(masks))
        return (
            line_indices,
            mix64((fingerprints[:, None] & masks) + mix64(masks)).ravel(),
            [fingerprints],
        )

    def likely(self, left: Entries, right: Entries) -> np.ndarray:
        return self.similarity.close(left["simhash"], right["simhash"])

    def possible(
        self, entries: Entries, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return np.ones(len(left), bool)


def simhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a SimHash per non-empty list of word hashes. Each bit is the sign of its distinct words' summed weights.

    Weights have heavy-tailed pseudo-random magnitudes (Li et al., 2013) rather than 1. Bit flips then scale with the
    fraction of words changed instead of its square root: changing one word in forty flips 1.6 bits, not 4.6.
    """
    keyed_hashes = np.sort(
        parent_indices(np.diff(offsets)) << 32 | hashes.view(np.int64) & 0xFFFFFFFF
    )
    keyed_hashes = keyed_hashes[is_run_start(keyed_hashes)]
    word_hashes = keyed_hashes.astype(np.uint32)
    starts = np.searchsorted(keyed_hashes, np.arange(len(offsets) - 1) << 32)
    signs = np.empty((_SIMHASH_BITS, len(starts)), bool)
    weights = np.empty_like(word_hashes)
    for bit, multiplier in zip(signs, odd_multipliers(_SIMHASH_BITS), strict=True):
        np.multiply(word_hashes, multiplier, out=weights)
        weights &= _VOTE_MASK
        bit[:] = np.add.reduceat(weights.view(np.float32), starts) > 0
    return np.packbits(signs.T).view(np.int64)


def fingerprint_lines(
    texts: pa.Array, percent: int = LineSimilarity.percent
) -> pa.ListArray:
    """Return the zero-based line number, digest and SimHash of each text's normalised lines that contain words.

    Each record also holds ``first_line`` (its first occurrence in the same text), its ``length`` and its fingerprints
    for the long length classes. Short lines include their normalised text as ``form``.
    """
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    words = tokenize_terms(lines.flatten())
    hashes = words.hashes()
    has_words = words.counts > 0
    offsets = lengths_to_offsets(words.counts[has_words])
    digests = segment_sums(
        mix64(hashes + concat_ranges(1, words.counts).view(np.uint64) * GOLDEN_GAMMA),
        offsets,
    )
    normalised = [line for line in words.joined() if line]
    lengths = np.fromiter(map(len, normalised), int, len(normalised))
    line_numbers = concat_ranges(0, line_counts)[has_words].astype(np.int32)
    dedup_keys = digests.view(np.int64) ^ parent_indices(line_counts)[has_words]
    _, first_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    fingerprints = to_struct_array(
        line=line_numbers,
        first_line=line_numbers[first_indices[inverse]],
        digest=digests.view(np.int64),
        simhash=simhash(hashes, offsets),
        length=lengths,
        form=pa.array(
            [line if len(line) <= _SHORT_LETTERS else None for line in normalised],
            pa.string(),
        ),
        **{
            f"prints_{length_class}": LongLineMatcher(percent, length_class).prints(
                normalised, lengths
            )
            for length_class in _LONG_CLASSES
        },
    )
    return to_list_array(
        fingerprints, segment_sums(has_words, lengths_to_offsets(line_counts))
    )


def _fingerprint_texts(texts: pa.Array, percent: int) -> pa.StructArray:
    """Pack each text's ``fingerprint_lines`` by length class, so a class can be read without a row per line."""
    fingerprints = fingerprint_lines(texts, percent)
    lines = pa.RecordBatch.from_struct_array(fingerprints.flatten())
    offsets = fingerprints.offsets.to_numpy().astype(np.int64)
    line_counts = np.diff(offsets)
    lengths = lines["length"].to_numpy()
    class_masks = [
        in_length_class(lengths, length_class, percent)
        for length_class in range(len(_MEMBER_COLUMNS))
    ]
    is_short = lengths <= _SHORT_LETTERS
    short_lines = lines.select(["digest", "length", "form"]).filter(is_short)
    fields = {
        "lines": to_list_array(
            lines.select(
                ["line", "first_line", *_FINGERPRINT_COLUMNS]
            ).to_struct_array(),
            line_counts,
        ),
        "short": to_list_array(
            short_lines.to_struct_array(), segment_sums(is_short, offsets)
        ),
        "count": line_counts,
        **{
            name: segment_sums(mask, offsets)
            for name, mask in zip(_MEMBER_COLUMNS, class_masks, strict=True)
        },
    }
    for length_class in _LONG_CLASSES:
        fields[f"digests_{length_class}"] = to_bytes(
            lines["digest"].to_numpy()[class_masks[length_class]],
            fields[_MEMBER_COLUMNS[length_class]],
        )
        fields[f"prints_{length_class}"] = pc.binary_join(
            to_list_array(lines[f"prints_{length_class}"], line_counts), b""
        )
    return to_struct_array(**fields)


def block_masks(max_bits: int, lines: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within Hamming distance ``max_bits`` match under at least one.

    The bits are split into parts, one of which has at most ``max_bits // num_parts`` differences. Each part is split
    into more blocks than that, so some blocks must match. Of the splits that keep buckets small for this many
    ``lines``, the one with the fewest masks is used. The choice does not affect which pairs are found.
    """
    _, num_parts, blocks_per_part = min(
        (
            num_parts * math.comb(blocks_per_part, max_bits // num_parts),
            num_parts,
            blocks_per_part,
        )
        for num_parts in range(1, max_bits + 2)
        for blocks_per_part in range(
            max_bits // num_parts + 1, _SIMHASH_BITS // num_parts + 1
        )
        if lines
        <= _LINES_PER_BUCKET
        * 2
        ** (_SIMHASH_BITS / num_parts * (1 - max_bits // num_parts / blocks_per_part))
    )
    blocks = [
        sum(
            1 << bit for bit in range(start, _SIMHASH_BITS, num_parts * blocks_per_part)
        )
        for start in range(num_parts * blocks_per_part)
    ]
    blocks_per_mask = blocks_per_part - max_bits // num_parts
    masks = [
        sum(subset)
        for part in range(num_parts)
        for subset in combinations(blocks[part::num_parts], blocks_per_mask)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return each duplicate's ``doc_id`` and zero-based ``line``, with the retained ``kept_doc_id`` and ``kept_line``.

    Text is split on line feeds. Each group keeps its first occurrence in the document with the lowest id. Lines with no
    letters or digits, null texts and rows with a null id are ignored. Input rows are deduplicated by id.
    """
    return _find_repeated_lines(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity, tile_rows
    )


def _fingerprint_and_bucket_lines(
    docs: DataFrame, percent: int, store: Store
) -> tuple[DataFrame, list[DataFrame]]:
    """Return all line fingerprints and the n-gram bucket entries that have a candidate match, dropping other entries."""
    with step_store(docs.sparkSession) as temp_store:
        fingerprint_col = apply_text_udf(
            partial(_fingerprint_texts, percent=percent),
            f"struct<{', '.join(_TEXT_FIELDS)}>",
        )
        with with_defaults(docs.sparkSession, _FINGERPRINT_WRITE_CONF):
            fingerprints = temp_store(
                docs.select("doc_id", fingerprint_col.alias("found")).select(
                    "doc_id", "found.*"
                )
            )
        ngram_candidates = list(_prefilter_bands(fingerprints, percent, store))
        return store(fingerprints.select("doc_id", inline("lines"))), ngram_candidates


def _split_round_robin(bands: range, num_passes: float) -> list[range]:
    num_passes = min(math.ceil(num_passes), len(bands), _MOST_TURNS)
    return [bands[i::num_passes] for i in range(num_passes)]


def _prefilter_bands(
    texts: DataFrame, percent: int, store: Store
) -> Iterator[DataFrame]:
    """Yield the bucket entries that have a candidate match, one length class at a time.

    Long lines are only shuffled to buckets with at least two lines of compatible length. Shorter lines share too many
    buckets for that filter to be worthwhile.
    """
    num_lines, *class_counts = (
        total or 0
        for total in texts.agg(*map(F.sum, ["count", *_MEMBER_COLUMNS])).first()
    )
    total_bytes = sum(
        class_counts[length_class]
        * BANDS
        * entry_bytes(LongLineMatcher(percent, length_class))
        for length_class in _LONG_CLASSES
    )
    bytes_per_pass = total_bytes / min(num_lines // _LINES_PER_TURN + 1, _MOST_TURNS)
    for length_class in np.flatnonzero(class_counts).tolist():
        num_partitions = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(class_counts[length_class] / _FINGERPRINTS_PER_TASK),
        )
        if length_class < SHORT_CLASSES:
            class_df = (
                texts.select(inline("short"))
                .filter(in_length_class(col("length"), length_class, percent))
                .coalesce(num_partitions)
            )
            class_df = (
                class_df.select("digest", "form")
                .distinct()
                .repartition(class_counts[length_class] // _SHORT_LINES_PER_TASK + 1)
            )
            yield store(
                with_partner(
                    class_df,
                    ShortLineMatcher(percent, length_class),
                    class_counts[length_class] * BANDS,
                )
            )
            continue
        class_df = texts.filter(col(_MEMBER_COLUMNS[length_class]) > 0).select(
            f"digests_{length_class}", f"prints_{length_class}"
        )
        class_df = class_df.toDF("digest", "prints").coalesce(num_partitions)
        for bands in _split_round_robin(
            range(BANDS), class_counts[length_class] * BANDS / FILTER_BITS
        ):
            matcher = LongLineMatcher(percent, length_class, bands)
            num_entries = class_counts[length_class] * len(bands)
            filter_context = (
                nullcontext()
                if matcher.has_letters
                else shared_keys(class_df, matcher.keys, num_entries, matcher.reach)
            )
            with filter_context as key_filter:
                num_entries = key_filter.entries if key_filter else num_entries
                for pass_bands in _split_round_robin(
                    bands, num_entries * entry_bytes(matcher) / bytes_per_pass
                ):
                    pass_matcher = LongLineMatcher(
                        percent, length_class, pass_bands, key_filter
                    )
                    yield store(
                        with_partner(
                            class_df,
                            pass_matcher,
                            num_entries * len(pass_bands) // len(bands),
                        )
                    )


def _find_candidates(
    distinct_lines: DataFrame,
    ngram_candidates: list[DataFrame],
    similarity: LineSimilarity,
    store: Store,
) -> DataFrame:
    """Return the n-gram and SimHash block ``buckets`` in which a line has a candidate ``partner``. Ids are digests."""
    num_lines = distinct_lines.count()
    masks = block_masks(
        similarity.max_bits,
        num_lines * _LINES_PER_BUCKET // _LINES_PER_PREFILTERED_BUCKET,
    )
    simhash_candidates = with_partner(
        distinct_lines.select(*_FINGERPRINT_COLUMNS),
        _SimHashBlockMatcher(similarity, masks),
        num_lines * len(masks),
    )
    candidates = reduce(DataFrame.union, ngram_candidates, simhash_candidates)
    candidates = store(
        candidates.groupBy("bucket", "tag").agg(F.min("partner").alias("partner"))
    )
    return candidates.select(
        col("tag").alias("id"), array("bucket").alias("buckets"), "partner"
    )


def _with_sketches(
    either: _CombinedSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lines in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["content"])
    ):
        sketches = either.sketches(lines["content"], lines["simhash"].to_numpy())
        yield lines.drop_columns("simhash").append_column("sketch", sketches)


def _find_duplicate_forms(
    docs: DataFrame,
    distinct_lines: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    tile_rows: int,
    store: Store,
) -> DataFrame:
    """Return the distinct lines connected to an earlier line, with their component's first occurrence as ``kept``."""
    combined_similarity = _CombinedSimilarity(similarity)

    def load_contents(ids: DataFrame) -> DataFrame:
        nonlocal distinct_lines
        # On a digest collision, map the digest to just one line so that unrelated lines are not removed.
        by_digest = join_by_id(
            distinct_lines.withColumnRenamed("digest", "id"), ids, "semi", "id"
        ).groupBy("id")
        distinct_lines = store(
            by_digest.agg(
                F.min(struct("first", "simhash", "count")).alias("form")
            ).select("id", "form.*")
        )
        lines_by_doc = distinct_lines.groupBy("first.doc_id")
        lines_by_doc = store(
            lines_by_doc.agg(
                collect_list(struct("id", "simhash", "first.line")).alias("wanted")
            )
        )
        split_docs = join_by_id(docs, lines_by_doc).select(
            "wanted", evaluate_once(split("text", "\n")).alias("lines")
        )
        selected_lines = transform(
            "wanted",
            lambda ref: struct(
                ref["id"], ref["simhash"], sanitize_utf8(get("lines", ref["line"]))
            ),
        )
        contents = split_docs.select(inline(selected_lines)).toDF(
            "id", "simhash", "content"
        )
        return contents.mapInArrow(
            partial(_with_sketches, combined_similarity),
            "id long, content string, sketch binary",
        )

    roots = linked_groups(
        candidates, load_contents, combined_similarity, tile_rows, _VERIFIED_BYTES
    )
    members = store(
        roots.union(roots.select("root", "root").distinct()).join(distinct_lines, "id")
    )
    canonical_lines = store(members.groupBy("root").agg(F.min("first").alias("kept")))
    duplicates = lookup_join(members, canonical_lines, "root").filter(
        col("first") != col("kept")
    )
    return duplicates.select(col("id").alias("digest"), "simhash", "count", "kept")


def _find_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity, tile_rows: int
) -> DataFrame:
    with with_defaults(docs.sparkSession, _SPARK_CONF), step_store(
        docs.sparkSession
    ) as store:
        (lines, ngram_candidates), position = _fingerprint_and_bucket_lines(
            docs, similarity.percent, store
        ), struct("doc_id", "line")
        # Unlike min() over a (doc_id, line) struct, these aggregates do not require a sort.
        first_occurrence = struct(
            F.min("doc_id").alias("doc_id"),
            min_by("first_line", "doc_id").alias("line"),
        )
        distinct_lines = store(
            lines.groupBy(*_FINGERPRINT_COLUMNS).agg(
                first_occurrence.alias("first"), count("*").alias("count")
            )
        )
        near_duplicates = _find_duplicate_forms(
            docs,
            distinct_lines,
            _find_candidates(distinct_lines, ngram_candidates, similarity, store),
            similarity,
            tile_rows,
            store,
        )
        exact_duplicates = distinct_lines.filter("count > 1").withColumnRenamed(
            "first", "kept"
        )
        canonical_lines = store(
            exact_duplicates.unionByName(near_duplicates)
            .groupBy(*_FINGERPRINT_COLUMNS, "count")
            .agg(F.min("kept").alias("kept"))
        )
        return checkpoint(
            salted_join(
                lines,
                canonical_lines,
                _FINGERPRINT_COLUMNS,
                size="count",
                spread_by="doc_id",
            )
            .filter(position != col("kept"))
            .select(
                "doc_id",
                "line",
                col("kept.doc_id").alias("kept_doc_id"),
                col("kept.line").alias("kept_line"),
            )
        )


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    output_col: str = "removed_lines",
) -> DataFrame:
    """Remove ``repeated_lines`` from each document and add their sorted line numbers as ``output_col``.

    All other lines are preserved byte for byte. Null text stays null, and text with every line removed becomes empty.
    Other columns pass through unchanged, except that an existing ``output_col`` is replaced.
    """
    docs = deduplicate_by_id(docs.drop(output_col))
    duplicates = _find_repeated_lines(
        docs.select("doc_id", "text"), similarity, _TILE_ROWS
    )
    removals = checkpoint(
        duplicates.groupBy("doc_id").agg(
            sort_array(collect_list("line")).alias(output_col)
        )
    )
    temp_col = unique_column_name(docs, "lines")
    lines = col(temp_col)
    removed = col(output_col)
    retained = array_except(sequence(lit(0), size(lines) - 1), removed)
    text = when(removed.isNull(), col("text")).otherwise(
        array_join(transform(retained, lambda index: get(lines, index)), "\n")
    )
    return (
        join_by_id(docs, removals, "left")
        .withColumn(
            temp_col, evaluate_once(when(removed.isNotNull(), split("text", "\n")))
        )
        .withColumns(
            {"text": text, output_col: coalesce(removed, array().cast("array<int>"))}
        )
        .drop(temp_col)
    )
