"""Near-duplicate document detection using b-bit MinHash (Li and König, 2010).

LSH bands of the full MinHash values define the candidate buckets. Only the low bits of each value are shuffled with a
document, packed into a few longs, and a popcount over two such signatures estimates their Jaccard similarity. Pairs
whose estimate could meet the threshold are then verified against their full shingle sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    sort_unique_lists,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    segment_sums,
    matrix_to_list_array,
)
from flowwarden.llm.frames import join_by_id, deduplicate_by_id
from flowwarden.llm.linking import Verifier, linked_groups
from flowwarden.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    is_visible,
    apply_text_udf,
    sanitize_utf8,
    hash_shingles,
)
from flowwarden.operators.skew import lookup_join
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import checkpoint, step_store

pickle_module_by_value(__name__)

_SKETCH_SCHEMA = (
    "n_shingles long, digest array<long>, buckets array<long>, signature array<long>"
)
# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
_FALSE_NEGATIVE_RATE = 1e-5
# Skip verification for pairs whose estimate is more than this many standard deviations below the threshold.
_NUM_STD_DEVS = 5
_TILE_ROWS = 1024


@dataclass(frozen=True)
class MinHash:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A signature keeps ``bits`` bits from each of
    ``permutations`` MinHash values.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.permutations < 1
            or self.permutations * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature a whole number of longs"
            )
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per band allowed by the false negative rate, which minimizes false positives."""
        threshold = self.percent / 100
        num_hashes = self.permutations
        allowed = (
            rows
            for rows in range(1, num_hashes + 1)
            if (1 - threshold**rows) ** (num_hashes // rows) <= _FALSE_NEGATIVE_RATE
        )
        return max(allowed, default=1)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, as values and offsets."""
        words = TokenizedTexts(pc.ascii_lower(texts), is_visible)
        return sort_unique_lists(
            *hash_shingles(words.hashes(), words.offsets, self.shingle_words)
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's distinct shingle count, 128-bit shingle set digest, LSH buckets and packed signature."""
        values, offsets = self.sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = values.astype(np.uint32)
        min_hashes = np.zeros((self.permutations, len(texts)), np.uint64)
        starts = offsets[non_empty]
        for row, multiplier in zip(
            min_hashes, odd_multipliers(self.permutations), strict=True
        ):
            row[non_empty] = np.minimum.reduceat(keys * multiplier, starts)
        min_hashes = mix64(
            min_hashes.T
            + np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

        rows = self.band_rows
        bands = (
            min_hashes[:, : self.permutations // rows * rows]
            .reshape(len(texts), -1, rows)
            .sum(axis=2)
        )
        low_bits = (min_hashes & (1 << self.bits) - 1).reshape(
            len(texts), -1, 64 // self.bits
        )
        packed = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=matrix_to_list_array(
                np.column_stack(
                    [
                        segment_sums(values, offsets),
                        segment_sums(mix64(values), offsets),
                    ]
                ).view(np.int64)
            ),
            buckets=matrix_to_list_array(bands.astype(np.int64)),
            signature=matrix_to_list_array(packed.astype(np.int64)),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions in the low bits."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        diff_bits &= np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        match_rate = 1 - np.bitwise_count(diff_bits).sum(axis=1) / self.permutations
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def cell_keys(self, signatures: np.ndarray) -> list[np.ndarray]:
        """Return a constant blocking key, since close signatures need not match on any part outside their band."""
        return [np.zeros(len(signatures), int)]

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair could meet the similarity threshold, allowing for estimation error."""
        threshold = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.estimate(left, right) >= threshold - _NUM_STD_DEVS * std_dev

    def verifier(self, texts: pa.Array) -> Verifier:
        """Return a function that checks pairs of ``texts`` against the threshold using their full shingle sets."""
        shingle_sets = [self.sets(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        values = np.concatenate([hashes for hashes, _ in shingle_sets])
        sizes = np.concatenate(
            [np.diff(chunk_offsets) for _, chunk_offsets in shingle_sets]
        )
        offsets = lengths_to_offsets(sizes)

        def verify(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            order = np.argsort(left)
            intersection_sizes = np.zeros(len(left), int)
            probes, run_starts = np.unique(left[order], return_index=True)
            for probe, pairs in zip(
                probes, np.split(order, run_starts)[1:], strict=True
            ):
                left_hashes = values[offsets[probe] : offsets[probe + 1]]
                counts = sizes[right[pairs]]
                right_hashes = values[concat_ranges(offsets[right[pairs]], counts)]
                intersection_sizes[pairs] = segment_sums(
                    left_hashes.take(
                        np.searchsorted(left_hashes, right_hashes), mode="clip"
                    )
                    == right_hashes,
                    lengths_to_offsets(counts),
                )
            return 100 * intersection_sizes >= self.percent * (
                sizes[left] + sizes[right] - intersection_sizes
            )

        return verify


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum connected id) and ``kept`` for each document.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no shingles and is never
    linked. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    """
    return _find_near_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text")), minhash, tile_rows
    )


def _find_near_duplicates(
    docs: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    with step_store(docs.sparkSession) as store:
        sketch = apply_text_udf(minhash.sketch, _SKETCH_SCHEMA).alias("sketch")
        sketches = store(
            docs.select(col("doc_id").cast("long").alias("id"), sketch).select(
                "id", "sketch.*"
            )
        )

        # Collapse all documents with identical shingle sets to one representative, the lowest id.
        non_empty = sketches.filter("n_shingles > 0")
        digest_groups = non_empty.groupBy("digest").agg(
            F.min("id").alias("original"), count("*").alias("count")
        )
        duplicates = lookup_join(
            non_empty.select("id", "digest"),
            store(digest_groups.filter("count > 1").drop("count")),
            "digest",
        )
        duplicates = store(duplicates.filter("id > original").drop("digest"))

        # Most documents share no bucket with any other, so filter them out to avoid shuffling their signatures.
        items = join_by_id(
            non_empty, duplicates.select("id"), "anti", "id"
        ).withColumnRenamed("signature", "sketch")
        entries = items.select(explode("buckets").alias("bucket"), "id")
        shared_buckets = store(
            entries.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        items = join_by_id(
            items,
            store(
                lookup_join(entries, shared_buckets, "bucket").select("id").distinct()
            ),
            "semi",
            "id",
        )
        items = store(items.select("id", "sketch", "buckets"))

        texts = docs.select(col("doc_id").cast("long").alias("id"), "text")

        def fetch_contents(ids: DataFrame) -> DataFrame:
            return join_by_id(texts, ids, "semi", "id").select(
                "id", sanitize_utf8("text").alias("content")
            )

        roots = linked_groups(items, fetch_contents, minhash, tile_rows)
        with_representative = join_by_id(
            sketches.select("id", "n_shingles"), duplicates, "left", "id"
        )
        with_representative = with_representative.select(
            col("id").alias("doc_id"),
            "n_shingles",
            coalesce("original", "id").alias("id"),
        )
        return checkpoint(
            lookup_join(with_representative, roots, "id", "left")
            .select(
                "doc_id", "n_shingles", coalesce("root", "id").alias("component_id")
            )
            .withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the lowest-id document of each component from ``find_near_duplicates``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return join_by_id(
        docs,
        _find_near_duplicates(docs, minhash, _TILE_ROWS)
        .filter("NOT kept")
        .select("doc_id"),
        "anti",
    )
