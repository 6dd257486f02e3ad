"""Connected components of similar items, found through shared buckets without materializing all pairs in a bucket.

Two items are linked if they share a bucket, their sketches are close and their contents pass verification. Only enough
links to span each component are searched for:

1. Verify each item against its lowest-id candidate. This builds the initial components and resolves most duplicates.
2. In buckets that still span several components, use sketches to find items with a candidate in another component.
3. Join only those items with their contents, once regardless of how many buckets they share, and verify them until
   they are linked or run out of candidates. This ensures no link between two components is missed.

Items are compared within tasks, in tiles of bounded size. Large buckets are split into multiple tiles.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from flowwarden.llm.arrays import (
    from_bytes,
    list_array_to_matrix,
    positions_in_run,
    concat_ranges,
    is_run_start,
)
from flowwarden.llm.frames import join_by_id
from flowwarden.operators.components import connected_components, find_component_roots
from flowwarden.operators.skew import lookup_join
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import checkpoint, step_store

pickle_module_by_value(__name__)

Store = Contents = Callable[[DataFrame], DataFrame]
Verifier = Callable[[np.ndarray, np.ndarray], np.ndarray]

_CROWD = 32
_CHUNK_BYTES = 2 << 20
_CONTENTS_PER_SLICE = 512
# Approximate number of pairs compared per batch.
_SKETCH_PAIRS, _CONTENT_PAIRS = 8192, 131_072


class Similarity(Protocol):
    """Two-stage item comparison: filter by sketch, then verify by content."""

    def cell_keys(self, sketches: np.ndarray) -> Iterable[np.ndarray]:
        """Return blocking keys (up to 32 bits) that split a tile into cells. Close sketches share at least one."""

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of sketches is similar enough to be a candidate link."""

    def verifier(self, contents: pa.Array) -> Verifier:
        """Return a function that checks whether each pair of ``contents``, given by index, is linked."""


def linked_groups(
    items: DataFrame,
    contents: Contents,
    similarity: Similarity,
    tile_rows: int,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Map each ``id`` linked to a lower id, directly or transitively, to its component's minimum id as ``root``.

    ``items`` has ``id``, an array of ``buckets`` and a ``sketch``, which is a long or an array of longs. ``contents``
    adds a ``content`` string column to a DataFrame of ids. ``tile_rows`` limits the work per tile, and ``chunk_bytes``
    limits how much content a task verifies at once. Neither affects the result.

    Prefiltered items have a ``partner`` instead of a sketch: the id to verify first, or null if the bucket still needs
    screening. An id may then have several rows, and ``contents`` adds its ``sketch``, possibly as byte-encoded longs.
    """
    content_rows = min(tile_rows, _CONTENTS_PER_SLICE)
    with step_store(items.sparkSession) as store:
        find_candidates = (
            _candidates_from_prefilter
            if "partner" in items.columns
            else _candidates_from_sketches
        )
        entries, min_partners, texts = find_candidates(
            items, contents, similarity, tile_rows, store
        )

        def verify_links(tiles: DataFrame) -> DataFrame:
            rows = _repartition_by_tile(texts.join(tiles, "id"), "id")
            verify_partition = partial(
                _verify_links_in_tiles, similarity, chunk_bytes=chunk_bytes
            )
            return store(rows.mapInArrow(verify_partition, "id long, root long"))

        roots = store(
            _find_component_roots(
                verify_links(
                    _build_star_tiles(
                        min_partners.filter("partner < id"), content_rows, store
                    )
                )
            )
        )
        labeled = join_by_id(entries.drop("partner"), roots, "left", "id").withColumn(
            "root", coalesce("root", "id")
        )
        unresolved = store(
            _repartition_by_tile(
                _ensure_sketch_column(
                    _assign_undirected_tiles(labeled, tile_rows, store), texts
                ),
                "root",
            )
            .mapInArrow(
                partial(_rebucket_unresolved, similarity),
                "bucket long, id long, root long",
            )
            .distinct()
        )
        if not unresolved.isEmpty():
            merged_roots = _find_component_roots(
                verify_links(_assign_tiles(unresolved, content_rows, store))
            )
            remapped = lookup_join(
                roots, merged_roots.toDF("root", "merged"), "root", "left"
            )
            roots = remapped.select(
                "id", coalesce("merged", "root").alias("root")
            ).union(merged_roots)
        return checkpoint(roots)


def _candidates_from_sketches(
    items: DataFrame,
    contents: Contents,
    similarity: Similarity,
    tile_rows: int,
    store: Store,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate bucket entries, each item's minimum ``partner``, and their contents with sketches."""
    entries = items.select(explode("buckets").alias("bucket"), "id", "sketch")
    entries = store(_screen_candidates(entries, similarity, tile_rows, store))
    min_partners = store(
        entries.groupBy("id", "sketch").agg(F.min("partner").alias("partner"))
    )
    return (
        entries,
        min_partners,
        store(
            join_by_id(
                contents(min_partners.select("id")),
                min_partners.drop("partner"),
                key="id",
            )
        ),
    )


def _candidates_from_prefilter(
    items: DataFrame,
    contents: Contents,
    similarity: Similarity,
    tile_rows: int,
    store: Store,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like ``_candidates_from_sketches``, but entries have no sketch and only those without a partner are screened."""
    entries = items.select(explode("buckets").alias("bucket"), "id", "partner")
    min_partner_expr = F.min("partner")
    min_partners = store(entries.groupBy("id").agg(min_partner_expr.alias("partner")))
    texts = store(contents(min_partners.select("id")))
    pending = entries.filter("partner IS NULL").drop("partner")
    if not pending.isEmpty():
        pending = store(
            _screen_candidates(
                store(_ensure_sketch_column(pending, texts)),
                similarity,
                tile_rows,
                store,
            ).drop("sketch")
        )
        entries = entries.dropna(subset="partner").unionByName(pending)
        min_partners = store(
            min_partners.unionByName(pending.drop("bucket"))
            .groupBy("id")
            .agg(min_partner_expr.alias("partner"))
        )
    return entries, min_partners, texts


def _ensure_sketch_column(entries: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        entries
        if "sketch" in entries.columns
        else entries.join(texts.select("id", "sketch"), "id")
    )


def _slice_id(num_slices: Column) -> Column:
    return pmod(xxhash64("id", "bucket"), num_slices)


def _repartition_by_tile(rows: DataFrame, order: str) -> DataFrame:
    return rows.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", order
    )


def _screen_candidates(
    entries: DataFrame, similarity: Similarity, tile_rows: int, store: Store
) -> DataFrame:
    """Keep entries that may have a match in their bucket, adding the lowest-id match in the tile as ``partner``.

    A large bucket's minimum id is replicated to all its tiles, so a bucket of duplicates merges in a single pass.
    """
    large_buckets = store(
        entries.groupBy("bucket")
        .agg(ceil(count("*") / tile_rows).alias("slices"), F.min("id").alias("least"))
        .filter("slices > 1")
    )
    own_tile = array(coalesce(_slice_id(col("slices")) + 1, lit(0)))
    tiles = when(col("id") == col("least"), sequence(lit(1), "slices")).otherwise(
        own_tile
    )
    tiled = lookup_join(entries, large_buckets, "bucket", "left").select(
        *entries.columns, explode(tiles).alias("tile")
    )
    output_schema = entries.schema.toNullable().add("partner", "long")
    return _repartition_by_tile(tiled, "id").mapInArrow(
        partial(_screen_tiles, similarity), output_schema
    )


def _build_star_tiles(pairs: DataFrame, tile_rows: int, store: Store) -> DataFrame:
    """Build tiles where each partner probes (``asks``) the items pointing to it. Hot partners span several tiles."""
    pairs = pairs.select(col("partner").alias("bucket"), "id")
    hubs = store(
        pairs.groupBy("bucket").agg(ceil(count("*") / tile_rows).alias("slices"))
    )
    spokes = lookup_join(pairs, hubs, "bucket").select(
        "bucket", _slice_id(col("slices")), "id", lit(False)
    )
    hubs = hubs.select(
        "bucket", explode(sequence(lit(0), col("slices") - 1)), "bucket", lit(True)
    )
    return (
        spokes.union(hubs)
        .toDF("bucket", "tile", "id", "asks")
        .selectExpr("*", "NOT asks AS answers", "id AS root")
    )


def _assign_tiles(entries: DataFrame, tile_rows: int, store: Store) -> DataFrame:
    """Tile multi-component buckets so each cross-component pair occurs as probe (``asks``) and target (``answers``).

    A large bucket is split into slices of its largest component and slices of the rest. A tile holds one of the latter
    and at most one other slice. The largest component never probes, so it is never compared with itself.
    """
    bucket_size = col("size")
    largest_size = col("most")
    mixed_buckets = store(
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("most"),
            max_by("root", "count").alias("largest"),
        )
        .filter(bucket_size > largest_size)
        .select(
            "bucket",
            "largest",
            when(bucket_size > tile_rows, ceil(largest_size / tile_rows)).alias(
                "major"
            ),
            ceil((bucket_size - largest_size) / tile_rows).alias("minor"),
        )
    )
    major_slices = col("major")
    minor_slices = col("minor")
    in_largest = col("root") == col("largest")
    slice_id = (
        when(major_slices.isNull(), 0)
        .when(in_largest, minor_slices + _slice_id(major_slices))
        .otherwise(_slice_id(minor_slices))
    )
    num_tiles = (
        when(major_slices.isNull(), 1)
        .when(in_largest, minor_slices)
        .otherwise(minor_slices + major_slices)
    )
    own_slice = col("own")
    other_slice = col("other")
    return (
        lookup_join(entries, mixed_buckets, "bucket")
        .select(
            "*",
            slice_id.alias("own"),
            explode(sequence(lit(0), num_tiles - 1)).alias("other"),
        )
        .select(
            *entries.columns,
            (
                shiftleft(least(own_slice, other_slice), 32)
                + greatest(own_slice, other_slice)
            ).alias("tile"),
            (~in_largest & (own_slice <= other_slice)).alias("asks"),
            (own_slice >= other_slice).alias("answers"),
        )
    )


def _assign_undirected_tiles(
    entries: DataFrame, tile_rows: int, store: Store
) -> DataFrame:
    """Like ``_assign_tiles``, but without probe and target roles, so small buckets need no per-component counts."""
    is_large = (count("*") > tile_rows).alias("large")
    is_mixed = (F.min("root") < F.max("root")).alias("several")
    mixed_buckets = store(
        entries.groupBy("bucket")
        .agg(is_large, is_mixed)
        .filter("several")
        .drop("several")
    )
    flagged = lookup_join(entries, mixed_buckets, "bucket")
    small_bucket_tiles = flagged.filter("NOT large").select(
        *entries.columns, lit(0).cast("long").alias("tile")
    )
    if mixed_buckets.filter("large").isEmpty():
        return small_bucket_tiles
    return small_bucket_tiles.union(
        _assign_tiles(
            store(flagged.filter("large").drop("large")), tile_rows, store
        ).select(small_bucket_tiles.columns)
    )


def _tile_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["bucket"].to_numpy(), rows["tile"].to_numpy()


def _extract_sketches(rows: pa.RecordBatch) -> np.ndarray:
    sketch = rows["sketch"]
    if sketch.type in (pa.binary(), pa.large_binary()):
        return from_bytes(sketch, np.uint64).reshape(len(rows), -1)
    return (
        sketch.to_numpy()
        if pa.types.is_integer(sketch.type)
        else list_array_to_matrix(sketch)
    ).view(np.uint64)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into chunks of bounded size without splitting a tile."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= chunk_bytes:
            rows = pa.concat_batches(buffered)
            last_tile_start = np.flatnonzero(is_run_start(*_tile_keys(rows)))[-1]
            buffered = [rows[last_tile_start:]]
            if last_tile_start:
                yield rows[:last_tile_start]
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_cells(
    rows: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each blocking key, yield the row indices stably sorted by cell and each row's position within its cell."""
    tiles = np.cumsum(is_run_start(*_tile_keys(rows)))
    for keys in similarity.cell_keys(_extract_sketches(rows)):
        cells = tiles << 32 | keys.astype(np.int64)
        order = np.argsort(cells, kind="stable")
        yield order, positions_in_run(cells[order])


def _compare_within_cells(
    rows: pa.RecordBatch, positions: np.ndarray, group_col: str, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of rows that may match another group in their cell, and each row's first earlier match or itself.

    Each row is compared with the rows of its cell in order, up to the start of its own group. A row with many matches
    stops early to keep dense cells linear in time, and every row in its cell is then treated as a candidate.
    """
    sketches = _extract_sketches(rows)
    first_match = np.arange(len(rows))
    cells = first_match - positions
    match_counts = np.zeros(len(rows), int)
    is_candidate = np.zeros(len(rows), bool)
    scan_limits = positions - positions_in_run(cells, rows[group_col].to_numpy())
    probes = np.argsort(-scan_limits)
    for start in range(0, scan_limits.max(), _CROWD):
        probes = probes[(scan_limits[probes] > start) & (match_counts[probes] < _CROWD)]
        probe_sketches = sketches[probes]
        cell_starts = cells[probes]
        offsets = np.arange(start, start + _CROWD)
        for offset, num_active in zip(
            offsets.tolist(),
            np.searchsorted(-scan_limits[probes], -offsets).tolist(),
            strict=True,
        ):
            if not num_active:
                break
            matches = np.flatnonzero(
                similarity.close(
                    probe_sketches[:num_active],
                    sketches[offset:].take(cell_starts[:num_active], axis=0),
                )
            )
            later = probes[matches]
            earlier = cell_starts[matches] + offset
            match_counts[later] += 1
            first_match[later] = np.minimum(first_match[later], earlier)
            is_candidate[earlier] = True
    return (
        is_candidate
        | (match_counts > 0)
        | np.isin(cells, cells[match_counts >= _CROWD]),
        first_match,
    )


def _screen_tiles(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(batches):
        is_candidate = rows["tile"].to_numpy() > 0
        first_match = np.arange(len(rows))
        for order, positions in _iter_cells(rows, similarity):
            is_cell_candidate, first_cell_match = _compare_within_cells(
                rows.take(order), positions, "id", similarity
            )
            is_candidate[order] |= is_cell_candidate
            first_match[order] = np.minimum(first_match[order], order[first_cell_match])
        partners = rows["id"].take(
            pa.array(first_match, mask=first_match == np.arange(len(rows)))
        )
        yield rows.drop_columns("tile").append_column("partner", partners).filter(
            is_candidate
        )


def _rebucket_unresolved(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield items with a candidate in another component, rebucketed by the minimum root of such items in their cell.

    This collapses the many buckets around a cluster of duplicates into one.
    """
    for rows in _rebatch_by_tile(batches):
        for order, positions in _iter_cells(rows, similarity):
            indices = np.flatnonzero(
                _compare_within_cells(rows.take(order), positions, "root", similarity)[
                    0
                ]
            )
            candidates = rows.select(["id", "root"]).take(order[indices])
            yield candidates.add_column(
                0,
                "bucket",
                candidates["root"].take(
                    np.arange(len(indices))
                    - positions_in_run(indices - positions[indices])
                ),
            )


def _iter_candidate_pairs(
    rows: pa.RecordBatch, labels: np.ndarray, similarity: Similarity
) -> Iterator[np.ndarray]:
    """Yield bounded batches of same-tile pairs with close sketches whose component ``labels`` currently differ."""
    tiles = np.cumsum(is_run_start(*_tile_keys(rows)))
    sketches = _extract_sketches(rows)
    is_probe = rows["asks"].to_numpy(False)
    is_target = rows["answers"].to_numpy(False)
    # With this sort order, each probe is compared only with the targets that follow it.
    order = np.lexsort((~is_probe, is_target, tiles))
    side_keys = (2 * tiles + is_target)[order]
    probes = np.flatnonzero(is_probe[order])
    starts = np.maximum(np.searchsorted(side_keys, 2 * tiles[probes] + 1), probes + 1)
    counts = np.searchsorted(tiles, tiles[probes], "right") - starts
    batch_starts = np.flatnonzero(is_run_start(np.cumsum(counts) // _SKETCH_PAIRS))
    buffered = []
    num_buffered = 0
    for start, end in pairwise([*batch_starts.tolist(), len(probes)]):
        batch = slice(start, end)
        pairs = np.stack(
            [
                np.repeat(order[probes[batch]], counts[batch]),
                order[concat_ranges(starts[batch], counts[batch])],
            ]
        )
        pairs = _filter_cross_group_pairs(pairs, labels)
        buffered.append(
            pairs.compress(similarity.close(*sketches.take(pairs, axis=0)), axis=1)
        )
        num_buffered += buffered[-1].shape[1]
        if num_buffered >= _CONTENT_PAIRS or end == len(probes):
            yield np.hstack(buffered)
            buffered, num_buffered = [], 0


def _filter_cross_group_pairs(pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return pairs.compress(np.not_equal(*labels.take(pairs)), axis=1)


def _verify_links_in_tiles(
    similarity: Similarity,
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = _CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield verified links between the components of each tile, processing all tiles in a chunk together.

    Each component starts by verifying only a few pairs with lower-id components, since one link is enough to merge.
    """
    for rows in _rebatch_by_tile(batches, chunk_bytes):
        roots, initial_labels = np.unique(rows["root"].to_numpy(), return_inverse=True)
        verify = similarity.verifier(rows["content"])
        labels = initial_labels.copy()
        for pairs in _iter_candidate_pairs(rows, labels, similarity):
            pair_limit = 1
            while pairs.size:
                max_labels = labels.take(pairs).max(axis=0)
                order = np.argsort(max_labels, kind="stable")
                is_selected = positions_in_run(max_labels[order]) < pair_limit
                selected_pairs = pairs[:, order[is_selected]]
                labels[:] = find_component_roots(
                    *labels[selected_pairs[:, verify(*selected_pairs)]], len(roots)
                )[labels]
                pairs = _filter_cross_group_pairs(pairs[:, order[~is_selected]], labels)
                pair_limit = 8 * pair_limit
        yield pa.record_batch(
            {"id": roots[initial_labels], "root": roots[labels]}
        ).filter(initial_labels != labels)


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root id to the minimum id in its connected component."""
    return connected_components(links.toDF("src_ip", "dst_ip")).select(
        col("host").alias("id"), "root"
    )
