"""Utilities for the Arrow functions that run inside Spark tasks."""

import gc
import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

_MAX_BATCHES_PER_CHUNK = 100
# A worker's imports create more objects than this, while a single task creates far fewer.
_GC_FREEZE_THRESHOLD = 20_000


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def freeze_imports() -> None:
    """Exclude a Python worker's imports from garbage collection to avoid rescanning them after every short task."""
    if TaskContext.get() is not None and len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches into chunks of about a million rows, keeping memory bounded for any partition size."""
    return map(pa.concat_batches, batched(batches, _MAX_BATCHES_PER_CHUNK))


def encode_hosts(
    sources: pa.Array, targets: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode edges, returning the sorted distinct hosts and the source and target indices."""
    hosts = pa.concat_arrays([sources, targets]).unique().sort()
    return (
        hosts,
        pc.index_in(sources, hosts).to_numpy(),
        pc.index_in(targets, hosts).to_numpy(),
    )


pickle_module_by_value(__name__)
