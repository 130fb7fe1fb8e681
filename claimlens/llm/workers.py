"""Helpers for limiting Python worker memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Processing a batch takes roughly 20 times its text size in memory.
BATCH_BYTES = 4 << 20


def _split_batch(batch: Batch, max_bytes: int) -> Iterator[Batch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from _split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def limit_batch_bytes(
    batches: Iterable[Batch], max_bytes: int = BATCH_BYTES
) -> Iterator[Batch]:
    """Split batches until each is at most `max_bytes` or a single row, preserving row order.

    Unused memory is released after each batch, because the Arrow and C allocators otherwise retain it even when idle.
    """
    for batch in batches:
        for sub_batch in _split_batch(batch, max_bytes):
            yield sub_batch
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
