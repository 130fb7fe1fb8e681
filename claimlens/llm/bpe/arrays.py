"""Helpers for reshaping Arrow string and list arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

ArrayTransform = Callable[[pa.Array], pa.Array]


def utf8_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' byte offsets, including the final end offset, and their concatenated UTF-8 bytes."""
    words = words.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1, 8 * words.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def concatenate_list_groups(
    lists: pa.ListArray, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the `lists` between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def apply_conditionally(
    values: pa.Array,
    condition: pa.BooleanArray,
    if_true: ArrayTransform,
    if_false: ArrayTransform,
) -> pa.Array:
    """Apply `if_true` only to the values matching `condition` and `if_false` to the rest, preserving input order."""
    mask = condition.to_numpy(zero_copy_only=False)
    results = pa.concat_arrays(
        [if_true(values.filter(mask)), if_false(values.filter(~mask))]
    )
    return results.take(
        np.where(mask, mask.cumsum(), mask.sum() + (~mask).cumsum()) - 1
    )
