"""Clustering and compaction of state and lookup tables, so each micro-batch reads only the keys it needs.

A `KeySet` reads one Parquet page per key from each sorted write of a table. Tables not sorted by the lookup key
therefore get a sorted copy, and tables appended to by every batch are compacted periodically.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from claimlens.operators.skew import fits_broadcast
from claimlens.schema import Table
from claimlens.sources.warehouse import Transaction, Warehouse

_MIN_MERGED_WRITES = 4


@dataclass(frozen=True)
class StateTable:
    """A clustered table that batches append to. On compaction, `reduce` merges its rows into fewer equivalent rows."""

    table: Table
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows


def select_writes_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select as many of the smallest writes as possible whose total size is at least 1.5x the largest selected.

    Returns an empty list if fewer than `_MIN_MERGED_WRITES` qualify. Rows are only compacted into a much larger write,
    so both the number of writes and the write amplification stay logarithmic in the number of batches.
    """
    writes = sorted(sizes, key=sizes.get)
    while writes and 2 * sum(map(sizes.get, writes)) < 3 * sizes[writes[-1]]:
        writes.pop()
    return writes if len(writes) >= _MIN_MERGED_WRITES else []


def compact_small_writes(
    warehouse: Warehouse, state_tables: Sequence[StateTable]
) -> None:
    """Compact any eligible writes of the state tables in a separate commit."""
    writes_to_compact = {
        state: writes
        for state in state_tables
        if (writes := select_writes_to_compact(warehouse.write_sizes(state.table)))
    }
    if writes_to_compact:
        with warehouse.transaction() as transaction:
            for state, writes in writes_to_compact.items():
                transaction.merge_writes(state.table, writes, state.reduce)


class SortedCopy:
    """A projection of a source table, materialized in the warehouse and sorted by the lookup `key`.

    The first batch creates the copy. If the source files have changed when the stream restarts, the batch reads the
    source directly, and the copy is refreshed once a second batch sees the same files. This avoids repeatedly sorting
    a table that changes with every batch. Tables small enough to broadcast are never copied.
    """

    def __init__(self, name: str, rows: DataFrame, key: str):
        self._table = Table(name, clustered_by=key)
        self._rows = rows

    def read(self, transaction: Transaction) -> DataFrame:
        """Return the sorted copy if it is up to date, otherwise the source. Any refresh is staged in `transaction`."""
        warehouse = transaction.warehouse
        copy_marker_key = self._table.name
        seen_marker_key = f"{self._table.name}_seen"
        if fits_broadcast(self._rows):
            return self._rows
        if warehouse.progress(copy_marker_key) == self._edition:
            return warehouse.read(self._table)
        if warehouse.progress(seen_marker_key) in (None, self._edition):
            transaction.replace(self._table, self._rows)
            transaction.mark(copy_marker_key, self._edition)
        transaction.mark(seen_marker_key, self._edition)
        return self._rows

    @cached_property
    def _edition(self) -> str:
        """A fingerprint of the query plan and its Parquet input files. Other sources are always treated as changed."""
        plan = self._rows._jdf.queryExecution().optimizedPlan().canonicalized()
        files = self._rows.inputFiles()
        sources = plan.collectLeaves().mkString().splitlines()
        if not files or not all(source.endswith("parquet") for source in sources):
            return uuid.uuid4().hex
        file_metadata = self._rows.sparkSession.read.load(
            list(map(unquote, files)), "binaryFile"
        )
        (files_hash,) = file_metadata.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return hashlib.sha256(f"{files_hash} {plan.toString()}".encode()).hexdigest()
