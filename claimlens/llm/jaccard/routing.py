"""Shuffle postings to numbered destinations, packing many postings into each row.

The number of destinations grows with the corpus, so splitting a batch across all of them would leave one row per
posting. Instead, each batch is split with a bounded fan-out on the leading digit of the destination. Each remaining
digit adds a relay stage that collects a route's packed rows from many senders and splits them again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlens.llm.workers import limit_batch_bytes

# Parallel arrays keyed by field name: the document `ids`, plus any of the fields in `_FIELD_DTYPES`.
Postings = Mapping[str, np.ndarray]
_FIELD_DTYPES = {
    "destinations": "<u4",
    "buckets": "<u4",
    "fingerprints": "<u4",
    "grades": "u1",
}


def _pack_field(name: str, values: np.ndarray) -> bytes:
    """Serialize a field. Ids are delta-encoded and byte-transposed: mostly zeros, which shuffle compression removes."""
    if name == "ids":
        return (
            np.diff(values, prepend=0)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T.tobytes()
        )
    return values.astype(_FIELD_DTYPES[name]).tobytes()


def unpack(packed_rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Decode one field of all the packed rows into a single array."""
    if name != "ids":
        return np.frombuffer(
            b"".join(packed_rows[name].to_pylist()), _FIELD_DTYPES[name]
        )
    planes = (
        np.frombuffer(payload, np.uint8).reshape(8, -1)
        for payload in packed_rows[name].to_pylist()
    )
    ids = (np.ascontiguousarray(plane.T).view("<i8").cumsum() for plane in planes)
    return np.concatenate([np.zeros(0, np.int64), *ids])


def _group_indices_by_key(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys and, for each, the indices where it occurs in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.split(order, starts)[1:]


@dataclass(frozen=True)
class Router:
    """Routes the `fields` of postings to `size` destinations, splitting each batch at most `fan_out` ways."""

    fields: tuple[str, ...]
    size: int
    fan_out: int

    @property
    def schema(self) -> str:
        return "route bigint, sender bigint, " + ", ".join(
            f"{name} binary" for name in ("destinations", *self.fields)
        )

    def send(self, destinations: np.ndarray, postings: Postings) -> pa.RecordBatch:
        """Pack postings into rows of `schema` for the first routing stage. Must be called inside a Spark task."""
        return self._split(self._spans()[0], destinations, postings)

    def deliver(self, routed: DataFrame) -> DataFrame:
        """Run the relay stages and return packed rows whose `route` is their final destination.

        Each route is partitioned across tasks by sender. A sender's data doesn't depend on shuffle fetch order,
        so a retried task routes every posting the same way.
        """
        spans = self._spans()
        num_partitions = int(
            routed.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        for span, next_span in zip(spans, spans[1:]):
            salt = col("sender") % math.ceil(num_partitions * span / self.size)
            shuffled = routed.repartition("route", salt).sortWithinPartitions("route")
            routed = shuffled.mapInArrow(partial(self._relay, next_span), self.schema)
        return routed

    def _spans(self) -> list[int]:
        """Return the number of destinations per route at each stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.size:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _split(
        self, span: int, destinations: np.ndarray, postings: Postings
    ) -> pa.RecordBatch:
        routes, index_groups = _group_indices_by_key(
            destinations.astype(np.int64, copy=False) // span
        )

        def pack_by_route(name: str, values: np.ndarray) -> pa.Array:
            return pa.array(
                [_pack_field(name, values[indices]) for indices in index_groups],
                pa.binary(),
            )

        packed_destinations = (
            pack_by_route("destinations", destinations)
            if span > 1
            else pa.nulls(len(index_groups), pa.binary())
        )
        header = {
            "route": routes,
            "sender": pa.repeat(TaskContext.get().partitionId(), len(index_groups)),
        }
        payloads = {name: pack_by_route(name, postings[name]) for name in self.fields}
        return pa.record_batch(
            {**header, "destinations": packed_destinations, **payloads}
        )

    def _relay(
        self, span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            yield self._split(
                span,
                unpack(batch, "destinations"),
                {name: unpack(batch, name) for name in self.fields},
            )
