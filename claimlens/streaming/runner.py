"""Exactly-once delivery of a stream's micro-batches into a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.sources.scratch import scratch_scope
from claimlens.sources.warehouse import Transaction, Warehouse
from claimlens.streaming.state import StateTable, compact_small_writes

BatchHandler = Callable[[Transaction, DataFrame], None]


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    batch_handler: BatchHandler,
    trigger_interval: str | None = None,
    state_tables: Sequence[StateTable] = (),
) -> StreamingQuery:
    """Call `batch_handler` for each micro-batch, inside a transaction that also records the batch ID.

    On restart Spark replays its last batch, which is skipped if already committed. Without `trigger_interval`
    the query processes the available data and stops. With an interval such as "5 minutes" it keeps running.
    Small writes to `state_tables` are compacted as they accumulate.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        committed = warehouse.progress(job)
        if committed is not None and batch_id < committed:
            raise RuntimeError(
                f"The checkpoint of {job} is at batch {batch_id}, but its tables are at {committed}."
            )
        if batch_id == committed:
            # Spark's state store advances only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        compact_small_writes(warehouse, state_tables)
        with scratch_scope(warehouse.spark), warehouse.transaction() as transaction:
            batch_handler(transaction, batch)
            transaction.mark(job, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{job}"
    ).start()
