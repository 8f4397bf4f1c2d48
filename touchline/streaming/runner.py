"""Run streaming jobs that write each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.warehouse import Transaction, Warehouse


def start_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the job ``name``, which calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval, such as "1 minute"; without one the job processes all
    available data and stops. The batch id is committed atomically with the batch's writes, so a
    batch that Spark replays after a crash is not applied twice. Jobs that share a warehouse can
    run concurrently; their micro-batches are serialized by its writer lock.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.writer_turn:
            txn = warehouse.begin()
            last_batch_id = txn.marks.get(name, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(f"the checkpoint of {name} is older than its tables")
            if batch_id > last_batch_id:
                process_batch(txn, batch)
                txn.marks[name] = batch_id
                txn.publish()

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.trigger(**trigger).start()


def await_all(jobs: Sequence[StreamingQuery]) -> None:
    """Wait for all jobs to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(jobs)
        while running:
            running = [job for job in running if not job.awaitTermination(1)]
    finally:
        for job in jobs:
            job.stop()
