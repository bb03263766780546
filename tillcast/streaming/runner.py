"""Run streaming queries in micro-batches, with checkpoints stored in the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    With ``poll_seconds``, the query triggers at that interval until stopped; otherwise it processes the files available
    at startup and terminates. ``max_files`` limits the number of files per micro-batch.
    """

    poll_seconds: int | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def batch_run_id(batch_id: int) -> str:
    """Return the run ID used to append a batch's rows, zero-padded so that IDs sort in batch order."""
    return f"batch-{batch_id:010d}"


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    settings: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows. A restart may replay the last batch."""
    trigger = (
        {"processingTime": f"{settings.poll_seconds} seconds"}
        if settings.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root.path}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
