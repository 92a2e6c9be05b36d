"""Helpers for running a stream with the availableNow trigger and writing its micro-batches exactly once."""

from pyspark.sql.streaming import DataStreamWriter

from statmart.sources.partitions import PartitionedTable
from statmart.sources.tables import VersionedTable


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all files not yet recorded in the checkpoint, then stop. Batch failures propagate to the caller."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_replay(table: VersionedTable | PartitionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to a table that uses batch IDs as its progress marker.

    Spark replays a batch whose completion wasn't checkpointed. Any other out-of-sequence batch ID would lose
    or duplicate rows, so it raises an error. A non-empty table without a marker also raises, because its
    rows may have been loaded from the same files that the stream reads.
    """
    last_batch_id = table.mark()
    if last_batch_id is None and table.current() and not table.read().isEmpty():
        raise RuntimeError(
            f"{table.path} holds rows that no stream wrote, so a stream can't add to it"
        )
    if batch_id not in (
        (0,) if last_batch_id is None else (last_batch_id, last_batch_id + 1)
    ):
        raise RuntimeError(
            f"Batch {batch_id} doesn't follow batch {last_batch_id} in {table.path}:"
            " the table or the stream's checkpoint was reset without the other"
        )
    return batch_id == last_batch_id
