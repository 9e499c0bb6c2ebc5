"""Run streaming queries with checkpointing so they can resume after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillroll.session import join_path


def run_stream(writer: DataStreamWriter, folder: str, every: str | None = None) -> None:
    """Process the available input or, given a trigger interval, run until the query is stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start(
        checkpointLocation=join_path(folder, "checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch. An interrupted batch is replayed on restart."""
    run_stream(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        every,
    )
