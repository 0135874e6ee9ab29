"""Exactly-once micro-batch processing through idempotent writes.

After a restart, Spark replays the uncommitted batch. Handlers tag every write with the batch label
and skip any table that already has that label. A handler that reads its own previous state writes
that state last, so that a replayed batch starts from the same state as the first attempt.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, str], None]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its label to ``handler``, checkpointing under ``output``.

    With an ``interval`` such as ``"1 minute"`` the query runs until it is stopped. Without one it
    processes all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: handler(df, f"batch {batch_id}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
