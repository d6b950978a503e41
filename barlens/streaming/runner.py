"""Run a job as a ``foreachBatch`` streaming query.

The inputs are logs whose rows may arrive days late and must still be processed. A watermark would
drop such rows depending on micro-batch boundaries, and without one the state store would grow
without bound. Each job therefore makes idempotent writes and keeps its state in stored tables,
where old files are not read until a late row needs them. Spark replays an unfinished batch from its
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query with a trigger ``interval`` (e.g. "60 seconds"), or else ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def run_available_now(
    stream_df: DataFrame, handler: BatchHandler, checkpoint_dir: str
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(stream_df, handler, checkpoint_dir).awaitTermination()
