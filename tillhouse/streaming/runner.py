"""Streaming query setup: checkpoints, triggers and micro-batch identifiers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources import files
from tillhouse.sources.tables import Batch

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "1 minute"

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    With an `interval`, micro-batches trigger at that interval until the query is stopped. With
    None, the query processes the available data and terminates. `skip_backlog` ignores existing
    source data on the first start only; restarts resume from the checkpoint.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL
    skip_backlog: bool = False


def start_stream(
    df: DataFrame, handler: BatchHandler, settings: StreamSettings, cache: bool = True
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, replaying the last after a failure.

    With `cache`, each batch is persisted so messages are parsed only once, even if the handler
    reads the batch several times.
    """
    stream_id = _register_stream(df, settings)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if cache:
            batch_df.persist()
        try:
            handler(batch_df, Batch(stream_id, batch_id))
        finally:
            batch_df.unpersist()
        log.info("Batch %d of %s is stored.", batch_id, settings.checkpoint)

    return _start(df, handle_batch, settings.checkpoint, settings.interval)


def _register_stream(df: DataFrame, settings: StreamSettings) -> str:
    """Return the ID that tables use to track this stream, generating it on the first start.

    The ID is stored in the checkpoint, so a new checkpoint can safely restart batch numbering at 0.
    With `skip_backlog`, the first start advances the checkpoint past the backlog, without reading
    it, before assigning the ID.
    """
    spark = df.sparkSession
    path = f"{settings.checkpoint}/stream_id"
    if stream_id := files.read_text(spark, path):
        return stream_id
    if settings.skip_backlog:
        log.info("First start of %s: skipping the backlog.", settings.checkpoint)
        _start(
            df, lambda *_: None, settings.checkpoint, interval=None
        ).awaitTermination()
    stream_id = uuid4().hex
    files.write_text(spark, path, stream_id)
    return stream_id


def _start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
