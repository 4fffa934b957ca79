"""Exactly-once ingestion of messages into raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import has_text
from tillhouse.functions.times import DaySet, build_time_range_filter
from tillhouse.operators.messages import (
    decode,
    decode_mixed_schemas,
    decode_for_table,
    union_topics,
    validate,
)
from tillhouse.schemas import (
    MESSAGE_KEY,
    POS_TOPIC,
    TILL_TOPIC,
    WIDE_SCHEMA,
    MessageSchema,
)
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.runner import BatchHandler, StreamSettings, start_stream


def land(
    messages: DataFrame,
    settings: StreamSettings,
    shape: MessageSchema,
    raw: Table,
    then: BatchHandler | None = None,
) -> StreamingQuery:
    """Append one row per message, including duplicate, late and malformed messages.

    `then` is called with each batch after it is written, to keep a mart in sync with the raw table.
    """

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        raw.append(batch_df, batch)
        if then:
            then(batch_df, batch)

    decoded_df = decode_for_table(messages, shape, raw.columns())
    return start_stream(decoded_df, append_batch, settings, cache=then is not None)


def land_without_copies(
    messages: DataFrame, settings: StreamSettings, table: Table
) -> StreamingQuery:
    """Append wide transactions, dropping exact duplicates within and across batches.

    Duplicates share an event time, so only the batch's time range is scanned, and the table is the
    only state needed. Messages without a transaction ID are all kept, because duplicates can't be
    distinguished from separate transactions with identical values.
    """

    def append_deduplicated(batch_df: DataFrame, batch: Batch) -> None:
        keyed_df = batch_df.filter(has_text("transaction_id"))
        existing_df = (
            table.read(DaySet.of(keyed_df, "event_time"))
            .filter(build_time_range_filter(keyed_df, "event_time"))
            .join(
                keyed_df.select("transaction_id").distinct(),
                "transaction_id",
                "left_semi",
            )
        )
        unkeyed_df = batch_df.filter(~has_text("transaction_id"))
        table.append(
            keyed_df.distinct().subtract(existing_df).unionByName(unkeyed_df), batch
        )

    return start_stream(decode(messages, WIDE_SCHEMA), append_deduplicated, settings)


def land_validated(
    messages: DataFrame, settings: StreamSettings, accepted: Table, quarantine: Table
) -> StreamingQuery:
    """Append valid wide messages to `accepted` and rejected ones to `quarantine`."""
    is_rejected = isnotnull("reason")

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        accepted.append(batch_df.filter(~is_rejected), batch)
        quarantine.append(batch_df.filter(is_rejected), batch)

    validated_df = validate(messages).withColumn(
        "payload", when(is_rejected, col("payload"))
    )
    return start_stream(validated_df, route_batch, settings)


def land_either_shape(
    pos_messages: DataFrame,
    till_messages: DataFrame,
    settings: StreamSettings,
    table: Table,
) -> StreamingQuery:
    """Append both transaction topics to one wide table, decoding each message by its own schema."""
    messages = union_topics({POS_TOPIC: pos_messages, TILL_TOPIC: till_messages})
    decoded_df = decode_mixed_schemas(messages, keep=["topic", *MESSAGE_KEY])
    return start_stream(decoded_df, table.append, settings, cache=False)
