"""Jobs that ingest topics into raw tables and publish raw tables to topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tillhouse import schemas
from tillhouse.operators.messages import decode, encode
from tillhouse.streaming.ingest import (
    land_either_shape,
    land_validated,
    land_without_copies,
)
from tillhouse.workspace import Source, Workspace, open_workspace


def ingest_pos_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest wide-schema POS messages into their raw table, exactly once across restarts."""
    return open_workspace(spark, source).ingest(schemas.POS_TOPIC).read()


def ingest_till_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest narrow-schema till messages into their raw table, with parsed and raw event times."""
    return open_workspace(spark, source).ingest(schemas.TILL_TOPIC).read()


def ingest_inventory_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest inventory messages into their raw table, exactly once across restarts."""
    return open_workspace(spark, source).ingest(schemas.INVENTORY_TOPIC).read()


def add_later_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Evolve the raw POS table's schema to include newer message fields, and list its columns.

    Existing rows are unchanged and read as null in the new columns. Ingestion populates the columns
    after its next restart. Jobs that use only the original columns are unaffected.
    """
    raw_table = open_workspace(spark, source).loaded_table(schemas.POS_TRANSACTIONS)
    raw_table.add_columns(
        {name: field.kind for name, field in schemas.WIDE_SCHEMA.later_fields.items()}
    )
    return raw_table.describe()


def stream_drop_resent_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest POS transactions, dropping exact duplicates resent by producers."""
    workspace = open_workspace(spark, source)
    table = workspace.lake.table(schemas.DISTINCT_TRANSACTIONS)
    workspace.follow(
        table.spec.name, [schemas.POS_TOPIC], partial(land_without_copies, table=table)
    )
    return table.read()


def replay_topic_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the POS topic from the earliest offset into a backfill table, as a batch job."""
    workspace = open_workspace(spark, source)
    df = decode(
        workspace.messages(schemas.POS_TOPIC),
        schemas.WIDE_SCHEMA,
        keep=[*schemas.MESSAGE_KEY],
    )
    return workspace.replace(schemas.POS_BACKFILL, df).drop("msg_partition")


def quarantine_bad_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest valid transactions and quarantine the rest with their payload and rejection reason."""
    workspace = open_workspace(spark, source)
    accepted_table = workspace.lake.table(schemas.ACCEPTED_TRANSACTIONS)
    quarantine_table = workspace.lake.table(schemas.QUARANTINE)
    start_query = partial(
        land_validated, accepted=accepted_table, quarantine=quarantine_table
    )
    workspace.follow(accepted_table.spec.name, [schemas.POS_TOPIC], start_query)
    return quarantine_table.read().select(
        "msg_offset",
        "broker_time",
        "reason",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def unify_message_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest both transaction topics into one wide table, detecting the schema of each message."""
    workspace = open_workspace(spark, source)
    table = workspace.lake.table(schemas.ALL_TRANSACTIONS)
    topics = [schemas.POS_TOPIC, schemas.TILL_TOPIC]
    workspace.follow(table.spec.name, topics, partial(land_either_shape, table=table))
    return table.read().drop("msg_partition")


def publish_pos_events(
    spark: SparkSession, source: Source, *, to_topic: str = "pos_events"
) -> DataFrame:
    """Publish POS transactions as JSON and return the messages read back from the topic."""
    workspace = open_workspace(spark, source)
    return _publish(
        workspace,
        workspace.read(schemas.POS_TRANSACTIONS),
        schemas.WIDE_SCHEMA,
        to_topic,
    )


def publish_till_events(
    spark: SparkSession, source: Source, *, to_topic: str = "till_events"
) -> DataFrame:
    """Publish till transactions as JSON and return the messages read back from the topic."""
    workspace = open_workspace(spark, source)
    return _publish(
        workspace,
        workspace.read(schemas.TILL_TRANSACTIONS),
        schemas.NARROW_SCHEMA,
        to_topic,
    )


def publish_inventory_events(
    spark: SparkSession, source: Source, *, to_topic: str = "inventory_events"
) -> DataFrame:
    """Publish stock readings as JSON and return the messages read back from the topic."""
    workspace = open_workspace(spark, source)
    return _publish(
        workspace,
        workspace.read(schemas.INVENTORY_UPDATES),
        schemas.STOCK_SCHEMA,
        to_topic,
    )


def _publish(
    workspace: Workspace, df: DataFrame, shape: schemas.MessageSchema, to_topic: str
) -> DataFrame:
    topic = workspace.topic(to_topic)
    topic.publish(encode(df, shape))
    published_df = decode(topic.replay(df.sparkSession), shape, keep=["payload"])
    # If the schema retains the raw timestamp string, return only that, since it is what was sent.
    result_df = (
        published_df.drop("event_time")
        if "time_text" in shape.columns
        else published_df
    )
    return result_df.withColumn("payload", col("payload").cast("string"))
