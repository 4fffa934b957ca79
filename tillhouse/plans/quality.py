"""Data quality monitoring and raw table maintenance."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse import maintenance, schemas
from tillhouse.functions.times import Period
from tillhouse.operators import estimates, quality
from tillhouse.operators.lookups import BloomFilter
from tillhouse.operators.messages import decode, union_topics
from tillhouse.sources.tables import Batch
from tillhouse.streaming.runner import StreamSettings, start_stream
from tillhouse.workspace import Source, Workspace, open_workspace


def message_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report the keys and value types producers send, and which ones the schemas do not capture."""
    return quality.schema_drift(_read_all_messages(open_workspace(spark, source)))


def topic_hourly_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Count messages, bytes and malformed payloads per topic and hour for sizing and monitoring."""
    return quality.hourly_traffic(_read_all_messages(open_workspace(spark, source)))


def nightly_run_completeness(
    spark: SparkSession, source: Source, *, run_hour: int = 1
) -> DataFrame:
    """Measure late data per store and day that misses the nightly run and causes restatements."""
    messages = open_workspace(spark, source).messages(schemas.POS_TOPIC)
    return quality.nightly_completeness(
        decode(messages, schemas.WIDE_SCHEMA, ["broker_time"]), run_hour
    )


def approx_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate arrival lag per topic and day to measure the freshness of streaming metrics."""
    workspace = open_workspace(spark, source)
    time_cols = ["broker_time", "event_time"]
    arrivals_by_topic = {
        topic: decode(workspace.messages(topic), schema, keep=["broker_time"]).select(
            *time_cols
        )
        for topic, schema in schemas.TOPIC_SCHEMAS.items()
    }
    return estimates.arrival_lag(union_topics(arrivals_by_topic))


def store_clock_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each store's clock skew: how far its event times run ahead of broker time."""
    workspace = open_workspace(spark, source)
    arrivals_by_topic = {
        topic: decode(workspace.messages(topic), schema, keep=["broker_time"]).select(
            col("store_id").cast("string"), "broker_time", "event_time"
        )
        for topic, schema in schemas.TOPIC_SCHEMAS.items()
    }
    return quality.clock_offsets(union_topics(arrivals_by_topic))


def raw_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing values, duplicates and mismatched totals per store and day."""
    return quality.quality_report(
        open_workspace(spark, source).read(schemas.POS_TRANSACTIONS)
    )


def store_feed_gaps(
    spark: SparkSession, source: Source, *, min_hours: int = 12
) -> DataFrame:
    """Find long gaps in each store's transactions, which may indicate a closure or data loss."""
    transactions = open_workspace(spark, source).read(schemas.POS_TRANSACTIONS)
    return quality.feed_gaps(transactions, min_hours)


def audit_sample_per_store(
    spark: SparkSession, source: Source, *, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible transaction sample, stratified by store and weighted to estimate totals."""
    transactions = open_workspace(spark, source).read(schemas.POS_TRANSACTIONS)
    return estimates.sample_per_store(transactions, size, seed)


def dedupe_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the deduplicated table with the latest version of each transaction."""
    workspace = open_workspace(spark, source)
    latest_df = quality.latest_per_transaction(workspace.read(schemas.POS_TRANSACTIONS))
    return workspace.replace(schemas.LATEST_TRANSACTIONS, latest_df)


def repair_event_time(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill null till event times from `time_text`, then repartition and return those rows."""
    raw_table = open_workspace(spark, source).loaded_table(schemas.TILL_TRANSACTIONS)
    return maintenance.repair_event_times(raw_table).withColumn(
        "event_date", to_date("event_time")
    )


def merge_replayed_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the topic's new, resent and corrected transactions into the raw table by ID.

    Each run merges the messages received since the previous run. Returns the table with a
    `merge_action` for each row: inserted, updated or kept.
    """
    workspace = open_workspace(spark, source)
    raw_table = workspace.loaded_table(schemas.POS_TRANSACTIONS)
    action_dfs = [
        raw_table.read()
        .select("transaction_id", lit("").alias("merge_action"))
        .limit(0)
    ]

    def merge_batch(messages: DataFrame, batch: Batch) -> None:
        action_dfs.append(maintenance.merge_transactions(raw_table, messages, batch))

    def start_query(messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return start_stream(messages, merge_batch, settings, cache=False)

    workspace.follow("merged_transactions", [schemas.POS_TOPIC], start_query, once=True)
    # An ID inserted by one batch and updated by a later one is reported as inserted.
    first_action = F.min("merge_action").alias("merge_action")
    all_actions = reduce(DataFrame.union, action_dfs)
    actions_by_id = all_actions.groupBy("transaction_id").agg(first_action)
    candidates_df, unmatched_df = BloomFilter(all_actions, "transaction_id").split(
        raw_table.read()
    )
    return (
        candidates_df.join(actions_by_id, "transaction_id", "left")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .fillna("kept", "merge_action")
    )


def compact_table(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "raw.pos_transactions",
    file_mb: int = 128,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compact small files from streaming writes in a day-partitioned table. Rows are unchanged."""
    partitioned_tables = [
        name for name, spec in schemas.TABLES.items() if spec.day_column
    ]
    if table not in partitioned_tables:
        raise ValueError(
            f"{table!r} is none of the day-partitioned tables: {', '.join(partitioned_tables)}"
        )
    target_table = open_workspace(spark, source).loaded_table(schemas.TABLES[table])
    return maintenance.compact_and_report(
        target_table, file_mb * 1024 * 1024, Period(start, end)
    )


def _read_all_messages(workspace: Workspace) -> DataFrame:
    return union_topics(
        {topic: workspace.messages(topic) for topic in schemas.TOPIC_SCHEMAS}
    )
