"""Message topics backed by Kafka or a folder.

Both expose `msg_partition`, `msg_offset`, `broker_time` and `payload`. A folder topic has a single
partition.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from tillhouse.schemas import MESSAGE_COLUMNS, as_ddl
from tillhouse.sources import files

# Payloads compress well but are slow to parse. Small row groups let a file be split across tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


class Topic(Protocol):
    def stream(self, spark: SparkSession, skip_backlog: bool = False) -> DataFrame:
        """Read the topic as a stream. `skip_backlog` applies only on the stream's first start."""

    def replay(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch, from the earliest offset to the latest."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish each row's `payload` as a message without a key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Offsets are ordered only within a partition. Jobs that depend on delivery order need either a
    single-partition topic or producers that partition by the job's key.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, skip_backlog: bool = False) -> DataFrame:
        options = self._read_options(spark, "latest" if skip_backlog else "earliest")
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def replay(self, spark: SparkSession) -> DataFrame:
        options = self._read_options(spark, "earliest")
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def publish(self, payloads: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        payloads.select(col("payload").alias("value")).write.save(
            format="kafka", **options
        )

    def _read_options(self, spark: SparkSession, start: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            # Parallelize parsing across all cores, regardless of the topic's partition count.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        col("value").alias("payload"),
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read stored messages, repartitioning small scans as parsing costs far more than a shuffle."""
    messages = _with_default_msg_partition(
        spark.read.schema(as_ddl(MESSAGE_COLUMNS)).parquet(path)
    )
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = messages.rdd.getNumPartitions() <= parallelism
    return (
        messages.repartition(parallelism, "msg_offset")
        if needs_repartition
        else messages
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports one producer at a time."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, skip_backlog: bool = False) -> DataFrame:
        """Stream the folder, always including its backlog; `start_stream` skips it if requested."""
        files.make_folder(spark, self.path)
        reader = spark.readStream.schema(as_ddl(MESSAGE_COLUMNS)).options(
            **self.options
        )
        return _with_default_msg_partition(reader.parquet(self.path))

    def replay(self, spark: SparkSession) -> DataFrame:
        return read_messages(spark, self.path)

    def publish(self, payloads: DataFrame) -> None:
        files.make_folder(payloads.sparkSession, self.path)
        (last_offset,) = (
            self.replay(payloads.sparkSession).agg(F.max("msg_offset")).first()
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        self.deliver(
            payloads.select(
                (monotonically_increasing_id() + first_offset).alias("msg_offset"),
                current_timestamp().alias("broker_time"),
                col("payload").cast("binary"),
            )
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have offsets and broker timestamps."""
        writer = messages.select(*MESSAGE_COLUMNS).write.mode("append")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self.path)


def _with_default_msg_partition(messages: DataFrame) -> DataFrame:
    return messages.select(lit(0).alias("msg_partition"), "*")
