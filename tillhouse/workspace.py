"""Workspaces provide a job's input sources and table storage.

The same job can run against the live lakehouse and its topics or against a read-only extract,
so changes can be tested on real data before deployment.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import UTC, date, datetime
from functools import cached_property, partial
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.times import ALL_DAYS, Days, Period
from tillhouse.operators.marts import daily_sales, wide_daily_sales
from tillhouse.retention import with_archive
from tillhouse.schemas import Columns, TableSpec, as_ddl
from tillhouse.session import prepare_session
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import TableSnapshot, Table
from tillhouse.sources.topics import FolderTopic, Topic, read_messages
from tillhouse.streaming.increments import merge_on_read
from tillhouse.streaming.ingest import land
from tillhouse.streaming.runner import DEFAULT_INTERVAL, BatchHandler, StreamSettings

REPORT_DAYS = 12 * 7
DEFAULT_EXTRACT_DATE = date(2024, 3, 31)
# Approximate size limit for a replay chunk, since each is processed as a single micro-batch.
WAVE_MESSAGES = 1_000_000_000

StreamStarter = Callable[..., StreamingQuery]
"""Callable that starts a stream from one message DataFrame per topic, then `StreamSettings`."""

# Maps each daily sales mart to its raw source table and aggregation function.
SALES_MARTS = {
    schemas.DAILY_TILL_SALES: (schemas.TILL_TRANSACTIONS, daily_sales),
    schemas.DAILY_SALES_SUMMARY: (schemas.POS_TRANSACTIONS, wide_daily_sales),
}


class Workspace(ABC):
    """A job's inputs, tables and reporting date `as_of`, which determines all report periods."""

    lake: Lakehouse
    as_of: date
    readable_tables: tuple[TableSpec, ...] = tuple(schemas.TABLES.values())

    @property
    def report_period(self) -> Period:
        """The twelve-week period ending on the reporting date."""
        return Period.ending(self.as_of, REPORT_DAYS)

    @abstractmethod
    def read(self, spec: TableSpec, days: Days = ALL_DAYS) -> DataFrame:
        """Read one of the `readable_tables`, filtered to the given days."""

    @abstractmethod
    def messages(self, topic: str) -> DataFrame:
        """Read all messages currently in a topic."""

    @abstractmethod
    def topic(self, name: str) -> Topic:
        """Return the named topic for publishing."""

    @abstractmethod
    def follow(
        self,
        stream_name: str,
        topics: Sequence[str],
        start: StreamStarter,
        once: bool = False,
    ) -> None:
        """Run a stream with the `stream_name` checkpoint until it terminates, raising any failure.

        If `once` is set, the stream always stops after processing the available messages.
        """

    @abstractmethod
    def till_mart(self, keys: Sequence[str], days: Days = ALL_DAYS) -> DataFrame:
        """Return the narrow daily mart as partial aggregates for the caller to sum by `keys`."""

    def require(self, spec: TableSpec) -> None:
        """Fail fast if an input table is missing, before the job creates any output."""
        self.read(spec)

    def hides_its_days(self, spec: TableSpec) -> bool:
        """Return whether the table is partitioned by a column that `read` doesn't expose."""
        return False

    @contextmanager
    def history(self, spec: TableSpec) -> Iterator[TableSnapshot]:
        """Yield a committed snapshot of a raw table, including its archived rows."""
        archive_spec = schemas.ARCHIVES.get(spec)
        with self.lake.existing_table(spec).committed() as raw_snapshot:
            if archive_spec and self.lake.has(archive_spec):
                with self.lake.table(archive_spec).committed() as archive_snapshot:
                    yield with_archive(raw_snapshot, archive_snapshot)
            else:
                yield raw_snapshot

    def ingest(
        self, topic: str, then: BatchHandler | None = None, once: bool = False
    ) -> Table:
        """Ingest a topic into its raw table. All ingesting jobs share one checkpoint per topic."""
        raw_table = self.lake.table(schemas.RAW_TABLES[topic])
        start = partial(
            land, shape=schemas.TOPIC_SCHEMAS[topic], raw=raw_table, then=then
        )
        self.follow(raw_table.spec.name, [topic], start, once)
        return raw_table

    def landing_table(self, spec: TableSpec) -> Table:
        """Get or create a raw table, preserving existing rows. An extract is preloaded into it."""
        return self.lake.table(spec)

    def loaded_table(self, spec: TableSpec) -> Table:
        """Like `landing_table`, but require the table to exist, for jobs that modify its rows."""
        self.require(spec)
        return self.landing_table(spec)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored result."""
        table = self.lake.table(spec)
        table.overwrite(df)
        return table.read()

    def stored(self, spec: TableSpec, days: Days = ALL_DAYS) -> DataFrame:
        """Read a lakehouse table, merging to one row per key if a stream maintains it."""
        return merge_on_read(spec, self.lake.existing_table(spec).read(days))


class LiveWorkspace(Workspace):
    """Workspace backed by the live lakehouse.

    `open_topic` resolves a topic by name, defaulting to a folder in the warehouse. `interval` and
    `skip_backlog` are passed to `StreamSettings`.
    """

    def __init__(
        self,
        lake: Lakehouse,
        open_topic: Callable[[str], Topic] | None = None,
        as_of: date | None = None,
        interval: str | None = DEFAULT_INTERVAL,
        skip_backlog: bool = False,
    ) -> None:
        self.lake = lake
        self.as_of = as_of or datetime.now(UTC).date()
        self._open_topic = open_topic or (
            lambda name: FolderTopic(lake.topic_path(name))
        )
        self._interval = interval
        self._skip_backlog = skip_backlog

    def read(self, spec: TableSpec, days: Days = ALL_DAYS) -> DataFrame:
        return self.stored(spec, days)

    def till_mart(self, keys: Sequence[str], days: Days = ALL_DAYS) -> DataFrame:
        return self.lake.existing_table(schemas.DAILY_TILL_SALES).read(days)

    def hides_its_days(self, spec: TableSpec) -> bool:
        return self.lake.existing_table(spec).day_filter_column != spec.day_column

    def messages(self, topic: str) -> DataFrame:
        return self.topic(topic).replay(self.lake.spark)

    def topic(self, name: str) -> Topic:
        return self._open_topic(name)

    def follow(
        self,
        stream_name: str,
        topics: Sequence[str],
        start: StreamStarter,
        once: bool = False,
    ) -> None:
        interval = None if once else self._interval
        settings = StreamSettings(
            self.lake.checkpoint_path(stream_name), interval, self._skip_backlog
        )
        sources = (
            self.topic(name).stream(self.lake.spark, self._skip_backlog)
            for name in topics
        )
        start(*sources, settings).awaitTermination()


class ExtractWorkspace(Workspace):
    """Workspace backed by a read-only extract taken at the end of `as_of`.

    The folder holds one `<name>.parquet` per raw table and topic. The workspace serves a single
    job and writes its tables to scratch storage. Sales marts that the job reads but doesn't build
    are aggregated on the fly. Messages are replayed in chunks, in offset order, and the stream is
    restarted between chunks to verify that it resumes from its checkpoint.
    """

    readable_tables = (*schemas.RAW_TABLES.values(), *SALES_MARTS)

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> None:
        prepare_session(spark)
        self.as_of = as_of or DEFAULT_EXTRACT_DATE
        self._spark = spark
        self._folder = folder
        self._loaded: dict[TableSpec, Table] = {}

    @cached_property
    def lake(self) -> Lakehouse:
        return Lakehouse.scratch(self._spark)

    def read(self, spec: TableSpec, days: Days = ALL_DAYS) -> DataFrame:
        if spec in SALES_MARTS:
            raw_spec, aggregate = SALES_MARTS[spec]
            is_stored = raw_spec in self._loaded and self.lake.has(spec)
            return (
                self.stored(spec, days)
                if is_stored
                else aggregate(self.read(raw_spec, days))
            )
        if spec in self._loaded:
            return self._loaded[spec].read(days)
        return self._load(spec.name, spec.columns).filter(days.covers(spec.day_column))

    def history(self, spec: TableSpec) -> AbstractContextManager[TableSnapshot]:
        if spec in self._loaded:
            return super().history(spec)
        return nullcontext(TableSnapshot(partial(self.read, spec)))

    def till_mart(self, keys: Sequence[str], days: Days = ALL_DAYS) -> DataFrame:
        """Aggregate raw transactions directly by `keys` to avoid shuffling the full mart."""
        return daily_sales(self.read(schemas.TILL_TRANSACTIONS, days), keys)

    def messages(self, topic: str) -> DataFrame:
        return read_messages(self._spark, self._path(topic))

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.lake.topic_path(name))

    def follow(
        self,
        stream_name: str,
        topics: Sequence[str],
        start: StreamStarter,
        once: bool = False,
    ) -> None:
        settings = StreamSettings(self.lake.checkpoint_path(stream_name), interval=None)
        sources = [self.topic(f"{stream_name}/{name}") for name in topics]
        for chunks in zip_longest(*map(self._cut_into_waves, topics)):
            for source, messages in zip(sources, chunks):
                if messages is not None:
                    source.deliver(messages)
            start(
                *(source.stream(self._spark) for source in sources), settings
            ).awaitTermination()

    def landing_table(self, spec: TableSpec) -> Table:
        if spec not in self._loaded:
            extract_df = self._load(spec.name, spec.columns)
            self._loaded[spec] = self.lake.table(spec)
            self._loaded[spec].append(extract_df)
        return self._loaded[spec]

    def _load(self, name: str, columns: Columns) -> DataFrame:
        return self._spark.read.schema(as_ddl(columns)).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _cut_into_waves(self, topic: str) -> list[DataFrame]:
        count = self._load(topic, schemas.MESSAGE_COLUMNS).count()
        return split_by_offset(
            self.messages(topic), 2 + count // WAVE_MESSAGES if count else 1
        )


def split_by_offset(messages: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split messages into `num_chunks` equal-width offset ranges."""
    offset = col("msg_offset")
    first, last = messages.agg(F.min(offset), F.max(offset)).fillna(0).first()
    boundaries = (
        first + (last - first + 1) * i // num_chunks for i in range(num_chunks + 1)
    )
    return [
        messages.filter(offset.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


Source = Workspace | str


def open_workspace(spark: SparkSession, source: Source) -> Workspace:
    """Return `source` if it is a workspace; otherwise open it as an extract folder."""
    return source if isinstance(source, Workspace) else ExtractWorkspace(spark, source)
