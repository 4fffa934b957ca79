"""The format-independent table interface used by jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    inline,
    lit,
    regexp_extract,
    struct,
    substring_index,
    xxhash64,
)

from tillhouse.functions.times import ALL_DAYS, Days, DaySet, day_number
from tillhouse.schemas import Columns, TableSpec, as_ddl

TARGET_FILE_BYTES = 128 * 1024 * 1024

Progress = Mapping[str, int]
"""The last committed micro-batch number for each stream that writes to a table."""

# Progress key that counts a table's non-streaming writes.
OTHER_WRITES_KEY = "other writes"

# Spark and Iceberg both include a per-write UUID in every data file name.
_WRITE_ID_PATTERN = r"(\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12})[^/]*$"


@dataclass(frozen=True)
class Batch:
    """The identifier of a stream's micro-batch. A table applies each batch at most once."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class TableSnapshot:
    """A consistent view of a table that includes only committed writes.

    `versions` maps each day partition to a version that changes on any write to that partition.
    """

    read: Callable[[Days], DataFrame]
    progress: Progress = field(default_factory=dict)
    versions: Mapping[int | None, int] = field(default_factory=dict)


class Table(ABC):
    """A table in a Spark catalog. Reads and writes use the schema defined by its spec."""

    def __init__(self, spark: SparkSession, spec: TableSpec, name: str) -> None:
        self.spark = spark
        self.spec = spec
        self.name = name

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created, by this application or another."""

    @abstractmethod
    def create(self) -> None:
        """Create the table if it is not in the catalog, preserving any existing data."""

    @abstractmethod
    def columns(self) -> Columns:
        """Return the spec's columns, followed by those added through schema evolution."""

    @abstractmethod
    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. Idempotent only when `batch` is given."""

    @abstractmethod
    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows. `progress` identifies the micro-batches included in `df`."""

    @abstractmethod
    def overwrite_days(
        self, df: DataFrame, days: DaySet = DaySet(), progress: Progress | None = None
    ) -> None:
        """Overwrite the day partitions present in `df` and truncate the rest of `days`.

        `df` must be derived from other tables.
        """

    @abstractmethod
    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: DaySet | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the given day partitions, or the whole table, by applying `transform`.

        Its input includes added columns. Output rows outside `days` are appended to their own
        partitions.
        """

    @abstractmethod
    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, days: Days = ALL_DAYS
    ) -> None:
        """Compact small files in `days` to about `file_bytes` each, without changing any rows."""

    @abstractmethod
    def committed(self) -> AbstractContextManager[TableSnapshot]:
        """Yield the current snapshot, which stays readable in the context as appends continue."""

    @abstractmethod
    def exclusive(self) -> AbstractContextManager[None]:
        """Return a context manager that guards a read-modify-write operation on the table."""

    @abstractmethod
    def recover(self) -> None:
        """Complete an interrupted update."""

    @abstractmethod
    def progress(self) -> Progress:
        """Return the last committed micro-batch number for each stream."""

    @abstractmethod
    def _files(self) -> DataFrame:
        """List the `day`, `path` and `bytes` of each data file without opening it."""

    @property
    def day_filter_column(self) -> str | None:
        """The column to filter on for partition pruning by day."""
        return self.spec.day_column

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the current rows for `days`, or all rows if the table isn't partitioned by day."""
        return self._scan(days).select(*self.spec.columns)

    def read_all_columns(self, days: Days = ALL_DAYS) -> DataFrame:
        """Like `read`, but include added columns, which are null in rows written without them."""
        return self._scan(days).select(*self.columns())

    def add_columns(self, added: Columns) -> None:
        """Add any missing columns to the schema without rewriting data files."""
        existing = self.columns()
        if conflicts := [
            name for name in added if existing.get(name, added[name]) != added[name]
        ]:
            raise ValueError(
                f"{self.name} has {', '.join(conflicts)} with another type."
            )
        self._declare(
            {name: dtype for name, dtype in added.items() if name not in existing}
        )

    def holds(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.progress().get(batch.stream_id, -1) >= batch.number
        )

    def files_per_day(self) -> DataFrame:
        """Return each day's file count, total bytes, write count and largest write size."""
        return (
            self._files()
            .groupBy("day", regexp_extract("path", _WRITE_ID_PATTERN, 1))
            .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
            .groupBy("day")
            .agg(
                F.sum("files").alias("files"),
                F.sum("bytes").alias("bytes"),
                count("*").alias("writes"),
                F.max("bytes").alias("largest_write_bytes"),
            )
        )

    def day_versions(self) -> dict[int | None, int]:
        """Return the current partition versions, as in `TableSnapshot.versions`."""
        return _compute_partition_versions(self._files())

    def leftovers(self) -> DataFrame:
        """Return the rows in staging files orphaned by interrupted jobs, each with its `path`."""
        return self.read().limit(0).withColumn("path", lit(""))

    def preview(self, order_by: str, row_count: int = 20) -> DataFrame:
        """Return the first `row_count` rows in ascending order, for display."""
        return self.read().orderBy(order_by).limit(row_count)

    def location(self) -> str:
        """Return the table's storage location from the catalog."""
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        return description.filter(col("col_name") == "Location").first()["data_type"]

    def describe(self) -> DataFrame:
        """Return one row per declared column, with its catalog type and the table's row count."""
        df = self.read_all_columns()
        columns = [
            struct(lit(name).alias("column_name"), lit(dtype).alias("data_type"))
            for name, dtype in df.dtypes
        ]
        return df.agg(count("*").alias("table_rows")).select(
            lit(self.spec.qualified_name).alias("table_name"),
            inline(array(*columns)),
            "table_rows",
        )

    def _scan(self, days: Days = ALL_DAYS) -> DataFrame:
        # Streams and other applications write too, so a cached file listing may be stale.
        self.spark.catalog.refreshTable(self.name)
        return self._on_days(self.spark.table(self.name), days)

    def _on_days(self, df: DataFrame, days: Days) -> DataFrame:
        return (
            df.filter(days.covers(self.day_filter_column))
            if self.day_filter_column
            else df
        )

    def _state(
        self, df: DataFrame, files_df: DataFrame, progress: Progress
    ) -> TableSnapshot:
        def read(days: Days) -> DataFrame:
            return self._on_days(df, days).select(*self.spec.columns)

        return TableSnapshot(read, progress, _compute_partition_versions(files_df))

    def _declare(self, new_columns: Columns) -> None:
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({as_ddl(new_columns)})"
            )

    def _in_stored_columns(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to the table schema. Only added columns may be missing."""
        input_columns = {*df.columns, *self.spec.columns}
        columns = self.columns()
        exprs = {
            name: f"`{name}`" if name in input_columns else "NULL" for name in columns
        }
        return df.selectExpr(
            *(f"CAST({exprs[n]} AS {columns[n]}) AS `{n}`" for n in columns)
        )

    def _progress_after(self, batch: Batch | None = None) -> dict[str, int]:
        progress = self.progress()
        next_batch = batch or Batch(
            OTHER_WRITES_KEY, progress.get(OTHER_WRITES_KEY, 0) + 1
        )
        return {**progress, next_batch.stream_id: next_batch.number}


def _compute_partition_versions(files_df: DataFrame) -> dict[int | None, int]:
    file_name = substring_index("path", "/", -1)
    return dict(
        files_df.groupBy(day_number("day")).agg(bit_xor(xxhash64(file_name))).collect()
    )
