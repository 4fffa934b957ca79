"""Apache Iceberg tables, where every write is one atomic commit.

Requires the Iceberg Spark runtime on the classpath and a catalog configured by `catalog_settings`.
"""

import json
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, DataFrameWriterV2, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, lit

from tillhouse.functions.times import ALL_DAYS, Days, DaySet
from tillhouse.schemas import Columns, TableSpec, as_ddl
from tillhouse.sources.locks import LockMode, TableLock
from tillhouse.sources.tables import (
    TARGET_FILE_BYTES,
    Batch,
    TableSnapshot,
    Progress,
    Table,
)

_PROGRESS_PROPERTY = "stream-progress"


def catalog_settings(
    catalog: str, warehouse: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return session settings that define an Iceberg catalog and make it the default.

    Defaults to a Hadoop catalog in the warehouse folder. Pass `type=hive` with a `uri` for a
    Hive metastore, or `catalog-impl` (with `io-impl`) for a custom catalog.
    """
    options = {"warehouse": warehouse, **(options or {})}
    if "catalog-impl" not in options:
        options.setdefault("type", "hadoop")
    prefix = f"spark.sql.catalog.{catalog}"
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        "spark.sql.defaultCatalog": catalog,
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        **{f"{prefix}.{key}": value for key, value in options.items()},
    }


class IcebergTable(Table):
    """A table with hidden partitioning by day. Stream progress is committed along with the data.

    Readers need no lease. Writers share a `lock`, since each commit carries prior progress forward.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        lock: TableLock | None = None,
    ) -> None:
        super().__init__(spark, spec, name)
        self._lock = lock

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        partition_expr = self.spec.day_column
        if partition_expr and self.spec.columns[partition_expr] == "timestamp":
            partition_expr = f"days({partition_expr})"
        layout = f" PARTITIONED BY ({partition_expr})" if partition_expr else ""
        columns = as_ddl(self.spec.columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING iceberg{layout}"
        )

    def columns(self) -> Columns:
        return {**self.spec.columns, **dict(self._scan().dtypes)}

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        with self.exclusive():
            if not self.holds(batch):
                self._writer(df, self._progress_after(batch)).append()

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        with self.exclusive():
            self._writer(df, progress).overwrite(lit(True))

    def overwrite_days(
        self, df: DataFrame, days: DaySet = DaySet(), progress: Progress | None = None
    ) -> None:
        with self.exclusive():
            days |= DaySet.of(df, self.spec.day_column)
            self._writer(df, progress).overwrite(days.as_ranges(self.spec.day_column))

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: DaySet | None = None,
        batch: Batch | None = None,
    ) -> None:
        with self.exclusive():
            if not self.holds(batch):
                updated_df = transform(
                    self.read_all_columns(ALL_DAYS if days is None else days)
                )
                predicate = (
                    lit(True) if days is None else days.as_ranges(self.spec.day_column)
                )
                self._writer(updated_df, self._progress_after(batch)).overwrite(
                    predicate
                )

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, days: Days = ALL_DAYS
    ) -> None:
        catalog, table = self.name.split(".", maxsplit=1)
        day_col, where_arg = self.spec.day_column, ""
        if days != ALL_DAYS:
            bounds = [
                F.min("day").cast("string"),
                date_add(F.max("day"), 1).cast("string"),
            ]
            start, end = self._files().filter(days.covers("day")).agg(*bounds).first()
            if start is None:
                return
            where_arg = (
                f""", where => '{day_col} >= "{start}" AND {day_col} < "{end}"'"""
            )
        self.spark.sql(
            f"CALL {catalog}.system.rewrite_data_files(table => '{table}'{where_arg}, "
            f"options => map('target-file-size-bytes', '{file_bytes}', 'min-input-files', '2'))"
        )

    def committed(self) -> AbstractContextManager[TableSnapshot]:
        """Return the current snapshot, isolated from concurrent writes."""
        with self.exclusive():
            progress = self.progress()
            main_ref = (
                self.spark.table(f"{self.name}.refs").filter("name = 'main'").first()
            )
            if main_ref is None:
                df = self._scan().limit(0)
            else:
                df = self.spark.read.option("versionAsOf", main_ref.snapshot_id).table(
                    self.name
                )
            return nullcontext(self._state(df, self._files(), progress))

    def exclusive(self) -> AbstractContextManager:
        return self._lock.hold(LockMode.REWRITE) if self._lock else nullcontext()

    def recover(self) -> None:
        """Do nothing: commits are atomic, so there are no partial writes to recover."""

    def progress(self) -> Progress:
        self.spark.catalog.refreshTable(self.name)
        latest_snapshot = (
            self.spark.table(f"{self.name}.snapshots")
            .select(
                "committed_at", col("summary")[_PROGRESS_PROPERTY].alias("progress")
            )
            .filter(col("progress").isNotNull())
            .orderBy(desc("committed_at"))
            .first()
        )
        return json.loads(latest_snapshot.progress) if latest_snapshot else {}

    def _files(self) -> DataFrame:
        day = "partition.*" if self.spec.day_column else lit(None).cast("date")
        files_df = self.spark.table(f"{self.name}.data_files")
        return files_df.select(day, "file_path", "file_size_in_bytes").toDF(
            "day", "path", "bytes"
        )

    def _writer(self, df: DataFrame, progress: Progress | None) -> DataFrameWriterV2:
        progress_json = json.dumps(
            dict(self._progress_after() if progress is None else progress)
        )
        writer = self._in_stored_columns(df).writeTo(self.name)
        return writer.option(f"snapshot-property.{_PROGRESS_PROPERTY}", progress_json)
