"""Plain Parquet tables with a write protocol that lets any interrupted job be rerun.

Parquet has no transactions, so lease-based locks serialize writers and block rewrites while a
`committed` snapshot is being read. Recovery state is stored alongside the table:

* A micro-batch prefixes its files with its write ID, so a retry appends only the missing rows.
* An update stages its result before overwriting anything, so it can be replayed from staging.
"""

import logging
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    str_to_map,
    to_date,
    xxhash64,
)

from tillhouse.functions.times import ALL_DAYS, Days, DaySet, day_number
from tillhouse.schemas import Columns, TableSpec, as_ddl
from tillhouse.session import scoped_settings, shuffle_partitions
from tillhouse.sources import files
from tillhouse.sources.journal import WriteAheadLog, WriteRecord
from tillhouse.sources.locks import LockMode, TableLock
from tillhouse.sources.tables import (
    TARGET_FILE_BYTES,
    Batch,
    TableSnapshot,
    Progress,
    Table,
)

log = logging.getLogger(__name__)

CountsByDay = Mapping[int | None, int]

# Each day partition needs its own file, so even a small write benefits from parallel tasks.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Approximate size of a compaction step. Bounds the staged data and how long appends are blocked.
_COMPACTION_STEP_BYTES = 1 << 38


class ParquetTable(Table):
    """An external Parquet table. Partitioning by a timestamp's day adds an `event_date` column."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        path: str,
        journal: WriteAheadLog,
        lock: TableLock,
    ) -> None:
        super().__init__(spark, spec, name)
        self.path = path
        self._journal = journal
        self._lock = lock

    @property
    def day_filter_column(self) -> str | None:
        day_col = self.spec.day_column
        return (
            "event_date"
            if day_col and self.spec.columns[day_col] == "timestamp"
            else day_col
        )

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            if (
                catalog_path := files.qualify_path(self.spark, self.location())
            ) != self.path:
                raise ValueError(
                    f"{self.name} belongs to another warehouse: {catalog_path}"
                )
            self._catch_up()
            return
        partition_col = self.day_filter_column
        partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
        has_files = self.exists()
        files.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema()}) "
            f"USING parquet {partition_clause} LOCATION :path",
            args={"path": self.path},
        )
        if has_files:
            self._register_partitions()

    def columns(self) -> Columns:
        return {**self.spec.columns, **self._journal.added_columns()}

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        with self._using(LockMode.APPEND):
            if batch is None:
                self._unfinished()
                self._insert(self._arrange(df))
                self._journal.record_completed(self._progress_after())
            elif not self.holds(batch):
                write_id = f"{batch.stream_id}-{batch.number}"
                previous_attempt = self._unfinished(allowed_id=write_id)
                input_columns = [name for name in self.columns() if name in df.columns]
                write = previous_attempt or WriteRecord(
                    write_id,
                    self._progress_after(batch),
                    appended_columns=input_columns,
                )
                # Drop columns added since the first attempt so rows match those already written.
                df = df.drop(
                    *set(input_columns) - set(write.appended_columns or input_columns)
                )
                with self._journal.recording(write):
                    self._append_once(
                        df, write_id, is_retry=previous_attempt is not None
                    )

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows. Old files remain until all new rows are written, in case of failure."""
        with self.exclusive():
            progress = dict(self._progress_after() if progress is None else progress)
            if not files.list_names(self.spark, self.path):
                with self._journal.recording(
                    write := WriteRecord(uuid4().hex, progress)
                ):
                    self._insert(self._arrange(df), "static", write.id)
            elif self.day_filter_column:
                self._swap_days(df, ALL_DAYS, progress)
            else:
                self._commit(self._stage(df), None, progress)

    def overwrite_days(
        self, df: DataFrame, days: DaySet = DaySet(), progress: Progress | None = None
    ) -> None:
        with self.exclusive():
            self._swap_days(
                df, days, self._progress_after() if progress is None else progress
            )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: DaySet | None = None,
        batch: Batch | None = None,
    ) -> None:
        with self.exclusive():
            if not self.holds(batch):
                self._unfinished()
                existing_df = self.read_all_columns(ALL_DAYS if days is None else days)
                self._commit(
                    self._stage(transform(existing_df)),
                    days,
                    self._progress_after(batch),
                )

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, days: Days = ALL_DAYS
    ) -> None:
        fragmented = (
            self.files_per_day()
            .filter(days.covers("day"))
            .withColumns(
                {"day": day_number("day"), "wanted": ceil(col("bytes") / file_bytes)}
            )
            .filter(col("files") > col("wanted"))
            .collect()
        )
        steps = defaultdict(dict)
        for row, cumulative_bytes in zip(
            fragmented, accumulate(row.bytes for row in fragmented)
        ):
            steps[cumulative_bytes // _COMPACTION_STEP_BYTES][row.day] = row.wanted
        for wanted_files in steps.values():
            with self.exclusive():
                self._compact_days(wanted_files)

    @contextmanager
    def committed(self) -> Iterator[TableSnapshot]:
        """Yield a snapshot, blocking appends only during file listing and rewrites until exit."""
        with self._using(LockMode.READ):
            with self._markers_at_rest():
                df = self.spark.read.schema(self._stored_schema()).parquet(self.path)
                files_df, progress, pending = (
                    self._files(),
                    self.progress(),
                    self._journal.unfinished(),
                )
            if pending:
                is_pending = col("path").contains(f"/{pending.id}-")
                # A partial append can be filtered out, but a partial partition overwrite cannot.
                if (
                    not pending.appended_columns
                    and not files_df.filter(is_pending).isEmpty()
                ):
                    self._unfinished()
                df, files_df = df.filter(
                    ~_matches_write_id(pending.id)
                ), files_df.filter(~is_pending)
            yield self._state(df, files_df, progress)

    def exclusive(self) -> AbstractContextManager[None]:
        return self._using(LockMode.REWRITE)

    def recover(self) -> None:
        if self._interrupted_update():
            with self._lock.hold(LockMode.REWRITE):
                # Another job may have completed the update while we waited for the lock.
                if write := self._interrupted_update():
                    log.warning(
                        "Completing an update of %s from %s.",
                        self.name,
                        write.staged_path,
                    )
                    self._catch_up()
                    with self._journal.recording(write):
                        self._apply(write, is_retry=True)

    def leftovers(self) -> DataFrame:
        staging_dir = f"{self._journal.folder}/staged"
        if not files.list_names(self.spark, staging_dir):
            return super().leftovers()
        return self._read_staged(f"{staging_dir}/*").withColumn(
            "path", col("_metadata.file_path")
        )

    def progress(self) -> Progress:
        with self._markers_at_rest():
            write = self._journal.finished()
        return write.progress if write else {}

    @contextmanager
    def _using(self, mode: LockMode) -> Iterator[None]:
        """Hold the table lock, recovering any interrupted update first."""
        while True:
            with self._lock.hold(mode) as newly_acquired:
                if not self._interrupted_update():
                    if newly_acquired and mode == LockMode.REWRITE:
                        self._catch_up()
                    yield
                    return
            self.recover()

    def _markers_at_rest(self) -> AbstractContextManager:
        """Block writers, because the write-ahead log is unsafe to read while being rewritten."""
        return self._lock.hold(LockMode.APPEND)

    def _catch_up(self) -> None:
        """Sync this application's catalog with partitions and columns added by other writers."""
        self._register_partitions()
        self._register_columns()

    def _register_columns(self) -> None:
        self.spark.catalog.refreshTable(self.name)
        known = self.spark.table(self.name).columns
        super()._declare(
            {name: dtype for name, dtype in self.columns().items() if name not in known}
        )

    def _declare(self, new_columns: Columns) -> None:
        if new_columns:
            with self._using(LockMode.APPEND):
                for name, dtype in new_columns.items():
                    self._journal.add_column(name, dtype)
                self._register_columns()

    def _stored_schema(self) -> str:
        partition_schema = (
            {self.day_filter_column: "date"} if self.day_filter_column else {}
        )
        return as_ddl({**self.columns(), **partition_schema})

    def _files(self) -> DataFrame:
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        day = regexp_extract("path", r"=([^/=]+)/[^/]+$", 1).try_cast("date")
        return files_df.select(day.alias("day"), "path", col("length").alias("bytes"))

    def _swap_days(self, df: DataFrame, days: Days, progress: Progress) -> None:
        with self._journal.recording(write := WriteRecord(uuid4().hex, dict(progress))):
            self._insert(self._arrange(df), "dynamic", write.id)
            if days:
                stale_df = self._scan(days).filter(~_matches_write_id(write.id))
                for day in DaySet.of(stale_df, self.day_filter_column).numbers:
                    self._drop_day(day)

    def _compact_days(self, wanted_files: CountsByDay) -> None:
        """Compact partitions, replacing old files only if every day's staged row count matches."""
        log.info("Compacting %d days of %s.", len(wanted_files), self.name)
        self._unfinished()
        days = DaySet(frozenset(wanted_files))
        staged = self._stage(self.read_all_columns(days))
        actual, expected = map(
            self._rows_per_day, (self._read_staged(staged.path), self.read(days))
        )
        if actual != expected:
            staged.delete()
            raise RuntimeError(
                f"Row counts of {self.name} changed; its old files were kept."
            )
        self._commit(staged, days, self.progress(), wanted_files)

    def _interrupted_update(self) -> WriteRecord | None:
        with self._markers_at_rest():
            write = self._journal.unfinished()
        return write if write and write.staged_path else None

    def _unfinished(self, allowed_id: str | None = None) -> WriteRecord | None:
        """Return the pending write, if any, raising if its ID is not `allowed_id`.

        Proceeding on top of any other pending write would lose or duplicate rows.
        """
        write = self._journal.unfinished()
        if write and write.id != allowed_id:
            raise RuntimeError(
                f"A write to {self.name} was cut short. Rerun that job first."
            )
        return write

    def _stage(self, df: DataFrame) -> files.ManagedFolder:
        staged = files.ManagedFolder(self.spark, f"{self._journal.folder}/staged")
        try:
            self._in_stored_columns(df).write.mode("append").parquet(staged.path)
        except Exception:
            staged.delete()
            raise
        return staged

    def _read_staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(as_ddl(self.columns())).parquet(path)

    def _commit(
        self,
        staged: files.ManagedFolder,
        days: DaySet | None,
        progress: Progress,
        wanted_files: CountsByDay | None = None,
    ) -> None:
        replaced_days = None if days is None else list(days.numbers)
        write = WriteRecord(staged.name, dict(progress), staged.path, replaced_days)
        self._lock.confirm()
        with self._journal.recording(write):
            self._apply(write, is_retry=False, wanted_files=wanted_files)
        staged.delete()

    def _apply(
        self,
        write: WriteRecord,
        is_retry: bool,
        wanted_files: CountsByDay | None = None,
    ) -> None:
        """Apply a staged write to the table. Every step is idempotent."""
        df = self._read_staged(write.staged_path)
        if write.replaced_days is None:
            self._insert(self._arrange(df), overwrite="static")
            return
        replaced_days = frozenset(write.replaced_days)
        staged_days = DaySet.of(df, self.spec.day_column).numbers
        is_replaced = DaySet(replaced_days).covers(self.spec.day_column)
        if staged_days - replaced_days:
            self._append_once(df.filter(~is_replaced), write.id, is_retry)
        if staged_days & replaced_days:
            self._insert(
                self._arrange(df.filter(is_replaced), wanted_files), overwrite="dynamic"
            )
        for day in replaced_days - staged_days:
            self._drop_day(day)

    def _append_once(self, df: DataFrame, write_id: str, is_retry: bool) -> None:
        if is_retry:
            log.warning(
                "Adding to %s what the interrupted write %s missed.",
                self.name,
                write_id,
            )
            self._register_partitions()
            written_df = self._scan().filter(_matches_write_id(write_id))
            df = self._in_stored_columns(df).exceptAll(
                self._in_stored_columns(written_df)
            )
        self._insert(self._arrange(df), file_prefix=write_id)

    def _drop_day(self, day: int | None) -> None:
        """Truncate and drop a partition. Dropping alone would leave an external table's files."""
        date_str = self.spark.sql(
            "SELECT string(date_from_unix_date(?))", args=[day]
        ).first()[0]
        partition = f"PARTITION ({self.day_filter_column} = {repr(date_str) if date_str else 'NULL'})"
        null_values = ", ".join(
            "NULL" for name in self.columns() if name != self.day_filter_column
        )
        target = f"{self.name} WITH ('partitionOverwriteMode' = 'static') {partition}"
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {null_values} LIMIT 0")
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition}")

    def _arrange(
        self, df: DataFrame, wanted_files: CountsByDay | None = None
    ) -> DataFrame:
        """Align columns with the table schema and cluster rows by day to avoid small files.

        Rebalancing splits a large day across tasks according to its size. `wanted_files` sets
        explicit per-day file counts instead, and requires rows read directly from staged files.
        """
        partition_col = self.day_filter_column
        sort_cols = self.spec.sorted_by
        if wanted_files is not None:
            df = _repartition_for_write(df, self.spec.day_column, wanted_files)
        df = self._in_stored_columns(df)
        if partition_col:
            day = to_date(self.spec.day_column).alias(partition_col)
            df = df.select(*(name for name in df.columns if name != partition_col), day)
            df = df.hint("rebalance", partition_col) if wanted_files is None else df
            sort_cols = sort_cols and (partition_col, *sort_cols)
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def _insert(
        self, df: DataFrame, overwrite: str | None = None, file_prefix: str = "part"
    ) -> None:
        """Append, or overwrite the whole table ("static") or the partitions in `df` ("dynamic").

        Expects the output of `_arrange`. Write options are set per statement because other streams
        may share the session.
        """
        options = {
            "partitionOverwriteMode": overwrite or "static",
            "mapreduce.output.basename": file_prefix,
            # Reusing an attempt ID would also commit the output left behind by a killed write.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in options.items()
        )
        target = (
            f"{'OVERWRITE' if overwrite else 'INTO'} {self.name} WITH ({options_sql})"
        )
        spark = df.sparkSession
        self._lock.confirm()
        if set(df.columns) - {*self.spec.columns, self.day_filter_column}:
            self._register_columns()
            spark.catalog.refreshTable(self.name)
        with scoped_settings(
            spark, _SMALL_WRITE_SETTINGS if self.day_filter_column else {}
        ):
            spark.sql(f"INSERT {target} SELECT * FROM {{rows}}", rows=df)

    def _register_partitions(self) -> None:
        if stored := {
            name for name in files.list_names(self.spark, self.path) if "=" in name
        }:
            known = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if stored - {name for (name,) in known}:
                self.spark.catalog.recoverPartitions(self.name)

    def _rows_per_day(self, df: DataFrame) -> CountsByDay:
        return dict(df.groupBy(day_number(self.spec.day_column)).count().collect())


def _matches_write_id(write_id: str) -> Column:
    """Match rows in files prefixed with this write ID. Spark prunes other files unopened."""
    return col("_metadata.file_name").startswith(f"{write_id}-")


def _repartition_for_write(
    staged_df: DataFrame, day_column: str, wanted_files: CountsByDay
) -> DataFrame:
    """Repartition each day by its target file count, grouping adjacent rows for compression."""
    day = coalesce(day_number(day_column).cast("string"), lit(str(None)))
    file_counts = str_to_map(lit(",".join(f"{d}:{n}" for d, n in wanted_files.items())))
    chunk_hash = xxhash64("_metadata.file_path", shiftright("_metadata.row_index", 10))
    file_number = pmod(chunk_hash, file_counts[day].cast("int"))
    num_large_files = sum(count for count in wanted_files.values() if count > 1)
    num_partitions = max(num_large_files, shuffle_partitions(staged_df.sparkSession))
    return staged_df.repartition(num_partitions, day, file_number)
