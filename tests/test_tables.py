"""Tests for Parquet table write operations and safe retries after a failure at any step."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, when

from tests.failures import InjectedFailure, fail_on_insert
from tests.samples import at, create_df, collect_sorted
from tillhouse.functions.times import DaySet, Period
from tillhouse.schemas import TableSpec
from tillhouse.session import scoped_settings
from tillhouse.sources import files
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.tables import OTHER_WRITES_KEY, Batch

EVENTS = TableSpec(
    "raw", "events", {"event_time": "timestamp", "n": "int"}, "event_time"
)
MONDAY, TUESDAY, WEDNESDAY = (at(f"2024-03-0{day}T12:00") for day in (4, 5, 6))
ROWS = [(None, 0), (MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)]


@pytest.fixture
def rows(spark):
    return create_df(spark, EVENTS.columns, ROWS)


@pytest.fixture
def table(lake, rows):
    table = lake.table(EVENTS)
    table.append(rows)
    return table


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def days(spark, *timestamps) -> DaySet:
    return DaySet.of(create_df(spark, {"time": "timestamp"}, zip(timestamps)), "time")


def date_and_count_up(stored):
    """Move rows from the null-date partition to Tuesday's and add 10 to `n` in every input row."""
    filled_event_time = coalesce("event_time", lit(TUESDAY))
    return stored.withColumns({"event_time": filled_event_time, "n": col("n") + 10})


EXPECTED_UPDATED_ROWS = [(MONDAY, 11), (MONDAY, 11), (TUESDAY, 2), (TUESDAY, 10)]


def test_rows_are_partitioned_by_date(table):
    assert sorted(
        path.name for path in local(table.location()).glob("event_date=*")
    ) == [
        "event_date=2024-03-04",
        "event_date=2024-03-05",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    ]
    assert collect_sorted(table.read(Period(first=date(2024, 3, 5)))) == [(TUESDAY, 2)]


def test_reregistered_table_reads_existing_data(spark, lake, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert lake.list_tables("raw") == []
    assert collect_sorted(lake.table(EVENTS).read()) == ROWS
    assert lake.list_tables("raw") == ["events"]


def test_warehouse_path_supports_special_characters(spark, rows, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "it's a lake"), prefix="odd_path_")
    lake.table(EVENTS).append(rows)
    table = lake.table(EVENTS)
    table.update(date_and_count_up, days(spark, None, MONDAY))
    assert collect_sorted(table.read()) == EXPECTED_UPDATED_ROWS


def test_name_used_by_another_warehouse_is_rejected(spark, lake, table, tmp_path):
    with pytest.raises(ValueError, match="another warehouse"):
        Lakehouse(spark, str(tmp_path), prefix=lake.prefix).table(EVENTS)


def test_overwrite_drops_partitions_missing_from_input(spark, table):
    table.overwrite(create_df(spark, EVENTS.columns, [(WEDNESDAY, 3)]))
    assert collect_sorted(table.read()) == [(WEDNESDAY, 3)]
    assert spark.read.parquet(table.location()).count() == 1


@pytest.mark.parametrize("day_column", ["event_time", None])
def test_overwrite_preserves_existing_rows_on_task_failure(
    spark, lake, rows, day_column
):
    table = lake.table(replace(EVENTS, day_column=day_column))
    table.append(rows)
    failing_df = rows.repartition(2).withColumn(
        "n", raise_error("no space left").cast("int")
    )
    # Without adaptive execution, Spark starts the overwrite before it runs any task.
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with pytest.raises(Exception, match="no space left"):
            table.overwrite(failing_df)
    assert collect_sorted(table.read()) == ROWS


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    tuesday_dir = local(table.location()) / "event_date=2024-03-05"
    files_before = set(tuesday_dir.iterdir())
    table.overwrite_days(create_df(spark, EVENTS.columns, [(None, 5), (MONDAY, 6)]))
    assert collect_sorted(table.read()) == [(None, 5), (MONDAY, 6), (TUESDAY, 2)]
    assert set(tuesday_dir.iterdir()) == files_before


def test_batch_is_applied_exactly_once_per_stream(table, rows):
    for batch in (Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 0)):
        table.append(rows, batch)
    for _ in range(2):
        table.update(date_and_count_up, batch=Batch("a", 1))
    assert table.read().agg(count("*"), F.max("n")).first() == (12, 12)
    assert table.progress() == {"a": 1, "b": 0, OTHER_WRITES_KEY: 1}


def test_batch_retry_appends_only_missing_rows(table, rows):
    with pytest.raises(InjectedFailure), fail_on_insert(keep=col("n") < 2):
        table.append(rows, Batch("a", 0))
    assert table.read().count() == 7
    table.append(rows, Batch("a", 0))
    assert collect_sorted(table.read()) == [row for row in ROWS for _ in range(2)]


def test_batch_retry_after_adding_column_does_not_duplicate_rows(table, rows):
    with pytest.raises(InjectedFailure), fail_on_insert(keep=col("n") < 2):
        table.append(rows, Batch("a", 0))
    table.add_columns({"note": "string"})
    table.append(rows.withColumn("note", lit("new")), Batch("a", 0))
    assert table.read().count() == 8


def test_uncommitted_files_from_killed_job_are_excluded(table, rows):
    table_dir = local(table.location())
    orphan_dir = (
        table_dir / "_temporary/0/task_202401010000_0001_m_000000/event_date=2024-03-05"
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.glob("event_date=2024-03-05/*.parquet")),
        orphan_dir / "part-0.parquet",
    )
    table.append(rows, Batch("a", 0))
    assert table.read().count() == 8


def test_rewrite_is_rejected_while_batch_is_incomplete(table, rows):
    with pytest.raises(InjectedFailure), fail_on_insert():
        table.append(rows, Batch("a", 0))
    with pytest.raises(RuntimeError, match="cut short"):
        table.compact()


def test_update_moves_rows_and_deletes_files_from_emptied_partitions(spark, table):
    table.update(date_and_count_up, days(spark, None, MONDAY))
    assert collect_sorted(table.read()) == EXPECTED_UPDATED_ROWS
    assert spark.read.parquet(table.location()).count() == len(ROWS)


@pytest.mark.parametrize("step", [1, 2])
@pytest.mark.parametrize("step_took_effect", [False, True])
def test_interrupted_update_is_applied_exactly_once_on_retry(
    spark, lake, table, step, step_took_effect
):
    update_args = (date_and_count_up, days(spark, None, MONDAY), Batch("a", 0))
    with pytest.raises(InjectedFailure), fail_on_insert(
        step, keep=lit(step_took_effect)
    ):
        table.update(*update_args)
    spark.sql(f"DROP TABLE {table.name}")
    lake.table(EVENTS).update(*update_args)
    assert collect_sorted(table.read()) == EXPECTED_UPDATED_ROWS


def test_recovery_restores_rows_after_failed_update_truncates_table(table):
    with pytest.raises(InjectedFailure), fail_on_insert(keep=lit(False)):
        table.update(lambda stored: stored)
    assert table.read().isEmpty()
    table.recover()
    assert collect_sorted(table.read()) == ROWS


def test_truncated_commit_marker_does_not_duplicate_batch(lake, table, rows):
    table.append(rows, Batch("a", 0))
    marker_path = f"{lake.warehouse}/journals/{lake.prefix}raw/events/finished.json"
    files.write_text(table.spark, marker_path, '{"id": "a-')
    table.append(rows, Batch("a", 0))
    assert table.read().count() == 8


def test_update_supports_dates_outside_python_date_range(spark, lake):
    table = lake.table(EVENTS)
    extreme_dates_df = spark.sql(
        "VALUES (timestamp'0000-01-01', 1), (timestamp'9999-12-31', 2)"
    )
    table.append(extreme_dates_df.toDF(*EVENTS.columns))
    table.update(
        lambda stored: stored.filter("n = 2"), DaySet.of(table.read(), "event_time")
    )
    assert collect_sorted(table.read(), "n") == [(2,)]


def test_append_splits_only_large_partitions_across_tasks(spark, lake):
    table = lake.table(EVENTS)
    event_time = when(col("id") % 1000 == 0, TUESDAY).otherwise(MONDAY)
    skewed_df = spark.range(0, 50_000, 1, 8).select(
        event_time.alias("event_time"), F.hash("id").alias("n")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.append(skewed_df)
    (_, monday_files), (_, tuesday_files) = collect_sorted(
        table.files_per_day(), "day", "files"
    )
    assert monday_files > 1 and tuesday_files == 1


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(table, rows):
    table.append(rows)
    rows_before = collect_sorted(table.read())
    table.compact()
    assert collect_sorted(table.files_per_day(), "files") == [(1,)] * 3
    assert collect_sorted(table.read()) == rows_before
    compacted_files = set(table.read().inputFiles())
    table.compact()
    assert set(table.read().inputFiles()) == compacted_files


def test_compaction_splits_large_partition(spark, lake):
    table = lake.table(EVENTS)
    large_df = spark.range(30_000).select(
        lit(MONDAY).alias("event_time"), F.hash("id").alias("n")
    )
    for _ in range(6):
        table.append(large_df)
    table.compact(file_bytes=table.files_per_day().first().bytes // 4 + 1)
    partition_stats = table.files_per_day().first()
    assert 1 < partition_stats.files <= 4 and table.read().count() == 180_000


def test_compaction_aborts_without_data_loss_on_concurrent_append(
    table, rows, monkeypatch
):
    table.append(rows)
    original_stage = ParquetTable._stage

    def stage_with_concurrent_append(self, compacted_df):
        staged = original_stage(self, compacted_df)
        table.append(rows)
        return staged

    monkeypatch.setattr(ParquetTable, "_stage", stage_with_concurrent_append)
    with pytest.raises(RuntimeError, match="Row counts"):
        table.compact()
    assert table.read().count() == 12


def test_concurrent_writers_to_different_tables_can_share_session(spark, lake, rows):
    monday_df = rows.filter("n = 1")

    def write_table(name, use_dynamic_overwrite):
        table = lake.table(replace(EVENTS, name=name))
        table.append(rows)
        for _ in range(3):
            (table.overwrite_days if use_dynamic_overwrite else table.overwrite)(
                monday_df
            )
        return table.read().count()

    with ThreadPoolExecutor() as pool:
        assert list(pool.map(write_table, "abcd", [True, False, True, False])) == [
            4,
            2,
            4,
            2,
        ]
