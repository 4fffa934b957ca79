"""Tests for concurrent reads and writes on a single Parquet table."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from tests.failures import InjectedFailure, fail_on_insert
from tests.samples import create_df, collect_sorted
from tests.test_tables import EVENTS, ROWS
from tillhouse.functions.times import ALL_DAYS
from tillhouse.session import scoped_settings
from tillhouse.sources import files, locks
from tillhouse.sources.locks import (
    LEASE_SECONDS_SETTING,
    WAIT_SECONDS_SETTING,
    TableLockedError,
)
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.tables import Batch


@pytest.fixture
def rows(spark):
    return create_df(spark, EVENTS.columns, ROWS)


@pytest.fixture
def table(lake, rows):
    table = lake.table(EVENTS)
    table.append(rows, Batch("a", 0))
    table.append(rows, Batch("a", 1))
    return table


@pytest.fixture
def other_job():
    with ThreadPoolExecutor() as pool:
        yield pool.submit


def test_append_during_compaction_blocks_and_is_not_lost(
    table, rows, other_job, monkeypatch
):
    original_commit = ParquetTable._commit
    append_futures = []

    def commit_with_concurrent_append(*args):
        append_futures.append(other_job(table.append, rows, Batch("a", 2)))
        time.sleep(2)
        assert not append_futures[0].done()
        original_commit(*args)

    monkeypatch.setattr(ParquetTable, "_commit", commit_with_concurrent_append)
    table.compact()
    append_futures[0].result()
    assert table.read().count() == 12 and table.progress() == {"a": 2}


def test_second_writer_fails_on_lock_timeout(spark, table, rows, other_job):
    with scoped_settings(spark, {WAIT_SECONDS_SETTING: "0"}), table.exclusive():
        with pytest.raises(TableLockedError):
            other_job(table.append, rows).result()
    assert table.read().count() == 8


def test_snapshot_ignores_later_appends_and_blocks_rewrites(
    spark, table, rows, other_job
):
    with scoped_settings(
        spark, {WAIT_SECONDS_SETTING: "0"}
    ), table.committed() as snapshot:
        other_job(table.append, rows, Batch("a", 2)).result()
        with pytest.raises(TableLockedError):
            other_job(table.compact).result()
        assert snapshot.read(ALL_DAYS).count() == 8 and snapshot.progress == {"a": 1}
    assert table.read().count() == 12


def test_snapshot_excludes_partially_written_batch(table, rows):
    rows_before = collect_sorted(table.read())
    versions = table.day_versions()
    with pytest.raises(InjectedFailure), fail_on_insert(keep=col("n") < 2):
        table.append(rows, Batch("a", 2))
    with table.committed() as snapshot:
        assert (
            collect_sorted(snapshot.read(ALL_DAYS)) == rows_before
            and snapshot.versions == versions
        )


def test_snapshot_read_fails_after_partial_overwrite(table, rows):
    with pytest.raises(InjectedFailure), fail_on_insert(keep=col("n") < 2):
        table.overwrite(rows)
    with pytest.raises(RuntimeError, match="cut short"), table.committed():
        pass


def test_active_lease_is_renewed_and_orphaned_lease_expires(
    spark, lake, table, rows, other_job
):
    with scoped_settings(
        spark, {LEASE_SECONDS_SETTING: "3", WAIT_SECONDS_SETTING: "6"}
    ):
        with table.exclusive(), pytest.raises(TableLockedError):
            other_job(table.append, rows).result()
        lease_dir = f"{lake.warehouse}/journals/{lake.prefix}raw/events/leases"
        files.write_text(spark, f"{lease_dir}/killed.rewrite", "")
        table.append(rows)
    assert table.read().count() == 12


def test_writer_with_expired_lease_cannot_write(table, rows, monkeypatch):
    with table.exclusive(), pytest.raises(TableLockedError, match="lapsed"):
        monkeypatch.setattr(locks._Lease, "has_lapsed", True)
        table.update(lambda df: df.limit(0))
    assert table.read().count() == 8
