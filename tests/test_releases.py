"""Tests for the published views that external tools query."""

import duckdb
import pytest

from tests.failures import InjectedFailure, fail_on_insert
from tests.samples import at, files_by_partition, create_df, collect_sorted
from tillhouse.plans.warehouse import register_in_external_catalog
from tillhouse.schemas import (
    DAILY_SALES_SUMMARY,
    POS_TRANSACTIONS,
    RELEASE_TABLES,
    WIDE_SCHEMA,
)
from tillhouse.sources.releases import shared_name
from tillhouse.workspace import LiveWorkspace


@pytest.fixture
def work(spark, lake):
    work = LiveWorkspace(lake)
    append_sales(work, None, "2024-03-01", "2024-03-02")
    register_in_external_catalog(spark, work)
    return work


def append_sales(work, *days):
    rows = [{"quantity": 1, "event_time": day and at(day)} for day in days]
    work.lake.table(POS_TRANSACTIONS).append(
        create_df(work.lake.spark, WIDE_SCHEMA.columns, rows)
    )


def shared_units(work):
    """Return the total units sold from the shared transactions view and the shared mart view."""
    raw_view, mart_view = (
        shared_name(work.lake, spec) for spec in (POS_TRANSACTIONS, DAILY_SALES_SUMMARY)
    )
    query = f"SELECT (SELECT sum(quantity) FROM {raw_view}), (SELECT sum(total_quantity) FROM {mart_view})"
    return tuple(work.lake.spark.newSession().sql(query).first())


def released_files(work):
    tables = [
        work.lake.table(spec)
        for slots in RELEASE_TABLES.values()
        for spec in slots.values()
    ]
    return {
        path
        for table in tables
        for paths in files_by_partition(table).values()
        for path in paths
    }


def test_release_writes_only_changed_partition_and_keeps_at_most_two_copies(
    spark, work
):
    for units in (4, 5, 6):
        files_before = released_files(work)
        append_sales(work, "2024-03-02")
        register_in_external_catalog(spark, work)
        files_after = released_files(work)
        assert ["2024-03-02" in path for path in files_after - files_before] == [
            True,
            True,
        ]
        assert len(files_after) == 8 and shared_units(work) == (units, units)
    register_in_external_catalog(spark, work)
    assert released_files(work) == files_after


@pytest.mark.parametrize("failing_insert", [1, 2, 3])
def test_both_views_serve_previous_release_until_next_is_complete(
    spark, work, failing_insert
):
    append_sales(work, "2024-03-01")
    with pytest.raises(InjectedFailure), fail_on_insert(failing_insert):
        register_in_external_catalog(spark, work)
    assert shared_units(work) == (3, 3)
    register_in_external_catalog(spark, work)
    assert shared_units(work) == (4, 4)


def test_partitions_deleted_from_raw_table_are_removed_from_views(spark, work):
    work.lake.table(POS_TRANSACTIONS).update(lambda df: df.filter("event_time IS NULL"))
    assert (
        collect_sorted(register_in_external_catalog(spark, work), "partition_date")
        == [(None,)] * 2
    )


def test_external_engine_can_read_release_from_catalog_location(work):
    location = (
        work.lake.table(RELEASE_TABLES[POS_TRANSACTIONS]["a"])
        .location()
        .removeprefix("file:")
    )
    scan = f"read_parquet('{location}/*/*.parquet', hive_partitioning = false)"
    assert duckdb.sql(f"SELECT sum(quantity) FROM {scan}").fetchall() == [(3,)]
