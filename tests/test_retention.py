"""Tests for archiving, rollback, erasure and schema evolution: unaffected data and retries."""

from datetime import date
from pathlib import Path

import pytest

from tests.failures import InjectedFailure, fail_on_insert
from tests.samples import at, files_by_partition, create_df, messages, collect_sorted
from tillhouse import schemas
from tillhouse.plans import ingest, live, marts, quality, retention, warehouse
from tillhouse.schemas import (
    NARROW_SCHEMA,
    POS_TOPIC,
    POS_TRANSACTIONS,
    TILL_TOPIC,
    TILL_TRANSACTIONS,
    WIDE_SCHEMA,
)
from tillhouse.sources.parquet import ParquetTable
from tillhouse.workspace import LiveWorkspace


@pytest.fixture
def work(lake):
    return LiveWorkspace(lake, interval=None)


def create_till_sales_df(spark, *days):
    rows = [(1, "tea", 1, 1.0, 1.0, day, day and at(day)) for day in days]
    return create_df(spark, NARROW_SCHEMA.columns, rows)


@pytest.mark.parametrize("archive_got_the_rows", [False, True])
def test_archive_retry_with_late_row_does_not_lose_or_duplicate_rows(
    spark, work, monkeypatch, archive_got_the_rows
):
    def raise_failure(*_):
        raise InjectedFailure

    def run_archive():
        counts_df = retention.archive_raw_days(spark, work, keep_from=date(2024, 3, 2))
        return collect_sorted(counts_df, "sale_date", "raw_rows", "archived_rows")

    raw_table = work.lake.table(TILL_TRANSACTIONS)
    raw_table.append(
        create_till_sales_df(spark, None, "2024-03-01", "2024-03-01", "2024-03-02")
    )
    retained_files = {
        day: paths
        for day, paths in files_by_partition(raw_table).items()
        if day != "2024-03-01"
    }
    with pytest.raises(InjectedFailure), monkeypatch.context() as patches:
        patches.setattr(ParquetTable, "update", raise_failure)
        with fail_on_insert(2 if archive_got_the_rows else 1):
            run_archive()
    raw_table.append(create_till_sales_df(spark, "2024-03-01"))
    expected_totals = [(None, 1), (date(2024, 3, 1), 3), (date(2024, 3, 2), 1)]
    for _ in range(2):
        mart_df = marts.build_daily_sales_mart(spark, work)
        assert collect_sorted(mart_df, "sale_date", "total_quantity") == expected_totals
        assert run_archive() == [
            (None, 1, 0),
            (date(2024, 3, 1), 0, 3),
            (date(2024, 3, 2), 1, 0),
        ]
    assert files_by_partition(raw_table) == retained_files


def test_load_rollback_preserves_preexisting_identical_rows_after_compaction_and_failure(
    spark, work
):
    raw_table = work.lake.table(TILL_TRANSACTIONS)
    mart_table = work.lake.table(schemas.DAILY_TILL_SALES)
    raw_table.append(create_till_sales_df(spark, "2024-03-01", "2024-03-02"))
    sale = {
        "store_id": 1,
        "product": "tea",
        "quantity": 1,
        "price": 1,
        "total_amount": 1,
    }
    payloads = [
        sale | {"timestamp": "2024-03-01"},
        sale | {"timestamp": "2024-03-09"},
        None,
    ]
    work.topic(TILL_TOPIC).deliver(messages(spark, payloads))
    for _ in range(2):
        retention.load_messages(spark, work, name="faulty")
    raw_table.compact()
    assert (
        marts.build_daily_sales_mart(spark, work).count() == 4
        and raw_table.read().count() == 5
    )
    unaffected_files = [
        files_by_partition(table)["2024-03-02"] for table in (raw_table, mart_table)
    ]

    with pytest.raises(InjectedFailure), fail_on_insert():
        retention.undo_load(spark, work, name="faulty")
    retention.undo_load(spark, work, name="faulty")
    assert collect_sorted(raw_table.read(), "time_text") == [
        ("2024-03-01",),
        ("2024-03-02",),
    ]
    assert collect_sorted(mart_table.read(), "total_quantity") == [(1,), (1,)]
    assert [
        files_by_partition(table)["2024-03-02"] for table in (raw_table, mart_table)
    ] == unaffected_files


def test_erasure_removes_card_id_from_all_tables_and_data_files(spark, work):
    def make_sale(card_id, day):
        values = {
            "transaction_id": day,
            "store_id": "1",
            "product_id": "P",
            "quantity": 1,
        }
        return values | {"total_amount": 2, "customer_id": card_id, "event_time": day}

    # The card IDs are synthetic. The last payload is intentionally malformed.
    card_id, longer_card_id = "C4711081", "C47110815"
    payloads = [
        make_sale(card_id, "2024-03-01"),
        make_sale(longer_card_id, "2024-03-02"),
        b'\xff{"x":"C4711081"',
    ]
    work.topic(POS_TOPIC).deliver(messages(spark, payloads))
    for job in (
        ingest.ingest_pos_stream,
        ingest.quarantine_bad_messages,
        live.stream_customer_visits,
        warehouse.register_in_external_catalog,
    ):
        job(spark, work)
    raw_table = work.lake.table(POS_TRANSACTIONS)
    unaffected_files = files_by_partition(raw_table)["2024-03-02"]

    with pytest.raises(InjectedFailure), fail_on_insert():
        retention.erase_card(spark, work, card=card_id)
    retention.erase_card(spark, work, card=card_id)
    sales = collect_sorted(raw_table.read(), "customer_id", "total_amount")
    assert sales == [(None, None), (None, 2.0), (longer_card_id, 2.0)]
    assert files_by_partition(raw_table)["2024-03-02"] == unaffected_files
    warehouse_dir = Path(work.lake.warehouse.removeprefix("file:"))
    data_files = [
        str(path)
        for path in warehouse_dir.rglob("*.parquet")
        if "topics" not in path.parts
    ]
    remaining_df = (
        spark.read.schema("customer_id string, payload binary")
        .parquet(*data_files)
        .distinct()
    )
    assert collect_sorted(remaining_df) == [
        (None, None),
        (None, b'\xff{"x":""'),
        (longer_card_id, None),
    ]
    rerun_df = retention.erase_card(spark, work, card=card_id)
    assert set(collect_sorted(rerun_df, "erased_rows", "rewritten")) == {(0, False)}


def test_erasure_reports_leftover_staging_data_containing_card_id(spark, work):
    raw_table = work.lake.table(POS_TRANSACTIONS)
    for _ in range(2):
        raw_table.append(create_df(spark, WIDE_SCHEMA.columns, [{"customer_id": "C1"}]))
    with pytest.raises(InjectedFailure), fail_on_insert():
        raw_table.compact()
    with pytest.raises(RuntimeError, match="staged"):
        retention.erase_card(spark, work, card="C1")
    assert collect_sorted(raw_table.read(), "customer_id") == [(None,), (None,)]


def test_added_fields_are_strictly_typed_and_preserved_by_jobs_using_old_schema(
    spark, work
):
    def ingest_payloads(first_offset, *payloads):
        numbered_payloads = [
            {"quantity": offset, **body}
            for offset, body in enumerate(payloads, first_offset)
        ]
        work.topic(POS_TOPIC).deliver(messages(spark, numbered_payloads, first_offset))
        return ingest.ingest_pos_stream(spark, work)

    full_payload = {
        "device": {"lane": 3, "store_id": "9"},
        "offline": False,
        "tags": ["b", "a", "b"],
    }
    ingest_payloads(0, full_payload)
    raw_table = work.lake.table(POS_TRANSACTIONS)
    files_before = files_by_partition(raw_table)
    for _ in range(2):
        assert ingest.add_later_fields(spark, work).count() == 14
    assert files_by_partition(raw_table) == files_before

    ingested_df = ingest_payloads(
        1,
        full_payload,
        {"device": {"lane": "3"}, "offline": "true", "tags": ["a", 1]},
        {"device": {"lane": 2**31}, "Offline": True, "tags": ["a", None]},
        {"device": {"lane": 3.0}, "lane": 3, "offline": 1, "tags": []},
    )
    assert ingested_df.columns == list(WIDE_SCHEMA.columns)
    spark.sql(f"DROP TABLE {raw_table.name}")
    quality.compact_table(spark, work)
    assert collect_sorted(
        raw_table.read_all_columns(), "quantity", "store_id", "lane", "offline", "tags"
    ) == [
        (0, None, None, None, None),
        (1, None, 3, False, ["b", "a", "b"]),
        (2, None, None, None, None),
        (3, None, None, None, None),
        (4, None, None, None, []),
    ]
    with pytest.raises(ValueError, match="another type"):
        raw_table.add_columns({"lane": "string"})
