"""Tests for streaming jobs on a live workspace: restarts, failures and late-arriving messages."""

from datetime import date

import pytest

from tests.compare import assert_same_result
from tests.samples import at, files_by_partition, create_df, messages, collect_sorted
from tillhouse import schemas
from tillhouse.plans import ingest, live, marts, quality
from tillhouse.plans.sql import load_check_sql
from tillhouse.schemas import INVENTORY_TOPIC, POS_TOPIC, TILL_TOPIC
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming import best_sellers, increments
from tillhouse.streaming.ingest import land
from tillhouse.streaming.runner import StreamSettings
from tillhouse.workspace import ExtractWorkspace, LiveWorkspace


@pytest.fixture
def work(lake):
    return LiveWorkspace(lake, interval=None)


@pytest.fixture
def send(spark, work):
    return lambda topic, *payloads: work.topic(topic).publish(messages(spark, payloads))


def test_large_extract_is_replayed_in_more_micro_batches(
    spark, awkward_extract, monkeypatch
):
    monkeypatch.setattr("tillhouse.workspace.WAVE_MESSAGES", 200)
    work = ExtractWorkspace(spark, awkward_extract)
    alerts_df = live.stream_low_stock_alerts(spark, work)
    assert_same_result(
        alerts_df, awkward_extract, load_check_sql("stream_low_stock_alerts")
    )
    assert list(work.lake.table(schemas.LOW_STOCK_ALERTS).progress().values()) == [3]


@pytest.mark.parametrize("backlog", [[], [{"transaction_id": "old"}]])
def test_backlog_is_skipped_only_on_first_start(spark, lake, send, backlog):
    work = LiveWorkspace(lake, interval=None, skip_backlog=True)
    for payload in backlog:
        send(POS_TOPIC, payload)
    assert ingest.ingest_pos_stream(spark, work).isEmpty()
    send(POS_TOPIC, {"transaction_id": "sent while down"})
    for _ in range(2):
        ingested_df = ingest.ingest_pos_stream(spark, work)
        assert collect_sorted(ingested_df, "transaction_id") == [("sent while down",)]


def test_stream_ingests_new_messages_and_resumes_after_compaction(spark, work, send):
    raw_table = work.lake.table(schemas.POS_TRANSACTIONS)
    settings = StreamSettings(
        work.lake.checkpoint_path(raw_table.spec.name), "100 milliseconds"
    )
    query = land(
        work.topic(POS_TOPIC).stream(spark), settings, schemas.WIDE_SCHEMA, raw_table
    )
    try:
        for quantity in (1, 2):
            send(POS_TOPIC, {"quantity": quantity})
            query.processAllAvailable()
    finally:
        query.stop()
    raw_table.compact()
    send(POS_TOPIC, {"quantity": 3})
    assert collect_sorted(ingest.ingest_pos_stream(spark, work), "quantity") == [
        (1,),
        (2,),
        (3,),
    ]


def test_streams_trigger_once_a_minute_by_default():
    assert StreamSettings("any").interval == "1 minute"


def test_nightly_run_and_streaming_upsert_can_be_interleaved(spark, work, send):
    def make_sale(amount):
        return {
            "store_id": 1,
            "total_amount": amount,
            "timestamp": "2024-03-01T10:00:00",
        }

    send(TILL_TOPIC, make_sale(1))
    marts.stream_daily_mart_upsert(spark, work)
    send(TILL_TOPIC, make_sale(2))
    for _ in range(2):
        assert collect_sorted(marts.nightly_topic_to_report(spark, work)) == [
            (1, date(2024, 3, 1), 3.0)
        ]
    send(TILL_TOPIC, make_sale(4))
    ingest.ingest_till_stream(spark, work)
    send(TILL_TOPIC, make_sale(8))
    assert collect_sorted(
        marts.stream_daily_mart_upsert(spark, work), "total_sales"
    ) == [(15.0,)]


def test_incremental_refresh_rewrites_only_affected_partitions(spark, work, send):
    send(POS_TOPIC, {"event_time": "2024-03-01"}, {"event_time": "2024-03-02"})
    files_before = set(marts.incremental_mart_refresh(spark, work).inputFiles())
    send(POS_TOPIC, {"event_time": "2024-03-01"}, None)
    mart_df = marts.incremental_mart_refresh(spark, work)
    assert collect_sorted(mart_df, "sale_date", "transaction_count", "refreshed") == [
        (None, 1, True),
        (date(2024, 3, 1), 2, True),
        (date(2024, 3, 2), 1, False),
    ]
    assert [
        "2024-03-02" in path for path in files_before & set(mart_df.inputFiles())
    ] == [True]


def test_refresh_after_merge_matches_full_rebuild(spark, work, send):
    def make_sale(amount, day):
        return {"transaction_id": "A", "total_amount": amount, "event_time": day}

    send(
        POS_TOPIC,
        make_sale(1, "2024-03-01"),
        make_sale(10, "2024-03-02"),
        make_sale(7, "2024-03-02"),
    )
    assert collect_sorted(
        marts.incremental_mart_refresh(spark, work), "total_sales"
    ) == [(1,), (17,)]
    quality.merge_replayed_transactions(spark, work)
    for refreshed in (True, False):
        mart_df = marts.incremental_mart_refresh(spark, work)
        assert collect_sorted(mart_df, "total_sales", "refreshed") == [(7, refreshed)]


def test_streaming_upsert_reflects_raw_table_repair(spark, work, send):
    undated_df = create_df(
        spark,
        schemas.NARROW_SCHEMA.columns,
        [{"time_text": "2024-03-01", "quantity": 1}],
    )
    work.replace(schemas.TILL_TRANSACTIONS, undated_df)
    marts.stream_daily_mart_upsert(spark, work)
    quality.repair_event_time(spark, work)
    send(TILL_TOPIC, {"timestamp": "2024-03-01", "quantity": 2})
    mart_df = marts.stream_daily_mart_upsert(spark, work)
    assert collect_sorted(mart_df, "sale_date", "total_quantity") == [
        (date(2024, 3, 1), 3)
    ]


def test_nightly_run_on_extract_loads_history_and_overwrites_populated_mart(
    spark, awkward_extract, monkeypatch
):
    work = ExtractWorkspace(spark, awkward_extract)
    original_rebuild = marts.rebuild
    row_counts = []
    history_count = work.read(schemas.TILL_TRANSACTIONS).count()
    message_count = work.messages(TILL_TOPIC).count()

    def spy_on_rebuild(*args):
        row_counts.append(work.stored(schemas.TILL_TRANSACTIONS).count())
        return original_rebuild(*args)

    monkeypatch.setattr(marts, "rebuild", spy_on_rebuild)
    marts.nightly_topic_to_report(spark, work)
    assert row_counts == [history_count, history_count + message_count]


def any_shape(number, time="2024-03-01T10:00:00"):
    """Build a payload compatible with every topic's schema, with all key fields set to `number`."""
    keys = dict.fromkeys(["store_id", "product", "product_id", "customer_id"], number)
    return keys | {
        "quantity": 1,
        "new_stock_level": 1,
        "event_time": time,
        "timestamp": time,
    }


UPSERTS = [
    (live.stream_store_minute_sales, POS_TOPIC, schemas.STORE_MINUTE_SALES),
    (live.stream_trending_products, POS_TOPIC, schemas.PRODUCT_WINDOW_UNITS),
    (live.stream_customer_visits, POS_TOPIC, schemas.VISITS_BY_DAY),
    (live.stream_stock_mart_upsert, INVENTORY_TOPIC, schemas.CURRENT_STOCK),
    (live.stream_low_stock_alerts, INVENTORY_TOPIC, schemas.LAST_ACCEPTED_READINGS),
    (marts.stream_daily_mart_upsert, TILL_TOPIC, schemas.DAILY_TILL_SALES),
]


@pytest.mark.parametrize(("job", "topic", "spec"), UPSERTS)
def test_rows_written_per_batch_do_not_grow_with_table_size(
    spark, work, send, job, topic, spec
):
    def get_data_files():
        return set().union(*files_by_partition(work.lake.table(spec)).values())

    rows_written = []
    for size, minute in ((30, 1), (300, 2)):
        send(topic, *map(any_shape, range(size)))
        job(spark, work)
        files_before = get_data_files()
        send(topic, any_shape(0, f"2024-03-01T10:0{minute}:00"))
        job(spark, work)
        assert files_before <= get_data_files()
        rows_written.append(
            spark.read.parquet(*get_data_files() - files_before).count()
        )
    assert rows_written[0] == rows_written[1] <= 4


@pytest.mark.parametrize(("job", "topic", "spec"), UPSERTS)
def test_compacting_increments_leaves_one_row_per_key_and_preserves_result(
    spark, work, send, monkeypatch, job, topic, spec
):
    monkeypatch.setattr(increments, "FOLD_EVERY_BATCHES", 3)
    payloads = [any_shape(0, f"2024-03-01T10:00:0{second}") for second in range(3)]
    for payload in payloads:
        send(topic, payload)
        result = collect_sorted(job(spark, work))
    assert collect_sorted(work.lake.table(spec).read()) == collect_sorted(
        work.stored(spec), *spec.columns
    )

    single_batch_workspace = LiveWorkspace(Lakehouse.scratch(spark), interval=None)
    single_batch_workspace.topic(topic).publish(messages(spark, payloads).coalesce(1))
    assert collect_sorted(job(spark, single_batch_workspace)) == result


def test_late_sale_merges_two_visits_across_midnight(spark, work, send):
    def make_sale(time):
        return {
            "customer_id": "C1",
            "store_id": "1",
            "total_amount": 1,
            "event_time": time,
        }

    send(POS_TOPIC, make_sale("2024-03-01T23:20:00"), make_sale("2024-03-02T00:20:00"))
    assert live.stream_customer_visits(spark, work).count() == 2
    send(POS_TOPIC, make_sale("2024-03-01T23:50:00"))
    assert collect_sorted(live.stream_customer_visits(spark, work)) == [
        ("C1", "1", at("2024-03-01T23:20"), at("2024-03-02T00:20"), 3, 3.0)
    ]


def test_alert_is_not_repeated_until_stock_recovers(spark, work, send):
    def make_reading(day, level):
        return {
            "store_id": 1,
            "product": "tea",
            "new_stock_level": level,
            "timestamp": day,
        }

    send(INVENTORY_TOPIC, make_reading("2024-03-02", 4), make_reading("9999-01-01", 50))
    live.stream_low_stock_alerts(spark, work)
    next_readings = [
        ("2024-03-01", 50),
        ("2024-03-03", 2),
        ("2024-03-04", 6),
        ("2024-03-05", 5),
    ]
    send(INVENTORY_TOPIC, *(make_reading(*values) for values in next_readings))
    alerts_df = live.stream_low_stock_alerts(spark, work)
    assert collect_sorted(alerts_df, "new_stock_level", "previous_level") == [
        (4, None),
        (5, 6),
    ]


def test_best_seller_summary_stays_within_size_and_error_bounds(spark, work, send):
    summary_table = work.lake.table(schemas.BEST_SELLER_COUNTERS)
    max_counters = 10
    settings = StreamSettings(work.lake.checkpoint_path("best"), interval=None)
    batches = [
        ["early"] * 100 + ["steady"] * 40 + [f"a{n % 30}" for n in range(160)],
        ["steady"] * 40 + [f"b{n % 13}" for n in range(260)],
        ["late"] * 120 + ["steady"] * 40 + [f"c{n}" for n in range(140)],
    ]
    for batch in batches:
        send(POS_TOPIC, {}, *({"product_id": product} for product in batch))
        stream_df = work.topic(POS_TOPIC).stream(spark)
        best_sellers.count_products(
            stream_df, settings, summary_table, max_counters
        ).awaitTermination()
        assert summary_table.read().count() <= max_counters + 1

    sold_products = sum(batches, [])
    estimates = dict(summary_table.read().collect())
    assert sum(estimates.values()) == len(sold_products)
    for product in set(sold_products):
        assert (
            0
            <= sold_products.count(product) - estimates.get(product, 0)
            <= len(sold_products) / (max_counters + 1)
        )
