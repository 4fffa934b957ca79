import pytest
from pyspark.sql.functions import col

from tests.effort import metric_of_writes
from tests.failures import InjectedFailure, fail_on_insert
from tests.samples import at, files_by_partition, create_df, messages, collect_sorted
from tillhouse import maintenance
from tillhouse.plans.marts import audit_sales_mart, build_wide_sales_mart
from tillhouse.operators.lookups import BloomFilter
from tillhouse.plans.quality import compact_table, merge_replayed_transactions
from tillhouse.plans.warehouse import init_lakehouse_tables, table_load_check
from tillhouse.schemas import (
    NARROW_SCHEMA,
    POS_TOPIC,
    POS_TRANSACTIONS,
    TILL_TRANSACTIONS,
    WIDE_SCHEMA,
)
from tillhouse.sources import files
from tillhouse.workspace import LiveWorkspace


@pytest.mark.parametrize("failing_insert", [1, 2])
def test_repair_can_be_retried_after_failure(spark, lake, failing_insert):
    raw_table = lake.table(TILL_TRANSACTIONS)
    rows = [
        {"time_text": "2024-03-01T23:30:00-05:00"},
        {"time_text": "2024-03-01T23:30:00-05:00"},
        {"time_text": "2024-03-09", "event_time": at("2024-03-02")},
        {"time_text": "pending"},
    ]
    raw_table.append(create_df(spark, NARROW_SCHEMA.columns, rows))
    with pytest.raises(InjectedFailure), fail_on_insert(failing_insert):
        maintenance.repair_event_times(raw_table)
    assert collect_sorted(maintenance.repair_event_times(raw_table), "time_text") == [
        ("pending",)
    ]
    expected_times = [
        None,
        at("2024-03-02"),
        at("2024-03-02T04:30"),
        at("2024-03-02T04:30"),
    ]
    assert collect_sorted(raw_table.read(), "event_time") == list(zip(expected_times))


def test_merge_moves_rows_between_partitions_and_can_be_retried_after_failure(
    spark, lake
):
    raw_table = lake.table(POS_TRANSACTIONS)
    existing_rows = [
        ("A", "1", at("2024-03-01")),
        ("A", "1", None),
        ("", "1", at("2024-03-02")),
    ]
    raw_table.append(create_df(spark, WIDE_SCHEMA.columns, existing_rows))
    corrections_df = messages(
        spark,
        [
            {"transaction_id": "A", "event_time": "2024-03-09"},
            {"transaction_id": "A", "event_time": "2024-03-02"},
            {"transaction_id": "B"},
            {"transaction_id": ""},
        ],
    )
    with pytest.raises(InjectedFailure), fail_on_insert(
        keep=col("transaction_id") == "A"
    ):
        maintenance.merge_transactions(raw_table, corrections_df)
    maintenance.merge_transactions(raw_table, corrections_df)
    assert collect_sorted(
        raw_table.read(), "transaction_id", "store_id", "event_time"
    ) == [
        ("", "1", at("2024-03-02")),
        ("A", None, at("2024-03-02")),
        ("B", None, None),
    ]


def test_merge_reads_only_new_messages_and_rewrites_only_changed_partitions(
    spark, lake
):
    def publish_and_merge(first_offset, *sales):
        payloads = [
            dict(zip(("transaction_id", "event_time", "quantity"), sale))
            for sale in sales
        ]
        workspace.topic(POS_TOPIC).deliver(messages(spark, payloads, first_offset))
        return collect_sorted(
            merge_replayed_transactions(spark, workspace), "quantity", "merge_action"
        )

    workspace = LiveWorkspace(lake)
    raw_table = lake.table(POS_TRANSACTIONS)
    publish_and_merge(
        0, ("A", "2024-03-01", 1), ("B", "2024-03-02", 2), ("C", "2024-03-03", 3)
    )
    files_before = files_by_partition(raw_table)
    actions = publish_and_merge(3, ("B", "2024-03-02", 2), ("C", "2024-03-03", 4))
    assert actions == [(1, "kept"), (2, "updated"), (4, "updated")]
    rewritten_days = [
        day
        for day, paths in files_by_partition(raw_table).items()
        if paths != files_before[day]
    ]
    assert rewritten_days == ["2024-03-03"]


def test_merge_joins_do_not_shuffle_unaffected_rows(spark, lake):
    workspace = LiveWorkspace(lake)
    raw_table = lake.table(POS_TRANSACTIONS)
    existing_rows = [
        {"transaction_id": f"T{n}", "event_time": at("2024-03-01")} for n in range(2000)
    ]
    raw_table.append(create_df(spark, WIDE_SCHEMA.columns, existing_rows))
    payloads = [
        {"transaction_id": txn_id, "event_time": "2024-03-02"}
        for txn_id in ("T7", "new")
    ]
    workspace.topic(POS_TOPIC).deliver(messages(spark, payloads))
    with metric_of_writes(
        spark, "Exchange", "shuffleRecordsWritten"
    ) as shuffle_record_counts:
        merged_df = merge_replayed_transactions(spark, workspace)
        merged_df.write.save(format="noop", mode="append")
    actions = collect_sorted(
        merged_df.groupBy("merge_action").count(), "merge_action", "count"
    )
    assert actions == [("inserted", 1), ("kept", 1999), ("updated", 1)]
    assert 0 < sum(shuffle_record_counts) < len(existing_rows) / 10


@pytest.mark.parametrize("max_words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, max_words):
    df = spark.range(3000).selectExpr("id", "string(nullif(id % 1000, 999)) AS key")
    splits = BloomFilter(df.filter("id < 40"), "key", max_words).split(df)
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(3000))
    assert all(row_id % 1000 >= 40 for row_id in rejected_ids)


def test_compaction_reads_only_fragmented_partitions_in_date_range(spark, lake):
    raw_table = lake.table(POS_TRANSACTIONS)
    for days in (["01", "02", "03"], ["01", "03"]):
        raw_table.append(
            create_df(
                spark,
                WIDE_SCHEMA.columns,
                [{"event_time": at(f"2024-03-{d}")} for d in days],
            )
        )
    for day in ("2024-03-01", "2024-03-02"):
        for path in files_by_partition(raw_table)[day]:
            files.write_text(
                spark, path, "Corrupted on purpose, so that reading it fails."
            )
    report_df = compact_table(spark, LiveWorkspace(lake), start=at("2024-03-02").date())
    assert collect_sorted(report_df) == [(at("2024-03-03").date(), 2, None, 0, 2, 1)]


def test_compaction_reports_totals_and_files_per_day(spark, lake):
    rows = [{"transaction_id": "A", "quantity": 2}, {"event_time": at("2024-03-01")}]
    for _ in range(3):
        lake.table(POS_TRANSACTIONS).append(create_df(spark, WIDE_SCHEMA.columns, rows))
    assert collect_sorted(compact_table(spark, LiveWorkspace(lake))) == [
        (None, 3, 6, 1, 3, 1),
        (at("2024-03-01").date(), 3, None, 0, 3, 1),
    ]


def test_reinitializing_tables_preserves_existing_rows(spark, lake):
    workspace = LiveWorkspace(lake)
    assert set(
        collect_sorted(init_lakehouse_tables(spark, workspace), "table_rows")
    ) == {(0,)}
    lake.table(POS_TRANSACTIONS).append(create_df(spark, WIDE_SCHEMA.columns, [{}, {}]))
    assert set(
        collect_sorted(
            init_lakehouse_tables(spark, workspace), "table_name", "table_rows"
        )
    ) == {
        ("raw.pos_transactions", 2),
        ("marts.daily_sales_summary", 0),
    }


def test_load_check_writes_every_message_twice(spark, awkward_extract):
    messages_df = spark.read.parquet(f"{awkward_extract}/inventory_messages.parquet")
    messages_df.createOrReplaceTempView("not_a_permanent_table")
    preview = table_load_check(spark, awkward_extract).collect()
    first_offsets = [
        offset for (offset,) in collect_sorted(messages_df, "msg_offset")[:10]
    ]
    assert [row.id for row in preview] == sorted(first_offsets * 2)
    table_metadata = {
        (row.has_ts, row.table_rows, row.listed_tables) for row in preview
    }
    assert table_metadata == {(True, 2 * messages_df.count(), "load_check")}
    assert preview[0].table_location.endswith("retail/load_check")


def test_audit_detects_stale_partition_after_late_arriving_row(spark, lake):
    workspace = LiveWorkspace(lake)
    raw_table = lake.table(POS_TRANSACTIONS)
    raw_table.append(
        create_df(spark, WIDE_SCHEMA.columns, [{}, {"event_time": at("2024-03-01")}])
    )
    build_wide_sales_mart(spark, workspace)
    raw_table.append(
        create_df(
            spark,
            WIDE_SCHEMA.columns,
            [{"event_time": at("2024-03-01"), "total_amount": 2.0}],
        )
    )
    assert collect_sorted(audit_sales_mart(spark, workspace)) == [
        (None, 1, 1, 0.0, 0.0, True),
        (at("2024-03-01").date(), 2, 1, 2.0, 0.0, False),
    ]


def test_fresh_mart_reconciles_despite_floating_point_precision_loss(spark, lake):
    workspace = LiveWorkspace(lake)
    rows = [{"total_amount": 9e14}, {"total_amount": 0.01}]
    workspace.replace(POS_TRANSACTIONS, create_df(spark, WIDE_SCHEMA.columns, rows))
    build_wide_sales_mart(spark, workspace)
    assert collect_sorted(audit_sales_mart(spark, workspace), "is_balanced") == [
        (True,)
    ]
