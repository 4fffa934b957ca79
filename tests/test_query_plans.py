"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tillhouse.functions.times import DaySet, build_time_range_filter
from tillhouse.operators.messages import decode
from tillhouse.operators.timeline import HOT_KEY_ROWS_SETTING, Timeline, as_of_join
from tillhouse.plans import customers, dashboard, products, quality, sales, stock
from tillhouse.schemas import (
    DAILY_TILL_SALES,
    POS_TOPIC,
    POS_TRANSACTIONS,
    TILL_TRANSACTIONS,
    WIDE_SCHEMA,
)
from tillhouse.session import scoped_settings
from tillhouse.workspace import ExtractWorkspace, LiveWorkspace


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_date_filter_is_pushed_down_to_extract_scan(spark, awkward_extract, explain):
    filters = {"start": date(2024, 3, 1), "end": date(2024, 3, 31), "stores": [1, 2]}
    plan = explain(
        dashboard.daily_breakdown_filtered(spark, awkward_extract, **filters)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert "GreaterThanOrEqual(event_time,2024-03-01" in pushed_filters
    assert "LessThan(event_time,2024-04-01" in pushed_filters
    assert "In(store_id" in pushed_filters


@pytest.mark.parametrize(
    ("job", "partition_filter"),
    [
        (sales.recent_events, r"event_date#\d+ >= 2024-03-30"),
        (sales.store_sales_trend, r"event_date#\d+ >= 2024-01-08"),
        (
            partial(dashboard.sales_by_store, start=date(2024, 2, 1)),
            r"sale_date#\d+ >= 2024-02-01",
        ),
    ],
)
def test_date_filter_prunes_table_partitions(
    spark, lake, explain, job, partition_filter
):
    for spec in (POS_TRANSACTIONS, TILL_TRANSACTIONS, DAILY_TILL_SALES):
        lake.table(spec)
    plan = explain(job(spark, LiveWorkspace(lake, as_of=date(2024, 3, 31))))
    assert re.search(rf"PartitionFilters: .*{partition_filter}", plan)


def test_day_set_is_pushed_down_as_time_ranges(spark, awkward_extract, explain):
    days = DaySet(frozenset({None, 1, 2, 9}))
    plan = explain(
        ExtractWorkspace(spark, awkward_extract).read(POS_TRANSACTIONS, days)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert re.findall(r"1970-01-(\d\d)", pushed_filters) == ["02", "04", "10", "11"]
    assert "IsNull(event_time)" in pushed_filters


def test_time_range_filter_limits_scan_to_batch_time_ranges(
    spark, awkward_extract, explain
):
    minutes_df = spark.range(6_000).select(
        timestamp_seconds(col("id") * 60).alias("event_time")
    )
    two_row_df, sparse_df = (
        minutes_df.where(f"int(event_time) % {n} = 60") for n in (200_040, 7_200)
    )
    range_filter = build_time_range_filter(
        two_row_df, "event_time", margin_us=60_000_000
    )
    assert minutes_df.where(range_filter).count() == 6
    assert (
        sparse_df.where(build_time_range_filter(sparse_df, "event_time")).count() == 50
    )
    plan = explain(
        ExtractWorkspace(spark, awkward_extract)
        .read(POS_TRANSACTIONS)
        .where(range_filter)
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(event_time,1970-01-01 00:02", plan
    )


def test_as_of_join_uses_skew_join_for_rows_with_same_key_and_timestamp(
    spark, hot_keys, explain
):
    skewed_seconds = when(col("id") % 100 == 0, col("id")).otherwise(0)
    df = spark.range(0, 100_000, 1, 8).select(
        lit("hot").alias("key"),
        timestamp_seconds(skewed_seconds).alias("event_time"),
        "id",
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with scoped_settings(spark, skew_join_settings):
        joined_df = as_of_join(df, df.where("id % 1000 = 0"), ["key"], "fact")
        assert joined_df.toArrow().num_rows == 100_000
    assert "SortMergeJoin(skew=true)" in explain(joined_df)


def test_hot_key_with_consecutive_offsets_is_distributed_across_tasks(spark):
    key = when(col("id") < 10_000, -1).otherwise(col("id"))
    df = spark.range(30_000).withColumn("key", key)
    settings = {HOT_KEY_ROWS_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    with scoped_settings(spark, settings):
        timeline = Timeline.of(df, ["key"], position=col("id"))
        result_df = timeline.greatest_before(df, "previous", col("id"))
        hot_key_rows = (
            result_df.withColumn("task", spark_partition_id())
            .where("key = -1")
            .toPandas()
        )
    assert hot_key_rows.task.value_counts().max() < 3_000
    assert (hot_key_rows.previous.fillna(-1) == hot_key_rows.id - 1).all()


@pytest.mark.parametrize("table", ["till_transactions", "inventory_updates"])
def test_as_of_join_with_hot_keys_scans_each_side_once(
    spark, awkward_extract, hot_keys, explain, table
):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = explain(stock.stock_at_sale_time(spark, awkward_extract))
    assert "_slice" in plan and plan.count(f"{table}.parquet") == 1


def test_dashboard_refresh_scans_mart_once(spark, lake, explain):
    lake.table(DAILY_TILL_SALES)
    plan = explain(
        dashboard.refresh_sales_dashboard(spark, LiveWorkspace(lake), stores=[1])
    )
    assert len(re.findall(r"\) Scan parquet \S*daily_till_sales", plan)) == 1


def test_report_prunes_unused_columns(spark, awkward_extract, explain):
    plan = explain(quality.store_feed_gaps(spark, awkward_extract))
    assert "ReadSchema: struct<store_id:string,event_time:timestamp>" in plan


def test_payload_is_parsed_once_regardless_of_filters(spark, awkward_extract, explain):
    decoded_df = decode(
        ExtractWorkspace(spark, awkward_extract).messages(POS_TOPIC), WIDE_SCHEMA
    )
    plan = explain(decoded_df.where(isnotnull("event_time") & (col("quantity") > 0)))
    assert plan.count("from_json(") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_extract, explain):
    plan = explain(sales.top_products_per_store(spark, awkward_extract))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        customers.customer_value_scores,
        products.price_history,
        products.product_abc_classes,
        products.product_pair_affinity,
        quality.audit_sample_per_store,
        quality.message_schema_drift,
        sales.match_returns_to_sales,
        sales.sales_subtotals,
        stock.stock_at_sale_time,
        stock.stock_sales_reconciliation,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, awkward_extract, hot_keys, explain, job
):
    plan = explain(job(spark, awkward_extract))
    assert not re.search(
        r"EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
