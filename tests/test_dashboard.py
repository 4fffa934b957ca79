"""Tests for the daily sales mart and dashboard widgets, on data small enough to verify by hand."""

from datetime import date

import pytest

from tests.samples import at, create_df, collect_sorted, write_extract
from tillhouse.functions.times import Period
from tillhouse.operators import dashboard
from tillhouse.operators.marts import daily_sales
from tillhouse.operators.sales import filter_recent_events
from tillhouse.plans import dashboard as jobs
from tillhouse.plans.marts import build_daily_sales_mart
from tillhouse.schemas import NARROW_SCHEMA, TILL_TRANSACTIONS
from tillhouse.workspace import LiveWorkspace

SALES = [
    (101, "apple", 2, 1.5, 3.0, None, at("2024-03-01T09:15:00.123456")),
    (101, "apple", 3, 1.1, 3.3, None, at("2024-03-01T23:59:59.999999")),
    (101, "milk", 1, 4.25, 4.25, None, at("2024-03-01T12:00")),
    (102, "coffee", 5, 19.99, 99.95, None, at("2024-03-02T00:00")),
    (101, "apple", 1, 1.5, 1.5, None, at("2024-03-02T00:00:00.000001")),
    (103, "bread", 2, 2.75, 5.5, None, at("2024-03-03T08:30")),
    (103, "bread", 2, 2.75, 5.5, None, at("2024-03-03T08:30")),
    (102, "banana", 4, 1.05, 4.2, None, at("2024-02-28T18:00")),
]


@pytest.fixture
def sales(spark):
    return create_df(spark, NARROW_SCHEMA.columns, SALES)


@pytest.fixture
def mart(sales):
    return daily_sales(sales)


def test_mart_counts_duplicates_and_splits_days_at_midnight(mart):
    assert collect_sorted(dashboard.daily_breakdown(mart)) == [
        (date(2024, 2, 28), 102, "banana", 4, 4.2),
        (date(2024, 3, 1), 101, "apple", 5, 6.3),
        (date(2024, 3, 1), 101, "milk", 1, 4.25),
        (date(2024, 3, 2), 101, "apple", 1, 1.5),
        (date(2024, 3, 2), 102, "coffee", 5, 99.95),
        (date(2024, 3, 3), 103, "bread", 4, 11.0),
    ]


def test_revenue_is_sorted_by_date_descending_with_nulls_last(spark):
    null_key_rows = [
        {"total_amount": 1.0},
        {"total_amount": 2.0, "event_time": at("2024-03-03")},
    ]
    report_df = dashboard.revenue_by_store(
        daily_sales(create_df(spark, NARROW_SCHEMA.columns, SALES + null_key_rows))
    )
    assert [row.revenue for row in report_df.collect()] == [
        11.0,
        2.0,
        1.5,
        99.95,
        10.55,
        4.2,
        1.0,
    ]


def test_scorecards(mart):
    assert collect_sorted(dashboard.scorecards(mart)) == [(127.2, 20, 3)]


def test_scorecards_on_empty_input(mart):
    empty_df = dashboard.apply_filters(mart, stores=[999])
    assert collect_sorted(dashboard.scorecards(empty_df)) == [(None, None, 0)]


@pytest.mark.parametrize(
    ("period", "stores", "expected"),
    [
        (Period(), [], [(101, 12.05), (102, 104.15), (103, 11.0)]),
        (Period(first=date(2024, 3, 2)), [], [(101, 1.5), (102, 99.95), (103, 11.0)]),
        (Period(last=date(2024, 3, 1)), [102, 102, 999], [(102, 4.2)]),
    ],
)
def test_filters_are_optional_and_inclusive(mart, period, stores, expected):
    filtered_df = dashboard.apply_filters(mart, period, stores)
    assert collect_sorted(dashboard.sales_by(filtered_df, "store_id")) == expected


def test_every_chart_sums_to_total_sales(mart):
    widgets_df = dashboard.all_widgets(mart).filter("view_name = 'all'")
    totals = dict(widgets_df.groupBy("widget").sum("total_sales").collect())
    assert totals.pop("total_units") is None and totals.pop("total_stores") is None
    assert list(totals.values()) == pytest.approx([127.2] * 5)


def test_recent_events_exclude_midnight_boundary(sales):
    recent_df = filter_recent_events(sales, as_of=date(2024, 3, 3))
    assert collect_sorted(recent_df, "product") == [("apple",), ("bread",), ("bread",)]


def test_materialized_mart_and_extract_return_same_filtered_widgets(
    spark, lake, tmp_path
):
    extract = write_extract(tmp_path, {TILL_TRANSACTIONS.name: SALES})
    workspace = LiveWorkspace(lake)
    workspace.replace(TILL_TRANSACTIONS, create_df(spark, NARROW_SCHEMA.columns, SALES))
    build_daily_sales_mart(spark, workspace)
    expected = {
        jobs.dashboard_scorecards: [(101.45, 6, 2)],
        jobs.sales_over_time: [(date(2024, 3, 2), 101.45)],
        jobs.sales_by_product: [("apple", 1.5), ("coffee", 99.95)],
        jobs.sales_by_store: [(101, 1.5), (102, 99.95)],
    }
    for job, rows in expected.items():
        for source in (workspace, extract):
            assert (
                collect_sorted(
                    job(spark, source, start=date(2024, 3, 2), stores=[101, 102])
                )
                == rows
            )


def test_filters_default_to_all_rows_and_accept_end_date_alone(spark, tmp_path):
    extract = write_extract(
        tmp_path, {TILL_TRANSACTIONS.name: [*SALES, {"total_amount": 1.0}]}
    )
    assert jobs.daily_breakdown_filtered(spark, extract).count() == 7
    assert jobs.sales_by_store(spark, extract).count() == 4
    assert collect_sorted(
        jobs.sales_by_store(spark, extract, end=date(2024, 2, 28))
    ) == [(102, 4.2)]
    view_names = [
        row[0] for row in collect_sorted(jobs.refresh_sales_dashboard(spark, extract))
    ]
    assert view_names.count("all") == view_names.count("picked") == 25


def test_empty_view_still_includes_scorecards(mart):
    filtered_df = dashboard.all_widgets(mart, stores=[999]).filter(
        "view_name = 'picked'"
    )
    assert collect_sorted(
        filtered_df, "widget", "total_sales", "total_quantity", "total_stores"
    ) == [
        ("total_sales", None, None, None),
        ("total_stores", None, None, 0),
        ("total_units", None, None, None),
    ]
