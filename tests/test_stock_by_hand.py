"""Tests for the stock jobs against hand-calculated results, covering ties, nulls and boundaries."""

from datetime import date

import pytest

from tests.samples import at, collect_sorted, write_extract
from tillhouse.plans import live, stock


def reading(product, level, time):
    return (1, product, level, None, time and at(time))


def sale(product, quantity, time):
    return (1, product, quantity, None, None, None, time and at(time))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, readings, sales=()):
        tables = {"inventory_updates": readings, "till_transactions": sales}
        return collect_sorted(
            job(spark, write_extract(tmp_path, tables)).drop("store_id")
        )

    return run_job


def test_stock_mart_keeps_latest_reading_and_breaks_ties_by_highest_level(run):
    readings = [
        *(reading("tie", level, "2024-03-02") for level in (3, None, 7, 7)),
        reading("tie", 99, "2024-03-01"),
        reading("undated", 50, None),
        reading("undated", -2, "2000-01-01"),
        reading("blank", 5, "2024-03-01"),
        reading("blank", None, "2031-07-19"),
        reading(None, 1, None),
    ]
    assert run(stock.build_stock_mart, readings) == [
        (None, 1, None),
        ("blank", None, at("2031-07-19")),
        ("tie", 7, at("2024-03-02")),
        ("undated", -2, at("2000-01-01")),
    ]


def test_closing_stock_forward_fills_and_ignores_later_readings(run):
    end_of_day = "2024-03-29T23:59:59.999999"
    readings = [reading("tea", level, end_of_day) for level in (4, 6)]
    readings += [reading("tea", -1, "2024-03-31"), reading("tea", 9, "2024-04-01")]
    assert run(
        stock.daily_closing_stock, [*readings, reading("tea", None, "2024-03-30")]
    ) == [
        ("tea", date(2024, 3, 29), 6, at(end_of_day), 0),
        ("tea", date(2024, 3, 30), 6, at(end_of_day), 1),
        ("tea", date(2024, 3, 31), -1, at("2024-03-31"), 0),
    ]


def test_stockout_spans_first_non_positive_reading_to_next_positive_reading(run):
    levels = [
        (0, "08:00"),
        (-3, "09:00"),
        (-3, "09:00"),
        (0, "10:30"),
        (1, "10:30"),
        (0, "12:00"),
    ]
    readings = [reading("tea", level, f"2024-03-01T{time}") for level, time in levels]
    assert run(stock.stockout_periods, [*readings, reading("tea", 5, None)]) == [
        ("tea", at("2024-03-01T08:00"), at("2024-03-01T10:30"), 2.5, 2),
        ("tea", at("2024-03-01T12:00"), None, None, 1),
    ]


def test_stock_at_sale_time_includes_reading_with_same_timestamp(run):
    noon = "2024-03-01T12:00"
    before_noon = "2024-03-01T11:59:59.999999"
    readings = [reading("tea", -1, noon), reading("tea", 0, noon)]
    sales = [sale("tea", 1, before_noon), sale("tea", 1, noon), sale("tea", -1, noon)]
    assert run(stock.stock_at_sale_time, readings, [*sales, sale("tea", 1, None)]) == [
        ("tea", None, 1, None, None, False),
        ("tea", at(before_noon), 1, None, None, False),
        ("tea", at(noon), -1, 0, at(noon), False),
        ("tea", at(noon), 1, 0, at(noon), True),
    ]


def test_days_of_cover_for_each_status(run):
    levels = {"idle": 5, "low": 6, "ok": 7, "out": -4}
    readings = [
        reading(product, level, "2024-03-31") for product, level in levels.items()
    ]
    sales = [
        sale(product, 28, "2024-03-04") for product in ("low", "ok", "out", "uncounted")
    ]
    readings.append(reading("uncounted", 9, "2024-04-01"))
    sales.append(sale("idle", 9, "2024-03-03T23:59:59"))
    assert run(stock.stock_days_of_cover, readings, sales) == [
        ("idle", 5, 0, None, "idle"),
        ("low", 6, 28, 6.0, "low"),
        ("ok", 7, 28, 7.0, "ok"),
        ("out", -4, 28, 0.0, "out"),
        ("uncounted", None, 28, None, "uncounted"),
    ]


def test_reconciliation_intervals_exclude_start_and_include_end(run):
    first, second, third = (f"2024-03-0{day}" for day in (1, 2, 3))
    readings = [
        reading("tea", 10, first),
        reading("tea", 6, second),
        reading("tea", 20, third),
    ]
    sales = [
        sale("tea", 99, first),
        sale("tea", 4, second),
        sale("tea", -1, f"{first}T12:00"),
    ]
    assert run(
        stock.stock_sales_reconciliation, [*readings, reading("lone", 1, first)], sales
    ) == [
        ("tea", at(first), at(second), 10, 6, 3, -1),
        ("tea", at(second), at(third), 6, 20, 0, 14),
    ]


def test_turnover_uses_time_weighted_average_stock(run):
    readings = [
        reading("carried", 31, "2024-02-01"),
        reading("carried", -5, "2024-03-11"),
    ]
    readings += [reading("new", 4, "2024-03-30"), reading("empty", 0, "2024-03-01")]
    sales = [sale("carried", 25, "2024-03-01"), sale("carried", 9, "2024-04-01")]
    sales += [sale("new", 7, "2024-03-29"), sale("new", 2, "2024-03-30")]
    assert run(stock.stock_turnover, readings, sales) == [
        ("carried", 10.0, 25, 2.5),
        ("empty", 0.0, 0, None),
        ("new", 4.0, 2, 0.5),
    ]


@pytest.mark.parametrize("errors", [[], [2_000_000_000], [1001, -2_000_000_000]])
def test_data_entry_errors_do_not_affect_reorder_quantity_or_lost_units(run, errors):
    # In stock for three days, then out of stock for one.
    readings = [reading("tea", 40, "2024-03-28"), reading("tea", -1, "2024-03-31")]
    sales = [sale("tea", units, "2024-03-29") for units in (1000, -970, *errors)]
    sales.append(sale("tea", 3, "2024-03-31"))
    assert run(stock.stock_reorder_list, readings, sales) == [
        ("tea", -1, 17, 17, len(errors))
    ]
    assert run(stock.stockout_lost_sales, readings, sales) == [
        ("tea", 0.75, 30, 3, 7, len(errors))
    ]


def test_sale_matches_readings_up_to_ten_minutes_later_inclusive(spark, tmp_path):
    def make_message(offset, time):
        body = f'{{"store_id": 1, "product": "tea", "timestamp": "2024-03-0{time}"}}'
        return offset, at("2024-04-01"), body.encode()

    times = ["1T23:54:59.999999", "1T23:55:00", "2T00:05:00", "2T00:05:00.000001"]
    tables = {
        "till_messages": [make_message(7, "1T23:55:00")],
        "inventory_messages": [make_message(*entry) for entry in enumerate(times)],
    }
    matches_df = live.stream_sales_stock_match(spark, write_extract(tmp_path, tables))
    assert collect_sorted(matches_df, "sale_offset", "stock_offset") == [(7, 1), (7, 2)]
