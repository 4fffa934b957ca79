"""Tests for the sales, product, customer and quality jobs against hand-calculated results."""

import json
import math
from datetime import date, timedelta

import pytest

from tests.samples import at, collect_sorted, write_extract
from tillhouse.plans import (
    customers,
    forecasts,
    marts,
    products,
    quality,
    sales,
    warehouse,
)

MONDAY = date(2024, 3, 4)
NOON = "2024-03-04T12:00"


def wide(time=NOON, **values):
    return {"store_id": "1", "quantity": 1, "event_time": time and at(time), **values}


def narrow(time=NOON, **values):
    return wide(time, **{"store_id": 1, "product": "tea", **values})


def topic(*arrivals):
    return [
        (
            offset,
            at(time),
            body if isinstance(body, bytes | None) else json.dumps(body).encode(),
        )
        for offset, (time, body) in enumerate(arrivals)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *columns, pos=(), till=(), messages=()):
        tables = {
            "pos_transactions": pos,
            "till_transactions": till,
            "pos_messages": messages,
        }
        return collect_sorted(job(spark, write_extract(tmp_path, tables)), *columns)

    return run_job


def test_line_totals_round_price_first_and_round_half_away_from_zero(run):
    lines = [
        (3, 2.675, 8.04),
        (-2, 0.125, -0.255),
        (None, 1.0, 1.0),
        (1, math.nan, 1.0),
    ]
    till = [
        narrow(quantity=qty, price=price, total_amount=total)
        for qty, price, total in lines
    ]
    till.append(narrow(quantity=2_000_000_000, price=1.1, total_amount=1e16))
    columns = ("quantity", "unit_price", "line_total", "difference")
    assert run(sales.price_line_totals, *columns, till=till) == [
        (None, 1.0, None, None),
        (-2, 0.13, -0.26, 0.0),
        (1, None, None, None),
        (3, 2.68, 8.04, 0.0),
        (2_000_000_000, 1.1, 2.2e9, None),
    ]


def test_wide_mart_counts_rows_without_normalizing_product_names(run):
    large_sale = wide(product_name="Tea", quantity=2_000_000_000, total_amount=0.005)
    pos = [
        large_sale,
        large_sale,
        wide(product_name="tea", quantity=None, total_amount=math.nan),
        wide(None),
    ]
    columns = (
        "sale_date",
        "product_name",
        "total_quantity",
        "total_sales",
        "transaction_count",
    )
    assert run(marts.build_wide_sales_mart, *columns, pos=pos) == [
        (None, None, 1, None, 1),
        (MONDAY, "Tea", 4_000_000_000, 0.02, 2),
        (MONDAY, "tea", None, None, 1),
    ]


def test_unified_mart_normalizes_store_ids_and_product_names(run):
    pos = [wide(store_id=" 007 ", product_name=" CAFÉ  Noir", total_amount=1.0)]
    pos.append(wide(store_id="7a", product_name="\t"))
    till = [narrow(store_id=7, product="café noir", total_amount=2.0)] * 2
    assert run(marts.unified_daily_sales, pos=pos, till=till) == [
        (None, None, MONDAY, 1, None, 1, 0),
        (7, "café noir", MONDAY, 3, 5.0, 1, 2),
    ]


def test_deduplication_keeps_latest_record_and_breaks_ties_by_greatest_value(run):
    pos = [
        wide(transaction_id="late", quantity=1),
        wide(None, transaction_id="late", quantity=9),
    ]
    pos += [
        wide(transaction_id="tie", quantity=quantity) for quantity in (None, 3, 2, 3)
    ]
    pos += [wide(transaction_id=""), wide(transaction_id=""), wide()]
    assert run(
        quality.dedupe_transactions, "transaction_id", "quantity", "copies", pos=pos
    ) == [
        *((None, 1, 1), ("", 1, 1), ("", 1, 1)),
        *(("late", 1, 2), ("tie", 3, 4)),
    ]


def test_reverting_to_earlier_price_starts_new_validity_period(run):
    prices = [(1, 1.0), (2, 1.004), (3, 2.0), (3, 0.5), (4, 1.0), (5, math.nan)]
    till = [narrow(f"2024-03-0{day}", price=price) for day, price in prices]
    till.append(narrow("2024-03-06", price=9.0, quantity=-1))
    columns = ("valid_from", "valid_to", "price", "total_quantity")
    assert run(products.price_history, *columns, till=till) == [
        (at("2024-03-01"), at("2024-03-03"), 1.0, 2),
        (at("2024-03-03"), at("2024-03-04"), 2.0, 2),
        (at("2024-03-04"), None, 1.0, 1),
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    visits = [
        ("A", "03-31", 5.0),
        ("A", "03-01", 5.0),
        ("B", "03-31", 10.0),
        ("C", "03-22", None),
    ]
    visits += [("C", "04-01", 99.0), ("", "03-31", 99.0)]
    pos = [
        wide(f"2024-{day}", customer_id=customer_id, total_amount=amount)
        for customer_id, day, amount in visits
    ]
    assert run(customers.customer_value_scores, pos=pos) == [
        ("A", 1, 2, 10.0, 2, 4, 2),
        ("B", 1, 1, 10.0, 2, 1, 2),
        ("C", 10, 1, 0.0, 1, 1, 1),
    ]


def test_cohort_has_row_for_every_week_through_period_end(run):
    visits = [
        ("A", "03-11"),
        ("B", "03-17T23:59"),
        ("B", "03-25"),
        ("B", "03-31"),
        ("A", "01-07"),
    ]
    pos = [
        wide(f"2024-{time}", customer_id=customer_id) for customer_id, time in visits
    ]
    assert run(customers.customer_cohort_retention, pos=pos) == [
        (date(2024, 3, 11), week, 2, active, active / 2)
        for week, active in enumerate([2, 0, 1])
    ]


def test_product_catalog_selects_name_and_category_independently(run):
    pos = [
        wide(
            None, product_id="P", product_name="Undated", category="Old", store_id=None
        ),
        wide(
            "2024-03-01",
            product_id="P",
            product_name="Zed",
            category="New",
            store_id="2",
        ),
        *(
            wide(product_id="P", product_name=name, category="")
            for name in ("Tea", "tea", "")
        ),
        wide(product_id=""),
    ]
    assert run(products.build_product_catalog, pos=pos) == [
        ("P", "tea", "New", at("2024-03-01"), at(NOON), 4, 2)
    ]


def test_return_matches_latest_sale_within_previous_thirty_days(run):
    def make_transaction(transaction_id, time, quantity, customer_id="C"):
        return wide(
            time,
            transaction_id=transaction_id,
            quantity=quantity,
            customer_id=customer_id,
            product_id="P",
        )

    pos = [
        make_transaction(transaction_id, "2024-03-01", 1)
        for transaction_id in ("S1", "S2", None)
    ]
    pos += [
        make_transaction("just", "2024-03-31", -1),
        make_transaction("late", "2024-03-31T00:00:00.000001", -1),
    ]
    pos += [
        make_transaction("S3", "2024-03-01", 1, customer_id=""),
        make_transaction("unknown", "2024-03-01", -1, customer_id=""),
    ]
    assert run(sales.match_returns_to_sales, "return_id", "sale_id", pos=pos) == [
        ("just", "S2"),
        ("late", None),
        ("unknown", None),
    ]


def test_feed_gap_must_exceed_twelve_hours(run):
    pos = [wide(time) for time in ("2024-03-04", NOON, NOON, "2024-03-05T00:30", None)]
    assert run(quality.store_feed_gaps, pos=pos) == [
        ("1", at(NOON), at("2024-03-05T00:30"), 12.5)
    ]


def test_top_products_break_ties_by_id_and_are_limited_to_ten(run):
    pos = [wide(product_id=product_id, total_amount=0.3) for product_id in "KJIHGFEDC"]
    pos += [
        wide("2024-03-10T23:59", product_id="L", total_amount=amount)
        for amount in (0.1, 0.2)
    ]
    pos += [
        wide(product_id="B", total_amount=0.3),
        wide(product_id="A", total_amount=None),
    ]
    ranked = run(
        sales.top_products_per_store, "week_start", "sales_rank", "product_id", pos=pos
    )
    assert ranked == [
        (MONDAY, rank, product_id)
        for rank, product_id in enumerate("BCDEFGHIJK", start=1)
    ]


def test_abc_class_thresholds_are_inclusive(run):
    amounts = {"P": 80.0, "Q": 15.0, "R": 2.5, "S": 2.5, "returned": -1.0}
    pos = [
        wide(product_id=product_id, total_amount=amount)
        for product_id, amount in amounts.items()
    ]
    assert run(products.product_abc_classes, pos=pos) == [
        ("P", 80.0, 1, 0.8, "A"),
        ("Q", 15.0, 2, 0.95, "B"),
        ("R", 2.5, 3, 0.975, "C"),
        ("S", 2.5, 4, 1.0, "C"),
    ]


def test_tied_hours_are_all_flagged_as_peaks(run):
    times = [NOON, "2024-03-11T12:59:59", "2024-03-10T23:00", "2024-03-10T23:30"]
    times.append("2024-03-04T13:00")
    columns = ("week_day", "hour_of_day", "traffic_share", "is_peak")
    assert run(sales.hourly_sales_profile, *columns, pos=map(wide, [*times, None])) == [
        (1, 12, 0.4, True),
        (1, 13, 0.2, False),
        (7, 23, 0.4, True),
    ]


def test_anomaly_must_exceed_five_median_absolute_deviations(run):
    revenues = [9.0, 9.0, 10.0, 10.0, 11.0, 15.0, 4.99]
    pos = [
        wide(str(MONDAY - timedelta(7 * i)), total_amount=revenue)
        for i, revenue in enumerate(revenues)
    ]
    assert run(sales.daily_sales_anomalies, pos=pos) == [
        ("1", date(2024, 1, 22), 4.99, 10.0, 1.0)
    ]


def test_sales_trend_zero_fills_missing_days_and_resets_month_to_date(run):
    till = [
        narrow(day, total_amount=7.0)
        for day in ("2024-01-07", "2024-01-08", "2024-01-31")
    ]
    trend = {
        row[1].isoformat()[5:]: row[2:]
        for row in run(sales.store_sales_trend, till=till)
    }
    assert len(trend) == 84
    assert [trend[day] for day in ("01-13", "01-14", "01-15", "01-31", "02-01")] == [
        (0.0, None, None, 7.0),
        (0.0, 1.0, None, 7.0),
        (0.0, 0.0, -7.0, 7.0),
        (7.0, 1.0, 7.0, 14.0),
        (0.0, 1.0, 0.0, 0.0),
    ]


def test_subtotals_distinguish_totals_from_null_grouping_keys(run):
    pos = [
        wide(category="Tea", customer_id="C"),
        wide(customer_id="C"),
        wide(customer_id=""),
    ]
    columns = ("total_level", "category", "transaction_count", "customer_count")
    by_category = [
        (level, *row) for level in (0, 1, 4, 5) for row in [(None, 2, 1), ("Tea", 1, 1)]
    ]
    totals = [(level, None, 3, 1) for level in (2, 3, 6, 7)]
    assert set(run(sales.sales_subtotals, *columns, pos=pos)) == {*by_category, *totals}


def test_quality_report_counts_each_issue_type(run):
    unpriced = wide(
        transaction_id="A", product_id="", unit_price=math.nan, total_amount=1.0
    )
    priced = [
        wide(product_id="P", quantity=3, unit_price=0.1, total_amount=total)
        for total in (0.3, 0.31)
    ]
    assert run(quality.raw_quality_report, pos=[unpriced, unpriced, *priced]) == [
        ("1", MONDAY, 4, 1, 1, 2, 2, 1)
    ]


def test_payment_mix_covers_month_and_returns_null_share_for_zero_total(run):
    pos = [
        wide("2024-03-01", payment_method="cash", total_amount=1.0),
        wide("2024-04-01"),
    ]
    pos += [
        wide("2024-03-31T23:59", total_amount=3.0),
        wide(store_id="2", total_amount=0.0),
    ]
    assert run(warehouse.adhoc_sql_payment_mix, pos=[*pos, wide(store_id=None)]) == [
        ("1", None, 1, 3.0, 4.0, 0.75),
        ("1", "cash", 1, 1.0, 4.0, 0.25),
        ("2", None, 1, 0.0, 0.0, None),
    ]


def test_smoothed_demand_after_two_selling_days(run):
    till = [narrow("2024-01-09", quantity=qty) for qty in (4, 6, 1001, -1)]
    till.append(narrow("2024-01-21", quantity=20))
    ((*_, days, size, interval, rate),) = run(
        forecasts.smoothed_product_demand, till=till
    )
    assert (days, size, interval, rate) == pytest.approx((2, 11, 3, 11 / 3))


def test_elasticity_is_minus_two_when_halving_price_quadruples_units(run):
    pos = [
        wide(
            f"2024-03-{day:02}",
            product_id=product_id,
            unit_price=1.0 + day % 2,
            quantity=4 - day % 2 * 3,
        )
        for product_id, num_days in (("ten days", 10), ("nine days", 9))
        for day in range(1, num_days + 1)
    ]
    ((product_id, *fit),) = run(products.price_elasticity, pos=pos)
    assert product_id == "ten days" and fit == pytest.approx([10, -2, math.log(4)])


def test_pair_affinity_requires_at_least_three_baskets(run):
    baskets = ["AB", "ABB", "ABC", "AC", "D", "D"]
    pos = [
        wide(customer_id=f"C{i}", product_id=item)
        for i, basket in enumerate(baskets)
        for item in basket
    ]
    assert run(products.product_pair_affinity, pos=pos) == [("A", "B", 3, 4, 3, 1.5)]


def test_products_are_grouped_transitively_by_shared_non_empty_names(run):
    id_name_pairs = [
        ("C", "x"),
        ("B", "x"),
        ("B", "y"),
        ("A", "y"),
        ("A", ""),
        ("D", ""),
        ("", "x"),
    ]
    pos = [
        wide(product_id=product_id, product_name=name)
        for product_id, name in id_name_pairs
    ]
    assert run(products.product_identity_groups, pos=pos) == [
        *((product_id, "A", 3, 5) for product_id in "ABC"),
        ("D", "D", 1, 1),
    ]


def test_return_rates_exclude_voids(run):
    pos = [
        wide(product_id="P", quantity=qty, total_amount=2.5 * qty)
        for qty in (1, 1, 1, -2, 0)
    ]
    ((_, *metrics),) = run(products.product_return_rates, pos=pos)
    assert metrics == pytest.approx([4, 1, 5.0, 0.25, 0.0456], abs=1e-4)


def test_message_arriving_at_1am_cutoff_is_late(run):
    sale = {"event_time": "2024-03-04T23:00:00", "total_amount": 2}
    arrivals = [
        ("2024-03-05T00:59:59", sale),
        ("2024-03-05T01:00", sale),
        ("2024-03-09", {}),
    ]
    assert run(quality.nightly_run_completeness, messages=topic(*arrivals)) == [
        (None, MONDAY, 2, 1, 2.0, 2.0, at("2024-03-05T01:00"))
    ]


def test_schema_drift_and_traffic_treat_only_json_objects_as_parseable(run):
    # The last two payloads are intentionally malformed.
    bodies = [b'{"quantity":"1"}', b'{"Quantity":{"a":1}}', b"[1]", None]
    messages = topic(*((NOON, body) for body in bodies))
    columns = ("field_name", "json_type", "message_count", "is_declared")
    assert run(quality.message_schema_drift, *columns, messages=messages) == [
        ("Quantity", "object", 1, False),
        ("quantity", "string", 1, True),
    ]
    traffic = run(quality.topic_hourly_traffic, messages=messages)
    assert traffic == [("pos_messages", at(NOON), 4, 2, 39, 20)]


def test_clock_offsets_use_lower_median_lead(run):
    leads = {"fast": [-1, 3, 5, 9], "fine": [-3, -2, 0], "slow": [-9, -8, -7]}
    arrivals = [
        (
            NOON,
            {
                "store_id": store,
                "event_time": (at(NOON) + timedelta(seconds=lead)).isoformat(),
            },
        )
        for store in leads
        for lead in leads[store]
    ]
    assert run(quality.store_clock_offsets, messages=topic(*arrivals, (NOON, {}))) == [
        ("fast", 4, 3_000_000, 5_000_000, 3, 5_000_000),
        ("fine", 3, -2_000_000, 0, 0, None),
        ("slow", 3, -8_000_000, 0, 0, None),
    ]
