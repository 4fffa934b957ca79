"""Stock levels over time, and how they relate to sales.

A reading is a snapshot of the units on hand, not a delta, and is valid until the next reading.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions.text import all_not_null
from tillhouse.functions.times import Period, hours_between, micros_between, midnight
from tillhouse.operators.timeline import Timeline, as_of_join

STOCK_KEYS = ("store_id", "product")
RATE_OF_SALE_DAYS = 28
# A line item with more units than this, sold or returned, is a data entry error, not demand.
MAX_PLAUSIBLE_QUANTITY = 1000


def current_stock(updates: DataFrame) -> DataFrame:
    """Return the latest stock level by event time per store and product; ties go to the highest.

    The result keeps the required input columns, so it can be merged with further updates.
    """
    return (
        updates.groupBy(*STOCK_KEYS)
        .agg(F.max(_reading_struct()).alias("latest"))
        .select(*STOCK_KEYS, "latest.new_stock_level", "latest.event_time")
    )


def daily_closing_stock(updates: DataFrame, period: Period) -> DataFrame:
    """Return end-of-day stock per store and product, forward-filling days without a reading."""
    first_day = greatest(to_date("event_time"), lit(period.first))
    next_day = lead("first_day").over(
        Window.partitionBy(*STOCK_KEYS).orderBy("first_day")
    )
    return (
        _filter_valid_readings(updates)
        .filter(Period(last=period.last).covers("event_time"))
        .groupBy(*STOCK_KEYS, first_day.alias("first_day"))
        .agg(F.max(_reading_struct()).alias("closing"))
        .withColumn("last_day", coalesce(date_sub(next_day, 1), lit(period.last)))
        .withColumn("stock_date", explode(sequence("first_day", "last_day")))
        .select(
            *STOCK_KEYS,
            "stock_date",
            col("closing.new_stock_level").alias("closing_stock"),
            col("closing.event_time").alias("reading_time"),
            datediff("stock_date", "closing.event_time").alias("days_stale"),
        )
    )


def stockout_periods(updates: DataFrame) -> DataFrame:
    """Find runs of consecutive readings at or below zero, each ending at the next positive one."""
    timeline, readings = _build_ledger(updates)
    in_stock = col("new_stock_level") > 0
    return (
        timeline.least_after(readings, "back_at", when(in_stock, col("event_time")))
        .filter(~in_stock)
        .groupBy(*STOCK_KEYS, "back_at")
        .agg(F.min("event_time").alias("out_from"), count("*").alias("reading_count"))
        .withColumn("hours_out", hours_between("out_from", "back_at"))
        .select(*STOCK_KEYS, "out_from", "back_at", "hours_out", "reading_count")
    )


def stock_at_sale_time(till_sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each sale to the stock level as of its event time, flagging out-of-stock sales."""
    sales = till_sales.select(*STOCK_KEYS, "event_time", "quantity")
    level = col("reading.new_stock_level")
    sold_without_stock = coalesce((col("quantity") > 0) & (level <= 0), lit(False))
    return as_of_join(
        sales, _filter_valid_readings(updates), STOCK_KEYS, "reading"
    ).select(
        *sales.columns,
        level.alias("stock_level"),
        col("reading.event_time").alias("reading_time"),
        sold_without_stock.alias("sold_without_stock"),
    )


def days_of_cover(
    till_sales: DataFrame, updates: DataFrame, as_of: date, low_cover_days: int = 7
) -> DataFrame:
    """Compute days of stock cover at the end of `as_of` from the past four weeks' rate of sale."""
    lookback_period = Period.ending(as_of, RATE_OF_SALE_DAYS)
    events = _union_readings_and_sales(
        updates.filter(Period(last=as_of).covers("event_time")),
        till_sales.filter(lookback_period.covers("event_time")),
    )
    level = col("stock_level")
    units_sold = col("units_28d")
    days = _on_hand(level).cast("bigint") * lookback_period.day_count / units_sold
    cover_days = when(level.isNotNull() & (units_sold > 0), days)
    status = (
        when(level.isNull(), "uncounted")
        .when(level <= 0, "out")
        .when(units_sold <= 0, "idle")
        .when(cover_days < low_cover_days, "low")
        .otherwise("ok")
    )
    return (
        events.groupBy(*STOCK_KEYS)
        .agg(
            F.max(_reading_struct_or_null())["new_stock_level"].alias("stock_level"),
            _sum_units().alias("units_28d"),
        )
        .withColumns({"days_of_cover": cover_days, "stock_status": status})
    )


def reorder_list(
    till_sales: DataFrame, updates: DataFrame, as_of: date, target_days: int = 14
) -> DataFrame:
    """Compute the order quantities needed for `target_days` of cover at the recent rate of sale.

    Only products with a stock reading are included. Line items with implausible quantities are
    excluded from the rate and counted in `implausible_lines`.
    """
    recent_sales = till_sales.filter(
        Period.ending(as_of, RATE_OF_SALE_DAYS).covers("event_time")
    )
    target_level = ceil(col("units_28d") * target_days / RATE_OF_SALE_DAYS)
    return (
        days_of_cover(recent_sales.filter(_is_plausible()), updates, as_of)
        .filter(isnotnull("stock_level"))
        .select(*STOCK_KEYS, "stock_level", target_level.alias("target_level"))
        .withColumn("order_units", col("target_level") - _on_hand(col("stock_level")))
        .filter(col("order_units") > 0)
        .transform(_with_implausible_line_counts, recent_sales)
    )


def reconcile_with_sales(till_sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the stock change between consecutive readings that sales don't explain.

    A positive residual suggests a delivery, and a negative one suggests shrinkage.
    """
    timeline, ledger = _build_ledger(updates, till_sales)
    level_change = col("closing_level").cast("bigint") - col("opening_level")
    # All rows after a reading, up to and including the next one, share the same opening reading.
    return (
        timeline.greatest_before(ledger, "opening", _reading_struct_or_null())
        .filter(isnotnull("opening"))
        .groupBy(*STOCK_KEYS, col("opening.event_time").alias("from_time"))
        .agg(
            F.max("event_time").alias("to_time"),
            F.max("opening.new_stock_level").alias("opening_level"),
            F.max("new_stock_level").alias("closing_level"),
            _sum_units().alias("units_sold"),
        )
        .filter(isnotnull("closing_level"))
        .withColumn("unexplained_units", level_change + col("units_sold"))
    )


def turnover(till_sales: DataFrame, updates: DataFrame, period: Period) -> DataFrame:
    """Compute turnover as units sold in the period divided by time-weighted average stock."""
    return (
        _build_period_ledger(till_sales, updates, period)
        .groupBy(*STOCK_KEYS)
        .agg(
            _time_weighted_mean(_on_hand).alias("average_stock"),
            _sum_units().alias("units_sold"),
        )
        .withColumn("turnover", try_divide("units_sold", "average_stock"))
    )


def lost_sales(till_sales: DataFrame, updates: DataFrame, period: Period) -> DataFrame:
    """Estimate lost unit sales for products with a stockout in the period.

    The estimate is the in-stock rate of sale times the stockout duration, minus units sold while
    out of stock. It is null for a product that was never in stock. Line items with implausible
    quantities are excluded and counted in `implausible_lines`.
    """
    in_stock = coalesce("new_stock_level", "previous.new_stock_level") > 0
    availability = col("availability")
    expected_units = try_divide(
        col("units_in_stock") * (1 - availability), availability
    )
    lost_units = expected_units - col("units_out_of_stock")
    return (
        _build_period_ledger(till_sales.filter(_is_plausible()), updates, period)
        .groupBy(*STOCK_KEYS)
        .agg(
            _time_weighted_mean(lambda level: when(level > 0, 1).otherwise(0)).alias(
                "availability"
            ),
            _sum_units(in_stock).alias("units_in_stock"),
            _sum_units(~in_stock).alias("units_out_of_stock"),
        )
        .filter(availability < 1)
        .withColumn("lost_units", when(lost_units < 0, 0.0).otherwise(lost_units))
        .transform(
            _with_implausible_line_counts,
            till_sales.filter(period.covers("event_time")),
        )
    )


def _is_plausible() -> Column:
    return col("quantity").between(-MAX_PLAUSIBLE_QUANTITY, MAX_PLAUSIBLE_QUANTITY)


def _with_implausible_line_counts(
    report: DataFrame, till_sales: DataFrame
) -> DataFrame:
    implausible_by_key = till_sales.filter(~_is_plausible()).groupBy(*STOCK_KEYS)
    counts = implausible_by_key.agg(count("*").alias("implausible_lines"))
    return report.join(counts, list(STOCK_KEYS), "left").fillna(0, "implausible_lines")


def _filter_valid_readings(updates: DataFrame) -> DataFrame:
    columns = (*STOCK_KEYS, "event_time", "new_stock_level")
    return updates.filter(all_not_null(*columns)).select(*columns)


def _union_readings_and_sales(
    updates: DataFrame, till_sales: DataFrame | None
) -> DataFrame:
    """Union readings and sales. Readings have a null quantity and sales a null stock level."""
    readings = _filter_valid_readings(updates).withColumn(
        "quantity", lit(None).cast("int")
    )
    if till_sales is None:
        return readings
    sales = till_sales.filter(all_not_null(*STOCK_KEYS, "event_time"))
    return readings.unionByName(
        sales.select(*STOCK_KEYS, "event_time", "quantity"), allowMissingColumns=True
    )


def _build_ledger(
    updates: DataFrame, till_sales: DataFrame | None = None
) -> tuple[Timeline, DataFrame]:
    """Return a timeline and the maximum level and units sold per store, product and timestamp."""
    events = _union_readings_and_sales(updates, till_sales)
    timeline = Timeline.of(events, STOCK_KEYS)
    max_level = F.max("new_stock_level").alias("new_stock_level")
    return timeline, timeline.per_instant(
        events, max_level, F.sum("quantity").alias("quantity")
    )


def _build_period_ledger(
    till_sales: DataFrame, updates: DataFrame, period: Period
) -> DataFrame:
    """Build the period's ledger from each product's first reading, adding the `previous` reading.

    Readings also get `time_left`, the microseconds remaining in the period.
    """
    start = midnight(period.first)
    end = midnight(period.last + timedelta(1))
    timeline, ledger = _build_ledger(
        updates.filter(Period(last=period.last).covers("event_time")),
        till_sales.filter(period.covers("event_time")),
    )
    is_reading = isnotnull("new_stock_level")
    remaining_us = micros_between(greatest("event_time", start), end)
    return (
        timeline.greatest_before(ledger, "previous", _reading_struct_or_null())
        .filter(is_reading | isnotnull("previous"))
        .withColumn("time_left", when(is_reading, remaining_us))
    )


def _time_weighted_mean(value_fn: Callable[[Column], Column]) -> Column:
    """Aggregate a period ledger to the time-weighted mean of `value_fn` of the stock level.

    Each reading changes the value by a delta that applies until the period ends, so the area under
    the curve is the sum of each delta times `time_left`. `value_fn` must return 0 for a null level.
    """
    delta = value_fn(col("new_stock_level")) - value_fn(col("previous.new_stock_level"))
    area = F.sum(delta * col("time_left").cast("decimal(18,0)"))
    return area.cast("double") / F.max("time_left")


def _reading_struct() -> Column:
    return struct("event_time", "new_stock_level")


def _reading_struct_or_null() -> Column:
    return when(isnotnull("new_stock_level"), _reading_struct())


def _on_hand(level: Column) -> Column:
    """Return the stock level, treating negative and null values as 0."""
    return greatest(level, lit(0))


def _sum_units(condition: Column | None = None) -> Column:
    """Sum the units sold, optionally filtered by `condition`, returning 0 if there are none."""
    quantity = (
        col("quantity") if condition is None else when(condition, col("quantity"))
    )
    return coalesce(F.sum(quantity), lit(0))
