"""Demand rates, forecasts and price elasticity.

Every model first aggregates by day or week, so its state per store or product is bounded by the
period length. Forecasts read only their training period; actuals are joined afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    to_date,
    var_pop,
    weekday,
    when,
)

from tillhouse.functions.text import all_not_null
from tillhouse.functions.times import Period
from tillhouse.operators.marts import money_as_double, sale_date
from tillhouse.operators.sales import daily_revenue, zero_filled_daily_revenue
from tillhouse.operators.stock import MAX_PLAUSIBLE_QUANTITY, STOCK_KEYS


def croston_demand(
    till_sales: DataFrame, period: Period, smoothing: float = 0.1
) -> DataFrame:
    """Estimate daily demand with Croston's method, which suits intermittent demand.

    Demand sizes and the intervals between demand days are exponentially smoothed separately.
    """

    def smooth(array_col: str) -> Column:
        rest = F.slice(array_col, 2, size(array_col))
        first = col(array_col)[0].cast("double")
        return aggregate(
            rest, first, lambda acc, x: (1 - smoothing) * acc + smoothing * x
        )

    day = datediff(to_date("event_time"), lit(period.first)) + 1
    previous_day = lag("day", default=0).over(
        Window.partitionBy(*STOCK_KEYS).orderBy("day")
    )
    return (
        _filter_valid_sales(till_sales, period, *STOCK_KEYS)
        .groupBy(*STOCK_KEYS, day.alias("day"))
        .agg(F.sum("quantity").alias("size"))
        .withColumn("interval", col("day") - previous_day)
        .groupBy(*STOCK_KEYS)
        .agg(sort_array(collect_list(struct("day", "size", "interval"))).alias("days"))
        .select(
            *STOCK_KEYS,
            size("days").cast("bigint").alias("demand_days"),
            smooth("days.size").alias("smoothed_size"),
            smooth("days.interval").alias("smoothed_interval"),
        )
        .withColumn("daily_demand", col("smoothed_size") / col("smoothed_interval"))
    )


def store_sales_forecast(
    transactions: DataFrame, training: Period, days: int = 14
) -> DataFrame:
    """Forecast daily revenue per store after `training`, which must span at least a week.

    Uses the store's trimmed mean revenue for each weekday, excluding the highest and lowest value.
    This is scaled halfway towards the level of the last four weeks, to track trend but damp noise.
    """
    revenue = col("revenue")
    is_recent = Period.ending(training.last, days=28).covers("sale_date")
    store_window = Window.partitionBy("store_id")

    def store_mean(amount: Column) -> Column:
        return F.sum(amount).over(store_window).cast("double") / count(amount).over(
            store_window
        )

    n_weeks = count("*")
    trimmed_mean = (F.sum(revenue) - F.max(revenue) - F.min(revenue)) / (n_weeks - 2)
    weekday_mean = (
        when(n_weeks > 2, trimmed_mean).otherwise(avg(revenue)).cast("double")
    )
    baseline = col("baseline_revenue")
    growth = when(baseline > 0, col("recent_revenue") / baseline).otherwise(1.0)
    predicted = greatest(col("typical") * (1 + growth) / 2, lit(0.0))
    return (
        zero_filled_daily_revenue(transactions, training)
        .withColumn("baseline_revenue", store_mean(revenue))
        .withColumn("recent_revenue", store_mean(when(is_recent, revenue)))
        .groupBy(
            "store_id",
            baseline,
            "recent_revenue",
            weekday("sale_date").alias("weekday"),
        )
        .agg(weekday_mean.alias("typical"))
        .withColumn("sale_date", explode(training.following(days).each_day()))
        .filter(weekday("sale_date") == col("weekday"))
        .select("store_id", "sale_date", baseline, predicted.alias("predicted_revenue"))
    )


def with_actual_revenue(forecast: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join actual daily revenue onto a store forecast."""
    actual = money_as_double(daily_revenue(transactions))
    return forecast.join(actual, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        coalesce("revenue", lit(0.0)).alias("actual_revenue"),
        "baseline_revenue",
        "predicted_revenue",
    )


def weekly_demand_forecast(till_sales: DataFrame, training: Period) -> DataFrame:
    """Forecast next week's units per store and product. `training` must span whole weeks.

    Averages the weekly median, which is robust to bulk orders, and an exponentially weighted mean
    with a decay of 0.9 per week, which tracks recent changes.
    """
    lags = range(training.day_count // 7)
    weeks_ago = floor(datediff(lit(training.last), to_date("event_time")) / 7)
    units_by_lag = array(
        *(F.sum(when(weeks_ago == n, col("quantity")).otherwise(0)) for n in lags)
    )

    weekly_units = col("weeks")
    sorted_units = sort_array(weekly_units)
    median = (sorted_units[(len(lags) - 1) // 2] + sorted_units[len(lags) // 2]) / 2
    weights = [0.9**n for n in lags]
    weighted_mean = sum(weekly_units[n] * weights[n] for n in lags) / sum(weights)
    return (
        _filter_valid_sales(till_sales, training, *STOCK_KEYS)
        .groupBy(*STOCK_KEYS)
        .agg(units_by_lag.alias("weeks"))
        .select(
            *STOCK_KEYS,
            weekly_units[0].alias("last_week_units"),
            ((median + weighted_mean) / 2).alias("predicted_units"),
        )
    )


def with_actual_units(
    forecast: DataFrame, till_sales: DataFrame, week: Period
) -> DataFrame:
    """Join the actual units sold in `week` onto a demand forecast."""
    actual = (
        _filter_valid_sales(till_sales, week, *STOCK_KEYS)
        .groupBy(*STOCK_KEYS)
        .agg(F.sum("quantity").alias("units"))
    )
    return forecast.join(actual, list(STOCK_KEYS), "left").select(
        *STOCK_KEYS,
        coalesce("units", lit(0)).alias("actual_units"),
        "last_week_units",
        "predicted_units",
    )


def price_elasticity(
    transactions: DataFrame,
    period: Period,
    min_days: int = 10,
    min_variance: float = 1e-4,
) -> DataFrame:
    """Fit a least-squares regression of log daily units on log daily price for each product.

    The slope is the elasticity: the percentage change in units for a one percent price increase.
    Products with too few days or too little price variance to estimate it are excluded.
    """
    price = col("unit_price")
    quantity = col("quantity")

    def snap_to_zero(value: Column) -> Column:
        return when(F.abs(value) < 1e-9, 0.0).otherwise(value)

    return (
        _filter_valid_sales(transactions, period, "product_id")
        .filter((price > 0) & (price < float("inf")))
        .groupBy("product_id", sale_date())
        .agg(
            log(F.sum(price * quantity) / F.sum(quantity)).alias("x"),
            log(F.sum(quantity)).alias("y"),
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("day_count"),
            snap_to_zero(regr_slope("y", "x")).alias("elasticity"),
            snap_to_zero(regr_intercept("y", "x")).alias("intercept"),
            var_pop("x").alias("variance"),
        )
        .filter((col("day_count") >= min_days) & (col("variance") > min_variance))
        .drop("variance")
    )


def _filter_valid_sales(sales: DataFrame, period: Period, *keys: str) -> DataFrame:
    is_valid_quantity = col("quantity").between(1, MAX_PLAUSIBLE_QUANTITY)
    return sales.filter(
        all_not_null(*keys) & is_valid_quantity & period.covers("event_time")
    )
