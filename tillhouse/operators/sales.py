"""Sales reports that can't be derived from the daily mart alone."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    hour,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    shiftright,
    sort_array,
    struct,
    to_date,
    transform,
    trunc,
    weekday,
    when,
)

from tillhouse.functions.money import cents, from_cents, line_cents, money_sum
from tillhouse.functions.text import all_not_null, has_text
from tillhouse.functions.times import (
    DAY_US,
    Period,
    micros_between,
    midnight,
    week_start,
)
from tillhouse.operators.marts import money_as_double, sale_date, sales_totals
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.timeline import as_of_join


def filter_recent_events(
    events: DataFrame, as_of: date, lookback_days: int = 1
) -> DataFrame:
    """Keep events strictly after midnight `lookback_days` before `as_of`, including future ones."""
    return events.filter(col("event_time") > midnight(as_of - timedelta(lookback_days)))


def line_totals(till_sales: DataFrame) -> DataFrame:
    """Compute quantity times price per line item, and the reported total's difference from it."""
    line_total_cents = line_cents("quantity", "price")
    return till_sales.select(
        "store_id",
        "product",
        "event_time",
        "quantity",
        from_cents(cents("price")).alias("unit_price"),
        from_cents(line_total_cents).alias("line_total"),
        from_cents(cents("total_amount") - line_total_cents).alias("difference"),
    )


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """Sum exact `revenue` per non-null store and day with rows; null if no amount is valid."""
    return (
        transactions.filter(all_not_null("store_id", "event_time"))
        .groupBy("store_id", sale_date())
        .agg(money_sum("total_amount").alias("revenue"))
    )


def zero_filled_daily_revenue(transactions: DataFrame, period: Period) -> DataFrame:
    """Return daily revenue for the stores active in the period, filling missing days with 0."""
    revenue_by_date = map_from_entries(collect_list(struct("sale_date", "revenue")))
    revenue = coalesce(col("by_date")[col("sale_date")], lit(0))
    return (
        daily_revenue(transactions.filter(period.covers("event_time")))
        .groupBy("store_id")
        .agg(revenue_by_date.alias("by_date"))
        .withColumn("sale_date", explode(period.each_day()))
        .select("store_id", "sale_date", revenue.alias("revenue"))
    )


def store_trend(transactions: DataFrame, period: Period) -> DataFrame:
    """Return daily revenue with its 7-day average, week-over-week change and month-to-date sum."""
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    month_window = Window.partitionBy("store_id", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    week_total = F.sum("revenue").over(store_window.rowsBetween(-6, Window.currentRow))
    has_full_week = col("sale_date") >= period.first + timedelta(6)
    trend_cols = {
        "average_7d": when(has_full_week, week_total.cast("double") / 7),
        "week_change": col("revenue") - lag("revenue", 7).over(store_window),
        "month_to_date": F.sum("revenue").over(month_window),
    }
    return money_as_double(
        zero_filled_daily_revenue(transactions, period).withColumns(trend_cols)
    )


def subtotals(transactions: DataFrame) -> DataFrame:
    """Aggregate sales by store, category and month, with subtotals for every grouping set.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for store, 2 for category and 1 for
    month.
    """
    dimension_bits = {"store_id": 4, "category": 2, "sale_month": 1}
    group_keys = ("total_level", *dimension_bits)
    measures = ("total_quantity", "total_sales", "transaction_count")

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        df = df.withColumn("total_level", explode(lit(list(range(8)))))
        for name, bit in dimension_bits.items():
            in_grouping_set = col("total_level").bitwiseAND(bit) == 0
            df = df.withColumn(name, when(in_grouping_set, col(name)))
        return df

    lines = transactions.withColumn("sale_month", trunc(to_date("event_time"), "month"))
    totals = lines.groupBy(*dimension_bits).agg(
        *sales_totals(), count("*").alias("transaction_count")
    )
    # A cube would shuffle eight copies of each customer's rows. Partitioning by customer lets each
    # task deduplicate the copies locally. The number of cube cells bounds the rows per customer.
    customer_counts = (
        lines.filter(has_text("customer_id"))
        .select("customer_id", *dimension_bits)
        .distinct()
        .repartition("customer_id")
        .transform(expand_grouping_sets)
        .distinct()
        .groupBy(*group_keys)
        .count()
    )
    return (
        expand_grouping_sets(totals)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(measure).alias(measure) for measure in measures),
            coalesce(F.sum("count"), lit(0)).alias("customer_count"),
        )
        .transform(money_as_double)
    )


def weekly_top_products(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by total sales for each store and week."""
    weekly_sales = (
        transactions.filter(
            all_not_null("store_id", "product_id", "event_time", "total_amount")
        )
        .groupBy("store_id", week_start("event_time").alias("week_start"), "product_id")
        .agg(money_sum("total_amount").alias("total_sales"))
        .filter(isnotnull("total_sales"))
    )
    order_by = [desc("total_sales"), "product_id"]
    return (
        top_per_group(
            weekly_sales, ["store_id", "week_start"], order_by, top_n, "sales_rank"
        )
        .select("store_id", "week_start", "sales_rank", "product_id", "total_sales")
        .transform(money_as_double)
    )


def hourly_profile(transactions: DataFrame) -> DataFrame:
    """Aggregate each store's traffic by weekday (1 is Monday) and hour, and flag peak hours."""
    store_window = Window.partitionBy("store_id")
    traffic = col("transaction_count")
    return (
        transactions.filter(all_not_null("store_id", "event_time"))
        .groupBy(
            "store_id",
            (weekday("event_time") + 1).alias("week_day"),
            hour("event_time").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("transaction_count"),
            money_sum("total_amount").cast("double").alias("total_sales"),
        )
        .withColumn("traffic_share", traffic / F.sum(traffic).over(store_window))
        .withColumn("is_peak", traffic == F.max(traffic).over(store_window))
    )


def revenue_anomalies(
    transactions: DataFrame, min_samples: int = 6, mad_threshold: int = 5
) -> DataFrame:
    """Find daily revenue outliers using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from the store's median for that weekday. Medians
    keep an outlier from masking itself by shifting the baseline. They are computed over one value
    per calendar week, in decimals, so comparisons at the threshold are exact.
    """
    median = col("usual_revenue")
    mad = col("usual_deviation")
    revenue = col("revenue").cast("decimal(30,2)").alias("revenue")
    abs_deviations = transform("days.revenue", lambda amount: F.abs(amount - median))
    return (
        daily_revenue(transactions)
        .filter(isnotnull("revenue"))
        .groupBy("store_id", weekday("sale_date"))
        .agg(collect_list(struct("sale_date", revenue)).alias("days"))
        .filter(F.size("days") >= min_samples)
        .withColumn("usual_revenue", _median(col("days.revenue")))
        .withColumn("usual_deviation", _median(abs_deviations))
        .select("store_id", inline("days"), median, mad)
        .filter((mad > 0) & (F.abs(col("revenue") - median) > mad * mad_threshold))
        .transform(money_as_double)
    )


def match_returns(transactions: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return time.

    The sale columns are null if there is no such purchase in the preceding `within_days` days.
    """
    join_keys = ("customer_id", "product_id")
    lines = transactions.select(*join_keys, "event_time", "transaction_id", "quantity")
    returns = lines.filter(col("quantity") < 0)
    purchases = lines.filter((col("quantity") > 0) & has_text("customer_id")).drop(
        "quantity"
    )
    is_recent = micros_between("sale.event_time", "event_time") <= within_days * DAY_US
    return as_of_join(returns, purchases, join_keys, "sale").select(
        col("transaction_id").alias("return_id"),
        col("event_time").alias("return_time"),
        *join_keys,
        "quantity",
        when(is_recent, col("sale.transaction_id")).alias("sale_id"),
        when(is_recent, col("sale.event_time")).alias("sale_time"),
    )


def _median(values: Column) -> Column:
    ordered = sort_array(values)
    size = F.size(values)
    middle_sum = get(ordered, shiftright(size - 1, 1)) + get(
        ordered, shiftright(size, 1)
    )
    return middle_sum * Decimal("0.5")
