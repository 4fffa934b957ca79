"""Sales reports from the raw transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import Period
from tillhouse.operators import estimates, sales
from tillhouse.schemas import POS_TRANSACTIONS, TILL_TRANSACTIONS
from tillhouse.workspace import Source, open_workspace


def recent_events(spark: SparkSession, source: Source, *, days: int = 1) -> DataFrame:
    """Return raw transactions after 00:00 on the date `days` days before the reporting date."""
    workspace = open_workspace(spark, source)
    period = Period(first=workspace.as_of - timedelta(days))
    return sales.filter_recent_events(
        workspace.read(POS_TRANSACTIONS, period), workspace.as_of, days
    )


def price_line_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quantity times price per till line item, and its difference from the reported total."""
    return sales.line_totals(open_workspace(spark, source).read(TILL_TRANSACTIONS))


def store_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily store revenue with a 7-day moving average, weekly change and month to date."""
    workspace = open_workspace(spark, source)
    period = workspace.report_period
    return sales.store_trend(workspace.read(TILL_TRANSACTIONS, period), period)


def sales_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by store, category and month, with all subtotals for drill-down."""
    return sales.subtotals(open_workspace(spark, source).read(POS_TRANSACTIONS))


def top_products_per_store(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the best-selling products per store and week."""
    return sales.weekly_top_products(
        open_workspace(spark, source).read(POS_TRANSACTIONS), count
    )


def hourly_sales_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each store's sales activity by weekday and hour."""
    return sales.hourly_profile(open_workspace(spark, source).read(POS_TRANSACTIONS))


def daily_sales_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Detect daily revenue outliers relative to each store's baseline for that weekday."""
    return sales.revenue_anomalies(open_workspace(spark, source).read(POS_TRANSACTIONS))


def match_returns_to_sales(
    spark: SparkSession, source: Source, *, within_days: int = 30
) -> DataFrame:
    """Match each return to its most likely original sale, if any."""
    return sales.match_returns(
        open_workspace(spark, source).read(POS_TRANSACTIONS), within_days
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of transaction amounts per store and category."""
    return estimates.amount_quantiles(
        open_workspace(spark, source).read(POS_TRANSACTIONS)
    )
