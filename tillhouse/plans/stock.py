"""Stock marts and reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import Period
from tillhouse.operators import stock
from tillhouse.schemas import (
    CURRENT_STOCK,
    DAILY_STOCK,
    INVENTORY_UPDATES,
    TILL_TRANSACTIONS,
)
from tillhouse.workspace import Source, open_workspace


def build_stock_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the stock mart with the current stock level per store and product."""
    workspace = open_workspace(spark, source)
    return workspace.replace(
        CURRENT_STOCK, stock.current_stock(workspace.read(INVENTORY_UPDATES))
    )


def daily_closing_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the daily stock mart with end-of-day stock levels for the report period."""
    workspace = open_workspace(spark, source)
    closing_df = stock.daily_closing_stock(
        workspace.read(INVENTORY_UPDATES), workspace.report_period
    )
    return workspace.replace(DAILY_STOCK, closing_df)


def stockout_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return stockout periods and their durations per store and product."""
    return stock.stockout_periods(open_workspace(spark, source).read(INVENTORY_UPDATES))


def stock_at_sale_time(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each sale to the last known stock level to detect sales made without stock."""
    workspace = open_workspace(spark, source)
    return stock.stock_at_sale_time(
        workspace.read(TILL_TRANSACTIONS), workspace.read(INVENTORY_UPDATES)
    )


def stock_days_of_cover(
    spark: SparkSession, source: Source, *, low_days: int = 7
) -> DataFrame:
    """Compute days of cover for each store's stock at the trailing four-week rate of sale."""
    workspace = open_workspace(spark, source)
    sales = workspace.read(
        TILL_TRANSACTIONS, Period.ending(workspace.as_of, stock.RATE_OF_SALE_DAYS)
    )
    return stock.days_of_cover(
        sales, workspace.read(INVENTORY_UPDATES), workspace.as_of, low_days
    )


def stock_reorder_list(
    spark: SparkSession, source: Source, *, target_days: int = 14
) -> DataFrame:
    """Compute the reorder quantities each store needs to reach the target days of cover."""
    workspace = open_workspace(spark, source)
    sales = workspace.read(
        TILL_TRANSACTIONS, Period.ending(workspace.as_of, stock.RATE_OF_SALE_DAYS)
    )
    return stock.reorder_list(
        sales, workspace.read(INVENTORY_UPDATES), workspace.as_of, target_days
    )


def stock_sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile stock changes against units sold to identify deliveries and shrinkage."""
    workspace = open_workspace(spark, source)
    return stock.reconcile_with_sales(
        workspace.read(TILL_TRANSACTIONS), workspace.read(INVENTORY_UPDATES)
    )


def stock_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-to-date inventory turnover per store and product."""
    workspace = open_workspace(spark, source)
    period = Period.month_to(workspace.as_of)
    return stock.turnover(
        workspace.read(TILL_TRANSACTIONS, period),
        workspace.read(INVENTORY_UPDATES),
        period,
    )


def stockout_lost_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each product's in-stock rate and sales lost to stockouts in the report period."""
    workspace = open_workspace(spark, source)
    period = workspace.report_period
    sales = workspace.read(TILL_TRANSACTIONS, period)
    return stock.lost_sales(sales, workspace.read(INVENTORY_UPDATES), period)
