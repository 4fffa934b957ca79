"""Sales dashboard queries, served from the daily sales mart for legacy tills.

Both date bounds are optional, and an empty store filter selects all stores.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import Period
from tillhouse.operators import dashboard
from tillhouse.operators.marts import TILL_MART_KEYS
from tillhouse.schemas import DAILY_TILL_SALES
from tillhouse.workspace import Source, Workspace, open_workspace


def daily_revenue_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per store and day, ordered by date descending."""
    mart_df = open_workspace(spark, source).till_mart(["store_id", "sale_date"])
    return dashboard.revenue_by_store(mart_df)


def dashboard_scorecards(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
) -> DataFrame:
    """Return the three dashboard KPIs: total sales, units sold and store count."""
    mart_df = open_workspace(spark, source).till_mart(["store_id"], Period(start, end))
    return dashboard.scorecards(dashboard.apply_filters(mart_df, stores=stores))


def sales_over_time(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
) -> DataFrame:
    """Return daily sales ordered by date, with null dates first."""
    workspace = open_workspace(spark, source)
    return _build_sales_chart(
        workspace, "sale_date", Period(start, end), stores
    ).orderBy("sale_date")


def sales_by_product(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
) -> DataFrame:
    """Aggregate sales by product."""
    return _build_sales_chart(
        open_workspace(spark, source), "product", Period(start, end), stores
    )


def sales_by_store(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
) -> DataFrame:
    """Aggregate sales by store."""
    return _build_sales_chart(
        open_workspace(spark, source), "store_id", Period(start, end), stores
    )


def daily_breakdown_filtered(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
) -> DataFrame:
    """Return units and sales per day, store and product."""
    mart_df = open_workspace(spark, source).read(DAILY_TILL_SALES, Period(start, end))
    return dashboard.daily_breakdown(dashboard.apply_filters(mart_df, stores=stores))


def refresh_sales_dashboard(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    stores: Sequence[int] = (),
) -> DataFrame:
    """Compute all seven dashboard widgets, unfiltered and filtered.

    A single scan of the mart keeps the widgets consistent even during concurrent writes.
    """
    mart_df = open_workspace(spark, source).till_mart(TILL_MART_KEYS)
    return dashboard.all_widgets(mart_df, Period(start, end), stores)


def _build_sales_chart(
    workspace: Workspace, dimension: str, period: Period, stores: Sequence[int]
) -> DataFrame:
    group_keys = sorted({dimension, "store_id"}) if stores else [dimension]
    mart_df = dashboard.apply_filters(
        workspace.till_mart(group_keys, period), stores=stores
    )
    return dashboard.sales_by(mart_df, dimension)
