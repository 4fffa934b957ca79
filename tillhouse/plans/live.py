"""Streaming jobs that update metrics as messages arrive. Each returns its result on termination."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.marts import money_as_double
from tillhouse.operators.visits import merge_visits_across_days
from tillhouse.plans.stock import build_stock_mart
from tillhouse.schemas import INVENTORY_TOPIC, POS_TOPIC, TILL_TOPIC
from tillhouse.sources.lakehouse import TableNotFoundError
from tillhouse.streaming import best_sellers, stock, totals, visits
from tillhouse.workspace import Source, open_workspace


def stream_store_minute_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales per store and event-time minute, including arbitrarily late messages."""
    workspace = open_workspace(spark, source)
    table = workspace.lake.table(schemas.STORE_MINUTE_SALES)
    workspace.follow(
        table.spec.name, [POS_TOPIC], partial(totals.keep_minute_sales, table=table)
    )
    return money_as_double(workspace.stored(table.spec))


def stream_trending_products(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Track chain-wide best sellers over a one-hour window that slides every 15 minutes."""
    workspace = open_workspace(spark, source)
    table = workspace.lake.table(schemas.PRODUCT_WINDOW_UNITS)
    workspace.follow(
        table.spec.name, [POS_TOPIC], partial(totals.keep_window_units, table=table)
    )
    return totals.trending_products(workspace.stored(table.spec), count)


def approx_stream_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Track heavy hitters (products in at least 0.5% of messages) in bounded memory."""
    workspace = open_workspace(spark, source)
    table = workspace.lake.table(schemas.BEST_SELLER_COUNTERS)
    workspace.follow(
        table.spec.name,
        [POS_TOPIC],
        partial(best_sellers.count_products, summary=table),
    )
    return best_sellers.best_sellers(table.read())


def stream_customer_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize customer transactions into store visits. A late event may merge two visits."""
    workspace = open_workspace(spark, source)
    table = workspace.lake.table(schemas.VISITS_BY_DAY)
    workspace.follow(
        table.spec.name, [POS_TOPIC], partial(visits.keep_visits, by_day=table)
    )
    return money_as_double(merge_visits_across_days(workspace.stored(table.spec)))


def stream_stock_mart_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert readings into the stock mart. If empty, it is bootstrapped from any raw readings."""
    workspace = open_workspace(spark, source)
    mart = workspace.lake.table(schemas.CURRENT_STOCK)
    mart.recover()
    if mart.read().isEmpty():
        with suppress(TableNotFoundError):
            build_stock_mart(spark, workspace)
    workspace.follow(
        mart.spec.name, [INVENTORY_TOPIC], partial(stock.keep_current_stock, mart=mart)
    )
    return workspace.stored(mart.spec)


def stream_low_stock_alerts(
    spark: SparkSession, source: Source, *, low_level: int = 5
) -> DataFrame:
    """Emit an alert when a product's stock is low, suppressing repeats until it recovers."""
    workspace = open_workspace(spark, source)
    alerts_table = workspace.lake.table(schemas.LOW_STOCK_ALERTS)
    start_query = partial(
        stock.raise_low_stock_alerts,
        alerts=alerts_table,
        last_accepted=workspace.lake.table(schemas.LAST_ACCEPTED_READINGS),
        low_level=low_level,
    )
    workspace.follow(alerts_table.spec.name, [INVENTORY_TOPIC], start_query)
    return alerts_table.read().drop("msg_partition")


def stream_sales_stock_match(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sale to the stock readings in the following ten minutes."""
    workspace = open_workspace(spark, source)
    matches = workspace.lake.table(schemas.SALE_STOCK_MATCHES)
    history = workspace.lake.table(schemas.MATCH_HISTORY)
    start_query = partial(
        stock.match_sales_with_readings, matches=matches, history=history
    )
    workspace.follow(matches.spec.name, [TILL_TOPIC, INVENTORY_TOPIC], start_query)
    return matches.read().drop("sale_partition", "stock_partition")
