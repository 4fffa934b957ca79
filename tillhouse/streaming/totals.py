"""Running totals: each micro-batch is aggregated by key and added to the stored totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import all_not_null
from tillhouse.functions.times import MINUTE_US, bucket_start
from tillhouse.operators.marts import sales_totals
from tillhouse.operators.messages import decode
from tillhouse.operators.ranking import top_per_group
from tillhouse.schemas import WIDE_SCHEMA
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.increments import upsert
from tillhouse.streaming.runner import StreamSettings, start_stream


def keep_minute_sales(
    messages: DataFrame, settings: StreamSettings, table: Table
) -> StreamingQuery:
    """Maintain transaction, unit and sales totals per store and one-minute event-time window."""
    group_keys = ("store_id", "window_start")

    def upsert_batch(sales: DataFrame, batch: Batch) -> None:
        totals = sales.groupBy(*group_keys).agg(
            count("*").alias("transaction_count"), *sales_totals()
        )
        upsert(table, totals, batch)

    sales = (
        decode(messages, WIDE_SCHEMA)
        .filter(isnotnull("event_time"))
        .withColumn("window_start", bucket_start("event_time", MINUTE_US))
        .select(*group_keys, "quantity", "total_amount")
    )
    return start_stream(sales, upsert_batch, settings, cache=False)


def keep_window_units(
    messages: DataFrame, settings: StreamSettings, table: Table
) -> StreamingQuery:
    """Maintain units sold per product in one-hour windows that slide every 15 minutes."""
    group_keys = ("window_start", "product_id")

    def upsert_batch(sales: DataFrame, batch: Batch) -> None:
        totals = (
            sales.withColumn(
                "window_start", window("event_time", "1 hour", "15 minutes").start
            )
            .groupBy(*group_keys)
            .agg(F.sum("quantity").alias("total_quantity"))
        )
        upsert(table, totals, batch)

    sales = (
        decode(messages, WIDE_SCHEMA)
        .filter(all_not_null("event_time", "product_id") & (col("quantity") > 0))
        .select("event_time", "product_id", "quantity")
    )
    return start_stream(sales, upsert_batch, settings, cache=False)


def trending_products(window_units: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` best-selling products in each window stored by `keep_window_units`."""
    order_by = [desc("total_quantity"), "product_id"]
    return top_per_group(
        window_units, ["window_start"], order_by, top_n, "trend_rank"
    ).select("window_start", "trend_rank", "product_id", "total_quantity")
