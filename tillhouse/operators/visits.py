"""Sessionize transactions into visits per customer and store, splitting on gaps over 30 minutes.

Visits are split at midnight for storage and merged on read. A late message therefore affects only
its own day, regardless of the length of the visit it belongs to.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date

from tillhouse.functions.money import money_sum
from tillhouse.functions.times import DAY_US, MINUTE_US, micros_between, bucket_start

SESSION_GAP_US = 30 * MINUTE_US
VISITOR_KEYS = ("customer_id", "store_id")


def aggregate_partial_visits(sales: DataFrame) -> DataFrame:
    """Pre-aggregate each visitor's sales into time buckets as wide as the session gap.

    Sales in a bucket always belong to one visit. Even a card shared by the whole store produces
    at most 48 rows per day.
    """
    return (
        sales.groupBy(
            *VISITOR_KEYS, bucket_start("event_time", SESSION_GAP_US).alias("slot")
        )
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            count("*").alias("transaction_count"),
            money_sum("total_amount").alias("total_sales"),
        )
        .drop("slot")
    )


def join_within_days(parts: DataFrame) -> DataFrame:
    """Merge partial visits within each calendar day."""
    return _merge_partial_visits(parts, to_date("visit_start"))


def merge_visits_across_days(by_day: DataFrame) -> DataFrame:
    """Merge stored visits across day boundaries, shuffling only those near midnight."""
    day_start = bucket_start("visit_start", DAY_US)
    near_midnight = (micros_between(day_start, "visit_start") <= SESSION_GAP_US) | (
        micros_between(day_start, "visit_end") >= DAY_US - SESSION_GAP_US
    )
    return by_day.filter(~near_midnight).unionByName(
        _merge_partial_visits(by_day.filter(near_midnight))
    )


def _merge_partial_visits(parts: DataFrame, scope: Column | None = None) -> DataFrame:
    """Merge a visitor's partial visits that overlap or are at most the session gap apart."""
    keys = list(VISITOR_KEYS)
    if scope is not None:
        parts = parts.withColumn("scope", scope)
        keys.append("scope")
    window = Window.partitionBy(*keys).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn(
            "is_new", micros_between(max_previous_end, "visit_start") > SESSION_GAP_US
        )
        .withColumn("visit", count_if("is_new").over(window))
        .groupBy(*keys, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("total_sales").alias("total_sales"),
        )
        .drop("scope", "visit")
    )
