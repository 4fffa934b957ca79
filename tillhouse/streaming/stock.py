"""Streaming stock jobs: current levels, low-stock alerts and sale-to-reading matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    isnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import all_not_null
from tillhouse.functions.times import (
    HOUR_US,
    MINUTE_US,
    DaySet,
    micros_between,
    build_time_range_filter,
    bucket_start,
)
from tillhouse.operators.messages import decode
from tillhouse.operators.stock import STOCK_KEYS, current_stock
from tillhouse.operators.timeline import Timeline
from tillhouse.schemas import MESSAGE_KEY, NARROW_SCHEMA, STOCK_SCHEMA
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.increments import upsert
from tillhouse.streaming.runner import StreamSettings, start_stream

# Readings further ahead of broker time indicate clock skew and would make valid ones look stale.
MAX_CLOCK_LEAD_US = HOUR_US
MATCH_WINDOW_US = 10 * MINUTE_US

_MIN_OFFSET_SENTINEL = -(2**63)
# Above this many stores per batch, predicate pushdown skips few pages, so the filter is omitted.
_MAX_LISTED_STORES = 1000


def keep_current_stock(
    messages: DataFrame, settings: StreamSettings, mart: Table
) -> StreamingQuery:
    """Upsert readings into the stock mart by event time, so late data never replaces newer data."""

    def upsert_batch(readings: DataFrame, batch: Batch) -> None:
        upsert(mart, current_stock(readings), batch)

    return start_stream(
        decode(messages, STOCK_SCHEMA), upsert_batch, settings, cache=False
    )


def raise_low_stock_alerts(
    messages: DataFrame,
    settings: StreamSettings,
    alerts: Table,
    last_accepted: Table,
    low_level: int = 5,
) -> StreamingQuery:
    """Alert when stock falls to `low_level` or below, suppressing repeats until it recovers.

    Readings are processed in offset order and accepted only if their event time is later than all
    previous ones. The last accepted reading is therefore the first with the latest event time so
    far, which can be computed as a running maximum without iterating over a product's messages.
    """
    level = col("new_stock_level")
    sort_key = struct("event_time", bitwise_not("msg_offset").alias("earliness"), level)

    def process_batch(readings: DataFrame, batch: Batch) -> None:
        last_accepted.recover()
        stored_state = current_stock(
            _filter_by_stock_keys(last_accepted.read(), readings)
        )
        initial_state = stored_state.withColumn("msg_offset", lit(_MIN_OFFSET_SENTINEL))
        readings_with_state = readings.unionByName(
            initial_state, allowMissingColumns=True
        )
        timeline = Timeline.of(readings, STOCK_KEYS, position=col("msg_offset"))
        follows_sufficient_stock = (col("event_time") > col("previous.event_time")) & (
            col("previous.new_stock_level") > low_level
        )
        new_alerts = (
            timeline.greatest_before(readings_with_state, "previous", sort_key)
            .filter((col("msg_offset") != _MIN_OFFSET_SENTINEL) & (level <= low_level))
            .filter(isnull("previous") | follows_sufficient_stock)
            .withColumn("previous_level", col("previous.new_stock_level"))
        )
        # Write alerts before updating state: a retry must see the state from before this batch.
        alerts.append(new_alerts, batch)
        state_updates = (
            readings_with_state.groupBy(*STOCK_KEYS)
            .agg(F.max(sort_key).alias("last"))
            .select(*STOCK_KEYS, "last.*")
            .filter(col("earliness") != ~_MIN_OFFSET_SENTINEL)
        )
        upsert(last_accepted, state_updates, batch)

    required_columns = (*STOCK_KEYS, "event_time", "new_stock_level")
    readings = (
        decode(messages, STOCK_SCHEMA, keep=[*MESSAGE_KEY, "broker_time"])
        .filter(all_not_null(*required_columns))
        .filter(micros_between("broker_time", "event_time") <= MAX_CLOCK_LEAD_US)
        .select(*MESSAGE_KEY, *required_columns)
    )
    return start_stream(readings, process_batch, settings)


def match_sales_with_readings(
    till_messages: DataFrame,
    stock_messages: DataFrame,
    settings: StreamSettings,
    matches: Table,
    history: Table,
) -> StreamingQuery:
    """Join each sale to the readings for the same store and product in the next ten minutes.

    A match is written by the micro-batch in which its second message arrives, however late.
    """

    def process_batch(new: DataFrame, batch: Batch) -> None:
        days = DaySet.of(new, "event_time").with_neighbours()
        old = history.read(days).filter(
            build_time_range_filter(new, "event_time", MATCH_WINDOW_US)
        )
        joined = _join_subsequent_readings(sales=new, readings=new.unionByName(old))
        # Write matches before updating history: a retry must see history from before this batch.
        matches.append(
            joined.unionByName(_join_subsequent_readings(sales=old, readings=new)),
            batch,
        )
        history.append(new, batch)

    def to_events(decoded: DataFrame, units_column: str, is_sale: bool) -> DataFrame:
        return (
            decoded.filter(all_not_null(*STOCK_KEYS, "event_time"))
            .withColumns({"is_sale": lit(is_sale), "units": col(units_column)})
            .select(*history.spec.columns)
        )

    sales = to_events(
        decode(till_messages, NARROW_SCHEMA, [*MESSAGE_KEY]), "quantity", is_sale=True
    )
    stock = to_events(
        decode(stock_messages, STOCK_SCHEMA, [*MESSAGE_KEY]),
        "new_stock_level",
        is_sale=False,
    )
    return start_stream(sales.unionByName(stock), process_batch, settings)


def _filter_by_stock_keys(stored: DataFrame, readings: DataFrame) -> DataFrame:
    stores = readings.select("store_id").distinct().take(_MAX_LISTED_STORES + 1)
    if len(stores) <= _MAX_LISTED_STORES:
        stored = stored.filter(
            col("store_id").isin([store_id for (store_id,) in stores])
        )
    return stored.join(
        readings.select(*STOCK_KEYS).distinct(), list(STOCK_KEYS), "left_semi"
    )


def _join_subsequent_readings(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Range-join sales to readings, with a ten-minute bucket in the join key to limit fan-out."""
    time_bucket = unix_micros(bucket_start("event_time", MATCH_WINDOW_US))
    sales = sales.filter("is_sale").select(
        *STOCK_KEYS,
        time_bucket.alias("slot"),
        col("msg_partition").alias("sale_partition"),
        col("msg_offset").alias("sale_offset"),
        col("event_time").alias("sale_time"),
        col("units").alias("quantity"),
    )
    readings = readings.filter(~col("is_sale")).select(
        *STOCK_KEYS,
        explode(array(time_bucket, time_bucket - MATCH_WINDOW_US)).alias("slot"),
        col("msg_partition").alias("stock_partition"),
        col("msg_offset").alias("stock_offset"),
        col("event_time").alias("reading_time"),
        col("units").alias("new_stock_level"),
    )
    within_window = micros_between("sale_time", "reading_time").between(
        0, MATCH_WINDOW_US
    )
    return sales.join(readings, [*STOCK_KEYS, "slot"]).filter(within_window)
