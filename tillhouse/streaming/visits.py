"""Incremental sessionization of transactions into store visits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import all_not_null, has_text
from tillhouse.operators.messages import decode
from tillhouse.operators.visits import aggregate_partial_visits
from tillhouse.schemas import WIDE_SCHEMA
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.increments import upsert
from tillhouse.streaming.runner import StreamSettings, start_stream


def keep_visits(
    messages: DataFrame, settings: StreamSettings, by_day: Table
) -> StreamingQuery:
    """Upsert each micro-batch's partial visits, which may extend or merge existing visits."""

    def upsert_batch(sales: DataFrame, batch: Batch) -> None:
        upsert(by_day, aggregate_partial_visits(sales), batch)

    is_valid = all_not_null("store_id", "event_time") & has_text("customer_id")
    return start_stream(
        decode(messages, WIDE_SCHEMA).filter(is_valid),
        upsert_batch,
        settings,
        cache=False,
    )
