"""Track the most frequently sold products (heavy hitters) in a fixed-size table.

Uses the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With k
counters and n messages, each counter underestimates its product's true count by at most
n / (k + 1), regardless of batch boundaries. The row with a null `product_id` accumulates the
decrements, so the table always sums to the exact message count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.messages import decode
from tillhouse.schemas import WIDE_SCHEMA
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.runner import StreamSettings, start_stream

MAX_COUNTERS = 2000


def count_products(
    messages: DataFrame,
    settings: StreamSettings,
    summary: Table,
    counters: int = MAX_COUNTERS,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch's exact counts into the summary."""

    def merge_batch(sales: DataFrame, batch: Batch) -> None:
        summary.update(
            lambda df: _prune_counters(df.unionByName(sales), counters), batch=batch
        )

    sales = decode(messages, WIDE_SCHEMA).filter(isnotnull("product_id"))
    return start_stream(
        sales.select("product_id", lit(1).alias("messages")), merge_batch, settings
    )


def best_sellers(
    summary: DataFrame, min_share: float = 0.005, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return every product with at least `min_share` of all messages.

    The result may include false positives just below the threshold.
    """
    total = summary.agg(F.sum("messages")).first()[0] or 0
    is_candidate = col("messages") >= total * (min_share - 1 / counters)
    return summary.filter(isnotnull("product_id") & is_candidate).select(
        "product_id",
        col("messages").alias("estimated_messages"),
        lit(total).cast("bigint").alias("total_messages"),
    )


def _prune_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Decrement all product counts by the same amount so at most `counters` products remain."""
    messages = col("messages")
    counts = counts.groupBy("product_id").agg(F.sum(messages).alias("messages"))
    products = counts.filter(isnotnull("product_id"))
    largest_evicted = products.orderBy(messages.desc()).offset(counters).first()
    threshold = lit(largest_evicted.messages if largest_evicted else 0)
    retained_df = products.filter(messages > threshold).withColumn(
        "messages", messages - threshold
    )
    decrement = when(isnull("product_id"), messages).otherwise(
        least(messages, threshold)
    )
    remainder_df = counts.agg(F.sum(decrement).alias("messages"))
    return retained_df.unionByName(remainder_df, allowMissingColumns=True)
