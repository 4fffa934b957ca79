"""Data quality metrics and deduplication for the feeds and raw tables."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    date_trunc,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    substring,
    to_date,
    when,
)

from tillhouse.functions.money import cents, line_cents, sum_cents
from tillhouse.functions.text import all_not_null, has_text, text_or_null
from tillhouse.functions.times import (
    HOUR_US,
    hours_between,
    micros_between,
    bucket_start,
)
from tillhouse.operators.marts import sale_date
from tillhouse.operators.messages import parse_json_object, payload_text
from tillhouse.operators.ranking import lower_medians
from tillhouse.schemas import TOPIC_SCHEMAS
from tillhouse.sources.files import materialize

# Maps Spark SQL type name prefixes to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "object",
    "ARRA": "array",
}


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report message counts and first and last arrival per topic, top-level key and JSON type."""
    spark = messages.sparkSession
    parsed = messages.select(
        "topic", "broker_time", parse_json_object(payload_text()).alias("body")
    )
    fields = parsed.lateralJoin(spark.tvf.variant_explode(col("body").outer()))
    type_prefix = substring(schema_of_variant("value"), 1, 4)
    json_types = create_map(*map(lit, chain.from_iterable(_JSON_TYPES.items())))
    json_type = coalesce(json_types[type_prefix], lit("number"))
    declared = [
        f"{topic}.{key}"
        for topic, schema in TOPIC_SCHEMAS.items()
        for key in schema.keys
    ]
    return (
        fields.groupBy(
            "topic", col("key").alias("field_name"), json_type.alias("json_type")
        )
        .agg(
            count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("is_declared", concat_ws(".", "topic", "field_name").isin(declared))
    )


def hourly_traffic(messages: DataFrame) -> DataFrame:
    """Count messages, bytes and payloads that aren't JSON objects per `topic` and arrival hour."""
    payload_size = coalesce(octet_length("payload"), lit(0)).cast("bigint")
    return messages.groupBy(
        "topic", bucket_start("broker_time", HOUR_US).alias("hour_start")
    ).agg(
        count("*").alias("message_count"),
        count_if(parse_json_object(payload_text()).isNull()).alias("unreadable_count"),
        F.sum(payload_size).alias("total_bytes"),
        F.max(payload_size).alias("largest_bytes"),
    )


def nightly_completeness(transactions: DataFrame, run_hour: int = 1) -> DataFrame:
    """Split each store's daily sales into on-time and late arrivals for the next nightly run.

    `transactions` must include `broker_time`.
    """
    day_start = date_trunc("day", "event_time")
    is_late = micros_between(day_start, "broker_time") >= (24 + run_hour) * HOUR_US

    def sum_sales_if(condition: Column) -> Column:
        total = sum_cents(when(condition, cents("total_amount")))
        return coalesce(total.cast("double"), lit(0.0))

    return (
        transactions.filter(isnotnull("event_time"))
        .groupBy("store_id", sale_date())
        .agg(
            count("*").alias("message_count"),
            count_if(is_late).alias("late_count"),
            sum_sales_if(~is_late).alias("on_time_sales"),
            sum_sales_if(is_late).alias("late_sales"),
            F.max("broker_time").alias("last_arrival"),
        )
    )


def ingested_volume(raw: DataFrame) -> DataFrame:
    """Count rows and units per store and day, for reconciliation with the totals tills report."""
    return raw.groupBy("store_id", to_date("event_time").alias("event_date")).agg(
        count("*").alias("landed_rows"), F.sum("quantity").alias("total_quantity")
    )


def quality_report(transactions: DataFrame) -> DataFrame:
    """Count duplicate rows, missing values and mismatched line totals per store and day."""
    total_matches = cents("total_amount") == line_cents("quantity", "unit_price")
    occurrences = col("count")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, occurrences).otherwise(0))

    return (
        transactions.groupBy(*transactions.columns)
        .count()
        .groupBy("store_id", to_date("event_time").alias("event_date"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            count_distinct(text_or_null("transaction_id")).alias("distinct_ids"),
            count_rows_if(~has_text("product_id")).alias("missing_product"),
            count_rows_if(total_matches.isNull()).alias("missing_number"),
            count_rows_if(~total_matches).alias("wrong_total"),
        )
    )


def feed_gaps(transactions: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find gaps of more than `min_hours` between a store's consecutive event times.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    timestamps are needed. The window then sees only a few rows per day, even for the busiest store.
    """
    threshold_us = min_hours * HOUR_US
    previous_time = lag("last_time").over(
        Window.partitionBy("store_id").orderBy("gap_end")
    )
    return (
        transactions.filter(all_not_null("store_id", "event_time"))
        .groupBy("store_id", bucket_start("event_time", threshold_us))
        .agg(
            F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
        )
        .select("store_id", previous_time.alias("gap_start"), "gap_end")
        .filter(micros_between("gap_start", "gap_end") > threshold_us)
        .withColumn("gap_hours", hours_between("gap_start", "gap_end"))
    )


def clock_offsets(transactions: DataFrame) -> DataFrame:
    """Estimate each store's clock skew from the lead of `event_time` over `broker_time`.

    Reports the median of all leads and of the positive leads. The median across all stores is the
    baseline for a correct clock. `offset_us` is a store's median lead over that baseline, clamped
    at 0 because a slow clock is indistinguishable from delivery latency.
    """

    def scope_key(name: str, store: Column) -> Column:
        return struct(lit(name).alias("scope"), store.alias("store_id"))

    def get_metric(scope: str, metric: str) -> Column:
        return F.max(when(col("scope") == scope, col(metric)))

    store = col("store_id")
    null_store = lit(None).cast("string")
    scopes = array(
        scope_key("store", store),
        scope_key("ahead", store),
        scope_key("pooled", null_store),
    )
    lead_counts = (
        transactions.filter(all_not_null("store_id", "event_time", "broker_time"))
        .select(
            micros_between("broker_time", "event_time").alias("lead"), inline(scopes)
        )
        .filter((col("scope") != "ahead") | (col("lead") > 0))
        .groupBy("scope", "store_id", "lead")
        .count()
    )
    medians = materialize(lower_medians(lead_counts, ["scope", "store_id"], "lead"))
    (baseline,) = medians.agg(get_metric("pooled", "median")).first()
    return (
        medians.filter(store.isNotNull())
        .groupBy("store_id")
        .agg(
            get_metric("store", "count").alias("message_count"),
            get_metric("store", "median").alias("median_lead_us"),
            greatest(get_metric("store", "median") - (baseline or 0), lit(0)).alias(
                "offset_us"
            ),
            coalesce(get_metric("ahead", "count"), lit(0)).alias("ahead_count"),
            get_metric("ahead", "median").alias("ahead_lead_us"),
        )
    )


def latest_per_transaction(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction ID, keeping the latest row and the ID's row count in `copies`.

    Ties go to the greatest row, so the result is deterministic. Rows without an ID can't be
    deduplicated, so they are all kept and bypass the shuffle.
    """
    other_cols = [
        name
        for name in transactions.columns
        if name not in ("transaction_id", "event_time")
    ]
    latest = (
        transactions.filter(has_text("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.max(struct("event_time", *other_cols)).alias("row"),
            count("*").alias("copies"),
        )
        .select("transaction_id", "row.*", "copies")
    )
    without_id = transactions.filter(~has_text("transaction_id"))
    return without_id.withColumn("copies", lit(1).cast("bigint")).unionByName(latest)
