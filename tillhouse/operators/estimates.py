"""Approximate metrics from sketches and samples, with memory use independent of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    to_date,
    when,
    xxhash64,
)

from tillhouse.functions.money import cents, from_cents
from tillhouse.functions.text import all_not_null, has_text
from tillhouse.functions.times import micros_between
from tillhouse.operators.marts import sale_date
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources.files import materialize

# 2**14 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 0.8%.
_CUSTOMER_SKETCH_BITS = 14
# The rank error of an amount quantile is at most 1 / accuracy.
_AMOUNT_ACCURACY = 1000
# A KLL sketch of this size has a rank error below 0.0004, with 99% confidence.
_LAG_SKETCH_SIZE = 8192


def daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of known `customers` per store and day."""
    return (
        transactions.filter(
            all_not_null("store_id", "event_time") & has_text("customer_id")
        )
        .groupBy("store_id", sale_date())
        .agg(hll_sketch_agg("customer_id", _CUSTOMER_SKETCH_BITS).alias("customers"))
    )


def rolling_customers(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 7-day distinct customers per trading day. A null store means all stores."""
    all_stores = sketches.groupBy("sale_date").agg(
        hll_union_agg("customers").alias("customers")
    )
    return (
        sketches.unionByName(all_stores, allowMissingColumns=True)
        .withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("store_id", date_add("sale_date", "age").alias("sale_date"))
        .agg(
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_7d"),
            bool_or(col("age") == 0).alias("traded"),
        )
        .filter("traded")
        .drop("traded")
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per store and category."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "amount", list(percentiles.values()), _AMOUNT_ACCURACY
    )
    return (
        transactions.withColumn("amount", from_cents(cents("total_amount")))
        .groupBy("store_id", "category")
        .agg(
            count("amount").alias("amount_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
        .filter(col("amount_count") > 0)
    )


def arrival_lag(arrivals: DataFrame) -> DataFrame:
    """Summarize the lag from `event_time` to `broker_time` per `topic` and arrival date.

    The sketch uses bigints: centuries of clock skew give lags that would lose precision as doubles.
    """
    lag = micros_between("event_time", "broker_time")
    sketch = kll_sketch_agg_bigint(lag, _LAG_SKETCH_SIZE)
    return (
        arrivals.filter(isnotnull("event_time"))
        .groupBy("topic", to_date("broker_time").alias("arrival_date"))
        .agg(
            count("*").alias("message_count"),
            F.max(lag).alias("max_lag_us"),
            kll_sketch_get_quantile_bigint(sketch, lit(0.5)).alias("p50_lag_us"),
            kll_sketch_get_quantile_bigint(sketch, lit(0.99)).alias("p99_lag_us"),
        )
    )


def sample_per_store(
    transactions: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample each store's rows uniformly, adding the weight that scales up to the store's total.

    Each row gets a random exponential priority, and the lowest are selected. Priorities come from
    hashes of the seed and the row's content, so they don't depend on file layout, partitioning or
    task retries. A duplicated row generates only its `sample_size` lowest priorities, using order
    statistics: with n copies remaining, the gap to the next is an exponential draw divided by n.
    """
    columns = transactions.columns
    fingerprint = xxhash64(lit(seed), *columns, *map(isnull, columns))
    hashed = transactions.withColumn("fingerprint", fingerprint)
    num_copies = col("count")

    def draw_gap(i: Column) -> Column:
        bits = shiftrightunsigned(xxhash64("fingerprint", i), 11)
        return -log((bits + 0.5) / 2**53) / (num_copies - i + 1)

    priority = aggregate(
        sequence(lit(1), "turn"), lit(0.0), lambda acc, i: acc + draw_gap(i)
    )
    candidates = (
        hashed.groupBy("store_id", "fingerprint")
        .count()
        .withColumn(
            "turn", explode(sequence(lit(1), least(num_copies, lit(sample_size))))
        )
        .withColumn(
            "arrival", when(num_copies == 1, draw_gap(col("turn"))).otherwise(priority)
        )
    )
    # Shuffle only the fingerprints, then join back to fetch the few sampled rows.
    selected = top_per_group(
        candidates, ["store_id"], ["arrival"], sample_size, "place"
    )
    stores = hashed.groupBy(col("store_id").alias("store")).agg(
        count("*").alias("store_rows")
    )
    same_store = col("store_id").eqNullSafe(col("store"))
    join_key = col("fingerprint").alias("won")
    sampled = materialize(
        selected.join(stores, same_store).select("store", "store_rows", join_key)
    )
    is_sampled = same_store & (col("fingerprint") == col("won"))
    weight = col("store_rows") / least("store_rows", lit(sample_size))
    return (
        hashed.join(sampled, is_sampled, "left_semi")
        .distinct()
        .join(sampled, is_sampled)
        .select(*columns, "store_rows", weight.alias("sample_weight"))
    )
