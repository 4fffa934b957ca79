"""Top-k recommendations of products that a customer has not yet purchased.

A product's score is its recent popularity, boosted by the customer's affinity for its category
relative to other customers. The ranking within a category is the same for every customer, so the
only candidates are the top few unpurchased products in each of the customer's categories and
overall. This gives the exact top k without a cross join of customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    to_date,
    when,
)

from tillhouse.functions.times import Period
from tillhouse.models.categories import most_frequent_value
from tillhouse.operators.customers import filter_purchases
from tillhouse.operators.ranking import top_per_group, with_running_totals
from tillhouse.sources.files import materialize

POPULARITY_HALF_LIFE_DAYS = 14
# Smoothing prior: assume each customer bought this many products in the chain-wide category mix.
PRIOR_PRODUCTS = 10


def recommend(transactions: DataFrame, cutoff: date, picks: int = 5) -> DataFrame:
    """Return each customer's top unpurchased products by `pick_rank`, as of `cutoff` inclusive."""
    training = _product_purchases(transactions, Period(last=cutoff))
    purchased = materialize(
        training.groupBy("customer_id", "product_id").agg(
            datediff(lit(cutoff), F.max(to_date("event_time"))).alias("age")
        )
    )
    rankings = materialize(
        _build_popularity_rankings(purchased, most_frequent_value(training, "category"))
    )

    n_purchased = size("taken")
    max_rank = least(col("first_place") + n_purchased + picks - 1, "last_place")
    candidate_ranks = F.slice(
        array_except(sequence("first_place", max_rank), "taken"), 1, picks
    )
    candidates = (
        purchased.join(rankings, "product_id")
        .repartition("customer_id")
        .groupBy("customer_id", "first_place", "last_place", "boost")
        .agg(collect_list("place").alias("taken"))
        .select(
            "customer_id",
            (1 + n_purchased * col("boost")).alias("taste"),
            candidate_ranks.alias("free"),
        )
        .withColumn("place", explode("free"))
        .join(rankings.select("place", "product_id", "popularity"), "place")
        .groupBy("customer_id", "product_id")
        .agg(F.max(col("taste") * col("popularity")).alias("score"))
    )
    order_by = [desc("score"), "product_id"]
    return top_per_group(
        candidates, ["customer_id"], order_by, picks, "pick_rank"
    ).select("customer_id", "pick_rank", "product_id")


def with_outcome(
    recommendations: DataFrame, transactions: DataFrame, outcome_period: Period
) -> DataFrame:
    """Flag the recommended products that the customer purchased during `outcome_period`."""
    join_keys = ["customer_id", "product_id"]
    purchased = _product_purchases(transactions, outcome_period).select(
        *join_keys, lit(True).alias("bought")
    )
    return recommendations.join(purchased.distinct(), join_keys, "left").select(
        *recommendations.columns, isnotnull("bought").alias("bought_later")
    )


def _product_purchases(transactions: DataFrame, period: Period) -> DataFrame:
    return filter_purchases(transactions).filter(
        isnotnull("product_id") & period.covers("event_time")
    )


def _build_popularity_rankings(
    purchased: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank products by popularity, both per category and overall.

    `place` is a global index across all rankings, each of which spans `first_place` to
    `last_place`. `boost` is the affinity a customer gains per product purchased from that ranking.
    """
    # Integer sums are order-independent, which keeps ties and reruns deterministic.
    recency_weight = ceil(1000 * F.pow(0.5, col("age") / POPULARITY_HALF_LIFE_DAYS))
    overall_key = ""
    entries = (
        purchased.groupBy("product_id")
        .agg(F.sum(recency_weight).alias("popularity"), count("*").alias("buyers"))
        .join(categories, "product_id", "left")
        .withColumn(
            "chart", explode(array_compact(array("category", lit(overall_key))))
        )
    )
    order_by = ["chart", desc("popularity"), "product_id"]
    ranked = with_running_totals(entries, order_by, entries=lit(1)).withColumnRenamed(
        "entries_before", "place"
    )
    inverse_share = purchased.count() / F.sum("buyers")
    ranking_stats = ranked.groupBy("chart").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        when(col("chart") == overall_key, 0)
        .otherwise(inverse_share / PRIOR_PRODUCTS)
        .alias("boost"),
    )
    return ranked.select("chart", "place", "product_id", "popularity").join(
        ranking_stats, "chart"
    )
