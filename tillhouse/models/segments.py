"""Customer segmentation based on each category's share of a customer's purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    map_from_entries,
    map_values,
    rint,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from tillhouse.functions.text import has_text
from tillhouse.operators.customers import filter_purchases
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.files import materialize

_CUSTOMERS_PER_TASK = 50_000


def category_shares(transactions: DataFrame) -> DataFrame:
    """Return each customer's `purchase_count` and a `profile` of `share` per `category`.

    Each distinct category gets a zero-based `dimension` index, ordered by category name.
    """

    def with_share(entry: Column) -> Column:
        share = entry["count"] / col("purchase_count")
        return entry.withField("share", share).dropFields("count")

    purchases = filter_purchases(transactions).filter(has_text("category"))
    indexed = with_running_totals(
        purchases.select("category").distinct(), ["category"], n=lit(1)
    )
    dimensions = indexed.select(
        "category", col("n_before").cast("int").alias("dimension")
    )
    entries = collect_list(struct("dimension", "category", "count"))
    return (
        purchases.groupBy("customer_id", "category")
        .count()
        .join(materialize(dimensions), "category")
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("purchase_count"), sort_array(entries).alias("profile")
        )
        .withColumn("profile", transform("profile", with_share))
    )


def assign_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add each customer's `segment` using k-means on distinct profiles, weighted by count."""
    customers = materialize(customers)
    customer_count, num_features = customers.agg(
        count("*"), F.max(array_max("profile.dimension")) + 1
    ).first()
    if customer_count == 0:
        return customers.withColumn("segment", lit(0))

    # K-means initialization samples by position, so reruns need the same partitions and row order.
    profiles = (
        customers.groupBy("profile")
        .count()
        .repartition(customer_count // _CUSTOMERS_PER_TASK + 1, "profile")
        .sortWithinPartitions("profile")
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    ).fit(_with_features(profiles, num_features))
    return materialize(
        model.transform(_with_features(customers, num_features)).drop("features")
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's `mean_share` per category."""
    # A customer's shares sum to 1, so a segment's shares sum to its customer count.
    segment_size = rint(F.sum("total").over(Window.partitionBy("segment")))
    return (
        segmented.select("segment", inline("profile"))
        .groupBy("segment", "category")
        .agg(F.sum(col("share").cast("decimal(18,17)")).cast("double").alias("total"))
        .select(
            "segment", "category", (col("total") / segment_size).alias("mean_share")
        )
    )


def distance_to_segment(segmented: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each customer's squared Euclidean distance from their segment's centroid.

    Starts from the centroid's squared norm and adjusts it for each category purchased.
    """

    def add_category_term(acc: Column, entry: Column) -> Column:
        mean = col("means")[entry["category"]]
        return acc + entry["share"] * (entry["share"] - 2 * mean)

    entries = sort_array(collect_list(struct("category", "mean_share")))
    squared_norm = aggregate(map_values("means"), lit(0.0), lambda acc, x: acc + x * x)
    centroids = profiles.groupBy("segment").agg(
        map_from_entries(entries).alias("means")
    )
    distance = greatest(aggregate("profile", "empty", add_category_term), lit(0.0))
    return segmented.join(
        centroids.withColumn("empty", squared_norm), "segment"
    ).select(
        "customer_id", "purchase_count", "segment", distance.alias("squared_distance")
    )


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add the profile as a sparse MLlib vector, built via JSON to stay inside the JVM."""
    sparse_struct = struct(
        lit(0).alias("type"),
        lit(num_features).alias("size"),
        col("profile.dimension").alias("indices"),
        col("profile.share").alias("values"),
    )
    vector_json = to_json(struct(sparse_struct.alias("vector")))
    vector = from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    return df.withColumn("features", vector)
