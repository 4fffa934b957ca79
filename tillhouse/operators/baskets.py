"""Market basket analysis: which products are bought together.

A basket is the set of products that one customer bought in one store on one day. A typical basket
has few pairs, which are aggregated map-side. However, a loyalty card shared by a whole store can
produce a basket as large as the product catalogue. Large baskets are therefore handled separately,
without changing the result: infrequent products are pruned, lookups replace pair expansion where
possible, and any remaining expansion is split into tiles and distributed across tasks.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    to_date,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.text import all_not_null
from tillhouse.operators.centrality import page_rank
from tillhouse.operators.customers import filter_purchases
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import materialize

LARGE_BASKET_THRESHOLD = 128

_BITS_IN_BIGINT = 63


def materialize_baskets(transactions: DataFrame) -> DataFrame:
    """Materialize each `basket` with its `products`, bounded by catalogue size, not row count."""
    return materialize(
        filter_purchases(transactions)
        .filter(all_not_null("store_id", "product_id", "event_time"))
        .groupBy("customer_id", "store_id", to_date("event_time"))
        .agg(collect_set("product_id").alias("products"))
        .select(monotonically_increasing_id().alias("basket"), "products")
    )


def pair_affinity(transactions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with lift (observed / expected).

    The largest `min_baskets - 1` baskets can't meet the threshold alone, so they are not expanded.
    They only add to the counts of pairs found elsewhere, via a product bitmask with one bit each.
    """
    baskets = materialize_baskets(transactions)
    large = (
        baskets.filter(_is_large_basket())
        .orderBy(size("products").desc())
        .select("basket")
    )
    largest_ids = [
        row.basket for row in large.take(min(min_baskets - 1, _BITS_IN_BIGINT))
    ]
    basket_bit = lit(0)
    for index, basket_id in enumerate(largest_ids):
        basket_bit = when(col("basket") == basket_id, 1 << index).otherwise(basket_bit)
    frequent = _frequent_products(
        baskets, min_baskets, bit_or(basket_bit).alias("giants")
    )

    remaining_baskets = baskets.filter(~col("basket").isin(largest_ids))
    count_in_largest = bit_count(col("giants_a").bitwiseAND(col("giants_b")))
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return (
        _generate_pairs(_prune_infrequent_products(remaining_baskets, frequent))
        .groupBy("product_a", "product_b")
        .count()
        .filter(col("count") >= min_baskets - len(largest_ids))
        .join(frequent.toDF("product_a", "baskets_a", "giants_a"), "product_a")
        .join(frequent.toDF("product_b", "baskets_b", "giants_b"), "product_b")
        .withColumn("pair_baskets", col("count") + count_in_largest)
        .filter(col("pair_baskets") >= min_baskets)
        .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b")
        .withColumn(
            "lift", col("pair_baskets") * float(baskets.count()) / lift_denominator
        )
    )


def frequent_itemsets(
    transactions: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Return all frequent itemsets of two or more products, with no maximum size.

    Itemsets grow by one product per iteration. Each row of `branches` holds a frequent `prefix`
    in one basket, with the basket's `products` that extend it to another frequent itemset; any two
    of those form a candidate. Unlike MLlib's FP-growth, this keeps no tree in memory, and a
    basket with thousands of products can't overflow the stack.
    """
    baskets = materialize_baskets(transactions)
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))
    frequent = _frequent_products(baskets, min_count)
    empty_prefix = array().cast("array<string>")
    branches = _prune_infrequent_products(baskets, frequent).withColumn(
        "prefix", empty_prefix
    )

    levels = []
    while True:
        branches = materialize(
            branches.withColumn("branch", monotonically_increasing_id())
        )
        candidates = _generate_pairs(branches).select(
            "branch",
            array_append("prefix", col("product_a")).alias("prefix"),
            "product_b",
        )
        counts = candidates.groupBy("prefix", "product_b").count()
        levels.append(materialize(counts.filter(col("count") >= min_count)))
        # Apriori property: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if levels[-1].count() < len(levels) + 2:
            break
        branches = (
            candidates.join(levels[-1], ["prefix", "product_b"], "left_semi")
            .groupBy("branch", "prefix")
            .agg(collect_list("product_b").alias("products"))
            .filter(size("products") > 1)
        )

    return reduce(DataFrame.union, levels).select(
        array_append("prefix", col("product_b")).alias("product_ids"),
        (size("prefix") + 1).alias("set_size"),
        col("count").alias("basket_count"),
        (col("count") / num_baskets).alias("support"),
    )


def copurchase_rank(transactions: DataFrame, iterations: int = 10) -> DataFrame:
    """Run PageRank on the product graph, with edges weighted by the number of shared baskets."""
    baskets = materialize_baskets(transactions)
    edges = (
        _generate_small_basket_pairs(baskets).groupBy("product_a", "product_b").count()
    )
    cliques = baskets.filter(_is_large_basket()).toDF("clique", "nodes")
    ranked = page_rank(edges.toDF("node", "other", "weight"), cliques, iterations)
    return ranked.withColumnsRenamed(
        {"node": "product_id", "neighbours": "linked_products"}
    )


def _frequent_products(
    baskets: DataFrame, min_baskets: int, *extra_aggs: Column
) -> DataFrame:
    """Return each `product` in at least `min_baskets` baskets, with its count and `extra_aggs`."""
    return materialize(
        baskets.select("basket", explode("products").alias("product"))
        .groupBy("product")
        .agg(count("*").alias("baskets"), *extra_aggs)
        .filter(col("baskets") >= min_baskets)
    )


def _prune_infrequent_products(baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Drop infrequent products from large baskets. Small ones are cheaper to expand than prune."""
    pruned = (
        baskets.filter(_is_large_basket())
        .select("basket", explode("products").alias("product"))
        .join(frequent, "product", "left_semi")
        .groupBy("basket")
        .agg(collect_list("product").alias("products"))
    )
    return baskets.filter(size("products").between(2, LARGE_BASKET_THRESHOLD)).union(
        pruned
    )


def _is_large_basket() -> Column:
    return size("products") > LARGE_BASKET_THRESHOLD


def _generate_pairs(df: DataFrame) -> DataFrame:
    """Explode each row's `products` into pairs with `product_a` < `product_b`."""
    return _generate_small_basket_pairs(df).unionByName(
        _explode_tiles(_tile_large_baskets(df))
    )


def _explode_tiles(tiles: DataFrame) -> DataFrame:
    return (
        tiles.withColumn("product_a", explode("firsts"))
        .withColumn("product_b", explode("seconds"))
        .filter(col("product_a") < col("product_b"))
        .drop("firsts", "seconds")
    )


def _generate_small_basket_pairs(df: DataFrame) -> DataFrame:
    """Pair each product with those after it in sorted order, avoiding redundant pairs."""
    following_products = F.slice("products", col("place") + 2, LARGE_BASKET_THRESHOLD)
    return (
        df.filter(~_is_large_basket())
        .withColumn("products", sort_array("products"))
        .select("*", posexplode_outer("products").alias("place", "product_a"))
        .withColumn("product_b", explode(following_products))
        .drop("products", "place")
    )


def _tile_large_baskets(df: DataFrame) -> DataFrame:
    """Hash `products` into blocks, emit one row per block pair (tile) and repartition by tile.

    All baskets use the same blocks, so every occurrence of a product pair is in one partition.
    """
    num_partitions = shuffle_partitions(df.sparkSession)

    def get_block_id(product: Column) -> Column:
        return pmod(xxhash64(product), lit(3 * math.isqrt(num_partitions)))

    blocks = transform(
        array_distinct(transform("products", get_block_id)),
        lambda block_id: F.filter(
            "products", lambda product: get_block_id(product) == block_id
        ),
    )
    tile_keys = [get_block_id(col(side)[0]) for side in ("firsts", "seconds")]
    return (
        df.filter(_is_large_basket())
        .withColumn("blocks", blocks)
        .withColumn("firsts", explode("blocks"))
        .withColumn("seconds", explode("blocks"))
        .drop("products", "blocks")
        .repartition(num_partitions, *tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
