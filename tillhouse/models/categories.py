"""Product category prediction from the words in product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.functions.text import normalize_name, has_text
from tillhouse.sources.files import materialize


def most_frequent_value(transactions: DataFrame, column: str) -> DataFrame:
    """Return the most frequent non-empty `column` value per product, or the smallest if tied."""
    return (
        transactions.filter(isnotnull("product_id") & has_text(column))
        .groupBy("product_id", column)
        .count()
        .groupBy("product_id")
        .agg(_argmax(col("count"), column))
    )


def predict_categories(transactions: DataFrame) -> DataFrame:
    """Return every named product with its known category and the one predicted from its name.

    Each word votes for the categories of the other products containing it, weighted by squared
    category share, so that one category-specific word outweighs several generic ones. A product's
    own label is subtracted from the counts before scoring. This is equivalent to leave-one-out
    training, so a mismatch with the known category is worth reviewing.
    """
    labels = most_frequent_value(transactions, "category").withColumnRenamed(
        "category", "known_category"
    )
    names = most_frequent_value(transactions, "product_name")
    products = materialize(names.join(labels, "product_id", "left"))
    words = regexp_extract_all(
        normalize_name("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    product_words = products.withColumn("words", array_distinct(words)).select(
        "product_id", "known_category", explode("words").alias("word")
    )

    labelled = product_words.filter(isnotnull("known_category"))
    category_counts = labelled.groupBy(
        "word", col("known_category").alias("category")
    ).count()
    word_totals = category_counts.groupBy("word").agg(F.sum("count").alias("total"))
    word_stats = materialize(category_counts.join(word_totals, "word"))

    known_category = col("known_category")
    leave_one_out_count = col("count") - known_category.eqNullSafe(
        col("category")
    ).cast("int")
    leave_one_out_total = col("total") - known_category.isNotNull().cast("int")
    vote = F.pow(leave_one_out_count / (leave_one_out_total + 1), 2).cast(
        "decimal(10,9)"
    )
    top_categories = (
        product_words.join(word_stats, "word")
        .filter(leave_one_out_count > 0)
        .groupBy("product_id", "category")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("product_id")
        .agg(_argmax(col("votes"), "category"))
    )
    predicted = coalesce("category", _fallback_category(products))
    return products.join(top_categories, "product_id", "left").select(
        *products.columns, predicted.alias("predicted_category")
    )


def _fallback_category(products: DataFrame) -> Column:
    """Return the most common category among other products, for names with no shared words."""
    known_category = col("known_category")
    category_counts = (
        products.filter(known_category.isNotNull()).groupBy(known_category).count()
    )
    top_categories = category_counts.orderBy(desc("count"), known_category).take(2)
    fallback = lit(None).cast("string")
    max_count = lit(0)
    for category, count in sorted(top_categories):
        other_count = count - known_category.eqNullSafe(category).cast("int")
        fallback = when(other_count > max_count, category).otherwise(fallback)
        max_count = greatest(other_count, max_count)
    return fallback


def _argmax(score: Column, column: str) -> Column:
    return F.min(struct(-score, column))[column].alias(column)
