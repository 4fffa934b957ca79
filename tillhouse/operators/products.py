"""What the sales tell about the product range: names, prices, identities and importance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.money import cents, from_cents, money_sum, sum_cents
from tillhouse.functions.text import all_not_null, has_text, text_or_null
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.stock import STOCK_KEYS
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.files import materialize


def product_catalog(transactions: DataFrame) -> DataFrame:
    """One row per product with its latest name and category, and how widely it was seen."""

    def latest(column: str) -> Column:
        return F.max(when(has_text(column), struct("last_seen", column)))[column].alias(
            column
        )

    # The two distinct counts copy their input, so they run on variants rather than on rows.
    variants = (
        transactions.filter(has_text("product_id"))
        .groupBy("product_id", "product_name", "category", "store_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return variants.groupBy("product_id").agg(
        latest("product_name"),
        latest("category"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count_distinct(text_or_null("product_name")).alias("name_count"),
        count_distinct("store_id").alias("store_count"),
    )


def abc_classes(
    transactions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank the products that earn money, and class each by the sales of those ahead of it."""
    earning = (
        transactions.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(money_sum("total_amount").alias("total_sales"))
        .filter(col("total_sales") > 0)
    )
    sales = col("total_sales")
    ahead = col("sales_before")
    overall = col("sales_in_all")
    abc_class = (
        when(ahead * 100 < overall * a_percent, "A")
        .when(ahead * 100 < overall * b_percent, "B")
        .otherwise("C")
    )
    best_first = [sales.desc(), "product_id"]
    return with_running_totals(
        earning, best_first, sales=sales, products=lit(1)
    ).select(
        "product_id",
        sales.cast("double"),
        (col("products_before") + 1).alias("sales_rank"),
        ((ahead + sales).cast("double") / overall.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def return_rates(transactions: DataFrame) -> DataFrame:
    """The share of each product's lines that are returns.

    `assured_rate` is the lower end of that share's 95% Wilson interval. Sorting by it puts the
    products that are reliably returned first, not those with one return among two lines.
    """
    is_return = col("quantity") < 0
    lines = col("line_count")
    returns = col("return_count")
    z = 1.96
    margin = z * sqrt(returns * (1 - col("return_rate")) + z**2 / 4)
    assured = greatest((returns + z**2 / 2 - margin) / (lines + z**2), lit(0.0))
    refunded = coalesce(-sum_cents(when(is_return, cents("total_amount"))), lit(0))
    return (
        transactions.filter(has_text("product_id") & (col("quantity") != 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_return).alias("return_count"),
            refunded.cast("double").alias("refunded"),
        )
        .withColumn("return_rate", returns / lines)
        .withColumn("assured_rate", assured)
    )


def price_history(till_sales: DataFrame) -> DataFrame:
    """The periods during which a store charged one price for a product, with the units sold.

    Where sales at one instant differ in price, the highest is taken as the shelf price.
    """
    sales = till_sales.filter(
        all_not_null(*STOCK_KEYS, "event_time", "price") & (col("quantity") > 0)
    )
    timeline = Timeline.of(sales, STOCK_KEYS)
    instants = timeline.per_instant(
        sales.withColumn("cents", cents("price")).filter(isnotnull("cents")),
        F.max("cents").alias("cents"),
        F.sum("quantity").alias("quantity"),
    )
    compared = timeline.greatest_before(
        instants, "previous", struct("event_time", "cents")
    )
    change_time = when(col("cents") != col("previous.cents"), col("event_time"))
    return (
        timeline.least_after(compared, "valid_to", change_time)
        .groupBy(*STOCK_KEYS, "valid_to", from_cents(col("cents")).alias("price"))
        .agg(
            F.min("event_time").alias("valid_from"),
            F.sum("quantity").alias("total_quantity"),
        )
        .select(*STOCK_KEYS, "valid_from", "valid_to", "price", "total_quantity")
    )


def identity_groups(transactions: DataFrame) -> DataFrame:
    """Group the product codes that shared names tie together, however long the chain."""
    namings = materialize(
        transactions.filter(has_text("product_id"))
        .groupBy("product_id", "product_name")
        .count()
    )
    # Linking each code to its name's smallest code connects as much as linking all pairs would.
    named = namings.filter(has_text("product_name"))
    hubs = materialize(
        named.groupBy("product_name").agg(F.min("product_id").alias("other"))
    )
    links = named.join(hubs, "product_name").select(
        col("product_id").alias("node"), "other"
    )
    roots = connected_components(links).withColumnRenamed("node", "product_id")

    members = (
        namings.groupBy("product_id")
        .agg(F.sum("count").alias("rows"))
        .join(roots, "product_id", "left")
        .withColumn("group_id", coalesce("root", "product_id"))
    )
    sizes = (count("*").alias("group_size"), F.sum("rows").alias("group_rows"))
    groups = materialize(members.groupBy("group_id").agg(*sizes))
    return members.join(groups, "group_id").select("product_id", *groups.columns)
